"""Read and write headerless CSV with a lossless round trip.

The dialect is RFC 4180. Nulls are written as empty fields and empty strings as ``""``; whitespace is preserved.
"""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": False,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def repartition_for_write(
    df: DataFrame, files: int = 0, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Repartition to write at most ``files`` files; if 0, the file count depends on the data size.

    With ``order_by``, the output is globally sorted when the files are read in name order.
    """
    if not order_by:
        return df.repartition(files) if files else df.hint("rebalance")
    # Use the input partition ID as the last range key so that rows with a skewed sort key can span several files.
    tagged_df = df.withColumn("_origin", spark_partition_id())
    range_keys = [*order_by, "_origin"]
    partitioned_df = (
        tagged_df.repartitionByRange(files, *range_keys)
        if files
        else tagged_df.repartitionByRange(*range_keys)
    )
    return partitioned_df.drop("_origin").sortWithinPartitions(*order_by)


def write_csv(df: DataFrame, path: str) -> None:
    """Write one CSV file per partition, overwriting existing output."""
    df.write.mode("overwrite").options(**_CSV_OPTIONS).csv(path)


def save_csv(
    df: DataFrame, path: str, files: int = 0, order_by: Sequence[Column | str] = ()
) -> DataFrame:
    """Overwrite ``path`` with ``df`` as CSV and return a DataFrame that reads the new files."""
    write_csv(repartition_for_write(df, files, order_by), path)
    return read_csv(df.sparkSession, path, df.schema)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read CSV files written by ``save_csv``."""
    # Spark reads any field equal to nullValue as null, even if quoted. With a sentinel that never occurs in the data,
    # only missing fields become null and "" remains an empty string.
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS, nullValue=uuid.uuid4().hex, multiLine=True)
        .csv(path)
    )


def number_across_files(csv_df: DataFrame, output_col: str) -> DataFrame:
    """Add 1-based row numbers to a ``read_csv`` result, by file name and position, without shuffling the rows.

    These files are never split and both scans belong to one query, so row positions are consistent between them.
    The offset table has one row per file, like Spark's own file listing.
    """
    indexed_df = csv_df.withColumns(
        {"_file": col("_metadata.file_name"), "_place": monotonically_increasing_id()}
    )
    file_stats_df = indexed_df.groupBy("_file").agg(
        count("*").alias("rows"), F.min("_place").alias("first_place")
    )
    preceding_rows = F.sum("rows").over(Window.orderBy("_file")) - col("rows")
    offsets_df = file_stats_df.select(
        "_file", (preceding_rows - col("first_place") + 1).alias("_offset")
    )
    joined_df = indexed_df.join(broadcast(offsets_df), "_file", "left")
    return joined_df.select(
        (col("_place") + col("_offset")).alias(output_col), *csv_df.columns
    )
