"""Read, write and number the lines of plain and compressed text files."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct
from pyspark.sql.types import StructType

from gaugebook.operators.ranking import number_in_stored_order
from gaugebook.sources.csv_files import repartition_for_write
from gaugebook.workspace import materialize


def is_hidden(path: str) -> bool:
    """Return whether any component of a relative path is hidden, such as a marker, checksum or staging entry."""
    return any(part.startswith((".", "_")) for part in path.split("/"))


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", path)


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame with the given schema, for sources that have no files."""
    return spark.range(0).select(
        *(lit(None).cast(field.dataType).alias(field.name) for field in schema)
    )


def read_lines(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Read text files into a ``line`` column, one row per line. Only LF is treated as a line separator."""
    return spark.read.text(
        paths, lineSep="\n", recursiveFileLookup=True
    ).withColumnRenamed("value", "line")


def write_lines(df: DataFrame, path: str, files: int = 0) -> None:
    """Write the ``line`` column in ascending order, overwriting existing output."""
    repartition_for_write(df.select("line"), files, ["line"]).write.mode(
        "overwrite"
    ).text(path, lineSep="\n")


def number_in_file_order(scan_df: DataFrame) -> DataFrame:
    """Add a 1-based ``line_no`` to a file scan, ordered by file name and then by position in the file."""
    split_key = struct("_metadata.file_name", "_metadata.file_block_start")
    return number_in_stored_order(
        materialize(scan_df.withColumn("_split", split_key)), "line_no", col("_split")
    ).drop("_split")


def read_lines_sequentially(spark: SparkSession, path: str) -> DataFrame:
    """Read ``line_no`` and ``line`` from one file in a single task. Use with ``limit`` to stop the read early."""
    return (
        read_lines(spark, path)
        .coalesce(1)
        .select((monotonically_increasing_id() + 1).alias("line_no"), "line")
    )
