"""File listings and statistics for a folder tree. Paths are relative to it; marker and checksum files are excluded."""

from functools import partial, reduce
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    ceil,
    col,
    count,
    explode,
    lit,
    regexp_replace,
    replace,
    row_number,
    sequence,
    size,
    split,
    substr,
    transform,
    url_decode,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from gaugebook.kernels import file_streams
from gaugebook.sources.storage import Folder
from gaugebook.sources.text_files import (
    is_hidden,
    escape_glob,
    empty_dataframe,
    read_lines,
)

# Of the codecs that Hadoop decompresses on read, only bzip2 is splittable.
_COMPRESSED_PATTERN = rf"\.({'|'.join(file_streams.CODECS)})\z"
_UNSPLITTABLE_PATTERN = rf"(?!\.bz2){_COMPRESSED_PATTERN}"

# Folder name that represents the root of the tree.
ROOT = "."


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``path`` and ``stored_bytes`` for every file without reading its contents."""
    return _sum_by_path(_all_file_sizes(_scan_binary_files(spark, folder)), folder)


def describe_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return the line count, uncompressed size and on-disk size of every file.

    Uncompressed files are counted per split. Compressed files are stream-decompressed, the only way to get their
    exact size. Both are read in the same stage, with tasks that Spark balances by input bytes.
    """
    scan_df = _scan_binary_files(spark, folder)
    is_compressed = col("_metadata.file_name").rlike(_COMPRESSED_PATTERN)
    uncompressed_bytes = when(
        ~col("uri").rlike(_COMPRESSED_PATTERN), col("stored_bytes")
    )
    stats_dfs = (
        _non_empty_file_sizes(scan_df.filter(is_compressed)).mapInArrow(
            file_streams.measure, file_streams.FILE_STATS_SCHEMA
        ),
        read_lines(spark, folder)
        .filter(~is_compressed)
        .selectExpr("_metadata.file_path AS uri", "1 AS line_count"),
        _all_file_sizes(scan_df).withColumn("text_bytes", uncompressed_bytes),
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), stats_dfs
    )
    return _sum_by_path(_sum_by_key(combined_df, col("uri")), folder)


def read_head_lines(spark: SparkSession, folder: str, num_lines: int) -> DataFrame:
    """Return ``path``, ``line_rank`` and the raw ``line`` for the first ``num_lines`` lines of each file."""
    heads_df = _non_empty_file_sizes(_scan_binary_files(spark, folder)).mapInArrow(
        partial(file_streams.heads, num_lines), file_streams.HEAD_LINES_SCHEMA
    )
    return heads_df.select(relative_path(Folder(spark, folder)), "line_rank", "line")


def read_glob_lines(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Return ``uri`` and ``line`` for files that match a glob or are under a matching folder, reading each once."""
    root = Folder(spark, folder)
    matches = {
        PurePosixPath(name) for name in root.matching(pattern) if not is_hidden(name)
    }
    paths = [
        f"{root.path}/{escape_glob(str(path))}"
        for path in sorted(matches)
        if matches.isdisjoint(path.parents)
    ]
    if not paths:
        return empty_dataframe(
            spark, StructType().add("uri", "string").add("line", "string")
        )
    return read_lines(spark, paths).select(
        col("_metadata.file_path").alias("uri"), "line"
    )


def folder_sizes(files: DataFrame) -> DataFrame:
    """Aggregate a file listing into recursive totals for each folder, including ``ROOT``."""
    path_parts = split("path", "/")
    depths = sequence(lit(0), size(path_parts) - 1)
    ancestors = transform(
        depths,
        lambda depth: when(depth == 0, ROOT).otherwise(
            array_join(F.slice(path_parts, 1, depth), "/")
        ),
    )
    return (
        files.withColumn("folder", explode(ancestors))
        .groupBy("folder")
        .agg(
            count("*").alias("file_count"),
            F.sum("stored_bytes").alias("total_bytes"),
            F.min("path").alias("first_path"),
            F.max("path").alias("last_path"),
        )
    )


def scan_splits(
    spark: SparkSession, folder: str, block_bytes: int | None = None
) -> DataFrame:
    """Return the input splits this session actually uses for each file, with their line counts.

    ``is_bottleneck`` flags files that span multiple storage blocks but are read by a single task.
    ``block_bytes`` defaults to the block size of the folder's file system.
    """
    root = Folder(spark, folder)
    splits_df = (
        read_lines(spark, folder)
        .groupBy(
            col("_metadata.file_path").alias("uri"),
            col("_metadata.file_size").alias("stored_bytes"),
            col("_metadata.file_block_start").alias("split_start"),
            col("_metadata.file_block_length").alias("split_bytes"),
        )
        .agg(count("*").alias("line_count"))
    )
    file_window = Window.partitionBy("uri")
    num_blocks = ceil(col("stored_bytes") / (block_bytes or root.block_bytes))
    is_splittable = ~col("uri").rlike(_UNSPLITTABLE_PATTERN)
    return splits_df.select(
        relative_path(root),
        row_number().over(file_window.orderBy("split_start")).alias("split_no"),
        "split_start",
        "split_bytes",
        "line_count",
        "stored_bytes",
        num_blocks.alias("storage_blocks"),
        count("*").over(file_window).alias("parallel_reads"),
        is_splittable.alias("is_splittable"),
        (~is_splittable & (num_blocks > 1)).alias("is_bottleneck"),
    )


def _scan_binary_files(spark: SparkSession, folder: str) -> DataFrame:
    return (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    )


def _non_empty_file_sizes(scan_df: DataFrame) -> DataFrame:
    """Return ``uri`` and ``stored_bytes`` for non-empty files without opening them."""
    return scan_df.selectExpr("_metadata.file_path AS uri", "length AS stored_bytes")


def _all_file_sizes(scan_df: DataFrame) -> DataFrame:
    # Scans skip empty files. Add them back so that truncated uploads show up in the listing.
    return _non_empty_file_sizes(scan_df).union(
        _file_names(scan_df).select("*", lit(0))
    )


def _sum_by_key(stats_df: DataFrame, key: Column) -> DataFrame:
    metric_cols = [name for name in stats_df.columns if name != "uri"]
    return stats_df.groupBy(key).agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in metric_cols)
    )


def _sum_by_path(stats_df: DataFrame, folder: str) -> DataFrame:
    """Sum file statistics by relative path, since scans and listings format the same ``uri`` differently."""
    return _sum_by_key(stats_df, relative_path(Folder(stats_df.sparkSession, folder)))


def _file_names(scan_df: DataFrame) -> DataFrame:
    """Return a scan's input files as a partitioned DataFrame, keeping Spark's file listing in the JVM."""
    spark = scan_df.sparkSession
    scala_context = scan_df.sparkSession.sparkContext._jsc.sc()
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    file_uris = spark._jvm.scala.Predef.genericWrapArray(
        scan_df._jdf.inputFiles()
    ).toList()
    uris_rdd = scala_context.parallelize(
        file_uris, scala_context.defaultParallelism(), string_encoder.clsTag()
    )
    return DataFrame(
        spark._jsparkSession.createDataset(uris_rdd, string_encoder).toDF(), spark
    )


def relative_path(root: Folder) -> Column:
    """Convert the ``uri`` column to a decoded path relative to ``root``."""
    abs_path = regexp_replace("uri", r"\A[^:/]+:(//[^/]*)?", "")
    rel_path = substr(abs_path, lit(len(root.uri_path) + 2))
    return url_decode(replace(rel_path, lit("+"), lit("%2B"))).alias("path")
