"""Read tables from a corpus directory."""

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read all columns of ``<name>.parquet`` from ``data_dir``, on any file system Spark supports."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
