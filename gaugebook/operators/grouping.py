"""Grouping for list aggregations such as ``collect_list``."""

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import xxhash64


def regroup(df: DataFrame, *keys: str) -> GroupedData:
    """Group a pre-aggregated DataFrame that has a bounded number of rows per key.

    List aggregations do not benefit from a map-side combine, so it is skipped. Spark sorts the rows to build the
    lists, and sorting by a hash is much faster than sorting by station IDs, which mostly share a prefix.
    The hash is kept in the result as ``_group``.
    """
    return (
        df.withColumn("_group", xxhash64(*keys))
        .repartition("_group")
        .groupBy("_group", *keys)
    )
