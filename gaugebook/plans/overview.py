"""Exploratory profiling jobs for a large archive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from gaugebook.operators import profiling
from gaugebook.schemas import CORE_ELEMENTS
from gaugebook.sources.archive import open_archive


def core_element_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the observations for each of the five core elements."""
    core_readings = (
        open_archive(spark, data_dir)
        .observations()
        .filter(col("element").isin(*CORE_ELEMENTS))
    )
    return core_readings.groupBy("element").agg(count("*").alias("observation_count"))


def approx_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct station counts per core element and file year, with totals over both dimensions."""
    return profiling.estimate_distinct_stations(
        open_archive(spark, data_dir).observations()
    )


def approx_value_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (5, 50, 95)
) -> DataFrame:
    """Compute value quantiles per core element and country.

    Readings are low-cardinality integers, so counting each value is exact and faster than a quantile sketch.
    """
    return profiling.value_quantiles(
        open_archive(spark, data_dir).observations(), percents
    )


def approx_busiest_stations(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find stations that contribute a disproportionate share of the rows and so dominate unweighted averages.

    The counts are exact: with partial aggregation before the shuffle, they cost no more than a sketch.
    """
    top_stations = profiling.heavy_hitters(
        open_archive(spark, data_dir).observations(), "station_id", share
    )
    return top_stations.withColumnRenamed("rows", "approx_rows")


def stratified_observation_sample(
    spark: SparkSession, data_dir: str, rows: int = 1000, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample from each yearly file, which is more representative than its first rows."""
    return profiling.sample_per_group(
        open_archive(spark, data_dir).observations(), ["file_year"], rows, seed
    )
