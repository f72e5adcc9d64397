"""Jobs that validate or impute a station's readings using nearby stations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from gaugebook.operators import neighbours
from gaugebook.operators.stations import get_station_sites
from gaugebook.sources.archive import open_archive


def neighbour_temperature_check(
    spark: SparkSession,
    data_dir: str,
    radius_km: float = 50.0,
    min_neighbours: int = 3,
    tolerance: int = 80,
) -> DataFrame:
    """Flag daily maximum temperatures that differ from the median of nearby stations by more than ``tolerance``."""
    archive = open_archive(spark, data_dir)
    return (
        neighbours.daily_medians(
            archive.observations(),
            get_station_sites(archive.stations()),
            "TMAX",
            radius_km,
        )
        .filter(col("neighbour_count") >= min_neighbours)
        .withColumnRenamed("value", "tmax")
        .withColumn(
            "is_suspect", F.abs(col("tmax") - col("neighbour_median")) > tolerance
        )
    )


def missing_tmax_interpolation(
    spark: SparkSession, data_dir: str, radius_km: float = 50.0
) -> DataFrame:
    """Interpolate the maximum temperature from nearby stations for days that have only a minimum."""
    archive = open_archive(spark, data_dir)
    return neighbours.interpolate_missing_maximum(
        archive.observations(), get_station_sites(archive.stations()), radius_km
    )


def neighbour_rainfall_correlation(
    spark: SparkSession, data_dir: str, radius_km: float = 50.0, min_days: int = 30
) -> DataFrame:
    """Correlate daily rainfall between nearby stations, to find redundant or faulty gauges."""
    archive = open_archive(spark, data_dir)
    sites = get_station_sites(archive.stations())
    return neighbours.neighbour_correlations(
        archive.observations(), sites, "PRCP", radius_km, min_days
    )
