"""Climate summary jobs: means, anomalies and records. Temperatures are in tenths of a degree."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import month

from gaugebook.operators import climate
from gaugebook.operators.clipping import sigma_clipped_statistics
from gaugebook.operators.daily_values import filter_complete_readings, station_days
from gaugebook.operators.stations import get_station_sites
from gaugebook.schemas import CORE_ELEMENTS, TEMPERATURE_ELEMENTS
from gaugebook.sources.archive import open_archive


def station_day_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the observations to one row per station and day, with a column for each core element."""
    return station_days(open_archive(spark, data_dir).observations(), CORE_ELEMENTS)


def monthly_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean temperatures, total rainfall and observed day counts per station and month."""
    return climate.monthly_summary(open_archive(spark, data_dir).observations())


def country_temperature_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each country's daily series of mean minimum and maximum temperature."""
    archive = open_archive(spark, data_dir)
    return climate.country_series(archive.observations(), archive.stations())


def gridded_temperature_means(
    spark: SparkSession, data_dir: str, cell_degrees: int = 5
) -> DataFrame:
    """Average temperatures per global grid cell and year, weighting stations equally."""
    archive = open_archive(spark, data_dir)
    return climate.gridded_means(
        archive.observations(), get_station_sites(archive.stations()), cell_degrees
    )


def monthly_temperature_anomalies(
    spark: SparkSession, data_dir: str, min_days: int = 10, min_years: int = 2
) -> DataFrame:
    """Compute monthly maximum-temperature anomalies relative to each station's normal for that calendar month."""
    return climate.monthly_anomalies(
        open_archive(spark, data_dir).observations(), min_days, min_years
    )


def world_temperature_anomaly(
    spark: SparkSession,
    data_dir: str,
    cell_degrees: int = 5,
    min_days: int = 10,
    min_years: int = 2,
) -> DataFrame:
    """Build the hemispheric and global monthly series of maximum-temperature anomalies.

    Stations are averaged per grid cell and cells are weighted by area, so dense networks don't bias the result.
    """
    archive = open_archive(spark, data_dir)
    anomalies = climate.monthly_anomalies(archive.observations(), min_days, min_years)
    return climate.area_weighted_anomalies(
        anomalies, get_station_sites(archive.stations()), cell_degrees
    )


def yearly_climate_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's summer, ice, frost, wet and heavy-rain days and its tropical nights per year."""
    return climate.yearly_indices(open_archive(spark, data_dir).observations())


def heat_waves(
    spark: SparkSession,
    data_dir: str,
    percentile: int = 90,
    min_days: int = 3,
    min_history: int = 0,
) -> DataFrame:
    """Find runs of consecutive days that were unusually hot for their station and time of year.

    Each row includes the sample size of its percentile threshold. Months with fewer than ``min_history``
    daily values are excluded.
    """
    return climate.heat_waves(
        open_archive(spark, data_dir).observations(), percentile, min_days, min_history
    )


def country_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's most extreme value of every core element, with its station and date."""
    return climate.country_records(open_archive(spark, data_dir).observations())


def record_high_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the days on which a station broke its own record for maximum temperature."""
    return climate.record_highs(open_archive(spark, data_dir).observations())


def clipped_temperature_means(
    spark: SparkSession, data_dir: str, sigmas: int = 3
) -> DataFrame:
    """Compute sigma-clipped mean temperatures per station and calendar month, ignoring quality flags."""
    readings = filter_complete_readings(
        open_archive(spark, data_dir).observations(), TEMPERATURE_ELEMENTS
    )
    by_month = readings.withColumn("obs_month", month("obs_date"))
    return sigma_clipped_statistics(
        by_month, ["station_id", "element", "obs_month"], "obs_value", sigmas
    )
