"""Data quality jobs that measure the completeness and consistency of observations."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, count, zeroifnull

from gaugebook.operators import inventory, matching, quality
from gaugebook.sources.archive import open_archive


def observation_station_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per yearly file, the observations whose station is unlisted or has no inventory."""
    archive = open_archive(spark, data_dir)
    status = matching.station_status(archive.stations(), archive.inventory())
    return matching.count_unmatched(archive.observations(), status)


def unmatched_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the observations that have no matching metadata, with the reason for each."""
    archive = open_archive(spark, data_dir)
    return matching.find_unmatched(
        archive.observations(),
        matching.station_status(archive.stations(), archive.inventory()),
    )


def inventory_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile inventory year ranges with the observed years for each station and element."""
    archive = open_archive(spark, data_dir)
    return inventory.reconcile_periods(archive.inventory(), archive.observations())


def observation_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate observations by station, date and element, flagging conflicting duplicates."""
    return quality.deduplicate(open_archive(spark, data_dir).observation_table())


def tmin_without_tmax_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the station-days with a minimum temperature but no maximum, and the affected stations."""
    return (
        quality.find_unpaired_months(open_archive(spark, data_dir).observations())
        .filter("unpaired != 0")
        .groupBy("station_id")
        .agg(F.sum(bit_count("unpaired")).alias("days"))
        .agg(
            zeroifnull(F.sum("days")).alias("unpaired_days"),
            count("station_id").alias("station_count"),
        )
    )


def tmin_without_tmax_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each station-day with a minimum temperature but no maximum, along with what was reported that day."""
    return quality.unpaired_days(open_archive(spark, data_dir).observations())


def tmin_above_tmax_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the station-days whose minimum temperature exceeds the maximum, and report whether each was flagged."""
    return quality.find_inverted_days(open_archive(spark, data_dir).observations())


def source_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged, incomplete and late-arriving rows per data source and yearly file."""
    return quality.supplier_profile(open_archive(spark, data_dir).observations())


def station_year_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the share of each year with usable values, per station and core element."""
    return quality.compute_completeness(open_archive(spark, data_dir).observations())


def reporting_gaps(spark: SparkSession, data_dir: str, min_days: int = 7) -> DataFrame:
    """Find each station's outages: consecutive days without observations between two reporting dates."""
    return quality.find_outages(open_archive(spark, data_dir).observations(), min_days)
