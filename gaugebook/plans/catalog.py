"""Jobs that parse, enrich, aggregate and validate station metadata."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit

from gaugebook.functions.text import country_code
from gaugebook.operators import inventory, stations
from gaugebook.operators.ranking import first_line_per_key
from gaugebook.schemas import CORE_ELEMENTS
from gaugebook.sources.archive import open_archive
from gaugebook.sources.csv_files import save_csv


def station_file_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the fixed-width station list into typed columns, one row per line, including malformed lines."""
    return open_archive(spark, data_dir).stations()


def inventory_file_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the fixed-width element inventory into typed columns, one row per line, including malformed lines."""
    return open_archive(spark, data_dir).inventory()


def metadata_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check a metadata load by counting the rows in each of the four sources and the stations without a WMO id."""
    archive = open_archive(spark, data_dir)
    stations_df = archive.stations()
    sources = {
        "station_rows": stations_df,
        "country_rows": archive.countries(),
        "state_rows": archive.states(),
        "inventory_rows": archive.inventory(),
        "stations_without_wmo_id": stations_df.filter("wmo_id = ''"),
    }
    source_tags = reduce(
        DataFrame.union,
        (df.select(lit(name).alias("source")) for name, df in sources.items()),
    )
    return source_tags.agg(
        *(count_if(col("source") == name).alias(name) for name in sources)
    )


def station_catalog_build(
    spark: SparkSession, data_dir: str, output: str | None = None, files: int = 4
) -> DataFrame:
    """Save the station catalog as CSV, with each row's country, state, active years and element counts."""
    archive = open_archive(spark, data_dir)
    catalog_df = stations.build_station_catalog(
        archive.stations_as_text(),
        archive.countries(),
        archive.states(),
        archive.inventory(),
    )
    return save_csv(catalog_df, archive.result_folder(output, "stations"), files)


def station_csv_round_trip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the station list as CSV and read it back, preserving empty strings, nulls and special characters in names."""
    archive = open_archive(spark, data_dir)
    enriched_df = stations.with_country_name(
        archive.stations(), first_line_per_key(archive.countries(), "code")
    )
    export_df = enriched_df.select(
        "line_no", "station_id", "state", "name", "wmo_id", "elevation", "country_name"
    )
    return save_csv(export_df, archive.result_folder(output, "station-list"))


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the inventory per station: its first and last active year, and the elements it records."""
    return inventory.summarize_coverage(open_archive(spark, data_dir).inventory())


def stations_with_all_core_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stations whose inventory contains all five core elements."""
    all_core_stations = inventory.stations_with_all_elements(
        open_archive(spark, data_dir).inventory(), CORE_ELEMENTS
    )
    return all_core_stations.withColumn(
        "core_element_count", lit(len(CORE_ELEMENTS)).cast("long")
    )


def stations_precipitation_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the stations whose inventory contains only PRCP."""
    prcp_only_stations = inventory.stations_with_only_element(
        open_archive(spark, data_dir).inventory(), "PRCP"
    )
    return prcp_only_stations.withColumnRenamed("lines", "prcp_lines")


def station_census(
    spark: SparkSession,
    data_dir: str,
    year: int = 2020,
    sovereign: str = "United States",
    sovereign_code: str = "US",
) -> DataFrame:
    """Count stations: in total, active in a year, per network, south of the equator and in a country's territories."""
    archive = open_archive(spark, data_dir)
    return stations.summarise_station_counts(
        archive.stations(),
        archive.inventory(),
        archive.countries(),
        year,
        sovereign,
        sovereign_code,
    )


def country_station_counts(
    spark: SparkSession, data_dir: str, output: str | None = None, files: int = 2
) -> DataFrame:
    """Save the country list as CSV with each country's station count, or null if it has no stations."""
    archive = open_archive(spark, data_dir)
    counts_by_country = stations.with_station_count(
        archive.countries(), archive.stations(), country_code()
    )
    return save_csv(
        counts_by_country, archive.result_folder(output, "countries"), files
    )


def state_station_counts(
    spark: SparkSession, data_dir: str, output: str | None = None, files: int = 2
) -> DataFrame:
    """Save the state list as CSV with each state's station count, or null if it has no stations."""
    archive = open_archive(spark, data_dir)
    counts_by_state = stations.with_station_count(
        archive.states(), archive.stations(), col("state")
    )
    return save_csv(counts_by_state, archive.result_folder(output, "states"), files)


def territory_station_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count territories and their stations per sovereign country."""
    archive = open_archive(spark, data_dir)
    return stations.count_territories(archive.countries(), archive.stations())


def active_stations_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, opened and closed stations per country and year."""
    archive = open_archive(spark, data_dir)
    return stations.activity_by_year(
        archive.stations().filter("station_id != ''"), archive.inventory()
    )


def station_metadata_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all validation errors in the station list: invalid ids, invalid coordinates and unmatched reference codes."""
    archive = open_archive(spark, data_dir)
    return stations.find_metadata_errors(
        archive.stations(), archive.countries(), archive.states(), archive.inventory()
    )
