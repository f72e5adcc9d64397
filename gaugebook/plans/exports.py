"""Jobs that export observations for downstream users and systems."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, year

from gaugebook import limits
from gaugebook.operators import inventory, matching
from gaugebook.schemas import CORE_ELEMENTS, READING_KEY
from gaugebook.sources.archive import open_archive
from gaugebook.sources.csv_files import number_across_files, save_csv
from gaugebook.sources.store import save_table
from gaugebook.sources.text_files import read_lines, write_lines
from gaugebook.workspace import materialize

# About 300 MB per file in the sorted export.
_ROWS_PER_FILE = 10_000_000


def country_temperature_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    country: str = "NZ",
    files: int = 1,
) -> DataFrame:
    """Save one country's minimum and maximum temperatures as CSV, with station coordinates.

    A single file suits a small country. For a large one, ``files=0`` derives the file count from the data size.
    """
    archive = open_archive(spark, data_dir)
    temperatures = matching.country_temperatures(
        archive.observations(), archive.stations_as_text(), country
    )
    return save_csv(temperatures, archive.result_folder(output, "temperatures"), files)


def country_temperature_export_check(
    spark: SparkSession, data_dir: str, output: str | None = None, country: str = "NZ"
) -> DataFrame:
    """Export a country's temperatures and return the output's row, year and text line counts for verification."""
    output = open_archive(spark, data_dir).result_folder(output, "temperatures")
    exported = country_temperature_export(spark, data_dir, output, country, files=0)
    counts = exported.agg(
        count("*").alias("row_count"),
        count_distinct(year("obs_date")).alias("year_count"),
    )
    return counts.withColumn(
        "written_lines", read_lines(spark, output).agg(count("*")).scalar()
    )


def sorted_archive_export(
    spark: SparkSession, data_dir: str, output: str | None = None, files: int = 0
) -> DataFrame:
    """Export the core observations as globally sorted CSV files, and return them with row numbers in file order.

    ``files`` defaults to one per ten million rows or to the session's task count, whichever is greater.
    """
    archive = open_archive(spark, data_dir)
    columns = [*READING_KEY, "obs_value"]
    core_readings = (
        archive.observations()
        .filter(col("element").isin(*CORE_ELEMENTS))
        .select(*columns)
    )
    files = files or max(
        core_readings.count() // _ROWS_PER_FILE + 1, limits.full_task_count(spark)
    )
    return number_across_files(
        save_csv(
            core_readings, archive.result_folder(output, "sorted"), files, columns
        ),
        "row_no",
    )


def observations_enriched(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save the observations as a table enriched with station name, location, country and state."""
    archive = open_archive(spark, data_dir)
    readings = archive.observations().select(*READING_KEY, "obs_value", "quality_flag")
    enriched = matching.enrich_with_station_metadata(
        readings, archive.stations(), archive.countries(), archive.states()
    )
    return save_table(enriched, archive.result_folder(output, "enriched"))


def inventory_rebuild(
    spark: SparkSession, data_dir: str, output: str | None = None, files: int = 0
) -> DataFrame:
    """Write a new fixed-width inventory derived from the archive's observations."""
    archive = open_archive(spark, data_dir)
    inventory_lines = materialize(
        inventory.rebuild_lines(archive.observations(), archive.stations_as_text())
    )
    write_lines(inventory_lines, archive.result_folder(output, "inventory"), files)
    return inventory_lines
