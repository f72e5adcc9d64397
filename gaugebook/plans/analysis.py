"""End-to-end analysis of a raw delivery: six CSV output directories and the summary metrics."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count, count_if, expr, lit, when

from gaugebook.concurrency import run_concurrently
from gaugebook.functions.dates import month_start
from gaugebook.operators import matching
from gaugebook.operators.profiling import count_table_rows
from gaugebook.operators.quality import unpaired_mask
from gaugebook.plans import catalog, distances, exports, rainfall
from gaugebook.schemas import CORE_ELEMENTS, TEMPERATURE_ELEMENTS
from gaugebook.sources.archive import METADATA_FILES, TextArchive, ParquetArchive
from gaugebook.sources.daily import parse_daily
from gaugebook.sources.listing import list_files
from gaugebook.sources.store import save_table
from gaugebook.workspace import scratch_folder


def full_analysis_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    country: str = "NZ",
    files: int = 0,
) -> DataFrame:
    """Run the full analysis on a delivery's files and return the row count of each output directory.

    The text files are read once and staged as Parquet tables shared by all six steps. Each step overwrites its
    entire output directory, so reruns are idempotent, even over partially written output.
    ``files`` sets the file count of the country's distance and temperature exports; 0 derives it from the data size.
    """
    delivery = TextArchive(spark, data_dir)
    output = delivery.result_folder(output, "analysis")
    steps = {
        "stations": catalog.station_catalog_build,
        "countries": catalog.country_station_counts,
        "states": catalog.state_station_counts,
        "distances": partial(
            distances.country_distance_export, country=country, files=files
        ),
        "temperatures": partial(
            exports.country_temperature_export, country=country, files=files
        ),
        "rainfall": rainfall.rainfall_by_country_year,
    }
    with scratch_folder(spark, "analysis-tables") as staging_dir:
        _load_tables(delivery, ParquetArchive(spark, staging_dir), country)
        results = run_concurrently(
            spark,
            (
                partial(step, spark, staging_dir, f"{output}/{name}")
                for name, step in steps.items()
            ),
        )
    return count_table_rows(dict(zip(steps, results)), "output_name")


def analysis_figures_run(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = (2015, 2021),
    country: str = "NZ",
    sample_rows: int = 1000,
) -> DataFrame:
    """Return a delivery's size and count metrics as one row, computed in a single pass over its archive.

    Rows are counted for each of ``years`` and for the inclusive range they span. The sample is the first
    ``sample_rows`` lines of the file for the latest of those years.
    """
    delivery = TextArchive(spark, data_dir)
    with scratch_folder(spark, "analysis-tables") as staging_dir:
        tables = ParquetArchive(spark, staging_dir)
        run_concurrently(
            spark,
            (
                partial(_load_metadata, delivery, tables, name)
                for name in METADATA_FILES
            ),
        )
        status = matching.station_status(tables.stations(), tables.inventory())
        sample = matching.with_status(
            parse_daily(delivery.first_daily_lines(max(years), sample_rows)), status
        )
        metric_dfs = [
            _file_metrics(list_files(spark, data_dir)),
            catalog.metadata_row_counts(spark, staging_dir),
            catalog.station_census(spark, staging_dir),
            catalog.stations_with_all_core_elements(spark, staging_dir).selectExpr(
                "count(*) AS all_core_stations"
            ),
            catalog.stations_precipitation_only(spark, staging_dir).selectExpr(
                "count(*) AS precipitation_only_stations"
            ),
            sample.selectExpr(
                "count_if(NOT station_listed) AS sample_unknown_rows",
                "count_if(NOT station_covered) AS sample_uncovered_rows",
            ),
            _observation_metrics(
                delivery.observations(), tables.stations(), years, country
            ),
        ]
        metric_rows = run_concurrently(spark, (df.first for df in metric_dfs))
    metrics = {
        name: value or 0 for row in metric_rows for name, value in row.asDict().items()
    }
    return spark.range(1).select(
        *(lit(value).cast("long").alias(name) for name, value in metrics.items())
    )


def _file_metrics(files: DataFrame) -> DataFrame:
    is_daily = col("path").startswith("daily/")
    return files.agg(
        count_if(is_daily).alias("daily_files"),
        F.sum(when(~is_daily, col("stored_bytes"))).alias("metadata_bytes"),
        F.sum(when(is_daily, col("stored_bytes"))).alias("daily_bytes"),
        F.sum("stored_bytes").alias("total_bytes"),
    )


def _observation_metrics(
    observations: DataFrame, stations: DataFrame, years: Sequence[int], country: str
) -> DataFrame:
    """Compute all observation metrics, pre-aggregating temperatures per station and month and other rows as one group."""
    element = col("element")
    file_year = col("file_year")
    first_year = min(years)
    last_year = max(years)
    count_conditions = {
        **{f"rows_{year}": file_year == year for year in years},
        f"rows_{first_year}_{last_year}": file_year.between(first_year, last_year),
        "rows_all": lit(True),
        **{f"{name.lower()}_rows": element == name for name in CORE_ELEMENTS},
    }

    def when_temperature(column: Column) -> Column:
        return when(element.isin(*TEMPERATURE_ELEMENTS), column)

    group_keys = when_temperature(col("station_id")).alias(
        "station_id"
    ), when_temperature(month_start()).alias("month_start")
    monthly_counts = observations.groupBy(*group_keys).agg(
        *(
            count_if(condition).alias(name)
            for name, condition in count_conditions.items()
        ),
        count(when_temperature(element)).alias("temperatures"),
        bit_count(unpaired_mask()).alias("unpaired_days"),
    )
    station_row_counts = (
        stations.filter(col("station_id").startswith(country))
        .groupBy("station_id")
        .count()
    )
    return monthly_counts.join(station_row_counts, "station_id", "left").agg(
        *(F.sum(name).alias(name) for name in (*count_conditions, "unpaired_days")),
        expr("count(DISTINCT station_id) FILTER (WHERE unpaired_days > 0)").alias(
            "unpaired_stations"
        ),
        F.sum(col("temperatures") * col("count")).alias("extract_rows"),
        expr("count(DISTINCT year(month_start)) FILTER (WHERE count > 0)").alias(
            "extract_years"
        ),
    )


def _load_metadata(delivery: TextArchive, tables: ParquetArchive, name: str) -> None:
    save_table(delivery.metadata_lines(name), tables.location(name))


def _load_tables(delivery: TextArchive, tables: ParquetArchive, country: str) -> None:
    """Stage the metadata and only the observations that the analysis steps need."""
    is_exported = col("element").isin(*TEMPERATURE_ELEMENTS) & col(
        "station_id"
    ).startswith(country)
    observations = delivery.observations().filter(
        is_exported | (col("element") == "PRCP")
    )
    metadata_loaders = [
        partial(_load_metadata, delivery, tables, name) for name in METADATA_FILES
    ]
    run_concurrently(
        delivery.spark,
        [
            partial(save_table, observations, tables.location("observations")),
            *metadata_loaders,
        ],
    )
