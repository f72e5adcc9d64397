"""Precipitation jobs. Values are in tenths of a millimetre."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, desc_nulls_last, isnotnull

from gaugebook.operators import rainfall
from gaugebook.operators.ranking import top_rows
from gaugebook.sources.archive import open_archive
from gaugebook.sources.csv_files import save_csv


def rainfall_by_country_year(
    spark: SparkSession, data_dir: str, output: str | None = None, files: int = 1
) -> DataFrame:
    """Save the mean of all rainfall readings per country and year as CSV, wettest first."""
    archive = open_archive(spark, data_dir)
    means = rainfall.named_country_year_means(
        archive.observations(), archive.stations(), archive.countries()
    )
    sort_order = [
        desc_nulls_last("average_rainfall"),
        "country_code",
        "country_name",
        "obs_year",
    ]
    return save_csv(means, archive.result_folder(output, "rainfall"), files, sort_order)


def wettest_country_years(
    spark: SparkSession, data_dir: str, count: int = 10
) -> DataFrame:
    """Find the country-years with the highest mean over all rainfall readings."""
    archive = open_archive(spark, data_dir)
    means = rainfall.country_year_means(
        archive.observations().filter(isnotnull("obs_value")), archive.stations()
    )
    return top_rows(
        means,
        [desc("average_rainfall"), "country_code", "obs_year"],
        count,
        "rain_rank",
    )


def rainfall_screened_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank countries by rainfall per year, excluding flagged, negative and duplicate values that would distort it."""
    archive = open_archive(spark, data_dir)
    return rainfall.rank_countries_by_screened_rainfall(
        archive.observations(), archive.stations()
    )


def longest_dry_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's longest run of consecutive dry days. A day with a missing value ends the run."""
    return rainfall.longest_dry_spells(open_archive(spark, data_dir).observations())


def wettest_five_days(spark: SparkSession, data_dir: str, days: int = 5) -> DataFrame:
    """Find the maximum five-day rainfall total per station and year, a common indicator of flood risk."""
    return rainfall.wettest_periods(open_archive(spark, data_dir).observations(), days)
