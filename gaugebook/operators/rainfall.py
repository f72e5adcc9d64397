"""Rainfall per country and year, dry spells and wet periods."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, desc, expr, lag, rank

from gaugebook.functions.dates import obs_year, format_year
from gaugebook.functions.text import country_code
from gaugebook.operators.daily_values import (
    filter_complete_readings,
    daily_series,
    daily_values,
)
from gaugebook.operators.ranking import top_per_group
from gaugebook.operators.runs import group_consecutive_days
from gaugebook.operators.stations import distinct_station_ids


def country_year_means(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Average all PRCP rows per country and year, grouping unlisted stations under a null country.

    Each row is weighted by how often its station appears in the station list. Rows are pre-aggregated per station
    and year before the join, so raw observations are never shuffled and a hot station contributes one row per year.
    """
    station_totals = (
        observations.filter("element = 'PRCP'")
        .groupBy("station_id", obs_year())
        .agg(F.sum("obs_value").alias("total"), count("obs_value").alias("readings"))
    )
    station_weights = (
        stations.groupBy("station_id")
        .agg(count("*").alias("lines"))
        .select("*", country_code())
    )
    return (
        station_totals.join(station_weights, "station_id", "left")
        .fillna(1, ["lines"])
        .groupBy("country_code", format_year("obs_year").alias("obs_year"))
        .agg(
            expr("try_divide(sum(total * lines), sum(readings * lines))").alias(
                "average_rainfall"
            )
        )
    )


def named_country_year_means(
    observations: DataFrame, stations: DataFrame, countries: DataFrame
) -> DataFrame:
    """Add country names to ``country_year_means``, producing one row for each distinct name of a country code."""
    country_names = countries.selectExpr(
        "code AS country_code", "name AS country_name"
    ).distinct()
    means = country_year_means(observations, stations).join(
        country_names, "country_code", "left"
    )
    return means.select("country_code", "country_name", "obs_year", "average_rainfall")


def country_year_totals(observations: DataFrame) -> DataFrame:
    """Count, sum and average the complete PRCP rows per year and country prefix, including unlisted ones."""
    return (
        filter_complete_readings(observations, ["PRCP"])
        .groupBy(country_code(), obs_year())
        .agg(count("*").alias("value_count"), F.sum("obs_value").alias("value_sum"))
        .withColumn("average_rainfall", col("value_sum") / col("value_count"))
    )


def rank_countries_by_screened_rainfall(
    observations: DataFrame, stations: DataFrame
) -> DataFrame:
    """Rank countries per year by the mean non-negative daily PRCP value of their listed stations."""
    return (
        daily_values(observations, ["PRCP"])
        .filter("value >= 0")
        .groupBy("station_id", obs_year())
        .agg(count("*").alias("days"), F.sum("value").alias("total"))
        .join(distinct_station_ids(stations), "station_id")
        .groupBy("obs_year", country_code())
        .agg(
            F.sum("days").alias("station_days"),
            (F.sum("total") / F.sum("days")).alias("average_rainfall"),
        )
        .withColumn(
            "rain_rank",
            rank().over(
                Window.partitionBy("obs_year").orderBy(desc("average_rainfall"))
            ),
        )
    )


def longest_dry_spells(observations: DataFrame) -> DataFrame:
    """Return each station's longest run of consecutive days with zero PRCP, choosing the earliest on ties."""
    dry_spells = group_consecutive_days(
        daily_series(observations, "PRCP").filter("value = 0")
    )
    longest_spells = top_per_group(
        dry_spells, ["station_id"], [desc("days"), "first_date"], 1
    )
    return longest_spells.selectExpr(
        "station_id",
        "first_date AS spell_start",
        "last_date AS spell_end",
        "days AS dry_days",
    )


def wettest_periods(observations: DataFrame, window_days: int) -> DataFrame:
    """Return the highest rolling ``window_days`` total per station and year, excluding windows with missing days."""
    date_window = Window.partitionBy("station_id").orderBy("obs_date")
    periods = daily_series(observations, "PRCP").select(
        "station_id",
        obs_year(),
        F.sum("value")
        .over(date_window.rowsBetween(1 - window_days, 0))
        .alias("total_prcp"),
        col("obs_date").alias("end_date"),
        lag("obs_date", window_days - 1).over(date_window).alias("start_date"),
    )
    complete_periods = periods.filter(
        datediff("end_date", "start_date") == window_days - 1
    ).drop("start_date")
    return top_per_group(
        complete_periods,
        ["station_id", "obs_year"],
        [desc("total_prcp"), "end_date"],
        1,
    ).drop("rank")
