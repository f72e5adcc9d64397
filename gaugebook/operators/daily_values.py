"""Deduplicate readings to one valid value per station, date and element.

A daily value is the day's maximum unflagged reading, or the minimum for TMIN. After deduplication, a
station's row count is bounded by its date range, regardless of how many readings it reported. This makes
it safe to partition a window by station.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, date_add, expr, isnotnull, isnull, posexplode

from gaugebook.functions.dates import month_start

_DAYS_OF_MONTH = range(1, 32)


def filter_complete_readings(
    observations: DataFrame, elements: Sequence[str]
) -> DataFrame:
    """Return readings of the given elements with a non-null station, date and value."""
    complete = observations.filter(
        "station_id IS NOT NULL AND obs_date IS NOT NULL AND obs_value IS NOT NULL"
    )
    return complete.filter(col("element").isin(*elements))


def filter_valid_readings(
    observations: DataFrame, elements: Sequence[str]
) -> DataFrame:
    """Return complete readings that were not flagged by a quality check."""
    return filter_complete_readings(observations, elements).filter(
        isnull("quality_flag")
    )


def max_per_day(value_expr: str, xor_mask: str = "0") -> Column:
    """Aggregate a month's rows into a 31-entry array of the maximum integer ``value_expr`` per ``day``, or null.

    Both arguments are SQL expressions. An ``xor_mask`` of -1 inverts all bits, which selects the minimum instead.
    """
    day_exprs = (
        f"max({value_expr} ^ {xor_mask}) FILTER (WHERE day = {day}) ^ {xor_mask}"
        for day in _DAYS_OF_MONTH
    )
    return expr(f"array({', '.join(day_exprs)})")


def station_months(observations: DataFrame, elements: Sequence[str]) -> DataFrame:
    """Return one row per station, element and ``month_start``, with 31 daily values in ``days`` (null if missing).

    Months are packed into arrays before the shuffle, which cuts shuffled rows about 30x when tasks read whole months.
    """
    return (
        filter_valid_readings(observations, elements)
        .selectExpr("*", "day(obs_date) AS day", "IF(element = 'TMIN', -1, 0) AS flip")
        .groupBy("station_id", "element", "flip", month_start())
        .agg(max_per_day("obs_value", "flip").alias("days"))
        .drop("flip")
    )


def unpack_months(months: DataFrame) -> DataFrame:
    """Explode ``month_start`` and ``days`` into one row per non-null daily value, with ``obs_date`` and ``value``."""
    passthrough_columns = [
        name for name in months.columns if name not in ("month_start", "days")
    ]
    return (
        months.select("*", posexplode("days").alias("offset", "value"))
        .filter(isnotnull("value"))
        .select(
            *passthrough_columns,
            date_add("month_start", "offset").alias("obs_date"),
            "value",
        )
    )


def daily_values(observations: DataFrame, elements: Sequence[str]) -> DataFrame:
    """Return daily values in long format: ``station_id``, ``element``, ``obs_date`` and ``value``."""
    return unpack_months(station_months(observations, elements))


def element_value(element: str) -> Column:
    """Return the daily value for rows of the given element, and null otherwise."""
    return expr(f"IF(element = '{element}', value, NULL)")


def daily_series(observations: DataFrame, element: str) -> DataFrame:
    """Return one element's daily values, partitioned by station for window functions.

    Values are shuffled as monthly arrays and exploded afterwards.
    """
    return unpack_months(
        station_months(observations, [element])
        .drop("element")
        .repartition("station_id")
    )


def station_days(observations: DataFrame, elements: Sequence[str]) -> DataFrame:
    """Pivot daily values to one row per station and date, using lowercase element names as columns."""

    def aggregate_element(element: str) -> Column:
        agg_function = "min" if element == "TMIN" else "max"
        return expr(
            f"{agg_function}(obs_value) FILTER (WHERE element = '{element}')"
        ).alias(element.lower())

    return (
        filter_valid_readings(observations, elements)
        .groupBy("station_id", "obs_date")
        .agg(*map(aggregate_element, elements))
    )
