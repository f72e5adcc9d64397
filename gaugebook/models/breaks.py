"""Detect and correct breakpoints (persistent level shifts) in a station's monthly temperatures.

Weather and climate change affect a whole region, while a relocation or new instrument affects one station. Each
month's anomaly is therefore compared with the neighbours' median anomaly, which is robust to a shift at any one
neighbour. A breakpoint is a peak in the two-sample t statistic between the departures before and after a month
(a moving-sum test, following Eichinger and Kirch, 2018), so multiple breakpoints are detected in a single pass.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    desc,
    expr,
    greatest,
    lag,
    least,
    lit,
    max_by,
    sqrt,
    when,
    zeroifnull,
)

from gaugebook.functions.dates import month_start, obs_year
from gaugebook.operators.daily_values import daily_values
from gaugebook.operators.neighbours import to_site_points, median_of_neighbours
from gaugebook.operators.patches import merge_equivalent_points
from gaugebook.schemas import TEMPERATURE_ELEMENTS
from gaugebook.workspace import materialize

_SERIES_KEY = ["station_id", "element"]
_MONTH_KEY = [*_SERIES_KEY, "month_start"]

# Minimum daily values to compare a month, and minimum neighbours for the median to tolerate a shift at one of them.
_MIN_DAYS = 15
_MIN_NEIGHBOURS = 3

# Window size on each side of a breakpoint, and the minimum size allowed at the ends of a series.
_WINDOW_MONTHS = 24
_MIN_MONTHS = 12


def homogenise(
    observations: DataFrame,
    sites: DataFrame,
    radius_km: float,
    min_jump: float,
    min_score: float,
) -> DataFrame:
    """Return monthly TMAX and TMIN means, with ``adjusted_value`` aligned to the level after the last breakpoint.

    ``break_size`` and ``break_score`` are set on the first month at a new level. ``neighbour_count`` is the number
    of other sites within the radius that have an anomaly in that month. A month has no anomaly and a count of 0 if
    its ``day_count`` is too low or no other year has enough data for that calendar month. It is still adjusted for
    later breakpoints.
    """
    monthly = materialize(
        daily_values(observations, TEMPERATURE_ELEMENTS)
        .groupBy(*_SERIES_KEY, month_start())
        .agg(avg("value").alias("mean_value"), count("*").alias("day_count"))
    )
    departures = materialize(
        _compute_departures(
            monthly.filter(col("day_count") >= _MIN_DAYS), sites, radius_km
        )
    )
    breaks = _detect_breakpoints(
        departures.filter(col("neighbour_count") >= _MIN_NEIGHBOURS),
        min_jump,
        min_score,
    )
    w_later = (
        Window.partitionBy(*_SERIES_KEY)
        .orderBy(desc("month_start"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        monthly.join(departures.drop("departure"), _MONTH_KEY, "left")
        .join(breaks, _MONTH_KEY, "left")
        .fillna(0, ["neighbour_count"])
        .withColumn("adjustment", zeroifnull(F.sum("break_size").over(w_later)))
        .withColumn("adjusted_value", col("mean_value") + col("adjustment"))
    )


def _compute_departures(
    monthly: DataFrame, sites: DataFrame, radius_km: float
) -> DataFrame:
    """Compute each month's ``departure``: its anomaly minus the neighbours' median anomaly."""
    w_calendar_month = Window.partitionBy(*_SERIES_KEY, F.month("month_start"))
    anomaly = F.round(col("mean_value") - avg("mean_value").over(w_calendar_month))
    pivot_sql = ", ".join(
        f"max(anomaly) FILTER (WHERE month(month_start) = {month})"
        for month in range(1, 13)
    )
    anomalies_by_year = (
        monthly.withColumns(
            {"anomaly": anomaly, "normal_years": count("*").over(w_calendar_month)}
        )
        .filter("normal_years > 1")
        .groupBy(*_SERIES_KEY, obs_year("month_start"))
        .agg(expr(f"array({pivot_sql})").alias("anomalies"))
    )
    points = merge_equivalent_points(
        to_site_points(anomalies_by_year, sites), radius_km
    )
    return median_of_neighbours(
        points, "anomalies", ["element", "obs_year"], radius_km
    ).selectExpr(
        *_SERIES_KEY,
        "make_date(obs_year, offset + 1, 1) AS month_start",
        "neighbour_count",
        "value - neighbour_median AS departure",
    )


def _detect_breakpoints(
    departures: DataFrame, min_jump: float, min_score: float
) -> DataFrame:
    w_series = Window.partitionBy(*_SERIES_KEY).orderBy("month_start")
    w_before = w_series.rowsBetween(-_WINDOW_MONTHS, -1)
    w_after = w_series.rowsBetween(0, _WINDOW_MONTHS - 1)
    w_unbounded = w_series.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    months_before = count("*").over(w_before)
    months_after = count("*").over(w_after)

    # Estimate noise from first differences, as a breakpoint affects only one of them. Floor it at the rounding unit.
    noise = greatest(avg("change").over(w_unbounded) * math.sqrt(math.pi) / 2, lit(1.0))
    jump = avg("departure").over(w_after) - avg("departure").over(w_before)
    score = (
        F.abs(jump)
        / noise
        * sqrt(months_before * months_after / (months_before + months_after))
    )
    peak_month = max_by("month_start", "score").over(
        w_series.rowsBetween(1 - _WINDOW_MONTHS, _WINDOW_MONTHS - 1)
    )
    is_break = (
        (peak_month == col("month_start"))
        & (col("score") >= min_score)
        & (F.abs("jump") >= min_jump)
    )
    return (
        departures.withColumn(
            "change", F.abs(col("departure") - lag("departure").over(w_series))
        )
        .withColumns(
            {
                "jump": jump,
                "score": when(least(months_before, months_after) >= _MIN_MONTHS, score),
            }
        )
        .withColumn("is_break", is_break)
        .filter("is_break")
        .selectExpr(*_MONTH_KEY, "jump AS break_size", "score AS break_score")
    )
