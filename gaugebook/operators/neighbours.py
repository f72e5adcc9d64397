"""Compare each site's values with those of all sites within a radius for the same period.

The distance join runs on monthly rows, with the month as a join key. Distances are therefore computed once per
month rather than per day, and sites whose records don't overlap are never paired. The neighbour search runs
once per location, regardless of how many sites share it.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    col,
    collect_list,
    count,
    date_add,
    dayofmonth,
    expr,
    get,
    greatest,
    inline,
    isnotnull,
    lit,
    posexplode,
    struct,
)

from gaugebook.functions.dates import month_start
from gaugebook.functions.masks import day_bit, each_date, bitmask_agg, clear_bits
from gaugebook.operators.daily_values import (
    max_per_day,
    station_months,
    filter_valid_readings,
)
from gaugebook.operators.grid import (
    CELL_BLOCK_COLUMNS,
    LOCATION_COLUMNS,
    POINT_COLUMNS,
    to_points,
    join_neighbourhoods,
    join_within_radius,
)
from gaugebook.operators.grouping import regroup
from gaugebook.operators.histograms import value_at_rank, with_cumulative_counts
from gaugebook.operators.joins import lookup_join
from gaugebook.operators.patches import merge_equivalent_points
from gaugebook.schemas import TEMPERATURE_ELEMENTS
from gaugebook.workspace import materialize

_MIN_WEIGHTING_DISTANCE_KM = 1.0


def to_site_points(df: DataFrame, sites: DataFrame) -> DataFrame:
    """Join rows to site locations and materialize them as points. Rows per station must be bounded by the calendar."""
    return materialize(
        to_points(df.join(sites.select("station_id", *LOCATION_COLUMNS), "station_id"))
    )


def daily_medians(
    observations: DataFrame, sites: DataFrame, element: str, radius_km: float
) -> DataFrame:
    """Return each site's daily ``value`` with the ``neighbour_count`` and ``neighbour_median`` of other nearby sites."""
    monthly_points = to_site_points(
        station_months(observations, [element]).drop("element"), sites
    )
    return median_of_neighbours(
        merge_equivalent_points(monthly_points, radius_km),
        "days",
        ["month_start"],
        radius_km,
    ).selectExpr(
        "station_id",
        "date_add(month_start, offset) AS obs_date",
        "value",
        "neighbour_count",
        "neighbour_median",
    )


def median_of_neighbours(
    points: DataFrame, series_column: str, keys: Sequence[str], radius_km: float
) -> DataFrame:
    """Compute the element-wise median of the array ``series_column`` over each point's neighbours with equal ``keys``.

    Returns ``offset``, ``value``, ``neighbour_count`` and ``neighbour_median`` for every non-null entry that has
    a neighbour. Co-located sites share one histogram that includes them all. Each site then excludes its own
    value, which shifts the remaining values at or above it down by one rank.
    Histogram size grows with the pair count, so each is built and consumed in the task that finds its location's neighbours.
    """
    locations = points.groupBy(*POINT_COLUMNS, *keys).agg(
        (count("*") > 1).alias("is_shared")
    )
    histogram_keys = [
        *LOCATION_COLUMNS,
        *keys,
        "offset",
        "is_shared",
        *CELL_BLOCK_COLUMNS,
    ]
    histograms = (
        join_neighbourhoods(
            locations,
            points.select(*POINT_COLUMNS, *keys, series_column),
            radius_km,
            keys,
        )
        .select("*", _explode_other_series(series_column))
        .filter(isnotnull("other_value"))
        .filter(
            "is_shared OR latitude != other_latitude OR longitude != other_longitude"
        )
        .groupBy(*histogram_keys, "other_value")
        .agg(count("*").alias("rows"))
    )
    median_ranks = {
        "lower": expr("(neighbour_count + 1) div 2"),
        "upper": expr("neighbour_count div 2 + 1"),
    }
    median_candidates = (
        with_cumulative_counts(histograms, histogram_keys, ["other_value"])
        .withColumn("neighbour_count", expr("all_rows - int(is_shared)"))
        .groupBy(*histogram_keys, "neighbour_count")
        .agg(
            *(
                value_at_rank("other_value", rank).alias(name)
                for name, rank in median_ranks.items()
            ),
            *(
                value_at_rank("other_value", rank + 1).alias(f"after_{name}")
                for name, rank in median_ranks.items()
            ),
        )
        .drop(*CELL_BLOCK_COLUMNS)
    )
    lower, upper = (
        expr(f"double(IF(is_shared AND value <= {name}, after_{name}, {name}))")
        for name in median_ranks
    )
    entries = collect_list(
        struct(*median_candidates.drop(*LOCATION_COLUMNS, *keys).columns)
    ).alias("entries")
    entries_by_location = (
        regroup(median_candidates, *LOCATION_COLUMNS, *keys).agg(entries).drop("_group")
    )
    return (
        lookup_join(points, entries_by_location, [*LOCATION_COLUMNS, *keys], "inner")
        .select("*", inline("entries"))
        .withColumn("value", get(series_column, "offset"))
        .filter(isnotnull("value"))
        .withColumn("neighbour_median", (lower + upper) / 2)
        .select(
            "station_id",
            *keys,
            "offset",
            "value",
            "neighbour_count",
            "neighbour_median",
        )
    )


def interpolate_missing_maximum(
    observations: DataFrame, sites: DataFrame, radius_km: float
) -> DataFrame:
    """Estimate TMAX from neighbours for site-days with only a TMIN, using inverse distance weighting (power 2)."""
    is_tmax = col("element") == "TMAX"
    readings = filter_valid_readings(observations, TEMPERATURE_ELEMENTS).withColumn(
        "day", dayofmonth("obs_date")
    )
    monthly_tmax = readings.groupBy("station_id", month_start()).agg(
        max_per_day("IF(element = 'TMAX', obs_value, NULL)").alias("days"),
        clear_bits(
            bitmask_agg(day_bit(), ~is_tmax), bitmask_agg(day_bit(), is_tmax)
        ).alias("missing"),
    )
    monthly_points = to_site_points(monthly_tmax, sites)
    incomplete_months = monthly_points.filter("missing != 0")
    locations = incomplete_months.groupBy(*POINT_COLUMNS, "month_start").agg(
        bit_or("missing").alias("missing")
    )
    weight = 1 / F.pow(greatest("distance_km", lit(_MIN_WEIGHTING_DISTANCE_KM)), 2)
    estimates = (
        _join_nearby_entries(
            locations, monthly_points, "days", ["month_start"], radius_km
        )
        .filter(bit_get("missing", "offset") == 1)
        .groupBy(*LOCATION_COLUMNS, date_add("month_start", "offset").alias("obs_date"))
        .agg(
            count("*").alias("neighbour_count"),
            (F.sum(weight * col("other_value")) / F.sum(weight)).alias(
                "estimated_tmax"
            ),
        )
    )
    return (
        each_date(incomplete_months, col("missing"))
        .join(estimates, [*LOCATION_COLUMNS, "obs_date"], "left")
        .select("station_id", "obs_date", "neighbour_count", "estimated_tmax")
        .fillna(0, ["neighbour_count"])
    )


def neighbour_correlations(
    observations: DataFrame,
    sites: DataFrame,
    element: str,
    radius_km: float,
    min_days: int,
) -> DataFrame:
    """Compute the Pearson correlation of each pair of nearby sites over their common dates; null if either is constant."""
    monthly_points = to_site_points(
        station_months(observations, [element]).drop("element"), sites
    )
    correlation = "try_divide(covar_pop(value, other_value), sqrt(var_pop(value) * var_pop(other_value)))"
    return (
        join_within_radius(monthly_points, monthly_points, radius_km, ["month_start"])
        .filter("station_id < other_station_id")
        .select("*", _explode_other_series("days"))
        .withColumn("value", get("days", "offset"))
        .filter("value IS NOT NULL AND other_value IS NOT NULL")
        .groupBy(col("station_id").alias("id1"), col("other_station_id").alias("id2"))
        .agg(
            F.min("distance_km").alias("distance_km"),
            count("*").alias("common_days"),
            expr(correlation).alias("correlation"),
        )
        .filter(col("common_days") >= min_days)
    )


def _join_nearby_entries(
    locations: DataFrame,
    points: DataFrame,
    series_column: str,
    keys: Sequence[str],
    radius_km: float,
) -> DataFrame:
    """Join each location to the non-null ``series_column`` entries of the points within ``radius_km``."""
    pairs = join_within_radius(
        locations, points.select(*POINT_COLUMNS, *keys, series_column), radius_km, keys
    )
    return pairs.select("*", _explode_other_series(series_column)).filter(
        isnotnull("other_value")
    )


def _explode_other_series(series_column: str) -> Column:
    return posexplode(f"other_{series_column}").alias("offset", "other_value")
