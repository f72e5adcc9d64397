"""Summarize the element inventory per station and reconcile it with the archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    bool_and,
    bool_or,
    col,
    collect_list,
    count,
    expr,
    isnull,
    length,
    lit,
    sort_array,
    when,
    year,
)

from gaugebook.functions.dates import format_year
from gaugebook.operators.ranking import first_line_per_key
from gaugebook.schemas import CORE_ELEMENTS
from gaugebook.sources.fixed_width import INVENTORY_LAYOUT, format_fixed_width

_SERIES_KEY = ["station_id", "element"]


def listed_periods(inventory: DataFrame) -> DataFrame:
    """Return the first and last year listed in the inventory for each station and element."""
    return inventory.groupBy(*_SERIES_KEY).agg(
        F.min("first_year").alias("listed_first"),
        F.max("last_year").alias("listed_last"),
    )


def observed_periods(observations: DataFrame) -> DataFrame:
    """Return the first and last year with observations for each station and element."""
    return (
        observations.filter(
            "station_id IS NOT NULL AND element IS NOT NULL AND obs_date IS NOT NULL"
        )
        .groupBy(*_SERIES_KEY)
        .agg(
            year(F.min("obs_date")).alias("observed_first"),
            year(F.max("obs_date")).alias("observed_last"),
        )
    )


def active_years(inventory: DataFrame) -> DataFrame:
    """Return each station's ``start_year`` and ``end_year`` across all its elements."""
    year_bounds = F.min("first_year").alias("start_year"), F.max("last_year").alias(
        "end_year"
    )
    return inventory.groupBy("station_id").agg(*year_bounds)


def summarize_coverage(inventory: DataFrame) -> DataFrame:
    """Summarize each station's active years and elements. ``core_element_count`` is null rather than 0."""
    return (
        listed_periods(inventory)
        .groupBy("station_id")
        .agg(
            F.min("listed_first").alias("start_year"),
            F.max("listed_last").alias("end_year"),
            sort_array(collect_list("element")).alias("elements"),
            count("*").alias("element_count"),
            F.sum(when(col("element").isin(*CORE_ELEMENTS), 1)).alias(
                "core_element_count"
            ),
        )
    )


def stations_with_all_elements(
    inventory: DataFrame, elements: tuple[str, ...]
) -> DataFrame:
    """Return the IDs of stations that have an inventory entry for every given element."""
    presence_flags = [bool_or(col("element") == element) for element in elements]
    return (
        inventory.filter(col("element").isin(*elements))
        .groupBy("station_id")
        .agg(array_min(array(*presence_flags)).alias("has_all"))
        .filter("has_all")
        .select("station_id")
    )


def stations_with_only_element(inventory: DataFrame, element: str) -> DataFrame:
    """Return stations that list only the given element, with their inventory entry count in ``lines``."""
    return (
        inventory.groupBy("station_id")
        .agg(
            count("*").alias("lines"),
            bool_and(col("element") == element).alias("has_no_other"),
        )
        .filter("has_no_other")
        .select("station_id", "lines")
    )


def reconcile_periods(inventory: DataFrame, observations: DataFrame) -> DataFrame:
    """Join listed and observed periods, with a ``status`` showing whether the listed period covers the observed one."""
    status = (
        when(isnull("observed_first"), "not_observed")
        .when(isnull("is_listed"), "not_listed")
        .when(
            expr("listed_first <= observed_first AND observed_last <= listed_last"),
            "covered",
        )
        .otherwise("outside")
    )
    listed = listed_periods(
        inventory.filter("station_id != '' AND element != ''")
    ).withColumn("is_listed", lit(True))
    return (
        listed.join(observed_periods(observations), _SERIES_KEY, "full")
        .withColumn("status", status)
        .drop("is_listed")
    )


def rebuild_lines(observations: DataFrame, stations_as_text: DataFrame) -> DataFrame:
    """Build a fixed-width inventory ``line`` for each listed station and each four-character element it reported."""
    unique_stations = first_line_per_key(
        stations_as_text.filter("station_id != ''"), "station_id"
    )
    return (
        observed_periods(observations.filter(length("element") == 4))
        .join(
            unique_stations.select("station_id", "latitude", "longitude"), "station_id"
        )
        .withColumns(
            {
                "first_year": format_year("observed_first"),
                "last_year": format_year("observed_last"),
            }
        )
        .select(
            *_SERIES_KEY,
            col("observed_first").alias("first_year"),
            col("observed_last").alias("last_year"),
            format_fixed_width(INVENTORY_LAYOUT).alias("line"),
        )
    )
