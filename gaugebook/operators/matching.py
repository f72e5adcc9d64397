"""Join observations to station metadata on exact station id. The key is skewed: one station may have a third of the rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, expr, when

from gaugebook.operators.joins import lookup_join
from gaugebook.operators.ranking import first_line_per_key
from gaugebook.operators.stations import with_country_name, with_state_name
from gaugebook.schemas import TEMPERATURE_ELEMENTS

_STATUS_COLUMNS = ["station_listed", "station_covered"]


def station_status(stations: DataFrame, inventory: DataFrame) -> DataFrame:
    """Return one row per listed station id, with ``station_covered`` set if it is also in the inventory."""
    station_ids = stations.selectExpr("station_id", "true AS in_list").union(
        inventory.selectExpr("station_id", "false")
    )
    return (
        station_ids.groupBy("station_id")
        .agg(
            bool_or("in_list").alias("station_listed"),
            bool_or(~col("in_list")).alias("station_covered"),
        )
        .filter("station_listed")
    )


def with_status(observations: DataFrame, status: DataFrame) -> DataFrame:
    """Add ``station_listed`` and ``station_covered``, which are never null."""
    return lookup_join(observations, status, ["station_id"]).fillna(
        False, _STATUS_COLUMNS
    )


def find_unmatched(observations: DataFrame, status: DataFrame) -> DataFrame:
    """Return observations whose station is missing from the station list or the inventory, with a ``reason``.

    The lookup table contains only observed ids that are unmatched, so it does not grow with the station list.
    """
    reason = when(col("station_listed"), "no_inventory").otherwise("unknown_station")
    observed_status = (
        _observed_ids(observations)
        .join(status, "station_id", "left")
        .fillna(False, _STATUS_COLUMNS)
    )
    joined = lookup_join(
        observations, observed_status.filter("NOT station_covered"), ["station_id"]
    )
    return (
        joined.filter("station_id IS NULL OR NOT station_covered")
        .withColumn("reason", reason)
        .drop(*_STATUS_COLUMNS)
    )


def count_unmatched(observations: DataFrame, status: DataFrame) -> DataFrame:
    """Count unmatched observations per yearly file, pre-aggregating by station to avoid a skewed join."""
    return (
        observations.groupBy("file_year", "station_id")
        .agg(count("*").alias("rows"))
        .join(status, "station_id", "left")
        .groupBy("file_year")
        .agg(
            F.sum("rows").alias("observation_rows"),
            expr("sum(IF(station_listed, 0, rows))").alias("unknown_station_rows"),
            expr("sum(IF(station_covered, 0, rows))").alias("uncovered_rows"),
        )
    )


def enrich_with_station_metadata(
    observations: DataFrame,
    stations: DataFrame,
    countries: DataFrame,
    states: DataFrame,
) -> DataFrame:
    """Add station name, coordinates, country and state, using the first line per key to avoid join fan-out.

    Stations are first filtered to the observed ids to keep the lookup small enough to broadcast where possible.
    """
    observed_stations = first_line_per_key(stations, "station_id").join(
        _observed_ids(observations), "station_id"
    )
    with_country = with_country_name(
        observed_stations, first_line_per_key(countries, "code")
    )
    metadata = with_state_name(
        with_country, first_line_per_key(states, "code")
    ).selectExpr(
        "station_id",
        "name AS station_name",
        "latitude",
        "longitude",
        "country_code",
        "country_name",
        "state_name",
    )
    return lookup_join(observations, metadata, ["station_id"])


def country_temperatures(
    observations: DataFrame, stations: DataFrame, country: str
) -> DataFrame:
    """Join a country's TMIN and TMAX rows to station coordinates, producing one row per matching station record."""
    in_country = col("station_id").startswith(country)
    readings = observations.filter(
        in_country & col("element").isin(*TEMPERATURE_ELEMENTS)
    ).drop("file_year")
    locations = stations.filter(in_country).select(
        "station_id", "latitude", "longitude"
    )
    joined = lookup_join(readings, locations, ["station_id"], "inner")
    return joined.select(*locations.columns, *readings.drop("station_id").columns)


def _observed_ids(observations: DataFrame) -> DataFrame:
    return observations.select("station_id").distinct()
