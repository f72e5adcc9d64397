"""Enrichment, aggregation and validation of the station list.

Ids and codes are not assumed to be unique or well formed. The country and state lists are joined without a
broadcast hint, so Spark broadcasts them only after checking their size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    regexp_extract,
    sequence,
    when,
    zeroifnull,
)

from gaugebook.functions.text import country_code
from gaugebook.operators.inventory import active_years, summarize_coverage
from gaugebook.operators.joins import lookup_join
from gaugebook.operators.ranking import first_line_per_key

_SOVEREIGN_PATTERN = r"\[([^\[]*)\]\z"


def has_valid_coordinates() -> Column:
    """Return whether latitude and longitude are both within their valid ranges. The result is never null."""
    return expr("coalesce(abs(latitude) <= 90 AND abs(longitude) <= 180, false)")


def get_station_sites(stations: DataFrame) -> DataFrame:
    """Return the first row per station id if its coordinates are valid, without falling back to later rows."""
    return first_line_per_key(stations.filter("station_id != ''"), "station_id").filter(
        has_valid_coordinates()
    )


def distinct_station_ids(stations: DataFrame) -> DataFrame:
    """Return the distinct station ids, with an ``is_listed`` flag to identify matches after an outer join."""
    return stations.select("station_id").distinct().withColumn("is_listed", lit(True))


def with_country_name(stations: DataFrame, countries: DataFrame) -> DataFrame:
    """Add ``country_code`` and ``country_name``. Duplicate codes in ``countries`` produce one row per match."""
    country_names = countries.selectExpr("code AS country_code", "name AS country_name")
    enriched_df = stations.select("*", country_code()).join(
        country_names, "country_code", "left"
    )
    return enriched_df.select(*stations.columns, "country_code", "country_name")


def with_state_name(stations: DataFrame, states: DataFrame) -> DataFrame:
    """Add ``state_name``, joining on the state code only. Duplicate codes in ``states`` produce one row per match."""
    state_names = states.selectExpr("code AS state", "name AS state_name")
    return stations.join(state_names, "state", "left").select(
        *stations.columns, "state_name"
    )


def build_station_catalog(
    stations: DataFrame, countries: DataFrame, states: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Enrich every station row with its country, state, active years and element counts."""
    enriched_df = with_state_name(
        with_country_name(stations.drop("line_no"), countries), states
    )
    return lookup_join(
        enriched_df, summarize_coverage(inventory).drop("elements"), ["station_id"]
    )


def summarise_station_counts(
    stations: DataFrame,
    inventory: DataFrame,
    countries: DataFrame,
    year: int,
    sovereign: str,
    sovereign_code: str,
) -> DataFrame:
    """Return a one-row summary of station row counts, computed in a single scan of the station list."""
    conditions = {
        "gsn_stations": "gsn_flag = 'GSN'",
        "hcn_stations": "hcn_crn_flag = 'HCN'",
        "crn_stations": "hcn_crn_flag = 'CRN'",
        "multi_network_stations": "gsn_flag != '' AND hcn_crn_flag != ''",
        "southern_stations": "latitude < 0",
    }
    counts_by_id = stations.groupBy("station_id").agg(
        count("*").alias("lines"),
        *(
            count_if(expr(condition)).alias(name)
            for name, condition in conditions.items()
        ),
    )
    activity = active_years(inventory).select(
        "station_id",
        lit(year).between(col("start_year"), col("end_year")).alias("is_active"),
    )
    territories = countries.filter(
        col("name").contains(sovereign) & (col("code") != sovereign_code)
    )
    return (
        counts_by_id.join(activity, "station_id", "left")
        .join(
            territories.select("code").distinct(), country_code() == col("code"), "left"
        )
        .agg(
            F.sum("lines").alias("total_stations"),
            F.sum(when(col("is_active"), col("lines"))).alias(f"active_{year}"),
            *(F.sum(name).alias(name) for name in conditions),
            F.sum(when(isnotnull("code"), col("lines"))).alias(
                f"{sovereign_code.lower()}_territory_stations"
            ),
        )
        .fillna(0)
    )


def with_station_count(
    codes_df: DataFrame, stations: DataFrame, join_key: Column
) -> DataFrame:
    """Add ``station_count`` to each code: the number of station rows whose ``join_key`` matches, or null if none do."""
    counts = stations.groupBy(join_key.alias("code")).agg(
        count("*").alias("station_count")
    )
    return codes_df.drop("line_no").join(counts, "code", "left")


def count_territories(countries: DataFrame, stations: DataFrame) -> DataFrame:
    """Count territories and their stations per sovereign, parsed from the bracketed suffix of the territory name."""
    territories = (
        countries.filter(col("name").rlike(_SOVEREIGN_PATTERN))
        .select(
            "code", regexp_extract("name", _SOVEREIGN_PATTERN, 1).alias("sovereign")
        )
        .distinct()
    )
    return (
        with_station_count(territories, stations, country_code())
        .groupBy("sovereign")
        .agg(
            count("*").alias("territory_count"),
            zeroifnull(F.sum("station_count")).alias("station_count"),
        )
    )


def activity_by_year(stations: DataFrame, inventory: DataFrame) -> DataFrame:
    """Count the listed stations that were active, opened and closed per country and year.

    Stations with the same year range are pre-aggregated before the range is exploded into individual years.
    """
    year_ranges = (
        active_years(inventory)
        .filter("start_year <= end_year")
        .join(distinct_station_ids(stations), "station_id")
        .groupBy(country_code(), "start_year", "end_year")
        .agg(count("*").alias("stations"))
    )
    return (
        year_ranges.withColumn(
            "active_year", explode(sequence("start_year", "end_year"))
        )
        .groupBy("country_code", "active_year")
        .agg(
            F.sum("stations").alias("active_stations"),
            expr("sum(IF(active_year = start_year, stations, 0))").alias(
                "opened_stations"
            ),
            expr("sum(IF(active_year = end_year, stations, 0))").alias(
                "closed_stations"
            ),
        )
    )


def find_metadata_errors(
    stations: DataFrame, countries: DataFrame, states: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Return one row per station line and validation error. Lines with a blank id report only ``blank_id``."""
    station_lookup = (
        stations.groupBy("station_id")
        .agg(F.min("line_no").alias("first_line_no"))
        .join(
            inventory.selectExpr("station_id", "true AS has_inventory").distinct(),
            "station_id",
            "left",
        )
    )
    enriched_df = (
        lookup_join(
            stations.select("*", country_code()), station_lookup, ["station_id"]
        )
        .join(
            countries.selectExpr(
                "code AS country_code", "true AS has_country"
            ).distinct(),
            "country_code",
            "left",
        )
        .join(
            states.selectExpr("code AS state", "true AS has_state").distinct(),
            "state",
            "left",
        )
    )
    error_conditions = {
        "repeated_id": col("line_no") > col("first_line_no"),
        "bad_coordinates": ~has_valid_coordinates(),
        "unknown_country": isnull("has_country"),
        "unknown_state": (col("state") != "") & isnull("has_state"),
        "no_inventory": isnull("has_inventory"),
    }
    errors = array_compact(
        array(
            *(
                when(condition, error_code)
                for error_code, condition in error_conditions.items()
            )
        )
    )
    reported_errors = when(col("station_id") == "", array(lit("blank_id"))).otherwise(
        errors
    )
    return enriched_df.select(
        "line_no", explode(reported_errors).alias("fault"), "station_id"
    )
