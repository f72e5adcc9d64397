"""Means, anomalies and records computed from daily values. All results use the archive's units."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    expr,
    floor,
    isnotnull,
    lag,
    least,
    lit,
    min_by,
    month,
    pmod,
    radians,
    rank,
)

from gaugebook.functions.dates import month_start, obs_year
from gaugebook.functions.text import country_code
from gaugebook.operators.daily_values import (
    daily_series,
    daily_values,
    station_months,
    unpack_months,
    filter_valid_readings,
    element_value,
)
from gaugebook.operators.ranking import top_per_group
from gaugebook.operators.runs import group_consecutive_days
from gaugebook.operators.stations import distinct_station_ids
from gaugebook.schemas import CORE_ELEMENTS, TEMPERATURE_ELEMENTS

# WMO day-count climate indices. Thresholds are in tenths of a degree or tenths of a millimetre.
_INDICES = {
    "summer_days": ("TMAX", "> 250"),
    "ice_days": ("TMAX", "< 0"),
    "tropical_nights": ("TMIN", "> 200"),
    "frost_days": ("TMIN", "< 0"),
    "wet_days": ("PRCP", ">= 10"),
    "heavy_rain_days": ("PRCP", ">= 100"),
}


def monthly_summary(observations: DataFrame) -> DataFrame:
    """Return mean temperatures, total precipitation and observed day counts per station and month."""
    return (
        daily_values(observations, ["TMAX", "TMIN", "PRCP"])
        .groupBy("station_id", month_start())
        .agg(
            count(element_value("TMAX")).alias("tmax_days"),
            count(element_value("TMIN")).alias("tmin_days"),
            count(element_value("PRCP")).alias("prcp_days"),
            avg(element_value("TMAX")).alias("mean_tmax"),
            avg(element_value("TMIN")).alias("mean_tmin"),
            F.sum(element_value("PRCP")).alias("total_prcp"),
        )
    )


def country_series(observations: DataFrame, stations: DataFrame) -> DataFrame:
    """Return mean TMIN and TMAX per country and date, weighting all listed stations equally."""
    months = station_months(observations, TEMPERATURE_ELEMENTS).join(
        distinct_station_ids(stations), "station_id"
    )
    return (
        unpack_months(months)
        .groupBy(country_code(), "obs_date")
        .agg(
            count(element_value("TMIN")).alias("tmin_stations"),
            count(element_value("TMAX")).alias("tmax_stations"),
            avg(element_value("TMIN")).alias("mean_tmin"),
            avg(element_value("TMAX")).alias("mean_tmax"),
        )
    )


def gridded_means(
    observations: DataFrame, sites: DataFrame, cell_degrees: int
) -> DataFrame:
    """Return yearly mean temperatures per latitude-longitude grid cell, weighting all sites equally."""

    def floor_to_grid(coordinate: str) -> Column:
        return (floor(col(coordinate) / cell_degrees) * cell_degrees).cast("int")

    cells = sites.select(
        "station_id",
        floor_to_grid("latitude").alias("cell_lat"),
        floor_to_grid("longitude").alias("cell_lon"),
    )
    return (
        daily_values(observations, TEMPERATURE_ELEMENTS)
        .groupBy("station_id", obs_year(), "element")
        .agg(avg("value").alias("site_mean"))
        .join(cells, "station_id")
        .groupBy("cell_lat", "cell_lon", "obs_year", "element")
        .agg(count("*").alias("station_count"), avg("site_mean").alias("mean_value"))
    )


def monthly_anomalies(
    observations: DataFrame, min_days: int, min_years: int
) -> DataFrame:
    """Return each month's mean TMAX minus the station's mean for that calendar month."""
    calendar_month_window = Window.partitionBy("station_id", month("month_start"))
    return (
        daily_values(observations, ["TMAX"])
        .groupBy("station_id", month_start())
        .agg(avg("value").alias("mean_tmax"), count("*").alias("days"))
        .filter(col("days") >= min_days)
        .drop("days")
        .withColumn("normal_tmax", avg("mean_tmax").over(calendar_month_window))
        .withColumn("normal_years", count("*").over(calendar_month_window))
        .filter(col("normal_years") >= min_years)
        .withColumn("anomaly", col("mean_tmax") - col("normal_tmax"))
    )


def area_weighted_anomalies(
    anomalies: DataFrame, sites: DataFrame, cell_degrees: int
) -> DataFrame:
    """Average ``monthly_anomalies`` over area-weighted grid cells for each month, per hemisphere and globally."""
    if 90 % cell_degrees:
        raise ValueError("the cells must fit evenly between the equator and the poles")
    # Clamp the north pole to the cell below it, and wrap longitude so that 180 and -180 share a cell.
    south_edge = least(
        floor(col("latitude") / cell_degrees) * cell_degrees, lit(90 - cell_degrees)
    )
    west_edge = pmod(floor(col("longitude") / cell_degrees) * cell_degrees, lit(360))
    area_weight = cos(radians(col("south") + cell_degrees / 2))
    return (
        anomalies.join(
            sites.select(
                "station_id", south_edge.alias("south"), west_edge.alias("west")
            ),
            "station_id",
        )
        .groupBy("month_start", "south", "west")
        .agg(count("*").alias("stations"), avg("anomaly").alias("anomaly"))
        .withColumn(
            "zone", expr("explode(array('world', IF(south < 0, 'south', 'north')))")
        )
        .groupBy("month_start", "zone")
        .agg(
            F.sum("stations").alias("station_count"),
            count("*").alias("cell_count"),
            (F.sum(area_weight * col("anomaly")) / F.sum(area_weight)).alias("anomaly"),
        )
    )


def yearly_indices(observations: DataFrame) -> DataFrame:
    """Count observed days per element and qualifying days per climate index, for each station and year.

    An index is null if its element was not observed that year.
    """
    elements = list(dict.fromkeys(element for element, _ in _INDICES.values()))
    observed_counts = (
        count(element_value(element)).alias(f"{element.lower()}_days")
        for element in elements
    )
    index_counts = (
        expr(f"sum(int(value {condition})) FILTER (WHERE element = '{element}')").alias(
            name
        )
        for name, (element, condition) in _INDICES.items()
    )
    return (
        daily_values(observations, elements)
        .groupBy("station_id", obs_year())
        .agg(*observed_counts, *index_counts)
    )


def heat_waves(
    observations: DataFrame, percentile: int, min_days: int, min_history: int
) -> DataFrame:
    """Find runs of consecutive days with TMAX above the station's percentile for that calendar month.

    ``history_days`` is the percentile's sample size, or the smallest sample size if a run spans several months.
    """
    calendar_month_window = Window.partitionBy("station_id", month("obs_date")).orderBy(
        "value"
    )
    sample_size = count("*").over(
        calendar_month_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
    )
    hot_days = (
        daily_series(observations, "TMAX")
        .withColumns(
            {
                "cooler_days": rank().over(calendar_month_window) - 1,
                "history": sample_size,
            }
        )
        .filter(
            f"history >= {min_history} AND cooler_days * 100 >= history * {percentile}"
        )
    )
    aggregates = F.max("value").alias("peak_tmax"), F.min("history").alias(
        "history_days"
    )
    waves = group_consecutive_days(hot_days, *aggregates).filter(
        col("days") >= min_days
    )
    return waves.withColumnsRenamed(
        {"first_date": "wave_start", "last_date": "wave_end", "days": "hot_days"}
    )


def country_records(observations: DataFrame) -> DataFrame:
    """Return the most extreme daily value per country and core element.

    Ties are broken by earliest date, then by lowest station ID.
    """
    # Pack value and date into one order-preserving long so that Spark can use hash aggregation.
    sort_key = expr(
        "shiftleft(IF(element = 'TMIN', 1L, -1L) * obs_value, 30) + unix_date(obs_date)"
    )
    station_records = (
        filter_valid_readings(observations, CORE_ELEMENTS)
        .withColumn("standing", sort_key)
        .groupBy("station_id", "element")
        .agg(
            F.min("standing").alias("standing"),
            min_by("obs_value", "standing").alias("record_value"),
            min_by("obs_date", "standing").alias("obs_date"),
        )
        .select(
            country_code(),
            "element",
            "record_value",
            "station_id",
            "obs_date",
            "standing",
        )
    )
    records = top_per_group(
        station_records, ["country_code", "element"], ["standing", "station_id"], 1
    )
    return records.drop("standing", "rank")


def record_highs(observations: DataFrame) -> DataFrame:
    """Return the dates on which a station set a new TMAX record, along with the previous record."""
    date_window = Window.partitionBy("station_id").orderBy("obs_date")
    preceding_window = date_window.rowsBetween(Window.unboundedPreceding, -1)
    return (
        daily_series(observations, "TMAX")
        .withColumnRenamed("value", "tmax")
        .withColumn("previous_record", F.max("tmax").over(preceding_window))
        .filter("previous_record IS NULL OR tmax > previous_record")
        .withColumn("previous_date", lag("obs_date").over(date_window))
        .filter(isnotnull("previous_date"))
    )
