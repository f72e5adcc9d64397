"""Predict a day's TMAX from its TMIN.

A linear regression models the diurnal range, TMAX minus TMIN. The range is station-specific, persists from
day to day, narrows on rainy days and widens after an unusually cold night. No feature uses the same day's
TMAX, so features are consistent between training days and the days being imputed.
"""

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    expr,
    greatest,
    isnotnull,
    isnull,
    lead,
    least,
    lit,
    try_divide,
    when,
    zeroifnull,
)

from gaugebook.models.fitting import LinearScore, is_holdout
from gaugebook.operators.daily_values import station_days
from gaugebook.workspace import materialize_with_total

# Weight, in days, of the prior that shrinks stations with little data towards the range across all stations.
_PRIOR_DAYS = 3

# Day-to-day differences beyond this many tenths of a degree are treated as faults rather than weather.
_WEATHER_LIMIT = 60

# Predicts a constant range, in tenths of a degree, when there is no training data.
_FALLBACK_MODEL = LinearScore(intercept=100.0, coefficients={})


def predict_maxima(observations: DataFrame) -> DataFrame:
    """Return ``actual_tmax`` and ``predicted_tmax`` for station-days with a TMIN that are held out or lack a TMAX."""
    daily = station_days(observations, ["TMAX", "TMIN", "PRCP"]).filter(
        isnotnull("tmin")
    )
    daily = daily.withColumns(
        {
            "range": when(~is_holdout(), expr("double(tmax) - tmin")),
            "is_wet": expr("double(prcp > 0)"),
        }
    )
    features = _feature_columns()
    features_df = daily.withColumns(features).select(
        "station_id", "obs_date", "tmax", "tmin", "range", *features
    )
    features_df, train_count = materialize_with_total(features_df, count("range"))

    regression = LinearRegression(labelCol="range", solver="normal", regParam=1e-3)
    train_df = features_df.filter(isnotnull("range"))
    range_model = (
        LinearScore.fit(regression, train_df, list(features))
        if train_count
        else _FALLBACK_MODEL
    )
    return features_df.filter(isnull("range")).select(
        "station_id",
        "obs_date",
        col("tmax").alias("actual_tmax"),
        (col("tmin") + range_model.column()).alias("predicted_tmax"),
    )


def _feature_columns() -> dict[str, Column]:
    """Build the feature expressions for a station-day. Missing features default to the neutral value 0."""
    w_by_date = Window.partitionBy("station_id").orderBy("obs_date")
    w_station = w_by_date.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    def value_at_offset(col_name: str, offset_days: int) -> Column:
        is_expected_date = lead("obs_date", offset_days).over(w_by_date) == date_add(
            "obs_date", offset_days
        )
        return when(is_expected_date, lead(col_name, offset_days).over(w_by_date))

    def adjacent_mean(col_name: str) -> Column:
        before = value_at_offset(col_name, -1)
        after = value_at_offset(col_name, 1)
        return coalesce(before / 2 + after / 2, before, after)

    def clip_difference(difference: Column) -> Column:
        return least(
            greatest(zeroifnull(difference), lit(-_WEATHER_LIMIT)), lit(_WEATHER_LIMIT)
        )

    other_day_count = count("range").over(w_station) - isnotnull("range").cast("int")
    other_range_sum = zeroifnull(F.sum("range").over(w_station)) - zeroifnull("range")
    wet_day_fraction = avg("is_wet").over(w_station)
    tmin_deviation = col("tmin") - adjacent_mean("tmin")
    return {
        "station_range": other_range_sum / (other_day_count + _PRIOR_DAYS),
        "prior_share": _PRIOR_DAYS / (other_day_count + _PRIOR_DAYS),
        "adjacent_range": clip_difference(
            adjacent_mean("range") - try_divide(other_range_sum, other_day_count)
        ),
        "wetness": zeroifnull(col("is_wet") - wet_day_fraction),
        "adjacent_wetness": zeroifnull(adjacent_mean("is_wet") - wet_day_fraction),
        "night_change": clip_difference(tmin_deviation),
        "night_fault": zeroifnull(tmin_deviation) - clip_difference(tmin_deviation),
    }
