"""Spatial interpolation of annual rainfall, with prediction intervals.

Gauge values are accumulated at the cell corners of cubic grids at several resolutions, then evaluated at any
location by trilinear interpolation. This gives a local mean at each scale without a pairwise join of gauges.
One regression fits the weights of the scales and elevation, and a second models the error variance from gauge
coverage. Both are trained on leave-one-out features, which exclude each gauge's own contribution, so training
matches prediction at ungauged locations.

Rainfall is square-root transformed, which makes its variance nearly independent of its mean.
"""

from dataclasses import dataclass
from statistics import NormalDist

from pyspark.ml.regression import GeneralizedLinearRegression, LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    count,
    exp,
    explode,
    expr,
    floor,
    lit,
    sqrt,
    when,
    zeroifnull,
)

from gaugebook.functions.dates import DAYS_PER_YEAR
from gaugebook.functions.sphere import AXES, cartesian_columns
from gaugebook.models.fitting import LinearScore
from gaugebook.operators.daily_values import daily_values
from gaugebook.operators.joins import lookup_join
from gaugebook.workspace import materialize

_CELL_SIZES_KM = (25, 50, 100, 200, 400, 1600)
_CORNER_KEY = ["side", *(f"corner_{axis}" for axis in AXES)]
_ANOMALY_COLUMNS = [f"anomaly_{size}" for size in _CELL_SIZES_KM]
_COVERAGE_COLUMNS = [f"cover_{size}" for size in _CELL_SIZES_KM]
_LEVEL_FEATURES = ["height_km", "height_unknown", *_ANOMALY_COLUMNS]
_ERROR_FEATURES = ["shortness", *_COVERAGE_COLUMNS]

# A gauge with this many days of data gets half the weight of one with a very long record.
_HALF_WEIGHT_DAYS = 120

# Shrinkage constant: at this total weight of nearby gauges, a location's anomaly is shrunk by half.
_HALF_COVER = 0.03

# Valid land elevations in metres. The station list marks unknown elevations with a sentinel below this range.
_ELEVATION_RANGE = (-500, 9000)


def with_gauge_records(sites: DataFrame, observations: DataFrame) -> DataFrame:
    """Add ``gauge_days`` and ``observed_rainfall`` (annualised mean daily PRCP, null for sites without a gauge)."""
    gauge_stats = (
        daily_values(observations, ["PRCP"])
        .filter("value >= 0")
        .groupBy("station_id")
        .agg(
            count("*").alias("gauge_days"),
            (avg("value") * DAYS_PER_YEAR).alias("observed_rainfall"),
        )
    )
    return sites.join(gauge_stats, "station_id", "left").fillna(0, ["gauge_days"])


@dataclass(frozen=True)
class RainfallSurface:
    """A fitted rainfall surface. The grids are stored in a DataFrame, so they scale with the gauge network."""

    corners: DataFrame
    overall_level: float
    level: LinearScore | None
    log_variance: LinearScore | None

    @classmethod
    def fit(cls, records: DataFrame) -> "RainfallSurface":
        """Fit on the gauged sites in ``records``, the materialized output of ``with_gauge_records``."""
        gauges = _with_weight_and_sqrt_rainfall(records.filter("gauge_days > 0"))
        totals = F.sum(expr("share * weight")).alias("weights"), F.sum(
            expr("share * weight * root")
        ).alias("roots")
        corners = materialize(
            _explode_to_corners(gauges).groupBy(*_CORNER_KEY).agg(*totals)
        )
        (global_mean,) = gauges.selectExpr("sum(weight * root) / sum(weight)").first()
        if global_mean is None:
            return cls(corners, 0.0, None, None)

        train_df = materialize(_with_features(gauges, corners, global_mean))
        regression = LinearRegression(
            labelCol="root", weightCol="weight", solver="normal", regParam=1.0
        )
        mean_model = LinearScore.fit(regression, train_df, _LEVEL_FEATURES)
        # Also predict each gauge with its neighbour features zeroed, to estimate the error far from any gauge.
        isolated_df = train_df.withColumns(
            dict.fromkeys([*_ANOMALY_COLUMNS, *_COVERAGE_COLUMNS], lit(0.0))
        )
        errors_df = train_df.union(isolated_df).withColumns(
            {
                "label": F.pow(F.col("root") - mean_model.column(), 2) + 1,
                "shortness": 1 - F.col("weight"),
            }
        )
        # Regularise lightly: this estimator does not standardise, and its features lie between 0 and 1.
        regression = GeneralizedLinearRegression(
            family="poisson", regParam=0.005, tol=1e-2
        )
        return cls(
            corners,
            global_mean,
            mean_model,
            LinearScore.fit(regression, errors_df, _ERROR_FEATURES),
        )

    def predict(self, locations: DataFrame, confidence: float = 0.9) -> DataFrame:
        """Add ``predicted_rainfall`` and a prediction interval to distinct rows with latitude, longitude and elevation.

        A gauge passed with its record gets a leave-one-out prediction.
        Predictions are null if the surface was fitted without any gauges.
        """
        has_records = "gauge_days" in locations.columns
        records = (
            locations
            if has_records
            else locations.selectExpr("*", "0 AS gauge_days", "0D AS observed_rainfall")
        )
        features_df = _with_features(
            _with_weight_and_sqrt_rainfall(records), self.corners, self.overall_level
        )
        mean = margin = lit(None).cast("double")
        if self.level:
            mean = self.level.column()
            margin = NormalDist().inv_cdf((1 + confidence) / 2) * exp(
                self.log_variance.column() / 2
            )
        sqrt_cols = {
            "predicted_rainfall": mean,
            "lower_rainfall": mean - margin,
            "upper_rainfall": mean + margin,
        }
        rainfall_cols = (
            when(col < 0, 0.0).otherwise(col * col).alias(name)
            for name, col in sqrt_cols.items()
        )
        return features_df.withColumn("shortness", lit(0.0)).select(
            *locations.columns, *rainfall_cols
        )


def _with_weight_and_sqrt_rainfall(records: DataFrame) -> DataFrame:
    weight = F.col("gauge_days") / (F.col("gauge_days") + _HALF_WEIGHT_DAYS)
    return records.withColumns(
        {"weight": weight, "root": sqrt(zeroifnull("observed_rainfall"))}
    )


def _explode_to_corners(locations: DataFrame) -> DataFrame:
    """Explode each location to the eight corners of its cell in every grid, with trilinear weight ``share``."""
    df = locations.withColumns(cartesian_columns()).withColumn(
        "side", explode(lit(list(_CELL_SIZES_KM)))
    )
    for axis in AXES:
        lower_corner = floor(F.col(axis) / F.col("side"))
        df = df.withColumn(
            f"corner_{axis}", explode(array(lower_corner, lower_corner + 1))
        )
    return df.withColumn(
        "share",
        expr(" * ".join(f"(1 - abs({axis} / side - corner_{axis}))" for axis in AXES)),
    )


def _with_features(
    locations: DataFrame, corners: DataFrame, global_mean: float
) -> DataFrame:
    """Add leave-one-out features, removing each location's own ``weight`` and ``root`` from the grid totals."""
    sums, features = [], {}
    for size in _CELL_SIZES_KM:
        weight_col = f"weights_{size}"
        sqrt_col = f"roots_{size}"
        sums += [
            expr(
                f"zeroifnull(sum(share * (weights - share * weight)) FILTER (WHERE side = {size})) AS {weight_col}"
            ),
            expr(
                f"zeroifnull(sum(share * (roots - share * weight * root)) FILTER (WHERE side = {size})) AS {sqrt_col}"
            ),
        ]
        features[f"cover_{size}"] = F.col(weight_col) / (
            F.col(weight_col) + _HALF_COVER
        )
        features[f"anomaly_{size}"] = (
            F.col(sqrt_col) - F.col(weight_col) * global_mean
        ) / (F.col(weight_col) + _HALF_COVER)
    has_elevation = coalesce(F.col("elevation").between(*_ELEVATION_RANGE), lit(False))
    features["height_km"] = when(has_elevation, F.col("elevation") / 1000).otherwise(
        0.0
    )
    features["height_unknown"] = (~has_elevation).cast("int")
    return (
        lookup_join(_explode_to_corners(locations), corners, _CORNER_KEY)
        .groupBy(*locations.columns)
        .agg(*sums)
        .withColumns(features)
    )
