"""Shared utilities for model training and scoring."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, dayofmonth, lit

# Days of the month excluded from training and reserved for evaluation.
HOLDOUT_DAYS = (5, 10, 15, 20, 25, 30)

# Coefficients are rounded to this precision because further digits depend on task completion order.
_DECIMALS = 6


def is_holdout() -> Column:
    return dayofmonth("obs_date").isin(*HOLDOUT_DAYS)


def feature_vector(feature_cols: Sequence[str]) -> Column:
    return array_to_vector(array(*feature_cols).cast("array<double>"))


@dataclass(frozen=True)
class LinearScore:
    """The linear predictor of a fitted model."""

    intercept: float
    coefficients: dict[str, float]

    @classmethod
    def fit(
        cls, estimator: Estimator, train_df: DataFrame, feature_cols: Sequence[str]
    ) -> "LinearScore":
        model = estimator.fit(
            train_df.withColumn("features", feature_vector(feature_cols))
        )
        coefficients = {
            name: round(float(value), _DECIMALS)
            for name, value in zip(feature_cols, model.coefficients)
        }
        return cls(round(model.intercept, _DECIMALS), coefficients)

    def column(self) -> Column:
        return sum(
            (col(name) * value for name, value in self.coefficients.items()),
            lit(self.intercept),
        )
