"""Score temperature readings for likely faults, using the quality flags as training labels.

An example is a distinct (station, date, element, value). A logistic regression predicts its flag from its
deviation from the station's trusted values on the other days of that month. Holdout days are excluded from
those reference values, so their flags cannot leak into any score.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    bool_or,
    coalesce,
    col,
    dayofmonth,
    exp,
    expr,
    get,
    isnotnull,
    isnull,
    least,
    lit,
    size,
    try_divide,
    zeroifnull,
)

from gaugebook.functions.dates import month_start
from gaugebook.models.fitting import LinearScore, is_holdout
from gaugebook.operators.daily_values import filter_complete_readings, station_months
from gaugebook.schemas import READING_KEY, TEMPERATURE_ELEMENTS
from gaugebook.workspace import materialize

_EXAMPLE_KEY = [*READING_KEY, "obs_value"]
_FEATURES = ["from_month", "from_adjacent", "is_alone", "is_impossible"]

# Deviations are capped at this many degrees, as larger ones add no information.
_MAX_DEGREES = 30

# Slightly wider than the record low and high air temperatures, in tenths of a degree.
_PLAUSIBLE_RANGE = (-900, 600)

# One negative and one positive pseudo-example keep the fit well defined when no readings, or all of them, are flagged.
_PRIOR_ROWS_SQL = (
    f"inline(array((0, 0, 0, 0, 0, 1), ({_MAX_DEGREES}, {_MAX_DEGREES}, 0, 1, 1, 1)))"
)


def score_holdout(observations: DataFrame) -> DataFrame:
    """Return each holdout example with ``is_flagged`` and ``fault_score``, the predicted probability of a flag."""
    examples = _build_examples(observations)
    logit = _fit_model(examples.filter(~is_holdout())).column()
    return examples.filter(is_holdout()).select(
        *_EXAMPLE_KEY, "is_flagged", (1 / (1 + exp(-logit))).alias("fault_score")
    )


def _fit_model(examples: DataFrame) -> LinearScore:
    """Fit on example counts binned by whole degree: a few thousand rows, so no iteration rescans the archive."""
    rounded_features = (F.round(name).cast("int").alias(name) for name in _FEATURES)
    counts = examples.groupBy(
        *rounded_features, col("is_flagged").cast("int").alias("label")
    ).count()
    train_df = counts.union(examples.sparkSession.range(1).selectExpr(_PRIOR_ROWS_SQL))
    sorted_df = materialize(
        train_df.repartition(1).sortWithinPartitions(*train_df.columns)
    )
    return LinearScore.fit(
        LogisticRegression(weightCol="count", regParam=1e-5, tol=1e-4),
        sorted_df,
        _FEATURES,
    )


def _build_examples(observations: DataFrame) -> DataFrame:
    reference = station_months(
        observations.filter(~is_holdout()), TEMPERATURE_ELEMENTS
    ).withColumns(
        {
            "month_days": size(array_compact("days")),
            "month_total": expr(
                "aggregate(days, 0D, (total, value) -> total + zeroifnull(value))"
            ),
        }
    )
    examples = filter_complete_readings(observations, TEMPERATURE_ELEMENTS).groupBy(
        *_EXAMPLE_KEY
    )
    examples = examples.agg(
        bool_or(isnotnull("quality_flag")).alias("is_flagged")
    ).select("*", month_start())

    before, current, after = (
        get("days", dayofmonth("obs_date") - 1 + offset).cast("double")
        for offset in (-1, 0, 1)
    )
    other_day_count = col("month_days") - isnotnull(current).cast("int")
    month_mean = try_divide(col("month_total") - zeroifnull(current), other_day_count)
    adjacent_mean = coalesce((before + after) / 2, before, after, month_mean)

    def capped_deviation(expected: Column) -> Column:
        return least(
            zeroifnull(F.abs(col("obs_value") - expected) / 10), lit(_MAX_DEGREES)
        )

    # Use a sort-merge join: both sides grow with the archive, and high-volume stations are already deduplicated.
    joined = examples.join(
        materialize(reference).hint("merge"),
        ["station_id", "element", "month_start"],
        "left",
    )
    return joined.withColumns(
        {
            "from_month": capped_deviation(month_mean),
            "from_adjacent": capped_deviation(adjacent_mean),
            "is_alone": isnull(month_mean).cast("int"),
            "is_impossible": (~col("obs_value").between(*_PLAUSIBLE_RANGE)).cast("int"),
        }
    )
