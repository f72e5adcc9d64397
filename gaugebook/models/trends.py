"""Per-station least-squares fit of ``a + b*t + c*cos(2*pi*t) + d*sin(2*pi*t)``, with t in years.

The normal equations need only covariances, which Spark aggregates for all stations at once. They are then
solved by Cramer's rule, so no series is ever held in memory.
"""

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, covar_pop, expr, stddev_pop

from gaugebook.functions.dates import DAYS_PER_YEAR

_REGRESSORS = {
    "trend": f"datediff(obs_date, DATE '2012-01-01') / {DAYS_PER_YEAR}D",
    "cosine": "cos(2 * pi() * trend)",
    "sine": "sin(2 * pi() * trend)",
}


def fit_trends(series: DataFrame, min_months: int) -> DataFrame:
    """Fit each station in a ``daily_series`` with at least ``min_months`` months of data and all 12 calendar months."""
    daily = series.selectExpr(
        "*", *(f"{term} AS {name}" for name, term in _REGRESSORS.items())
    )
    variables = [*_REGRESSORS, "value"]
    moments = daily.groupBy("station_id").agg(
        expr("count(DISTINCT trunc(obs_date, 'month'))").alias("months"),
        expr("bit_count(bit_or(shiftleft(1, month(obs_date))))").alias(
            "months_of_year"
        ),
        *(
            covar_pop(*pair).alias(_covariance_column_name(*pair))
            for pair in combinations_with_replacement(variables, 2)
        ),
    )
    slopes = (
        f"try_divide({_determinant_sql(name)}, {_determinant_sql()}) AS {name}_slope"
        for name in _REGRESSORS
    )
    fits = moments.filter(f"months >= {min_months} AND months_of_year = 12").selectExpr(
        "station_id", *slopes
    )

    # Compute residuals in a second pass: using the covariances would cause catastrophic cancellation for a close fit.
    # Their mean is the intercept, so their standard deviation is the RMSE of the full model.
    residual_sql = "value - " + " - ".join(
        f"{name}_slope * {name}" for name in _REGRESSORS
    )
    return (
        daily.join(fits, "station_id")
        .groupBy(*fits.columns)
        .agg(
            count("*").alias("day_count"), stddev_pop(expr(residual_sql)).alias("rmse")
        )
        .selectExpr(
            "station_id",
            "day_count",
            "trend_slope AS trend_per_year",
            "hypot(cosine_slope, sine_slope) AS seasonal_amplitude",
            "rmse",
        )
    )


def _covariance_column_name(*pair: str) -> str:
    return "_with_".join(sorted(pair))


def _determinant_sql(solve_for: str | None = None) -> str:
    """Build SQL for the determinant of the regressors' covariance matrix.

    If ``solve_for`` is given, its column is replaced by the covariances with ``value``, as in Cramer's rule.
    """
    columns = ["value" if name == solve_for else name for name in _REGRESSORS]
    (a, b, c), (d, e, f), (g, h, i) = (
        [_covariance_column_name(row, column) for column in columns]
        for row in _REGRESSORS
    )
    return f"{a} * ({e} * {i} - {f} * {h}) - {b} * ({d} * {i} - {f} * {g}) + {c} * ({d} * {h} - {e} * {g})"
