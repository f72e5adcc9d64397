"""Order statistics from histograms, which have one row per group and distinct value, with its count in ``rows``.

Counts are partially aggregated before the shuffle, so only the distinct values of each group need sorting.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, when

from gaugebook.workspace import materialize


def with_cumulative_counts(
    histograms: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add each group's inclusive cumulative count as ``rows_so_far`` and its total count as ``all_rows``."""
    group_window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histograms.withColumns(
        {
            "rows_so_far": F.sum("rows").over(running_window),
            "all_rows": F.sum("rows").over(full_window),
        }
    )


def with_banded_cumulative_counts(
    histograms: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Add the same counts as ``with_cumulative_counts`` for high-cardinality groups of 32-bit values.

    Keys and values must not be null. Values are bucketed into bands of 65,536. Counts are accumulated within each
    band and separately across a group's bands, so no window partition exceeds 65,536 rows.
    """
    band_keys = [*keys, "_band"]
    banded = materialize(histograms).withColumn("_band", shiftright(value_column, 16))
    band_counts = with_cumulative_counts(
        banded.groupBy(*band_keys).agg(F.sum("rows").alias("rows")), keys, ["_band"]
    )
    return (
        with_cumulative_counts(banded, band_keys, [value_column])
        .drop("all_rows")
        .join(
            band_counts.selectExpr(
                *band_keys, "rows_so_far - rows AS _before", "all_rows"
            ),
            band_keys,
        )
        .selectExpr(
            *histograms.columns, "_before + rows_so_far AS rows_so_far", "all_rows"
        )
    )


def value_at_rank(value_column: str, rank: Column) -> Column:
    """Aggregate a group from ``with_cumulative_counts`` to its value at a 1-based rank. Fractional ranks round up."""
    return F.min(when(col("rows_so_far") >= rank, col(value_column)))
