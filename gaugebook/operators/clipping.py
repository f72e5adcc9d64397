"""Sigma clipping: iteratively remove values far from their group's mean until no outliers remain.

Clipping runs on histograms, so its cost scales with the number of distinct values rather than the row count.
Comparisons use integer arithmetic because a value can fall exactly on the threshold, as happens at three
sigmas when nine out of ten values are equal.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    element_at,
    forall,
    isnull,
    lit,
    sort_array,
    sqrt,
    struct,
    transform,
    try_multiply,
    when,
)

from gaugebook import limits
from gaugebook.operators.grouping import regroup
from gaugebook.operators.joins import lookup_join
from gaugebook.workspace import IterationState, materialize

_EXACT_DECIMAL_TYPE = "decimal(38, 0)"


def sigma_clipped_statistics(
    df: DataFrame, keys: Sequence[str], value_column: str, sigmas: int = 3
) -> DataFrame:
    """Return ``kept_rows``, ``removed_rows`` and the clipped mean and population standard deviation per group.

    Values must be integers, and keys and values must not be null. Groups with a narrow value range have
    bounded histograms, which are each packed into a single row for clipping. Other groups stay distributed.
    """
    if sigmas < 1:
        raise ValueError("a limit below one standard deviation can remove every value")
    histograms = df.groupBy(*keys, col(value_column).alias("value")).agg(
        count("*").alias("rows")
    )
    narrow_range_limit = limits.NARROW_RANGE_VALUES.of(df)
    wide_range_keys = (
        df.filter(~col(value_column).between(-narrow_range_limit, narrow_range_limit))
        .select(*keys)
        .distinct()
    )
    if wide_range_keys.isEmpty():
        clipped = _clip_packed(histograms, keys, sigmas)
    else:
        flagged = materialize(
            lookup_join(
                histograms, wide_range_keys.withColumn("is_wide", lit(True)), keys
            )
        )
        clipped = _clip_packed(
            flagged.filter(isnull("is_wide")), keys, sigmas
        ).unionByName(_clip_distributed(flagged.filter("is_wide"), keys, sigmas))
    sums = col("sums")
    scaled_variance = coalesce(
        _scaled_variance(sums, _EXACT_DECIMAL_TYPE).cast("double"),
        _scaled_variance(sums, "double"),
    )
    return clipped.select(
        *keys,
        sums.rows.alias("kept_rows"),
        (col("all_rows") - sums.rows).alias("removed_rows"),
        (sums.total.cast("double") / sums.rows).alias("mean_value"),
        (sqrt(scaled_variance) / sums.rows).alias("stddev_value"),
    )


def _scaled_variance(sums: Column, numeric_type: str) -> Column:
    """Return the variance multiplied by the squared row count, or null on overflow."""
    row_count, total, sum_of_squares = (
        sums[name].cast(numeric_type) for name in ("rows", "total", "squares")
    )
    return try_multiply(row_count, sum_of_squares) - try_multiply(total, total)


def _is_within_sigmas(value: Column, sums: Column, sigmas: int) -> Column:
    """Check whether ``value`` is within ``sigmas`` standard deviations of the mean.

    The comparison is exact up to 38 digits and falls back to doubles on overflow, which takes hundreds of
    millions of values near the limits of the integer range.
    """

    def compare_as(numeric_type: str) -> Column:
        scaled_deviation = sums.rows.cast(numeric_type) * value - sums.total.cast(
            numeric_type
        )
        return try_multiply(scaled_deviation, scaled_deviation) <= try_multiply(
            _scaled_variance(sums, numeric_type), lit(sigmas**2)
        )

    return coalesce(compare_as(_EXACT_DECIMAL_TYPE), compare_as("double"))


def _clip_packed(histograms: DataFrame, keys: Sequence[str], sigmas: int) -> DataFrame:
    """Clip each group by folding over a sorted array of its bins.

    Each iteration removes at least one bin, or is a no-op once the minimum and maximum are within the threshold.
    """

    def accumulate_bin(acc: Column, entry: Column) -> Column:
        bin_total = entry.rows * entry.value
        return _sums_struct(
            acc.rows + entry.rows,
            acc.total + bin_total,
            acc.squares + bin_total.cast(_EXACT_DECIMAL_TYPE) * entry.value,
        )

    def build_state(bins: Column) -> Column:
        def finalize(sums: Column) -> Column:
            extremes = array(element_at(bins, 1).value, element_at(bins, -1).value)
            has_converged = forall(
                extremes, lambda value: _is_within_sigmas(value, sums, sigmas)
            )
            return struct(
                bins.alias("bins"), sums.alias("sums"), has_converged.alias("is_done")
            )

        zero = lit(0).cast("long")
        return aggregate(
            bins,
            _sums_struct(zero, zero, zero.cast(_EXACT_DECIMAL_TYPE)),
            accumulate_bin,
            finalize,
        )

    def clip_once(state: Column, _: Column) -> Column:
        inliers = F.filter(
            state.bins, lambda entry: _is_within_sigmas(entry.value, state.sums, sigmas)
        )
        return when(state.is_done, state).otherwise(
            transform(array(inliers), build_state)[0]
        )

    bins = sort_array(collect_list(struct("value", "rows"))).alias("bins")
    packed = regroup(histograms, *keys).agg(bins, F.sum("rows").alias("all_rows"))
    return packed.select(
        *keys,
        "all_rows",
        aggregate("bins", build_state(col("bins")), clip_once).sums.alias("sums"),
    )


def _clip_distributed(
    histograms: DataFrame, keys: Sequence[str], sigmas: int
) -> DataFrame:
    """Clip distributed histograms, running one aggregation over the remaining bins per iteration."""
    bin_total = col("value").cast(_EXACT_DECIMAL_TYPE) * col("rows")
    sums = _sums_struct(
        F.sum("rows"), F.sum(bin_total), F.sum(bin_total * col("value"))
    ).alias("sums")
    has_converged = forall(
        "ends", lambda value: _is_within_sigmas(value, col("sums"), sigmas)
    )
    remaining_bins = histograms
    state = IterationState()
    while True:
        stats = remaining_bins.groupBy(*keys).agg(
            sums, array(F.min("value"), F.max("value")).alias("ends")
        )
        stats, unconverged_count = state.save(
            stats.withColumn("is_done", has_converged), count_if(~col("is_done"))
        )
        if not unconverged_count:
            group_sizes = histograms.groupBy(*keys).agg(F.sum("rows").alias("all_rows"))
            return stats.join(group_sizes, list(keys)).select(*keys, "all_rows", "sums")
        inliers = lookup_join(remaining_bins, stats, keys, "inner").filter(
            _is_within_sigmas(col("value"), col("sums"), sigmas)
        )
        remaining_bins = materialize(inliers.select(*remaining_bins.columns))


def _sums_struct(row_count: Column, total: Column, sum_of_squares: Column) -> Column:
    return struct(
        row_count.alias("rows"), total.alias("total"), sum_of_squares.alias("squares")
    )
