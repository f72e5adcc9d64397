"""Data profiling for large archives: sketches, quantiles, heavy hitters and samples."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    least,
    lit,
    pmod,
    xxhash64,
)

from gaugebook.functions.text import country_code
from gaugebook.operators.histograms import (
    value_at_rank,
    with_cumulative_counts,
    with_banded_cumulative_counts,
)
from gaugebook.operators.joins import lookup_join
from gaugebook.schemas import CORE_ELEMENTS

# 2^14 HyperLogLog registers give distinct counts a standard error of about 0.8%.
_SKETCH_BITS = 14

# Sampling shuffles at most about 1 in _BUCKETS_PER_DRAW rows and hashes each group into at least _MIN_BUCKETS buckets.
_BUCKETS_PER_DRAW = 16
_MIN_BUCKETS = 16_000


def count_table_rows(tables: Mapping[str, DataFrame], name_column: str) -> DataFrame:
    """Return one row per table, with its name in ``name_column`` and its ``row_count``."""
    counts = (
        df.agg(lit(name).alias(name_column), count("*").alias("row_count"))
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, counts)


def estimate_distinct_stations(observations: DataFrame) -> DataFrame:
    """Estimate distinct stations per yearly file and core element; a null in either column marks a total.

    Totals are computed by merging the per-group sketches, which avoids scanning or expanding the archive four times.
    """
    return (
        observations.filter(
            isnotnull("station_id") & col("element").isin(*CORE_ELEMENTS)
        )
        .groupBy("file_year", "element")
        .agg(hll_sketch_agg(xxhash64("station_id"), _SKETCH_BITS).alias("sketch"))
        .cube("file_year", "element")
        .agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_stations"))
    )


def value_quantiles(observations: DataFrame, percentiles: Sequence[int]) -> DataFrame:
    """Compute quantiles of unflagged values per country and core element, in columns such as ``p05``."""
    group_keys = ["country_code", "element"]
    histograms = (
        observations.filter(
            "station_id IS NOT NULL AND obs_value IS NOT NULL AND quality_flag IS NULL"
        )
        .filter(col("element").isin(*CORE_ELEMENTS))
        .groupBy(country_code(), "element", "obs_value")
        .agg(count("*").alias("rows"))
    )
    quantiles = (
        value_at_rank("obs_value", col("all_rows") * pct / 100).alias(f"p{pct:02d}")
        for pct in percentiles
    )
    cumulative_counts = with_banded_cumulative_counts(
        histograms, group_keys, "obs_value"
    )
    return cumulative_counts.groupBy(*group_keys).agg(
        F.sum("rows").alias("value_count"), *quantiles
    )


def heavy_hitters(df: DataFrame, key: str, min_fraction: float) -> DataFrame:
    """Return keys that account for at least ``min_fraction`` of the rows with a non-null key, with their count in ``rows``."""
    counts = df.filter(isnotnull(key)).groupBy(key).agg(count("*").alias("rows"))
    return counts.filter(col("rows") / df.agg(count(key)).scalar() >= min_fraction)


def sample_per_group(
    df: DataFrame, keys: Sequence[str], sample_size: int, seed: int
) -> DataFrame:
    """Sample ``sample_size`` rows per group without replacement. The result depends only on the data and ``seed``.

    Uses systematic sampling over each group's rows in hash order: evenly spaced positions from a random start.
    Every row, including each duplicate, therefore has the same inclusion probability. To avoid a full sort,
    per-bucket counts identify the hash buckets that contain a sampled position, and only those are sorted.
    Keys must not be null.
    """
    bucket_keys = [*keys, "_bucket"]
    hashed = df.withColumn("_hash", xxhash64(lit(seed), *df.columns))
    hashed = hashed.withColumn(
        "_bucket",
        pmod("_hash", lit(max(sample_size * _BUCKETS_PER_DRAW, _MIN_BUCKETS))),
    )

    def count_samples_before(position: Column) -> Column:
        start = pmod(xxhash64(lit(seed), *keys), "_group_rows")
        return call_function(
            "div",
            position * least("_group_rows", lit(sample_size)) + start,
            col("_group_rows"),
        )

    def count_samples_in_range(end: Column) -> Column:
        return count_samples_before(end) - count_samples_before(end - col("rows"))

    sampled_buckets = (
        with_cumulative_counts(
            hashed.groupBy(*bucket_keys).agg(count("*").alias("rows")),
            keys,
            ["_bucket"],
        )
        .withColumnRenamed("all_rows", "_group_rows")
        .filter(count_samples_in_range(col("rows_so_far")) > 0)
        .selectExpr(*bucket_keys, "_group_rows", "rows_so_far - rows AS _offset")
    )
    candidates = lookup_join(hashed, sampled_buckets, bucket_keys, "inner")
    candidate_counts = candidates.groupBy(*candidates.columns).agg(
        count("*").alias("rows")
    )
    copy_count = count_samples_in_range(col("_offset") + col("rows_so_far")).cast("int")
    return (
        with_cumulative_counts(candidate_counts, bucket_keys, ["_hash", *df.columns])
        .withColumn("_copy", explode(array_repeat(lit(0), copy_count)))
        .select(*df.columns)
    )
