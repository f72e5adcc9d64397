"""A two-pass external shuffle into shards, using only DataFrame operations.

The first pass assigns rows to buckets by a seeded hash. The second permutes each bucket with a Fisher-Yates shuffle
and writes it. Concatenating the buckets gives a uniformly random permutation of all rows, which is split into shards.
No global sort is needed: each task processes a span of consecutive buckets and knows its global row offset.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    element_at,
    expr,
    first,
    greatest,
    lit,
    pmod,
    reverse,
    row_number,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from gaugebook import limits
from gaugebook.llm.rows import with_identity
from gaugebook.operators.joins import lookup_join, estimate_row_bytes
from gaugebook.workspace import new_scratch_path


def shuffle_into_shards(
    docs: DataFrame,
    num_shards: int,
    output_dir: str | None = None,
    seed: int = 0,
    bucket_rows: int = 128,
    task_bytes: int = 64 << 20,
) -> DataFrame:
    """Shuffle all rows, write them as Parquet to ``shard=N`` partitions in a new ``output_dir``, and read them back.

    Adds ``shard`` and ``slot`` (a contiguous zero-based index within the shard), replacing columns with those names.
    Shard sizes differ by at most one row, and each file holds a sorted range of slots. The order depends on the seed
    and row content, not on input partitioning. Nulls, texts of any length and duplicates are shuffled like any other
    data. Empty input writes no data files. ``output_dir`` defaults to a temporary directory.

    A bucket has about ``bucket_rows`` rows, or fewer if they would exceed ``task_bytes``. SQL arrays are immutable, so
    each swap copies the bucket's index array. Small buckets keep that cheap, and each task processes many of them.
    """
    spark = docs.sparkSession
    output_dir = output_dir or new_scratch_path(docs.sparkSession)
    docs = docs.drop("shard", "slot")
    num_rows, total_bytes = docs.agg(
        greatest(count("*"), lit(1)), coalesce(F.sum(estimate_row_bytes(docs)), lit(0))
    ).first()
    num_buckets = max(
        math.ceil(num_rows / bucket_rows), math.ceil(total_bytes / task_bytes)
    )
    num_spans = min(
        num_buckets,
        max(math.ceil(total_bytes / task_bytes), limits.full_task_count(spark)),
    )

    bucketed = (
        with_identity(docs)
        .withColumn("bucket", pmod(xxhash64(lit(seed), "identity"), lit(num_buckets)))
        .withColumn(
            "span", expr(f"CAST(bucket * {num_spans} DIV {num_buckets} AS int)")
        )
    )
    span_offset = F.sum("count").over(Window.orderBy("span")) - col("count")
    offsets = (
        bucketed.groupBy("span")
        .count()
        .select("span", span_offset.alias("span_offset"))
    )
    sharded = (
        _assign_shuffled_positions(
            lookup_join(bucketed, offsets, ["span"]).repartitionById(num_spans, "span"),
            seed,
        )
        .withColumn(
            "shard", expr(f"CAST(position * {num_shards} DIV {num_rows} AS int)")
        )
        .select(
            "row.*",
            "shard",
            expr(
                f"position - (shard * {num_rows}L + {num_shards - 1}) DIV {num_shards} AS slot"
            ),
        )
    )
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )
    return spark.read.schema(sharded.schema).parquet(output_dir)


def fisher_yates(size: Column, *seeds: Column) -> Column:
    """Return a uniformly random permutation of 0 to ``size - 1``.

    Iterates from the end, swapping each element with a random one at or before its index.
    """

    def swap(permutation: Column, step: Column) -> Column:
        def swap_element(value: Column, index: Column) -> Column:
            swapped = when(index == step.last, permutation[step.drawn]).when(
                index == step.drawn, permutation[step.last]
            )
            return swapped.otherwise(value)

        return transform(permutation, swap_element)

    def sample_swap(last: Column) -> Column:
        return struct(
            last.alias("last"),
            pmod(xxhash64(*seeds, last), last + 1).cast("int").alias("drawn"),
        )

    indices = sequence(lit(0), size.cast("int") - 1)
    return aggregate(transform(reverse(indices), sample_swap), indices, swap)


def _assign_shuffled_positions(bucketed: DataFrame, seed: int) -> DataFrame:
    """Assign each ``row`` a global ``position``. Each bucket's permutation is computed once, on its first row."""
    bucket_window = Window.partitionBy("span", "bucket").orderBy("identity")
    full_bucket_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    numbered = bucketed.withColumns(
        {
            "in_span": row_number().over(
                Window.partitionBy("span").orderBy("bucket", "identity")
            ),
            "in_bucket": row_number().over(bucket_window),
            "bucket_size": count("*").over(full_bucket_window),
        }
    )
    permutation = when(
        col("in_bucket") == 1,
        fisher_yates(col("bucket_size"), lit(seed), col("bucket")),
    )
    shuffled_index = element_at(
        first(permutation).over(full_bucket_window), col("in_bucket")
    )
    return numbered.select(
        "row",
        (expr("span_offset + in_span - in_bucket") + shuffled_index).alias("position"),
    )
