"""First-row selection, top-N ranking and row numbering for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lead,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from gaugebook import limits
from gaugebook.operators.joins import has_hot_key, lookup_join, deterministic_salt
from gaugebook.workspace import materialize, materialize_with_total

SortOrder = Sequence[Column | str]


def first_line_per_key(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key``, keeping the row with the lowest ``line_no``."""
    return top_per_group(df, [key], ["line_no"], 1).drop("rank")


def top_rows(df: DataFrame, order_by: SortOrder, n: int, rank_col: str) -> DataFrame:
    """Return the top ``n`` rows, ranked from 1. Each task keeps only its local top ``n``, avoiding a full sort."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias(rank_col), "*"
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: SortOrder, n: int
) -> DataFrame:
    """Return the top ``n`` rows per group with their ``rank``, pruning each group before it is shuffled to one task.

    Spark prunes before the shuffle when ``n`` is within its window group limit threshold. Above it, a salted pass does.
    """

    def rank_and_limit(
        candidates: DataFrame, partition_cols: Sequence[str]
    ) -> DataFrame:
        rank = row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_by))
        return candidates.withColumn("rank", rank).filter(f"rank <= {n}")

    conf = df.sparkSession.conf
    if n > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        shard = pmod(
            deterministic_salt(df), lit(int(conf.get("spark.sql.shuffle.partitions")))
        )
        df = rank_and_limit(df.withColumn("_shard", shard), [*keys, "_shard"]).drop(
            "_shard", "rank"
        )
    return rank_and_limit(df, keys)


def number_in_stored_order(
    df: DataFrame, output_col: str, chunk_id: Column
) -> DataFrame:
    """Number rows from 1 by ``chunk_id``, then by physical order. A chunk is a contiguous row range in one partition.

    Offsets come from a cumulative sum of chunk sizes, so the rows are neither sorted nor shuffled.
    The input must be materialized to guarantee the same row positions in both passes.
    """
    indexed_df = df.withColumns(
        {"_piece": chunk_id, "_place": monotonically_increasing_id()}
    )
    chunk_sizes = indexed_df.groupBy("_piece").agg(
        count("*").alias("rows"), F.min("_place").alias("first_place")
    )
    preceding_rows = F.sum("rows").over(Window.orderBy("_piece")) - col("rows")
    offsets = chunk_sizes.select(
        "_piece", (preceding_rows - col("first_place") + 1).alias("_offset")
    )
    return lookup_join(indexed_df, offsets, ["_piece"]).select(
        (col("_place") + col("_offset")).alias(output_col), *df.columns
    )


def with_position_and_next_value(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Add each row's 1-based ``position`` in its group and the next row's ``value_col`` as ``next_value``.

    Keys must not be null, and ``order_by`` must be unique within a group. If any group is too large for one task,
    all rows are range-partitioned into chunks, which are numbered independently and offset by the preceding chunk sizes.
    """
    df, row_count = materialize_with_total(df, count("*"))
    if row_count <= limits.GROUP_ROWS.of(df) or not has_hot_key(df, keys):
        group_window = Window.partitionBy(*keys).orderBy(*order_by)
        return df.withColumns(
            {
                "position": row_number().over(group_window),
                "next_value": lead(value_col).over(group_window),
            }
        )

    chunked_df = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_chunk", spark_partition_id()
        )
    )
    offset_window = Window.partitionBy(*keys).orderBy("_chunk")
    chunk_stats = (
        chunked_df.groupBy(*keys, "_chunk")
        .agg(
            count("*").alias("_size"),
            min_by(value_col, struct(*order_by)).alias("_head"),
        )
        .withColumns(
            {
                "_before": F.sum("_size").over(offset_window) - col("_size"),
                "_after": lead("_head").over(offset_window),
            }
        )
    )
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(*order_by)
    local_position = row_number().over(chunk_window)
    return chunked_df.join(chunk_stats, [*keys, "_chunk"]).select(
        *df.columns,
        (col("_before") + local_position).alias("position"),
        when(local_position < col("_size"), lead(value_col).over(chunk_window))
        .otherwise(col("_after"))
        .alias("next_value"),
    )
