"""Join strategies for skewed keys and for tables that are too large to broadcast."""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from gaugebook import limits
from gaugebook.operators.sieve import split_candidate_matches
from gaugebook.workspace import materialize_with_total

# Expected sample size for a key at the hot-key threshold, enough to estimate its row count to about 10%.
_MIN_SAMPLE_ROWS = 100

# Block ID column added by ``block_join``.
BLOCK_COLUMN = "_block"


def lookup_join(
    facts: DataFrame, lookup_table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join potentially skewed ``facts`` to a lookup table with few rows per key.

    The lookup table is broadcast if its measured size allows. Otherwise both sides are shuffled, and hot keys
    are salted across multiple tasks. ``how`` is ``left``, ``inner``, ``semi`` or ``anti``.
    The lookup table is materialized once, when this function is called.
    """
    return prepare_lookup_join(lookup_table, keys, how)(facts)


def prepare_lookup_join(
    lookup_table: DataFrame, keys: Sequence[str], how: str = "left"
) -> Callable[[DataFrame], DataFrame]:
    """Materialize and measure a table once and return a reusable ``lookup_join``, e.g. for streaming micro-batches."""
    lookup_table, table_bytes = materialize_with_total(
        lookup_table, F.sum(estimate_row_bytes(lookup_table))
    )
    return lambda facts: _join_by_table_size(
        facts, lookup_table, table_bytes, list(keys), how
    )


def sparse_lookup_join(
    facts: DataFrame, lookup_table: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Run a ``semi`` or ``anti`` ``lookup_join`` for facts that are cheap to rescan and rarely match.

    If the lookup table is too large to broadcast, only candidate matches are shuffled for the exact join.
    """
    keys = list(keys)
    lookup_table, table_bytes = materialize_with_total(
        lookup_table, F.sum(estimate_row_bytes(lookup_table))
    )
    if (
        table_bytes <= limits.BROADCAST_BYTES.of(lookup_table)
        or facts.select(keys).dtypes != lookup_table.select(keys).dtypes
    ):
        return _join_by_table_size(facts, lookup_table, table_bytes, keys, how)
    candidates, unmatched = split_candidate_matches(facts, lookup_table, keys)
    joined = _join_by_table_size(candidates, lookup_table, table_bytes, keys, how)
    return joined.unionByName(unmatched) if how == "anti" else joined


def many_to_many_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames whose keys may be skewed on both sides.

    A key that produces too many pairs for one task is split into square tiles, with each pair in exactly one tile.
    Both inputs are read twice, so they should be cheap to compute or materialized.
    """
    keys = list(keys)
    tile_rows = limits.TILE_ROWS.of(left)
    return _tiled_join(
        left,
        right,
        keys,
        "inner",
        _plan_tilings(
            _estimate_join_key_counts(left, right, keys), tile_rows, tile_rows**2
        ),
    )


def block_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Join like ``many_to_many_join``, but co-locate all matches for each distinct left row in one partition.

    The left rows of a hot key are split into blocks, and the right rows are replicated to each block. The result is
    partitioned by ``keys`` and ``BLOCK_COLUMN``, so a grouping or window that includes these columns needs no shuffle.
    """
    block_keys = [*keys, BLOCK_COLUMN]
    tile_rows = limits.TILE_ROWS.of(left)
    # Cap the match count at one tile, since further matches add little to a left row's aggregate.
    capped_pairs = col("left") * least("right", lit(tile_rows))
    key_counts, pair_count = materialize_with_total(
        _estimate_join_key_counts(left, right, keys), F.sum(capped_pairs)
    )
    partition_count = max(
        limits.full_task_count(left.sparkSession),
        pair_count // limits.TASK_PAIRS.of(left),
    )
    hot_keys = key_counts.select(
        "_key", ceil(col("left") / tile_rows).alias("_blocks")
    ).filter("_blocks > 1")
    join_block_counts = prepare_lookup_join(hot_keys, ["_key"])

    def partition_by_block(df: DataFrame, block_id: Column) -> DataFrame:
        with_counts = join_block_counts(df.withColumn("_key", xxhash64(*keys))).fillna(
            1, ["_blocks"]
        )
        return with_counts.select(
            *df.columns, block_id.alias(BLOCK_COLUMN)
        ).repartition(partition_count, *block_keys)

    hashed_block_id = pmod(xxhash64(*left.columns), "_blocks")
    all_block_ids = _explode_shard_ids(col("_blocks"))
    return partition_by_block(left, hashed_block_id).join(
        partition_by_block(right, all_block_ids).hint("merge"), block_keys
    )


def unordered_pairs(df: DataFrame, id_column: str) -> DataFrame:
    """Return each unordered pair of rows once, as the structs ``first`` and ``second`` in ID order.

    Rows are hashed into blocks, and only the tiles on and above the diagonal are joined.
    """
    df, row_count = materialize_with_total(df, count("*"))
    block_count = max(1, math.ceil(row_count / limits.TILE_ROWS.of(df)))
    blocked = df.select(
        struct("*").alias("row"),
        pmod(xxhash64(id_column), lit(block_count)).alias("block"),
    )
    sides = (
        blocked.selectExpr(
            "row AS one",
            "block AS low",
            f"explode(sequence(block, {block_count - 1}L)) AS high",
        ),
        blocked.selectExpr(
            "row AS other", "explode(sequence(0L, block)) AS low", "block AS high"
        ),
    )
    tile_keys = ["low", "high"]
    partition_count = min(block_count**2, limits.full_task_count(df.sparkSession))
    left, right = (side.repartition(partition_count, *tile_keys) for side in sides)
    is_ordered = f"one.{id_column} < other.{id_column}"
    pairs = left.join(right.hint("merge"), tile_keys).filter(
        f"low < high OR {is_ordered}"
    )
    return pairs.selectExpr(
        f"IF({is_ordered}, one, other) AS first",
        f"IF({is_ordered}, other, one) AS second",
    )


def has_hot_key(df: DataFrame, keys: Sequence[str]) -> bool:
    """Return whether any key's estimated row count exceeds the per-task limit."""
    return (
        not _estimate_key_counts(df, keys)
        .filter(col("rows") > limits.GROUP_ROWS.of(df))
        .isEmpty()
    )


def deterministic_salt(df: DataFrame) -> Column:
    """Return a salt that is stable across task retries and spreads duplicate rows from different partitions."""
    return xxhash64(*df.columns, spark_partition_id())


def estimate_row_bytes(df: DataFrame) -> Column:
    """Return an upper bound on the size of each row in Spark's row format."""
    return _estimate_value_bytes(struct("*"), df.schema)


def _join_by_table_size(
    facts: DataFrame,
    lookup_table: DataFrame,
    table_bytes: int,
    keys: list[str],
    how: str,
) -> DataFrame:
    if table_bytes <= limits.BROADCAST_BYTES.of(lookup_table):
        return facts.join(broadcast(lookup_table), keys, how)
    max_group_rows = limits.GROUP_ROWS.of(facts)
    key_counts = _estimate_key_counts(facts, keys).selectExpr(
        "_key", "rows AS left", "1 AS right"
    )
    # Force a sort-merge join: Spark's estimate may be far below the measured size and trigger an auto-broadcast.
    return _tiled_join(
        facts,
        lookup_table.hint("merge"),
        keys,
        how,
        _plan_tilings(key_counts, max_group_rows, max_group_rows),
    )


def _estimate_join_key_counts(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count the ``left`` and ``right`` rows per hashed ``_key``."""
    key_hash = xxhash64(*keys).alias("_key")
    return (
        left.select(key_hash, lit(True).alias("is_left"))
        .union(right.select(key_hash, lit(False)))
        .groupBy("_key")
        .agg(
            count_if("is_left").alias("left"), count_if(~col("is_left")).alias("right")
        )
    )


def _estimate_key_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Estimate ``rows`` per hashed ``_key`` from a sample. This only selects the plan; every row is still processed."""
    sample_fraction = min(1.0, _MIN_SAMPLE_ROWS / limits.GROUP_ROWS.of(df))
    sampled_keys = df.select(xxhash64(*keys).alias("_key")).sample(
        sample_fraction, seed=0
    )
    return sampled_keys.groupBy("_key").agg(
        (count("*") / sample_fraction).alias("rows")
    )


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    """Return an upper bound on the size of a value in Spark's row format."""
    word_bytes = lit(8).cast("long")
    if isinstance(data_type, (StringType, BinaryType)):
        return word_bytes * 2 + coalesce(octet_length(value), lit(0))
    if isinstance(data_type, StructType):
        return sum(
            (
                _estimate_value_bytes(value[field.name], field.dataType)
                for field in data_type
            ),
            word_bytes * 2,
        )
    if isinstance(data_type, ArrayType):
        array_bytes = aggregate(
            value,
            word_bytes * 3,
            lambda acc, item: acc + _estimate_value_bytes(item, data_type.elementType),
        )
        return coalesce(array_bytes, word_bytes)
    return word_bytes


def _plan_tilings(
    key_counts: DataFrame, rows_per_shard: int, max_task_pairs: int
) -> DataFrame:
    """Return the key hash and per-side shard counts for each key that produces too many pairs for one task."""
    pair_count = col("left").cast("double") * col("right")
    shard_counts = (
        ceil(col(side) / rows_per_shard).alias(f"_{side}") for side in ("left", "right")
    )
    return key_counts.filter(pair_count > max_task_pairs).select(
        "_key", struct(*shard_counts).alias("_tiling")
    )


def _explode_shard_ids(shard_count: Column) -> Column:
    return explode(sequence(lit(0).cast("long"), shard_count - 1))


def _tiled_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, tilings: DataFrame
) -> DataFrame:
    tilings, hot_key_count = materialize_with_total(tilings, count("*"))
    if not hot_key_count:
        return left.join(right, keys, how)
    tile_keys = [*keys, "_left", "_right"]
    max_broadcast_keys = limits.BROADCAST_TILINGS.of(left)
    largest_tilings = tilings.orderBy(
        expr("_tiling._left + _tiling._right").desc(), "_key"
    ).limit(max_broadcast_keys)

    def join_tilings(df: DataFrame) -> DataFrame:
        """Attach each key's tiling, broadcasting those of the hottest keys. The rest have few enough rows to shuffle."""
        df = df.withColumns({"_key": xxhash64(*keys), "_salt": deterministic_salt(df)})
        if hot_key_count <= max_broadcast_keys:
            return df.join(broadcast(tilings), "_key", "left")
        return (
            df.join(broadcast(largest_tilings), "_key", "left")
            .withColumn("_key", expr("IF(_tiling IS NULL, _key, _salt)"))
            .join(
                tilings.withColumnRenamed("_tiling", "_fetched").hint("merge"),
                "_key",
                "left",
            )
            .withColumn("_tiling", coalesce("_tiling", "_fetched"))
        )

    def partition_by_tile(
        df: DataFrame, salt_column: str, replica_column: str
    ) -> DataFrame:
        return (
            join_tilings(df)
            .select("*", "_tiling.*")
            .fillna(1, [salt_column, replica_column])
            .select(
                *df.columns,
                pmod("_salt", salt_column).alias(salt_column),
                _explode_shard_ids(col(replica_column)).alias(replica_column),
            )
            .repartition(limits.full_task_count(df.sparkSession), *tile_keys)
        )

    joined = partition_by_tile(left, "_left", "_right").join(
        partition_by_tile(right, "_right", "_left").hint("merge"), tile_keys, how
    )
    return joined.drop("_left", "_right")
