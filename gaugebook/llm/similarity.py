"""Shared helpers for near-duplicate detection: tiled pairwise comparison and connected component labelling."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from gaugebook import limits
from gaugebook.llm.arrays import iter_groups
from gaugebook.operators.graph import connected_components
from gaugebook.operators.joins import lookup_join
from gaugebook.workspace import materialize_as_table

TileComparator = Callable[
    [pa.RecordBatch, pa.RecordBatch, np.ndarray], Iterator[pa.RecordBatch]
]


def compare_in_tiles(df: DataFrame, compare: TileComparator, schema: str) -> DataFrame:
    """Compare every pair within a ``group`` in which at least one row has ``is_open`` set, exactly once.

    Each row needs a ``node`` that is unique within its group, and the group's ``open_rows`` and ``closed_rows`` counts.
    A group is split into blocks of about ``tile_rows`` rows, and a tile is a pair of blocks. ``compare`` receives both
    blocks and a boolean mask of the pairs to evaluate. Pairs are never materialised as rows, and the tiles of a large
    group are distributed across tasks.
    """
    open_blocks, closed_blocks = (
        ceil(col(name) / col("tile_rows")) for name in ("open_rows", "closed_rows")
    )
    node_hash = xxhash64("node")
    block = when(col("is_open"), pmod(node_hash, open_blocks)).otherwise(
        open_blocks + pmod(node_hash, closed_blocks)
    )
    num_partners = when(col("is_open"), open_blocks + closed_blocks).otherwise(
        open_blocks
    )
    tile_key = ["group", "left_block", "right_block"]

    def compare_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tile in iter_groups(batches, tile_key):
            blocks = tile["block"].to_numpy()
            left_block = tile["left_block"][0].as_py()
            right_block = tile["right_block"][0].as_py()
            left = tile[: np.searchsorted(blocks, left_block, "right")]
            right = tile[np.searchsorted(blocks, right_block) :]
            pair_mask = np.ones((len(left), len(right)), bool)
            pair_mask = (
                np.triu(pair_mask, 1) if left_block == right_block else pair_mask
            )
            if pair_mask.any():
                yield from compare(left, right, pair_mask)

    return (
        df.select(
            "*",
            block.alias("block"),
            explode(sequence(lit(0), num_partners - 1)).alias("partner"),
        )
        .withColumns(
            {
                "left_block": least("block", "partner"),
                "right_block": greatest("block", "partner"),
            }
        )
        .drop("partner", "is_open", "open_rows", "closed_rows")
        .repartition(limits.full_task_count(df.sparkSession), *tile_key)
        .sortWithinPartitions(*tile_key, "block")
        .mapInArrow(compare_tiles, schema)
    )


def find_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in ``source`` or ``target`` to ``origin``, the smallest node in its connected component."""
    return materialize_as_table(
        connected_components(
            edges.select("source", "target", col("source").alias("locality"))
        )
    )


def with_component_ids(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add each node's ``origin`` and its ``component_id``, the minimum ``first_id`` in that component."""
    joined = nodes.join(components, "node", "left")
    component_ids = (
        joined.filter("origin IS NOT NULL")
        .groupBy("origin")
        .agg(F.min("first_id").alias("component_id"))
    )
    labelled = lookup_join(
        joined.withColumn("origin", coalesce("origin", "node")),
        component_ids,
        ["origin"],
    )
    return labelled.withColumn("component_id", coalesce("component_id", "first_id"))
