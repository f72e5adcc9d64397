"""Near-duplicate embedding detection using a forest of random-projection spill trees.

Each tree node splits its vectors by its own random hyperplane through the origin, and vectors close to the hyperplane
go to both children. Hyperplanes are derived from a seed, so every task traverses the same trees without storing them.
The probability of missing a pair depends only on its angle, and the number of trees is derived from that probability.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from statistics import NormalDist

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    exists,
    explode,
    expr,
    forall,
    lit,
    monotonically_increasing_id,
    when,
    xxhash64,
)

from gaugebook.kernels.graph_blocks import stars
from gaugebook.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    mix64,
    positions_by_value,
)
from gaugebook.llm.rows import with_computed_columns
from gaugebook.llm.similarity import (
    compare_in_tiles,
    find_components,
    with_component_ids,
)
from gaugebook.operators.joins import lookup_join
from gaugebook.workspace import materialize_as_table, materialize_as_table_with_total

# Size of the pool of random directions. Each tree node uses one of them.
_NUM_DIRECTIONS = 4096

# Number of vectors routed through the trees per chunk.
_CHUNK_ROWS = 512

# Two seeded hashes that together identify a vector.
_DIGEST_COLUMNS = ["first_hash", "second_hash"]


@dataclass(frozen=True)
class ForestConfig:
    """Similarity threshold and forest parameters for near-duplicate detection.

    Vectors match if their cosine similarity is at least ``min_cosine``. The false negative rate is at most
    ``miss_rate`` at the threshold and far lower for closer pairs. A unit vector spills into both children if its
    projection, which has standard deviation 1, is within ``spill`` of zero. Leaves hold about ``leaf_rows`` vectors;
    leaves more than twice that size are compared in tiles.
    """

    min_cosine: float = 0.95
    miss_rate: float = 1e-4
    spill: float = 0.1
    leaf_rows: int = 768
    seed: int = 0

    def depth(self, vector_count: int) -> int:
        child_fraction = NormalDist().cdf(self.spill)
        return max(
            1,
            math.ceil(math.log(self.leaf_rows / max(vector_count, 1), child_fraction)),
        )

    def trees(self, depth: int) -> int:
        """Return the number of trees needed to meet ``miss_rate``.

        A split separates a pair only if the gap between its two projections spans the entire spill region.
        """
        normal = NormalDist()
        distance = math.sqrt(max(2 - 2 * self.min_cosine, 1e-9))
        z_score = 2 * self.spill / distance
        excess = distance * (normal.pdf(z_score) - z_score * normal.cdf(-z_score))
        split_miss_rate = min(
            2 * excess * normal.pdf(0) / math.sqrt(1 - distance**2 / 4),
            math.acos(self.min_cosine) / math.pi,
        )
        tree_miss_rate = 1 - (1 - split_miss_rate) ** depth
        return (
            math.ceil(math.log(self.miss_rate, tree_miss_rate))
            if tree_miss_rate > self.miss_rate
            else 1
        )


def near_duplicate_vectors(
    vectors: DataFrame,
    config: ForestConfig = ForestConfig(),
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Return each row's ``vec_id``, ``n_links`` (degree), ``component_id`` (the component's minimum id) and ``kept``.

    Every match is verified in double precision. Vectors that are null, empty or zero, or contain a null or non-finite
    value, never match; neither do vectors of different lengths. Identical vectors are searched once and match each
    other, including in duplicate rows. A null id is the component id only if the component has no other id. Other
    columns are ignored, and empty input returns no rows. Matches are counted within each task, so the full edge list
    is never materialized.
    """
    vector = col(vector_col)
    is_finite = forall(vector, lambda value: F.abs(value) < math.inf)
    valid_vector = when(is_finite & exists(vector, lambda value: value != 0), vector)
    rows = vectors.select(
        col(id_col).cast("long").alias("vec_id"), valid_vector.alias("vector")
    )
    rows = rows.withColumns(
        {name: xxhash64(lit(name), "vector") for name in _DIGEST_COLUMNS}
    )
    nodes, node_count = materialize_as_table_with_total(
        rows.where("vector IS NOT NULL")
        .groupBy(*_DIGEST_COLUMNS, "vector")
        .agg(F.min("vec_id").alias("first_id"), count("*").alias("copies"))
        .withColumn("node", monotonically_increasing_id()),
        count("*"),
    )
    matches = materialize_as_table(
        _search_leaves(
            nodes.select("node", "copies", "vector"), config, config.depth(node_count)
        )
    )
    edges = materialize_as_table(
        matches.where("node != root")
        .selectExpr("root AS source", "node AS target")
        .distinct()
    )
    degrees = matches.groupBy("node").agg(F.sum("partners").alias("partners"))
    components = (
        with_component_ids(nodes.drop("vector"), find_components(edges))
        .join(degrees, "node", "left")
        .selectExpr(
            *_DIGEST_COLUMNS,
            "coalesce(partners, 0) + copies - 1 AS n_links",
            "component_id"
        )
    )
    return (
        lookup_join(rows.drop("vector"), components, _DIGEST_COLUMNS)
        .selectExpr(
            "vec_id",
            "coalesce(n_links, 0) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", expr("vec_id <=> component_id"))
    )


def _search_leaves(nodes: DataFrame, config: ForestConfig, depth: int) -> DataFrame:
    """For each tile and matched ``node``, return the count of rows first matched there and its local ``root``."""

    def compute_leaf_ids(batches: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
        return ([_assign_leaves(config, depth, vectors)] for vectors in batches)

    assignments = materialize_as_table(
        with_computed_columns(
            nodes, compute_leaf_ids, col("vector"), "leaves array<long>"
        )
    )
    assignments = assignments.withColumn("group", explode("leaves"))
    tile_rows = 2 * config.leaf_rows
    oversized = (
        assignments.groupBy("group")
        .agg(count("*").alias("open_rows"))
        .where(col("open_rows") > tile_rows)
    )
    members = lookup_join(assignments, oversized, ["group"]).fillna(1, ["open_rows"])
    members = members.withColumns(
        {"is_open": lit(True), "closed_rows": lit(0), "tile_rows": lit(tile_rows)}
    )
    return compare_in_tiles(
        members,
        partial(_verify_tile, config.min_cosine),
        "node long, partners long, root long",
    )


def _to_scaled_matrix(vectors: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Convert equal-length vectors to a matrix and row norms. Scale by powers of two so squaring cannot overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)


def _assign_leaves(config: ForestConfig, depth: int, vectors: pa.Array) -> pa.Array:
    """Return the ids of all leaves that each vector reaches. A tree node's id is a hash of its path."""
    leaves = [None] * len(vectors)
    for dim, indices in positions_by_value(vectors.value_lengths().to_numpy()).items():
        rng = np.random.default_rng([config.seed, dim])
        directions = rng.standard_normal((_NUM_DIRECTIONS, dim), np.float32)
        roots = rng.integers(1 << 63, size=config.trees(depth), dtype=np.uint64)
        for chunk in np.array_split(indices, math.ceil(len(indices) / _CHUNK_ROWS)):
            matrix, norms = _to_scaled_matrix(vectors.take(chunk))
            unit_vectors = (matrix / norms[:, None]).astype(np.float32)
            assignments = [
                _descend_tree(unit_vectors, root, directions, depth, config.spill)
                for root in roots
            ]
            rows, leaf_ids = map(np.concatenate, zip(*assignments))
            for row, positions in positions_by_value(rows).items():
                leaves[chunk[row]] = leaf_ids[positions].view(np.int64)
    return to_list_array(leaves)


def _descend_tree(
    unit_vectors: np.ndarray,
    root: np.uint64,
    directions: np.ndarray,
    depth: int,
    spill: float,
) -> tuple[np.ndarray, np.ndarray]:
    rows = np.arange(len(unit_vectors))
    node_ids = np.full(len(unit_vectors), root)
    for _ in range(depth):
        projections = np.einsum(
            "ij,ij->i", unit_vectors[rows], directions[node_ids % len(directions)]
        )
        left_mask = projections <= spill
        right_mask = projections > -spill
        rows = np.concatenate([rows[left_mask], rows[right_mask]])
        node_ids = mix64(
            np.concatenate(
                [
                    node_ids[left_mask] - GOLDEN_RATIO_64,
                    node_ids[right_mask] + GOLDEN_RATIO_64,
                ]
            )
        )
    return rows, node_ids


def _verify_tile(
    min_cosine: float, left: pa.RecordBatch, right: pa.RecordBatch, wanted: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Verify a tile's pairs by cosine similarity. Count each pair once, in its shared leaf with the smallest id."""
    (left_matrix, left_norms), (right_matrix, right_norms) = _to_scaled_matrix(
        left["vector"]
    ), _to_scaled_matrix(right["vector"])
    cosines = left_matrix @ right_matrix.T
    cosines /= np.outer(left_norms, right_norms)
    is_match = wanted & (cosines >= min_cosine)
    left_leaves = _earlier_leaves(left, is_match.any(axis=1))
    right_leaves = _earlier_leaves(right, is_match.any(axis=0))
    for leaf in left_leaves.keys() & right_leaves.keys():
        is_match[left_leaves[leaf][:, None], right_leaves[leaf]] = False
    left_indices, right_indices = np.nonzero(is_match)
    if not len(left_indices):
        return
    sources = left["node"].to_numpy()[left_indices]
    targets = right["node"].to_numpy()[right_indices]
    (components,) = stars([pd.DataFrame({"source": sources, "target": targets})])
    nodes = components["node"].to_numpy()
    degrees = np.zeros(len(components), np.int64)
    np.add.at(
        degrees, nodes.searchsorted(sources), right["copies"].to_numpy()[right_indices]
    )
    np.add.at(
        degrees, nodes.searchsorted(targets), left["copies"].to_numpy()[left_indices]
    )
    yield pa.record_batch(
        {"node": nodes, "partners": degrees, "root": components["root"].to_numpy()}
    )


def _earlier_leaves(
    batch: pa.RecordBatch, has_match: np.ndarray
) -> dict[int, np.ndarray]:
    """Map each leaf id smaller than the tile's leaf id to the indices of the matched rows in that leaf."""
    rows = np.repeat(np.arange(len(batch)), batch["leaves"].value_lengths().to_numpy())
    leaves = batch["leaves"].flatten().to_numpy()
    keep_mask = has_match[rows] & (leaves < batch["group"][0].as_py())
    rows = rows[keep_mask]
    return {
        leaf: rows[positions]
        for leaf, positions in positions_by_value(leaves[keep_mask]).items()
    }
