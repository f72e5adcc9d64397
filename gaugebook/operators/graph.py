"""Connected components and shortest paths for graphs with spatially local edges.

``edges`` has the columns ``source``, ``target`` and ``locality``, a numeric key that is similar for nearby
edges. Edges are undirected. They are range-partitioned by locality into blocks of bounded size, and each
task resolves as much as it can within its block. The number of distributed iterations therefore depends on
how many block boundaries a path crosses, not on its length: within a block, a path of a thousand stations
takes no more iterations than a single edge.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    spark_partition_id,
    struct,
)

from gaugebook import limits
from gaugebook.kernels import graph_blocks
from gaugebook.operators.joins import lookup_join
from gaugebook.workspace import IterationState, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` in ``edges`` with its ``origin``, the smallest node in its connected component.

    Each iteration merges every node into the smallest node it is connected to in any block. Only edges between
    distinct merged nodes carry over to the next iteration, so the graph contracts to its block boundaries.
    """
    components = None
    state = IterationState()
    node_type = edges.schema["source"].dataType.simpleString()
    while True:
        blocks, block_count = _partition_edges(edges)
        local_roots = blocks.select("source", "target").mapInPandas(
            graph_blocks.stars, f"node {node_type}, root {node_type}"
        )
        local_roots = materialize(
            local_roots.withColumn("locality", spark_partition_id())
        )
        node_mapping = local_roots.groupBy("node").agg(F.min("root").alias("origin"))
        components = (
            node_mapping
            if components is None
            else materialize(_relabel_nodes(components, "origin", node_mapping))
        )
        if block_count == 1:
            return components
        boundary_edges = _relabel_nodes(
            _relabel_nodes(local_roots, "node", node_mapping), "root", node_mapping
        ).where("node != root")
        endpoints = least("node", "root").alias("source"), greatest(
            "node", "root"
        ).alias("target")
        edges, edge_count = state.save(
            boundary_edges.groupBy(*endpoints).agg(F.min("locality").alias("locality")),
            count("*"),
        )
        if not edge_count:
            return components


def nearest_origins(edges: DataFrame, seeds: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` and its ``origin`` for each reachable ``node``, breaking ties by smallest origin.

    Paths start from ``seeds``, which has the same three columns. Once the labels of the boundary nodes have
    converged, each block is completed independently.
    """
    reversed_edges = edges.selectExpr(
        "target AS source", "source AS target", "locality"
    )
    blocks, block_count = _partition_edges(edges.unionByName(reversed_edges))
    blocks = materialize(
        blocks.select("source", "target", spark_partition_id().alias("block"))
    )
    frontier = seeds.join(
        blocks.selectExpr("source AS node", "block").distinct(), "node"
    )
    if block_count > 1:
        frontier = materialize(frontier)
        frontier = frontier.unionByName(_resolve_boundary_labels(blocks, frontier))
    return _min_label_per_node(
        _propagate_labels(blocks, frontier).drop("block").unionByName(seeds)
    )


def _resolve_boundary_labels(blocks: DataFrame, frontier: DataFrame) -> DataFrame:
    """Return the final labels of nodes shared by multiple blocks, with one row per node and block.

    Only these boundary nodes carry over between iterations, and labels propagate only in blocks that received updates.
    """
    node_blocks = blocks.select(
        explode(array("source", "target")).alias("node"), "block"
    ).distinct()
    blocks_per_node = count("*").over(Window.partitionBy("node"))
    boundary_nodes = materialize(
        node_blocks.withColumn("blocks", blocks_per_node)
        .where("blocks > 1")
        .drop("blocks")
    )
    labels = frontier.drop("block").limit(0)
    state = IterationState()
    while True:
        active_blocks = blocks.join(
            frontier.select("block").distinct(), "block", "semi"
        )
        candidates = (
            _propagate_labels(active_blocks, frontier)
            .join(boundary_nodes, "node", "semi")
            .withColumnRenamed("block", "found_in")
        )
        # Nulls sort first, so a candidate that ties with the existing label does not count as an update.
        best_labels = _min_label_per_node(
            labels.unionByName(candidates, allowMissingColumns=True), "found_in"
        )
        best_labels, update_count = state.save(best_labels, count("found_in"))
        labels = best_labels.drop("found_in")
        if not update_count:
            return labels.join(boundary_nodes, "node")
        frontier = (
            best_labels.join(boundary_nodes, "node")
            .where("found_in != block")
            .drop("found_in")
        )


def _propagate_labels(blocks: DataFrame, frontier: DataFrame) -> DataFrame:
    labels = frontier.select("node", "hops", "origin", col("block").alias("into"))
    cogrouped = blocks.groupBy("block").cogroup(labels.groupBy("into"))
    return cogrouped.applyInPandas(
        graph_blocks.flood, "node string, hops int, origin string, block int"
    )


def _min_label_per_node(labels: DataFrame, *tiebreakers: str) -> DataFrame:
    min_label = F.min(struct("hops", "origin", *tiebreakers)).alias("best")
    return labels.groupBy("node").agg(min_label).select("node", "best.*")


def _partition_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    block_count = edges.count() // limits.BLOCK_LINKS.of(edges) + 1
    if block_count == 1:
        return edges.repartition(1), block_count
    return (
        edges.repartitionByRange(block_count, "locality", "source", "target"),
        block_count,
    )


def _relabel_nodes(df: DataFrame, column: str, node_mapping: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with the node it was merged into, if any."""
    replacements = node_mapping.select(
        col("node").alias(column), col("origin").alias("_merged")
    )
    return (
        lookup_join(df, replacements, [column])
        .withColumn(column, coalesce("_merged", column))
        .drop("_merged")
    )
