"""Algorithms on the proximity graph, in which an edge connects sites within a radius of each other.

A dense cluster has a quadratic number of edges, so the full edge list is never built. Co-located sites form a
single node. In a dense grid cell, edges are initially generated for only a few hub nodes. Non-hub nodes then
search for omitted edges that would improve their labels until convergence. The result is identical to that
of the full graph.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnotnull,
    least,
    struct,
    when,
    xxhash64,
)

from gaugebook import limits
from gaugebook.functions.sphere import round_to_millimetre, z_order
from gaugebook.operators import graph
from gaugebook.operators.grid import (
    CELL_COLUMNS,
    LOCATION_COLUMNS,
    TOLERANCE_KM,
    with_other_prefix,
    to_points,
    distance_to_other,
    assign_cells,
    km_literal,
    distinct_locations,
    join_within_radius,
    join_within_chord_distance,
)
from gaugebook.operators.joins import lookup_join, many_to_many_join
from gaugebook.operators.patches import (
    PATCH_COLUMNS,
    with_patch_centres,
    assign_patches,
    patch_radius,
)
from gaugebook.operators.ranking import top_per_group
from gaugebook.workspace import IterationState, materialize, materialize_with_total

_HUBS_PER_DENSE_CELL = 2


def find_site_components(sites: DataFrame, radius_km: float) -> DataFrame:
    """Return each site's connected component as ``group_id`` (its lowest station id) and ``group_size``."""

    def compute_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
        components = graph.connected_components(edges).selectExpr(
            "node AS origin", "origin AS merged"
        )
        return (
            lookup_join(nodes, components, ["origin"])
            .withColumn("origin", coalesce("merged", "origin"))
            .drop("merged")
        )

    def update_labels(
        nodes: DataFrame, edges: DataFrame, improving_edges: DataFrame
    ) -> DataFrame:
        """Merge components, contracting each to a single node so that only edges between them are traversed."""
        component_edges = improving_edges.groupBy(
            col("origin").alias("source"), col("other_origin").alias("target")
        )
        return compute_labels(
            nodes, component_edges.agg(F.min("locality").alias("locality"))
        )

    points = materialize(to_points(sites.select("station_id", *LOCATION_COLUMNS)))
    initial_nodes = distinct_locations(points).selectExpr(
        "*", "0 AS hops", "station_id AS origin"
    )
    labels = _label_nodes(
        initial_nodes, radius_km, compute_labels, update_labels, hops_per_link=0
    )
    sizes = labels.groupBy("origin").agg(F.sum("sites").alias("group_size"))
    groups = lookup_join(labels, sizes, ["origin"]).selectExpr(
        *LOCATION_COLUMNS, "origin AS group_id", "group_size"
    )
    return lookup_join(points, groups, LOCATION_COLUMNS).select(
        "station_id", "group_id", "group_size"
    )


def hops_to_seeds(sites: DataFrame, radius_km: float) -> DataFrame:
    """Return the ``hops`` from each site to the nearest ``is_seed`` site, and that seed's id as ``origin``.

    Ties are broken by lowest id, a seed is its own origin, and both columns are null if no seed is reachable.
    """

    def propagate_labels(
        nodes: DataFrame, edges: DataFrame, frontier: DataFrame
    ) -> DataFrame:
        reached = graph.nearest_origins(edges, frontier).selectExpr(
            "node AS station_id", "struct(hops, origin) AS found"
        )
        best_label = least("found", when(isnotnull("origin"), struct("hops", "origin")))
        labelled = nodes.join(reached, "station_id", "left")
        return labelled.withColumns(
            {"hops": best_label.hops, "origin": best_label.origin}
        ).drop("found")

    def compute_labels(nodes: DataFrame, edges: DataFrame) -> DataFrame:
        return propagate_labels(
            nodes,
            edges,
            nodes.filter("is_seed").selectExpr("station_id AS node", "hops", "origin"),
        )

    def update_labels(
        nodes: DataFrame, edges: DataFrame, improving_edges: DataFrame
    ) -> DataFrame:
        """Propagate only from nodes whose label improves, and only through nodes whose label could still improve."""
        frontier = improving_edges.selectExpr(
            "source AS node", "other_hops + 1 AS hops", "other_origin AS origin"
        )
        (min_hops,) = frontier.agg(F.min("hops")).first()
        settled = nodes.filter(col("hops") < min_hops).selectExpr(
            "station_id AS source"
        )
        return propagate_labels(
            nodes,
            edges.join(settled, "source", "anti").unionByName(
                improving_edges.select(*edges.columns)
            ),
            frontier,
        )

    points = materialize(
        to_points(sites.select("station_id", "is_seed", *LOCATION_COLUMNS))
    )
    # The seeds at a location form a separate node, since co-located non-seed sites are one hop away from them.
    initial_nodes = distinct_locations(points, ["is_seed"]).selectExpr(
        "*", "IF(is_seed, 0, NULL) AS hops", "IF(is_seed, station_id, NULL) AS origin"
    )
    labels = _label_nodes(
        initial_nodes, radius_km, compute_labels, update_labels, hops_per_link=1
    )
    reachable = labels.filter(isnotnull("origin")).select(
        *LOCATION_COLUMNS, "is_seed", "hops", "origin"
    )
    labelled_sites = lookup_join(points, reachable, [*LOCATION_COLUMNS, "is_seed"])
    return labelled_sites.selectExpr(
        "station_id", "hops", "IF(is_seed, station_id, origin) AS origin"
    )


def thin_sites(sites: DataFrame, radius_km: float) -> DataFrame:
    """Select a maximal independent set: sites more than ``radius_km`` apart, with every site within that radius of one.

    Each iteration picks one remaining candidate per grid cell, selects those that outrank all nearby candidates,
    and removes them and their neighbours from consideration (after Luby, 1986). Priorities are hashes of the ids,
    so the result is deterministic. Candidates are sparse, so no join is quadratic even in a dense cluster.
    """
    points = materialize(to_points(sites.select("station_id", *LOCATION_COLUMNS)))
    prioritized = distinct_locations(points).withColumn(
        "priority", xxhash64("station_id")
    )
    nodes, remaining_count = materialize_with_total(prioritized, count("*"))
    remaining = nodes
    selected = nodes.limit(0)
    state = IterationState()
    while remaining_count:
        candidates = materialize(
            _top_nodes_per_cell(remaining, radius_km / 2, 1).select(*nodes.columns)
        )
        newly_selected = materialize(
            join_within_radius(candidates, candidates, radius_km)
            .groupBy(*nodes.columns)
            .agg(
                expr(
                    "every((priority, station_id) <= (other_priority, other_station_id))"
                ).alias("wins")
            )
            .filter("wins")
            .drop("wins")
        )
        covered = join_within_radius(remaining, newly_selected, radius_km).select(
            "station_id"
        )
        remaining, remaining_count = state.save(
            remaining.join(covered, "station_id", "anti"), count("*")
        )
        selected = selected.unionByName(newly_selected)

    nearby = join_within_radius(nodes, selected, radius_km).selectExpr(
        *LOCATION_COLUMNS, "other_station_id AS kept_id", "distance_km"
    )
    nearest = top_per_group(
        nearby, LOCATION_COLUMNS, [round_to_millimetre(), "kept_id"], 1
    ).select(*LOCATION_COLUMNS, "kept_id")
    return lookup_join(points, nearest, LOCATION_COLUMNS).selectExpr(
        "station_id", "station_id = kept_id AS is_kept", "kept_id"
    )


def _top_nodes_per_cell(nodes: DataFrame, cell_size_km: float, limit: int) -> DataFrame:
    """Return up to ``limit`` nodes per grid cell, with their ``rank`` by station id hash."""
    cells = assign_cells(nodes, km_literal(cell_size_km + TOLERANCE_KM))
    return top_per_group(
        cells, CELL_COLUMNS, [xxhash64("station_id"), "station_id"], limit
    )


def _with_hub_flag(nodes: DataFrame, radius_km: float) -> DataFrame:
    """Add ``is_hub``, which is true for all nodes in a sparse cell and the top-ranked nodes in a dense cell."""
    density_threshold = limits.DENSE_CELL_LOCATIONS.of(nodes)
    hubs = (
        _top_nodes_per_cell(nodes, radius_km, density_threshold + 1)
        .withColumn(
            "is_crowded",
            F.max("rank").over(Window.partitionBy(*CELL_COLUMNS)) > density_threshold,
        )
        .filter(~col("is_crowded") | (col("rank") <= _HUBS_PER_DENSE_CELL))
        .selectExpr("station_id", "true AS is_hub")
    )
    return nodes.join(hubs, "station_id", "left").fillna(False, ["is_hub"])


def _pairs_to_edges(pairs: DataFrame, *extra_columns: str) -> DataFrame:
    endpoints = col("station_id").alias("source"), col("other_station_id").alias(
        "target"
    )
    return pairs.select(*endpoints, z_order().alias("locality"), *extra_columns)


def _label_nodes(
    nodes: DataFrame,
    radius_km: float,
    compute_labels: Callable[[DataFrame, DataFrame], DataFrame],
    update_labels: Callable[[DataFrame, DataFrame, DataFrame], DataFrame],
    hops_per_link: int,
) -> DataFrame:
    """Compute the ``hops`` and ``origin`` that ``compute_labels`` would assign on the full graph, adding edges only as needed.

    ``compute_labels`` runs once on the hub edges. ``update_labels`` then applies improving non-hub edges until none remain.
    """
    nodes = materialize(_with_hub_flag(nodes, radius_km))
    state = IterationState()
    pairs = join_within_radius(nodes, nodes.filter("is_hub"), radius_km).filter(
        "NOT is_hub OR station_id < other_station_id"
    )
    hub_edges = materialize(_pairs_to_edges(pairs))
    nodes, non_hub_count = state.save(
        compute_labels(nodes, hub_edges), count_if(~col("is_hub"))
    )
    while non_hub_count:
        edge_query = _find_improving_edges(
            nodes.filter("NOT is_hub"), radius_km, hops_per_link
        )
        improving_edges, edge_count = materialize_with_total(edge_query, count("*"))
        if not edge_count:
            break
        nodes, _ = state.save(
            update_labels(nodes, hub_edges, improving_edges), count("*")
        )
    return nodes


def _find_improving_edges(
    non_hubs: DataFrame, radius_km: float, hops_per_link: int
) -> DataFrame:
    """For each node whose label a neighbour can improve, return the edge to the best such neighbour.

    Nodes are first compared with the distinct labels of each patch, then only with members of nearby patches
    that have a better label. Nodes with equal labels are never paired.
    """
    patch_label_columns = [*PATCH_COLUMNS, "hops", "origin"]
    join_keys = [f"other_{name}" for name in patch_label_columns]
    members = assign_patches(non_hubs.filter(isnotnull("origin")), radius_km)
    patches = materialize(
        with_patch_centres(members.select(*patch_label_columns).distinct(), radius_km)
    )
    search_radius_km = radius_km + patch_radius(radius_km)
    candidates = (
        join_within_chord_distance(
            non_hubs,
            patches,
            km_literal(search_radius_km),
            km_literal(2 * search_radius_km),
        )
        .filter(
            f"origin IS NULL OR (other_hops + {hops_per_link}, other_origin) < (hops, origin)"
        )
        .select(*non_hubs.columns, *join_keys)
    )
    pairs = many_to_many_join(
        materialize(candidates), with_other_prefix(members, []), join_keys
    ).filter(distance_to_other() <= radius_km)
    best_pairs = top_per_group(
        pairs, ["station_id"], ["other_hops", "other_origin", "other_station_id"], 1
    )
    return _pairs_to_edges(best_pairs, "origin", "other_hops", "other_origin")
