"""Spatial searches over sites: pairs within a radius, closest pairs and k-nearest neighbours.

All results are exact. Distances are compared at millimetre precision, and ties are broken by lowest id.

Searches without a fixed radius first sort the sites along a Z-order (Morton) curve. A site's distances to adjacent
sites on the curve give an upper bound on its search radius, so one grid join suffices even with skewed density.
Co-located sites are limited to the number that could appear in the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    get,
    lead,
    lit,
    posexplode,
    sort_array,
    spark_partition_id,
    struct,
    transform,
    when,
    xxhash64,
)

from gaugebook.functions.sphere import (
    HALF_CIRCUMFERENCE_KM,
    distance_km,
    round_to_millimetre,
    z_order,
)
from gaugebook.operators.grid import (
    CELL_COLUMNS,
    LOCATION_COLUMNS,
    POINT_COLUMNS,
    TOLERANCE_KM,
    to_points,
    distance_to_other,
    assign_cells,
    explode_to_overlapping_cells,
    join_within_radius,
    join_within_chord_distance,
)
from gaugebook.operators.joins import lookup_join, unordered_pairs
from gaugebook.operators.ranking import top_per_group
from gaugebook.workspace import materialize

_PAIR_COLUMNS = ("station_id AS id1", "other_station_id AS id2", "distance_km")
_UNIQUE_PAIR_CONDITION = "station_id < other_station_id"


def pairs_within_radius(sites: DataFrame, radius_km: float) -> DataFrame:
    """Return ``id1``, ``id2`` and ``distance_km`` for each pair of sites at most ``radius_km`` apart."""
    points = materialize(to_points(sites.select("station_id", *LOCATION_COLUMNS)))
    return (
        join_within_radius(points, points, radius_km)
        .filter(_UNIQUE_PAIR_CONDITION)
        .selectExpr(*_PAIR_COLUMNS)
    )


def pairwise_distances(sites: DataFrame) -> DataFrame:
    """Return every unordered pair of sites with its distance, prefixing the second site's columns with ``other_``.

    The output is quadratic in the number of sites, so this is intended for small inputs; large inputs are
    processed in tiles. The searches in this module never build the full table.
    """
    other_columns = (
        col("second")[name].alias(f"other_{name}") for name in sites.columns
    )
    pairs = unordered_pairs(sites, "station_id").select("first.*", *other_columns)
    return pairs.withColumn("distance_km", distance_to_other())


def closest_pairs(sites: DataFrame, k: int, group_key: str) -> DataFrame:
    """Return the ``k`` closest pairs of sites per ``group_key``, with their ``rank``. The key must not be null."""
    points = _lowest_ids_per_location(
        to_points(sites.select(group_key, "station_id", *LOCATION_COLUMNS)),
        k + 1,
        [group_key],
    )
    partitioned, curve_window = _partition_along_curve(points, [group_key])
    next_location = [lead(name).over(curve_window) for name in LOCATION_COLUMNS]
    adjacent_distances = partitioned.select(
        group_key,
        distance_km(*map(col, LOCATION_COLUMNS), *next_location).alias("step"),
    )
    # The largest distance among any ``k`` distinct pairs is an upper bound for the k-th closest pair.
    bounds = (
        top_per_group(adjacent_distances, [group_key], [asc_nulls_last("step")], k)
        .groupBy(group_key)
        .agg(_search_radius(when(count("step") == k, F.max("step"))))
    )
    points_with_radius = lookup_join(points, bounds, [group_key], "inner")
    pairs = (
        join_within_chord_distance(
            points_with_radius,
            points_with_radius,
            "reach",
            "2 * reach",
            [group_key, "reach"],
        )
        .filter(_UNIQUE_PAIR_CONDITION)
        .withColumn("distance_km", distance_to_other())
        .selectExpr(group_key, *_PAIR_COLUMNS)
    )
    return top_per_group(pairs, [group_key], [round_to_millimetre(), "id1", "id2"], k)


def nearest_neighbours(sites: DataFrame, k: int) -> DataFrame:
    """Return each site's ``k`` nearest other sites, with ``neighbour_rank``, ``neighbour_id`` and ``distance_km``."""
    all_points = to_points(sites.select("station_id", *LOCATION_COLUMNS))
    points = _lowest_ids_per_location(all_points, k + 1, [])
    query_points = materialize(_compute_search_bounds(points, k))

    # Each query uses a grid sized to its search radius. Cell sizes are powers of two, so there are fewer than 40 grids.
    cell_sizes = [
        cell_size for (cell_size,) in query_points.select("side").distinct().collect()
    ]
    replicated = assign_cells(
        points.withColumn("side", explode(lit(cell_sizes).cast("array<double>"))),
        "side",
    )
    cell_key = xxhash64("side", *CELL_COLUMNS).alias("cell")
    query_cells = (
        explode_to_overlapping_cells(query_points, "reach", "side")
        .select(cell_key)
        .distinct()
    )
    targets = materialize(
        lookup_join(
            replicated.select("station_id", *POINT_COLUMNS, "side", cell_key),
            query_cells,
            ["cell"],
            "semi",
        )
    )
    candidates = join_within_chord_distance(
        query_points, targets, "reach", "side", ["side"]
    ).select(
        *LOCATION_COLUMNS,
        col("other_station_id").alias("neighbour_id"),
        distance_to_other().alias("distance_km"),
    )
    # Keep k + 1 candidates, since a site can appear in its own location's neighbour list.
    neighbour_lists = (
        top_per_group(
            candidates, LOCATION_COLUMNS, [round_to_millimetre(), "neighbour_id"], k + 1
        )
        .groupBy(*LOCATION_COLUMNS)
        .agg(
            expr(
                "sort_array(collect_list(struct(rank, neighbour_id, distance_km)))"
            ).alias("nearest")
        )
    )
    neighbours = expr(
        f"slice(filter(nearest, other -> other.neighbour_id != station_id), 1, {k})"
    )
    return (
        lookup_join(all_points, neighbour_lists, LOCATION_COLUMNS, "inner")
        .select("station_id", posexplode(neighbours).alias("index", "other"))
        .selectExpr(
            "station_id",
            "index + 1 AS neighbour_rank",
            "other.neighbour_id",
            "other.distance_km",
        )
    )


def _lowest_ids_per_location(
    points: DataFrame, limit: int, keys: Sequence[str]
) -> DataFrame:
    return materialize(
        top_per_group(points, [*keys, *LOCATION_COLUMNS], ["station_id"], limit)
    )


def _partition_along_curve(
    points: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, WindowSpec]:
    """Range-partition points evenly along the Z-order curve, and return them with an ordered window over each partition."""
    partitioned = points.withColumn("curve", z_order()).repartitionByRange(
        *keys, "curve", *LOCATION_COLUMNS
    )
    window = Window.partitionBy("stretch", *keys).orderBy(
        "curve", *LOCATION_COLUMNS, "station_id"
    )
    return partitioned.withColumn("stretch", spark_partition_id()), window


def _search_radius(upper_bound: Column) -> Column:
    """Convert a distance bound to a search radius. A null bound gives a radius that covers the whole Earth."""
    return (coalesce(upper_bound, lit(HALF_CIRCUMFERENCE_KM)) + TOLERANCE_KM).alias(
        "reach"
    )


def _compute_search_bounds(points: DataFrame, k: int) -> DataFrame:
    """For each location, compute a search radius (``reach``) covering more than ``k`` points and its grid cell size (``side``)."""
    partitioned, curve_window = _partition_along_curve(points, [])
    adjacent_locations = collect_list(struct(*LOCATION_COLUMNS)).over(
        curve_window.rowsBetween(-k, k)
    )
    distances = transform(
        "beside",
        lambda other: distance_km(
            *map(col, LOCATION_COLUMNS), other.latitude, other.longitude
        ),
    )
    return (
        partitioned.withColumn("beside", adjacent_locations)
        .filter("rank = 1")
        .select(*POINT_COLUMNS, _search_radius(get(sort_array(distances), k)))
        .withColumn("side", expr("pow(2, ceil(log2(2 * reach)))"))
    )
