"""Group the locations of a dense cluster into patches: cubic cells much smaller than the search radius.

A location well inside the radius around a patch is a neighbour of all its members; one well outside is a neighbour of none.
Only locations in the boundary region between the two need to be compared with each member.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, coalesce, col, lit, struct, xxhash64

from gaugebook import limits
from gaugebook.functions.sphere import AXES, chord_km
from gaugebook.operators.grid import (
    LOCATION_COLUMNS,
    POINT_COLUMNS,
    TOLERANCE_KM,
    distance_to_other,
    assign_cells,
    km_literal,
    squared_chord_to_other,
    join_within_chord_distance,
)
from gaugebook.operators.joins import lookup_join, many_to_many_join
from gaugebook.workspace import materialize

PATCH_COLUMNS = ("patch_x", "patch_y", "patch_z")

_PATCHES_PER_RADIUS = 8


def assign_patches(points: DataFrame, radius_km: float) -> DataFrame:
    return assign_cells(points, km_literal(_patch_side(radius_km)), PATCH_COLUMNS)


def with_patch_centres(patches: DataFrame, radius_km: float) -> DataFrame:
    """Add the x, y and z coordinates of each patch's centre."""
    return patches.withColumns(
        {
            axis: (col(index) + 0.5) * _patch_side(radius_km)
            for axis, index in zip(AXES, PATCH_COLUMNS)
        }
    )


def patch_radius(radius_km: float) -> float:
    """Return the maximum distance in km from a patch's centre to any point in it."""
    return _patch_side(radius_km) * math.sqrt(3) / 2 + TOLERANCE_KM


def merge_equivalent_points(points: DataFrame, radius_km: float) -> DataFrame:
    """Snap points with identical neighbour sets to one representative location. ``points`` must be materialized.

    The set of point pairs within the radius is unchanged. Only dense patches are searched.
    """
    locations = assign_patches(points.select(*POINT_COLUMNS).distinct(), radius_km)
    dense_patches = (
        locations.groupBy(*PATCH_COLUMNS)
        .count()
        .filter(col("count") > limits.DENSE_CELL_LOCATIONS.of(points))
        .select(*PATCH_COLUMNS)
    )
    if dense_patches.isEmpty():
        return points

    dense_patches = materialize(dense_patches)
    locations = materialize(locations)
    inner_km = max(chord_km(radius_km) - patch_radius(radius_km), 0)
    outer_km = radius_km + patch_radius(radius_km)
    boundary_locations = (
        join_within_chord_distance(
            with_patch_centres(dense_patches, radius_km),
            locations,
            km_literal(outer_km),
            km_literal(2 * outer_km),
        )
        .filter(squared_chord_to_other() >= inner_km**2)
        .select(*PATCH_COLUMNS, "other_latitude", "other_longitude")
    )
    members = lookup_join(locations, dense_patches, PATCH_COLUMNS, "semi")
    boundary_pairs = many_to_many_join(
        members, materialize(boundary_locations), PATCH_COLUMNS
    ).filter(distance_to_other() <= radius_km)

    # Compute a 128-bit fingerprint of each member's boundary neighbours. The union retains members that have none.
    hash_parts = (
        bit_xor(xxhash64(lit(salt), "other_latitude", "other_longitude"))
        for salt in (1, 2)
    )
    by_member = members.unionByName(boundary_pairs, allowMissingColumns=True).groupBy(
        *PATCH_COLUMNS, *POINT_COLUMNS
    )
    fingerprints = materialize(by_member.agg(struct(*hash_parts).alias("kind")))
    representatives = fingerprints.groupBy(*PATCH_COLUMNS, "kind").agg(
        F.min(struct(*POINT_COLUMNS)).alias("leader")
    )
    mapping = lookup_join(
        fingerprints, representatives, [*PATCH_COLUMNS, "kind"]
    ).select(*LOCATION_COLUMNS, "leader")
    snapped = lookup_join(points, mapping, LOCATION_COLUMNS).withColumns(
        {name: coalesce(f"leader.{name}", name) for name in POINT_COLUMNS}
    )
    return materialize(snapped.select(*points.columns))


def _patch_side(radius_km: float) -> float:
    return radius_km / _PATCHES_PER_RADIUS + TOLERANCE_KM
