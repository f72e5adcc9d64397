"""Distance joins using a 3D grid of cubic cells.

Points on one side of the join are assigned to their containing cell. Points on the other are replicated to
the cells their search sphere overlaps: at most eight, since a cell is at least as wide as the sphere. An
equi-join on the cell then finds each nearby pair exactly once, and ``many_to_many_join`` splits skewed cells
into tiles.

Inputs are *points*: rows with latitude, longitude, x, y and z, as produced by ``to_points``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from gaugebook.functions.sphere import (
    AXES,
    normalize_longitude,
    cartesian_columns,
    distance_km,
)
from gaugebook.operators.joins import BLOCK_COLUMN, block_join, many_to_many_join

LOCATION_COLUMNS = ("latitude", "longitude")
POINT_COLUMNS = (*LOCATION_COLUMNS, *AXES)
CELL_COLUMNS = ("cell_x", "cell_y", "cell_z")
CELL_BLOCK_COLUMNS = (*CELL_COLUMNS, BLOCK_COLUMN)

# Added to every search radius so that no pair is lost to floating-point error or millimetre rounding.
TOLERANCE_KM = 2e-6

# At this cell size a point is replicated to 3.4 cells on average. Smaller cells increase shuffle volume;
# larger cells increase the number of comparisons.
_REACHES_PER_SIDE = 4


def to_points(df: DataFrame) -> DataFrame:
    """Add Cartesian coordinates. Rows at the same location get identical values in all ``POINT_COLUMNS``."""
    return df.withColumn("longitude", normalize_longitude()).withColumns(
        cartesian_columns()
    )


def distinct_locations(points: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Deduplicate points by location and ``keys``, returning the minimum ``station_id`` and the ``sites`` count."""
    return points.groupBy(*POINT_COLUMNS, *keys).agg(
        F.min("station_id").alias("station_id"), count("*").alias("sites")
    )


def assign_cells(
    points: DataFrame, cell_size: str, column_names: Sequence[str] = CELL_COLUMNS
) -> DataFrame:
    """Add the grid cell containing each point. ``cell_size`` is a SQL expression for the edge length in km."""
    return points.withColumns(
        {
            name: expr(f"floor({axis} / ({cell_size}))")
            for name, axis in zip(column_names, AXES)
        }
    )


def explode_to_overlapping_cells(
    points: DataFrame, search_radius: str, cell_size: str
) -> DataFrame:
    """Replicate each point to every cell that overlaps the bounding box of its ``search_radius``."""
    for name, axis in zip(CELL_COLUMNS, AXES):
        cell_range = f"sequence(floor(({axis} - ({search_radius})) / ({cell_size})), floor(({axis} + ({search_radius})) / ({cell_size})))"
        points = points.selectExpr("*", f"explode({cell_range}) AS {name}")
    return points


def with_other_prefix(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prefix every column except the join keys with ``other_``."""
    return df.toDF(*(name if name in keys else f"other_{name}" for name in df.columns))


def distance_to_other() -> Column:
    return distance_km(
        *map(col, ("latitude", "longitude", "other_latitude", "other_longitude"))
    )


def squared_chord_to_other() -> Column:
    return expr(
        " + ".join(
            f"({axis} - other_{axis}) * ({axis} - other_{axis})" for axis in AXES
        )
    )


def join_within_chord_distance(
    points: DataFrame,
    other_points: DataFrame,
    search_radius: str,
    cell_size: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Join ``points`` to ``other_points`` on ``keys`` where the straight-line distance is at most ``search_radius``.

    ``search_radius`` is a SQL expression over ``points``. ``cell_size`` is a SQL expression over ``keys`` and must
    be at least twice the radius.
    """
    join_keys = [*keys, *CELL_COLUMNS]
    joined = many_to_many_join(
        explode_to_overlapping_cells(points, search_radius, cell_size),
        with_other_prefix(assign_cells(other_points, cell_size), join_keys),
        join_keys,
    )
    return joined.filter(
        squared_chord_to_other() <= expr(f"({search_radius}) * ({search_radius})")
    ).drop(*CELL_COLUMNS)


def join_within_radius(
    points: DataFrame,
    other_points: DataFrame,
    radius_km: float,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Join ``points`` to ``other_points`` with equal ``keys`` at most ``radius_km`` away, adding ``distance_km``."""
    search_radius = radius_km + TOLERANCE_KM
    candidates = join_within_chord_distance(
        points,
        other_points,
        km_literal(search_radius),
        km_literal(_REACHES_PER_SIDE * search_radius),
        keys,
    )
    return _filter_by_distance(candidates, radius_km)


def join_neighbourhoods(
    points: DataFrame,
    other_points: DataFrame,
    radius_km: float,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Join like ``join_within_radius``, but co-locate all pairs for a point in one partition.

    The result is partitioned by ``keys`` and ``CELL_BLOCK_COLUMNS``.
    """
    search_radius = radius_km + TOLERANCE_KM
    join_keys = [*keys, *CELL_COLUMNS]
    cell_size = km_literal(_REACHES_PER_SIDE * search_radius)
    joined = block_join(
        assign_cells(points, cell_size),
        with_other_prefix(
            explode_to_overlapping_cells(
                other_points, km_literal(search_radius), cell_size
            ),
            join_keys,
        ),
        join_keys,
    )
    return _filter_by_distance(
        joined.filter(squared_chord_to_other() <= search_radius * search_radius),
        radius_km,
    )


def km_literal(length_km: float) -> str:
    """Format a length as a SQL double literal."""
    return f"{float(length_km)!r}D"


def _filter_by_distance(pairs: DataFrame, radius_km: float) -> DataFrame:
    return pairs.withColumn("distance_km", distance_to_other()).filter(
        f"distance_km <= {km_literal(radius_km)}"
    )
