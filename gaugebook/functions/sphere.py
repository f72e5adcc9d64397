"""Geometry on a spherical earth.

Spatial searches use Cartesian coordinates, so the poles and the antimeridian need no special handling.
A chord is never longer than its arc, so a search by chord length finds every point within a great-circle distance.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    col,
    conv,
    cos,
    floor,
    greatest,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

EARTH_RADIUS_KM = 6373.0
HALF_CIRCUMFERENCE_KM = math.pi * EARTH_RADIUS_KM
AXES = ("x", "y", "z")

_MORTON_BITS = 21


def distance_km(
    latitude1: Column, longitude1: Column, latitude2: Column, longitude2: Column
) -> Column:
    """Return the haversine distance between two points given in degrees, or null if any coordinate is null."""
    lat1_rad = radians(latitude1)
    lat2_rad = radians(latitude2)
    delta_lon = radians(longitude2) - radians(longitude1)
    hav = _haversine(lat2_rad - lat1_rad) + cos(lat1_rad) * cos(lat2_rad) * _haversine(
        delta_lon
    )
    # For antipodal points, rounding error can push the haversine slightly above 1.
    return 2 * EARTH_RADIUS_KM * atan2(sqrt(hav), sqrt(greatest(1 - hav, lit(0.0))))


def _haversine(angle: Column) -> Column:
    return F.pow(sin(angle / 2), 2)


def chord_km(arc_km: float) -> float:
    """Convert a great-circle distance to the straight-line chord length."""
    return (
        2
        * EARTH_RADIUS_KM
        * math.sin(min(arc_km, HALF_CIRCUMFERENCE_KM) / (2 * EARTH_RADIUS_KM))
    )


def round_to_millimetre(distance: Column | str = "distance_km") -> Column:
    """Round a distance for comparison, so that floating-point noise doesn't break ties."""
    return F.round(distance, 6)


def cartesian_columns() -> dict[str, Column]:
    """Convert ``latitude`` and ``longitude`` to x, y and z columns, in km from the earth's centre."""
    lat_rad = radians("latitude")
    lon_rad = radians("longitude")
    xy_radius = EARTH_RADIUS_KM * cos(lat_rad)
    return {
        "x": xy_radius * cos(lon_rad),
        "y": xy_radius * sin(lon_rad),
        "z": EARTH_RADIUS_KM * sin(lat_rad),
    }


def normalize_longitude() -> Column:
    """Return a location's canonical ``longitude``: 0 at the poles, and 180 instead of -180."""
    longitude = col("longitude")
    return (
        when(F.abs("latitude") == 90, 0.0)
        .when(longitude == -180, 180.0)
        .otherwise(longitude)
    )


def z_order() -> Column:
    """Return the Morton (Z-order) code of x, y and z, which largely preserves spatial locality."""
    cells_per_km = ((1 << _MORTON_BITS) - 1) / (2 * EARTH_RADIUS_KM)

    def spread_bits(axis: str) -> Column:
        # Parsing binary digits as octal spaces them three bits apart for interleaving.
        return conv(
            F.bin(floor((col(axis) + EARTH_RADIUS_KM) * cells_per_km)), 8, 10
        ).cast("long")

    return spread_bits("x") * 4 + spread_bits("y") * 2 + spread_bits("z")
