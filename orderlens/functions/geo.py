"""Coordinate and distance calculations using a spherical Earth model."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import atan2, cos, radians, sin, sqrt

from orderlens.functions import ColumnOrName

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(lat: ColumnOrName, lng: ColumnOrName) -> Column:
    """Check that latitude and longitude are in range. Rows with a null coordinate fail this filter."""
    return (F.abs(lat) <= 90) & (F.abs(lng) <= 180)


def distance_km(
    lat_a: ColumnOrName, lng_a: ColumnOrName, lat_b: ColumnOrName, lng_b: ColumnOrName
) -> Column:
    """Return the haversine great-circle distance: exactly 0 for identical points, null if a coordinate is null."""
    lat_term = sin((radians(lat_b) - radians(lat_a)) / 2)
    lng_term = sin((radians(lng_b) - radians(lng_a)) / 2)
    haversine = (
        lat_term * lat_term
        + cos(radians(lat_a)) * cos(radians(lat_b)) * lng_term * lng_term
    )
    # Floating-point error can push the value slightly above 1 for antipodal points.
    return (
        2 * EARTH_RADIUS_KM * atan2(sqrt(F.abs(haversine)), sqrt(F.abs(1 - haversine)))
    )


def to_cartesian(lat: ColumnOrName, lng: ColumnOrName) -> dict[str, Column]:
    """Return Earth-centred ``x``, ``y`` and ``z`` in km, so grids avoid edge cases at the poles and antimeridian."""
    xy_radius = EARTH_RADIUS_KM * cos(radians(lat))
    return {
        "x": xy_radius * cos(radians(lng)),
        "y": xy_radius * sin(radians(lng)),
        "z": EARTH_RADIUS_KM * sin(radians(lat)),
    }


def chord_km(arc_km: float) -> float:
    """Convert the great-circle distance ``arc_km`` to a straight-line chord length."""
    return 2 * EARTH_RADIUS_KM * math.sin(min(arc_km / EARTH_RADIUS_KM, math.pi) / 2)
