"""Spherical geometry using unit vectors.

The chord length between two unit vectors increases with their great-circle distance, so searches
compare chord lengths and need no special handling for the poles or the antimeridian.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyard.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371.0088
AXES = ("x", "y", "z")


def is_valid_coordinate(lat: ColumnOrName, lng: ColumnOrName) -> Column:
    """Check that the latitude and longitude, in degrees, are within their valid ranges."""
    return as_column(lat).between(-90, 90) & as_column(lng).between(-180, 180)


def vector(x: Column, y: Column, z: Column) -> Column:
    """Build a struct with fields ``x``, ``y`` and ``z``."""
    return F.struct(x.alias("x"), y.alias("y"), z.alias("z"))


def unit_vector(lat: ColumnOrName, lng: ColumnOrName) -> Column:
    """Convert coordinates to a unit vector, or null if they are missing or out of range."""
    lat_rad, lng_rad = F.radians(lat), F.radians(lng)
    point = vector(
        F.cos(lat_rad) * F.cos(lng_rad), F.cos(lat_rad) * F.sin(lng_rad), F.sin(lat_rad)
    )
    return F.when(is_valid_coordinate(lat, lng), point)


def dot(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the dot product of two vectors. For unit vectors, a larger value means closer."""
    x, y, z = (as_column(a)[axis] * as_column(b)[axis] for axis in AXES)
    return x + y + z


def chord_length(a: ColumnOrName, b: ColumnOrName) -> Column:
    """Return the Euclidean distance between two vectors."""
    dx, dy, dz = (as_column(a)[axis] - as_column(b)[axis] for axis in AXES)
    return F.sqrt(dx * dx + dy * dy + dz * dz)


def chord_to_km(length: ColumnOrName) -> Column:
    """Convert a chord length on the unit sphere to a great-circle distance in kilometres."""
    half_chord = as_column(length) / 2
    return F.asin(F.when(half_chord > 1, 1.0).otherwise(half_chord)) * (
        2 * EARTH_RADIUS_KM
    )


def km_to_chord(km: float) -> float:
    """Convert a great-circle distance in kilometres to a chord length on the unit sphere."""
    return 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)


def latitude(point: ColumnOrName) -> Column:
    """Return the latitude in degrees of a vector of any magnitude."""
    point = as_column(point)
    return F.degrees(F.atan2(point["z"], F.hypot(point["x"], point["y"])))


def longitude(point: ColumnOrName) -> Column:
    """Return the longitude in degrees, from -180 to 180, of a vector of any magnitude."""
    point = as_column(point)
    return F.degrees(F.atan2(point["y"], point["x"]))
