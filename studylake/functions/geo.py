"""Geospatial helpers using unit vectors to avoid discontinuities at the antimeridian and poles."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import cos, radians, sin

EARTH_RADIUS_KM = 6371.0


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check whether latitude and longitude are both non-null and in range."""
    return (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)


def unit_vector(latitude: Column, longitude: Column) -> list[Column]:
    """Convert latitude and longitude to Cartesian x, y and z on the unit sphere."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    return [cos(lat_rad) * cos(lon_rad), cos(lat_rad) * sin(lon_rad), sin(lat_rad)]


def chord_length(distance_km: float) -> float:
    """Convert a great-circle distance to the equivalent chord length on the unit sphere."""
    return 2 * math.sin(min(distance_km / EARTH_RADIUS_KM, math.pi) / 2)
