"""Geospatial helpers for latitude and longitude coordinates in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    cos,
    lit,
    radians,
    sin,
    sqrt,
    when,
)

EARTH_RADIUS_M = 6_371_000.0
DISTANCE_TOLERANCE_M = 0.01


def is_valid_coordinate(lat: str, lon: str) -> Column:
    """Check that the latitude and longitude columns are in range. Null and NaN are invalid."""
    return coalesce(col(lat).between(-90, 90) & col(lon).between(-180, 180), lit(False))


def distance_m(start: Column, end: Column) -> Column:
    """Return the haversine distance in metres between two structs with ``lat`` and ``lon``."""
    sin_half_dlat = sin(radians(end["lat"] - start["lat"]) / 2)
    sin_half_dlon = sin(radians(end["lon"] - start["lon"]) / 2)
    cos_lat_product = cos(radians(start["lat"])) * cos(radians(end["lat"]))
    haversine = F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2)
    clamped = when(haversine > 1, 1.0).when(haversine < 0, 0.0).otherwise(haversine)
    return 2 * EARTH_RADIUS_M * asin(sqrt(clamped))


def zero_below_tolerance(distance: Column) -> Column:
    """Round a distance in metres down to zero if it is under one centimetre."""
    return when(distance < DISTANCE_TOLERANCE_M, 0.0).otherwise(distance)
