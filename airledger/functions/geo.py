"""Distances between points given as structs of ``latitude`` and ``longitude`` in degrees."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import asin, cos, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0


def has_valid_coordinates(point: Column) -> Column:
    """Check that both coordinates are in range. NaN is invalid."""
    return point["latitude"].between(-90, 90) & point["longitude"].between(-180, 180)


def great_circle_km(start: Column, end: Column) -> Column:
    """Return the haversine distance in km: exactly 0 for equal points, null if either is null."""

    def haversine(coordinate: str) -> Column:
        return F.pow(sin(radians(end[coordinate] - start[coordinate]) / 2), 2)

    cos_lat_product = cos(radians(start["latitude"])) * cos(radians(end["latitude"]))
    half_chord = sqrt(haversine("latitude") + cos_lat_product * haversine("longitude"))
    return 2 * EARTH_RADIUS_KM * asin(when(half_chord > 1, 1.0).otherwise(half_chord))
