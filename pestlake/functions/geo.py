"""Geospatial functions. A site is identified only by its exact latitude and longitude."""

import math
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000.0

# A loose bounding box around the city, in degrees.
CITY_LATITUDES = (40.0, 41.0)
CITY_LONGITUDES = (-75.0, -73.0)


@cache
def is_located() -> Column:
    """Return whether the coordinates are in range. NaN fails: Spark orders it above all numbers."""
    return F.col("latitude").between(-90.0, 90.0) & F.col("longitude").between(
        -180.0, 180.0
    )


def is_in_city() -> Column:
    """Return whether the row is in the city's bounding box.

    False if either coordinate is outside it, even when the other is null.
    """
    return F.col("latitude").between(*CITY_LATITUDES) & F.col("longitude").between(
        *CITY_LONGITUDES
    )


def grid_cell_columns(cells_per_degree: int) -> dict[str, Column]:
    """Return the row's `cell_y` and `cell_x` indices in a latitude-longitude grid."""
    return {
        "cell_y": F.floor(F.col("latitude") * cells_per_degree).cast("int"),
        "cell_x": F.floor(F.col("longitude") * cells_per_degree).cast("int"),
    }


def distance_m(a: Column, b: Column) -> Column:
    """Return the haversine distance in metres between two (`latitude`, `longitude`) structs."""
    sin_half_dlat = F.sin(F.radians(b["latitude"] - a["latitude"]) / 2)
    sin_half_dlon = F.sin(F.radians(b["longitude"] - a["longitude"]) / 2)
    cos_lat_product = F.cos(F.radians(a["latitude"])) * F.cos(F.radians(b["latitude"]))
    haversine = F.least(
        F.pow(sin_half_dlat, 2) + cos_lat_product * F.pow(sin_half_dlon, 2), F.lit(1.0)
    )
    return 2 * EARTH_RADIUS_M * F.asin(F.sqrt(haversine))


def to_cartesian(position: Column) -> list[Column]:
    """Convert a (`latitude`, `longitude`) struct to Earth-centred x, y and z in metres."""
    lat = F.radians(position["latitude"])
    lon = F.radians(position["longitude"])
    unit_vector = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [EARTH_RADIUS_M * component for component in unit_vector]


def chord_length_m(great_circle_m: float) -> float:
    """Convert a great-circle distance to the Euclidean distance between `to_cartesian` points."""
    return 2 * EARTH_RADIUS_M * math.sin(great_circle_m / EARTH_RADIUS_M / 2)
