"""Geospatial expressions for coordinate validation, distances and grid cells."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    floor,
    least,
    lit,
    pmod,
    radians,
    sin,
    sqrt,
)

from airshed.functions.logic import as_column, reusable

EARTH_RADIUS_KM = 6371.0


@reusable
def has_valid_position() -> Column:
    """Check that ``latitude`` and ``longitude`` are in range and not the (0, 0) placeholder."""
    latitude = col("latitude")
    longitude = col("longitude")
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return in_range & ((latitude != 0) | (longitude != 0))


@reusable
def great_circle_km(lat_a: str, lon_a: str, lat_b: str, lon_b: str) -> Column:
    """Return the haversine distance in km. Arguments name coordinate columns in degrees."""
    sin_half_dlat = sin(radians(col(lat_b) - col(lat_a)) / 2)
    sin_half_dlon = sin(radians(col(lon_b) - col(lon_a)) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlon * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_KM * asin(sqrt(least(haversine, lit(1.0))))


def grid_cell(degrees: Column | str, cells_per_degree: int) -> Column:
    """Return the grid cell index for a latitude or longitude."""
    return floor(as_column(degrees) * cells_per_degree).try_cast("int")


def wrap_cell_x(cell_x: Column, cells_per_degree: int) -> Column:
    """Wrap a longitude cell index around the antimeridian."""
    half_width = 180 * cells_per_degree
    return pmod(cell_x + half_width, lit(2 * half_width)) - half_width
