"""Geospatial column expressions, using a spherical Earth model."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    cos,
    floor,
    greatest,
    lit,
    radians,
    sequence,
    sin,
    sqrt,
    when,
)

from cabpulse.functions.columns import ColumnOrName, as_column
from cabpulse.functions.times import HOUR_US, micros_between

EARTH_RADIUS_KM = 6371.0

# Position jump thresholds: the maximum plausible speed, and the distance below which movement is GPS noise.
MAX_SPEED_KMH = 200.0
MIN_JUMP_KM = 0.1


def has_valid_location(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> Column:
    """Check that coordinates are in range and not (0, 0), which devices send without a GPS fix. Never null."""
    lat, lon = as_column(lat), as_column(lon)
    is_valid = lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))
    return coalesce(is_valid, lit(False))


def distance_km(
    lat_a: ColumnOrName, lon_a: ColumnOrName, lat_b: ColumnOrName, lon_b: ColumnOrName
) -> Column:
    """Compute the great-circle distance with the haversine formula; return null if any coordinate is null."""
    lat_a, lon_a, lat_b, lon_b = (
        radians(degrees) for degrees in (lat_a, lon_a, lat_b, lon_b)
    )
    lat_term = F.pow(sin((lat_b - lat_a) / 2), 2)
    lon_term = cos(lat_a) * cos(lat_b) * F.pow(sin((lon_b - lon_a) / 2), 2)
    half_chord = sqrt(lat_term + lon_term)
    return 2 * EARTH_RADIUS_KM * asin(when(half_chord > 1, 1.0).otherwise(half_chord))


def distance_from_fix_km(fix_col: str) -> Column:
    """Return the distance to a ping from the earlier fix in ``fix_col``, a struct of ``timestamp_utc``, ``lat`` and ``lon``."""
    return distance_km(f"{fix_col}.lat", f"{fix_col}.lon", "lat", "lon")


def hours_since_fix(fix_col: str) -> Column:
    """Return the hours elapsed, in device time, between the earlier fix in ``fix_col`` and a ping."""
    return micros_between(f"{fix_col}.timestamp_utc", "timestamp_utc") / HOUR_US


def is_position_jump(fix_col: str) -> Column:
    """Check whether a ping is implausibly far from the earlier fix in ``fix_col``, given the elapsed time."""
    return distance_from_fix_km(fix_col) > greatest(
        lit(MIN_JUMP_KM), MAX_SPEED_KMH * hours_since_fix(fix_col)
    )


def grid_cell_index(degrees: ColumnOrName, cells_per_degree: int) -> Column:
    """Return the index of the grid cell containing a latitude or longitude."""
    return floor(as_column(degrees) * cells_per_degree).cast("int")


def to_cartesian(lat: ColumnOrName = "lat", lon: ColumnOrName = "lon") -> list[Column]:
    """Convert a position to Earth-centred Cartesian coordinates, in kilometres.

    A grid over these coordinates needs no special handling at the poles or the antimeridian.
    """
    lat, lon = radians(lat), radians(lon)
    return [
        EARTH_RADIUS_KM * coord
        for coord in (cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat))
    ]


def cube_indexes(point: Sequence[Column], side_km: float) -> list[Column]:
    """Return the per-axis indexes of the 3D grid cell containing a point."""
    return [floor(coord / side_km) for coord in point]


def nearby_cube_indexes(
    point: Sequence[Column], radius_km: Column | float, side_km: float
) -> list[Column]:
    """Return, for each axis, an array of the 3D grid cell indexes within ``radius_km`` of a point.

    Straight-line distance never exceeds great-circle distance, so no neighbour within the radius is missed.
    """
    return [
        sequence(
            floor((coord - radius_km) / side_km), floor((coord + radius_km) / side_km)
        )
        for coord in point
    ]
