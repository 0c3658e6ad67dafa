"""Geospatial expressions for coordinates, distances and polygons. Angles are in degrees and lengths in metres."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    pmod,
    radians,
    sin,
    size,
    sqrt,
    try_divide,
    when,
)

EARTH_RADIUS_M = 6_371_000.0


def is_valid_coordinate(lat: Column | str = "lat", lng: Column | str = "lng") -> Column:
    """Check that both coordinates are in range; null and NaN are invalid. Supports Parquet predicate pushdown."""
    lat, lng = (col(value) if isinstance(value, str) else value for value in (lat, lng))
    return (
        lat.isNotNull()
        & lng.isNotNull()
        & lat.between(-90, 90)
        & lng.between(-180, 180)
    )


def distance_m(lat1: str, lng1: str, lat2: str, lng2: str) -> Column:
    """Return the haversine distance between the points in the named columns, or null if any coordinate is null."""
    sin_half_dlat = sin(radians(col(lat2) - col(lat1)) / 2)
    sin_half_dlng = sin(radians(col(lng2) - col(lng1)) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat1)) * cos(radians(lat2)) * sin_half_dlng * sin_half_dlng
    )
    return (
        2 * EARTH_RADIUS_M * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def to_cartesian(
    lat: Column | str = "lat", lng: Column | str = "lng"
) -> dict[str, Column]:
    """Convert a point to geocentric ``x``, ``y`` and ``z``, avoiding special cases at the poles and antimeridian."""
    xy_radius = EARTH_RADIUS_M * cos(radians(lat))
    return {
        "x": xy_radius * cos(radians(lng)),
        "y": xy_radius * sin(radians(lng)),
        "z": EARTH_RADIUS_M * sin(radians(lat)),
    }


def chord_length_m(arc_m: float) -> float:
    """Convert the great-circle distance ``arc_m`` to a straight-line chord length."""
    return 2 * EARTH_RADIUS_M * math.sin(min(arc_m / EARTH_RADIUS_M, math.pi) / 2)


def polygon_contains(vertices: Column, lat: Column, lng: Column) -> Column:
    """Run an even-odd point-in-polygon test against an implicitly closed array of ``(lat, lng)`` vertices."""

    def edge_crosses_ray(end: Column, vertex_index: Column) -> Column:
        start = vertices[pmod(vertex_index - 1, size(vertices))]
        spans_lat = (start["lat"] > lat) != (end["lat"] > lat)
        edge_fraction = try_divide(lat - start["lat"], end["lat"] - start["lat"])
        return spans_lat & (
            lng < start["lng"] + edge_fraction * (end["lng"] - start["lng"])
        )

    return size(F.filter(vertices, edge_crosses_ray)) % 2 == 1
