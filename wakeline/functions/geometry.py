"""Distances and areas between position fixes.

A fix is a struct with ``lon`` and ``lat`` and, where time matters, ``base_date_time``. Planar measures treat
degrees as Cartesian x and y. They use the same order of operations as :mod:`wakeline.kernels`, so both give
identical floating-point results.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    coalesce,
    col,
    cos,
    floor,
    greatest,
    least,
    lit,
    nanvl,
    pmod,
    radians,
    sin,
    sqrt,
    struct,
    try_divide,
    when,
)

from wakeline.functions.times import seconds_between

EARTH_RADIUS_KM = 6371.0
KM_PER_DEGREE = math.radians(EARTH_RADIUS_KM)
KM_PER_NAUTICAL_MILE = 1.852


def is_finite(value: Column) -> Column:
    """Return false for NaN and infinities, null for null. Uses two comparisons to allow Parquet predicate pushdown."""
    return (value > -math.inf) & (value < math.inf)


def is_on_earth(lon: Column, lat: Column) -> Column:
    return lon.between(-180.0, 180.0) & lat.between(-90.0, 90.0)


def nan_to_null(value: Column | str) -> Column:
    return nanvl(value, lit(None))


def _vector_length(dx: Column, dy: Column) -> Column:
    return sqrt(dx * dx + dy * dy)


def planar_distance(a: Column, b: Column) -> Column:
    return _vector_length(b["lon"] - a["lon"], b["lat"] - a["lat"])


def great_circle_km(a: Column, b: Column) -> Column:
    """Return the haversine distance on a sphere."""
    sin_half_dlat = sin(radians(b["lat"] - a["lat"]) / 2)
    sin_half_dlon = sin(radians(b["lon"] - a["lon"]) / 2)
    half_chord = sqrt(
        sin_half_dlat * sin_half_dlat
        + cos(radians(a["lat"]))
        * cos(radians(b["lat"]))
        * sin_half_dlon
        * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_KM * asin(when(half_chord > 1, 1.0).otherwise(half_chord))


def wrap_degrees(angle: Column) -> Column:
    """Normalize a bearing or longitude to the range -180 to 180."""
    return pmod(angle + 180, 360) - 180


def offset_km(start: Column, end: Column) -> tuple[Column, Column]:
    """Return the east and north offsets between two nearby fixes, handling antimeridian crossings."""
    east_degrees = wrap_degrees(end["lon"] - start["lon"]) * cos(radians(start["lat"]))
    return east_degrees * KM_PER_DEGREE, (end["lat"] - start["lat"]) * KM_PER_DEGREE


def apply_offset_km(start: Column, east_km: Column, north_km: Column) -> Column:
    """Return the coordinates at an offset from a fix; the inverse of :func:`offset_km`."""
    lon = start["lon"] + east_km / KM_PER_DEGREE / cos(radians(start["lat"]))
    lat = greatest(
        lit(-90.0), least(lit(90.0), start["lat"] + north_km / KM_PER_DEGREE)
    )
    return struct(wrap_degrees(lon).alias("lon"), lat.alias("lat"))


def triangle_area(a: Column, b: Column, c: Column) -> Column:
    return (
        F.abs(
            (b["lon"] - a["lon"]) * (c["lat"] - a["lat"])
            - (c["lon"] - a["lon"]) * (b["lat"] - a["lat"])
        )
        / 2
    )


def line_distance(fix: Column, start: Column, end: Column) -> Column:
    """Return the perpendicular distance to the infinite line through two fixes, or to ``start`` if they coincide."""
    dx = end["lon"] - start["lon"]
    dy = end["lat"] - start["lat"]
    cross = F.abs(dx * (start["lat"] - fix["lat"]) - dy * (start["lon"] - fix["lon"]))
    return coalesce(
        try_divide(cross, _vector_length(dx, dy)), planar_distance(start, fix)
    )


def time_fraction(time: Column, start: Column, end: Column) -> Column:
    """Return the fraction of time elapsed from ``start`` (0) to ``end`` (1), or null if their timestamps are equal."""
    start_time = start["base_date_time"]
    return try_divide(
        seconds_between(start_time, time),
        seconds_between(start_time, end["base_date_time"]),
    )


def interpolate(start: Column, end: Column, fraction: Column) -> Column:
    """Linearly interpolate the position at the given fraction between two fixes."""
    return struct(
        *[
            (start[axis] + (end[axis] - start[axis]) * fraction).alias(axis)
            for axis in ("lon", "lat")
        ]
    )


def synchronized_distance(fix: Column, start: Column, end: Column) -> Column:
    """Return the synchronized Euclidean distance (SED) from a fix to the position interpolated at its timestamp."""
    return planar_distance(
        interpolate(start, end, time_fraction(fix["base_date_time"], start, end)), fix
    )


def grid_cell(cells_per_degree: float, prefix: str = "") -> list[Column]:
    """Compute ``cell_x`` and ``cell_y`` from the optionally prefixed ``lon`` and ``lat`` columns."""
    return [
        floor(col(f"{prefix}lon") * float(cells_per_degree))
        .cast("int")
        .alias("cell_x"),
        floor(col(f"{prefix}lat") * float(cells_per_degree))
        .cast("int")
        .alias("cell_y"),
    ]
