"""Detect close encounters between vessels with a self-join on minute and grid cell.

The grid consists of latitude bands, each split into longitude sectors. Cells are at least twice the search radius in
height and width; sectors wrap at the antimeridian and decrease in number towards the poles. Each vessel is matched
only with vessels north of it, in the at most four cells that the northern half of its search circle overlaps, so
every pair is generated once. Hot cells are salted.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asin,
    col,
    cos,
    count,
    degrees,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sequence,
    struct,
    when,
)

from wakeline.frames import with_columns_no_pushdown
from wakeline.functions.geometry import KM_PER_DEGREE, great_circle_km
from wakeline.functions.times import floor_time
from wakeline.operators.dedupe import deduplicate_by_key
from wakeline.operators.joins import salted_join
from wakeline.operators.movement import is_moving
from wakeline.operators.tracks import FIX_COLUMNS, TRACK_ORDER
from wakeline.session import materialize

_JOIN_KEYS = ["minute", "band", "sector"]
_VESSELS_PER_TASK = 256
# Pad the search radius and cell size slightly so that rounding errors cannot drop a pair.
_MARGIN = 1.001


def find_encounters(fixes: DataFrame, radius_m: float = 500.0) -> DataFrame:
    """Return one row per pair of moving vessels whose first fixes in some minute are at most ``radius_m`` apart."""
    moving = fixes.where(is_moving()).select(
        *FIX_COLUMNS, floor_time("base_date_time", 60).alias("minute")
    )
    minute_fixes = materialize(
        deduplicate_by_key(moving, ["mmsi", "minute"], TRACK_ORDER).select(
            "mmsi", "minute", "lon", "lat"
        )
    )

    radius_deg = radius_m / 1000 / KM_PER_DEGREE * _MARGIN
    vessel = struct("lat", "mmsi", "lon")
    indexed = _assign_home_cell(minute_fixes, radius_deg).select(
        *_JOIN_KEYS, vessel.alias("north")
    )
    probes = _explode_neighbor_cells(minute_fixes, radius_deg).select(
        *_JOIN_KEYS, vessel.alias("south")
    )
    candidates = salted_join(
        indexed, probes, _JOIN_KEYS, "inner", rows_per_task=_VESSELS_PER_TASK
    )

    distance_m = great_circle_km(col("north"), col("south")) * 1000
    encounters = candidates.where(
        (col("south") < col("north")) & (distance_m <= radius_m)
    )
    pair = "north.mmsi", "south.mmsi"
    return encounters.groupBy(
        least(*pair).alias("mmsi_a"), greatest(*pair).alias("mmsi_b")
    ).agg(
        count("*").alias("n_minutes"),
        F.min("minute").alias("first_minute"),
        F.max("minute").alias("last_minute"),
        F.min(distance_m).alias("min_distance_m"),
    )


def _assign_home_cell(fixes: DataFrame, radius_deg: float) -> DataFrame:
    banded = _with_band_widths(
        fixes.withColumn("band", _lat_band(col("lat"), radius_deg)), radius_deg
    )
    return banded.withColumn("sector", pmod(_lon_sector(col("lon")), col("sectors")))


def _explode_neighbor_cells(fixes: DataFrame, radius_deg: float) -> DataFrame:
    bands = sequence(
        _lat_band(col("lat"), radius_deg),
        _lat_band(col("lat") + radius_deg, radius_deg),
    )
    banded = _with_band_widths(fixes.withColumn("band", explode(bands)), radius_deg)
    west, east = (_lon_sector(col("lon") + sign * col("lon_reach")) for sign in (-1, 1))
    exploded = banded.withColumn(
        "sector", explode(sequence(west, least(east, west + col("sectors") - 1)))
    )
    return exploded.withColumn("sector", pmod("sector", "sectors"))


def _lat_band(lat: Column, radius_deg: float) -> Column:
    return floor(lat / (2 * radius_deg))


def _with_band_widths(df: DataFrame, radius_deg: float) -> DataFrame:
    """Add the band's ``sectors`` count and ``lon_reach``, the maximum longitude radius of a circle overlapping it."""
    max_abs_lat = least((F.abs(col("band") + 0.5) + 1) * (2 * radius_deg), lit(90.0))
    sine = math.sin(math.radians(radius_deg)) / cos(radians(max_abs_lat))
    with_lon_radius = with_columns_no_pushdown(
        df, lon_reach=when(sine < 1, degrees(asin(sine))).otherwise(180.0)
    )
    return with_lon_radius.withColumn("sectors", floor(180 / col("lon_reach")))


def _lon_sector(lon: Column) -> Column:
    return floor(lon / 360 * col("sectors"))
