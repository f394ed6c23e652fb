"""Settings, readers and SQL fragments shared by the predefined queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators.boxes import Box
from wakeline.operators.sequences import Sequences
from wakeline.operators.simplify import Simplifier
from wakeline.operators.tracks import (
    FIX_COLUMNS,
    VESSEL_KEYS,
    filter_finite_fixes,
    tracks_of,
    filter_valid_fixes,
)
from wakeline.sources.tables import read_table

# The study area: the north-west Atlantic from Cape Hatteras to Newfoundland.
STUDY_BOX = Box(min_lon=-77.36, min_lat=36.02, max_lon=-57.62, max_lat=48.64)

VW_SIMPLIFIER = Simplifier("vw", 1e-6)
RDP_SIMPLIFIER = Simplifier("rdp", 1e-3)
TDTR_SIMPLIFIER = Simplifier("tdtr", 1e-4)


def read_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ais_positions")


def read_finite_tracks(
    spark: SparkSession, data_dir: str, *columns: str, keys: Sequence[str] = VESSEL_KEYS
) -> Sequences:
    """Read all finite fixes, including out-of-range ones, as tracks with any extra ``columns``."""
    fixes = filter_finite_fixes(read_positions(spark, data_dir))
    return tracks_of(
        fixes.select(*dict.fromkeys([*FIX_COLUMNS, *keys, *columns])), keys
    )


def read_valid_tracks(
    spark: SparkSession, data_dir: str, *columns: str, keys: Sequence[str] = VESSEL_KEYS
) -> Sequences:
    """Read the valid fixes as tracks with any extra ``columns``."""
    fixes = filter_valid_fixes(read_positions(spark, data_dir))
    return tracks_of(
        fixes.select(*dict.fromkeys([*FIX_COLUMNS, *keys, *columns])), keys
    )


REPORTS_SQL = (
    "SELECT * FROM ais_positions WHERE mmsi IS NOT NULL AND base_date_time IS NOT NULL"
)
FIXES_SQL = f"{REPORTS_SQL} AND isfinite(lat) AND isfinite(lon)"
VALID_FIXES_SQL = f"{FIXES_SQL} AND lat BETWEEN -90 AND 90 AND lon BETWEEN -180 AND 180"
IN_STUDY_BOX_SQL = (
    f"lon BETWEEN {STUDY_BOX.min_lon}e0 AND {STUDY_BOX.max_lon}e0 "
    f"AND lat BETWEEN {STUDY_BOX.min_lat}e0 AND {STUDY_BOX.max_lat}e0"
)
DEDUPE_PER_SECOND_SQL = "QUALIFY row_number() OVER (PARTITION BY mmsi, base_date_time ORDER BY report_id) = 1"
# DuckDB can evaluate comparisons from Parquet min/max statistics, which exclude NaN, so check for it explicitly.
IS_VALID_BOX_SQL = """isfinite(min_lon + min_lat + max_lon + max_lat)
    AND min_lon BETWEEN -180 AND max_lon AND max_lon <= 180 AND min_lat BETWEEN -90 AND max_lat AND max_lat <= 90"""
BOX_CONTAINS_SQL = f"{IS_VALID_BOX_SQL} AND lon BETWEEN min_lon AND max_lon AND lat BETWEEN min_lat AND max_lat"
TRACK_WINDOW_SQL = "(PARTITION BY mmsi ORDER BY base_date_time, report_id)"


def adjacent_fixes_sql(source_sql: str) -> str:
    """Return SQL that adds epoch seconds ``t``, the previous (``a_*``) and next (``c_*``) fix, and the distance ``sed``."""
    return f"""
        SELECT *, (t - a_t) / nullif(c_t - a_t, 0) AS share,
            a_lon + (c_lon - a_lon) * share AS expected_lon, a_lat + (c_lat - a_lat) * share AS expected_lat,
            sqrt((lon - expected_lon) ** 2 + (lat - expected_lat) ** 2) AS sed,
            sqrt((lon - a_lon) ** 2 + (lat - a_lat) ** 2) AS step
        FROM (
            SELECT *, epoch(base_date_time)::BIGINT AS t, row_number() OVER track AS point_no,
                lag(lon) OVER track AS a_lon, lag(lat) OVER track AS a_lat, lag(t) OVER track AS a_t,
                lead(lon) OVER track AS c_lon, lead(lat) OVER track AS c_lat, lead(t) OVER track AS c_t
            FROM ({source_sql}) WINDOW track AS {TRACK_WINDOW_SQL}
        )
    """


def distance_km_sql(prefix: str) -> str:
    """Return SQL for the haversine distance in km from a row's position to ``<prefix>_lon`` and ``<prefix>_lat``."""
    return f"""(2 * 6371 * asin(sqrt(
        sin(radians(lat - {prefix}_lat) / 2) ** 2
        + cos(radians(lat)) * cos(radians({prefix}_lat)) * sin(radians(lon - {prefix}_lon) / 2) ** 2)))"""


UTC_TIME_SQL = "make_timestamp(epoch_us(base_date_time))"
