"""Filter position reports, group them into tracks, and compute per-fix geometry.

A *report* is a position row with a non-null MMSI and timestamp. A *fix* also has finite coordinates, and a *valid fix*
has them within the valid longitude and latitude ranges. A *track* is the fixes that share a key (a vessel, or a vessel
within a file or month), ordered by time with an input order column as the tiebreaker.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    lit,
    size,
    sort_array,
    struct,
    unix_seconds,
    when,
)

from wakeline.functions import geometry
from wakeline.operators.joins import lookup_join
from wakeline.operators.sequences import Sequences
from wakeline.session import checkpoint

VESSEL_KEYS = ("mmsi",)
VESSEL_FILE_KEYS = ("source_file", "mmsi")
VESSEL_MONTH_KEYS = ("yyyymm", "mmsi")
TRACK_ORDER = ("base_date_time", "report_id")
FIX_COLUMNS = ("report_id", "mmsi", "base_date_time", "lat", "lon")


def has_report_key() -> Column:
    return col("mmsi").isNotNull() & col("base_date_time").isNotNull()


def filter_reports(positions: DataFrame) -> DataFrame:
    """Keep rows with a non-null MMSI and timestamp."""
    return positions.where(has_report_key())


def filter_finite_fixes(positions: DataFrame) -> DataFrame:
    """Keep reports with finite coordinates, including out-of-range ones."""
    return positions.where(
        has_report_key()
        & geometry.is_finite(col("lon"))
        & geometry.is_finite(col("lat"))
    )


def filter_valid_fixes(positions: DataFrame) -> DataFrame:
    """Keep reports whose longitude and latitude are within the valid ranges."""
    return positions.where(
        has_report_key() & geometry.is_on_earth(col("lon"), col("lat"))
    )


def tracks_of(
    df: DataFrame, keys: Sequence[str] = VESSEL_KEYS, order: Sequence[str] = TRACK_ORDER
) -> Sequences:
    """Group rows into tracks, the input to all track operators. Override ``keys`` for tracks per file or month."""
    return Sequences.of(df, keys, order)


def current_fix() -> Column:
    """Return the current row as a fix struct for :mod:`wakeline.functions.geometry`."""
    return struct("base_date_time", "lon", "lat")


def with_adjacent_fixes(tracks: Sequences, *columns: str) -> Sequences:
    """Add the ``previous`` and ``following`` fix structs, including any extra ``columns``."""
    return tracks.with_neighbours("base_date_time", "lon", "lat", *columns)


def with_triangle_areas(tracks: Sequences) -> Sequences:
    """Add the ``area`` of the triangle formed by each fix and its neighbours; null at track endpoints."""
    area = geometry.triangle_area(col("previous"), current_fix(), col("following"))
    return with_adjacent_fixes(tracks).with_columns(area=area)


def with_chord_distances(tracks: Sequences) -> Sequences:
    """Add each fix's ``distance`` from the straight line through its track's endpoints."""
    distance = geometry.line_distance(current_fix(), col("first"), col("last"))
    return tracks.with_ends("lon", "lat").with_columns(distance=distance)


def with_sync_distances(tracks: Sequences) -> Sequences:
    """Add the interpolated position ``expected`` and the synchronized Euclidean distance ``sed`` from it.

    Interpolation is linear in time between the adjacent fixes. Both columns are null at track endpoints and where
    the adjacent fixes share a timestamp.
    """
    previous = col("previous")
    following = col("following")
    fraction = geometry.time_fraction(col("base_date_time"), previous, following)
    return (
        with_adjacent_fixes(tracks)
        .with_columns(expected=geometry.interpolate(previous, following, fraction))
        .with_columns(sed=geometry.planar_distance(col("expected"), current_fix()))
    )


def number_reports(
    df: DataFrame, keys: Sequence[str] = VESSEL_KEYS, order: Sequence[str] = TRACK_ORDER
) -> DataFrame:
    """Add ``row_no``, the global row number in key and track order, and ``point_no``, the row number within the track.

    Only the per-track counts are ordered globally, which avoids a global sort of the reports.
    """
    track_sizes = df.groupBy(*keys).agg(count("*").alias("size"))
    numbered = with_offsets(
        tracks_of(df, keys, order).numbered("point_no").rows, track_sizes
    )
    return numbered.select(
        *df.columns, "point_no", (col("offset") + col("point_no")).alias("row_no")
    )


def with_offsets(df: DataFrame, group_sizes: DataFrame) -> DataFrame:
    """Add ``offset``, the total ``size`` of all preceding groups. ``group_sizes`` holds the group keys and ``size``."""
    keys = group_sizes.drop("size").columns
    running_totals = (
        Sequences.of(checkpoint(group_sizes), [], keys)
        .with_running_sums(through=col("size"))
        .rows
    )
    return lookup_join(
        df,
        running_totals.select(*keys, (col("through") - col("size")).alias("offset")),
        keys,
    )


def assemble_tracks(
    df: DataFrame, keys: Sequence[str] = VESSEL_FILE_KEYS, max_points: int | None = None
) -> DataFrame:
    """Collect each track into one row of parallel arrays in track order, with the first report's ``ship_type``.

    Each row must fit in a single task. If the keys do not guarantee that, set ``max_points`` to split long tracks
    into multiple rows, numbered by ``part_no``. Non-finite coordinates become nulls, so the arrays stay aligned.
    """
    keys = list(keys)
    if max_points is not None:
        numbered = tracks_of(df, keys).numbered("point_no").to_frame()
        df = numbered.withColumn("part_no", ceil(col("point_no") / max_points))
        keys = [*keys, "part_no"]
    point = struct(
        unix_seconds("base_date_time").alias("seconds"),
        "report_id",
        *[
            when(geometry.is_finite(col(axis)), col(axis)).alias(axis)
            for axis in ("lon", "lat")
        ],
        "vessel_type",
    )
    # Partial aggregation does not shrink collect_list output, so repartition first to avoid building each array twice.
    collected = (
        df.repartition(*keys)
        .groupBy(keys)
        .agg(sort_array(collect_list(point)).alias("points"))
    )
    return collected.select(
        *keys,
        size("points").cast("bigint").alias("n_points"),
        col("points.report_id").alias("report_ids"),
        col("points.seconds").alias("epoch_seconds"),
        col("points.lon").alias("lons"),
        col("points.lat").alias("lats"),
        coalesce(col("points")[0]["vessel_type"], lit("")).alias("ship_type"),
    )
