"""Measure vessel time and distance inside bounding boxes, and the distance sailed above a speed limit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit, struct, try_divide, when

from wakeline.frames import with_columns_no_pushdown
from wakeline.functions.geometry import great_circle_km
from wakeline.operators import movement
from wakeline.operators.boxes import BOUNDS, is_valid_box, match_extents
from wakeline.operators.tracks import FIX_COLUMNS, tracks_of, filter_valid_fixes
from wakeline.problems import log_problems

DEFAULT_LIMIT_KNOTS = 10.0

# A segment that barely touches a box does not count as a visit.
_MIN_FRACTION_INSIDE = 1e-6


def audit_speeds(
    positions_df: DataFrame,
    boxes_df: DataFrame,
    limit_knots: float = DEFAULT_LIMIT_KNOTS,
) -> DataFrame:
    """Return ``seconds_inside`` and ``distance_km`` (including ``fast_km`` and ``unknown_km``) per box and vessel.

    Each sailed segment between two fixes is clipped to every box it intersects, even if neither fix is inside, and is
    weighted by the fraction inside. Its speed is the one reported at its start. Invalid boxes are logged and skipped.
    """
    log_problems(
        boxes_df.where(~is_valid_box()).select("box_id", *BOUNDS), "Invalid box"
    )
    tracks = movement.drop_consecutive_duplicates(
        tracks_of(filter_valid_fixes(positions_df).select(*FIX_COLUMNS, "sog")),
        "base_date_time",
    )
    start = col("previous")
    end = struct("lon", "lat")
    segments_df = movement.with_line_breaks(tracks, carried=["sog"]).rows.where(
        ~col("starts_line")
    )
    seconds = movement.seconds_since_previous().alias("seconds")
    segments_df = segments_df.select(
        "mmsi", "lon", "lat", start, "previous.sog", seconds
    )
    extent = [
        bound_func(start[axis], axis)
        for bound_func in (least, greatest)
        for axis in ("lon", "lat")
    ]
    clipped_df = with_columns_no_pushdown(
        match_extents(segments_df, boxes_df, *extent),
        share=_fraction_inside_box(start, end),
    )
    fraction_inside = col("share")
    km_inside = fraction_inside * great_circle_km(start, end)
    return (
        clipped_df.where(fraction_inside >= _MIN_FRACTION_INSIDE)
        .groupBy("box_id", "mmsi")
        .agg(
            F.sum(fraction_inside * col("seconds")).alias("seconds_inside"),
            F.sum(km_inside).alias("distance_km"),
            F.sum(
                when(
                    movement.has_speed() & (col("sog") > limit_knots), km_inside
                ).otherwise(0.0)
            ).alias("fast_km"),
            F.sum(when(~movement.has_speed(), km_inside).otherwise(0.0)).alias(
                "unknown_km"
            ),
        )
    )


def _fraction_inside_box(start: Column, end: Column) -> Column:
    """Return the fraction of a segment inside the row's box, which its extent must overlap (Liang and Barsky, 1984)."""
    entries, exits = [lit(0.0)], [lit(1.0)]
    for axis in ("lon", "lat"):
        delta = end[axis] - start[axis]
        crossings = [
            try_divide(col(f"{side}_{axis}") - start[axis], delta)
            for side in ("min", "max")
        ]
        entries.append(least(*crossings))
        exits.append(greatest(*crossings))
    return least(*exits) - greatest(*entries)
