"""Visvalingam-Whyatt elimination for long tracks, run in overlapping windows and validated at the overlaps.

Until a point is removed, removals on one side of it cannot affect the other. So as long as two overlapping windows
share two surviving points, their combined removals exactly match those of the whole track. Every removal has a sort
key that gives its order within the track, and an overlap is valid until the key at which it loses its second-last
shared point. All removals before a track's earliest such key are final, which usually covers all of them. Otherwise
(e.g. a vessel was stationary for a whole overlap) the next pass resumes with the far fewer points that remain.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    greatest,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from wakeline.frames import arrow_schema_from_ddl, union_all
from wakeline.kernels.bottom_up import (
    eliminate_points,
    removal_sort_keys,
    flag_redundant_duplicates,
)
from wakeline.operators.joins import broadcast_if_small
from wakeline.operators.long_tracks.points import (
    block_index,
    to_coordinate_array,
    group_by_block,
)
from wakeline.operators.sequences import Sequences
from wakeline.session import checkpoint, materialize

# The block size grows when a pass removes few points, up to the larger of this limit and the slice size.
_MAX_BLOCK_SIZE = 1_000_000

_WINDOW_RESULT_SCHEMA = (
    "track int, window bigint, place bigint, point_no bigint, x double, y double, reached double, "
    "area double, leader bigint, step bigint, is_copy boolean"
)


def area_levels(
    points: DataFrame, max_area: float, min_points: int, block_size: int
) -> DataFrame:
    """Return each point's ``track``, ``point_no`` and ``level``: the lowest threshold that removes it, or infinity."""
    block_size = max(block_size, 2 * min_points + 8)
    active_points = points.withColumns({"place": col("point_no"), "reached": lit(0.0)})
    finalized = []
    while True:
        overlap = max(block_size // 4, min_points + 4)
        window_results = materialize(
            _eliminate_in_windows(
                active_points, max_area, min_points, block_size, overlap
            )
        )
        merged = _merge_window_overlaps(window_results, min_points, block_size, overlap)
        finalized.append(
            merged.where(col("level").isNotNull()).select("track", "point_no", "level")
        )
        n_points, n_finalized = merged.agg(count("*"), count("level")).first()
        if n_finalized == n_points:
            return union_all(finalized)
        if 2 * n_finalized < n_points:
            block_size = max(block_size, min(4 * block_size, _MAX_BLOCK_SIZE))
        remaining = Sequences.of(
            merged.where(col("level").isNull()), ["track"], ["point_no"]
        )
        active_points = (
            remaining.numbered("place").to_frame().withColumn("place", col("place") - 1)
        )


def _eliminate_in_windows(
    active_points: DataFrame,
    max_area: float,
    min_points: int,
    block_size: int,
    overlap: int,
) -> DataFrame:
    """Compute removal sort keys per window, where a window is a block plus the first ``overlap`` points of the next."""
    schema = arrow_schema_from_ddl(_WINDOW_RESULT_SCHEMA)

    def process_window(window: pa.Table) -> pa.Table:
        size = window.num_rows
        is_first = window["window"][0].as_py() == 0
        if size < overlap and not is_first:
            return schema.empty_table()
        window = window.sort_by("place")
        points = to_coordinate_array(window, "xy")
        is_whole_track = is_first and size < block_size + overlap
        removed, areas = eliminate_points(
            points, max_area, min_points if is_whole_track else 2
        )
        area = np.full(size, np.inf)
        leader = np.zeros(size, np.int64)
        step = np.zeros(size, np.int64)
        area[removed], leader[removed], step[removed] = removal_sort_keys(
            window["place"].to_numpy()[removed], areas
        )
        # Removing a duplicate position changes no other area, so it is final regardless of overlap validation.
        is_duplicate = flag_redundant_duplicates(points, min_points) & (
            window["place"].to_numpy() > 0
        )
        return pa.table(
            [
                *window.select(schema.names[:-4]).columns,
                area,
                leader,
                step,
                is_duplicate,
            ],
            schema=schema,
        )

    window_ids = sequence(
        block_index(f"greatest(place - {overlap}, 0)", block_size),
        block_index("place", block_size),
    )
    windowed_points = active_points.select(
        "track",
        explode(window_ids).alias("window"),
        "place",
        "point_no",
        "x",
        "y",
        "reached",
    )
    return group_by_block(windowed_points, "window").applyInArrow(
        process_window, _WINDOW_RESULT_SCHEMA
    )


def _merge_window_overlaps(
    window_results: DataFrame, min_points: int, block_size: int, overlap: int
) -> DataFrame:
    """Return one row per point, with its ``level`` (null unless final) and the area ``reached`` by its track so far."""
    removal_key = struct("area", "leader", "step")
    window_results = window_results.withColumn(
        "block", block_index("place", block_size)
    )
    shared_points = (
        window_results.where(col("place") % block_size < overlap)
        .groupBy("track", "block", "place")
        .agg(F.min(removal_key).alias("lost_at"), count("*").alias("windows"))
        .where(col("windows") == 2)
    )
    # Requiring ``min_points`` shared surviving points also stops a pass from reducing a track below that count.
    removals_desc = sort_array(collect_list(struct("lost_at", "place")), asc=False)
    boundaries = checkpoint(
        shared_points.groupBy("track", "block").agg(
            removals_desc[0]["place"].alias("pivot"),
            removals_desc[min_points - 1]["lost_at"].alias("holds_until"),
        )
    )
    cutoffs = boundaries.groupBy("track").agg(F.min("holds_until").alias("horizon"))

    is_owning_window = (col("window") < col("block")) == (col("place") <= col("pivot"))
    is_finished = col("horizon").isNull() | (col("horizon.area") == np.inf)
    level = when(col("is_copy"), col("reached")).when(
        is_finished | (removal_key < col("horizon")), greatest("area", "reached")
    )
    return (
        window_results.join(broadcast_if_small(boundaries), ["track", "block"], "left")
        .where(col("pivot").isNull() | is_owning_window)
        .join(broadcast_if_small(cutoffs), "track", "left")
        .withColumns({"level": level, "reached": greatest("reached", "horizon.area")})
        .select("track", "point_no", "x", "y", "level", "reached")
    )
