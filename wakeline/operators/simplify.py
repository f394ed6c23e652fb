"""Track simplification. Results match processing each track as a whole, regardless of its length.

The recursive algorithms are computed as *levels*: a fix's level is the smallest threshold that drops it, so one
computation serves a range of thresholds. Short tracks are ranked by a NumPy kernel after one shuffle, and long
tracks by the distributed algorithms in :mod:`wakeline.operators.long_tracks`.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, zeroifnull
from pyspark.sql.types import DoubleType, StructField, StructType

from wakeline.kernels import bottom_up, top_down
from wakeline.kernels.batches import to_timed_coords
from wakeline.operators.long_tracks import elimination, splitting
from wakeline.operators.long_tracks.points import (
    POINT_NO,
    to_points,
    number_long_tracks,
)
from wakeline.operators.sequences import Sequences
from wakeline.operators.slicing import LONG_GROUP_COLUMN, mark_unsliced
from wakeline.operators.tracks import with_sync_distances
from wakeline.session import materialize

ALGORITHMS = {
    "vw": "Visvalingam-Whyatt: remove the smallest triangle while its area is at most the threshold",
    "rdp": "Douglas-Peucker: split at the fix farthest from the line while it is beyond the threshold",
    "tdtr": "drop each fix that lies within the threshold of where its two neighbours put it at that time",
    "bounded": "split at the worst fix until all can be rebuilt by time to within the threshold",
}
DEFAULT_THRESHOLD = 1e-6


@dataclass(frozen=True)
class Ranking:
    """A strategy for computing levels: an in-task kernel for short tracks and a distributed version for long tracks."""

    in_task: Callable[[np.ndarray, np.ndarray], np.ndarray]
    across_tasks: Callable[..., DataFrame]


def rank_by_area(max_area: float, min_points: int = 2) -> Ranking:
    """Return a Visvalingam-Whyatt ranking whose levels are exact for thresholds up to ``max_area``."""
    kwargs = {"max_area": max_area, "min_points": min_points}
    return Ranking(
        partial(bottom_up.area_levels, **kwargs),
        partial(elimination.area_levels, **kwargs),
    )


def rank_by_distance(
    min_threshold: float, distance_func: top_down.DistanceFn = top_down.line_distance
) -> Ranking:
    """Return a top-down ranking whose levels are exact for thresholds of at least ``min_threshold``."""
    kwargs = {"distance": distance_func, "floor": min_threshold}
    return Ranking(
        partial(top_down.split_levels, **kwargs),
        partial(splitting.split_levels, **kwargs),
    )


def with_levels(tracks: Sequences, **rankings: Ranking) -> Sequences:
    """Add one level column per ranking. All columns are serialized through Arrow, so select the needed ones first."""
    kernels = {name: ranking.in_task for name, ranking in rankings.items()}

    def append_levels(table: pa.Table, offsets: np.ndarray) -> pa.Table:
        points = to_timed_coords(table)
        for name, kernel in kernels.items():
            table = table.append_column(name, pa.array(kernel(points, offsets)))
        return table

    input_schema = tracks.to_frame().schema
    output_schema = StructType(
        input_schema.fields + [StructField(name, DoubleType()) for name in rankings]
    )
    ranked_df = mark_unsliced(
        tracks.short_groups().map_slices(
            input_schema.names, append_levels, output_schema
        )
    )
    if tracks.has_long_groups:
        ranked_df = ranked_df.unionByName(_rank_long_tracks(tracks, rankings))
    return replace(
        tracks,
        rows=ranked_df,
        is_arranged=not tracks.has_long_groups,
        are_long_groups_stored=True,
    )


def _rank_long_tracks(tracks: Sequences, rankings: dict[str, Ranking]) -> DataFrame:
    fixes_df = materialize(number_long_tracks(tracks))
    points_df = to_points(fixes_df)
    for name, ranking in rankings.items():
        levels_df = ranking.across_tasks(points_df, block_size=tracks.slice_rows).toDF(
            LONG_GROUP_COLUMN, POINT_NO, name
        )
        fixes_df = fixes_df.join(
            levels_df, [LONG_GROUP_COLUMN, POINT_NO], "left"
        ).withColumn(name, zeroifnull(name))
    return materialize(fixes_df.drop(POINT_NO))


def passes_sed_threshold(threshold: float) -> Column:
    """Return the ``tdtr`` keep condition on ``sed``, from :func:`wakeline.operators.tracks.with_sync_distances`."""
    return coalesce(col("sed") >= threshold, lit(True))


@dataclass(frozen=True)
class Simplifier:
    """An algorithm and its threshold (square degrees for ``vw``, otherwise degrees). Endpoints are always kept."""

    algorithm: str = "vw"
    threshold: float = DEFAULT_THRESHOLD

    def __post_init__(self) -> None:
        if self.algorithm not in ALGORITHMS:
            raise ValueError(
                f"Unknown algorithm {self.algorithm!r}; choose one of {', '.join(ALGORITHMS)}"
            )
        if not 0 <= self.threshold < math.inf:
            raise ValueError(
                f"The threshold must be finite and not negative, got {self.threshold}"
            )

    def flag(self, tracks: Sequences) -> Sequences:
        """Add a boolean ``keep`` column to every fix."""
        if self.algorithm == "tdtr":
            scored_tracks = with_sync_distances(tracks)
            keep = passes_sed_threshold(self.threshold)
        else:
            scored_tracks = with_levels(tracks, _level=self._ranking())
            keep = col("_level") > self.threshold
        return scored_tracks.select(*tracks.to_frame().columns, keep.alias("keep"))

    def apply(self, tracks: Sequences) -> DataFrame:
        """Simplify the tracks and return the kept fixes with all their columns."""
        return filter_kept_fixes(self.flag(tracks))

    def _ranking(self) -> Ranking:
        if self.algorithm == "vw":
            return rank_by_area(self.threshold)
        distance_func = (
            top_down.line_distance
            if self.algorithm == "rdp"
            else top_down.time_distance
        )
        return rank_by_distance(self.threshold, distance_func)


def filter_kept_fixes(flagged_tracks: Sequences) -> DataFrame:
    """Return the fixes where ``keep`` is true, without the flag column."""
    return flagged_tracks.to_frame().where("keep").drop("keep")


def reduce_to_budget(tracks: Sequences, max_points: int) -> DataFrame:
    """Remove the smallest triangles until each track has at most ``max_points`` fixes, numbered by ``point_no``."""
    if max_points < 2:
        raise ValueError(
            "A track keeps both its ends, so the budget must be at least 2"
        )
    simplified_tracks = with_levels(
        tracks, _level=rank_by_area(math.inf, max_points)
    ).where(col("_level") == math.inf)
    numbered_df = (
        replace(simplified_tracks, has_long_groups=False)
        .numbered("point_no")
        .to_frame()
    )
    return numbered_df.withColumn("point_no", col("point_no").cast("int")).drop(
        "_level"
    )
