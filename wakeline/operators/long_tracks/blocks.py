"""Store long lines as tables of packed blocks and precompute lower bounds on their coupling cost."""

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    desc,
    greatest,
    hypot,
    lit,
    sort_array,
    struct,
    zeroifnull,
)

from wakeline.frames import arrow_schema_from_ddl, repartition_round_robin
from wakeline.kernels.nearest import SpatialIndex
from wakeline.kernels.sharing import sharing_costs
from wakeline.kernels.simplification_cost import exclusive_suffix_sums
from wakeline.operators.joins import broadcast_if_small
from wakeline.operators.long_tracks.points import block_index
from wakeline.session import materialize

BLOCK_KEYS = ["track", "block"]

_BOUNDS_SCHEMA = (
    "track bigint, block bigint, remaining array<double>, least_sum double, least_max double, "
    "sharing array<double>, sharing_sum double"
)


def pack_blocks(points: DataFrame, block_size: int) -> DataFrame:
    """Pack points (``track``, ``point_no``, ``x``, ``y``) into one row per ``block``: ``start``, ``places``, ``box``."""
    sorted_points = sort_array(collect_list(struct("point_no", "x", "y")))
    bbox_aggs = [
        agg_fn(axis).alias(f"{agg_fn.__name__}_{axis}")
        for axis in "xy"
        for agg_fn in (F.min, F.max)
    ]
    blocks = points.groupBy(
        col("track").cast("bigint"), block_index("point_no", block_size).alias("block")
    )
    coords = concat(sorted_points["x"], sorted_points["y"]).alias("places")
    packed = blocks.agg(
        F.min("point_no").alias("start"), coords, struct(*bbox_aggs).alias("box")
    )
    return materialize(packed.sortWithinPartitions("block"))


def unpack_block(coords: pa.ListScalar) -> np.ndarray:
    """Return a block's packed coordinates as a 2 x n array."""
    return coords.values.to_numpy().reshape(2, -1)


def with_lower_bounds(blocks: DataFrame, other_blocks: DataFrame) -> DataFrame:
    """Add lower bounds on coupling cost, based on each point's nearest neighbour in its track's other line.

    ``least_sum`` and ``least_max`` aggregate the block. ``remaining`` holds, for each point, the sum over the later
    points of the block, and ``beyond`` the sum over all later blocks. ``sharing`` and ``sharing_beyond`` are the same
    sums for the :mod:`wakeline.kernels.sharing` costs at the block's ``toll``; ``sharing`` is null if ``toll`` is null.
    """
    schema = arrow_schema_from_ddl(_BOUNDS_SCHEMA)

    def compute_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs = (pair for batch in batches for pair in batch.to_struct_array())
        for (track, block), candidates in groupby(
            pairs, lambda pair: (pair["track"].as_py(), pair["block"].as_py())
        ):
            min_dists = None
            for pair in candidates:
                points = unpack_block(pair["places"])
                upper_bounds = (
                    np.full(points.shape[1], np.inf) if min_dists is None else min_dists
                )
                min_dists = SpatialIndex(unpack_block(pair["other_places"])).nearest(
                    points, upper_bounds
                )
            min_dists[min_dists == np.inf] = 0
            row = (
                track,
                block,
                exclusive_suffix_sums(min_dists),
                min_dists.sum(),
                min_dists.max(),
                *_compute_sharing_bound(points, pair["toll"].as_py()),
            )
            yield pa.record_batch([[value] for value in row], schema)

    pairs = _find_candidate_blocks(blocks, other_blocks).join(
        blocks.drop("box"), BLOCK_KEYS
    )
    pairs = pairs.join(
        other_blocks.select(*BLOCK_KEYS, "places").toDF(
            "track", "other", "other_places"
        ),
        ["track", "other"],
    )
    bounds = (
        repartition_round_robin(pairs, ["track"], "block")
        .sortWithinPartitions(*BLOCK_KEYS, "gap")
        .mapInArrow(compute_bounds, _BOUNDS_SCHEMA)
    )
    bounds = materialize(bounds)
    suffix_window = (
        Window.partitionBy("track")
        .orderBy(desc("block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    sum_columns = {"beyond": "least_sum", "sharing_beyond": "sharing_sum"}
    suffix_sums = bounds.select(
        *BLOCK_KEYS,
        *[
            zeroifnull(F.sum(source).over(suffix_window)).alias(name)
            for name, source in sum_columns.items()
        ],
    )
    return materialize(
        blocks.join(bounds, BLOCK_KEYS)
        .join(suffix_sums, BLOCK_KEYS)
        .sortWithinPartitions("block")
    )


def _compute_sharing_bound(
    points: np.ndarray, penalty: float | None
) -> tuple[np.ndarray | None, float]:
    if penalty is None:
        return None, 0.0
    costs = sharing_costs(points, penalty)
    return costs[1:], costs[0]


def _find_candidate_blocks(blocks: DataFrame, other_blocks: DataFrame) -> DataFrame:
    """Pair each block with the ``other`` blocks whose bounding boxes may contain a nearest neighbour of its points."""
    box, other_box = col("box"), col("other_box")

    def box_distance(left_bound: str, right_bound: str) -> Column:
        deltas = [
            a[f"{left_bound}_{axis}"] - b[f"{right_bound}_{axis}"]
            for axis in "xy"
            for a, b in ((box, other_box), (other_box, box))
        ]
        return hypot(greatest(lit(0.0), *deltas[:2]), greatest(lit(0.0), *deltas[2:]))

    other_boxes = broadcast_if_small(
        other_blocks.select(*BLOCK_KEYS, "box").toDF("track", "other", "other_box")
    )
    pairs = (
        blocks.select(*BLOCK_KEYS, "box")
        .join(other_boxes, "track")
        .withColumn("gap", box_distance("min", "max"))
    )
    pairs = pairs.withColumn(
        "reach", F.min(box_distance("max", "min")).over(Window.partitionBy(*BLOCK_KEYS))
    )
    return pairs.where(col("gap") <= col("reach")).select(*BLOCK_KEYS, "other", "gap")
