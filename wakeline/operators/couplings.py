"""Dynamic time warping (DTW) and Frechet distances between flagged tracks and their kept fixes, in planar degrees."""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial
from itertools import pairwise
from math import inf, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_or,
    coalesce,
    col,
    collect_list,
    desc,
    greatest,
    isnull,
    lead,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    struct,
    try_divide,
    when,
)
from pyspark.sql.types import DataType, StructType

from wakeline.functions.geometry import planar_distance
from wakeline.kernels.batches import to_coords
from wakeline.kernels.coupling import DTW, FRECHET, corridor_cost, widening_cost
from wakeline.kernels.sharing import PENALTY_FACTOR
from wakeline.kernels.simplification_cost import simplification_cost
from wakeline.operators.joins import broadcast_if_small, lookup_join
from wakeline.operators.long_tracks.blocks import pack_blocks, with_lower_bounds
from wakeline.operators.long_tracks.points import block_index
from wakeline.operators.long_tracks.wavefront import compute_coupling_costs
from wakeline.operators.sequences import Sequences
from wakeline.session import checkpoint, materialize
from wakeline.settings import TASK_CELLS, TASK_POINTS

BLOCK_POINTS = 16_384

# Minimum tile size that justifies a separate task, as a fraction of the per-task cell limit.
_MIN_TILE_FRACTION = 1 / 16
_TILES_PER_CORE = 2
# Radius of the corridor searched for a long track's initial upper bound, in kept fixes on either side.
_LIMIT_RADIUS = 8
# Relative tolerance for floating-point error when the same distances are summed in different orders.
_ROUNDING_TOLERANCE = 1e-12

# Computes a group's cost from its coordinates, keep flags, the measure and any extra values from its first row.
_GroupCost = Callable[..., float | None]


def coupling_distances(
    flagged: Sequences, measures: Sequence[str] = (DTW, FRECHET)
) -> DataFrame:
    """Return each track's ``n_points``, ``n_kept`` and exact ``dtw`` or ``frechet`` distance to its kept fixes.

    Lower and upper bounds prune the cost matrix to the cells near the optimal path. For ``dtw``, few cells remain
    for a vessel under way, but a constant fraction remains for one that jitters at its berth, so the worst case is
    quadratic; :func:`estimate_distances` is linear. A track that exceeds the per-task cell or fix limit is split
    into tiles and distributed across tasks.
    """
    spark = flagged.rows.sparkSession
    keys = list(flagged.keys)
    max_cells = TASK_CELLS.of(spark)
    max_points = TASK_POINTS.of(spark)
    if not flagged.has_long_groups and flagged.most_rows**2 <= max_cells:
        return _measure_groups(flagged, measures, simplification_cost)
    flagged = flagged.select(
        *dict.fromkeys([*keys, *flagged.order, "lon", "lat", "keep"])
    ).transform(materialize)
    oversized = checkpoint(
        flagged.long_groups()
        .rows.groupBy(keys)
        .count()
        .where(col("count") > max_points)
    )
    short_rows = flagged.to_frame().join(
        broadcast_if_small(oversized), keys, "left_anti"
    )
    short_tracks = Sequences.of_short_groups(
        short_rows, keys, flagged.order, max_points
    )
    results = materialize(
        _measure_groups(
            short_tracks, measures, partial(simplification_cost, max_cells=max_cells)
        )
    )
    results = results.unionByName(oversized.select(keys), allowMissingColumns=True)
    is_unresolved = greatest(lit(False), *map(isnull, measures))
    if results.where(is_unresolved).isEmpty():
        return results
    materialized = replace(flagged, are_long_groups_stored=True)
    return results.where(~is_unresolved).unionByName(
        _measure_across_tasks(
            materialized, results.where(is_unresolved), measures, max_cells
        )
    )


def estimate_distances(
    flagged: Sequences,
    measures: Sequence[str] = (DTW,),
    block_points: int = BLOCK_POINTS,
) -> DataFrame:
    """Like :func:`coupling_distances`, but return an upper bound as ``dtw_estimate`` or ``frechet_estimate``.

    Each track is split into blocks of ``block_points`` fixes, and the coupling crosses each block boundary at a
    predetermined kept fix. Blocks are therefore independent, and an estimate depends only on its own track.
    """
    estimates = _measure_blocks(flagged, measures, widening_cost, block_points)
    return estimates.withColumnsRenamed(
        {measure: f"{measure}_estimate" for measure in measures}
    )


def _measure_groups(
    flagged: Sequences,
    measures: Sequence[str],
    cost_fn: _GroupCost,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    keys = flagged.keys

    def measure_groups(table: pa.Table, offsets: np.ndarray) -> pa.Table:
        points = to_coords(table)
        keep = table["keep"].to_numpy()
        first_rows = table.take(offsets[:-1])
        groups = list(
            zip(
                pairwise(offsets),
                *[first_rows[name].to_pylist() for name in extra_columns],
            )
        )
        costs = {
            measure: pa.array(
                [
                    cost_fn(points[:, a:b], keep[a:b], measure, *args)
                    for (a, b), *args in groups
                ],
                "f8",
            )
            for measure in measures
        }
        counts = {
            "n_points": np.diff(offsets),
            "n_kept": np.add.reduceat(keep, offsets[:-1], dtype=np.int64),
        }
        return pa.table({key: first_rows[key] for key in keys} | counts | costs)

    metrics_schema = DataType.fromDDL(
        ", ".join(
            ["n_points bigint, n_kept bigint", *[f"{name} double" for name in measures]]
        )
    )
    schema = StructType(
        [flagged.rows.schema[key] for key in keys] + metrics_schema.fields
    )
    return flagged.map_slices(
        ["lon", "lat", "keep", *extra_columns], measure_groups, schema
    )


def _with_point_numbers(tracks: Sequences) -> DataFrame:
    return tracks.numbered("point_no").rows.withColumn("point_no", col("point_no") - 1)


def _measure_across_tasks(
    flagged: Sequences, results: DataFrame, measures: Sequence[str], max_cells: int
) -> DataFrame:
    """Fill in the null costs in ``results`` by distributing each track's computation across tasks."""
    keys = list(flagged.keys)
    results = materialize(
        results.select(*keys, *measures, monotonically_increasing_id().alias("track"))
    )
    flagged = flagged.transform(
        lambda df: lookup_join(df, results.select(*keys, "track"), keys, "inner")
    )
    # Any coupling gives an upper bound on the minimum cost. A tighter bound narrows the band to search.
    upper_bounds = _measure_blocks(
        flagged, measures, partial(corridor_cost, radius=_LIMIT_RADIUS), BLOCK_POINTS
    )
    results = materialize(
        results.join(
            upper_bounds.withColumnsRenamed(
                {name: f"{name}_limit" for name in measures}
            ),
            keys,
        )
    )
    # The band covers only part of each wavefront, so full utilization needs more tiles along the kept line than cores.
    n_tiles = _TILES_PER_CORE * results.sparkSession.sparkContext.defaultParallelism
    balanced_size = results.agg(F.max("n_kept")).first()[0] // n_tiles + 1
    tile_size = min(
        flagged.slice_rows,
        max(balanced_size, isqrt(int(max_cells * _MIN_TILE_FRACTION))),
    )
    point_columns = "track", "point_no", col("lon").alias("x"), col("lat").alias("y")
    lines = flagged, flagged.where(col("keep"))
    original, kept = (
        pack_blocks(_with_point_numbers(line).select(*point_columns), tile_size)
        for line in lines
    )
    original = with_lower_bounds(
        lookup_join(original, _compute_bound_penalties(results), ["track"]), kept
    )

    lower_bounds = {
        DTW: F.sum("least_sum") * (1 + _ROUNDING_TOLERANCE),
        FRECHET: F.max("least_max"),
    }
    lower_bounds = original.groupBy("track").agg(
        *[lower_bounds[name].alias(f"{name}_floor") for name in measures]
    )
    upper_bound = {name: col(f"{name}_limit") for name in measures}
    tight_bound = {
        name: when(col(f"{name}_floor") >= upper_bound[name], upper_bound[name])
        for name in measures
    }
    results = results.join(lower_bounds, "track").withColumns(
        {name: coalesce(name, tight_bound[name]) for name in measures}
    )
    pending = results.withColumns(
        {name: when(isnull(name), upper_bound[name]) for name in measures}
    )
    costs = compute_coupling_costs(
        original,
        kept,
        pending.unpivot("track", list(measures), "measure", "limit").dropna(),
    )
    costs_by_track = costs.groupBy("track").agg(
        map_from_entries(collect_list(struct("measure", "cost"))).alias("found")
    )
    min_costs = [coalesce(name, col("found")[name]).alias(name) for name in measures]
    return results.join(costs_by_track, "track", "left").select(
        *keys, "n_points", "n_kept", *min_costs
    )


def _compute_bound_penalties(results: DataFrame) -> DataFrame:
    """Return each track's kept fix count as ``n_others`` and its sharing bound penalty as ``toll``.

    The penalty is set only for tracks whose ``dtw`` is still unresolved.
    """
    upper_bound = (
        when(isnull(DTW), col(f"{DTW}_limit"))
        if DTW in results.columns
        else lit(None).cast("double")
    )
    penalty = PENALTY_FACTOR * try_divide(upper_bound, col("n_points") - col("n_kept"))
    return results.select(
        "track",
        col("n_kept").alias("n_others"),
        when(penalty < inf, penalty).alias("toll"),
    )


def _measure_blocks(
    flagged: Sequences,
    measures: Sequence[str],
    search_fn: Callable[..., float],
    block_points: int,
) -> DataFrame:
    def block_cost(
        points: np.ndarray,
        keep: np.ndarray,
        measure: str,
        before: dict | None,
        after: dict | None,
    ) -> float:
        kept = points[:, keep]
        kept_indices = np.flatnonzero(keep)
        if before:
            kept = np.column_stack(([before["lon"], before["lat"]], kept))
            kept_indices = np.append(0, kept_indices)
        if after:
            kept = np.column_stack((kept, [after["lon"], after["lat"]]))
            kept_indices = np.append(kept_indices, len(keep) - 1)
        return search_fn(
            points, kept, kept_indices, measure, is_last_optional=bool(after)
        )

    keys = [*flagged.keys, "block"]
    block = block_index("point_no", block_points).alias("block")
    points = materialize(
        _with_point_numbers(flagged).select(
            *flagged.keys, block, "point_no", "lon", "lat", "keep"
        )
    )
    with_boundaries = points.join(
        broadcast_if_small(
            checkpoint(_find_block_boundary_fixes(points, flagged.keys))
        ),
        keys,
        "left",
    )
    blocks = Sequences.of_short_groups(
        with_boundaries, keys, ["point_no"], block_points
    )
    totals = [
        (F.max if name == FRECHET else F.sum)(name).alias(name)
        for name in ("n_points", "n_kept", *measures)
    ]
    return (
        _measure_groups(blocks, measures, block_cost, ["before", "after"])
        .groupBy(*flagged.keys)
        .agg(*totals)
    )


def _find_block_boundary_fixes(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the kept fixes ``before`` and ``after`` each block that its fixes may also be coupled with.

    Blocks with neither are omitted. Between two kept fixes, each block's coupling starts at the earlier one until
    a block starts closer to the later one.
    """
    fix = struct("point_no", "lon", "lat")
    kept = when(col("keep"), fix)
    forward_window, reverse_window = (
        Window.partitionBy(*keys).orderBy(order("block")) for order in (asc, desc)
    )
    boundaries = points.groupBy(*keys, "block").agg(
        F.min(fix).alias("start"),
        bool_or("keep").alias("has_kept"),
        F.max(F.max(kept))
        .over(forward_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("earlier"),
        F.min(F.min(kept)).over(reverse_window).alias("later"),
    )
    start = col("start")
    earlier = col("earlier")
    later = col("later")
    is_closer_to_later = earlier.isNull() | (
        planar_distance(start, later) <= planar_distance(start, earlier)
    )
    segment_window = Window.partitionBy(*keys, earlier).orderBy("block")
    boundaries = boundaries.withColumn(
        "moved_on", bool_or(is_closer_to_later).over(segment_window)
    )
    next_block_anchor = lead(when(col("moved_on"), later)).over(forward_window)
    fallback_anchor = when(col("moved_on") & ~col("has_kept"), later)
    boundary_fixes = when(~col("moved_on"), earlier).alias("before"), coalesce(
        next_block_anchor, fallback_anchor
    ).alias("after")
    return boundaries.select(*keys, "block", *boundary_fixes).dropna(
        "all", subset=["before", "after"]
    )
