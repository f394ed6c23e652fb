"""Exact k-nearest-neighbour search over tracks by discrete Frechet distance."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    get,
    greatest,
    lit,
    posexplode,
    row_number,
    struct,
)
from pyspark.sql.types import DataType, StructType

from wakeline.functions.geometry import planar_distance
from wakeline.kernels.batches import to_coords
from wakeline.kernels.coupling import FRECHET, coupling_cost
from wakeline.operators.long_tracks.blocks import pack_blocks
from wakeline.operators.long_tracks.points import to_points, number_long_tracks
from wakeline.operators.long_tracks.wavefront import compute_coupling_costs
from wakeline.operators.sequences import Sequences
from wakeline.operators.slicing import LONG_GROUP_COLUMN
from wakeline.session import checkpoint, materialize

_PROBES_PER_RESULT = 4


def find_nearest_tracks(tracks: Sequences, query_line: np.ndarray, k: int) -> DataFrame:
    """Return ``rank_no``, keys, ``n_points`` and ``frechet`` for the ``k`` tracks nearest to a 2 x n lon/lat line.

    A single aggregation computes a lower bound for every track. The tracks with the lowest bounds are evaluated first
    to get a distance cutoff, and tracks whose bound exceeds it are pruned.
    """
    keys = list(tracks.keys)
    sort_columns = ["frechet", *keys]
    bounds_df = checkpoint(_lower_bounds(tracks, query_line))

    # Long tracks are expensive to evaluate, so defer them until there is a cutoff to prune by.
    probes_df = (
        bounds_df.where(~col("is_long"))
        .orderBy("bound", *keys)
        .limit(_PROBES_PER_RESULT * k)
    )
    probe_distances_df = _compute_frechet_short(
        _semi_join_tracks(tracks, broadcast(probes_df)), query_line, np.inf
    )
    top_k = probe_distances_df.select("frechet").orderBy("frechet").take(k)
    cutoff = top_k[-1]["frechet"] if len(top_k) == k else np.inf

    candidates_df = bounds_df.where(col("bound") <= cutoff)
    tracks = _semi_join_tracks(tracks, candidates_df)
    distances_df = _compute_frechet_short(tracks, query_line, cutoff)
    if tracks.has_long_groups and not candidates_df.where("is_long").isEmpty():
        distances_df = distances_df.unionByName(
            _compute_frechet_long(tracks, query_line, cutoff)
        )
    rank_no = row_number().over(Window.orderBy(*sort_columns))
    return (
        distances_df.orderBy(*sort_columns)
        .limit(k)
        .select(rank_no.alias("rank_no"), *keys, "n_points", "frechet")
    )


def _semi_join_tracks(tracks: Sequences, keys_df: DataFrame) -> Sequences:
    return tracks.transform(lambda df: df.join(keys_df, list(tracks.keys), "left_semi"))


def _point_literal(point: np.ndarray) -> Column:
    return struct(lit(float(point[0])).alias("lon"), lit(float(point[1])).alias("lat"))


def _lower_bounds(tracks: Sequences, query_line: np.ndarray) -> DataFrame:
    """Compute a lower bound on each track's Frechet distance from its endpoints and bounding box.

    Every coupling pairs the endpoints, and pairs each line's extreme points with some point of the other line.
    """
    fix = struct(*tracks.order, "lon", "lat")
    endpoint_distances = [
        planar_distance(F.min(fix), _point_literal(query_line[:, 0])),
        planar_distance(F.max(fix), _point_literal(query_line[:, -1])),
    ]
    bbox_distances = [
        F.abs(agg_func(axis) - float(value))
        for axis, values in zip(("lon", "lat"), query_line)
        for agg_func, value in ((F.min, values.min()), (F.max, values.max()))
    ]
    is_long = count(LONG_GROUP_COLUMN) > 0
    return tracks.rows.groupBy(*tracks.keys).agg(
        greatest(*endpoint_distances, *bbox_distances).alias("bound"),
        is_long.alias("is_long"),
    )


def _compute_frechet_short(
    tracks: Sequences, query_line: np.ndarray, cutoff: float
) -> DataFrame:
    keys = tracks.keys

    def compute_distances(table: pa.Table, offsets: np.ndarray) -> pa.Table:
        points = to_coords(table)
        costs = [
            coupling_cost(points[:, start:end], query_line, FRECHET, cutoff)
            for start, end in zip(offsets[:-1], offsets[1:])
        ]
        key_columns = {key: table[key].take(offsets[:-1]) for key in keys}
        return pa.table({**key_columns, "n_points": np.diff(offsets), "frechet": costs})

    metrics_schema = DataType.fromDDL("n_points bigint, frechet double")
    output_schema = StructType(
        tracks.rows.select(*keys).schema.fields + metrics_schema.fields
    )
    return tracks.short_groups().map_slices(
        ["lon", "lat"], compute_distances, output_schema
    )


def _compute_frechet_long(
    tracks: Sequences, query_line: np.ndarray, cutoff: float
) -> DataFrame:
    numbered_df = materialize(number_long_tracks(tracks))
    track_sizes_df = numbered_df.groupBy(
        *tracks.keys, col(LONG_GROUP_COLUMN).alias("track")
    ).agg(count("*").alias("n_points"), lit(cutoff).alias("limit"))
    query_points_df = track_sizes_df.select(
        "track", posexplode(lit(query_line[0])).alias("point_no", "x")
    )
    query_points_df = query_points_df.withColumn(
        "y", get(lit(query_line[1]), "point_no")
    )
    block_dfs = [
        pack_blocks(points_df, tracks.slice_rows)
        for points_df in (to_points(numbered_df), query_points_df)
    ]
    costs_df = compute_coupling_costs(
        *block_dfs, track_sizes_df.withColumn("measure", lit(FRECHET))
    )
    return track_sizes_df.join(costs_df, "track").select(
        *tracks.keys, "n_points", col("cost").alias("frechet")
    )
