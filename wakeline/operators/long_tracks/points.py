"""Helpers for the point table shared by the long-track algorithms."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import col, expr, unix_seconds

from wakeline.frames import repartition_round_robin
from wakeline.operators.sequences import Sequences
from wakeline.operators.slicing import LONG_GROUP_COLUMN

POINT_NO = "_point_no"


def number_long_tracks(tracks: Sequences) -> DataFrame:
    """Return the fixes of the long tracks with a zero-based ``_point_no``."""
    return (
        tracks.long_groups()
        .numbered(POINT_NO)
        .rows.withColumn(POINT_NO, col(POINT_NO) - 1)
    )


def to_points(numbered_fixes: DataFrame) -> DataFrame:
    """Convert the output of :func:`number_long_tracks` to the point table schema."""
    return numbered_fixes.select(
        col(LONG_GROUP_COLUMN).alias("track"),
        col(POINT_NO).alias("point_no"),
        col("lon").alias("x"),
        col("lat").alias("y"),
        unix_seconds("base_date_time").cast("double").alias("t"),
    )


def block_index(index_expr: str, block_size: int) -> Column:
    return expr(f"{index_expr} div {block_size}")


def group_by_block(df: DataFrame, block_column: str) -> GroupedData:
    """Group rows by ``track`` and block or window index, distributing the groups evenly across tasks."""
    return repartition_round_robin(df, ["track"], block_column).groupBy(
        "track", block_column, "_task"
    )


def to_coordinate_array(points: pa.Table, axes: str) -> np.ndarray:
    """Stack the coordinate columns into an array with one row per axis."""
    return np.stack([points[axis].to_numpy() for axis in axes])
