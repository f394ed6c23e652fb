"""Detect skewed groups that are too long for one task and split them into slices of similar size.

Slice boundaries are sampled rows. They only determine where slices end; results are exact for any choice of boundaries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    equal_null,
    get,
    lit,
    row_number,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from wakeline.frames import with_columns_no_pushdown
from wakeline.operators.joins import estimate_row_bytes
from wakeline.settings import SLICE_ROWS

LONG_GROUP_COLUMN = "_long_group"
SLICE_COLUMN = "_slice"

# Long groups have at most twice this many slices in total, which bounds the size of every per-slice broadcast table.
# Larger inputs get larger slices rather than more of them.
MAX_BOUNDARIES = 200_000
# Boundaries are broadcast to every executor, so fewer are used if wide keys would push their total size above this.
MAX_BOUNDARY_BYTES = 32 << 20

_MIN_BOUNDARIES = 2
_SAMPLES_PER_SLICE = 32
_MIN_SAMPLES_PER_SLICE = 8
# For small tables, slices shrink to this fraction of the rows per core so that no group becomes a straggler.
_FAIR_SHARE_FRACTION = 0.75


@dataclass(frozen=True)
class Slicing:
    """Rows with ``_long_group``, which identifies each sliced group, and ``_slice``, which increases within a group.

    ``cuts`` holds the keys and slice boundaries of those groups, or is None if no group was sliced.
    """

    rows: DataFrame
    slice_rows: int
    most_rows: int
    cuts: pa.Table | None

    @property
    def has_long_groups(self) -> bool:
        return self.cuts is not None


def sample_rate(spark: SparkSession) -> float:
    return min(1.0, _SAMPLES_PER_SLICE / SLICE_ROWS.of(spark))


def slice_groups(
    df: DataFrame,
    keys: tuple[str, ...],
    order_by: tuple[str, ...],
    sample_df: DataFrame | None = None,
) -> Slicing:
    """Split the groups that are larger than two slices.

    Scans the key and order columns once, unless the caller passes a cheaper ``sample_df`` drawn at :func:`sample_rate`.
    """
    rate = sample_rate(df.sparkSession)
    # PySpark ignores the seed unless the fraction is also passed as a keyword argument.
    sample_df = (
        df.select(*keys, *order_by).sample(fraction=rate, seed=1)
        if sample_df is None
        else sample_df
    )
    sample_df.persist()
    try:
        boundaries, samples_per_slice, max_group_samples = _compute_slice_boundaries(
            sample_df, keys, order_by
        )
    finally:
        sample_df.unpersist()
    slice_rows = round(samples_per_slice / rate)
    max_group_rows = round((max_group_samples + 1) / rate)
    if boundaries is None or not boundaries.num_rows:
        return Slicing(mark_unsliced(df), slice_rows, max_group_rows, cuts=None)
    return Slicing(
        _assign_slices(df, keys, order_by, boundaries),
        slice_rows,
        max_group_rows,
        boundaries,
    )


def mark_unsliced(df: DataFrame) -> DataFrame:
    """Mark rows as belonging to unsliced groups, so that a filter for long groups prunes them without a scan."""
    return df.withColumns(
        {LONG_GROUP_COLUMN: lit(None).cast("int"), SLICE_COLUMN: lit(0)}
    )


def _compute_slice_boundaries(
    sample_df: DataFrame, keys: tuple[str, ...], order_by: tuple[str, ...]
) -> tuple[pa.Table | None, float, int]:
    """Return each long group's sorted boundaries (``_cuts``) and the sample counts of a slice and the largest group."""
    group_size = col("size")
    groups = sample_df.groupBy(*keys)
    aggregates = (
        F.sum(group_size),
        F.max(group_size),
        F.sum(when(group_size >= _MIN_BOUNDARIES * _SAMPLES_PER_SLICE, group_size)),
        F.max("bytes"),
    )
    groups = groups.agg(
        count("*").alias("size"), F.max(estimate_row_bytes(sample_df)).alias("bytes")
    )
    total_samples, max_group_samples, long_group_samples, max_row_bytes = groups.agg(
        *map(zeroifnull, aggregates)
    ).first()
    samples_per_core = (
        total_samples / sample_df.sparkSession.sparkContext.defaultParallelism
    )
    stride = min(
        _SAMPLES_PER_SLICE,
        max(_MIN_SAMPLES_PER_SLICE, round(_FAIR_SHARE_FRACTION * samples_per_core)),
    )
    if max_group_samples < _MIN_BOUNDARIES * stride:
        return None, stride, max_group_samples

    # Downsampling caps both the number of boundaries and the sampled rows per group that a task has to sort.
    downsample_factor = max(
        1.0,
        1.1
        * long_group_samples
        / (min(MAX_BOUNDARIES, MAX_BOUNDARY_BYTES / max_row_bytes) * stride),
    )
    boundaries_df = (
        sample_df.sample(fraction=1 / downsample_factor, seed=2)
        .withColumn(
            "_rank", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
        .where(col("_rank") % stride == 0)
        .groupBy(*keys)
        .agg(sort_array(collect_list(struct(*order_by))).alias("_cuts"))
        .where(size("_cuts") >= _MIN_BOUNDARIES)
    )
    return boundaries_df.toArrow(), stride * downsample_factor, max_group_samples


def _assign_slices(
    df: DataFrame,
    keys: tuple[str, ...],
    order_by: tuple[str, ...],
    boundaries: pa.Table,
) -> DataFrame:
    max_boundaries = max(
        len(group_boundaries) for group_boundaries in boundaries["_cuts"]
    )
    boundaries_with_ids = boundaries.append_column(
        LONG_GROUP_COLUMN, pa.array(range(boundaries.num_rows), pa.int32())
    )
    long_groups_df = df.sparkSession.createDataFrame(boundaries_with_ids)
    if keys:
        long_groups_df = long_groups_df.withColumnsRenamed(
            {key: f"_cut_{key}" for key in keys}
        )
        with_boundaries_df = df.join(
            broadcast(long_groups_df),
            [equal_null(key, f"_cut_{key}") for key in keys],
            "left",
        )
    else:
        with_boundaries_df = df.withColumns(
            {
                "_cuts": long_groups_df.select("_cuts").scalar(),
                LONG_GROUP_COLUMN: lit(0),
            }
        )
    return count_preceding_boundaries(
        with_boundaries_df, order_by, max_boundaries
    ).select(*df.columns, LONG_GROUP_COLUMN, col("_n_cuts").alias(SLICE_COLUMN))


def count_preceding_boundaries(
    df: DataFrame, order_by: Sequence[str], max_boundaries: int
) -> DataFrame:
    """Replace the sorted ``_cuts`` array with ``_n_cuts``, the number of boundaries at or before the row.

    Uses a binary search unrolled into one projection per step.
    """
    search_df = df.withColumns({"_n_cuts": lit(0), "_place": struct(*order_by)})
    boundary_count = col("_n_cuts")
    for bit in reversed(range(max_boundaries.bit_length())):
        candidate_count = boundary_count + (1 << bit)
        is_at_or_before_row = get("_cuts", candidate_count - 1) <= col("_place")
        search_df = search_df.withColumn(
            "_n_cuts",
            when(is_at_or_before_row, candidate_count).otherwise(boundary_count),
        )
    return with_columns_no_pushdown(
        search_df.drop("_cuts", "_place"), _n_cuts=boundary_count
    )
