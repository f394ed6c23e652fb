"""Range partitioning shared by per-group processing and the key-ordered write that follows it.

The key space is split into ranges. Each task receives whole ranges, and therefore whole groups, and its result for a
range is one contiguous chunk of the sorted output. A long group always starts a new range, and each of its slices is a
separate chunk.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    isnotnull,
    lit,
    size,
    sort_array,
    struct,
    when,
)

from wakeline.frames import (
    get_parallelism,
    repartition_for_tasks,
    with_columns_no_pushdown,
)
from wakeline.operators.joins import estimate_row_bytes
from wakeline.operators.sequences import Sequences
from wakeline.operators.slicing import (
    LONG_GROUP_COLUMN,
    MAX_BOUNDARY_BYTES,
    MAX_BOUNDARIES,
    SLICE_COLUMN,
    count_preceding_boundaries,
    slice_groups,
)
from wakeline.session import checkpoint

RANGE_COLUMN = "_range"

_SAMPLES_PER_RANGE = 16
# Ranges vary in size and are hash-partitioned across tasks, so each task needs many of them to balance the load.
_RANGES_PER_TASK = 16
_PIECES_PER_RANGE = 1 << 20


def partition_by_first_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], max_rows: int
) -> Sequences:
    """Partition by the first key alone. Requires at most ``max_rows`` rows per value of that key."""
    return Sequences.of_short_groups(
        with_columns_no_pushdown(df, **{RANGE_COLUMN: lit(0)}), keys, order_by, max_rows
    )


def partition_by_range(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], sample_df: DataFrame
) -> Sequences:
    """Return the rows as sequences with a ``_range`` column, scanning only the materialized ``sample_df``.

    The sample is drawn at :func:`wakeline.operators.slicing.sample_rate` and only affects how balanced the chunks are.
    """
    spark = df.sparkSession
    slicing = slice_groups(df, tuple(keys), tuple(order_by), sample_df)
    sampled_keys_df = sample_df.select(*keys)
    sample_size, max_key_bytes = sampled_keys_df.agg(
        count("*") + 1, coalesce(F.max(estimate_row_bytes(sampled_keys_df)), lit(1))
    ).first()
    target_ranges = max(
        sample_size / _SAMPLES_PER_RANGE, _RANGES_PER_TASK * get_parallelism(spark)
    )
    range_starts_df = sampled_keys_df.sample(
        fraction=min(
            1.0,
            min(target_ranges, MAX_BOUNDARIES, MAX_BOUNDARY_BYTES / max_key_bytes)
            / sample_size,
        ),
        seed=3,
    )
    if slicing.has_long_groups:
        range_starts_df = range_starts_df.union(
            spark.createDataFrame(slicing.cuts.select(list(keys)))
        )
    boundaries_df = checkpoint(
        range_starts_df.agg(sort_array(collect_set(struct(*keys))).alias("_cuts"))
    )
    ranged_df = count_preceding_boundaries(
        slicing.rows.withColumn("_cuts", boundaries_df.scalar()),
        keys,
        boundaries_df.select(size("_cuts")).first()[0],
    )
    return Sequences.of_slicing(
        replace(slicing, rows=ranged_df.withColumnRenamed("_n_cuts", RANGE_COLUMN)),
        keys,
        order_by,
    )


def sort_short_groups(sequences: Sequences) -> Sequences:
    """Shuffle the short groups once and sort them by range, then by key. Windows and kernels preserve this order."""
    short_groups = sequences.short_groups()
    keys = (RANGE_COLUMN, *sequences.keys)
    sorted_df = repartition_for_tasks(
        short_groups.rows, RANGE_COLUMN, sequences.keys[0]
    ).sortWithinPartitions(*keys, *sequences.order)
    # Reverse the keys because Sequences sorts by its last key first.
    return replace(short_groups, rows=sorted_df, keys=keys[::-1], is_arranged=True)


def piece_number() -> Column:
    """Return a chunk number that increases in output order: per range, long-group slices first, then short groups."""
    index_in_range = when(isnotnull(LONG_GROUP_COLUMN), col(SLICE_COLUMN)).otherwise(
        _PIECES_PER_RANGE - 1
    )
    return col(RANGE_COLUMN).cast("bigint") * _PIECES_PER_RANGE + index_in_range
