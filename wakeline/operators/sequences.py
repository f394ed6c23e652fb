"""Skew-tolerant window functions over ordered groups of any length.

``Window.partitionBy("mmsi")`` sends a vessel's whole history to one task, which fails when one vessel holds a large
share of the data. :class:`Sequences` splits such groups into slices of similar size, evaluates each window per slice,
and joins in cross-slice state (boundary rows, counts or min/max values) from a carry table with one row per slice.
Carry tables are computed from a materialized copy of the long groups, so chained windows do not rescan the source.
Results match those of a plain window, and when no group is long the query plan is identical too.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    desc,
    first,
    greatest,
    isnotnull,
    lag,
    last,
    lead,
    lit,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from wakeline.frames import repartition_round_robin, repartition_for_tasks
from wakeline.kernels.batches import iter_complete_groups
from wakeline.operators.joins import broadcast_if_small
from wakeline.operators.slicing import (
    LONG_GROUP_COLUMN,
    SLICE_COLUMN,
    Slicing,
    mark_unsliced,
    slice_groups,
)
from wakeline.session import checkpoint, materialize

GroupFunction = Callable[[pa.Table, np.ndarray], pa.Table]


@dataclass(frozen=True)
class Sequences:
    """Rows grouped by ``keys`` and sorted by the ``order`` columns, which must be unique within a group.

    ``rows`` has two extra columns. ``_long_group`` identifies each sliced group and is null for the others.
    ``_slice`` numbers a group's slices in order. A slice has about ``slice_rows`` rows, an unsliced group at most
    about twice as many, and the largest group about ``most_rows``. ``is_arranged`` means every slice is already sorted
    within a single partition. ``are_long_groups_stored`` means the long groups have been materialized.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    slice_rows: int
    most_rows: int
    has_long_groups: bool
    is_arranged: bool = False
    are_long_groups_stored: bool = False

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> Self:
        """Slice the groups. Runs a Spark job over the key and order columns, so materialize expensive input first."""
        return cls.of_slicing(
            slice_groups(df, tuple(keys), tuple(order_by)), keys, order_by
        )

    @classmethod
    def of_slicing(
        cls, slicing: Slicing, keys: Sequence[str], order_by: Sequence[str]
    ) -> Self:
        return cls(
            slicing.rows,
            tuple(keys),
            tuple(order_by),
            slicing.slice_rows,
            slicing.most_rows,
            slicing.has_long_groups,
        )

    @classmethod
    def of_short_groups(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[str], max_rows: int
    ) -> Self:
        """Create sequences from groups known to fit in one task, skipping the skew detection job."""
        return cls(
            mark_unsliced(df),
            tuple(keys),
            tuple(order_by),
            max_rows,
            max_rows,
            has_long_groups=False,
        )

    def where(self, condition: Column) -> Self:
        return replace(self, rows=self.rows.where(condition))

    def with_columns(self, **columns: Column) -> Self:
        """Add columns computed from the current row only."""
        return replace(self, rows=self.rows.withColumns(columns))

    def select(self, *columns: Column | str) -> Self:
        """Select the given columns, which must include the key and order columns."""
        return replace(
            self, rows=self.rows.select(*columns, LONG_GROUP_COLUMN, SLICE_COLUMN)
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply a transformation that may drop rows or add columns, such as a semi join or materialization."""
        return replace(self, rows=func(self.rows), is_arranged=False)

    def to_frame(self) -> DataFrame:
        return self.rows.drop(LONG_GROUP_COLUMN, SLICE_COLUMN)

    def gathered(self) -> Self:
        """Repartition so that each slice is in a single partition."""
        if self.has_long_groups:
            return self.transform(
                lambda df: repartition_round_robin(
                    df, [*self.keys, LONG_GROUP_COLUMN], SLICE_COLUMN
                ).select(df.columns)
            )
        return self.transform(lambda df: repartition_for_tasks(df, *self.slice_keys))

    def arranged(self) -> Self:
        """Repartition so that each slice is in a single partition, then sort within partitions."""
        if self.is_arranged:
            return self
        sorted_df = self.gathered().rows.sortWithinPartitions(
            *self.slice_keys, *self.order
        )
        return replace(self, rows=sorted_df, is_arranged=True)

    def short_groups(self) -> Self:
        """Return only the groups that fit in one task."""
        return replace(
            self,
            rows=self.rows.where(col(LONG_GROUP_COLUMN).isNull()),
            has_long_groups=False,
        )

    def long_groups(self) -> Self:
        return self.where(col(LONG_GROUP_COLUMN).isNotNull())

    def with_neighbours(self, *columns: str) -> Self:
        """Add ``previous`` and ``following``: lag and lead structs of the order and given columns, null at the ends."""
        row_struct = self._record(columns)
        return self._windowed(
            {
                "previous": lag(row_struct).over(self._in_slice),
                "following": lead(row_struct).over(self._in_slice),
            },
            {
                "previous": lag(F.max(row_struct)).over(self._across_slices),
                "following": lead(F.min(row_struct)).over(self._across_slices),
            },
            coalesce,
        )

    def with_ends(self, *columns: str) -> Self:
        """Add ``first`` and ``last``: structs of the order and given columns from the group's first and last rows."""
        row_struct = self._record(columns)
        unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
        slice_window = self._in_slice.rowsBetween(*unbounded_frame)
        cross_slice_window = self._across_slices.rowsBetween(*unbounded_frame)
        return self._windowed(
            {
                "first": first(row_struct).over(slice_window),
                "last": last(row_struct).over(slice_window),
            },
            {
                "first": F.min(F.min(row_struct)).over(cross_slice_window),
                "last": F.max(F.max(row_struct)).over(cross_slice_window),
            },
            lambda local, carry: coalesce(carry, local),
        )

    def with_running_sums(self, **values: Column) -> Self:
        """Add the running sum of each non-null value, from the group's first row through the current row."""
        running_window = self._in_slice.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        preceding_slices_window = _preceding_rows(self._across_slices)
        return self._windowed(
            {name: F.sum(value).over(running_window) for name, value in values.items()},
            {
                name: F.sum(F.sum(value)).over(preceding_slices_window)
                for name, value in values.items()
            },
            lambda local, carry: local + zeroifnull(carry),
        )

    def numbered(self, name: str) -> Self:
        """Add the 1-based row number within each group."""
        return self.with_running_sums(**{name: lit(1)})

    def with_max_before(self, **values: Column) -> Self:
        """Add the maximum of each value over the preceding rows of the group."""
        slice_window, cross_slice_window = (
            _preceding_rows(window) for window in (self._in_slice, self._across_slices)
        )
        return self._windowed(
            {name: F.max(value).over(slice_window) for name, value in values.items()},
            {
                name: F.max(F.max(value)).over(cross_slice_window)
                for name, value in values.items()
            },
            greatest,
        )

    def with_nearest(
        self, before: Mapping[str, Column], after: Mapping[str, Column] | None = None
    ) -> Self:
        """Add the nearest non-null value from the group's preceding (``before``) or following (``after``) rows."""
        # Sort the slices descending to get an expanding frame; Spark recomputes a shrinking frame for every row.
        descending_window = Window.partitionBy(LONG_GROUP_COLUMN).orderBy(
            desc(SLICE_COLUMN)
        )
        directions = [
            ("lag", F.max, self._across_slices, before),
            ("lead", F.min, descending_window, after or {}),
        ]
        local_exprs, carry_exprs = {}, {}
        for offset_func_name, agg_func, cross_slice_window, values in directions:
            for name, value in values.items():
                nearest_non_null = call_function(
                    offset_func_name, value, lit(1), lit(None), lit(True)
                )
                sortable_value = when(
                    value.isNotNull(), struct(*self.order, value.alias("value"))
                )
                local_exprs[name] = nearest_non_null.over(self._in_slice)
                carry_exprs[name] = agg_func(agg_func(sortable_value)).over(
                    _preceding_rows(cross_slice_window)
                )["value"]
        return self._windowed(local_exprs, carry_exprs, coalesce)

    def map_slices(
        self, columns: Sequence[str], func: GroupFunction, schema: StructType
    ) -> DataFrame:
        """Apply ``func(table, offsets)`` to Arrow tables that each hold many complete, sorted slices.

        Slice ``i`` spans rows ``offsets[i]`` to ``offsets[i + 1]``. Unlike one Python call per group, this lets NumPy
        vectorize over thousands of short groups at once.
        """
        slice_keys = self.slice_keys
        sorted_df = self.arranged().rows

        def process_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for table, offsets in iter_complete_groups(batches, slice_keys):
                yield from func(table, offsets).select(schema.names).to_batches()

        return sorted_df.select(*dict.fromkeys([*slice_keys, *columns])).mapInArrow(
            process_batches, schema
        )

    @property
    def slice_keys(self) -> tuple[str, ...]:
        """The columns that identify a slice. The last key is the most selective, so it goes first to speed up sorts."""
        keys = self.keys[::-1]
        return (
            (*keys, LONG_GROUP_COLUMN, SLICE_COLUMN)
            if self.has_long_groups or not keys
            else keys
        )

    @property
    def _in_slice(self) -> WindowSpec:
        return Window.partitionBy(*self.slice_keys).orderBy(*self.order)

    @property
    def _across_slices(self) -> WindowSpec:
        return Window.partitionBy(LONG_GROUP_COLUMN).orderBy(SLICE_COLUMN)

    def _record(self, columns: Sequence[str]) -> Column:
        return struct(*dict.fromkeys([*self.order, *columns]))

    def _windowed(
        self,
        local_exprs: dict[str, Column],
        carry_exprs: dict[str, Column],
        merge: Callable,
    ) -> Self:
        """Add ``merge(local, carry)`` per name, combining a within-slice window with a window over slice aggregates."""
        if not self.has_long_groups:
            return replace(self, rows=self.rows.withColumns(local_exprs))
        materialized = self._with_long_groups_stored()
        carry_columns = {name: f"_carried_{name}" for name in carry_exprs}
        # Salt the join key so short groups don't all land in one task if the carry table is too large to broadcast.
        salted_df = materialized.rows.withColumn(
            "_key_hash", F.hash(lit(0), *self.keys)
        )
        join_keys = ["_key_hash", LONG_GROUP_COLUMN, SLICE_COLUMN]
        grouped_slices = salted_df.where(isnotnull(LONG_GROUP_COLUMN)).groupBy(
            join_keys
        )
        carry_df = checkpoint(
            grouped_slices.agg(
                *[expr.alias(carry_columns[name]) for name, expr in carry_exprs.items()]
            )
        )
        joined_df = salted_df.withColumns(local_exprs).join(
            broadcast_if_small(carry_df), join_keys, "left"
        )
        merged_df = joined_df.withColumns(
            {
                name: merge(col(name), col(carry_column))
                for name, carry_column in carry_columns.items()
            }
        )
        return materialized.transform(
            lambda _: merged_df.drop("_key_hash", *carry_columns.values())
        )

    def _with_long_groups_stored(self) -> Self:
        if self.are_long_groups_stored:
            return self
        combined_df = mark_unsliced(self.short_groups().rows).unionByName(
            materialize(self.long_groups().rows)
        )
        return replace(self, rows=combined_df, are_long_groups_stored=True)


def _preceding_rows(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)
