"""Split the fixes that share an MMSI into strands: sub-tracks that are physically plausible for a single vessel.

A fix's assignment depends on earlier fixes only through the *tails*: the last fix of each strand that is still open.
The tails quickly become independent of the initial state, so long tracks are processed by fixed-point iteration. Each
slice first runs with an empty start state, then with the end state of the preceding slice, and is recomputed whenever
its start state changes. The result is exact.
"""

from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType, StructType

from wakeline.frames import arrow_schema_from_ddl, build_arrow_table
from wakeline.functions.geometry import EARTH_RADIUS_KM, KM_PER_NAUTICAL_MILE
from wakeline.kernels.batches import to_timed_coords
from wakeline.kernels.strands import assign_strands, strand_row_numbers
from wakeline.operators.joins import broadcast_if_small
from wakeline.operators.movement import MAX_GAP_SECONDS, MIN_STEP_SECONDS, SPIKE_KNOTS
from wakeline.operators.sequences import Sequences
from wakeline.operators.slicing import LONG_GROUP_COLUMN, SLICE_COLUMN
from wakeline.session import materialize

_TAIL_TYPE = (
    "struct<strand_no: bigint, point_no: bigint, report_id: bigint, fix: array<double>>"
)
_START_STATE_TYPE = f"struct<strands_before: bigint, tails: array<{_TAIL_TYPE}>>"
_EMPTY_START_STATE = {"strands_before": 0, "tails": []}
# A slice is keyed by its first ``report_id``. Its final ``tails`` use slice-local numbering, ``assumed`` strands first.
_END_STATE_SCHEMA = f"track int, slice int, report_id bigint, assumed array<bigint>, n_new bigint, tails array<{_TAIL_TYPE}>"
_PROPAGATED_STATE_SCHEMA = f"track int, slice int, report_id bigint, start {_START_STATE_TYPE}, was_assumed boolean"


@dataclass(frozen=True)
class StrandLimits:
    """Maximum time gap and implied speed between consecutive fixes of a strand."""

    max_gap: int = MAX_GAP_SECONDS
    max_knots: float = SPIKE_KNOTS

    def follow(self, fixes: pa.Table) -> tuple[dict, np.ndarray, np.ndarray]:
        """Return a slice's start state, its timed coordinates, and the slice-local strand index of each fix."""
        start_state = fixes["start"][0].as_py() or _EMPTY_START_STATE
        points = to_timed_coords(fixes)
        tails = [tail["fix"] for tail in start_state["tails"]]
        max_speed = self.max_knots * KM_PER_NAUTICAL_MILE / EARTH_RADIUS_KM
        return (
            start_state,
            points,
            assign_strands(
                tails, points, self.max_gap, max_speed / 3600, MIN_STEP_SECONDS
            ),
        )


def separate_strands(
    tracks: Sequences, limits: StrandLimits = StrandLimits()
) -> DataFrame:
    """Add ``strand_no`` (1-based per track, in order of first fix) and ``point_no`` (row number within the strand)."""
    input_schema = tracks.to_frame().schema

    def number_strands(table: pa.Table, offsets: np.ndarray) -> pa.Table:
        strand_nos, point_nos = [], []
        for begin, end in pairwise(offsets):
            start_state, _, strands = limits.follow(table[begin:end])
            new_nos = np.arange(1, len(strands) + 1)
            tail_nos = np.array(
                [
                    (tail["strand_no"], tail["point_no"])
                    for tail in start_state["tails"]
                ],
                np.int64,
            )
            global_nos, point_offsets = np.hstack(
                (
                    tail_nos.reshape(-1, 2).T,
                    [start_state["strands_before"] + new_nos, 0 * new_nos],
                )
            )
            strand_nos.append(global_nos[strands])
            point_nos.append(point_offsets[strands] + strand_row_numbers(strands))
        numbered = table.append_column("strand_no", [np.concatenate(strand_nos)])
        return numbered.append_column("point_no", [np.concatenate(point_nos)])

    start_states = (
        _resolve_start_states(tracks.long_groups().transform(materialize), limits)
        if tracks.has_long_groups
        else None
    )
    output_schema = StructType(
        input_schema.fields
        + DataType.fromDDL("strand_no bigint, point_no bigint").fields
    )
    return _with_start_states(tracks, start_states).map_slices(
        [*input_schema.names, "start"], number_strands, output_schema
    )


def _with_start_states(tracks: Sequences, start_states: DataFrame | None) -> Sequences:
    """Join each slice's ``start`` state onto its first fix."""
    if start_states is None:
        return tracks.with_columns(start=lit(None).cast(_START_STATE_TYPE))
    start_states = broadcast_if_small(start_states.select("report_id", "start"))
    return tracks.transform(lambda df: df.join(start_states, "report_id", "left"))


def _resolve_start_states(tracks: Sequences, limits: StrandLimits) -> DataFrame:
    end_state_schema = arrow_schema_from_ddl(_END_STATE_SCHEMA)
    propagated_schema = arrow_schema_from_ddl(_PROPAGATED_STATE_SCHEMA)

    def build_end_state_row(fixes: pa.Table) -> tuple:
        (start_state, points, strands), report_ids = (
            limits.follow(fixes),
            fixes["report_id"].to_numpy(),
        )
        local_nos, reverse_indices, counts = np.unique(
            strands[::-1], return_index=True, return_counts=True
        )
        last_fixes = zip(
            local_nos,
            counts,
            report_ids[-1 - reverse_indices],
            points[:, -1 - reverse_indices].T.tolist(),
        )
        tails = [
            (*fields, fix)
            for *fields, fix in last_fixes
            if points[2, -1] - fix[2] <= limits.max_gap
        ]
        assumed_ids = [tail["report_id"] for tail in start_state["tails"]]
        n_new = np.count_nonzero(local_nos >= len(assumed_ids))
        return (
            fixes[LONG_GROUP_COLUMN][0].as_py(),
            fixes[SLICE_COLUMN][0].as_py(),
            report_ids[0],
            assumed_ids,
            n_new,
            tails,
        )

    def build_end_state_table(table: pa.Table, offsets: np.ndarray) -> pa.Table:
        return build_arrow_table(
            (build_end_state_row(table[begin:end]) for begin, end in pairwise(offsets)),
            end_state_schema,
        )

    def propagate_states(slices: pa.Table) -> pa.Table:
        start_state, rows = _EMPTY_START_STATE, []
        for end_state in slices.sort_by("slice").to_pylist():
            was_assumed = end_state["assumed"] == [
                tail["report_id"] for tail in start_state["tails"]
            ]
            rows.append(
                (
                    end_state["track"],
                    end_state["slice"],
                    end_state["report_id"],
                    start_state,
                    was_assumed,
                )
            )
            start_state = _next_start_state(start_state, end_state)
        return build_arrow_table(rows, propagated_schema)

    def compute_end_states(
        slices: Sequences, start_states: DataFrame | None
    ) -> DataFrame:
        columns = ["report_id", "base_date_time", "lon", "lat", "start"]
        return _with_start_states(slices, start_states).map_slices(
            columns, build_end_state_table, DataType.fromDDL(_END_STATE_SCHEMA)
        )

    end_states = materialize(compute_end_states(tracks, None))
    while True:
        start_states = materialize(
            end_states.groupBy("track").applyInArrow(
                propagate_states, _PROPAGATED_STATE_SCHEMA
            )
        )
        stale_slices = start_states.where(~col("was_assumed")).select("track", "slice")
        if stale_slices.isEmpty():
            return start_states
        stale_rows = tracks.rows.join(
            broadcast_if_small(stale_slices.toDF(LONG_GROUP_COLUMN, SLICE_COLUMN)),
            [LONG_GROUP_COLUMN, SLICE_COLUMN],
            "left_semi",
        )
        unchanged_states = end_states.join(
            stale_slices, stale_slices.columns, "left_anti"
        )
        end_states = materialize(
            unchanged_states.unionByName(
                compute_end_states(replace(tracks, rows=stale_rows), start_states)
            )
        )


def _next_start_state(start_state: dict, end_state: dict) -> dict:
    """Build the next slice's start state by converting this slice's final tails to track-level numbering.

    Tails that continue an incorrectly assumed strand get the placeholder ``strand_no`` 0 until a later iteration.
    """
    numbers_by_id = {
        tail["report_id"]: (tail["strand_no"], tail["point_no"])
        for tail in start_state["tails"]
    }
    tails = []
    for tail in end_state["tails"]:
        new_index = tail["strand_no"] - len(end_state["assumed"])
        if new_index < 0:
            strand_no, point_offset = numbers_by_id.get(
                end_state["assumed"][tail["strand_no"]], (0, 0)
            )
        else:
            strand_no = start_state["strands_before"] + new_index + 1
            point_offset = 0
        tails.append(
            tail | {"strand_no": strand_no, "point_no": point_offset + tail["point_no"]}
        )
    tails.sort(key=lambda tail: (tail["strand_no"], tail["report_id"]))
    return {
        "strands_before": start_state["strands_before"] + end_state["n_new"],
        "tails": tails,
    }
