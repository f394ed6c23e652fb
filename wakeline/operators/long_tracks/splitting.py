"""Top-down simplification of long tracks: speculate on splits using a few points, then verify them against all.

Finding one split per pass over the data would be exact but slow, since every outlier in a track adds a level
of depth. Instead, each pass

1. selects candidate split points from every block,
2. speculatively splits each long span many levels deep using only those candidates,
3. finds the actual farthest point of each speculative span in every block, and
4. applies the verified splits recursively for as long as they produce spans that were predicted.

A misprediction costs another pass but never affects the result. All points in a span's two end blocks are
candidates, so only a split in an interior block can be missed, and every miss shortens the span by at least a block.
Spans that lie within two adjacent blocks are finished in one task.
"""

from collections.abc import Callable
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, min_by, sequence, struct

from wakeline.frames import (
    arrow_schema_from_ddl,
    build_arrow_table,
    repartition_for_tasks,
    union_all,
)
from wakeline.kernels.top_down import (
    DistanceFn,
    FarthestPointSearch,
    predict_spans,
    find_candidate_splits,
    split_spans,
)
from wakeline.operators.joins import broadcast_if_small
from wakeline.operators.long_tracks.points import (
    block_index,
    to_coordinate_array,
    group_by_block,
)
from wakeline.session import materialize

_MAX_SPECULATIVE_SPLITS = 4096
# A block's candidate quota is this value divided by its distance in blocks from the span's nearer end. Splits mostly
# occur near the ends of a span, and the harmonic quota keeps a span's candidates few enough for one task.
_MAX_CANDIDATES = 20_000

# ``level`` is the level of the span's first point; ``cap`` is the upper bound on the level of its interior points.
_SPANS_SCHEMA = "track int, first bigint, last bigint, level double, cap double"
_CANDIDATES_SCHEMA = (
    "track int, root bigint, point_no bigint, x double, y double, t double"
)
_SPECULATIVE_SPLITS_SCHEMA = "track int, root bigint, first bigint, last bigint, start array<double>, end array<double>, reach double"
_VERIFIED_SPLITS_SCHEMA = (
    "track int, root bigint, first bigint, last bigint, middle bigint, distance double"
)
_LEVELS_SCHEMA = "track int, point_no bigint, level double"


def split_levels(
    points: DataFrame, distance: DistanceFn, floor: float, block_size: int
) -> DataFrame:
    """Return ``track``, ``point_no`` and ``level`` for the points retained at threshold ``floor``."""
    root_span_columns = {
        "first": lit(0).cast("bigint"),
        "level": lit(np.inf),
        "cap": lit(np.inf),
    }
    tracks = spans = materialize(
        points.groupBy("track")
        .agg(F.max("point_no").alias("last"))
        .withColumns(root_span_columns)
    )
    is_splittable = (col("cap") > floor) & (col("last") - col("first") > 1)
    is_long = is_splittable & (
        block_index("last", block_size) - block_index("first", block_size) > 1
    )

    resolved_spans = [spans.where(~is_long)]
    while not (spans := spans.where(is_long)).isEmpty():
        span_blocks = _explode_spans_by_block(spans, block_size)
        blocks = points.withColumn("block", block_index("point_no", block_size))
        blocks = blocks.join(
            broadcast_if_small(span_blocks.select("track", "block")),
            ["track", "block"],
            "left_semi",
        )
        speculative_splits = _speculate_splits(
            _select_candidates(blocks, span_blocks, block_size),
            distance,
            floor,
            block_size,
        )
        spans = materialize(
            _apply_splits(
                spans,
                _verify_splits(
                    blocks,
                    _explode_spans_by_block(speculative_splits, block_size),
                    distance,
                ),
                floor,
            )
        )
        resolved_spans.append(spans.where(~is_long))

    spans = union_all(resolved_spans)
    return union_all(
        [
            tracks.select("track", col("last").alias("point_no"), "level"),
            spans.where(col("first") < col("last")).select(
                "track", col("first").alias("point_no"), "level"
            ),
            _split_short_spans(
                points, spans.where(is_splittable), distance, floor, block_size
            ),
        ]
    )


def _explode_spans_by_block(spans: DataFrame, block_size: int) -> DataFrame:
    return spans.withColumn(
        "block",
        explode(
            sequence(block_index("first", block_size), block_index("last", block_size))
        ),
    )


def _map_blocks(
    blocks: DataFrame,
    spans: DataFrame,
    func: Callable[[np.ndarray, int, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``func(coordinates, index of the first point, spans)`` to each block that has spans."""
    empty_table = arrow_schema_from_ddl(schema).empty_table()

    def process_block(points: pa.Table, block_spans: pa.Table) -> pa.Table:
        if not block_spans.num_rows:
            return empty_table
        points = points.sort_by("point_no")
        return func(
            to_coordinate_array(points, "xyt"),
            points["point_no"][0].as_py(),
            block_spans,
        )

    return (
        group_by_block(blocks, "block")
        .cogroup(group_by_block(spans, "block"))
        .applyInArrow(process_block, schema)
    )


def _select_candidates(
    blocks: DataFrame, spans: DataFrame, block_size: int
) -> DataFrame:
    schema = arrow_schema_from_ddl(_CANDIDATES_SCHEMA)

    def select_for_span(span: dict, points: np.ndarray, offset: int) -> pa.Table:
        low = max(span["first"] - offset, 0)
        high = span["last"] - offset + 1
        blocks_from_end = min(
            span["block"] - span["first"] // block_size,
            span["last"] // block_size - span["block"],
        )
        indices = low + find_candidate_splits(
            points[:, low:high],
            _MAX_CANDIDATES // blocks_from_end if blocks_from_end else block_size,
        )
        key_columns = [np.full(len(indices), span[name]) for name in ("track", "first")]
        return pa.table(
            [*key_columns, offset + indices, *points[:, indices]], schema=schema
        )

    def select_for_block(
        points: np.ndarray, offset: int, block_spans: pa.Table
    ) -> pa.Table:
        return pa.concat_tables(
            select_for_span(span, points, offset) for span in block_spans.to_pylist()
        )

    return _map_blocks(blocks, spans, select_for_block, _CANDIDATES_SCHEMA)


def _speculate_splits(
    candidates: DataFrame, distance: DistanceFn, floor: float, block_size: int
) -> DataFrame:
    schema = arrow_schema_from_ddl(_SPECULATIVE_SPLITS_SCHEMA)

    def speculate(key: tuple, span_candidates: pa.Table) -> pa.Table:
        span_candidates = span_candidates.sort_by("point_no")
        points = to_coordinate_array(span_candidates, "xyt")
        point_nos = span_candidates["point_no"].to_numpy()
        track, root = (part.as_py() for part in key)
        spans = islice(
            predict_spans(points, point_nos // block_size, distance, floor),
            _MAX_SPECULATIVE_SPLITS,
        )
        return build_arrow_table(
            [
                (
                    track,
                    root,
                    point_nos[a],
                    point_nos[b],
                    points[:, a],
                    points[:, b],
                    reach,
                )
                for a, b, reach in spans
            ],
            schema,
        )

    return (
        repartition_for_tasks(candidates, "track", "root")
        .groupBy("track", "root")
        .applyInArrow(speculate, _SPECULATIVE_SPLITS_SCHEMA)
    )


def _verify_splits(
    blocks: DataFrame, speculative_splits: DataFrame, distance: DistanceFn
) -> DataFrame:
    schema = arrow_schema_from_ddl(_VERIFIED_SPLITS_SCHEMA)

    def verify_block(
        points: np.ndarray, offset: int, block_spans: pa.Table
    ) -> pa.Table:
        search = FarthestPointSearch(points, distance)
        rows = []
        for span in block_spans.to_pylist():
            interior = range(
                max(span["first"] + 1 - offset, 0),
                min(span["last"] - offset, points.shape[1]),
            )
            if farthest := search.find(
                interior, np.array(span["start"]), np.array(span["end"]), span["reach"]
            ):
                rows.append(
                    (
                        span["track"],
                        span["root"],
                        span["first"],
                        span["last"],
                        offset + farthest[0],
                        farthest[1],
                    )
                )
        return build_arrow_table(rows, schema)

    earliest_farthest = min_by(
        struct("middle", "distance"), struct(-col("distance"), "middle")
    )
    return (
        _map_blocks(blocks, speculative_splits, verify_block, _VERIFIED_SPLITS_SCHEMA)
        .groupBy("track", "root", "first", "last")
        .agg(earliest_farthest.alias("split"))
    )


def _apply_splits(
    spans: DataFrame, verified_splits: DataFrame, floor: float
) -> DataFrame:
    """Replace each span with the consecutive subspans produced by its verified splits."""
    schema = arrow_schema_from_ddl(_SPANS_SCHEMA)

    def split_root_span(root: pa.Table, root_splits: pa.Table) -> pa.Table:
        splits = {
            (row["first"], row["last"]): row["split"] for row in root_splits.to_pylist()
        }
        subspans, stack = [], root.to_pylist()
        while stack:
            span = stack.pop()
            if split := splits.get((span["first"], span["last"])):
                span["cap"] = min(span["cap"], split["distance"])
            if split and span["cap"] > floor:
                stack += [
                    span | {"last": split["middle"]},
                    span | {"first": split["middle"], "level": span["cap"]},
                ]
            else:
                subspans.append(span)
        return pa.Table.from_pylist(subspans, schema)

    return (
        spans.groupBy("track", "first")
        .cogroup(verified_splits.groupBy("track", "root"))
        .applyInArrow(split_root_span, _SPANS_SCHEMA)
    )


def _split_short_spans(
    points: DataFrame,
    spans: DataFrame,
    distance: DistanceFn,
    floor: float,
    block_size: int,
) -> DataFrame:
    """Fully split the short spans. Each must lie within the block of its first point and the next block."""
    schema = arrow_schema_from_ddl(_LEVELS_SCHEMA)

    def split_block_pair(
        coords: np.ndarray, offset: int, block_spans: pa.Table
    ) -> pa.Table:
        first, last = (
            block_spans[endpoint].to_numpy() - offset for endpoint in ("first", "last")
        )
        levels = split_spans(
            coords, first, last, block_spans["cap"].to_numpy(), distance, floor
        )
        retained = np.flatnonzero(levels)
        return pa.table(
            [
                pa.repeat(block_spans["track"][0], len(retained)),
                offset + retained,
                levels[retained],
            ],
            schema=schema,
        )

    block = block_index("point_no", block_size)
    replicated_points = points.withColumn("block", explode(array(block - 1, block)))
    return _map_blocks(
        replicated_points,
        spans.withColumn("block", block_index("first", block_size)),
        split_block_pair,
        _LEVELS_SCHEMA,
    )
