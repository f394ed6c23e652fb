"""Exact DTW and Frechet costs of long tracks: fill the coupling table tile by tile.

A tile pairs one block of each line and needs only the borders of the tiles above and beside it, so each wave
computes one anti-diagonal of tiles, of all tracks and both measures, in parallel. A tile whose borders all exceed the
limit is never started, which confines the work to a band along the best coupling.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count_if, lit, when

from wakeline.frames import arrow_schema_from_ddl, repartition_round_robin, union_all
from wakeline.kernels.coupling import DTW, boundary_costs, fill_tile
from wakeline.kernels.sharing import SharingBound, refunds
from wakeline.operators.long_tracks.blocks import unpack_block
from wakeline.session import materialize
from wakeline.settings import BROADCAST_BYTES

# ``side`` says where the costs meet the tile: "corner" (the start), "above", "beside", or "done" for the result.
_BORDERS_SCHEMA = (
    "track bigint, measure string, column bigint, row bigint, last_column bigint, last_row bigint, limit double, "
    "side string, costs array<double>"
)
_TILE_KEYS = ["track", "measure", "column", "row"]
_TILE_BYTES = 64


def compute_coupling_costs(
    first: DataFrame, second: DataFrame, limits: DataFrame
) -> DataFrame:
    """``track``, ``measure`` and ``cost`` of coupling the blocks of ``first`` with those of ``second`` of that track.

    ``limits`` asks for each ``track`` and ``measure`` with its ``limit``. One that costs more gets no row. If ``first``
    has the lower bounds of :func:`wakeline.operators.long_tracks.blocks.with_lower_bounds`, they narrow the band. Its
    blocks then also say how many points ``second`` has, as ``n_others``.
    """
    lines = {"column": first, "row": second}
    borders = limits.select(
        "track",
        "measure",
        "limit",
        lit("corner").alias("side"),
        lit([0.0]).alias("costs"),
    )
    for axis, blocks in lines.items():
        extent = F.max("block").alias(f"last_{axis}"), F.min("block").alias(axis)
        borders = borders.join(blocks.groupBy("track").agg(*extent), "track")

    results, is_open = [], col("side") != "done"
    spans = [
        array(*[end(when(is_open, col(axis))) for end in (F.min, F.max)]).alias(axis)
        for axis in lines
    ]
    while True:
        borders = materialize(
            borders.observe(
                wave := Observation(), count_if(is_open).alias("size"), *spans
            )
        )
        results.append(
            borders.where(~is_open).select(
                "track", "measure", col("costs")[0].alias("cost")
            )
        )
        if not wave.get.get("size"):
            return union_all(results)
        tiles = borders.where(is_open).select(_TILE_KEYS).distinct().toDF(*_TILE_KEYS)
        if wave.get["size"] * _TILE_BYTES <= BROADCAST_BYTES.of(tiles.sparkSession):
            tiles = broadcast(tiles)
        blocks = [
            _filter_block_range(line, axis, *wave.get[axis]).join(
                tiles, ["track", axis]
            )
            for axis, line in lines.items()
        ]
        borders = _fill_tiles(*blocks, borders.where(is_open))


def _filter_block_range(line: DataFrame, axis: str, first: int, last: int) -> DataFrame:
    """A range of blocks. The range reaches the scan, so a wave reads little of a long line."""
    blocks = line.where(col("block").between(first, last)).drop("box")
    return blocks.withColumnRenamed("block", axis).withColumn("side", lit(axis))


def _lower_bounds(
    columns: pa.StructScalar, rows: pa.StructScalar
) -> tuple[np.ndarray, SharingBound | None]:
    """The two bounds on what remains, up to the end of the whole table, after the cells of these blocks' tile."""
    remaining = columns["remaining"].values.to_numpy() + columns["beyond"].as_py()
    if not columns["sharing"].is_valid:
        return remaining, None
    costs = columns["sharing"].values.to_numpy() + columns["sharing_beyond"].as_py()
    n_onward = columns["n_others"].as_py() - rows["start"].as_py()
    n_rows = unpack_block(rows["places"]).shape[1]
    return remaining, SharingBound(
        costs, refunds(columns["toll"].as_py(), n_onward, n_rows)
    )


def _fill_tiles(columns: DataFrame, rows: DataFrame, borders: DataFrame) -> DataFrame:
    schema = arrow_schema_from_ddl(_BORDERS_SCHEMA)

    def fill(inputs: pa.Table) -> pa.Table:
        given = {part["side"].as_py(): part for part in inputs.to_struct_array()}
        tile = (
            inputs.select(schema.names[:-1])
            .filter(pc.field("limit").is_valid())
            .to_pylist()[0]
        )
        lines = [unpack_block(given[axis]["places"]) for axis in ("column", "row")]
        corner = 0.0 if "corner" in given else np.inf
        sides = [
            (
                given[side]["costs"].values.to_numpy()
                if side in given
                else boundary_costs(line.shape[1], corner)
            )
            for side, line in zip(("above", "beside"), lines)
        ]
        has_bounds = tile["measure"] == DTW and "remaining" in inputs.column_names
        remaining, sharing = (
            _lower_bounds(given["column"], given["row"]) if has_bounds else (0.0, None)
        )
        bottom, edge = fill_tile(
            *lines,
            *sides,
            tile["measure"],
            tile["limit"],
            remaining=remaining,
            sharing=sharing,
        )

        outgoing = []
        if tile["row"] < tile["last_row"]:
            outgoing.append(
                tile | {"row": tile["row"] + 1, "side": "above", "costs": bottom}
            )
        if tile["column"] < tile["last_column"]:
            outgoing.append(
                tile | {"column": tile["column"] + 1, "side": "beside", "costs": edge}
            )
        outgoing = outgoing or [tile | {"side": "done", "costs": bottom[-1:]}]
        return pa.Table.from_pylist(
            [sent for sent in outgoing if np.isfinite(sent["costs"]).any()], schema
        )

    # A tile is little data but much work, so tiles are dealt out rather than left to be merged by their size.
    inputs = borders.unionByName(columns, allowMissingColumns=True).unionByName(
        rows, allowMissingColumns=True
    )
    return (
        repartition_round_robin(inputs, ["track", "measure"], "row")
        .groupBy(*_TILE_KEYS, "_task")
        .applyInArrow(fill, _BORDERS_SCHEMA)
    )
