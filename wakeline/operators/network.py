"""Build a sailing network from tracks and find the fastest route from each of its cells to each port.

Routes are searched backwards from the ports. The map is partitioned into *tiles*, and a task runs Dijkstra's algorithm
for one port in one tile. Improved travel times outside the tile seed the next iteration there. A route of thousands of
links therefore takes about as many iterations as it crosses tiles, and no task holds more than one tile's links.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, floor, least, lit, struct, when

from wakeline.frames import (
    arrow_schema_from_ddl,
    build_arrow_table,
    repartition_for_tasks,
)
from wakeline.functions.geometry import grid_cell
from wakeline.kernels.graph import relax_shortest_paths
from wakeline.operators import movement
from wakeline.operators.boxes import match_extents
from wakeline.operators.joins import broadcast_if_small
from wakeline.operators.sequences import Sequences
from wakeline.session import materialize

CELLS_PER_DEGREE = 100
TILE_CELLS = 512

_CELL_KEYS = ["cell_x", "cell_y"]
_LINK_KEYS = ["from_x", "from_y", "to_x", "to_y"]
_SEARCH_KEYS = ["box_id", "tile_x", "tile_y"]
_TRAVEL_TIMES_SCHEMA = (
    "box_id bigint, cell_x int, cell_y int, sailing_seconds bigint, is_open boolean"
)


def build_sailing_links(tracks: Sequences) -> DataFrame:
    """Return one row per ordered pair of cells a vessel sailed between, with ``n_moves`` and their median ``seconds``.

    A move lasts from a line's first fix in one cell to its first in the next. Even counts use the lower median.
    """
    lines = movement.with_line_breaks(
        movement.drop_consecutive_duplicates(tracks, "base_date_time")
    )
    cell = array(*grid_cell(CELLS_PER_DEGREE))
    previous_cell = array(*grid_cell(CELLS_PER_DEGREE, "previous."))
    cell_entries = (
        lines.where(col("starts_line") | (cell != previous_cell))
        .with_neighbours("lon", "lat")
        .rows
    )
    link_columns = [
        endpoint[axis] for endpoint in (previous_cell, cell) for axis in range(2)
    ]
    moves = (
        cell_entries.where("NOT starts_line")
        .select(*link_columns, movement.seconds_since_previous())
        .toDF(*_LINK_KEYS, "seconds")
    )
    # Equal durations are aggregated before the shuffle, so even the busiest link has few rows.
    link_window = Window.partitionBy(*_LINK_KEYS)
    n_moves = F.sum(count("*"))
    durations = moves.groupBy(*_LINK_KEYS, "seconds").agg(
        n_moves.over(link_window.orderBy("seconds")).alias("so_far"),
        n_moves.over(link_window).alias("n_moves"),
    )
    upper_half = durations.where(2 * col("so_far") >= col("n_moves"))
    return upper_half.groupBy(*_LINK_KEYS, "n_moves").agg(
        F.min("seconds").alias("seconds")
    )


def tile_columns(prefix: str, tile_cells: int = TILE_CELLS) -> dict[str, Column]:
    """Return ``tile_x`` and ``tile_y`` expressions for the cell in columns ``<prefix>_x`` and ``<prefix>_y``."""
    return {
        f"tile_{axis}": floor(col(f"{prefix}_{axis}") / tile_cells).cast("int")
        for axis in "xy"
    }


def find_fastest_routes(
    links: DataFrame, ports: DataFrame, tile_cells: int = TILE_CELLS
) -> DataFrame:
    """Compute ``sailing_seconds`` to each valid box in ``ports`` from every cell that can reach it over ``links``.

    A port is reached at any linked cell that it intersects. ``next_x`` and ``next_y`` give the next cell on a
    fastest route, with ties broken by the lowest coordinates, and are null within the port.
    """
    links, travel_times = links.select(*_LINK_KEYS, "seconds"), materialize(
        _find_target_cells(links, ports)
    )
    while not travel_times.where("is_open").isEmpty():
        best = F.min(struct("sailing_seconds", "is_open")).alias("best")
        candidates = travel_times.unionByName(
            _search_within_tiles(links, travel_times, tile_cells)
        )
        travel_times = materialize(
            candidates.groupBy("box_id", *_CELL_KEYS)
            .agg(best)
            .select("box_id", *_CELL_KEYS, "best.*")
        )
    candidate_hops = links.join(
        travel_times.drop("is_open").toDF("box_id", "to_x", "to_y", "rest"),
        ["to_x", "to_y"],
    )
    best_hop = F.min(struct(col("seconds") + col("rest"), "to_x", "to_y")).alias("via")
    next_hops = (
        candidate_hops.groupBy("box_id", "from_x", "from_y")
        .agg(best_hop)
        .toDF("box_id", *_CELL_KEYS, "via")
    )
    is_at_sea = col("sailing_seconds") > 0
    next_cell = [
        when(is_at_sea, col(f"via.to_{axis}")).alias(f"next_{axis}") for axis in "xy"
    ]
    return travel_times.join(next_hops, ["box_id", *_CELL_KEYS], "left").select(
        "box_id", *_CELL_KEYS, "sailing_seconds", *next_cell
    )


def _find_target_cells(links: DataFrame, ports: DataFrame) -> DataFrame:
    cells = (
        links.select(_LINK_KEYS[:2])
        .union(links.select(_LINK_KEYS[2:]))
        .distinct()
        .toDF(*_CELL_KEYS)
    )
    # Prefilter on padded extents in degrees, then filter exactly on the cell indices of the port's corners.
    padded_extent = [
        (col(axis) + margin) / CELLS_PER_DEGREE
        for margin in (-1, 2)
        for axis in _CELL_KEYS
    ]
    port_bounds = zip(
        _CELL_KEYS,
        grid_cell(CELLS_PER_DEGREE, "min_"),
        grid_cell(CELLS_PER_DEGREE, "max_"),
    )
    intersects_port = least(
        *[col(axis).between(low, high) for axis, low, high in port_bounds]
    )
    targets = (
        match_extents(cells, ports, *padded_extent)
        .where(intersects_port)
        .select("box_id", *_CELL_KEYS)
    )
    return targets.withColumns(
        {"sailing_seconds": lit(0).cast("bigint"), "is_open": lit(True)}
    )


def _search_within_tiles(
    links: DataFrame, travel_times: DataFrame, tile_cells: int
) -> DataFrame:
    """Search each tile backwards from its frontier (``is_open``). Cells reached outside it form the next frontier."""
    schema = arrow_schema_from_ddl(_TRAVEL_TIMES_SCHEMA)

    def get_cells(table: pa.Table, prefix: str) -> list[tuple[int, int]]:
        return list(
            zip(table[f"{prefix}_x"].to_pylist(), table[f"{prefix}_y"].to_pylist())
        )

    def search_tile(
        key: tuple, known_times: pa.Table, incoming_links: pa.Table
    ) -> pa.Table:
        port_id, *tile = (part.as_py() for part in key)
        costs = dict(
            zip(
                get_cells(known_times, "cell"),
                known_times["sailing_seconds"].to_pylist(),
            )
        )
        reversed_links = zip(
            get_cells(incoming_links, "to"),
            get_cells(incoming_links, "from"),
            incoming_links["seconds"].to_pylist(),
        )
        updated_costs = relax_shortest_paths(
            costs,
            get_cells(known_times.filter(known_times["is_open"]), "cell"),
            reversed_links,
        )
        rows = (
            (port_id, x, y, cost, [x // tile_cells, y // tile_cells] != tile)
            for (x, y), cost in updated_costs
        )
        return build_arrow_table(rows, schema)

    tiled_times = travel_times.withColumns(tile_columns("cell", tile_cells))
    active_searches = broadcast_if_small(
        materialize(tiled_times.where("is_open").select(_SEARCH_KEYS).distinct())
    )
    known_times = tiled_times.join(active_searches, _SEARCH_KEYS, "left_semi")
    incoming_links = links.withColumns(tile_columns("to", tile_cells)).join(
        active_searches, _SEARCH_KEYS[1:]
    )
    known_times, incoming_links = (
        repartition_for_tasks(df, *_SEARCH_KEYS).groupBy(_SEARCH_KEYS)
        for df in (known_times, incoming_links)
    )
    return known_times.cogroup(incoming_links).applyInArrow(
        search_tile, _TRAVEL_TIMES_SCHEMA
    )
