"""Bounding box filters and grid-indexed spatial joins against a table of boxes. All bounds are inclusive."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    struct,
)

from wakeline.functions.geometry import is_on_earth
from wakeline.operators.joins import lookup_join

BOUNDS = ("min_lon", "min_lat", "max_lon", "max_lat")

# Cell sizes in degrees. A box is indexed on the finest grid where it spans at most _MAX_CELLS_PER_AXIS cells.
_GRID_CELL_DEGREES = (0.125, 2.0, 32.0)
_MAX_CELLS_PER_AXIS = 12


@dataclass(frozen=True)
class Box:
    """A bounding box in WGS84 degrees. It may have zero area, but cannot cross the antimeridian."""

    min_lon: float
    min_lat: float
    max_lon: float
    max_lat: float

    def __post_init__(self) -> None:
        if not (
            -180 <= self.min_lon <= self.max_lon <= 180
            and -90 <= self.min_lat <= self.max_lat <= 90
        ):
            raise ValueError(f"{self} is reversed or reaches beyond the globe")

    def holds(self, lon: str = "lon", lat: str = "lat") -> Column:
        """Return whether the box contains the point: false for NaN coordinates and null for null ones."""
        return col(lon).between(self.min_lon, self.max_lon) & col(lat).between(
            self.min_lat, self.max_lat
        )


def filter_flags(
    box: Box, lon: str = "lon", lat: str = "lat", counted: Column | None = None
) -> dict[str, Column]:
    """Return the row predicate for each box filter counter. Rows neither kept nor skipped are outside the box."""
    counted = lit(True) if counted is None else counted
    return {
        "rows_processed": counted,
        "rows_kept": counted & box.holds(lon, lat),
        "rows_skipped": counted & (isnull(lon) | isnull(lat)),
    }


def filter_counters(
    box: Box, lon: str = "lon", lat: str = "lat", counted: Column | None = None
) -> list[Column]:
    """Return aggregates that count the rows processed, kept and skipped by a box filter."""
    return [
        count_if(flag).alias(name)
        for name, flag in filter_flags(box, lon, lat, counted).items()
    ]


def is_valid_box() -> Column:
    """Return whether the row's bounds pass the same validation as :class:`Box`. The result is never null."""
    min_lon, min_lat, max_lon, max_lat = map(col, BOUNDS)
    in_range = is_on_earth(min_lon, min_lat) & is_on_earth(max_lon, max_lat)
    return coalesce(in_range & (min_lon <= max_lon) & (min_lat <= max_lat), lit(False))


def bounds_contain(point: Column) -> Column:
    """Return whether the row's bounds contain ``point``, a struct of ``lon`` and ``lat``."""
    min_lon, min_lat, max_lon, max_lat = map(col, BOUNDS)
    return point["lon"].between(min_lon, max_lon) & point["lat"].between(
        min_lat, max_lat
    )


def _cell_id(grid: Column, column: Column, row: Column) -> Column:
    return (column * 10_000 + row) * len(_GRID_CELL_DEGREES) + grid


def _grid_index(degrees: Column) -> Column:
    """Return a coordinate's column or row index at the grid level given by ``_grid``."""
    return floor(degrees / get(lit(list(_GRID_CELL_DEGREES)), "_grid"))


def _explode_to_cells(
    df: DataFrame, west: Column, south: Column, east: Column, north: Column
) -> DataFrame:
    """Explode each row into one row per ``_cell`` that its extent covers at its ``_grid`` level."""
    for name, low, high in (("_column", west, east), ("_row", south, north)):
        df = df.withColumn(name, explode(sequence(_grid_index(low), _grid_index(high))))
    return df.withColumn(
        "_cell", _cell_id(*map(col, ("_grid", "_column", "_row")))
    ).drop("_column", "_row")


def _index_boxes_by_cell(boxes: DataFrame) -> DataFrame:
    extent = greatest(col("max_lon") - col("min_lon"), col("max_lat") - col("min_lat"))
    grid = sum(
        (extent > size * _MAX_CELLS_PER_AXIS).cast("int")
        for size in _GRID_CELL_DEGREES[:-1]
    )
    cells = _explode_to_cells(
        boxes.where(is_valid_box()).withColumn("_grid", grid), *map(col, BOUNDS)
    )
    return cells.select("_cell", "box_id", *BOUNDS)


def match_boxes(df: DataFrame, boxes: DataFrame) -> DataFrame:
    """Join each row to every valid box that contains its ``lon`` and ``lat``, adding the ``box_id`` and bounds.

    Boxes are indexed by the cells they cover, so this is a hash join on cell id that never compares a row with a
    distant box. Multiple grid resolutions keep the cell count per box low, from a single berth to the whole world.
    """
    lon, lat = col("lon"), col("lat")
    cell_ids = [
        _cell_id(lit(grid), floor(lon / size), floor(lat / size))
        for grid, size in enumerate(_GRID_CELL_DEGREES)
    ]
    probes = df.where(is_on_earth(lon, lat)).withColumn(
        "_cell", explode(array(*cell_ids))
    )
    candidates = lookup_join(probes, _index_boxes_by_cell(boxes), ["_cell"], "inner")
    return candidates.where(bounds_contain(struct(lon, lat))).drop("_cell")


def match_extents(
    df: DataFrame,
    boxes: DataFrame,
    west: Column,
    south: Column,
    east: Column,
    north: Column,
) -> DataFrame:
    """Like :func:`match_boxes`, but join each row to every valid box that intersects its extent, assumed to be small.

    An extent and a box may share several cells. To avoid duplicates, a match is kept only in the cell that contains
    the south-west corner of their intersection.
    """
    probes = _explode_to_cells(
        df.withColumn("_grid", explode(lit(list(range(len(_GRID_CELL_DEGREES)))))),
        west,
        south,
        east,
        north,
    )
    candidates = lookup_join(probes, _index_boxes_by_cell(boxes), ["_cell"], "inner")
    corner = greatest(west, "min_lon"), greatest(south, "min_lat")
    overlaps = (corner[0] <= least(east, "max_lon")) & (
        corner[1] <= least(north, "max_lat")
    )
    is_corner_cell = col("_cell") == _cell_id(col("_grid"), *map(_grid_index, corner))
    return candidates.where(overlaps & is_corner_cell).drop("_grid", "_cell")
