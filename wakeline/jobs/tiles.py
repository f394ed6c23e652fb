"""Partition positions into quadtree tiles, smaller where traffic is dense, so bounding-box queries read few tiles.

Each month starts as a single root tile, ``q``. An overfull tile splits into quadrants, whose names append 0
(south-west), 1 (south-east), 2 (north-west) or 3 (north-east). Rows without valid coordinates go to the tile ``none``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    explode,
    expr,
    getbit,
    least,
    left,
    lit,
    monotonically_increasing_id,
    shiftleft,
    shiftright,
    when,
)
from pyspark.sql.types import StructType

from wakeline import storage
from wakeline.frames import with_columns_no_pushdown
from wakeline.functions.geometry import is_on_earth
from wakeline.operators.boxes import BOUNDS, Box
from wakeline.operators.joins import broadcast_if_small
from wakeline.session import Location, materialize, qualify_path
from wakeline.sinks.tables import cluster_by_partition, read_written_table, write_table

MAX_DEPTH = 20
UNASSIGNED_TILE = "none"

_INDEX_SCHEMA = f"yyyymm string, tile string, n_rows bigint, {', '.join(f'{bound} double' for bound in BOUNDS)}"


class TiledStore:
    """A table partitioned by ``yyyymm`` and ``tile``, and its index. A pointer file records the current version."""

    def __init__(self, spark: SparkSession, location: Location):
        self.spark = spark
        self.path = qualify_path(spark, location)
        self._pointer = f"{self.path}/current.json"

    def replace(self, positions_df: DataFrame, parts: int = 100) -> None:
        """Overwrite the store so that each tile holds at most ``1 / parts`` of its month's rows or is at maximum depth.

        The table and index replace the previous version together, once both are fully written.
        """
        tiled_df = _with_tiles(positions_df, parts)
        version = storage.ManagedFolder(self.path, "version")
        try:
            written_df = write_table(
                cluster_by_partition(tiled_df, "yyyymm", "tile"),
                f"{version.path}/rows",
                "yyyymm",
                "tile",
            )
            coords = [
                when(col("tile") != UNASSIGNED_TILE, col(axis))
                for axis in ("lon", "lat")
            ]
            bounds = [
                agg_func(coord) for agg_func in (F.min, F.max) for coord in coords
            ]
            index_df = written_df.groupBy("yyyymm", "tile").agg(count("*"), *bounds)
            write_table(
                index_df.toDF("yyyymm", "tile", "n_rows", *BOUNDS),
                f"{version.path}/index",
                "yyyymm",
            )
        except BaseException:
            version.remove()
            raise
        previous = storage.read_json(self._pointer)
        storage.write_json(
            self._pointer,
            {
                "version": version.path.rpartition("/")[2],
                "schema": tiled_df.schema.toDDL(),
            },
        )
        if previous:
            storage.retire(self.path, [previous["version"]])

    def index(self) -> DataFrame:
        """Return the row count (``n_rows``) and bounding box for each month and tile."""
        version = storage.read_json(self._pointer)["version"]
        return read_written_table(
            self.spark,
            f"{self.path}/{version}/index",
            StructType.fromDDL(_INDEX_SCHEMA),
            "yyyymm",
        )

    def select(self, box: Box) -> DataFrame:
        """Return the rows within a bounding box, edges included. Tiles whose bounds do not overlap it are pruned."""
        overlaps = (col("min_lon") <= box.max_lon) & (col("max_lon") >= box.min_lon)
        overlaps &= (col("min_lat") <= box.max_lat) & (col("max_lat") >= box.min_lat)
        current = storage.read_json(self._pointer)
        partition_key = concat_ws("/", "tile", "yyyymm")
        matching_keys = [
            key
            for (key,) in self.index().where(overlaps).select(partition_key).collect()
        ]
        schema = StructType.fromDDL(current["schema"])
        df = read_written_table(
            self.spark,
            f"{self.path}/{current['version']}/rows",
            schema,
            "yyyymm",
            "tile",
        )
        return df.where(partition_key.isin(matching_keys) & box.holds())


def _leaf_tile_index(axis: str, limit: float) -> Column:
    """Return the maximum-depth tile index along one axis. Tile boundaries are exact doubles, so they correct rounding."""
    tile_size = 2 * limit / 2**MAX_DEPTH
    value = col(axis)
    nearest = F.round((value + limit) / tile_size).cast("bigint")
    return least(
        nearest - (value < nearest * tile_size - limit).cast("int"),
        lit(2**MAX_DEPTH - 1),
    )


def _tile_id(depth: int) -> Column:
    """Return the numeric ID of the tile at ``depth`` that contains ``_x`` and ``_y`` in month ``_month_no``."""
    x, y = (shiftright(axis, MAX_DEPTH - depth) for axis in ("_x", "_y"))
    return shiftleft("_month_no", 2 * MAX_DEPTH) + 4**depth + shiftleft(x, depth) + y


def _with_tiles(positions_df: DataFrame, parts: int) -> DataFrame:
    """Add the ``tile`` column. A month has fewer than ``parts`` overfull tiles per depth, few enough to collect."""
    has_valid_coords = is_on_earth(col("lon"), col("lat"))
    months_df = (
        positions_df.where(has_valid_coords)
        .groupBy("yyyymm")
        .agg(count("*").alias("_month_rows"))
        .coalesce(1)
    )
    months_df = broadcast_if_small(
        materialize(months_df.withColumn("_month_no", monotonically_increasing_id()))
    )
    leaf_cols = {
        "_x": when(has_valid_coords, _leaf_tile_index("lon", 180.0)),
        "_y": when(has_valid_coords, _leaf_tile_index("lat", 90.0)),
    }
    indexed_df = with_columns_no_pushdown(
        positions_df.join(months_df, "yyyymm", "left"), **leaf_cols
    )

    leaf_counts_df = (
        indexed_df.where(has_valid_coords)
        .groupBy("_month_no", "_month_rows", *leaf_cols)
        .count()
    )
    ancestors_df = leaf_counts_df.withColumn(
        "id", explode(array(*map(_tile_id, range(MAX_DEPTH))))
    )
    tile_counts_df = ancestors_df.groupBy("id", "_month_rows").agg(
        F.sum("count").alias("n_rows")
    )
    overfull_ids = [
        f"{row.id}L"
        for row in tile_counts_df.where(
            col("n_rows") * parts > col("_month_rows")
        ).collect()
    ]

    with_ids_df = indexed_df.withColumn("_ids", array(*map(_tile_id, range(MAX_DEPTH))))
    depth = expr(
        f"size(filter(_ids, id -> id IN ({', '.join(overfull_ids) or 'NULL'})))"
    )
    digits = [
        getbit("_x", lit(bit)) + 2 * getbit("_y", lit(bit))
        for bit in reversed(range(MAX_DEPTH))
    ]
    quadkey = left(concat_ws("", lit("q"), *digits), depth + 1)
    return with_ids_df.select(
        *positions_df.columns,
        when(has_valid_coords, quadkey).otherwise(UNASSIGNED_TILE).alias("tile"),
    )
