"""Connected-component labelling of grid cells."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, col, explode, shiftleft, shiftright

from wakeline.kernels.graph import label_connected_components
from wakeline.session import checkpoint

# A cell id packs the x and y indexes, offset to be positive, so that ids sort by x and then y.
_AXIS_BITS = 31
_ORIGIN = (1 << _AXIS_BITS) // 3
_FORWARD_NEIGHBOUR_OFFSETS = [
    (dx << _AXIS_BITS) + dy for dx, dy in ((0, 1), (1, -1), (1, 0), (1, 1))
]
_FIRST_TILE_BITS, _TILE_GROWTH_BITS = 9, 4


def _unpack_cell_id(cell_id: str) -> tuple[Column, Column]:
    return shiftright(cell_id, _AXIS_BITS), col(cell_id).bitwiseAND(
        (1 << _AXIS_BITS) - 1
    )


def _tile_id(cell_id: str, bits: int) -> Column:
    x, y = (shiftright(index, bits) for index in _unpack_cell_id(cell_id))
    return shiftleft(x, _AXIS_BITS) + y


def _merge_labels(links: pa.Table) -> pa.Table:
    labels, roots = label_connected_components(
        links["label"].to_numpy(), links["other_label"].to_numpy()
    )
    changed = np.flatnonzero(labels != roots)
    return pa.table({"old": labels[changed], "new": roots[changed]})


def _relabel(df: DataFrame, column: str, label_mapping: DataFrame) -> DataFrame:
    joined = df.join(label_mapping.withColumnRenamed("old", column), column, "left")
    return joined.withColumn(column, coalesce("new", column)).drop("new")


def label_connected_cells(cells: DataFrame) -> DataFrame:
    """Add ``cluster_x`` and ``cluster_y``, the minimum cell of each cell's 8-connected component.

    Links between adjacent cells are resolved within square tiles that grow with each pass. A pass processes only
    the links that cross the previous tile boundaries, so tasks stay small and the number of passes is low and
    independent of component diameter.
    """
    x, y = (col(axis).cast("bigint") + _ORIGIN for axis in ("cell_x", "cell_y"))
    labelled = checkpoint(cells.withColumn("label", shiftleft(x, _AXIS_BITS) + y))
    ids = labelled.select(col("label").alias("cell"))
    links = (
        ids.withColumn(
            "other",
            explode(
                array(*[col("cell") + offset for offset in _FORWARD_NEIGHBOUR_OFFSETS])
            ),
        )
        .join(ids.toDF("other"), "other", "left_semi")
        .withColumns({"label": col("cell"), "other_label": col("other")})
    )
    bits = _FIRST_TILE_BITS
    while not (links := checkpoint(links)).isEmpty():
        is_same_tile = _tile_id("cell", bits) == _tile_id("other", bits)
        tiles = (
            links.where(is_same_tile)
            .withColumn("tile", _tile_id("cell", bits))
            .groupBy("tile")
        )
        label_mapping = checkpoint(
            tiles.applyInArrow(_merge_labels, "old bigint, new bigint")
        )
        labelled = _relabel(labelled, "label", label_mapping)
        links = _relabel(
            _relabel(links.where(~is_same_tile), "label", label_mapping),
            "other_label",
            label_mapping,
        )
        bits += _TILE_GROWTH_BITS
    cluster_x, cluster_y = (
        (index - _ORIGIN).cast("int") for index in _unpack_cell_id("label")
    )
    return labelled.select(
        *cells.columns, cluster_x.alias("cluster_x"), cluster_y.alias("cluster_y")
    )
