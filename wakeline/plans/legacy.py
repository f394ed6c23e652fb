"""Queries on the layers of legacy geodatabases."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.jobs import legacy
from wakeline.jobs.filter import filter_points
from wakeline.operators import legacy as layers
from wakeline.plans.common import STUDY_BOX
from wakeline.session import new_temp_path
from wakeline.sources.tables import read_table

_LAYER_TABLES = {
    "Broadcast": "gdb_broadcasts",
    "Vessel": "gdb_vessels",
    "Voyage": "gdb_voyages",
}
_BROADCAST_COLUMNS = ("broadcast_id", "gdb_name", "mmsi", "base_date_time")


def _read_layers(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        layer: read_table(spark, data_dir, table)
        for layer, table in _LAYER_TABLES.items()
    }


def flatten_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each broadcast's binary geometry into ``x`` and ``y`` columns, flagging non-point geometries."""
    flattened = layers.flatten_points(read_table(spark, data_dir, "gdb_broadcasts"))
    return flattened.select(*_BROADCAST_COLUMNS, "shape_state", "x", "y")


def filter_legacy_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the broadcasts inside the study bounding box, and write per-geodatabase counts to a report table."""
    filtered = filter_points(
        read_table(spark, data_dir, "gdb_broadcasts"),
        STUDY_BOX,
        new_temp_path(spark, "report"),
    )
    return filtered.kept.select(*_BROADCAST_COLUMNS, "x", "y")


def export_geodatabase_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each layer of each geodatabase as a separate CSV dataset, and return a summary of the output."""
    return legacy.export_layers(
        _read_layers(spark, data_dir), new_temp_path(spark, "layers")
    ).drop("folder")


def legacy_layers_to_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the three layers into the 17-column positions schema, so legacy data can be processed like current data."""
    return legacy.export_positions(
        *_read_layers(spark, data_dir).values(),
        new_temp_path(spark, "legacy-positions")
    )
