"""Export the layers of legacy geodatabases as CSV."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    explode,
    lit,
    map_contains_key,
    map_from_entries,
    struct,
    try_element_at,
    when,
    zeroifnull,
)

from wakeline import storage
from wakeline.frames import union_all
from wakeline.operators.joins import broadcast_if_small
from wakeline.operators.legacy import flatten_points, layers_to_positions
from wakeline.problems import log_problems
from wakeline.schema import HEADER_NAMES
from wakeline.session import Location, checkpoint, materialize, qualify_path
from wakeline.sinks.tables import (
    CsvDatasets,
    safe_partition_value,
    is_invalid_partition_value,
    write_table,
)

NAMES_TABLE = "_names"

_GEOMETRY_COLUMNS = {"shape_state": "string", "x": "double", "y": "double"}


def export_layers(layers: Mapping[str, DataFrame], destination: Location) -> DataFrame:
    """Write a CSV dataset ``dataset=<geodatabase>_<layer>`` for each named layer of each ``gdb_name``.

    Attributes are unchanged, and point geometry becomes ``X`` and ``Y``. Returns one row per geodatabase and layer.
    ``status`` is 'written', 'empty', or 'failed' if any shape is not a point; the last two produce no output.
    ``folder`` is the partition value, which differs from the dataset name if that is too long for a directory name.
    """
    flattened_layers = {name: flatten_points(layer) for name, layer in layers.items()}
    report = checkpoint(
        _build_layer_report(flattened_layers).withColumn(
            "folder", safe_partition_value("dataset")
        )
    )
    failed_datasets = report.where(col("status") == "failed").select("dataset")
    has_failures = log_problems(failed_datasets, "Layer has shapes that are not points")
    is_new_destination = not storage.exists(
        qualify_path(report.sparkSession, destination)
    )
    for name, layer in flattened_layers.items():
        df = layer.withColumn("dataset", concat("gdb_name", lit(f"_{name}")))
        if "shape_state" in layer.columns:
            df = (
                df.join(broadcast_if_small(failed_datasets), "dataset", "left_anti")
                if has_failures
                else df
            )
            df = df.drop("shape_state").withColumnsRenamed({"x": "X", "y": "Y"})
        df = df.withColumn("dataset", safe_partition_value("dataset"))
        datasets = CsvDatasets(df.sparkSession, destination, df.schema, "dataset")
        if is_new_destination:
            datasets.put(df)
        else:
            datasets.replace(df, report.where(col("layer") == name).select("folder"))
    return report


def _build_layer_report(flattened_layers: Mapping[str, DataFrame]) -> DataFrame:
    null_geometry = {
        name: lit(None).cast(data_type) for name, data_type in _GEOMETRY_COLUMNS.items()
    }
    combined_df = union_all(
        (
            layer
            if "shape_state" in layer.columns
            else layer.withColumns(null_geometry)
        ).select("gdb_name", lit(name).alias("layer"), *_GEOMETRY_COLUMNS)
        for name, layer in flattened_layers.items()
    )
    bounds = {
        f"{agg_func.__name__}_{axis}": agg_func(axis)
        for axis in "xy"
        for agg_func in (F.min, F.max)
    }
    metrics = {"n_rows": count("*"), "n_points": count("x"), **bounds}
    is_valid = count_if(col("shape_state") == "invalid") == 0
    layer_stats_df = combined_df.groupBy("gdb_name", "layer").agg(
        when(
            is_valid, struct(*[metric.alias(name) for name, metric in metrics.items()])
        ).alias("written")
    )

    stats_by_layer = map_from_entries(collect_list(struct("layer", "written")))
    gdb_stats_df = layer_stats_df.groupBy("gdb_name").agg(stats_by_layer.alias("found"))
    layer = col("layer")
    stats = try_element_at("found", layer)
    has_rows = map_contains_key("found", layer)
    status = (
        when(stats.isNotNull(), "written").when(has_rows, "failed").otherwise("empty")
    )
    return gdb_stats_df.withColumn(
        "layer", explode(lit(list(flattened_layers)))
    ).select(
        "gdb_name",
        layer,
        concat_ws("_", "gdb_name", layer).alias("dataset"),
        status.alias("status"),
        *[zeroifnull(stats[name]).alias(name) for name in ("n_rows", "n_points")],
        *[stats[name].alias(name) for name in bounds],
    )


def export_positions(
    broadcasts: DataFrame, vessels: DataFrame, voyages: DataFrame, destination: Location
) -> DataFrame:
    """Write each geodatabase as a CSV dataset of positions with the standard header, and return the positions.

    Long names are shortened, so the ``_names`` table in the destination maps each ``folder`` to its full ``gdb_name``.
    """
    positions = materialize(layers_to_positions(broadcasts, vessels, voyages))
    sanitized_df = positions.withColumn("gdb_name", safe_partition_value("gdb_name"))
    csv_df = sanitized_df.drop("broadcast_id").withColumnsRenamed(HEADER_NAMES)
    datasets = CsvDatasets(csv_df.sparkSession, destination, csv_df.schema, "gdb_name")
    datasets.replace(csv_df)
    mapping_columns = {
        "folder": safe_partition_value("gdb_name"),
        "is_shortened": is_invalid_partition_value("gdb_name"),
    }
    name_mapping_df = (
        positions.select("gdb_name").distinct().withColumns(mapping_columns)
    )
    write_table(name_mapping_df, f"{datasets.path}/{NAMES_TABLE}", "is_shortened")
    return positions
