"""Convert the Broadcast, Vessel and Voyage layers of legacy geodatabases to position records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, format_string, isnan, lit, when

from wakeline.frames import with_columns_no_pushdown
from wakeline.functions import wkb
from wakeline.functions.geometry import is_finite
from wakeline.operators.dedupe import deduplicate_by_key
from wakeline.operators.joins import lookup_join
from wakeline.operators.tracks import filter_reports
from wakeline.schema import POSITION_COLUMNS

_VESSEL_ATTRIBUTES = (
    "vessel_name",
    "imo",
    "call_sign",
    "vessel_type",
    "length_m",
    "width_m",
)


def flatten_points(layer: DataFrame, geometry: str = "shape") -> DataFrame:
    """Replace the well-known binary (WKB) geometry column with ``shape_state``, ``x`` and ``y``.

    The state is 'point', 'missing' (null), 'empty' (a point with a NaN) or 'invalid' (anything else). Only a
    'point' has coordinates. A layer without the geometry column is returned unchanged.
    """
    if geometry not in layer.columns:
        return layer
    shape = col(geometry)
    x = col("x")
    y = col("y")
    is_point = wkb.is_point(shape)
    x_bits, y_bits = (when(is_point, bits) for bits in wkb.coordinate_bits(shape))
    decoded = with_columns_no_pushdown(
        with_columns_no_pushdown(layer, x=x_bits, y=y_bits),
        x=wkb.bits_to_double(x),
        y=wkb.bits_to_double(y),
    )
    is_empty = isnan(x) | isnan(y)
    state = (
        when(shape.isNull(), "missing")
        .when(x.isNull(), "invalid")
        .when(is_empty, "empty")
        .otherwise("point")
    )
    return decoded.select(
        *[column for column in layer.columns if column != geometry],
        state.alias("shape_state"),
        when(~is_empty, x).alias("x"),
        when(~is_empty, y).alias("y"),
    )


def _format_one_decimal(value: Column) -> Column:
    decimal_string = value.try_cast("decimal(38, 1)").cast("string")
    return when(
        is_finite(value), coalesce(decimal_string, format_string("%.1f", value))
    )


def layers_to_positions(
    broadcasts: DataFrame, vessels: DataFrame, voyages: DataFrame
) -> DataFrame:
    """Convert broadcasts that have a vessel and timestamp to positions.

    Each is enriched with the first matching vessel and voyage rows from the same geodatabase.
    """
    vessel_key = ["gdb_name", "mmsi"]
    voyage_key = ["gdb_name", "voyage_id"]
    vessels = deduplicate_by_key(
        vessels.select(*vessel_key, "vessel_row_id", *_VESSEL_ATTRIBUTES),
        vessel_key,
        ["vessel_row_id"],
    )
    voyages = voyages.select(
        *voyage_key,
        "voyage_row_id",
        "cargo",
        _format_one_decimal(col("draft_m")).alias("draft_m"),
    )
    voyages = deduplicate_by_key(voyages, voyage_key, ["voyage_row_id"])

    reports = flatten_points(filter_reports(broadcasts)).withColumnsRenamed(
        {"x": "lon", "y": "lat"}
    )
    enriched = lookup_join(
        lookup_join(reports, vessels, vessel_key), voyages, voyage_key
    )
    string_columns = {
        column: coalesce(col(column).cast("string"), lit(""))
        for column in (*_VESSEL_ATTRIBUTES, "nav_status", "cargo", "draft_m")
    }
    positions = enriched.withColumns(string_columns | {"transceiver_class": lit("")})
    return positions.select("broadcast_id", "gdb_name", *POSITION_COLUMNS)
