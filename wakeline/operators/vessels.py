"""Vessel registry, identity history and latest positions, derived from AIS reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    equal_null,
    lit,
    struct,
    trim,
    when,
)

from wakeline.functions.geometry import nan_to_null
from wakeline.operators.tracks import (
    TRACK_ORDER,
    filter_reports,
    tracks_of,
    filter_valid_fixes,
)

IDENTITY_COLUMNS = ("vessel_name", "imo", "call_sign")
STATIC_COLUMNS = (
    *IDENTITY_COLUMNS,
    "vessel_type",
    "length_m",
    "width_m",
    "transceiver_class",
)


def latest_non_empty(column: Column) -> Column:
    """Return an aggregate expression for the latest non-null, non-empty value of a string column."""
    return F.max(when(column != "", struct(*TRACK_ORDER, column.alias("text"))))["text"]


def build_vessel_registry(positions: DataFrame) -> DataFrame:
    """Return one row per vessel with its latest non-empty static attributes and first and last seen timestamps."""
    latest_values = [
        latest_non_empty(trim(column)).alias(column) for column in STATIC_COLUMNS
    ]
    return (
        filter_reports(positions)
        .groupBy("mmsi")
        .agg(
            *latest_values,
            count("*").alias("n_reports"),
            F.min("base_date_time").alias("first_seen"),
            F.max("base_date_time").alias("last_seen"),
        )
    )


def build_identity_history(positions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each vessel's name, IMO number and call sign, ignoring reports without a name."""
    identity = struct(
        *[trim(coalesce(column, lit(""))).alias(column) for column in IDENTITY_COLUMNS]
    )
    named_reports = (
        filter_reports(positions)
        .where(trim("vessel_name") != "")
        .withColumn("identity", identity)
    )
    is_new_version = ~equal_null("previous.identity", "identity")
    versions = (
        tracks_of(named_reports)
        .with_neighbours("identity")
        .with_running_sums(version_no=is_new_version.cast("int"))
    )
    superseded_at = when(
        col("following.identity") != col("identity"), col("following.base_date_time")
    )
    return versions.rows.groupBy(
        "mmsi", "version_no", *[f"identity.{column}" for column in IDENTITY_COLUMNS]
    ).agg(
        F.min("base_date_time").alias("valid_from"),
        F.max(superseded_at).alias("valid_to"),
        count("*").alias("n_reports"),
    )


def get_latest_fixes(positions: DataFrame) -> DataFrame:
    """Return each vessel's latest valid fix and valid fix count. Uses a single aggregation, so it supports streaming."""
    fix = struct(
        *TRACK_ORDER, "lat", "lon", nan_to_null("sog").alias("sog"), "vessel_name"
    )
    latest = (
        filter_valid_fixes(positions)
        .groupBy("mmsi")
        .agg(F.max(fix).alias("fix"), count("*").alias("n_fixes"))
    )
    fix_columns = ("report_id", "base_date_time", "lat", "lon", "sog", "vessel_name")
    return latest.select(
        "mmsi", *[f"fix.{column}" for column in fix_columns], "n_fixes"
    )
