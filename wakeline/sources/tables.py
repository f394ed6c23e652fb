"""Schemas and readers for the standard tables: Parquet datasets named ``<table>.parquet`` in one folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, format_string

from wakeline.operators.tracks import with_offsets
from wakeline.schema import POSITION_COLUMNS, POSITION_SCHEMA
from wakeline.session import Location, qualify_path

SCHEMAS = {
    "ais_positions": f"report_id bigint, source_file string, yyyymm string, {POSITION_SCHEMA}",
    "ais_resends": f"resend_id bigint, sent_at timestamp, {POSITION_SCHEMA}",
    "csv_lines": "source_file string, line_no bigint, line_text string",
    "archive_files": "archive_id bigint, feed_id bigint, folder string, archive_name string, payload binary",
    "index_pages": "page_id bigint, feed_id bigint, base_url string, index_year int, html string",
    "download_listing": (
        "entry_id bigint, feed_id bigint, folder string, file_name string, size_bytes bigint, modified_at timestamp"
    ),
    "gdb_broadcasts": (
        "broadcast_id bigint, gdb_name string, mmsi bigint, base_date_time timestamp, sog double, cog double, "
        "heading double, nav_status int, voyage_id bigint, receiver string, shape binary"
    ),
    "gdb_vessels": (
        "vessel_row_id bigint, gdb_name string, mmsi bigint, vessel_name string, imo string, call_sign string, "
        "vessel_type int, length_m int, width_m int"
    ),
    "gdb_voyages": (
        "voyage_row_id bigint, gdb_name string, voyage_id bigint, mmsi bigint, destination string, cargo int, "
        "draft_m double, start_time timestamp, end_time timestamp"
    ),
    "area_boxes": (
        "box_id bigint, box_name string, box_kind string, "
        "min_lon double, min_lat double, max_lon double, max_lat double"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a standard table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_loaded_positions(spark: SparkSession, location: Location) -> DataFrame:
    """Read a table written by ``jobs.load`` or ``jobs.ingest``, returning the columns of ``ais_positions``.

    ``report_id`` increases in input order: by source file (or archive and member), then by line number.
    """
    df = spark.read.parquet(qualify_path(spark, location))
    if "archive" in df.columns:
        df = df.withColumn(
            "source_file", format_string("%s#%06d", "archive", "member_no")
        )
    offset_df = with_offsets(
        df, df.groupBy("source_file").agg(F.max("line_no").alias("size"))
    )
    report_id = (col("offset") + col("line_no")).alias("report_id")
    return offset_df.select(
        report_id, "source_file", col("yyyymm").cast("string"), *POSITION_COLUMNS
    )
