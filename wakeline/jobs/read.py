"""Read CSV directory trees and archive stores in place. Unreadable files and corrupt archives are logged and skipped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from wakeline.functions.names import ZIP_SUFFIX, ZSTD_SUFFIX
from wakeline.operators import records
from wakeline.schema import POSITION_COLUMNS
from wakeline.session import Location
from wakeline.sources.archives import find_archives, inspect_archives, read_member_lines
from wakeline.sources.csv_files import LINEAGE_COLUMNS, scan_directory
from wakeline.sources.zstd_text import read_zstd_positions


def read_position_files(spark: SparkSession, source: Location) -> DataFrame:
    """Read the non-blank data lines of a CSV tree as 17 raw string columns, flagging bad lines as ``is_malformed``."""
    return records.extract_text_fields(
        scan_directory(spark, source).lines, LINEAGE_COLUMNS
    )


def read_zip_lines(
    spark: SparkSession, store: Location, catalog: DataFrame | None = None
) -> DataFrame:
    """Read every line of every CSV member in a store's valid ZIP archives, without extracting them to disk."""
    members = inspect_archives(find_archives(spark, store, catalog, [ZIP_SUFFIX]))
    lines = read_member_lines(members, ["archive", "archive_id", "member_no", "member"])
    return lines.select(
        "archive", "archive_id", "member_no", "line_no", "member", "line_text"
    )


def read_zst_positions(
    spark: SparkSession, store: Location, catalog: DataFrame | None = None
) -> DataFrame:
    """Read typed positions from a store's valid Zstandard archives, with each archive's decompressed ``file_name``."""
    members = inspect_archives(find_archives(spark, store, catalog, [ZSTD_SUFFIX]))
    positions = read_zstd_positions(members, ["archive", "archive_id", "member"])
    return positions.select(
        "archive",
        "archive_id",
        "line_no",
        col("member").alias("file_name"),
        *POSITION_COLUMNS
    )
