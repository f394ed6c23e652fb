"""Read positions from validated Zstandard archives using Spark's native text reader.

The native reader decompresses and splits lines without Python, but provides no line numbers. It does read each
compressed file whole and in order, so a line number can be derived from the row's offset from the file's first row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    raise_error,
    replace,
    url_decode,
)

from wakeline.operators import records
from wakeline.operators.joins import lookup_join
from wakeline.operators.tracks import has_report_key
from wakeline.schema import POSITION_COLUMNS
from wakeline.session import checkpoint, escape_glob, materialize
from wakeline.sources.archives import read_data_lines, unpack_and_rebalance

# The largest window size that Spark's Zstandard codec accepts.
_MAX_WINDOW_BYTES = 1 << 27


def read_zstd_positions(contents: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Read positions from inspected Zstandard archives, with ``line_no`` and the given columns of ``contents``.

    The few archives that Spark's reader would skip or fail on fall back to this library's Python decompression.
    """
    members = contents.where(isnotnull("header"))
    lineage_columns = [*columns, "line_no"]
    lines = unpack_and_rebalance(
        members.where(_is_spark_readable()), "size_bytes", _scan_lines, place="place"
    )
    is_position = (records.is_well_formed() & has_report_key()).alias("is_position")
    parsed = materialize(
        records.with_typed_columns(records.split_lines(lines)).select(
            "path", "place", is_position, *POSITION_COLUMNS
        )
    )
    file_offsets = (
        parsed.groupBy("path")
        .agg(F.min("place").alias("start"))
        .join(members.select("path", *columns), "path")
    )
    joined = lookup_join(
        parsed.where("is_position"), checkpoint(file_offsets), ["path"]
    )
    positions = joined.withColumn("line_no", col("place") - col("start") + 1).select(
        *lineage_columns, *POSITION_COLUMNS
    )
    unsupported = members.where(~_is_spark_readable())
    return (
        positions
        if unsupported.isEmpty()
        else positions.union(
            records.positions(read_data_lines(unsupported, columns), lineage_columns)
        )
    )


def _is_spark_readable() -> Column:
    """Check whether Spark's text reader supports the archive's name and window size.

    Spark skips names that start with ``_`` or ``.``, and Hadoop cannot open paths with a colon or backslash.
    """
    return ~col("archive").rlike(r"[:\\]|(\A|/)[_.][^/]*\z") & (
        col("window_bytes") <= _MAX_WINDOW_BYTES
    )


def _scan_lines(members: DataFrame) -> DataFrame:
    """Read all lines with their ``path``, ``layout`` and ``place``, a row ID that is consecutive within each file.

    Header lines are kept to mark where each file starts. They never parse as positions, since a column name is not a
    valid MMSI.
    """
    paths = [escape_glob(path) for (path,) in members.select("path").collect()]
    path = url_decode(replace("_metadata.file_path", lit("+"), lit("%2B")))
    lines = members.sparkSession.read.text(paths).select(
        path, monotonically_increasing_id(), "value"
    )
    layouts = members.select(
        "path", records.header_layout(col("header")).alias("layout")
    )
    layout = coalesce(
        "layout", raise_error(concat(lit("A scanned file was not inspected: "), "path"))
    )
    lines_with_layout = lookup_join(
        lines.toDF("path", "place", "line_text"), layouts, ["path"]
    )
    return lines_with_layout.withColumns(
        {"layout": layout, "line_text": make_valid_utf8("line_text")}
    )
