"""Reconciliation and data quality reports for rows, files and archives."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    isnull,
    lit,
    trim,
    when,
    zeroifnull,
)

from wakeline.frames import create_local_df
from wakeline.functions.geometry import is_finite, is_on_earth
from wakeline.operators.boxes import Box, filter_counters
from wakeline.operators.movement import has_speed
from wakeline.operators.records import is_well_formed
from wakeline.operators.sequences import Sequences
from wakeline.operators.tracks import VESSEL_FILE_KEYS

TOTAL_LABEL = "total"


def with_total_row(report_df: DataFrame, key: str) -> DataFrame:
    """Append a 'total' row that sums every non-key column in a single pass. Totals are zero for an empty report."""
    # The flag distinguishes the total row from a data row whose key happens to be 'total'.
    exploded_df = report_df.withColumn("_is_total", explode(lit([False, True])))
    exploded_df = exploded_df.withColumn(
        key, when(col("_is_total"), TOTAL_LABEL).otherwise(col(key))
    )
    empty_total_df = create_local_df(
        report_df.sparkSession,
        [(TOTAL_LABEL, True)],
        f"{key} string, _is_total boolean",
    )
    sums = [
        zeroifnull(F.sum(column)).alias(column)
        for column in report_df.columns
        if column != key
    ]
    return (
        exploded_df.unionByName(empty_total_df, allowMissingColumns=True)
        .groupBy(key, "_is_total")
        .agg(*sums)
        .drop("_is_total")
    )


def position_aggregates() -> list[Column]:
    """Return aggregate expressions for the row count, vessel count and time range of a set of positions."""
    return [
        count("*").alias("n_rows"),
        count_distinct("mmsi").alias("n_vessels"),
        F.min("base_date_time").alias("first_time"),
        F.max("base_date_time").alias("last_time"),
    ]


def build_filter_report(
    lines_df: DataFrame, files_df: DataFrame, box: Box
) -> DataFrame:
    """Count bounding-box filter outcomes per file in ``files_df``, from split lines that have ``lon`` and ``lat``."""
    counts_df = lines_df.groupBy("source_file").agg(
        *filter_counters(box, counted=is_well_formed()),
        count_if("is_malformed").alias("rows_malformed"),
    )
    count_columns = counts_df.columns[1:]
    report_df = files_df.join(counts_df, "source_file", "left").fillna(0, count_columns)
    return report_df.select(
        *files_df.columns, (col("rows_kept") > 0).alias("has_output"), *count_columns
    )


def build_filter_rollup(
    report_df: DataFrame, months: Sequence[str], available_months_df: DataFrame
) -> DataFrame:
    """Roll up a filter report with ``yyyymm`` into file, output and kept-row counts per requested month and in total.

    A month is flagged ``is_missing`` unless it appears in the ``yyyymm`` column of ``available_months_df``.
    """
    requested_df = create_local_df(
        report_df.sparkSession, [(month,) for month in months], "yyyymm string"
    )
    monthly_df = report_df.groupBy("yyyymm").agg(
        count("*").alias("n_files"),
        count_if("has_output").alias("n_outputs"),
        F.sum("rows_kept").alias("rows_kept"),
    )
    rollup_df = with_total_row(
        requested_df.join(monthly_df, "yyyymm", "left"), "yyyymm"
    )
    found_df = available_months_df.select(
        "yyyymm", lit(True).alias("is_found")
    ).distinct()
    is_missing = isnull("is_found") & (col("yyyymm") != TOTAL_LABEL)
    return rollup_df.join(found_df, "yyyymm", "left").select(
        "yyyymm", is_missing.alias("is_missing"), *monthly_df.columns[1:]
    )


def build_archive_report(contents_df: DataFrame) -> DataFrame:
    """Count archives, failures, members and bytes per month folder and in total, from archive inspection results."""
    is_archive = col("member_no") == 0
    monthly_df = contents_df.groupBy(col("folder").alias("yyyymm")).agg(
        count_if(is_archive).alias("n_archives"),
        count("error").alias("n_failed"),
        count_if(~is_archive).alias("n_members"),
        F.sum(when(is_archive, col("packed_bytes"))).alias("packed_bytes"),
        F.sum("size_bytes").alias("unpacked_bytes"),
    )
    return with_total_row(monthly_df, "yyyymm")


def build_quality_profile(positions_df: DataFrame) -> DataFrame:
    """Count the rows, distinct vessels and failures of each data quality check per file."""
    lon, lat = col("lon"), col("lat")
    has_coordinates = coalesce(is_finite(lon) & is_finite(lat), lit(False))
    quality_flags = {
        "no_mmsi": isnull("mmsi"),
        "no_time": isnull("base_date_time"),
        "no_place": ~has_coordinates,
        "out_of_range": has_coordinates & ~is_on_earth(lon, lat),
        "no_speed": ~has_speed(),
        "no_name": trim(coalesce("vessel_name", lit(""))) == "",
    }
    in_input_order = Sequences.of(
        positions_df.withColumns(quality_flags), VESSEL_FILE_KEYS, ["report_id"]
    )
    flagged = in_input_order.with_max_before(latest=col("base_date_time")).with_columns(
        out_of_order=~col("no_mmsi") & (col("latest") > col("base_date_time"))
    )
    return flagged.rows.groupBy("source_file").agg(
        count("*").alias("n_rows"),
        count_distinct("mmsi").alias("n_vessels"),
        *[count_if(flag).alias(flag) for flag in (*quality_flags, "out_of_order")],
    )
