"""Deduplication of text lines and position reports.

All operators use aggregations, so duplicates are combined map-side no matter how many a key has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    min_by,
    nullif,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from wakeline.frames import with_columns_no_pushdown
from wakeline.functions.geometry import is_finite
from wakeline.functions.text import strip
from wakeline.operators.tracks import filter_reports
from wakeline.schema import REPORT_KEY


def deduplicate_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    count_as: str | None = None,
) -> DataFrame:
    """Keep the first row per key in the given order, optionally adding the key's row count as ``count_as``."""
    payload = struct(*[column for column in df.columns if column not in keys])
    # Spark uses a sort-based aggregate here, which is much faster when the leading key distinguishes most rows.
    groups = df.groupBy(xxhash64(*keys), *keys)
    aggregated = groups.agg(
        min_by(payload, struct(*order)).alias("_first"), count("*").alias("_count")
    )
    counts = [col("_count").alias(count_as)] if count_as else []
    return aggregated.select(
        *[column if column in keys else f"_first.{column}" for column in df.columns],
        *counts,
    )


def distinct_lines(
    lines: DataFrame, scope: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate lines by stripped ``line_text`` within each scope, keeping the first and adding ``n_copies``.

    Lines are compared as text, never by hash alone. All blank lines collapse into one row, flagged ``is_blank``.
    """
    # Most lines have no padding, so null out text that equals the key to avoid shuffling it twice.
    keyed = with_columns_no_pushdown(lines, _stripped=strip("line_text"))
    keyed = keyed.withColumn("line_text", nullif("line_text", "_stripped"))
    deduplicated = deduplicate_by_key(
        keyed, [*scope, "_stripped"], order, count_as="n_copies"
    )
    restored = {
        "line_text": coalesce("line_text", "_stripped"),
        "is_blank": col("_stripped") == "",
    }
    return deduplicated.withColumns(restored).drop("_stripped")


def summarise_line_counts(deduplicated: DataFrame, scopes: DataFrame) -> DataFrame:
    """Count the lines read, written and removed per row of ``scopes``, from the output of :func:`distinct_lines`."""
    combined = deduplicated.select(*scopes.columns, "n_copies", "is_blank").unionByName(
        scopes, allowMissingColumns=True
    )
    n_read = zeroifnull(F.sum("n_copies"))
    n_written = count_if(~col("is_blank"))
    return combined.groupBy(scopes.columns).agg(
        n_read.alias("rows_read"),
        n_written.alias("rows_written"),
        (n_read - n_written).alias("duplicates_removed"),
    )


def deduplicate_reports(positions: DataFrame) -> DataFrame:
    """Keep the report with the lowest ``report_id`` for each vessel and second."""
    return deduplicate_by_key(filter_reports(positions), REPORT_KEY, ["report_id"])


def deduplicate_reports_with_conflicts(positions: DataFrame) -> DataFrame:
    """Like :func:`deduplicate_reports`, but add per-key counts of reports, files and distinct finite coordinates."""
    reports = filter_reports(positions)
    has_finite_coords = is_finite(col("lat")) & is_finite(col("lon"))
    duplicate_stats = reports.groupBy(*REPORT_KEY).agg(
        F.min("report_id").alias("report_id"),
        count("*").alias("n_reports"),
        count_distinct("source_file").alias("n_files"),
        count_distinct(when(has_finite_coords, col("lat")), "lon").alias("n_places"),
    )
    # Keep the wide columns out of the aggregation and join them back on report_id, which cannot be skewed.
    return reports.join(duplicate_stats.drop(*REPORT_KEY), "report_id")
