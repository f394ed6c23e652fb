"""Merge archives and legacy geodatabases into one deduplicated position history covering all years."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, nullif, struct, when

from wakeline.frames import union_all
from wakeline.functions.geometry import is_finite
from wakeline.functions.names import archive_month, parse_geodatabase_month
from wakeline.jobs.load import DEFAULT_LABEL
from wakeline.operators import records
from wakeline.operators.dedupe import deduplicate_by_key
from wakeline.operators.legacy import layers_to_positions
from wakeline.operators.months import is_month
from wakeline.problems import log_report, log_problems
from wakeline.schema import NUMBER_COLUMNS, POSITION_COLUMNS, REPORT_KEY
from wakeline.session import Location, checkpoint, materialize
from wakeline.sinks.tables import write_table
from wakeline.sources.archives import LINEAGE_COLUMNS, damaged, find_archives
from wakeline.sources.one_pass import SinglePassScan

LEGACY_LABEL = "geodatabase"
UNKNOWN_MONTH = "unknown"

_SOURCE_KEYS = ["source_label", "yyyymm"]


class GeodatabaseLayers(NamedTuple):
    """The three layers of legacy geodatabases."""

    broadcasts: DataFrame
    vessels: DataFrame
    voyages: DataFrame


@dataclass(frozen=True)
class Integrated:
    """The output table, a report of ``rows_read`` and ``rows_kept`` per source and month, and the corrupt archives."""

    positions: DataFrame
    report: DataFrame
    damaged: DataFrame | None


def integrate_sources(
    spark: SparkSession,
    target: Location,
    store: Location | None = None,
    layers: GeodatabaseLayers | None = None,
    catalog: DataFrame | None = None,
) -> Integrated:
    """Overwrite a month-partitioned table with the reports of both sources, deduplicated by vessel and second.

    Archives take precedence over geodatabases, and input order breaks ties within a source. Each row carries its
    ``source_label``, its archive or broadcast ID as ``origin_id``, and ``n_copies``. Corrupt archives, and archives
    whose month cannot be derived from the folder or file name, are skipped with a warning.
    """
    if store is None and layers is None:
        raise ValueError(
            "Give a store of archives, the layers of geodatabases, or both"
        )
    source_dfs, failures = [], None
    if store is not None:
        archive_positions, failures = _read_archive_positions(
            find_archives(spark, store, catalog)
        )
        source_dfs.append(archive_positions)
    if layers is not None:
        source_dfs.append(materialize(_read_legacy_positions(layers)))
    combined_df = union_all(source_dfs)
    deduplicated_df = deduplicate_by_key(
        combined_df, REPORT_KEY, ["place"], count_as="n_copies"
    ).drop("place")
    positions = write_table(deduplicated_df, target, "yyyymm")
    input_counts, output_counts = (
        df.groupBy(_SOURCE_KEYS).count() for df in (combined_df, positions)
    )
    report = checkpoint(
        input_counts.join(output_counts, _SOURCE_KEYS, "left")
        .toDF(*_SOURCE_KEYS, "rows_read", "rows_kept")
        .fillna(0)
    )
    log_report(report, "Integrated")
    return Integrated(positions, report, failures)


def _read_archive_positions(archives: DataFrame) -> tuple[DataFrame, DataFrame]:
    dated_archives = archives.withColumn(
        "yyyymm", coalesce(nullif("folder", lit("")), archive_month(col("file_name")))
    )
    has_month = coalesce(is_month(col("yyyymm")), lit(False))
    log_problems(
        dated_archives.where(~has_month).select("archive"),
        "Archive belongs to no month",
    )
    scan = SinglePassScan(dated_archives.where(has_month), ["archive_id", "yyyymm"])
    positions, outcomes = scan.store(
        records.positions(scan.lines, [*LINEAGE_COLUMNS, "yyyymm"])
    )
    return _with_source_precedence(
        positions, DEFAULT_LABEL, lit(0), *map(col, LINEAGE_COLUMNS)
    ), damaged(outcomes)


def _read_legacy_positions(layers: GeodatabaseLayers) -> DataFrame:
    month = coalesce(parse_geodatabase_month(col("gdb_name")), lit(UNKNOWN_MONTH))
    finite_columns = {
        name: when(is_finite(col(name)), col(name)) for name in NUMBER_COLUMNS
    }
    positions = layers_to_positions(*layers).withColumns(
        finite_columns | {"yyyymm": month}
    )
    return _with_source_precedence(
        positions,
        LEGACY_LABEL,
        lit(1),
        col("broadcast_id"),
        lit(""),
        lit(0),
        lit(0).cast("bigint"),
    )


def _with_source_precedence(
    df: DataFrame, label: str, precedence: Column, *lineage: Column
) -> DataFrame:
    """Project positions to the table schema and add a ``place`` sort key that ranks duplicates across sources."""
    sort_key = struct(
        precedence.alias("precedence"),
        *[value.alias(name) for name, value in zip(LINEAGE_COLUMNS, lineage)]
    )
    source_columns = (
        lit(label).alias("source_label"),
        lineage[0].alias("origin_id"),
        "yyyymm",
    )
    return df.select(*source_columns, *POSITION_COLUMNS, sort_key.alias("place"))
