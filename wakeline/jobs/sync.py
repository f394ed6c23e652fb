"""Incrementally sync a loaded table with its CSV source directory, reloading only the months that changed.

A ledger in the table's directory stores a digest of each loaded file's lines. A file whose size and modification
time match the ledger is not read, and a file rewritten with identical lines is not reloaded.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bit_xor,
    coalesce,
    col,
    concat_ws,
    equal_null,
    isnotnull,
    isnull,
    lit,
    md5,
    struct,
    to_json,
    when,
    xxhash64,
    zeroifnull,
)

from wakeline import storage
from wakeline.jobs import load
from wakeline.problems import JobFailed
from wakeline.session import Location, materialize
from wakeline.sinks.tables import Table, cluster_by_partition, partition_values
from wakeline.sources.csv_files import find_files, extract_folder_month, scan_files

_FILE_KEYS = ["source_file", "yyyymm"]
_LEDGER_SCHEMA = (
    "source_file string, stamp string, digest string, n_rows bigint, yyyymm string"
)


@dataclass(frozen=True)
class SyncResult:
    """Each file's ``change`` type and row counts before and after, plus the load report for the reloaded months."""

    files: DataFrame
    months: DataFrame


def sync_table(
    spark: SparkSession,
    source: Location,
    table: Location,
    source_label: str = load.DEFAULT_LABEL,
    writers: int = load.DEFAULT_CONCURRENT_MONTHS,
    retries: int = load.DEFAULT_RETRIES,
    wait_seconds: float = load.DEFAULT_WAIT_SECONDS,
) -> SyncResult:
    """Update a Parquet table to match a full load of all month folders, loading ``writers`` months concurrently.

    Each file is classified as 'added', 'removed', 'changed' or 'same'. Failed or interrupted months are reloaded
    by the next run. If any month fails, :class:`JobFailed` is raised after the other months finish.
    """
    target = load.MonthTable(spark, table, writers)
    ledger = Table(spark, f"{target.table.path}/_ledger", _LEDGER_SCHEMA, "yyyymm")
    pending_path = f"{ledger.path}/_unfinished.json"
    ledger_df = materialize(
        ledger.read().select(
            *_FILE_KEYS, struct("stamp", "digest", "n_rows").alias("old")
        )
    )
    change_type = (
        when(isnull("old"), "added")
        .when(isnull("stamp"), "removed")
        .when(col("digest") == col("old.digest"), "same")
        .otherwise("changed")
    )
    files_df = materialize(
        _list_current_files(spark, source, ledger_df)
        .join(ledger_df, _FILE_KEYS, "full")
        .withColumn("change", change_type)
    )
    changed_months = partition_values(files_df.where(col("change") != "same"), "yyyymm")
    reload_months = sorted({*changed_months, *(storage.read_json(pending_path) or [])})

    def add_row_counts(df: DataFrame, column_name: str) -> DataFrame:
        counts_df = target.read(reload_months, _FILE_KEYS).groupBy(_FILE_KEYS).count()
        n_rows = when(col("yyyymm").isin(reload_months), zeroifnull("count")).otherwise(
            col("old.n_rows")
        )
        return materialize(
            df.join(counts_df, _FILE_KEYS, "left").select(
                *df.columns, n_rows.alias(column_name)
            )
        )

    files_df = add_row_counts(files_df, "rows_before")
    storage.write_json(pending_path, reload_months)
    report_df = load.replace_months(
        spark, source, target, reload_months, source_label, retries, wait_seconds
    )
    files_df = add_row_counts(files_df, "rows_after")
    failed_months = partition_values(report_df.where("status = 'failed'"), "yyyymm")

    modified_months = partition_values(
        files_df.where(~equal_null("stamp", "old.stamp")), "yyyymm"
    )
    synced_months = sorted({*reload_months, *modified_months} - set(failed_months))
    entries_df = files_df.where(isnotnull("stamp") & col("yyyymm").isin(synced_months))
    entries_df = entries_df.select(
        "source_file", "stamp", "digest", col("rows_after").alias("n_rows"), "yyyymm"
    )
    ledger.replace(cluster_by_partition(entries_df, "yyyymm"), synced_months)
    storage.write_json(pending_path, failed_months)
    if failed_months:
        raise JobFailed(
            f"Months not loaded: {', '.join(sorted(failed_months))}", report_df
        )
    return SyncResult(
        files_df.select(*_FILE_KEYS, "change", "rows_before", "rows_after"), report_df
    )


def _list_current_files(
    spark: SparkSession, source: Location, ledger_df: DataFrame
) -> DataFrame:
    """List the files in month folders with their ``stamp`` and ``digest``. An unreadable file gets a distinct digest."""
    listing_df = (
        find_files(spark, source)
        .withColumn("yyyymm", extract_folder_month(col("source_file")))
        .dropna()
    )
    listing_df = materialize(listing_df.join(ledger_df, _FILE_KEYS, "left"))
    scan = scan_files(spark, listing_df.where(~equal_null("stamp", "old.stamp")))
    line_hashes = [
        bit_xor(xxhash64(lit(seed), "line_no", "line_text")) for seed in range(2)
    ]
    hashes_df = scan.lines.groupBy("source_file").agg(
        concat_ws(":", *line_hashes).alias("lines")
    )
    digest = md5(to_json(struct("header", "lines", "error"))).alias("digest")
    digests_df = scan.files.join(hashes_df, "source_file", "left").select(
        "source_file", digest
    )
    latest_digest = coalesce("digest", "old.digest").alias("digest")
    return listing_df.join(digests_df, "source_file", "left").select(
        *_FILE_KEYS, "stamp", latest_digest
    )
