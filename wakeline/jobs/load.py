"""Load month folders of CSV files into a table or a database, atomically per month."""

import time
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple, Protocol

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_if, isnotnull, lit

from wakeline import storage
from wakeline.frames import create_local_df
from wakeline.operators import records
from wakeline.operators.months import month_grid
from wakeline.operators.reports import position_aggregates
from wakeline.problems import JobFailed, format_error, log
from wakeline.schema import LOADED_COLUMNS, LOADED_SCHEMA
from wakeline.session import Location, qualify_path
from wakeline.sinks.tables import Table
from wakeline.sources.csv_files import LINEAGE_COLUMNS, FileScan, scan_by_month

DEFAULT_LABEL = "ais_archive"
DEFAULT_RETRIES = 3
DEFAULT_WAIT_SECONDS = 10.0
# Loading months concurrently keeps the executors busy while one month finishes its last tasks.
DEFAULT_CONCURRENT_MONTHS = 4

_REPORT_SCHEMA = "yyyymm string, status string, attempts int, n_files bigint, error string, seconds double"


class MonthTarget(Protocol):
    """A sink for monthly loads: a :class:`MonthTable`, or a database from ``sinks.sqlite`` or ``sinks.jdbc``."""

    months_at_once: int

    def replace_month(self, yyyymm: str, df: DataFrame) -> None:
        """Atomically overwrite the month with the given rows. A failure leaves it unchanged."""

    def read(
        self, months: list[str], columns: Sequence[str] = LOADED_COLUMNS
    ) -> DataFrame:
        """Read the given columns for the given months."""


class MonthTable:
    """A Parquet table of positions, partitioned by month."""

    def __init__(
        self,
        spark: SparkSession,
        location: Location,
        months_at_once: int = DEFAULT_CONCURRENT_MONTHS,
    ):
        self.table = Table(spark, location, LOADED_SCHEMA, "yyyymm")
        self.months_at_once = months_at_once

    def replace_month(self, yyyymm: str, df: DataFrame) -> None:
        self.table.replace(df, [yyyymm])

    def read(
        self, months: list[str] | None = None, columns: Sequence[str] = LOADED_COLUMNS
    ) -> DataFrame:
        return self.table.read(months).select(*columns)


class _LoadOutcome(NamedTuple):
    yyyymm: str
    status: str
    attempts: int = 0
    n_files: int | None = None
    error: str | None = None
    seconds: float = 0.0


def load_months(
    spark: SparkSession,
    source: Location,
    target: MonthTarget,
    years: tuple[int, int],
    months: tuple[int, int] = (1, 12),
    source_label: str = DEFAULT_LABEL,
    retries: int = DEFAULT_RETRIES,
    wait_seconds: float = DEFAULT_WAIT_SECONDS,
    journal: Location | None = None,
    resume: bool = False,
) -> DataFrame:
    """Overwrite the selected months of each year in the target with the positions in their source folders.

    A month with no source data is cleared. A failed month is retried up to ``retries`` times and never blocks the
    others. Each month's latest outcome is recorded in the ``journal`` folder, and ``resume`` skips the months recorded
    as loaded. Returns a report with ``yyyymm``, ``status`` ('loaded', 'failed' or 'skipped'), ``attempts``,
    ``n_files`` loaded, ``error`` and ``seconds``. Raises :class:`JobFailed` with that report if any month still fails.
    """
    load_options = source_label, retries, wait_seconds, journal, resume
    report = replace_months(
        spark, source, target, month_grid(*years, *months), *load_options
    )
    if failed_months := [
        row.yyyymm for row in report.collect() if row.status == "failed"
    ]:
        raise JobFailed(f"Months not loaded: {', '.join(failed_months)}", report)
    return report


def replace_months(
    spark: SparkSession,
    source: Location,
    target: MonthTarget,
    months: Sequence[str],
    source_label: str,
    retries: int,
    wait_seconds: float,
    journal: Location | None = None,
    resume: bool = False,
) -> DataFrame:
    """Like :func:`load_months`, but accept any list of months and report failed months instead of raising."""
    if resume and journal is None:
        raise ValueError("Resuming needs a journal")
    if retries < 0:
        raise ValueError("The number of retries cannot be negative")
    storage.require_folder(qualify_path(spark, source))

    def get_journal_path(yyyymm: str) -> str:
        return f"{qualify_path(spark, journal)}/{yyyymm}.json"

    loaded_months = {
        month
        for month in months
        if resume
        and (storage.read_json(get_journal_path(month)) or {}).get("status") == "loaded"
    }
    scans = _scan_months(spark, source, {*months} - loaded_months)
    empty_df = create_local_df(spark, [], LOADED_SCHEMA)

    def load_month(yyyymm: str) -> int:
        # Only the first attempt uses the shared scan. Retries rescan the month, since its files may have been fixed.
        scan = (
            scans.pop(yyyymm)
            if yyyymm in scans
            else scan_by_month(spark, source, [yyyymm]).get(yyyymm)
        )
        target.replace_month(
            yyyymm,
            _read_labelled_positions(scan, yyyymm, source_label) if scan else empty_df,
        )
        return scan.n_files if scan else 0

    @inheritable_thread_target(spark)
    def process_month(yyyymm: str) -> _LoadOutcome:
        if yyyymm in loaded_months:
            return _LoadOutcome(yyyymm, "skipped")
        outcome = _load_with_retries(load_month, yyyymm, retries, wait_seconds)
        if journal:
            storage.write_json(get_journal_path(yyyymm), outcome._asdict())
        return outcome

    with ThreadPoolExecutor(target.months_at_once) as pool:
        return create_local_df(spark, pool.map(process_month, months), _REPORT_SCHEMA)


def _scan_months(
    spark: SparkSession, source: Location, months: set[str]
) -> dict[str, FileScan | None]:
    """Map each month to its scan, or to None if it has no files.

    Returns an empty dict on error, so that each month is scanned separately and failures stay isolated.
    """
    try:
        return (
            dict.fromkeys(months) | scan_by_month(spark, source, months)
            if months
            else {}
        )
    except Exception as exc:
        log.warning("Scanning the months one by one, after %s", format_error(exc))
        return {}


def _read_labelled_positions(
    scan: FileScan, yyyymm: str, source_label: str
) -> DataFrame:
    # A literal month lets Spark skip sorting by the partition column when writing a month-partitioned table.
    literal_columns = {"yyyymm": lit(yyyymm), "source_label": lit(source_label)}
    return (
        records.positions(scan.lines, LINEAGE_COLUMNS)
        .withColumns(literal_columns)
        .select(*LOADED_COLUMNS)
    )


def _load_with_retries(
    load_month: Callable[[str], int], yyyymm: str, retries: int, wait_seconds: float
) -> _LoadOutcome:
    start_time = time.monotonic()
    for attempt in range(1, retries + 2):
        time.sleep(wait_seconds if attempt > 1 else 0)
        try:
            n_files = load_month(yyyymm)
        except Exception as exc:
            # Storage, Spark and databases raise unrelated exception types, any of which may be transient.
            error = format_error(exc)
            log.warning("Attempt %d at month %s failed: %s", attempt, yyyymm, error)
        else:
            elapsed_seconds = time.monotonic() - start_time
            log.info(
                "Loaded month %s from %d files in %.1f s",
                yyyymm,
                n_files,
                elapsed_seconds,
            )
            return _LoadOutcome(
                yyyymm, "loaded", attempt, n_files, seconds=elapsed_seconds
            )
    return _LoadOutcome(
        yyyymm, "failed", attempt, error=error, seconds=time.monotonic() - start_time
    )


def with_month_stats(report: DataFrame, target: MonthTarget) -> DataFrame:
    """Add the target's current monthly stats to a load report: rows, vessels, rows with coordinates and time range."""
    months = [month for (month,) in report.select("yyyymm").collect()]
    n_located = count_if(isnotnull("lat") & isnotnull("lon"))
    target_df = target.read(months, ["yyyymm", "mmsi", "base_date_time", "lat", "lon"])
    stats_df = target_df.groupBy("yyyymm").agg(
        *position_aggregates(), n_located.alias("n_located")
    )
    return report.join(stats_df, "yyyymm", "left").fillna(
        0, ["n_rows", "n_vessels", "n_located"]
    )
