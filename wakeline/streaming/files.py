"""Streaming ingestion of CSV files and archives."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    nullif,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from wakeline.functions.names import archive_month, has_suffix
from wakeline.functions.text import strip
from wakeline.operators import records
from wakeline.operators.boxes import Box
from wakeline.operators.dedupe import deduplicate_by_key
from wakeline.operators.joins import broadcast_if_small
from wakeline.operators.tracks import has_report_key
from wakeline.schema import POSITION_COLUMNS, POSITION_SCHEMA
from wakeline.session import Location, materialize, qualify_path
from wakeline.sinks.tables import Table, partition_values
from wakeline.sources.csv_files import (
    LINEAGE_COLUMNS,
    FileScan,
    find_files,
    extract_folder_month,
    scan_files,
)
from wakeline.sources.one_pass import SinglePassScan
from wakeline.sources.store import list_store
from wakeline.streaming.runner import FileListingStream, TriggerConfig


class _MonthFolderWatcher(ABC):
    """Ingests new CSV files from month folders, regardless of file name. Files must be complete when they appear."""

    def __init__(self, spark: SparkSession, base_dir: Location, schema: str):
        self.spark = spark
        self.home = qualify_path(spark, base_dir)
        table_schema = f"{schema}, yyyymm string, batch_id bigint"
        self.table = Table(
            spark, f"{self.home}/rows", table_schema, "yyyymm", "batch_id"
        )

    def start(
        self, input_dir: Location, trigger_config: TriggerConfig = TriggerConfig()
    ) -> StreamingQuery:
        """Ingest new files under ``input_dir``, either once or at every interval until the query is stopped."""

        def list_month_files() -> DataFrame:
            files = find_files(self.spark, input_dir).select(
                "source_file", "path", "size_bytes"
            )
            return files.where(extract_folder_month(col("source_file")).isNotNull())

        return FileListingStream(self.spark, list_month_files, ["source_file"]).start(
            self.write_batch, self.home, trigger_config
        )

    def write_batch(self, manifest: DataFrame, batch_id: int) -> None:
        # Each file is delivered only once, so an unreadable file must fail its batch rather than be skipped.
        scan = scan_files(self.spark, manifest, strict=True)
        self.table.put(
            self._new_rows(scan, batch_id).withColumn("batch_id", lit(batch_id))
        )

    @abstractmethod
    def _new_rows(self, scan: FileScan, batch_id: int) -> DataFrame:
        """Return the rows to append for the files in one batch."""


class BoundingBoxLoader(_MonthFolderWatcher):
    """Appends the positions inside a bounding box to a table partitioned by month."""

    def __init__(self, spark: SparkSession, base_dir: Location, box: Box):
        super().__init__(
            spark, base_dir, f"source_file string, line_no bigint, {POSITION_SCHEMA}"
        )
        self.box = box

    def read(self) -> DataFrame:
        return self.table.read().select(*LINEAGE_COLUMNS, "yyyymm", *POSITION_COLUMNS)

    def _new_rows(self, scan: FileScan, batch_id: int) -> DataFrame:
        return records.positions(scan.lines, [*LINEAGE_COLUMNS, "yyyymm"]).where(
            self.box.holds()
        )


class LineDeduplicator(_MonthFolderWatcher):
    """Appends stripped lines, deduplicated within each month.

    The output table serves as the deduplication state, so nothing expires and no state store grows with the data.
    """

    def __init__(self, spark: SparkSession, base_dir: Location):
        super().__init__(spark, base_dir, "line_text string, digest bigint")

    def read(self) -> DataFrame:
        return self.table.read().select("yyyymm", "line_text")

    def _new_rows(self, scan: FileScan, batch_id: int) -> DataFrame:
        lines = scan.lines.select(
            "yyyymm", strip("line_text").alias("line_text")
        ).where(col("line_text") != "")
        lines = materialize(
            lines.distinct().withColumn("digest", xxhash64("yyyymm", "line_text"))
        )
        existing = self.table.read(partition_values(scan.files, "yyyymm")).where(
            col("batch_id") < batch_id
        )
        # Scan only the digests of existing lines, then compare full text only in batches with a matching digest.
        candidates = existing.join(
            broadcast_if_small(lines.select("digest")), "digest", "left_semi"
        )
        in_candidate_batch = col("batch_id").isin(
            partition_values(candidates, "batch_id")
        )
        return lines.join(
            candidates.where(in_candidate_batch), lines.columns, "left_anti"
        )


class ArchiveLoader:
    """Appends the positions of each archive that lands in a store to a table, and its load status to a ledger.

    An empty file counts as a failed archive. An optional ``catalog`` maps ``archive`` paths to ``archive_id``.
    Otherwise the ID is a hash of the feed, month and file name, which is stable when the store is reorganized. Every
    new or rewritten file is processed until its ID is loaded, so a valid copy supersedes a corrupt one exactly once.
    """

    _ORIGIN = ("archive_id", "member_no", "line_no")
    _COUNTERS = ("n_csv_members", "n_positions", "n_rejected")

    def __init__(
        self, spark: SparkSession, base_dir: Location, catalog: DataFrame | None = None
    ):
        self.spark = spark
        self.home = qualify_path(spark, base_dir)
        self.catalog = catalog
        positions_schema = f"archive_id bigint, member_no int, line_no bigint, {POSITION_SCHEMA}, batch_id bigint"
        self.positions = Table(
            spark, f"{self.home}/positions", positions_schema, "batch_id"
        )
        counter_fields = ", ".join(f"{name} bigint" for name in self._COUNTERS)
        ledger_schema = f"archive_id bigint, status string, {counter_fields}, error string, batch_id bigint"
        self.ledger = Table(spark, f"{self.home}/ledger", ledger_schema, "batch_id")

    def start(
        self, store: Location, trigger_config: TriggerConfig = TriggerConfig()
    ) -> StreamingQuery:
        """Ingest new files in the store, either once or at every interval until the query is stopped."""
        file_stream = FileListingStream(
            self.spark, lambda: self._listing(store), ["path", "stamp"]
        )
        return file_stream.start(self.write_batch, self.home, trigger_config)

    def _listing(self, store: Location) -> DataFrame:
        files = list_store(self.spark, store)
        month = coalesce(
            nullif("folder", lit("")), archive_month(col("file_name")), lit("")
        )
        archive_id = xxhash64("tree", month, "file_name")
        if self.catalog is not None:
            files = files.join(self.catalog, "archive", "left")
            archive_id = coalesce("archive_id", archive_id)
        return files.select(
            archive_id.cast("bigint").alias("archive_id"),
            "file_name",
            "path",
            "size_bytes",
            "stamp",
        )

    def read(self) -> DataFrame:
        """Return the latest ledger entry for each archive, with its member and line counts.

        The status is 'loaded', 'failed' or 'ignored' (the file name has no archive suffix).
        """
        latest = deduplicate_by_key(
            self.ledger.read().withColumn("age", -col("batch_id")),
            ["archive_id"],
            ["age"],
        )
        return latest.select("archive_id", "status", *self._COUNTERS)

    def write_batch(self, manifest: DataFrame, batch_id: int) -> None:
        loaded = self.ledger.read().where(
            (col("batch_id") < batch_id) & (col("status") == "loaded")
        )
        files = manifest.dropDuplicates(["path"]).join(
            loaded, "archive_id", "left_anti"
        )
        files = materialize(
            files.withColumns(
                {"archive": col("path"), "packed_bytes": col("size_bytes")}
            )
        )
        is_archive = has_suffix(col("file_name"))
        batch_id_col = lit(batch_id).alias("batch_id")

        scan = SinglePassScan(files.where(is_archive), ["archive_id"])
        lines = records.with_typed_columns(records.split_lines(scan.lines))
        is_position = (records.is_well_formed() & has_report_key()).alias("is_position")
        parsed, outcomes = scan.store(
            lines.select("archive", *self._ORIGIN, is_position, *POSITION_COLUMNS)
        )
        # When deduplicating copies of an archive, a valid copy is preferred because its null error sorts first.
        outcomes = outcomes.unionByName(
            files.where(~is_archive), allowMissingColumns=True
        )
        deduplicated = materialize(
            deduplicate_by_key(outcomes, ["archive_id"], ["error", "archive"])
        )
        parsed = parsed.join(
            broadcast_if_small(deduplicated.select("archive")), "archive", "left_semi"
        )
        # Overwrite the whole partition: if files moved before a batch retry, their earlier rows must be removed.
        self.positions.replace(
            parsed.where("is_position").select(
                *self._ORIGIN, *POSITION_COLUMNS, batch_id_col
            ),
            [batch_id],
        )

        counts = parsed.groupBy("archive_id").agg(
            count_if("is_position").alias("n_positions"),
            count_if(~col("is_position")).alias("n_rejected"),
        )
        status = (
            when(~is_archive, "ignored")
            .when(isnull("error"), "loaded")
            .otherwise("failed")
            .alias("status")
        )
        counters = [zeroifnull(name).alias(name) for name in self._COUNTERS]
        ledger_entries = deduplicated.join(counts, "archive_id", "left")
        self.ledger.put(
            ledger_entries.select(
                "archive_id", status, *counters, "error", batch_id_col
            )
        )
