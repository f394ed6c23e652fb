"""Incrementally sync a store and a table with the upstream feeds, downloading corrupt archives again.

Each run writes its positions to its own ``run_no`` partitions, then commits its outcomes to a ledger in the table's
folder. If a run stops before that commit, the next run reuses its number and overwrites its rows, so every row is
loaded exactly once.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    isnotnull,
    isnull,
    lit,
    max_by,
    when,
    zeroifnull,
)

from wakeline import storage
from wakeline.functions.names import archive_month
from wakeline.jobs import download
from wakeline.jobs.load import DEFAULT_LABEL
from wakeline.jobs.organize import organize_store
from wakeline.operators import records
from wakeline.operators.catalog import select_archives
from wakeline.operators.dedupe import deduplicate_by_key
from wakeline.operators.joins import broadcast_if_small
from wakeline.problems import JobFailed, log_problems
from wakeline.schema import POSITION_SCHEMA
from wakeline.session import Location, materialize, qualify_path
from wakeline.sinks.tables import Table, cluster_by_partition
from wakeline.sources.archives import damaged, find_archives, inspect_archives
from wakeline.sources.one_pass import SinglePassScan
from wakeline.sources.store import feed_folder

_ARCHIVE_KEYS = ["feed_id", "file_name"]
_POSITIONS_SCHEMA = (
    f"feed_id bigint, file_name string, member_no int, line_no bigint, {POSITION_SCHEMA}, "
    "source_label string, yyyymm string, run_no int"
)
_LEDGER_SCHEMA = (
    "feed_id bigint, file_name string, yyyymm string, stamp string, is_fetched boolean, error string, "
    "n_rows bigint, run_no int"
)


class ArchiveMirror:
    """A download store and the month-partitioned table of its positions."""

    def __init__(
        self,
        spark: SparkSession,
        store: Location,
        table: Location,
        source_label: str = DEFAULT_LABEL,
    ):
        self.spark = spark
        self.store = qualify_path(spark, store)
        self.source_label = source_label
        self.positions = Table(spark, table, _POSITIONS_SCHEMA, "yyyymm", "run_no")
        self.ledger = Table(
            spark, f"{self.positions.path}/_ledger", _LEDGER_SCHEMA, "run_no"
        )

    def outcomes(self) -> DataFrame:
        """Summarize each archive across all runs: ``status``, ``n_fetches``, ``n_rows`` loaded and latest ``error``.

        The status is 'loaded' if the first run to see the archive loaded it, 'repaired' if a later run did, and
        'failed' otherwise.
        """
        first_loaded_run = F.min(when(isnotnull("n_rows"), col("run_no")))
        status = (
            when(first_loaded_run.isNull(), "failed")
            .when(first_loaded_run > F.min("run_no"), "repaired")
            .otherwise("loaded")
        )
        return (
            self.ledger.read()
            .groupBy(*_ARCHIVE_KEYS, "yyyymm")
            .agg(
                status.alias("status"),
                count_if("is_fetched").cast("int").alias("n_fetches"),
                zeroifnull(F.max("n_rows")).alias("n_rows"),
                *[max_by(name, "run_no").alias(name) for name in ("error", "stamp")],
            )
        )

    def update(
        self,
        feeds: DataFrame,
        years: tuple[int, int],
        connections: int = download.DEFAULT_CONNECTIONS,
        retries: int = 3,
        wait_seconds: float = 1.0,
    ) -> DataFrame:
        """Download each archive in the feeds (``feed_id``, ``base_url``) that has no valid copy, and load the new ones.

        A copy is revalidated whenever its size or modification time has changed since the last check, and a corrupt
        copy is replaced in place. Returns :meth:`outcomes`, or raises :class:`JobFailed` with them if an index page
        could not be fetched or an archive is still corrupt.
        """
        download_options = connections, retries, wait_seconds
        index_pages = download.fetch_index_pages(feeds, years, *download_options)
        published_df = select_archives(index_pages, *years).withColumnRenamed(
            "target", "file_name"
        )
        published_df = materialize(
            published_df.withColumn("yyyymm", archive_month(col("file_name")))
        )
        log_problems(
            published_df.where(isnull("yyyymm")).select("url"), "Name fits no scheme"
        )
        pending_df = self._unsettled(published_df.dropna(subset="yyyymm"))
        fetched_df = download.fetch_files(
            pending_df.where(~col("is_sound")).drop("packed_bytes"),
            self.store,
            *download_options,
        )
        fetched_df = fetched_df.withColumnRenamed("size_bytes", "packed_bytes")
        available_df = pending_df.where("is_sound").unionByName(
            fetched_df.where(isnull("error")).drop("error")
        )
        ledger_entries = self._record(available_df, damaged(fetched_df))
        if not (
            damaged(ledger_entries).isEmpty()
            and index_pages.where(isnotnull("error")).isEmpty()
        ):
            raise JobFailed(
                "Some archives are still missing or damaged; all others are loaded",
                self.outcomes(),
            )
        return self.outcomes()

    def _unsettled(self, published_df: DataFrame) -> DataFrame:
        """Return the published archives not known to be loaded and valid, each with the path of its best copy."""
        storage.make_folder(self.store)
        organize_store(self.spark, self.store)
        ledger_state_df = self.outcomes().select(
            *_ARCHIVE_KEYS,
            col("status") != "failed",
            when(isnull("error"), col("stamp")),
        )
        published_df = published_df.join(
            ledger_state_df.toDF(*_ARCHIVE_KEYS, "is_loaded", "sound_stamp"),
            _ARCHIVE_KEYS,
            "left",
        )
        existing_df = materialize(
            find_archives(self.spark, self.store).join(published_df, _ARCHIVE_KEYS)
        )
        up_to_date_df = existing_df.where(col("stamp") == col("sound_stamp"))
        inspected_df = inspect_archives(
            existing_df.join(up_to_date_df, _ARCHIVE_KEYS, "left_anti")
        ).where(col("member_no") == 0)
        copies_df = inspected_df.select(
            *_ARCHIVE_KEYS,
            "archive",
            "packed_bytes",
            isnotnull("error").alias("is_damaged"),
        )
        best_copies_df = deduplicate_by_key(
            copies_df, _ARCHIVE_KEYS, ["is_damaged", "archive"]
        )
        return materialize(
            published_df.join(up_to_date_df, _ARCHIVE_KEYS, "left_anti")
            .join(best_copies_df, _ARCHIVE_KEYS, "left")
            .select(
                *_ARCHIVE_KEYS,
                "yyyymm",
                "url",
                "packed_bytes",
                coalesce(
                    "archive", concat(feed_folder(), "yyyymm", lit("/"), "file_name")
                ).alias("archive"),
                coalesce("is_loaded", lit(False)).alias("is_loaded"),
                coalesce(~col("is_damaged"), lit(False)).alias("is_sound"),
            )
        )

    def _record(
        self, available_df: DataFrame, failed_downloads_df: DataFrame
    ) -> DataFrame:
        """Load the valid archives that are not yet loaded, and record every archive's outcome in the ledger."""
        run_no = 1 + max(map(int, self.ledger.stored_values()), default=0)
        table = self.positions
        storage.retire(
            table.path,
            [f"{month}/run_no={run_no}" for month in table.stored_values().values()],
        )
        file_metadata_df = find_archives(self.spark, self.store).select(
            "archive", "path", "stamp"
        )
        scan = SinglePassScan(
            materialize(available_df.join(file_metadata_df, "archive")),
            [*_ARCHIVE_KEYS, "yyyymm", "is_loaded"],
        )
        lineage_columns = ["archive", *_ARCHIVE_KEYS, "member_no", "line_no", "yyyymm"]
        positions, outcomes = scan.store(
            records.positions(scan.lines.where(~col("is_loaded")), lineage_columns)
        )
        table.put(
            positions.drop("archive").withColumns(
                {"source_label": lit(self.source_label), "run_no": lit(run_no)}
            )
        )

        row_counts = broadcast_if_small(
            materialize(positions.groupBy("archive").count())
        )
        ledger_entries = outcomes.unionByName(
            failed_downloads_df, allowMissingColumns=True
        ).join(row_counts, "archive", "left")
        is_fetched = (~col("is_sound") & isnotnull("stamp")).alias("is_fetched")
        n_rows = when(isnull("error") & ~col("is_loaded"), zeroifnull("count")).alias(
            "n_rows"
        )
        ledger_entries = ledger_entries.select(
            *_ARCHIVE_KEYS, "yyyymm", "stamp", is_fetched, "error", n_rows
        )
        self.ledger.put(
            cluster_by_partition(ledger_entries).withColumn("run_no", lit(run_no))
        )
        return self.ledger.read([run_no])
