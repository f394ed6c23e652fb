"""Helpers for starting streaming queries that write their micro-batches with ``foreachBatch``.

On restart, Spark replays the unfinished batch with the same input and ID. Every job here is therefore idempotent: it
partitions its output by batch ID or derives it from such tables, so a replay overwrites its own rows without loss
or duplication. No job sets a watermark, so late reports are never dropped.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, zeroifnull
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from wakeline import storage
from wakeline.session import Location, qualify_path, temporary_work
from wakeline.settings import BATCH_BYTES
from wakeline.sources.tables import SCHEMAS

# A batch takes this many files regardless of their size, since each archive is decompressed by a single task.
_LARGE_FILES_PER_BATCH = 1000
# Estimated cost of opening a file, in bytes, so that even empty files count toward the batch size.
_FILE_OPEN_COST_BYTES = 4 << 10


@dataclass(frozen=True)
class TriggerConfig:
    """Maximum files per batch and polling interval. Without an interval, process all available input and stop.

    Without ``files_per_batch``, a batch takes about 1,000 files. For small archives and CSV files it takes more, up to
    about ``spark.wakeline.batchBytes``, because every batch runs the same Spark jobs regardless of its size.
    """

    files_per_batch: int | None = None
    interval: str | None = None


def create_file_stream_reader(
    spark: SparkSession, trigger_config: TriggerConfig
) -> DataStreamReader:
    # By default, Spark ignores files that are over a week older than the newest file it has seen.
    reader = spark.readStream.option("maxFileAge", "36500d")
    return reader.options(
        maxFilesPerTrigger=trigger_config.files_per_batch or _LARGE_FILES_PER_BATCH,
        recursiveFileLookup=True,
    )


def read_position_stream(
    spark: SparkSession, input_dir: Location, trigger_config: TriggerConfig
) -> DataFrame:
    """Stream position reports from the Parquet files that arrive in ``input_dir``."""
    return (
        create_file_stream_reader(spark, trigger_config)
        .schema(SCHEMAS["ais_positions"])
        .parquet(qualify_path(spark, input_dir))
    )


def start(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    base_dir: str,
    trigger_config: TriggerConfig,
    mode: str = "append",
) -> StreamingQuery:
    """Start the query. Its checkpoint is stored with its tables in ``base_dir``, since they share batch IDs."""

    def write_and_clean_up(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_work(batch_df.sparkSession):
            write_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.outputMode(mode).option(
        "checkpointLocation", f"{base_dir}/progress"
    )
    return writer.foreachBatch(write_and_clean_up).trigger(**trigger).start()


@dataclass(frozen=True)
class FileListingStream:
    """Streams the file metadata rows from ``listing()``, which include ``size_bytes``, once per value of ``keys``.

    Spark's file source skips empty files and names that start with ``_`` or ``.``. New listing rows are therefore
    written to Parquet manifests in the ``notices`` folder, one file per batch, and the stream reads those instead.
    """

    spark: SparkSession
    listing: Callable[[], DataFrame]
    keys: list[str]

    def start(
        self,
        write_batch: Callable[[DataFrame, int], None],
        base_dir: str,
        trigger_config: TriggerConfig,
    ) -> StreamingQuery:
        """Process new files, either once or at every interval until the query is stopped."""
        if trigger_config.interval:
            timer_stream = (
                self.spark.readStream.format("rate-micro-batch")
                .option("rowsPerBatch", 1)
                .load()
            )
            run_once = partial(
                self.start,
                write_batch,
                base_dir,
                TriggerConfig(trigger_config.files_per_batch),
            )
            return start(
                timer_stream,
                lambda *_: run_once().awaitTermination(),
                f"{base_dir}/clock",
                trigger_config,
            )
        files = self.listing()
        manifest_dir = f"{base_dir}/notices"
        single_file_trigger = TriggerConfig(files_per_batch=1)
        storage.make_folder(manifest_dir)
        new_files = files.join(
            self.spark.read.schema(files.schema).parquet(manifest_dir),
            self.keys,
            "left_anti",
        )
        if num_partitions := self._parts(new_files, trigger_config):
            writer = new_files.repartition(num_partitions).write.option(
                "maxRecordsPerFile", trigger_config.files_per_batch or 0
            )
            writer.parquet(manifest_dir, mode="append")
        manifest_stream = (
            create_file_stream_reader(self.spark, single_file_trigger)
            .schema(files.schema)
            .parquet(manifest_dir)
        )
        return start(manifest_stream, write_batch, base_dir, single_file_trigger)

    def _parts(self, files: DataFrame, trigger_config: TriggerConfig) -> int:
        """Return the number of manifest partitions. Each becomes one batch, unless ``files_per_batch`` splits it."""
        max_file_cost = max(1, BATCH_BYTES.of(self.spark) // _LARGE_FILES_PER_BATCH)
        size = lit(0) if trigger_config.files_per_batch else col("size_bytes")
        total_cost = zeroifnull(
            F.sum(least(size + _FILE_OPEN_COST_BYTES, lit(max_file_cost)))
        )
        return math.ceil(
            files.agg(total_cost).first()[0] / (max_file_cost * _LARGE_FILES_PER_BATCH)
        )
