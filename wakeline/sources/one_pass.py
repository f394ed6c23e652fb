"""Single-pass archive reading, for jobs that persist what they read.

An archive is only known to be valid once it has been fully read. Its lines are therefore staged, while each task writes
the status of its archives to shared storage. Only the staged rows of valid archives are then published. The start of
every archive is buffered, so a small corrupt archive is never staged at all.
"""

import uuid
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from wakeline import storage
from wakeline.frames import (
    arrow_schema_from_ddl,
    build_arrow_table,
    append_to_source_rows,
    repartition_for_tasks,
)
from wakeline.functions.names import CSV_SUFFIX
from wakeline.operators.joins import broadcast_if_small
from wakeline.session import checkpoint, materialize, new_temp_path
from wakeline.sources.archives import (
    bundles_to_data_lines,
    damaged,
    unpack_and_rebalance,
    log_damaged_archives,
)
from wakeline.sources.lines import (
    LINE_BLOCK_SCHEMA,
    build_line_blocks,
    read_first_line,
    align_chunks_to_lines,
)
from wakeline.sources.unpacking import CorruptArchiveError, ArchiveMember, list_members

HELD_BACK_BYTES = 32 << 20

_ARCHIVE_STATUS_SCHEMA = "archive string, n_csv_members bigint, error string"


class SinglePassScan:
    """Scans materialized archive rows that have a unique ``archive``, ``path``, ``file_name`` and ``packed_bytes``.

    ``lines`` holds the data lines of their CSV members, with ``archive``, ``member_no`` and the given extra columns.
    It may include lines from corrupt archives, which :meth:`outcomes` reports once all lines have been consumed.
    """

    def __init__(self, archives: DataFrame, columns: Sequence[str] = ()):
        self._archives = archives
        self._columns = ["archive", *columns]
        self._notes = new_temp_path(archives.sparkSession, "outcomes")
        storage.make_folder(self._notes)
        self.lines = bundles_to_data_lines(
            unpack_and_rebalance(archives, "packed_bytes", self._bundles)
        )

    def outcomes(self) -> DataFrame:
        """Return the archives with their ``n_csv_members`` and ``error``, logging a warning for corrupt ones."""
        # Deduplicate by archive, since a retried task writes the same status rows twice.
        statuses = (
            self._archives.sparkSession.read.schema(_ARCHIVE_STATUS_SCHEMA)
            .parquet(self._notes)
            .groupBy("archive")
        )
        statuses = statuses.agg(
            F.min("n_csv_members").alias("n_csv_members"), F.max("error").alias("error")
        )
        return log_damaged_archives(
            checkpoint(self._archives.join(statuses, "archive"))
        )

    def store(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Stage rows derived from ``lines``. Return the rows from valid archives and the outcome of each archive."""
        staged = materialize(rows)
        outcomes = self.outcomes()
        return (
            staged.join(
                broadcast_if_small(damaged(outcomes).select("archive")),
                "archive",
                "left_anti",
            ),
            outcomes,
        )

    def _bundles(self, archives: DataFrame) -> DataFrame:
        columns = self._columns
        status_dir = self._notes
        status_schema = arrow_schema_from_ddl(_ARCHIVE_STATUS_SCHEMA)

        def unpack_archives(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                statuses = []
                for index, archive in enumerate(batch.to_pylist()):
                    try:
                        members = list_members(archive)
                        for blocks in _buffer_batches(_read_line_blocks(members)):
                            yield append_to_source_rows(
                                batch.select(columns), [index] * len(blocks), blocks
                            )
                        outcome = (
                            sum(member.name.endswith(CSV_SUFFIX) for member in members),
                            None,
                        )
                    except CorruptArchiveError as error:
                        outcome = 0, str(error)
                    statuses.append((archive["archive"], *outcome))
                with storage.new_file(
                    f"{status_dir}/{uuid.uuid4().hex}.parquet"
                ) as stream:
                    pq.write_table(build_arrow_table(statuses, status_schema), stream)

        block_schema = DataType.fromDDL(
            f"{LINE_BLOCK_SCHEMA}, member_no int, header string"
        )
        schema = StructType([*archives.select(columns).schema, *block_schema])
        input_df = archives.select(*dict.fromkeys([*columns, "path", "file_name"]))
        return repartition_for_tasks(input_df, "path").mapInArrow(
            unpack_archives, schema
        )


def _read_line_blocks(members: Sequence[ArchiveMember]) -> Iterator[pa.RecordBatch]:
    for member_no, member in enumerate(members, 1):
        if not member.name.endswith(CSV_SUFFIX):
            member.check()
            continue
        header, next_line_no = None, 1
        for chunk in align_chunks_to_lines(member.unpack()):
            header = read_first_line([chunk]) if header is None else header
            blocks, next_line_no = build_line_blocks(chunk, next_line_no)
            member_nos = pa.repeat(pa.scalar(member_no, pa.int32()), len(blocks))
            yield blocks.append_column("member_no", member_nos).append_column(
                "header", pa.repeat(header, len(blocks))
            )


def _buffer_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) > HELD_BACK_BYTES:
            break
    yield from buffer
    yield from batches
