"""Writers for text files with explicit names, such as one CSV output per input file.

Spark's built-in writers choose their own file names, so tasks write the lines directly instead. Multiple tasks can
each write a part of the same file, and the parts are then concatenated byte for byte. Each output is a single file
regardless of size, and replaces the previous version only once it is complete.
"""

import hashlib
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import DataType

from wakeline import storage
from wakeline.frames import for_each_row, run_for_side_effects, repartition_for_tasks
from wakeline.kernels.batches import group_offsets
from wakeline.operators.sequences import Sequences
from wakeline.operators.slicing import LONG_GROUP_COLUMN, SLICE_COLUMN
from wakeline.session import Location, checkpoint, qualify_path
from wakeline.sources.lines import join_lines

Lines = pa.Array | pa.ChunkedArray


@dataclass(frozen=True)
class TextFileWriter:
    """Executor-side writer for the files under ``root``. All operations are idempotent."""

    root: str
    draft: str

    def write(self, name: str, lines: Lines) -> None:
        """Write a complete file."""
        self._replace(name, [join_lines(lines)])

    def add_piece(self, name: str, part_number: int, lines: Lines) -> None:
        if len(content := join_lines(lines)):
            storage.write_file(self._piece(name, part_number), [content], self.draft)

    def adding_pieces(
        self, df: DataFrame, name: Column, part_number: Column, line: Column
    ) -> DataFrame:
        """Return the same rows, writing their non-null lines to part files as a side effect of evaluation.

        All rows of a part must be contiguous within one partition. Rows are streamed, so a part can be any size.
        """
        columns = df.columns
        part_key_cols = ["_name", "_number"]

        def split_by_part(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                yield from (
                    batch[start:end]
                    for start, end in pairwise(
                        group_offsets(pa.table(batch), part_key_cols)
                    )
                )

        def write_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part_key, part_batches in groupby(
                split_by_part(batches),
                lambda batch: [batch[key][0].as_py() for key in part_key_cols],
            ):
                with storage.new_file(self._piece(*part_key), self.draft) as stream:
                    for batch in part_batches:
                        stream.write(join_lines(batch["_line"]))
                        yield batch.select(columns)

        keyed_df = df.withColumns(
            {"_name": name, "_number": part_number, "_line": line.cast("binary")}
        )
        return keyed_df.mapInArrow(write_parts, df.schema)

    def join_pieces(self, name: str, header: str | None = None) -> None:
        """Concatenate a file's parts in part-number order. Call this only after all parts have been written."""
        parts_dir = self._pieces(name)
        header_chunks = [] if header is None else [f"{header}\n".encode()]
        part_chunks = (
            storage.read_chunks(f"{parts_dir}/{part.name}")
            for part in storage.list_folder(parts_dir)
        )
        self._replace(name, chain(header_chunks, chain.from_iterable(part_chunks)))

    def retire(self, name: str) -> None:
        """Move a stale output that has no replacement out of the output directory."""
        storage.retire(self.root, [name])

    def _pieces(self, name: str) -> str:
        return f"{self.draft}/{hashlib.sha256(name.encode()).hexdigest()}"

    def _piece(self, name: str, part_number: int) -> str:
        return f"{self._pieces(name)}/{part_number:018d}"

    def _replace(self, name: str, chunks: Iterable[bytes]) -> None:
        # Hadoop writes a .crc sidecar for each file on a local file system; a stale one would fail the checksum check.
        folder, separator, base_name = name.rpartition("/")
        self.retire(f"{folder}{separator}.{base_name}.crc")
        storage.write_file(f"{self.root}/{name}", chunks, self.draft)


@contextmanager
def text_files(spark: SparkSession, destination: Location) -> Iterator[TextFileWriter]:
    """Yield a :class:`TextFileWriter` and clean up its part files and staging directory on exit."""
    root = qualify_path(spark, destination)
    with storage.ManagedFolder(root, "_draft") as staging_dir:
        yield TextFileWriter(root, staging_dir)


def write_files(
    lines_df: DataFrame,
    files_df: DataFrame,
    destination: Location,
    order_by: Sequence[str],
) -> None:
    """Write each file in ``files_df`` (``name``, ``header``) with its sorted ``lines_df`` (``name``, ``line_text``)."""
    # Header rows have nulls in the sort columns, so they sort first.
    headers_df = files_df.select("name", col("header").alias("line_text"))
    contents_df = lines_df.select("name", *order_by, "line_text").unionByName(
        headers_df, allowMissingColumns=True
    )
    sequences = Sequences.of(
        contents_df.withColumn("line_text", col("line_text").cast("binary")),
        ["name"],
        order_by,
    )

    def write_slices(table: pa.Table, offsets: np.ndarray) -> pa.Table:
        """Write small files directly and slices of large files as parts. Return the names of the multipart files."""
        multipart_names = []
        for start, end in pairwise(offsets):
            name, long_group, part_number = (
                table[column][start].as_py()
                for column in ("name", LONG_GROUP_COLUMN, SLICE_COLUMN)
            )
            if long_group is None:
                writer.write(name, table["line_text"][start:end])
            else:
                writer.add_piece(name, part_number, table["line_text"][start:end])
                multipart_names.append(name)
        return pa.table({"name": pa.array(multipart_names, pa.string())})

    with text_files(lines_df.sparkSession, destination) as writer:
        multipart_df = sequences.map_slices(
            ["line_text", LONG_GROUP_COLUMN, SLICE_COLUMN],
            write_slices,
            DataType.fromDDL("name string"),
        )
        if sequences.has_long_groups:
            for_each_row(
                repartition_for_tasks(checkpoint(multipart_df), "name").distinct(),
                lambda file: writer.join_pieces(**file),
            )
        else:
            run_for_side_effects(multipart_df)


def retire_stale_files(files_df: DataFrame, destination: Location) -> None:
    """Retire previous outputs, identified by ``name``, for which this run has nothing to write."""
    root = qualify_path(files_df.sparkSession, destination)
    if storage.exists(root):
        for_each_row(
            repartition_for_tasks(files_df.select("name"), "name"),
            lambda file: storage.retire(root, [file["name"]]),
        )
