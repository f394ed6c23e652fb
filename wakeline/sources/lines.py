"""Split bytes into Arrow arrays of lines without per-line Python objects. Lines end in LF, CRLF or CR."""

import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, posexplode

# Tasks return lines to Spark in blocks, so file metadata is serialized once per block rather than once per line.
LINE_BLOCK_SCHEMA = "first_no bigint, lines array<binary>"
BUNDLE_LINES = 2048

_LF, _CR = b"\n\r"
_LINE_END_PATTERN = re.compile(rb"\n|\r(?=[^\n])")
_PEEK_BYTES = 4096


def split_lines(content: bytes) -> pa.Array:
    """Split bytes into lines without terminators, using offsets that alternate between lines and terminators."""
    data = np.frombuffer(content, np.uint8)
    eol_positions = np.flatnonzero(data <= _CR)
    eol_positions = eol_positions[
        (data[eol_positions] == _LF) | (data[eol_positions] == _CR)
    ]
    is_lf_after_cr = (
        (data[eol_positions] == _LF)
        & (data[eol_positions - 1] == _CR)
        & (eol_positions > 0)
    )
    boundaries = np.column_stack(
        (
            eol_positions[~is_lf_after_cr],
            eol_positions[~np.roll(is_lf_after_cr, -1)] + 1,
        )
    ).ravel()
    offsets = np.concatenate(([0], boundaries, [len(data)]))
    segments = pa.Array.from_buffers(
        pa.large_binary(),
        len(boundaries) + 1,
        [None, *map(pa.py_buffer, (offsets, content))],
    )
    return segments.take(
        np.arange(0, len(boundaries) + (offsets[-2] < len(data)), 2)
    ).cast(pa.binary())


def join_lines(lines: pa.Array | pa.ChunkedArray) -> pa.Buffer:
    """Concatenate lines into a single buffer, terminating each with LF and skipping nulls."""
    terminated = pa.chunked_array(
        pc.binary_join_element_wise(lines.drop_null(), b"", b"\n"), pa.binary()
    )
    combined = terminated.cast(pa.large_binary()).combine_chunks()
    return (
        combined.buffers()[2][: combined.total_values_length]
        if len(combined)
        else pa.py_buffer(b"")
    )


def align_chunks_to_lines(chunks: Iterable[bytes]) -> Iterator[bytes]:
    """Re-chunk a byte stream on line boundaries. A trailing CR is buffered in case the next chunk starts with LF."""
    buffered = []
    for chunk in chunks:
        if boundary := chunk.rfind(b"\n") + 1 or chunk.rfind(b"\r", 0, -1) + 1:
            yield b"".join([*buffered, memoryview(chunk)[:boundary]])
            buffered = []
        buffered.append(chunk[boundary:])
    if remainder := b"".join(buffered):
        yield remainder


def read_first_line(chunks: Iterable[bytes]) -> str | None:
    """Return the first line, or None if empty, consuming only the chunks needed. Invalid UTF-8 becomes U+FFFD."""
    first_chunk = next(align_chunks_to_lines(chunks), None)
    return first_chunk and re.match(rb"[^\r\n]*", first_chunk)[0].decode(
        errors="replace"
    )


def build_line_blocks(content: bytes, first_no: int) -> tuple[pa.RecordBatch, int]:
    """Return complete lines as ``LINE_BLOCK_SCHEMA`` rows, plus the next line number. Invalid UTF-8 becomes U+FFFD."""
    lines = split_lines(
        content if content.isascii() else content.decode(errors="replace").encode()
    )
    block_starts = np.arange(0, len(lines), BUNDLE_LINES)
    blocks = pa.ListArray.from_arrays(
        pa.array(np.append(block_starts, len(lines)), pa.int32()), lines
    )
    return pa.record_batch(
        {"first_no": first_no + block_starts, "lines": blocks}
    ), first_no + len(lines)


def explode_line_blocks(blocks_df: DataFrame) -> DataFrame:
    """Explode ``LINE_BLOCK_SCHEMA`` rows into one row per line, with ``line_no`` and ``line_text``."""
    lines_df = blocks_df.select("*", posexplode("lines").alias("line_no", "line_text"))
    line_exprs = {
        "line_no": col("first_no") + col("line_no"),
        "line_text": col("line_text").cast("string"),
    }
    return lines_df.withColumns(line_exprs).drop("first_no", "lines")


def read_line_range(file: pa.NativeFile, start: int, end: int) -> bytes:
    """Read the lines that start within a byte range, so adjacent ranges return each line exactly once."""
    aligned_start = _find_line_start(file, start)
    aligned_end = _find_line_start(file, end)
    return (
        file.read_at(aligned_end - aligned_start, aligned_start)
        if aligned_start < aligned_end
        else b""
    )


def _find_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the position of the first line that starts at or after ``offset``, or the file size if there is none."""
    if offset == 0:
        return 0
    for position in range(offset - 1, file.size(), _PEEK_BYTES):
        if line_end := _LINE_END_PATTERN.search(
            file.read_at(_PEEK_BYTES + 1, position)
        ):
            return position + line_end.end()
    return file.size()
