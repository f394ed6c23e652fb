"""Helpers for segmented (ragged) arrays, such as the words of many texts, and their conversion to and from Arrow."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike

MAX_CHUNK_BYTES = 2 << 20


def iter_chunks[Values: (pa.Array, pa.RecordBatch)](
    values: Values, max_bytes: int = MAX_CHUNK_BYTES
) -> Iterator[Values]:
    """Yield slices of at most ``max_bytes`` to bound a task's memory use. An oversized value gets its own slice."""
    if len(values) > 1 and values.nbytes > max_bytes:
        half = len(values) // 2
        yield from iter_chunks(values[:half], max_bytes)
        yield from iter_chunks(values[half:], max_bytes)
    elif len(values):
        yield values


def segment_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last one."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(sizes)), sizes)


def segment_positions(sizes: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position within its segment."""
    offsets = segment_offsets(sizes)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], sizes)


def split_segments(values: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """Return a view of each segment."""
    offsets = segment_offsets(sizes).tolist()
    return [values[start:end] for start, end in zip(offsets, offsets[1:])]


def count_by_segment(flags: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.diff(segment_offsets(flags)[segment_offsets(sizes)])


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(segment_offsets(sizes), pa.int32()), values
    )


def packed(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Pack each segment into one binary value, which Spark can transfer without per-element serialisation."""
    offsets = pa.array(segment_offsets(sizes) * values.itemsize, pa.int32())
    buffers = [None, offsets.buffers()[1], pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(sizes), buffers)


def unpacked(
    array: pa.Array | pa.ChunkedArray, dtype: DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack binary or string values into a flat, read-only array of elements and each value's element count."""
    array = (
        array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array
    ).cast(pa.large_binary())
    if not len(array):
        return np.empty(0, dtype), np.empty(0, np.int64)
    _, offsets, data = array.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(array) + 1, 8 * array.offset)
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, np.diff(offsets) // values.itemsize


def isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    """Return whether each value occurs in ``sorted_values``, which must be non-empty and in ascending order."""
    return (
        sorted_values.take(np.searchsorted(sorted_values, values), mode="clip")
        == values
    )
