"""Convert Spark's Arrow batches to NumPy arrays of complete groups."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def group_offsets(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return the start offset of each run of equal keys in a non-empty table, followed by the row count."""
    is_boundary = np.zeros(table.num_rows - 1, dtype=bool)
    for key in keys:
        previous = table[key][:-1]
        current = table[key][1:]
        differs = pc.coalesce(
            pc.not_equal(previous, current),
            pc.xor(pc.is_null(previous), pc.is_null(current)),
        )
        is_boundary |= differs.to_numpy()
    return np.concatenate(([0], np.flatnonzero(is_boundary) + 1, [table.num_rows]))


def iter_complete_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Rechunk batches sorted by ``keys`` into tables of complete groups, yielding each with its group offsets."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        table = pa.Table.from_batches([*pending, batch])
        offsets = group_offsets(table, keys)[:-1]
        if offsets[-1] > 0:
            yield table.slice(0, offsets[-1]), offsets
        pending = table.slice(offsets[-1]).to_batches()
    if pending:
        table = pa.Table.from_batches(pending)
        yield table, np.array([0, table.num_rows])


def to_coords(fixes: pa.Table) -> np.ndarray:
    """Return a 2 x n array of ``lon`` and ``lat``."""
    return np.stack([fixes["lon"].to_numpy(), fixes["lat"].to_numpy()])


def to_timed_coords(fixes: pa.Table) -> np.ndarray:
    """Return a 3 x n array of ``lon``, ``lat`` and ``base_date_time`` in epoch seconds."""
    seconds = fixes["base_date_time"].cast(pa.int64()).to_numpy() // 1_000_000
    return np.vstack([to_coords(fixes), seconds])
