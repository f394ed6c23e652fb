"""Bloom filter cascades: exact membership tests over a known universe of keys, using a few bits per member.

The first level stores the member keys. The second stores the first level's false positives among the non-members, the
third stores the second level's false positives among the members, and so on until a level has none. A key is a member
if the first level that rejects it is even-numbered, counting from 1 (Larisch et al., "CRLite", 2017).
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field, replace
from math import ceil, log, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col

from wakeline.llm.tables import materialise, with_batch_results

# Each probe halves the false positive rate. With six, sizes shrink 64-fold every two levels, so few levels are needed.
_MIN_PROBES = 6


@dataclass(frozen=True)
class BloomFilter:
    seed: int
    n_probes: int
    n_words: int
    words: np.ndarray | None = field(default=None, repr=False)

    def bits_of(self, keys: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the word index and single-bit mask for each key and probe, using double hashing."""
        digests = b"".join(
            xxhash.xxh3_128_digest(key.encode(), self.seed) for key in keys
        )
        start, stride = (
            np.frombuffer(digests, ">u8").reshape(-1, 2, 1).transpose(1, 0, 2)
        )
        positions = (
            (start + stride * np.arange(self.n_probes, dtype=np.uint64))
            % (64 * self.n_words)
        ).astype(np.int64)
        return positions // 64, 1 << (positions % 64)

    def holds(self, keys: Sequence[str]) -> np.ndarray:
        indexes, masks = self.bits_of(keys)
        return (self.words[indexes] & masks).all(axis=1)


@dataclass(frozen=True)
class BloomCascade:
    """A membership filter that is exact only for member keys and keys in the universe it was built from."""

    levels: tuple[BloomFilter, ...]

    def holds(self, keys: Sequence[str]) -> np.ndarray:
        keys, undecided, is_member = (
            np.asarray(keys, object),
            np.arange(len(keys)),
            np.zeros(len(keys), bool),
        )
        for depth, level in enumerate(self.levels):
            undecided = undecided[level.holds(keys[undecided])]
            is_member[undecided] = depth % 2 == 0
        return is_member


def build_cascade(
    members: DataFrame, universe: DataFrame, max_bytes: int
) -> BloomCascade | None:
    """Build a cascade from two DataFrames of distinct, non-null ``key`` strings, or return None if over ``max_bytes``.

    Executors set the bits and find each level's false positives. Only the bits are collected to the driver.
    """
    included = members
    excluded = materialise(universe.join(members, "key", "left_anti"))
    n_excluded, levels = excluded.count(), []
    while n_included := included.count():
        # Size the first level to give fewer false positives than there are members, however large the universe is.
        n_probes = (
            _MIN_PROBES
            if levels
            else max(_MIN_PROBES, ceil(log2(1 + 4 * n_excluded / n_included)))
        )
        empty_filter = BloomFilter(
            len(levels), n_probes, ceil(n_included * n_probes / log(2) / 64)
        )
        if 8 * sum(level.n_words for level in (*levels, empty_filter)) > max_bytes:
            return None
        levels.append(_populate_filter(empty_filter, included))
        included, excluded = (
            materialise(_filter_matching_keys(levels[-1], excluded)),
            included,
        )
    return BloomCascade(tuple(levels))


def _populate_filter(empty_filter: BloomFilter, keys: DataFrame) -> BloomFilter:
    def hash_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexes, masks = empty_filter.bits_of(batch["key"].to_pylist())
            yield pa.record_batch({"index": indexes.ravel(), "mask": masks.ravel()})

    bits = (
        keys.mapInArrow(hash_keys, "index long, mask long")
        .groupBy("index")
        .agg(bit_or("mask").alias("word"))
    )
    nonzero_words = bits.toArrow()
    words = np.zeros(empty_filter.n_words, np.int64)
    words[nonzero_words["index"].to_numpy()] = nonzero_words["word"].to_numpy()
    return replace(empty_filter, words=words)


def _filter_matching_keys(level: BloomFilter, keys: DataFrame) -> DataFrame:
    def check_keys(chunk: pa.Array) -> list[np.ndarray]:
        return [level.holds(chunk.to_pylist())]

    return (
        with_batch_results(keys, col("key"), lambda: check_keys, "passes boolean")
        .where("passes")
        .select("key")
    )
