"""LSH band keys that combine several sketch values, and so stay selective even when each value is common.

A page built from boilerplate shares each of its values with many pages, but shares several at once only with similar
pages. A MinHash permutes the value space and takes the sketch's minimum, so two sketches collide with probability equal
to their Jaccard similarity. A combination (an LSH band) is a fixed sequence of such MinHashes.
"""

import numpy as np

from wakeline.llm.arrays import segment_offsets
from wakeline.llm.similarity import SimilarityConfig

_WIDTHS = (3, 5, 7)
_MAX_COMBINATIONS = 2048
# Fibonacci hashing constant (odd, near 2 ** 64 / golden ratio) that mixes each MinHash across the bits of a key.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class SketchCombinations:
    """A fixed set of ``count`` combinations of ``width`` MinHashes each, applied to every sketch."""

    def __init__(self, count: int, width: int):
        # The values are already hashes, so multiplying by an odd number is a sufficient permutation.
        self.orders = (
            np.random.default_rng(width).integers(
                1 << 32, size=(count, width), dtype=np.uint32
            )
            | 1
        )

    def keys(self, values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Return 64-bit keys with one row per sketch and one column per combination. Sketches must be non-empty."""
        low_bits = values.astype(np.uint32)
        starts = segment_offsets(sizes)[:-1]
        keys = np.zeros((len(self.orders), len(sizes)), np.uint64)
        for band_keys, multipliers in zip(keys, self.orders):
            for multiplier in multipliers:
                band_keys += np.minimum.reduceat(low_bits * multiplier, starts)
                band_keys *= _HASH_MULTIPLIER
        return keys.view(np.int64).T


def plan_combinations(similarity: SimilarityConfig) -> list[SketchCombinations]:
    """Return combination sets of increasing width, each sized for the miss rate. Skip widths that need too many."""
    counts = {
        width: similarity.needed_combinations(width, len(_WIDTHS)) for width in _WIDTHS
    }
    return [
        SketchCombinations(count, width)
        for width, count in counts.items()
        if count <= _MAX_COMBINATIONS
    ]
