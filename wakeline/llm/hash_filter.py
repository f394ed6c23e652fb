"""A Bloom filter for 64-bit hashes, with a size cap so that it can be broadcast.

The filter is only an optimisation. Over capacity, its false positive rate rises until every hash passes.
"""

from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, col, expr

from wakeline.settings import BROADCAST_BYTES

_HASHES_PER_WORD = 2
# The low bits of a hash select a word, and the six bits at each of these offsets select a bit within that word.
_PROBE_SHIFTS = (40, 46, 52)


@dataclass(frozen=True)
class HashFilter:
    words: np.ndarray = field(repr=False)

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        signed_hashes = hashes.view(np.int64)
        masks = np.bitwise_or.reduce(
            [1 << (signed_hashes >> shift & 63) for shift in _PROBE_SHIFTS]
        )
        return self.words[signed_hashes & (len(self.words) - 1)] & masks == masks


def build_hash_filter(hashes: DataFrame, n_hashes: int) -> HashFilter:
    """Build a Bloom filter from a single column of hashes. Its words and their indices fit in ``broadcastBytes``."""
    max_words = 1 << max(0, BROADCAST_BYTES.of(hashes.sparkSession).bit_length() - 5)
    words = np.zeros(
        min(max_words, 1 << (n_hashes // _HASHES_PER_WORD).bit_length()), np.int64
    )
    mask = expr(
        " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {shift}) & 63))"
            for shift in _PROBE_SHIFTS
        )
    )
    by_word = hashes.toDF("hash").groupBy(col("hash").bitwiseAND(len(words) - 1))
    indices, bits = by_word.agg(bit_or(mask)).toArrow().columns
    words[indices.to_numpy()] = bits.to_numpy()
    return HashFilter(words)
