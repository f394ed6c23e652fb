"""Jaccard similarity checks for shingle sets, both exact and estimated from bottom-k sketches."""

from bisect import bisect_left
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate
from math import comb

import numpy as np

from wakeline.llm.arrays import isin_sorted


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for linking documents whose word shingle sets have a Jaccard similarity of at least ``percent``.

    Pairs below the threshold are never linked. The false negative rate is at most ``miss_rate`` for pairs exactly at
    the threshold. It drops sharply for more similar pairs, and for sets whose union fits in a single sketch.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 128
    miss_rate: float = 1e-7

    def __post_init__(self):
        if not (
            self.shingle_words >= 1
            and 0 < self.percent <= 100
            and 1 <= self.sketch_size <= 1000
        ):
            raise ValueError(
                "Shingles need a word, percent must be 1 to 100, and sketch_size 1 to 1000"
            )
        if not self.least_shared:
            raise ValueError(
                "The sketches are too small for so low a similarity and miss rate"
            )

    @cached_property
    def _chances(self) -> list[float]:
        """The binomial PMF of the number of values in a full union sketch shared by a pair at the threshold."""
        k, p = self.sketch_size, self.percent / 100
        return [
            comb(k, shared) * p**shared * (1 - p) ** (k - shared)
            for shared in range(k + 1)
        ]

    @cached_property
    def least_shared(self) -> int:
        """The minimum overlap of a linked pair in a full union sketch, ignoring a lower tail of up to ``miss_rate``."""
        return sum(tail <= self.miss_rate for tail in accumulate(self._chances[:-1]))

    def needed_combinations(self, width: int, n_tries: int = 1) -> int:
        """Return how many combinations of ``width`` sketch values are needed for a linked pair to collide on one.

        Two sketches sample the same value with probability equal to their own Jaccard similarity. The ``miss_rate``
        budget left over from the sketch estimate is split evenly across ``n_tries`` such searches.
        """
        shared = np.arange(self.least_shared, self.sketch_size + 1)
        probs = self._chances[self.least_shared :]
        mismatch_probs = 1 - (shared / (2 * self.sketch_size - shared)) ** width
        small_set_mismatch_prob = 1 - (self.percent / 100) ** width
        miss_budget = (
            max(self.miss_rate - sum(self._chances[: self.least_shared]), 0) / n_tries
        )

        def is_within_budget(count: int) -> bool:
            return (
                max(mismatch_probs**count @ probs, small_set_mismatch_prob**count)
                <= miss_budget
            )

        return bisect_left(range(1 << 31), True, lo=1, key=is_within_budget)

    def needed_overlap(self, set_size: int | np.ndarray) -> np.ndarray:
        """Return the minimum number of sketch values that a set of this size must share with any linked set."""
        return np.minimum(self.least_shared, -(-set_size * self.percent // 100))

    def is_likely(self, first: np.ndarray, second: np.ndarray) -> bool:
        """Return whether two sketches share enough of their union sketch (the k smallest values across both)."""
        return bool(self.are_likely(first, second[None], len(second))[0])

    def are_likely(
        self, sketch: np.ndarray, others: np.ndarray, sizes: int | np.ndarray
    ) -> np.ndarray:
        """Apply :meth:`is_likely` to each row of ``others``, padded beyond ``sizes`` with a sentinel not in any set."""
        n_less = np.searchsorted(sketch, others)
        is_shared = sketch.take(n_less, mode="clip") == others
        n_shared = is_shared.cumsum(axis=1)
        in_union_sketch = (
            n_less + np.arange(1, others.shape[1] + 1) - n_shared < self.sketch_size
        )
        return (is_shared & in_union_sketch).sum(axis=1) >= self.needed_overlap(
            len(sketch) + sizes - n_shared[:, -1]
        )

    def is_linked(self, first: np.ndarray, second: np.ndarray) -> bool:
        return bool(
            self.is_reached(
                np.count_nonzero(isin_sorted(first, second)), len(first) + len(second)
            )
        )

    def is_reached(
        self, n_shared: int | np.ndarray, total_size: int | np.ndarray
    ) -> bool | np.ndarray:
        return 100 * n_shared >= self.percent * (total_size - n_shared)
