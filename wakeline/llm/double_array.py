"""A double-array trie (Aoe, 1989) with vectorised construction and traversal.

Each node is identified by its slot index. The child of ``node`` for symbol ``code`` is at slot ``base[node] + code``,
and exists if ``check`` equals ``node`` at that slot. Paths are passed as a flat array of codes plus their lengths.
"""

from collections.abc import Iterator

import numpy as np

from wakeline.llm.arrays import segment_offsets

ROOT, FREE = 0, -1

_TRIAL_OFFSETS = np.arange(32)[:, None]


def _iter_depths(lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each depth, yield the indices of the paths that reach it and the positions of their codes."""
    paths = np.arange(len(lengths))
    starts = segment_offsets(lengths)
    for depth in range(lengths.max(initial=0)):
        paths = paths[lengths[paths] > depth]
        yield paths, starts[paths] + depth


class DoubleArrayTrie:
    """A trie over dense, zero-based symbol codes. ``levels`` lists the nodes at each depth below the root."""

    def __init__(self, codes: np.ndarray, lengths: np.ndarray):
        self.base = np.zeros(1, np.int64)
        self.check = np.full(1, ROOT, np.int64)
        self.levels: list[np.ndarray] = []
        self._cursor = 1
        n_codes = int(codes.max(initial=0)) + 1
        current_nodes = np.full(len(lengths), ROOT, np.int64)
        for paths, positions in _iter_depths(lengths):
            parents, labels = np.divmod(
                np.unique(current_nodes[paths] * n_codes + codes[positions]), n_codes
            )
            self._add_level(parents, labels)
            current_nodes[paths] = self.base[current_nodes[paths]] + codes[positions]

    def walk(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the node reached after each code of each path, or ``FREE`` from the first missing edge onwards."""
        visited = np.empty(len(codes), np.int64)
        current_nodes = np.full(len(lengths), ROOT, np.int64)
        for paths, positions in _iter_depths(lengths):
            parents = current_nodes[paths]
            slots = self.base[parents] + codes[positions]
            in_bounds = (parents != FREE) & (slots > ROOT) & (slots < len(self.check))
            exists = in_bounds & (self.check.take(slots, mode="clip") == parents)
            visited[positions] = current_nodes[paths] = np.where(exists, slots, FREE)
        return visited

    def tally(self, nodes: np.ndarray, weights: np.ndarray | int = 1) -> np.ndarray:
        """Sum ``weights`` by node, returning one total per slot."""
        sums = np.zeros(len(self.check), np.int64)
        np.add.at(sums, nodes, weights)
        return sums

    def subtree_sums(self, values: np.ndarray) -> np.ndarray:
        """Return, for each slot, the sum of its own value and the values of all its descendants."""
        sums = values.astype(np.int64)
        for level in reversed(self.levels):
            np.add.at(sums, self.check[level], sums[level])
        return sums

    def _add_level(self, parents: np.ndarray, labels: np.ndarray) -> None:
        """Insert sorted edges: the largest sibling groups first, then single children, which fit any free slot."""
        _, offsets, sizes = np.unique(parents, return_index=True, return_counts=True)
        for size, offset in sorted(
            zip(sizes[sizes > 1].tolist(), offsets[sizes > 1].tolist()), reverse=True
        ):
            child_labels = labels[offset : offset + size]
            start = self._first_fit(child_labels - child_labels[0])
            self.base[parents[offset]] = start - child_labels[0]
            self.check[start - child_labels[0] + child_labels] = parents[offset]
        single_edges = offsets[sizes == 1]
        self._reserve(np.count_nonzero(self.check != FREE) + len(single_edges))
        free_slots = np.flatnonzero(self.check == FREE)[: len(single_edges)]
        self.base[parents[single_edges]], self.check[free_slots] = (
            free_slots - labels[single_edges],
            parents[single_edges],
        )
        self.levels.append(self.base[parents] + labels)

    def _first_fit(self, offsets: np.ndarray) -> int:
        """Find a start slot where all ``offsets`` are free, resuming from the last result with a doubling stride."""
        stride = len(_TRIAL_OFFSETS)
        while True:
            self._reserve(self._cursor + len(_TRIAL_OFFSETS) + offsets[-1])
            fits = (self.check[self._cursor + _TRIAL_OFFSETS + offsets] == FREE).all(
                axis=1
            )
            if fits.any():
                self._cursor += int(fits.argmax())
                return self._cursor
            self._cursor, stride = self._cursor + stride, 2 * stride

    def _reserve(self, size: int) -> None:
        if size > len(self.check):
            pad_width = (0, max(size, 2 * len(self.check)) - len(self.check))
            self.base, self.check = np.pad(self.base, pad_width), np.pad(
                self.check, pad_width, constant_values=FREE
            )
