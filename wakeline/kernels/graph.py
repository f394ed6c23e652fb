"""Connected components and shortest paths for graphs that fit in a single task."""

import heapq
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np


def label_connected_components(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct nodes of an edge list and, for each, the smallest node in its connected component."""
    nodes, edges = np.unique(np.concatenate((src, dst)), return_inverse=True)
    edges = edges.reshape(2, -1)
    parent = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
    return nodes, nodes[parent]


def relax_shortest_paths[Node](
    costs: dict[Node, int],
    sources: Iterable[Node],
    edges: Iterable[tuple[Node, Node, int]],
) -> Iterator[tuple[Node, int]]:
    """Run Dijkstra's algorithm from sources with known ``costs``, yielding them and each node whose cost improves."""
    adjacency = defaultdict(list)
    for src, dst, weight in edges:
        adjacency[src].append((dst, weight))
    heap = sorted((costs[node], node) for node in sources)
    while heap:
        path_cost, node = heapq.heappop(heap)
        if path_cost > costs[node]:
            continue
        yield node, path_cost
        for dst, weight in adjacency[node]:
            if path_cost + weight < costs.get(dst, math.inf):
                costs[dst] = path_cost + weight
                heapq.heappush(heap, (costs[dst], dst))
