"""Find similarity edges within candidate clusters (``crowd``): large groups in which every pair is a candidate.

One row per candidate pair would be quadratic. Instead, a cluster is hash-partitioned into blocks, and each task runs
the usual steps on arrays for its tile: sketch overlaps, the union-sketch estimate, and exact Jaccard for the pairs that
pass the estimate. It skips pairs that are already connected and returns one edge per document.

A multi-block cluster is partitioned twice with different salts, which connects its near-duplicates in linear time. Only
the members outside its largest component are then compared with all other members, block by block.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from wakeline.frames import repartition_for_tasks
from wakeline.kernels.graph import label_connected_components
from wakeline.llm.arrays import segment_ids, segment_positions, unpacked
from wakeline.llm.components import find_component_roots, replace_with_roots
from wakeline.llm.similarity import SimilarityConfig
from wakeline.llm.tables import materialise
from wakeline.operators.joins import lookup_join
from wakeline.settings import Setting

# Target documents per block of a cluster. A long document counts once per ``_TYPICAL_SHINGLE_COUNT`` shingles.
BLOCK_DOCUMENTS = Setting("spark.wakeline.llm.blockDocuments", 512)

_TYPICAL_SHINGLE_COUNT = 1024
_COLUMN_BATCH_SIZE = 4096
_TILE_KEYS = ["crowd", "row", "column"]


def _build_shared_postings(
    hashes: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return inverted index postings, as set IDs and value IDs, for the values that occur in more than one set."""
    _, inverse, counts = np.unique(hashes, return_inverse=True, return_counts=True)
    is_shared = (counts > 1)[inverse]
    return (
        segment_ids(sizes)[is_shared],
        (np.cumsum(counts > 1) - 1)[inverse[is_shared]],
    )


def intersection_sizes(hashes: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the matrix of pairwise set intersection sizes. Only off-diagonal entries are meaningful."""
    set_ids, value_ids = _build_shared_postings(hashes, sizes)
    intersections = np.zeros((len(sizes), len(sizes)))
    batch_ids = value_ids // _COLUMN_BATCH_SIZE
    for batch_id in range(batch_ids.max(initial=-1) + 1):
        in_batch = batch_ids == batch_id
        offsets = value_ids[in_batch] % _COLUMN_BATCH_SIZE
        incidence = np.zeros((len(sizes), offsets.max() + 1), np.float32)
        incidence[set_ids[in_batch], offsets] = 1
        intersections += incidence @ incidence.T
    return intersections


class Tile:
    """An in-memory batch of sorted shingle sets and their sketches."""

    def __init__(
        self, hashes: np.ndarray, sizes: np.ndarray, similarity: SimilarityConfig
    ):
        self.sizes = sizes
        self.similarity = similarity
        self.n_retained = np.minimum(sizes, similarity.sketch_size)
        sketch_ranks = np.unique(
            hashes[segment_positions(sizes) < similarity.sketch_size],
            return_inverse=True,
        )[1]
        self.sketches = np.full((len(sizes), similarity.sketch_size), len(sketch_ranks))
        self.sketches[
            segment_ids(self.n_retained), segment_positions(self.n_retained)
        ] = sketch_ranks
        self.overlaps = intersection_sizes(sketch_ranks, self.n_retained).astype(
            np.int32
        )
        set_ids, value_ids = _build_shared_postings(hashes, sizes)
        self.bits = np.zeros(
            (len(sizes), value_ids.max(initial=0) // 64 + 1), np.uint64
        )
        np.bitwise_or.at(
            self.bits, (set_ids, value_ids // 64), (1 << value_ids % 64).view(np.uint64)
        )

    def links(self) -> Iterator[tuple[int, int]]:
        """Yield the edges of a spanning forest of the similarity graph, using breadth-first search."""
        min_overlap = self.similarity.needed_overlap(self.sizes)
        unvisited = np.ones(len(self.sizes), bool)
        for start in range(len(self.sizes)):
            queue, unvisited[start] = [start] * int(unvisited[start]), False
            for pivot in queue:
                candidates = np.flatnonzero(
                    unvisited
                    & (
                        self.overlaps[pivot]
                        >= np.maximum(min_overlap, min_overlap[pivot])
                    )
                )
                neighbours = (
                    self.verified(pivot, self.likely(pivot, candidates)).tolist()
                    if len(candidates)
                    else []
                )
                unvisited[neighbours] = False
                queue += neighbours
                yield from ((pivot, neighbour) for neighbour in neighbours)

    def likely(self, pivot: int, candidates: np.ndarray) -> np.ndarray:
        """Return the candidates that pass the union-sketch estimate.

        Most pass on a lower bound that assumes the union sketch dropped only shared values, and skip the full estimate.
        """
        overlaps = self.overlaps[pivot, candidates]
        union_sizes = self.n_retained[pivot] + self.n_retained[candidates] - overlaps
        n_dropped = np.maximum(union_sizes - self.similarity.sketch_size, 0)
        passes = overlaps - n_dropped >= self.similarity.needed_overlap(union_sizes)
        borderline = candidates[~passes]
        pivot_sketch = self.sketches[pivot, : self.n_retained[pivot]]
        passes[~passes] = self.similarity.are_likely(
            pivot_sketch, self.sketches[borderline], self.n_retained[borderline]
        )
        return candidates[passes]

    def verified(self, pivot: int, candidates: np.ndarray) -> np.ndarray:
        n_shared = np.bitwise_count(self.bits[candidates] & self.bits[pivot]).sum(
            axis=1, dtype=np.int64
        )
        return candidates[
            self.similarity.is_reached(
                n_shared, self.sizes[pivot] + self.sizes[candidates]
            )
        ]


def find_roots_with_clusters(
    members: DataFrame, extra_edges: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return the component roots over ``extra_edges`` and the edges found within each candidate cluster.

    ``members`` has the columns ``node``, ``crowd`` (the cluster ID), ``n_shingles`` and the packed ``shingles``.
    """
    column_counts = materialise(_count_blocks(members, "n_columns"))
    members = lookup_join(members, column_counts, ["crowd"])
    salted = members.withColumn("row", _explode_block_ids(least("n_columns", lit(2))))
    salted = salted.withColumn("column", pmod(xxhash64("node", "row"), "n_columns"))
    roots = find_component_roots(
        _find_edges_in_tiles(salted, similarity).union(extra_edges)
    )
    if column_counts.where(col("n_columns") > 1).isEmpty():
        return roots

    labelled = replace_with_roots(
        members.where(col("n_columns") > 1).withColumn("root", col("node")),
        "root",
        roots,
    )
    component_sizes = labelled.groupBy("crowd", "root").count().groupBy("crowd")
    largest = component_sizes.agg(
        max_by("root", struct("count", "root")).alias("largest")
    )
    remaining = materialise(
        lookup_join(labelled, largest, ["crowd"])
        .where("root != largest")
        .select(members.columns)
    )
    row_counts = materialise(_count_blocks(remaining, "n_rows"))
    left = lookup_join(remaining, row_counts, ["crowd"]).withColumn(
        "column", _explode_block_ids(col("n_columns"))
    )
    right = lookup_join(members, row_counts, ["crowd"], "inner").withColumn(
        "row", _explode_block_ids(col("n_rows"))
    )
    tiles = left.withColumn("row", pmod(xxhash64("node"), "n_rows")).unionByName(
        right.withColumn("column", pmod(xxhash64("node"), "n_columns"))
    )
    return find_component_roots(_find_edges_in_tiles(tiles, similarity).union(roots))


def _count_blocks(members: DataFrame, output_column: str) -> DataFrame:
    weight = greatest(col("n_shingles") / _TYPICAL_SHINGLE_COUNT, lit(1))
    return members.groupBy("crowd").agg(
        ceil(F.sum(weight) / BLOCK_DOCUMENTS.of(members.sparkSession)).alias(
            output_column
        )
    )


def _explode_block_ids(n_blocks: Column) -> Column:
    return explode(sequence(lit(0), n_blocks - 1))


def _find_edges_in_tiles(members: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def find_tile_edges(tile: pa.Table) -> pa.Table:
        edges = np.fromiter(
            Tile(*unpacked(tile["shingles"], np.uint64), similarity).links(),
            (np.int64, 2),
        )
        return pa.table(
            label_connected_components(*tile["node"].to_numpy()[edges.T]),
            ["node", "root"],
        )

    tiles = repartition_for_tasks(
        members.select(*_TILE_KEYS, "node", "shingles"), *_TILE_KEYS
    ).groupBy(*_TILE_KEYS)
    return tiles.applyInArrow(find_tile_edges, "node long, root long")
