"""Exact near-duplicate detection for embeddings by cosine similarity, using int8 quantisation to prune pairs.

Identical vectors are collapsed into one node, and nodes are hash-partitioned into tiles. A unit vector u is stored as
``scale * codes`` with int8 codes, plus ``error``, the norm of the residual. By the Cauchy-Schwarz inequality

    u . v  <=  scale_u * scale_v * (codes_u . codes_v) + (1 + error_u) * (1 + error_v) - 1.

Every pair of tiles is multiplied using only the codes. Full vectors are fetched only where this upper bound reaches
the threshold, and only those candidate pairs are verified in double precision. Each task returns edge counts and one
edge per vector instead of all matching pairs, so a large near-duplicate cluster emits at most one row per vector.

There are no false negatives, but compute cost is quadratic in the number of distinct vectors.
"""

from collections.abc import Iterator
from math import ceil, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    exists,
    explode,
    first,
    forall,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
    zeroifnull,
)

from wakeline.frames import get_parallelism, repartition_for_tasks
from wakeline.kernels.graph import label_connected_components
from wakeline.llm.components import find_component_roots, min_by_component
from wakeline.llm.tables import column, materialise, materialise_with_row_ids
from wakeline.operators.joins import lookup_join

_TILE_COMPONENTS = 2 << 20
_TILE_PAIRS_PER_TASK = 2
# Block of a tile pair's dot products held in memory at a time, sized to fit in the CPU cache.
_BLOCK_ROWS, _BLOCK_COLUMNS = 256, 2048
_WORKING_CELLS = _BLOCK_ROWS * _BLOCK_COLUMNS
# Allows for single-precision rounding error in the scales, which is below 3e-7.
_ROUNDING_TOLERANCE = 1e-6
_TILE_PAIR_KEYS = ["width", "low", "high"]


class QuantisedVectors(NamedTuple):
    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray


def quantise(vectors: np.ndarray) -> QuantisedVectors:
    """Normalise each row to unit length and quantise it to int8. Rows must be non-zero."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scales = np.abs(unit_vectors).max(axis=1) / 127
    codes = np.rint(unit_vectors / scales[:, None])
    return QuantisedVectors(
        codes.astype(np.int8),
        scales,
        np.linalg.norm(unit_vectors - codes * scales[:, None], axis=1),
    )


def iter_candidate_pairs(
    left: QuantisedVectors, right: QuantisedVectors, threshold: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of row indices for all pairs whose cosine similarity may reach the threshold.

    If ``left`` and ``right`` are the same tile, each pair is yielded only once.
    """
    # BLAS needs floats, so use a float type that represents the integer dot products of int8 codes exactly.
    dtype = np.float32 if left.codes.shape[1] * 127**2 < 2**24 else np.float64
    cutoff = 1 + threshold - _ROUNDING_TOLERANCE
    for col_start in range(0, len(right.codes), _BLOCK_COLUMNS):
        codes, scales, errors = (
            values[col_start : col_start + _BLOCK_COLUMNS] for values in right
        )
        codes = codes.astype(dtype).T
        scales = scales.astype(dtype)
        n_rows = col_start + len(scales) if left is right else len(left.codes)
        for row_start in range(0, n_rows, _BLOCK_ROWS):
            block_rows = np.arange(row_start, min(row_start + _BLOCK_ROWS, n_rows))
            products = left.codes[block_rows].astype(dtype) @ codes
            products *= scales
            if left is right and block_rows[-1] >= col_start:
                products[block_rows[:, None] >= col_start + np.arange(len(scales))] = (
                    -np.inf
                )
            left_scales = left.scales[block_rows]
            error_factors = 1 + left.errors[block_rows]
            candidate_rows = np.flatnonzero(
                products.max(axis=1) * left_scales + error_factors * (1 + errors.max())
                >= cutoff
            )
            upper_bounds = products[candidate_rows] * left_scales[
                candidate_rows, None
            ] + np.outer(error_factors[candidate_rows], 1 + errors)
            row_indices, col_indices = np.nonzero(upper_bounds >= cutoff)
            if len(row_indices):
                yield block_rows[candidate_rows[row_indices]], col_start + col_indices


def group_similar_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    tile_rows: int = 32_768,
) -> DataFrame:
    """Cluster near-duplicates, returning one row per vector with its id, ``n_links``, ``component_id`` and ``kept``.

    Two rows are linked if their cosine similarity is at least ``threshold``. ``n_links`` counts a row's direct links,
    including exact duplicates. ``component_id`` is the minimum id in the row's connected component, and is null only
    if every id in the component is null. ``kept`` is true if ``component_id`` is the row's own id. Vectors that are
    null, empty or zero, or contain a null or non-finite element, have no links. Vectors of different dimensions are
    never linked.

    Quantised codes are shuffled once per tile, so tiles are as large as ``tile_rows``, task memory and full core
    utilisation allow. Tile size does not affect the result.
    """
    if not -1 <= threshold <= 1 or tile_rows < 1:
        raise ValueError("The threshold must be -1 to 1, and a tile needs a row")
    vector = column(vector_column)
    digest = when(
        _is_finite_nonzero(vector),
        array(*[xxhash64(lit(seed), vector) for seed in range(2)]),
    )
    rows = vectors.select(
        column(id_column).alias("id"), vector.alias("vector"), digest.alias("digest")
    )
    by_digest = rows.where(isnotnull("digest")).groupBy("digest")
    nodes = by_digest.agg(
        F.min("id").alias("id"),
        count("*").alias("copies"),
        first("vector").alias("vector"),
    )
    nodes = materialise_with_row_ids(
        nodes.withColumn("width", size("vector").cast("long")), "node"
    )

    n_nodes, n_elements = nodes.agg(count("*"), zeroifnull(F.sum("width"))).first()
    tiles_for_parallelism = min(
        n_nodes / _BLOCK_COLUMNS,
        sqrt(2 * _TILE_PAIRS_PER_TASK * get_parallelism(vectors.sparkSession)),
    )
    n_tiles = ceil(
        max(
            1, tiles_for_parallelism, n_nodes / tile_rows, n_elements / _TILE_COMPONENTS
        )
    )
    tiled_nodes = nodes.select(
        "node",
        "copies",
        "vector",
        "width",
        pmod(col("digest")[0], n_tiles).alias("tile"),
    )
    edges = materialise(
        _find_edges(
            _find_candidate_nodes(tiled_nodes, n_tiles, threshold).join(
                tiled_nodes, ["node", "width"]
            ),
            threshold,
        )
    )

    degrees = edges.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    linked_nodes = degrees.join(
        min_by_component(
            nodes, "id", find_component_roots(edges.select("node", "root"))
        ),
        "node",
    )
    n_links = (col("copies") - 1 + zeroifnull("n_links")).alias("n_links")
    assignments = nodes.join(linked_nodes, "node", "left").select(
        "digest", n_links, coalesce("least", "id").alias("first")
    )
    component_id = coalesce("first", "id")
    return lookup_join(
        rows.drop("vector"),
        materialise(assignments.where(col("n_links") > 0)),
        ["digest"],
    ).select(
        col("id").alias(id_column),
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def _is_finite_nonzero(vector: Column) -> Column:
    # Spark orders NaN above infinity, and a null element makes the result null.
    return forall(vector, lambda value: F.abs(value) < float("inf")) & exists(
        vector, lambda value: value != 0
    )


def _to_scaled_matrix(rows: pa.Table) -> np.ndarray:
    """Return the vectors as a float64 matrix, scaling each losslessly by a power of two so squares cannot overflow."""
    values = (
        rows["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(rows), -1)
    )
    return np.ldexp(values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1])


def _find_candidate_nodes(
    tiled_nodes: DataFrame, n_tiles: int, threshold: float
) -> DataFrame:
    """Return the nodes that may have an edge in each tile pair. Only codes, scales and errors are shuffled."""

    def serialise_tile(rows: pa.Table) -> pa.Table:
        fields = {
            "nodes": rows["node"].to_numpy(),
            **quantise(_to_scaled_matrix(rows))._asdict(),
        }
        binary_columns = {name: [values.tobytes()] for name, values in fields.items()}
        return pa.table(
            {"width": rows["width"][:1], "tile": rows["tile"][:1], **binary_columns}
        )

    def deserialise_tile(tile: dict) -> tuple[np.ndarray, np.ndarray, QuantisedVectors]:
        nodes = np.frombuffer(tile["nodes"], np.int64)
        codes = np.frombuffer(tile["codes"], np.int8)
        scales = np.frombuffer(tile["scales"])
        errors = np.frombuffer(tile["errors"])
        return (
            nodes,
            np.zeros(len(nodes), bool),
            QuantisedVectors(codes.reshape(len(nodes), -1), scales, errors),
        )

    def find_candidates(key: tuple, tile_pair: pa.Table) -> pa.Table:
        nodes, is_candidate, tiles = zip(*map(deserialise_tile, tile_pair.to_pylist()))
        # A group has a single tile for a self-comparison, but also when the other tile has no vector of this width.
        if len(tiles) == 2 or key[1] == key[2]:
            for left_indices, right_indices in iter_candidate_pairs(
                tiles[0], tiles[-1], threshold
            ):
                is_candidate[0][left_indices] = is_candidate[-1][right_indices] = True
        candidates = np.concatenate(nodes)[np.concatenate(is_candidate)]
        return pa.table(
            [*[pa.repeat(value, len(candidates)) for value in key], candidates],
            [*_TILE_PAIR_KEYS, "node"],
        )

    tile_schema = "width long, tile long, nodes binary, codes binary, scales binary, errors binary"
    tiles = (
        tiled_nodes.drop("copies")
        .groupBy("width", "tile")
        .applyInArrow(serialise_tile, tile_schema)
    )
    paired_tiles = tiles.withColumn(
        "other", explode(sequence(lit(0), lit(n_tiles - 1)))
    )
    paired_tiles = paired_tiles.withColumns(
        {"low": least("tile", "other"), "high": greatest("tile", "other")}
    )
    by_tile_pair = repartition_for_tasks(paired_tiles, *_TILE_PAIR_KEYS).groupBy(
        *_TILE_PAIR_KEYS
    )
    return by_tile_pair.applyInArrow(
        find_candidates, "width long, low long, high long, node long"
    )


def _find_edges(candidates: DataFrame, threshold: float) -> DataFrame:
    """For each tile pair, return each linked ``node`` with its link count and ``root``, the minimum reachable node."""

    def verify_candidates(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("node")
        vectors = _to_scaled_matrix(rows)
        nodes = rows["node"].to_numpy()
        copies = rows["copies"].to_numpy()
        norms = np.linalg.norm(vectors, axis=1)
        tiles = rows["tile"].to_numpy()
        indices_by_tile = [np.flatnonzero(tiles == tile) for tile in np.unique(tiles)]
        quantised_tiles = [quantise(vectors[indices]) for indices in indices_by_tile]
        n_links = np.zeros(len(rows), np.int64)
        roots = np.arange(len(rows))
        for left_indices, right_indices in iter_candidate_pairs(
            quantised_tiles[0], quantised_tiles[-1], threshold
        ):
            pairs = np.stack(
                (indices_by_tile[0][left_indices], indices_by_tile[-1][right_indices])
            )
            batches = np.array_split(
                pairs,
                1 + len(left_indices) * vectors.shape[1] // _WORKING_CELLS,
                axis=1,
            )
            dot_products = np.concatenate(
                [np.einsum("ij,ij->i", vectors[a], vectors[b]) for a, b in batches]
            )
            pairs = pairs[:, dot_products / norms[pairs].prod(axis=0) >= threshold]
            np.add.at(n_links, pairs.ravel(), copies[pairs[::-1].ravel()])
            roots = label_connected_components(
                np.append(np.arange(len(rows)), pairs[0]), np.append(roots, pairs[1])
            )[1]
        has_links = n_links > 0
        return pa.table(
            {
                "node": nodes[has_links],
                "root": nodes[roots[has_links]],
                "n_links": n_links[has_links],
            }
        )

    by_tile_pair = repartition_for_tasks(candidates, *_TILE_PAIR_KEYS).groupBy(
        *_TILE_PAIR_KEYS
    )
    return by_tile_pair.applyInArrow(
        verify_candidates, "node long, root long, n_links long"
    )
