import math
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpus import (
    reference_connected_components,
    min_id,
    table,
    with_clashing_columns,
)
from wakeline.llm.embedding_dedup import (
    group_similar_vectors,
    iter_candidate_pairs,
    quantise,
)

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def make_edge_case_rows() -> list[tuple]:
    rng = np.random.default_rng(1)
    centre = rng.normal(size=16)
    vectors = [
        *rng.normal(size=(80, 16)).tolist(),
        *(centre + rng.normal(scale=0.2, size=(90, 16))).tolist(),
        *[centre.tolist()] * 30,
        *[(centre * scale).tolist() for scale in (-1, 1e300, 1e-300)],
        *[[math.cos(0.3 * step), math.sin(0.3 * step)] for step in range(12)],
        *[
            [cosine, sign * math.sqrt(1 - cosine**2), 0]
            for cosine, sign in ((1, 1), (0.9500001, 1), (0.9499999, -1))
        ],
        *[None, [], [0.0, 0.0], [1.0, None], [1.0, math.nan], [-math.inf, 0.0]] * 2,
    ]
    rows = list(enumerate(reversed(vectors)))
    return [*rows, rows[-1], (None, vectors[1]), (None, [1.0] * 5), (20, [2.0] * 7)]


def brute_force(rows: list[tuple]) -> Counter:
    def normalise(vector: list | None) -> list[float]:
        if (
            not vector
            or None in vector
            or not all(map(math.isfinite, vector))
            or not any(vector)
        ):
            return []
        return [value / math.hypot(*vector) for value in vector]

    unit_vectors = [normalise(vector) for _, vector in rows]
    pairs = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if len(unit_vectors[a]) == len(unit_vectors[b])
    ]
    edges = [
        (a, b)
        for a, b in pairs
        if math.sumprod(unit_vectors[a], unit_vectors[b]) >= 0.95
    ]
    degrees = Counter(node for edge in edges for node in edge)
    group_ids = [
        min_id(rows[member][0] for member in group)
        for group in reference_connected_components(len(rows), edges)
    ]
    return Counter(
        (row[0], degrees[i], group_ids[i], row[0] == group_ids[i])
        for i, row in enumerate(rows)
    )


@pytest.mark.parametrize("tile_rows", [4096, 25])
def test_degrees_and_groups_match_brute_force(spark, tile_rows):
    rows = make_edge_case_rows()
    grouped = group_similar_vectors(
        with_clashing_columns(table(spark, rows, VECTORS_SCHEMA), "vector"),
        tile_rows=tile_rows,
    )
    assert Counter(map(tuple, grouped.collect())) == brute_force(rows)


@pytest.mark.parametrize("width", [3, 64, 1500])
def test_candidate_pairs_have_full_recall_and_few_false_positives(width):
    rng = np.random.default_rng(width)
    vectors = rng.normal(size=width) + rng.normal(size=(300, width)) * rng.uniform(
        0, 0.6, size=(300, 1)
    )
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    tile = quantise(vectors)
    cosines = np.triu(unit_vectors @ unit_vectors.T, 1)
    is_candidate = np.zeros((300, 300), bool)
    for pairs in iter_candidate_pairs(tile, tile, 0.95):
        is_candidate[pairs] = True
    assert tile.codes.dtype == np.int8
    assert (
        is_candidate[cosines >= 0.95].all()
        and 0.91 < cosines[is_candidate].min() < 0.95
    )


def test_large_tiles_yield_each_pair_once():
    vectors = np.random.default_rng(2).normal(size=(4_500, 6))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    tile = quantise(vectors)
    same_tile_pairs, cross_tile_pairs = (
        [
            pair
            for batch in iter_candidate_pairs(tile, other, 0.95)
            for pair in zip(*batch)
        ]
        for other in (tile, quantise(vectors))
    )
    assert sorted(same_tile_pairs) == sorted(
        (a, b) for a, b in cross_tile_pairs if a < b
    )
    assert set(cross_tile_pairs) >= set(
        zip(*np.nonzero(unit_vectors @ unit_vectors.T >= 0.95))
    )


def test_handles_empty_input(spark):
    assert group_similar_vectors(table(spark, [], VECTORS_SCHEMA)).collect() == []
