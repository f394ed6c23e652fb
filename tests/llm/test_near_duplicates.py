from collections import Counter
from itertools import combinations
from math import comb

import numpy as np
import pytest

from tests.llm.corpus import (
    apply_random_edits,
    reference_connected_components,
    preserves_conflicting_columns,
    min_id,
    generate_text,
    shingles_of,
    table,
    with_clashing_columns,
    split_words,
)
from wakeline.llm import near_duplicates
from wakeline.llm.combinations import SketchCombinations, plan_combinations
from wakeline.llm.counting import BLOCK_BYTES
from wakeline.llm.crowds import BLOCK_DOCUMENTS, Tile, intersection_sizes
from wakeline.llm.near_duplicates import (
    MAX_LIST_OUTLIERS,
    SimilarityConfig,
    drop_near_duplicates,
    group_near_duplicates,
)


def numbered(prefix: str, start: int, end: int) -> str:
    return " ".join(f"{prefix}{index}" for index in range(start, end))


def make_edge_case_rows() -> list[tuple]:
    original = generate_text(1, 300)
    passage = generate_text(2, 80)
    long_text = generate_text(3, 60_000)
    texts = [
        *[apply_random_edits(original, seed, seed % 24) for seed in range(60)],
        *[original.upper()] * 20,
        *[f"{generate_text(100 + seed, 2 * seed)} {passage}" for seed in range(25)],
        *[numbered("chain", 15 * step, 15 * step + 200) for step in range(12)],
        *(numbered("edge", 0, end) for end in (401, 501)),
        *(numbered("short", 0, end) for end in (400, 501)),
        *(numbered("tiny", 0, end) for end in (5, 6)),
        *(
            long_text,
            apply_random_edits(long_text, 5, 900),
            long_text[: len(long_text) // 2],
        ),
        *(
            None,
            None,
            "",
            " \n\t",
            "One",
            "one ",
            "É",
            "é",
            "a\xa0b",
            "a b",
            "a b a b a b",
            "b a b",
        ),
    ]
    rows = list(enumerate(reversed(texts)))
    return [
        *rows,
        rows[40],
        (None, passage),
        (None, generate_text(4, 30)),
        (30, generate_text(5, 30)),
    ]


def make_templated_pages(count: int, n_variants: int = 0) -> list[tuple]:
    """Build pages with one of 12 boilerplate paragraphs in each of 12 slots, plus variants differing in 1-2 slots."""
    paragraphs = [
        [generate_text(1000 + 12 * slot + choice, 30) for choice in range(12)]
        for slot in range(12)
    ]
    choices = np.random.default_rng(3).integers(12, size=(count, 12))
    variants = (
        choices[:n_variants] + (np.arange(12) <= np.arange(n_variants)[:, None] % 2)
    ) % 12
    return list(
        enumerate(
            " ".join(map(list.__getitem__, paragraphs, page))
            for page in [*choices, *variants]
        )
    )


@pytest.fixture
def results_of(monkeypatch):
    """Spy on a function in `near_duplicates` and record the DataFrames it returns."""

    def spy(name: str) -> list:
        results = []
        original_func = getattr(near_duplicates, name)
        monkeypatch.setattr(
            near_duplicates,
            name,
            lambda *args: results.append(original_func(*args)) or results[-1],
        )
        return results

    return spy


def brute_force(rows: list[tuple], width: int) -> Counter:
    sets = [shingles_of(split_words(text), width) for _, text in rows]

    def is_near_duplicate(a: set, b: set) -> bool:
        n_shared = len(a & b)
        return n_shared > 0 and 100 * n_shared >= 80 * (len(a) + len(b) - n_shared)

    groups = reference_connected_components(
        len(rows),
        [
            (a, b)
            for a, b in combinations(range(len(rows)), 2)
            if is_near_duplicate(sets[a], sets[b])
        ],
    )
    group_ids = [min_id(rows[member][0] for member in group) for group in groups]
    return Counter(
        (row[0], len(shingles), group_id, row[0] == group_id)
        for row, shingles, group_id in zip(rows, sets, group_ids)
    )


def test_groups_match_brute_force_with_small_blocks_and_no_broadcast(
    spark, configure, as_if_large
):
    configure(BLOCK_BYTES.name, 8_000)
    configure(BLOCK_DOCUMENTS.name, 4)
    rows = make_edge_case_rows()
    grouped = group_near_duplicates(
        with_clashing_columns(table(spark, rows)), SimilarityConfig(shingle_words=2)
    )
    assert Counter(map(tuple, grouped.collect())) == brute_force(rows, 2)


def test_drop_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [*make_edge_case_rows(), *[(900, generate_text(6, 40))] * 3]
    deduplicated = drop_near_duplicates(
        with_clashing_columns(table(spark, rows), "kept")
    ).collect()
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        key[0] for key in brute_force(rows, 5) if key[3]
    )
    assert preserves_conflicting_columns(deduplicated, "kept")


def test_templated_pages_yield_few_candidate_pairs_without_missing_duplicates(
    spark, results_of
):
    rows = make_templated_pages(500, n_variants=60)
    posting_lists = results_of("_mixed_lists")
    candidate_pairs = results_of("_meetings_across_crowds")
    grouped = group_near_duplicates(
        table(spark, rows), SimilarityConfig(shingle_words=2)
    ).collect()
    assert (
        Counter(map(tuple, grouped)) == brute_force(rows, 2)
        and sum(not row.kept for row in grouped) == 30
    )
    n_single_hash_pairs = sum(
        comb(row.n_outsiders + 1, 2) for row in posting_lists[0].collect()
    )
    assert candidate_pairs[0].count() < n_single_hash_pairs / 10


def test_oversized_posting_lists_are_paired_after_final_reindex(
    spark, configure, as_if_large, results_of
):
    configure(MAX_LIST_OUTLIERS.name, 0)
    rows = make_edge_case_rows()
    reindex_results = results_of("_listed_again")
    grouped = group_near_duplicates(
        table(spark, rows), SimilarityConfig(shingle_words=2)
    )
    assert (
        Counter(map(tuple, grouped.collect())) == brute_force(rows, 2)
        and len(reindex_results) == 3
    )


def test_full_sets_are_fetched_only_for_pairs_passing_sketch_filter(spark, results_of):
    partial_matches = [
        numbered(f"half{pair}_", start, start + 900)
        for pair in range(20)
        for start in (0, 350)
    ]
    rows = list(
        enumerate(
            [numbered("close", 0, 900), numbered("close", 10, 910), *partial_matches]
        )
    )
    overlapping = results_of("_overlapping")
    fetched = results_of("_full_sets")
    assert [
        row.doc_id
        for row in group_near_duplicates(table(spark, rows)).where("not kept").collect()
    ] == [1]
    assert overlapping[-1].count() > 1 and fetched[0].count() == 2


@pytest.mark.parametrize("width", [3, 5, 7])
@pytest.mark.parametrize("size", [5, 140, 1000])
def test_combinations_stay_within_miss_rate_at_threshold(size, width):
    # A subset is the worst case, because the two sketches then differ the most.
    config = SimilarityConfig(miss_rate=0.05)
    rng = np.random.default_rng(size)
    n_pairs = 2000
    sketch_combinations = SketchCombinations(config.needed_combinations(width), width)
    values = rng.integers(2**63, size=(n_pairs, size), dtype=np.uint64)
    sketches = [
        np.sort(sets)[:, : config.sketch_size]
        for sets in (values, values[:, size // 5 :])
    ]
    left_keys, right_keys = (
        sketch_combinations.keys(side.ravel(), np.full(*side.shape))
        for side in sketches
    )
    is_found = (left_keys == right_keys).any(axis=1) & list(
        map(config.is_likely, *sketches)
    )
    assert is_found.mean() >= 1 - config.miss_rate
    assert not np.isin(left_keys[::2], right_keys[1::2]).any()


@pytest.mark.parametrize(
    ("percent", "widths"), [(100, [3, 5, 7]), (80, [3, 5, 7]), (50, [3]), (30, [])]
)
def test_low_thresholds_skip_widths_that_need_too_many_combinations(percent, widths):
    assert [
        step.orders.shape[1]
        for step in plan_combinations(SimilarityConfig(percent=percent))
    ] == widths


def test_matrix_product_intersection_sizes_are_exact():
    sets = [
        np.random.default_rng(size).choice(30_000, size, replace=False)
        for size in (1, 50, 9_000, 20_000)
    ]
    overlaps = intersection_sizes(np.concatenate(sets), np.array(list(map(len, sets))))
    assert all(
        overlaps[a, b] == len(set(sets[a]) & set(sets[b]))
        for a, b in combinations(range(len(sets)), 2)
    )


def test_tile_links_only_pairs_passing_sketch_filter_and_exact_check():
    # A small sketch and a high miss rate make the sketch filter reject many similar pairs.
    config = SimilarityConfig(sketch_size=12, miss_rate=0.5)
    rng = np.random.default_rng(2)
    base_sets = [
        rng.integers(2**63, size=size, dtype=np.uint64)
        for size in (6, 11, 14, 30, 90) * 10
    ]
    sets = [
        np.sort(base_set[rng.random(len(base_set)) < 0.9])
        for base_set in base_sets
        for _ in range(3)
    ]
    tile = Tile(np.concatenate(sets), np.array(list(map(len, sets))), config)
    pairs = combinations(range(150), 2)

    def passes_sketch_filter(left: np.ndarray, right: np.ndarray) -> bool:
        union = sorted({*left[:12], *right[:12]})
        return len({*union[:12]} & {*left} & {*right}) >= config.needed_overlap(
            len(union)
        )

    similar_pairs = [(a, b) for a, b in pairs if config.is_linked(sets[a], sets[b])]
    expected = reference_connected_components(
        len(sets),
        [(a, b) for a, b in similar_pairs if passes_sketch_filter(sets[a], sets[b])],
    )
    assert (
        reference_connected_components(len(sets), tile.links())
        == expected
        != reference_connected_components(len(sets), similar_pairs)
    )


def test_empty_input_has_no_groups(spark):
    assert group_near_duplicates(table(spark, [])).collect() == []


def test_union_sketch_accepts_pairs_at_threshold_and_rejects_dissimilar_pairs():
    config = SimilarityConfig()
    rng = np.random.default_rng(1)

    def is_likely(n_shared: int) -> bool:
        values = rng.integers(2**63, size=1000, dtype=np.uint64)
        n_exclusive = (1000 - n_shared) // 2
        sets = values[n_exclusive:], values[:-n_exclusive]
        return config.is_likely(
            *[np.sort(hashes)[: config.sketch_size] for hashes in sets]
        )

    assert all(is_likely(800) for _ in range(2000))
    assert not any(is_likely(300) for _ in range(2000))


@pytest.mark.parametrize(
    "settings",
    [{"percent": 0}, {"shingle_words": 0}, {"percent": 10, "sketch_size": 8}],
)
def test_rejects_invalid_similarity_config(settings):
    with pytest.raises(ValueError):
        SimilarityConfig(**settings)
