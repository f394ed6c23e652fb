import unicodedata
from functools import partial

import pytest

from tests.llm.corpus import (
    apply_random_edits,
    preserves_conflicting_columns,
    generate_text,
    shingles_of,
    table,
    with_clashing_columns,
    split_words,
)
from wakeline.llm.decontamination import (
    ContainmentConfig,
    drop_contaminated,
    find_contamination,
)
from wakeline.settings import BROADCAST_BYTES

ITEM_SCHEMA = "item_id long, text string"
ITEMS = [
    (item_id, generate_text(item_id, n_words))
    for item_id, n_words in enumerate((5, 9, 14, 20, 37, 68, 300))
]
EDGE_CASE_ITEMS = [
    *ITEMS,
    ITEMS[2],
    (None, generate_text(50, 12)),
    (20, None),
    (21, ""),
    (22, "?!"),
    (23, "Two words"),
]
SHORT_ITEMS = [
    "Ishmael",
    "white whale",
    "Call me Ishmael.",
    "Who wrote Moby Dick?",
    "Is the whale\u2019s café open?",
]
EDGE_CASE_ITEMS += enumerate(SHORT_ITEMS, 30)


def make_edge_case_rows() -> list[tuple]:
    texts = [
        None,
        "",
        "two words.",
        "two words more",
        generate_text(50, 12),
        generate_text(60, 500),
    ]
    for item_id, item in ITEMS:
        words = item.split()
        half = len(words) // 2
        texts += [
            f"{generate_text(70 + item_id, 40)} {' | '.join(words).upper()}!! {generate_text(80 + item_id, 40)}",
            " ".join([*words[half - 2 :], generate_text(90, 3000), *words[: half + 2]]),
            *[" ".join(words[: len(words) * tenths // 10]) for tenths in (7, 8, 9)],
            apply_random_edits(item, item_id, 1 + len(words) // 30),
        ]
    texts += [
        f"{generate_text(62, 300)}\u2014\u201c{item.replace(' ', '\xa0')}\u201d{generate_text(63, 300)}"
        for item in SHORT_ITEMS
    ]
    rows = list(
        enumerate(
            [
                *texts,
                "who wrote Moby",
                f"{generate_text(61, 200_000)} {ITEMS[1][1]} {ITEMS[4][1]}",
            ]
        )
    )
    return [*rows, rows[6], (None, ITEMS[0][1])]


def brute_force(text: str | None) -> set[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return split_words(
            "".join(
                char if unicodedata.category(char)[0] in "LMN" else " "
                for char in text or ""
            )
        )

    doc_shingles = set().union(*map(partial(shingles_of, tokenize(text)), range(1, 6)))
    items = [
        (item_id, shingles_of(tokenize(item), 5)) for item_id, item in EDGE_CASE_ITEMS
    ]
    return {
        (item_id, len(s & doc_shingles) / len(s))
        for item_id, s in items
        if s and 100 * len(s & doc_shingles) >= 80 * len(s)
    }


@pytest.mark.parametrize("index_bytes", [BROADCAST_BYTES.default, 15_000, 0])
def test_index_and_join_strategies_match_brute_force(spark, configure, index_bytes):
    configure(BROADCAST_BYTES.name, index_bytes)
    rows = make_edge_case_rows()
    docs = with_clashing_columns(table(spark, rows), "matches")
    result = find_contamination(
        docs, with_clashing_columns(table(spark, EDGE_CASE_ITEMS, ITEM_SCHEMA))
    ).collect()
    assert len(result) == len(rows) and preserves_conflicting_columns(result)
    assert 20 < sum(bool(row.matches) for row in result) < len(rows) - 10
    for row in result:
        assert sorted(map(tuple, row.matches), key=str) == sorted(
            brute_force(row.text), key=str
        )


def test_corpus_scan_count_is_independent_of_item_count(spark, configure):
    configure(BROADCAST_BYTES.name, 0)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    def count_scans(n_items: int) -> int:
        before = rows_read.value
        docs = table(spark, [(1, generate_text(1, 40))])
        items = table(
            spark,
            [(item_id, generate_text(item_id, 20)) for item_id in range(n_items)],
            ITEM_SCHEMA,
        )
        assert (
            len(
                find_contamination(docs.mapInArrow(count_rows, docs.schema), items)
                .collect()[0]
                .matches
            )
            == 1
        )
        return rows_read.value - before

    assert count_scans(3) == count_scans(3000) <= 4


def test_ignores_items_shorter_than_min_words(spark):
    docs = table(spark, [(1, " and ".join(SHORT_ITEMS))])
    items = table(spark, enumerate(SHORT_ITEMS), ITEM_SCHEMA)
    matches = (
        find_contamination(docs, items, ContainmentConfig(min_words=3)).first().matches
    )
    assert [match.item_id for match in matches] == [2, 3, 4]


def test_drop_contaminated_preserves_clean_documents(spark):
    docs = table(
        spark,
        [
            (1, f"{generate_text(1000, 50)} {ITEMS[3][1]}"),
            (2, generate_text(1001, 50)),
            (3, None),
            (4, ""),
        ],
    )
    clean_rows = drop_contaminated(
        with_clashing_columns(docs, "matches"), table(spark, ITEMS, ITEM_SCHEMA)
    ).collect()
    assert sorted(row.doc_id for row in clean_rows) == [
        2,
        3,
        4,
    ] and preserves_conflicting_columns(clean_rows, "matches")


def test_handles_empty_inputs(spark):
    assert (
        find_contamination(table(spark, []), table(spark, ITEMS, ITEM_SCHEMA)).collect()
        == []
    )
    assert (
        find_contamination(table(spark, [(1, "a text")]), table(spark, [], ITEM_SCHEMA))
        .first()
        .matches
        == []
    )


def test_rejects_invalid_containment_threshold():
    with pytest.raises(ValueError):
        ContainmentConfig(percent=0)
