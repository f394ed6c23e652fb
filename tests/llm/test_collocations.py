import random
import re
import string
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import table, with_clashing_columns
from wakeline.llm.collocations import (
    CollocationConfig,
    association_score,
    top_collocations,
    mine_collocations,
)
from wakeline.llm.counting import BLOCK_BYTES, SHARD_KEYS
from wakeline.settings import BROADCAST_BYTES

TEXTS_SCHEMA = "lang string, text string"
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def extract_ngrams(words: tuple[str, ...], max_words: int) -> list[tuple[str, ...]]:
    return [
        words[start : start + n]
        for n in range(1, max_words + 1)
        for start in range(len(words) - n + 1)
    ]


def reference_collocations(rows: list[tuple], config: CollocationConfig) -> list[tuple]:
    counts, collocations = defaultdict(Counter), []
    for language, text in rows:
        for clause in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(_LOWER)):
            words = tuple(re.findall(r"[^\x20\x09]+", clause))
            counts["und" if language is None else language].update(
                extract_ngrams(words, config.max_words)
            )
    for language, freq in counts.items():
        n = sum(count for words, count in freq.items() if len(words) == 1)
        candidates = {
            words
            for words, count in freq.items()
            if len(words) > 1 and count >= config.min_count
        }
        subphrase_pairs = [
            (sub, words)
            for words in candidates
            for sub in extract_ngrams(words, len(words) - 1)
        ]
        subsumed = {
            sub
            for sub, phrase in subphrase_pairs
            if 100 * freq[phrase] >= config.subsuming_percent * freq[sub]
        }
        for words in candidates - subsumed:
            score, k = min(
                (1000 * freq[words] * n // (freq[words[:k]] * freq[words[k:]]), k)
                for k in range(1, len(words))
            )
            collocations.append(
                (
                    language,
                    " ".join(words),
                    freq[words],
                    freq[words[:k]],
                    freq[words[k:]],
                    n,
                    score,
                )
            )
    return sorted(collocations)


def make_sample_rows() -> list[tuple]:
    rng = random.Random(3)
    fragments = [
        *"the the the of a é É x y \x00 \x1f z ".split(" "),
        "New York",
        "new york city",
        "ha ha ha ha",
    ]
    fragments += [
        "all rights are hereby reserved worldwide",
        *[f"w{number}" for number in range(20)],
    ]
    separators = [" "] * 20 + ["\t", "  ", *".,;:!?\n\v\f\r"]

    def make_text(n_fragments: int) -> str:
        return "".join(
            rng.choice(fragments) + rng.choice(separators) for _ in range(n_fragments)
        )[:-1]

    rows = [
        (rng.choice(["en", "en", "de", "", "und", None]), make_text(rng.randint(0, 60)))
        for _ in range(200)
    ]
    return (
        rows
        + rows[:20]
        + [
            ("en", make_text(20_000)),
            ("fr", None),
            ("fr", ""),
            ("fr", " . "),
            ("it", "solo"),
        ]
    )


@pytest.mark.parametrize(
    ("rules", "settings"),
    [
        (CollocationConfig(min_count=5), {}),
        (
            CollocationConfig(3, 1, 60),
            {SHARD_KEYS.name: 500, "spark.sql.execution.arrow.maxRecordsPerBatch": 7},
        ),
        (
            CollocationConfig(4, 12, 101),
            {BLOCK_BYTES.name: 500, SHARD_KEYS.name: 300, BROADCAST_BYTES.name: 0},
        ),
    ],
    ids=["one_block", "small_batches", "many_lanes_and_a_full_filter"],
)
def test_collocations_match_brute_force(spark, configure, rules, settings):
    for name, value in settings.items():
        configure(name, value)
    docs = with_clashing_columns(
        table(spark, make_sample_rows(), TEXTS_SCHEMA).toDF("a.lang", "phrase"),
        "lang",
        "text",
        "a",
    )
    collocations = mine_collocations(
        docs, rules, text_column="phrase", language_column="a.lang"
    )
    assert sorted(map(tuple, collocations.collect())) == reference_collocations(
        make_sample_rows(), rules
    )


@pytest.mark.parametrize(
    "rows", [[], [(None, None), ("en", ""), ("en", "too rare")]], ids=["empty", "rare"]
)
def test_returns_no_rows_without_frequent_phrases(spark, rows):
    assert (
        top_collocations(
            mine_collocations(table(spark, rows, TEXTS_SCHEMA)), 10
        ).collect()
        == []
    )


def test_top_collocations_rank_by_score_then_count_then_byte_order(spark):
    rows = [
        ("en", "b b", 5, 9),
        ("en", "\U00010000 a", 7, 9),
        ("en", "￿ a", 7, 9),
        ("de", "c c", 1, 1),
    ]
    rows += [("en", f"weak {number}", 100, 8) for number in range(50)]
    ranked = top_collocations(
        table(spark, rows, "lang string, phrase string, a long, score long"), 3
    )
    expected = [
        ("de", 1, "c c"),
        ("en", 1, "￿ a"),
        ("en", 2, "\U00010000 a"),
        ("en", 3, "b b"),
    ]
    assert sorted(row[:3] for row in ranked.collect()) == expected


def test_scores_are_exact_beyond_64_bits(spark):
    n_phrase = 10**14 + 1
    n_prefix = 3 * 10**14 + 7
    n_suffix = 10**15 - 1
    n_words = 9 * 10**15 + 3
    score = (
        spark.range(1)
        .select(association_score(*map(lit, (n_phrase, n_prefix, n_suffix, n_words))))
        .first()[0]
    )
    assert score == 1000 * n_phrase * n_words // (n_prefix * n_suffix)
