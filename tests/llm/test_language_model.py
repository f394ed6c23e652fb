import math
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql.functions import expr, lit

from tests.llm.corpus import generate_text, table, with_clashing_columns, split_words
from wakeline.llm.counting import BLOCK_BYTES, SHARD_KEYS
from wakeline.llm.language_model import fit_mixture, score_texts

TRAINING_FILTER = "doc_id % 5 != 0"


def make_edge_case_rows() -> list[tuple]:
    rng = random.Random(1)
    phrases = [generate_text(seed, 1 + seed % 4) for seed in range(40)]
    texts = [
        " ".join(rng.choices([*phrases, f"Rare{n}"], k=rng.randint(1, 40)))
        for n in range(300)
    ]
    rows = list(
        enumerate(
            [
                *texts,
                None,
                None,
                "",
                " \t",
                "É é\xa0é",
                " ".join(rng.choices(phrases, k=12_000)),
            ]
        )
    )
    return [*rows, rows[1], (None, texts[2])]


def trigrams(text: str | None) -> list[tuple]:
    tokens = [" start", " start", *split_words(text), " end"]
    return list(zip(tokens, tokens[1:], tokens[2:]))


class PlainCounts:
    def __init__(self, texts: list[str | None]):
        self.grams = Counter(
            gram[-n:] for text in texts for gram in trigrams(text) for n in (1, 2, 3)
        )
        self.contexts = Counter(
            gram[-n:-1] for text in texts for gram in trigrams(text) for n in (1, 2, 3)
        )

    def evidence(
        self, gram: tuple, vocab_size: int, excluded: "PlainCounts"
    ) -> tuple[tuple[int, int], list[float]]:
        suffixes = [gram[-n:] for n in (1, 2, 3)]
        counts = [
            (
                self.grams[s] - excluded.grams[s],
                self.contexts[s[:-1]] - excluded.contexts[s[:-1]],
            )
            for s in suffixes
        ]
        seen = [(count, context) for count, context in counts if context]
        return (len(seen), seen[-1][1].bit_length()), [
            1 / (vocab_size + 1),
            *[count / context for count, context in seen],
        ]


def reference_mixture_weights(events: Counter) -> list[float]:
    """Fit mixture weights to tuples of probability estimates using expectation-maximisation with add-one smoothing."""
    n_components = len(next(iter(events)))
    weights = [1 / n_components] * n_components
    for _ in range(300):
        expected_counts = [1.0] * n_components
        for estimates, frequency in events.items():
            prob = math.sumprod(weights, estimates)
            expected_counts = [
                acc + frequency * w * e / prob
                for acc, w, e in zip(expected_counts, weights, estimates)
            ]
        weights, prev_weights = [
            count / sum(expected_counts) for count in expected_counts
        ], weights
        if all(abs(new - old) < 1e-6 for new, old in zip(weights, prev_weights)):
            break
    return weights


def brute_force(rows: list[tuple]) -> dict[int | None, tuple]:
    """Compute reference scores from the model definition, fitting weights to estimates rounded to 1/4 steps in log2."""
    train_texts = [text for doc_id, text in rows if doc_id is not None and doc_id % 5]
    hashes = [
        xxhash.xxh64_digest((text or "").encode(), seed=42) for text in train_texts
    ]
    is_held_out = [int.from_bytes(value, signed=True) % 10 == 0 for value in hashes]
    counts = PlainCounts(train_texts)
    retained_counts = PlainCounts(
        [text for text, held_out in zip(train_texts, is_held_out) if not held_out]
    )
    vocab_size = sum(len(gram) == 1 for gram in counts.grams)
    n_tokens = counts.contexts[()]
    events = defaultdict(Counter)
    empty_counts = PlainCounts([])
    for gram in (
        gram
        for text, held_out in zip(train_texts, is_held_out)
        if held_out
        for gram in trigrams(text)
    ):
        bucket, (uniform, *estimates) = retained_counts.evidence(
            gram, vocab_size, empty_counts
        )
        events[bucket][
            uniform,
            *[prob and 2 ** (round(4 * math.log2(prob)) / 4) for prob in estimates],
        ] += 1
    weights = {
        bucket: reference_mixture_weights(bucket_events)
        for bucket, bucket_events in events.items()
    }

    def interpolate_probability(gram: tuple, excluded: PlainCounts) -> float:
        (order, size), estimates = counts.evidence(gram, vocab_size, excluded)
        nearest_bucket = min(
            (abs(bucket[1] - size), bucket) for bucket in weights if bucket[0] == order
        )[1]
        return math.sumprod(weights[nearest_bucket], estimates)

    def score_document(doc_id: int | None, text: str | None) -> tuple:
        unigram_counts = [counts.grams[gram[-1:]] for gram in trigrams(text)]
        base_score = sum(
            math.log10((count + 0.1) / (n_tokens + 0.1 * (vocab_size + 1)))
            for count in unigram_counts
        )
        exclusions = empty_counts, PlainCounts(
            [text] if doc_id is not None and doc_id % 5 else []
        )
        log_probs = [
            sum(
                math.log10(interpolate_probability(gram, excluded))
                for gram in trigrams(text)
            )
            for excluded in exclusions
        ]
        return (
            len(unigram_counts),
            sum(map(bool, unigram_counts)),
            n_tokens,
            base_score,
            log_probs[0],
            10 ** (-log_probs[1] / len(unigram_counts)),
        )

    return {doc_id: score_document(doc_id, text) for doc_id, text in rows}


def test_scores_match_brute_force_regardless_of_partitioning(spark, configure):
    rows = make_edge_case_rows()
    expected = brute_force(rows)
    docs = with_clashing_columns(table(spark, rows), "is_counted")
    scored = score_texts(docs, expr(TRAINING_FILTER)).collect()
    assert Counter(row.doc_id for row in scored) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scored:
        *token_counts, base_score, score, perplexity_if_unseen = expected[row.doc_id]
        assert [row.n_tokens, row.n_known, row.train_tokens] == token_counts
        assert row.base_score == pytest.approx(
            base_score, rel=1e-10
        ) and row.score == pytest.approx(score, rel=1e-6)
        assert row.perplexity_if_unseen == pytest.approx(perplexity_if_unseen, rel=1e-6)

    configure(BLOCK_BYTES.name, 3_000)
    configure(SHARD_KEYS.name, 2_000)
    assert Counter(
        score_texts(docs.repartition(3), expr(TRAINING_FILTER)).collect()
    ) == Counter(scored)


def test_word_order_affects_score_but_not_base_score(spark):
    rows = make_edge_case_rows()
    words = max(
        (text for doc_id, text in rows[:300] if doc_id % 5 == 0), key=len
    ).split()
    test_rows = [
        (1000, " ".join(words)),
        (1005, " ".join(random.Random(1).sample(words, len(words)))),
    ]
    scored = score_texts(
        table(spark, rows + test_rows), expr(TRAINING_FILTER), order=2
    ).where("doc_id >= 1000")
    ordered, shuffled = sorted(scored.collect())
    assert shuffled.score < shuffled.base_score == pytest.approx(ordered.base_score)
    assert (
        ordered.base_score < ordered.score and ordered.perplexity < shuffled.perplexity
    )


def test_expectation_maximisation_recovers_known_weights():
    components = np.array(
        [[0.25, 0.25, 0.25, 0.25], [0.7, 0.3, 0, 0], [0, 0.1, 0.9, 0]]
    )
    weights = np.array([0.2, 0.5, 0.3])
    assert fit_mixture(components, 1e9 * weights @ components) == pytest.approx(
        weights, abs=1e-4
    )


def test_handles_empty_training_set_and_empty_input(spark):
    untrained_scores = score_texts(table(spark, [(5, "a b")]), expr(TRAINING_FILTER))
    assert tuple(untrained_scores.first()) == (5, 3, 0, 0, 0.0, 0.0, 1.0, 1.0)
    assert score_texts(table(spark, []), lit(True), order=1).collect() == []
