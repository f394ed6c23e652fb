import math
import re
import unicodedata

import numpy as np
import pytest

from tests.llm.corpus import (
    preserves_conflicting_columns,
    generate_text,
    table,
    with_clashing_columns,
)
from wakeline.llm.quality import score_quality, train_quality_model
from wakeline.llm.rule_ensemble import (
    Condition,
    RuleEnsemble,
    fit_rule_ensemble,
    fit_lasso_logistic,
)

LABELS_SCHEMA = "doc_id long, quality int"


def make_labelled_example(doc_id: int) -> tuple[str, int]:
    """Return a synthetic text and its label. Half of the texts are corrupted with symbols, uppercase or repetition."""
    words = generate_text(doc_id, 30 + doc_id % 70).split()
    corrupted = ["### ".join(words), " ".join(words).upper(), " ".join(words[:2] * 30)]
    return (corrupted[doc_id // 2 % 3], 0) if doc_id % 2 else (" ".join(words), 1)


@pytest.fixture(scope="module")
def model(spark) -> RuleEnsemble:
    docs, labels = (
        [(doc_id, make_labelled_example(doc_id)[field]) for doc_id in range(300)]
        for field in (0, 1)
    )
    docs += [docs[0], (None, "no id"), (400, None), (401, "")]
    labels += [
        labels[0],
        (None, 1),
        (2, None),
        (4, 7),
        (6, 0),
        (400, 0),
        (401, 0),
        (999, 1),
    ]
    return train_quality_model(
        *map(
            with_clashing_columns,
            (table(spark, docs), table(spark, labels, LABELS_SCHEMA)),
        )
    )


def test_classifies_unseen_texts_with_few_rules(spark, model):
    docs = table(
        spark,
        [(doc_id, make_labelled_example(doc_id)[0]) for doc_id in range(1000, 1200)],
    )
    scored = score_quality(with_clashing_columns(docs, "score"), model).collect()
    assert (
        sum(row.predicted == make_labelled_example(row.doc_id)[1] for row in scored)
        >= 196
    )
    assert (
        preserves_conflicting_columns(scored)
        and 0 < len(model.weights) < 20
        and " if " in str(model)
    )


def test_scores_edge_case_texts_without_python_udfs_or_shuffles(spark, model):
    scored = score_quality(
        table(
            spark,
            [
                (None, None),
                (1, ""),
                (1, ""),
                (2, " \n"),
                (3, generate_text(1, 200_000)),
            ],
        ),
        model,
    )
    rows = scored.collect()
    plan = scored._jdf.queryExecution().executedPlan().toString()
    assert len(rows) == 5 and all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    assert len({row.score for row in rows if not row.text}) == 1
    assert "Python" not in plan and "Exchange" not in plan
    assert score_quality(table(spark, []), model).collect() == []


def test_handles_empty_and_single_class_labels(spark):
    docs = table(
        spark, [(doc_id, make_labelled_example(doc_id)[0]) for doc_id in range(50)]
    )
    untrained_model = train_quality_model(docs, table(spark, [], LABELS_SCHEMA))
    assert {row.score for row in score_quality(docs, untrained_model).collect()} == {
        0.5
    }
    single_class_model = train_quality_model(
        docs,
        table(spark, [(doc_id, 1) for doc_id in range(50)], LABELS_SCHEMA),
        sample_rows=9,
    )
    assert (
        not single_class_model.weights
        and single_class_model.intercept == pytest.approx(np.log(10), abs=1e-3)
    )


def test_unmatched_labels_do_not_count_towards_sample_size(spark):
    docs = table(
        spark, [(doc_id, make_labelled_example(doc_id)[0]) for doc_id in range(20)]
    )
    labels = table(spark, [(doc_id, 1) for doc_id in range(2000)], LABELS_SCHEMA)
    # With a single class, the intercept reveals the number of training examples.
    assert train_quality_model(docs, labels, sample_rows=9).intercept == pytest.approx(
        np.log(10), abs=1e-3
    )


def test_finds_conjunction_among_irrelevant_features():
    features = dict(zip("abcd", np.random.default_rng(1).uniform(size=(4, 2000))))
    model = fit_rule_ensemble(
        features, ((features["a"] > 0.4) & (features["b"] <= 0.7)).astype(float)
    )
    top_rule = max(model.weights, key=model.weights.get)
    assert {
        (name, above, round(threshold, 2)) for name, above, threshold in top_rule
    } == {("a", True, 0.4), ("b", False, 0.7)}


def test_lasso_satisfies_optimality_conditions():
    rng, penalty = np.random.default_rng(2), 0.02
    design = np.column_stack((np.ones(1000), rng.integers(2, size=(1000, 12))))
    labels = (rng.logistic(size=1000) < 3 * design[:, 1] - 2 * design[:, 2]).astype(
        float
    )
    weights = fit_lasso_logistic(design, labels, np.full(1000, 1e-3), penalty)
    gradient = design.T @ (1 / (1 + np.exp(-design @ weights)) - labels) / 1000
    assert np.flatnonzero(weights[1:]).tolist() == [0, 1]
    assert (
        gradient[:3] == pytest.approx([0, -penalty, penalty], abs=1e-4)
        and np.abs(gradient[3:]).max() <= penalty
    )


def plain_statistics(text: str) -> dict[str, float]:
    words = re.findall(r"\S+", text, re.ASCII)
    lines = re.findall(r"[^\n]+", text)
    categories = [
        char if char in ".," else unicodedata.category(char) for char in "".join(words)
    ]
    n_words, n_lines, n_visible = (
        max(len(parts), 1) for parts in (words, lines, categories)
    )
    return {
        "n_words": len(words),
        "word_length": len(categories) / n_words,
        "words_per_line": len(words) / n_lines,
        "distinct_words": len(set(words)) / n_words,
        "distinct_lines": len(set(lines)) / n_lines,
        "capitals": categories.count("Lu") / n_visible,
        "digits": sum(category[0] == "N" for category in categories) / n_visible,
        "symbols": sum(category[0] not in "LMN.," for category in categories)
        / n_visible,
        "full_stops": categories.count(".") / n_words,
        "commas": categories.count(",") / n_words,
    }


def test_compiled_rules_match_python_reference(spark, model):
    texts = [make_labelled_example(doc_id)[0] for doc_id in range(6)] + [
        "",
        "Ä b.\n\nÄ b.\n12,5 ² e\u0301\xa0$ 😀\tx,,",
    ]
    expected_features = list(map(plain_statistics, texts))
    # Build one rule per value of each feature, which matches only if Spark computes that same value.
    exact_value_rules = {
        (Condition(name, True, value - 1e-9), Condition(name, False, float(value))): 0.1
        for features in expected_features
        for name, value in features.items()
    }
    for ensemble in (model, RuleEnsemble(-1.0, exact_value_rules)):
        for row, values in zip(
            sorted(score_quality(table(spark, enumerate(texts)), ensemble).collect()),
            expected_features,
        ):
            rules = ensemble.weights.items()
            matched_weights = [
                w
                for rule, w in rules
                if all(
                    (values[name] > threshold) == above
                    for name, above, threshold in rule
                )
            ]
            assert row.score == pytest.approx(
                1 / (1 + math.exp(-ensemble.intercept - sum(matched_weights)))
            )


def test_score_equal_to_threshold_is_classified_positive(spark):
    assert score_quality(
        table(spark, [(1, "a")]), RuleEnsemble(0.0, {}), threshold=0.5
    ).first()[2:] == (0.5, 1)
