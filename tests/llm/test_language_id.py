import random
import re
import string

import pytest
import zstandard

from tests.llm.corpus import (
    SYLLABLES,
    preserves_conflicting_columns,
    generate_text,
    table,
    with_clashing_columns,
)
from wakeline.llm.language_id import LanguageIdentifier, train_language_identifier

LABELLED_SCHEMA = "lang string, text string"
TRAINING_ROWS = [
    (language, generate_text(seed, 120, language))
    for language in SYLLABLES
    for seed in range(30)
]


@pytest.fixture(scope="module")
def identifier(spark) -> LanguageIdentifier:
    edge_cases = [
        (None, generate_text(1, 50)),
        ("aa", None),
        ("dd", ""),
        ("ee", "123 ..."),
    ]
    return train_language_identifier(
        with_clashing_columns(
            table(spark, TRAINING_ROWS + edge_cases, LABELLED_SCHEMA),
            "language",
            "draw",
        )
    )


def predict_languages(
    spark, identifier: LanguageIdentifier, *texts: str | None
) -> list[tuple]:
    rows = sorted(identifier.identify(table(spark, enumerate(texts))).collect())
    return [(row.lang_pred, row.score, row.rejected) for row in rows]


def test_identifies_unseen_texts_of_any_length_and_case(spark, identifier):
    rows = [
        (language, generate_text(1000 + size, size, language))
        for language in SYLLABLES
        for size in (12, 200, 100_000)
    ]
    rows += [("bb", " | ".join(generate_text(7000, 60, "bb").upper().split())), rows[0]]
    predictions = identifier.identify(
        with_clashing_columns(table(spark, rows, LABELLED_SCHEMA), "score")
    ).collect()
    assert sorted(identifier.dictionaries) == sorted(SYLLABLES)
    assert len(predictions) == len(rows) and preserves_conflicting_columns(predictions)
    assert all(
        row.lang_pred == row.lang and not row.rejected and 0 < row.score <= 1
        for row in predictions
    )


def test_prediction_uses_full_text(spark, identifier):
    assert (
        predict_languages(
            spark,
            identifier,
            f"{generate_text(8000, 3_000, 'aa')} {generate_text(8001, 30_000, 'bb')}",
        )[0][0]
        == "bb"
    )


def test_consecutive_duplicate_words_count_once(spark, identifier):
    text = generate_text(8002, 20, "bb")
    baseline, repeated = predict_languages(
        spark, identifier, text, "".join(f"{word} " * 300 for word in text.split())
    )
    assert repeated == baseline and baseline[::2] == ("bb", False)


def test_margin_is_high_for_monolingual_text_and_low_for_even_mix(spark, identifier):
    aa_text, bb_text = (
        generate_text(8003, 900, language)[:4_000] for language in ("aa", "bb")
    )
    *monolingual, mixed = (
        score
        for _, score, _ in predict_languages(
            spark, identifier, aa_text, bb_text, f"{aa_text} {bb_text}"
        )
    )
    assert min(monolingual) > 0.2 and mixed < 0.1


def test_texts_without_letters_are_undetermined(spark, identifier):
    assert (
        predict_languages(spark, identifier, None, "", " 12 ²½ !? 😀")
        == [("und", 0.0, True)] * 3
    )


def test_tie_is_rejected_and_predicts_first_language_alphabetically(spark):
    content = generate_text(1, 500).encode()
    assert predict_languages(
        spark, LanguageIdentifier({"zz": content, "yy": content}), generate_text(2, 50)
    ) == [("yy", 0.0, True)]


def test_drop_rejected_removes_unknown_scripts(spark, identifier):
    docs = table(
        spark,
        [
            (1, generate_text(9000, 80, "cc")),
            (2, "καλημέρα κόσμε τι κάνεις σήμερα"),
            (3, None),
        ],
    )
    accepted_rows = identifier.drop_rejected(
        with_clashing_columns(docs, "rejected")
    ).collect()
    assert [row.doc_id for row in accepted_rows] == [
        1
    ] and preserves_conflicting_columns(accepted_rows, "rejected")


def test_training_sample_is_bounded_and_ignores_duplicates_and_order(spark):
    baseline = train_language_identifier(
        table(spark, TRAINING_ROWS, LABELLED_SCHEMA), sample_texts=5
    )
    duplicated_docs = table(
        spark, TRAINING_ROWS[::-1] + TRAINING_ROWS[:10] * 20, LABELLED_SCHEMA
    ).repartition(3)
    assert train_language_identifier(duplicated_docs, sample_texts=5) == baseline
    assert all(
        0 < len(content.split()) <= 5 * 120
        for content in baseline.dictionaries.values()
    )


def test_handles_single_language_and_empty_inputs(spark):
    monolingual = train_language_identifier(
        table(spark, TRAINING_ROWS[:30], LABELLED_SCHEMA)
    )
    assert [
        rejected
        for *_, rejected in predict_languages(
            spark, monolingual, generate_text(9001, 80), "καλημέρα κόσμε"
        )
    ] == [False, True]
    untrained = train_language_identifier(table(spark, [], LABELLED_SCHEMA))
    assert (
        predict_languages(spark, untrained, "words") == [("und", 0.0, True)]
        and predict_languages(spark, monolingual) == []
    )


def test_predictions_match_reference_dictionary_compression(spark, identifier):
    def compressed_size(text: str, content: bytes) -> int:
        words = re.findall(r"[a-z\x80-\U0010FFFF]+", text.lower())
        data = f" {' '.join(word for previous, word in zip([None, *words], words) if word != previous)} ".encode()
        overrides = {
            "strategy": zstandard.STRATEGY_FAST,
            "target_length": 1,
            "min_match": 6,
        }
        overrides |= {
            "hash_log": (len(content) - 1).bit_length(),
            "format": zstandard.FORMAT_ZSTD1_MAGICLESS,
        }
        params = zstandard.ZstdCompressionParameters.from_level(
            1, source_size=1024, dict_size=len(content), **overrides
        )
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        )
        return sum(
            len(compressor.compress(data[start : start + 1024]))
            for start in range(0, len(data), 1024)
        )

    def reference_prediction(text: str) -> tuple:
        sizes = sorted(
            (compressed_size(text, content), language)
            for language, content in identifier.dictionaries.items()
        )
        margin = 1 - sizes[0][0] / sizes[1][0]
        return sizes[0][1], margin, margin < 0.02

    texts = [
        f"{generate_text(n, 1 + 9 * n, 'aa')}, 12 {generate_text(n, 400 - 10 * n, 'bb').title()}!"
        for n in range(40)
    ]
    assert predict_languages(spark, identifier, *texts) == list(
        map(reference_prediction, texts)
    )


def test_every_sampled_text_contributes_to_dictionary(spark):
    texts = [
        " ".join(letter * (2 + n % 5) for n in range(40 * index + 3))
        for index, letter in enumerate("abcdefghij")
    ]
    docs = table(spark, [("aa", text) for text in texts], LABELLED_SCHEMA)
    content = train_language_identifier(docs, dictionary_bytes=1000).dictionaries["aa"]
    assert 990 <= len(content) <= 1000 and all(
        content.count(letter.encode()) > 80 for letter in "bcdefghij"
    )
    assert texts[0].encode() in content


def test_total_dictionary_size_is_bounded_with_hundreds_of_languages(spark, caplog):
    def make_text(language: int, seed: int) -> str:
        rng = random.Random(language)
        words = ["".join(rng.choices(string.ascii_lowercase, k=8)) for _ in range(15)]
        return " ".join(random.Random(seed).choices(words, k=40))

    docs = table(
        spark,
        [
            (str(language), make_text(language, seed))
            for language in range(300)
            for seed in (1, 2)
        ],
        LABELLED_SCHEMA,
    )
    identifier = train_language_identifier(docs, total_bytes=150_000)
    assert 140_000 < sum(map(len, identifier.dictionaries.values())) <= 150_000
    predictions = predict_languages(
        spark, identifier, *[make_text(language, 3) for language in range(300)]
    )
    assert [(language, rejected) for language, _, rejected in predictions] == [
        (str(number), False) for number in range(300)
    ]
    assert (
        len(train_language_identifier(docs, total_bytes=640).dictionaries) == 10
        and "not learned" in caplog.text
    )
