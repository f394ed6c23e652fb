from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.corpus import (
    SYLLABLES,
    apply_random_edits,
    preserves_conflicting_columns,
    generate_text,
    table,
    with_clashing_columns,
)
from tests.llm.test_byte_bpe import build_tiktoken_encoding
from wakeline.llm.tables import materialise

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
ITEM = generate_text(1001, 25)
PASSAGE = generate_text(1002, 70)
ORIGINAL = generate_text(1003, 400)


def write_tables(spark, output_dir, records: list[tuple]) -> str:
    rows = [
        (doc_id, text, language, None, len(text or ""))
        for doc_id, text, language in records
    ]
    docs = with_clashing_columns(
        table(spark, rows, DOCUMENTS_SCHEMA), "score", "matches", "removed_lines"
    )
    docs.write.parquet(f"{output_dir}/documents.parquet")
    table(spark, [(1, ITEM), (None, None)], "item_id long, text string").write.parquet(
        f"{output_dir}/benchmark.parquet"
    )
    return str(output_dir)


def test_each_stage_removes_expected_documents_and_keeps_clean_ones(spark, tmp_path):
    clean_rows = [
        (doc_id, generate_text(doc_id, 150, language), language)
        for doc_id, language in enumerate([*SYLLABLES] * 12)
    ]
    clean_rows += [
        (40, ORIGINAL, "aa"),
        (41, PASSAGE, "aa"),
        (None, generate_text(1004, 90), None),
        (42, generate_text(1005, 50_000), "aa"),
    ]
    dirty_rows = [
        *[
            (50, None, "aa"),
            (51, "", None),
            (52, "123 456", "aa"),
            (53, "καλημέρα κόσμε τι κάνεις", None),
        ],
        *[(60, ORIGINAL, "aa"), (61, f"{generate_text(1006, 40)}\n{PASSAGE}", "aa")],
        *[(70, apply_random_edits(ORIGINAL, 1, 3), "aa"), clean_rows[0]],
        (80, f"{generate_text(1007, 200)} {ITEM}", "aa"),
    ]
    input_dir = write_tables(spark, tmp_path, clean_rows + dirty_rows)
    docs, removed_ids = spark.read.parquet(f"{input_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        prev_docs, docs = docs, materialise(stage(spark, docs, input_dir))
        assert docs.dtypes == prev_docs.dtypes and preserves_conflicting_columns(
            docs.collect(), "score", "matches"
        )
        removed_ids.append(
            {row.doc_id for row in prev_docs.collect()}
            - {row.doc_id for row in docs.collect()}
        )
    assert removed_ids == [{50, 51, 52, 53}, {60}, {70}, {80}]

    expected = {doc_id: text for doc_id, text, _ in clean_rows} | {
        61: generate_text(1006, 40)
    }
    assert all(row.n_chars == len(row.text) for row in docs.collect())
    token_rows = corpus_pipeline.STAGES[-1][1](spark, docs, input_dir).collect()
    encoding = build_tiktoken_encoding()
    assert len(token_rows) == len(expected) and all(
        row.is_lossless and row.lang for row in token_rows
    )
    assert {
        row.doc_id: encoding.decode(row.token_ids) for row in token_rows
    } == expected


def test_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_tables(spark, tmp_path, [])).collect() == []


def test_keeps_documents_when_corpus_has_no_language_labels(spark, tmp_path, caplog):
    input_dir = write_tables(
        spark,
        tmp_path,
        [(doc_id, generate_text(doc_id, 50), None) for doc_id in range(5)],
    )
    assert (
        corpus_pipeline.run(spark, input_dir).count() == 5
        and "names its language" in caplog.text
    )


def test_removes_near_duplicate_with_edit_in_every_paragraph(spark, tmp_path):
    paragraphs = [generate_text(seed, 120) for seed in range(4)]
    near_duplicate = "\n".join(
        apply_random_edits(paragraph, seed, 1)
        for seed, paragraph in enumerate(paragraphs)
    )
    input_dir = write_tables(
        spark,
        tmp_path,
        [
            (1, "\n".join(paragraphs), "aa"),
            (2, near_duplicate, "aa"),
            (3, ORIGINAL, "aa"),
        ],
    )
    assert sorted(
        row.doc_id for row in corpus_pipeline.run(spark, input_dir).collect()
    ) == [1, 3]


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("language_id", [4, 5, 5, 6, None]),
        ("line_dedup", [1, 2, 3, 4, 5, 5, None]),
        ("near_dedup", [1, 2, 3, 4, 5, None]),
        ("decontamination", [1, 2, 3, 5, 5, 6, None]),
        ("byte_bpe", [1, 2, 3, 4, 5, 5, 6, None]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, tmp_path, name, kept):
    rows = [
        (1, None, None),
        (2, "", "aa"),
        (3, " \n", "aa"),
        (4, f"{generate_text(1, 60_000)} {ITEM}", "aa"),
    ]
    rows += [
        (5, ORIGINAL, "aa"),
        (5, ORIGINAL, "aa"),
        (6, ORIGINAL, None),
        (None, PASSAGE, None),
    ]
    input_dir = write_tables(spark, tmp_path, rows)
    result = dict(corpus_pipeline.STAGES)[name](
        spark, spark.read.parquet(f"{input_dir}/documents.parquet"), input_dir
    )
    assert Counter(row.doc_id for row in result.collect()) == Counter(kept)
