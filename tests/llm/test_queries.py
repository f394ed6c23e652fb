"""Test the predefined queries on the standard tables against SQL, Python references or held-out labels."""

import zlib
from collections import Counter
from hashlib import sha256
from statistics import fmean, median

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm import test_line_dedup, test_secret_scan
from tests.llm.corpus import split_words
from tests.llm.test_byte_bpe import build_tiktoken_encoding
from wakeline.llm import queries
from wakeline.llm.line_dedup import MinRunLength

pytestmark = pytest.mark.usefixtures("compiled")


@pytest.fixture(scope="module")
def documents(data_dir) -> dict[int, dict]:
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")
        .to_pylist()
    }


def collect_document_rows(df, schema_prefix: str, documents: dict) -> list:
    """Collect rows sorted by ID, asserting one row per document and a schema that starts with `schema_prefix`."""
    assert ", ".join(" ".join(column) for column in df.dtypes).startswith(schema_prefix)
    rows = sorted(df.collect())
    assert [row.doc_id for row in rows] == list(documents)
    return rows


def assign_fold(doc_id: int, n_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % n_folds


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.contaminated_documents, queries.CONTAMINATED_DOCUMENTS_SQL),
        (queries.page_verdicts, queries.PAGE_VERDICTS_SQL),
        (queries.near_duplicate_documents, queries.NEAR_DUPLICATE_DOCUMENTS_SQL),
        (queries.near_duplicate_embeddings, queries.NEAR_DUPLICATE_EMBEDDINGS_SQL),
        (queries.document_collocations, queries.DOCUMENT_COLLOCATIONS_SQL),
    ],
    ids=lambda value: getattr(value, "__name__", "sql"),
)
def test_queries_match_reference_sql(spark, data_dir, query, sql):
    conn = duckdb.connect()
    for name in ("documents", "benchmark", "pages", "embeddings"):
        conn.execute(f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'")
    result = query(spark, data_dir)
    expected = conn.execute(sql)
    assert result.columns == [column[0] for column in expected.description]
    assert Counter(map(tuple, result.collect())) == Counter(expected.fetchall())


def test_embeddings_with_near_duplicates_match_reference_sql(spark, tmp_path):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(60, 32))[rng.integers(60, size=400)] + rng.normal(
        0, 0.24, (400, 32)
    )
    embeddings = pa.table(
        {"vec_id": range(400), "embedding": vectors.astype(np.float32).tolist()}
    )
    pq.write_table(embeddings, tmp_path / "embeddings.parquet")
    expected = (
        duckdb.connect()
        .register("embeddings", embeddings)
        .sql(queries.NEAR_DUPLICATE_EMBEDDINGS_SQL)
        .fetchall()
    )
    assert Counter(
        map(tuple, queries.near_duplicate_embeddings(spark, str(tmp_path)).collect())
    ) == Counter(expected)
    assert 100 < sum(n_links > 0 for _, n_links, *_ in expected) < 390


def test_document_secrets(spark, data_dir, documents):
    schema = "doc_id bigint, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, spans string"
    for row in collect_document_rows(
        queries.document_secrets(spark, data_dir), schema, documents
    ):
        spans = test_secret_scan.brute_force(documents[row.doc_id]["text"])
        span_strings = [":".join(map(str, span)) for span in spans]
        kind_counts = Counter(span[0] for span in spans)
        assert (row.n_assign, row.n_access, row.n_hex) == (
            kind_counts["assign"],
            kind_counts["access"],
            kind_counts["hex"],
        )
        assert row.base_sha256 == digest(",".join(span_strings)) and set(
            span_strings
        ) <= set(row.spans.split(","))


def test_document_languages(spark, data_dir, documents):
    schema = "doc_id bigint, held_out boolean, lang_pred string, score double"
    rows = collect_document_rows(
        queries.document_languages(spark, data_dir), schema, documents
    )
    assert all(
        row.held_out == (assign_fold(row.doc_id, 5) == 0) and 0 <= row.score <= 1
        for row in rows
    )
    eval_rows = [
        row
        for row in rows
        if row.held_out
        and documents[row.doc_id]["lang"]
        and documents[row.doc_id]["text"]
    ]
    assert (
        fmean(row.lang_pred == documents[row.doc_id]["lang"] for row in eval_rows)
        >= 0.97
    )
    assert fmean(row.rejected for row in eval_rows) <= 0.03


def test_documents_without_repeated_lines(spark, data_dir, documents):
    rows = collect_document_rows(
        queries.documents_without_repeated_lines(spark, data_dir),
        "doc_id bigint, text string",
        documents,
    )
    expected = test_line_dedup.brute_force(
        [row["text"] or "" for row in documents.values()], MinRunLength()
    )
    assert [(row.text or "", row.n_lines_removed) for row in rows] == [
        (text, len(lines)) for text, lines in expected
    ]


def test_document_quality(spark, data_dir, documents):
    schema = "doc_id bigint, held_out boolean, score double, predicted int"
    rows = collect_document_rows(
        queries.document_quality(spark, data_dir), schema, documents
    )
    labels = {
        row["doc_id"]: row["quality"]
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }
    assert all(
        row.held_out == (assign_fold(row.doc_id, 4) == 2)
        and row.predicted == (row.score >= 0.7)
        for row in rows
    )
    for label in (0, 1):
        assert (
            fmean(
                row.predicted == label
                for row in rows
                if row.held_out and labels.get(row.doc_id) == label
            )
            >= 0.9
        )


def test_document_likelihoods(spark, data_dir, documents):
    schema = (
        "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double"
    )
    rows = collect_document_rows(
        queries.document_likelihoods(spark, data_dir), schema, documents
    )
    tokens = {
        doc_id: [*split_words(row["text"]), " end"] for doc_id, row in documents.items()
    }
    counts = Counter(
        token
        for doc_id in tokens
        if assign_fold(doc_id, 10)
        for token in tokens[doc_id]
    )
    for row in rows:
        in_vocab = [token in counts for token in tokens[row.doc_id]]
        assert row[1:5] == (
            assign_fold(row.doc_id, 10) == 0,
            len(in_vocab),
            sum(in_vocab),
            counts.total(),
        )
    assert sum(row.score - row.base_score for row in rows if row.held_out) > 0
    medians = [
        median(row.perplexity_if_unseen for row in rows if row.held_out == held_out)
        for held_out in (True, False)
    ]
    assert medians[0] == pytest.approx(medians[1], rel=0.25)


def test_document_tokens(spark, data_dir, documents):
    schema = "doc_id bigint, n_tokens bigint, ids_sha256 string, decoded_sha256 string"
    encoding = build_tiktoken_encoding()
    for row in collect_document_rows(
        queries.document_tokens(spark, data_dir), schema, documents
    ):
        text = documents[row.doc_id]["text"] or ""
        ids = encoding.encode_ordinary(text)
        assert row[1:] == (len(ids), digest(",".join(map(str, ids))), digest(text))
