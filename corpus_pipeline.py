"""Corpus preprocessing pipeline: language filtering, line and near-duplicate removal, decontamination, tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. All stages except the last preserve the input columns, including any extra ones.
Every stage accepts an empty DataFrame. Rows with a null id are treated as documents that sort last.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, size, when

from wakeline.llm.decontamination import drop_contaminated
from wakeline.llm.language_id import train_language_identifier
from wakeline.llm.line_dedup import delete_repeated_runs
from wakeline.llm.near_duplicates import drop_near_duplicates
from wakeline.llm.queries import read_table, load_default_tokenizer
from wakeline.llm.tables import materialise, sanitise_text, unwrap_rows, wrap_rows
from wakeline.problems import log
from wakeline.session import temporary_work, new_temp_path


def keep_clear_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language identifier on the labelled rows and drop documents it cannot classify confidently.

    A null ``lang`` is filled with the predicted language. Texts that are null, contain no letters or tie between two
    languages are dropped. Texts are never truncated, and duplicate rows get the same result. If there is no usable
    training data, a warning is logged and all rows are returned unchanged.
    """
    identifier = train_language_identifier(docs)
    if not identifier.dictionaries:
        log.warning("No document names its language, so none is judged by it")
        return docs
    predictions = identifier.identify(wrap_rows(docs, text=col("text")))
    return unwrap_rows(
        predictions.where(~col("rejected")), lang=coalesce("row.lang", "lang_pred")
    )


def delete_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove runs of lines that already occur earlier in the corpus, and update ``n_chars``.

    Documents left blank by the removal are dropped. Documents with no removed lines are kept unchanged, even if null
    or empty. Texts are never truncated. Documents are ordered by ascending id, and duplicate rows count as one.
    """
    cleaned = delete_repeated_runs(
        wrap_rows(docs, doc_id=col("doc_id"), text=col("text"))
    )
    is_unchanged = size("removed_lines") == 0
    n_chars = when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
    return unwrap_rows(
        cleaned.where(is_unchanged | col("text").rlike(r"\S")),
        text=col("text"),
        n_chars=n_chars,
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the first of each near-duplicate group and one copy of duplicate rows.

    Near duplicates have a five-word shingle similarity of at least 0.8. Null texts and texts without words never match
    and are kept. Texts are compared in full, as received by this stage. Ties on id are broken by a hash of the text.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_items(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least 80% of a benchmark item's five-word shingles.

    Items shorter than five words must match in full. Null texts and texts without words are kept. Texts are never
    truncated, and duplicate rows get the same result.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each document as ``token_ids`` and flag whether they decode back to the original text.

    Null or empty texts produce no tokens. Texts are never truncated, and duplicate rows are preserved. BPE merges
    of equal rank are applied leftmost first.
    """
    encoded = load_default_tokenizer().round_trip(
        docs.select("doc_id", "lang", "source", "text")
    )
    n_tokens = size("token_ids").cast("long").alias("n_tokens")
    is_lossless = (col("decoded") == sanitise_text("text").cast("binary")).alias(
        "is_lossless"
    )
    return encoded.select(
        "doc_id", "lang", "source", n_tokens, "token_ids", is_lossless
    )


STAGES = [
    ("language_id", keep_clear_languages),
    ("line_dedup", delete_repeated_lines),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_items),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each output as Parquet in the shared directory.

    A stage's intermediate tables are cleaned up once its output has been written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        output_path = new_temp_path(spark, name)
        with temporary_work(spark):
            docs = materialise(stage(spark, docs, sf_dir), output_path)
    return docs
