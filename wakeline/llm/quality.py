"""A text quality classifier based on a small set of interpretable rules over text statistics.

Statistics and rules are Spark column expressions, so scoring is a single JVM scan with no Python UDFs or shuffle.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    broadcast,
    col,
    concat_ws,
    greatest,
    isnotnull,
    length,
    lit,
    regexp_replace,
    size,
    split,
    struct,
    xxhash64,
)

from wakeline.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from wakeline.llm.tables import (
    column,
    sanitise_text,
    unwrap_rows,
    with_struct_fields,
    wrap_rows,
)


def _with_statistics(df: DataFrame) -> DataFrame:
    """Add a ``statistics`` struct of language-agnostic features of the full ``text``. All are 0 for empty text."""

    def safe_ratio(numerator: Column, denominator: str) -> Column:
        return numerator / greatest(denominator, lit(1))

    def count_chars(char_class: str) -> Column:
        return length(regexp_replace("marks", f"[^{char_class}]+", ""))

    # ``marks`` is the text without lower-case letters and whitespace. It is short, so repeated regex scans are cheap.
    tokenised = df.withColumns(
        {
            "words": array_remove(split("text", r"\s+"), ""),
            "lines": array_remove(split("text", "\n"), ""),
            "marks": regexp_replace("text", r"[\p{Ll}\s]+", ""),
        }
    )
    with_counts = tokenised.withColumns(
        {
            "n_words": size("words"),
            "n_lines": size("lines"),
            "n_visible": length(concat_ws("", "words")),
        }
    )
    statistics = {
        "n_words": col("n_words").cast("double"),
        "word_length": safe_ratio(col("n_visible"), "n_words"),
        "words_per_line": safe_ratio(col("n_words"), "n_lines"),
        "distinct_words": safe_ratio(size(array_distinct("words")), "n_words"),
        "distinct_lines": safe_ratio(size(array_distinct("lines")), "n_lines"),
        "capitals": safe_ratio(count_chars(r"\p{Lu}"), "n_visible"),
        "digits": safe_ratio(count_chars(r"\p{N}"), "n_visible"),
        "symbols": safe_ratio(
            length("marks") - count_chars(r"\p{L}\p{M}\p{N}.,"), "n_visible"
        ),
        "full_stops": safe_ratio(count_chars("."), "n_words"),
        "commas": safe_ratio(count_chars(","), "n_words"),
    }
    stats_struct = struct(
        *[value.alias(name) for name, value in statistics.items()]
    ).alias("statistics")
    return with_struct_fields(with_counts, struct(stats_struct), ["statistics"]).select(
        *df.columns, "statistics"
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    id_column: str = "doc_id",
    text_column: str = "text",
    sample_rows: int = 20_000,
) -> RuleEnsemble:
    """Fit a rule ensemble on at most ``sample_rows`` labelled documents, sampled by id hash.

    Labels that are not 0 or 1, have a null id or have no matching document are dropped before sampling. Duplicate
    rows count once, and a document with both labels counts once per label. If there are no labels, the model scores
    every text 0.5.
    """
    valid_labels = labels.select(
        column(id_column).alias("id"),
        column(label_column).try_cast("double").alias("label"),
    )
    valid_labels = valid_labels.where(
        isnotnull("id") & col("label").isin(0, 1)
    ).distinct()
    sort_keys = [xxhash64("id"), "id", "label"]
    texts = docs.select(
        column(id_column).alias("id"), sanitise_text(text_column).alias("text")
    )
    matched_labels = valid_labels.join(texts.select("id").distinct(), "id", "left_semi")
    sampled = texts.join(
        broadcast(matched_labels.orderBy(*sort_keys).limit(sample_rows)), "id"
    )
    examples = (
        _with_statistics(sampled)
        .drop("text")
        .distinct()
        .orderBy(*sort_keys, "statistics")
        .limit(sample_rows)
    )
    table = examples.select("label", "statistics.*").toArrow()
    statistics = {name: table[name].to_numpy() for name in table.column_names[1:]}
    return fit_rule_ensemble(statistics, table["label"].to_numpy())


def score_quality(
    docs: DataFrame,
    model: RuleEnsemble,
    threshold: float = 0.7,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score``, the probability that the text is high quality, and ``predicted`` (1 if >= ``threshold``, else 0).

    The score depends only on the text. Null and empty texts are scored normally, as texts with zero words.
    """
    features = _with_statistics(wrap_rows(docs, text=sanitise_text(text_column)))
    scored = features.select("row", model.probability(col("statistics")).alias("score"))
    score = col("score")
    return unwrap_rows(scored, score=score, predicted=(score >= threshold).cast("int"))
