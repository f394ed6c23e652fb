"""Collocation mining: find phrases that occur far more often than the frequencies of their parts predict.

All counts come from the merged stripes of :mod:`wakeline.llm.stripes`. Stripe extensions are the candidate phrases,
stripe totals give the sub-phrase counts and the total word count, and stripe maxima identify subsumed candidates.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_min,
    call_function,
    col,
    collect_list,
    desc,
    element_at,
    explode,
    flatten,
    instr,
    lit,
    map_from_entries,
    pmod,
    row_number,
    sequence,
    size,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from wakeline.frames import get_parallelism, union_all
from wakeline.llm.language_id import UNDETERMINED
from wakeline.llm.stripes import explode_extensions, build_merged_stripes
from wakeline.llm.tables import column, materialise, sanitise_text
from wakeline.operators.joins import lookup_join

_SCORE_SCALE = 1000


@dataclass(frozen=True)
class CollocationConfig:
    """Thresholds for candidate phrases, which have 2 to ``max_words`` words and occur at least ``min_count`` times.

    A candidate is dropped as *subsumed* if a longer candidate contains it and has at least ``subsuming_percent``
    percent of its count. Values above 100 disable this filter.
    """

    max_words: int = 5
    min_count: int = 100
    subsuming_percent: int = 100

    def __post_init__(self):
        if self.max_words < 2 or self.min_count < 1 or self.subsuming_percent < 1:
            raise ValueError(
                "Phrases need two words, and min_count and subsuming_percent must be positive"
            )


def mine_collocations(
    docs: DataFrame,
    config: CollocationConfig = CollocationConfig(),
    text_column: str = "text",
    language_column: str = "lang",
) -> DataFrame:
    """Return ``lang``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score`` for every non-subsumed candidate.

    Each text is read in full, lowercased (A-Z only) and split into segments at line breaks and ``.,;:!?``. Segments
    are tokenised on spaces and tabs. Per language, ``a`` is the phrase count within segments, including overlaps, and
    ``n`` is the total word count. Each split point yields two parts with counts ``l`` and ``r``, and scores
    floor(1000 * a * n / (l * r)) in exact arithmetic. The lowest score is used, with ties going to the first split.

    Null text is treated as empty and a null language as ``und``. Duplicate rows are all counted, other columns are
    ignored, and empty input produces empty output.
    """
    language = when(column(language_column).isNull(), UNDETERMINED).otherwise(
        sanitise_text(language_column)
    )
    texts = docs.select(
        language.alias("lang"), sanitise_text(text_column).alias("text")
    )
    stripes = build_merged_stripes(texts, config.max_words, config.min_count)
    by_prefix = stripes.groupBy("lang", col("prefix").alias("phrase"))
    prefix_stats = materialise(
        by_prefix.agg(F.sum("total").alias("total"), F.max("greatest").alias("longer"))
    )
    candidates = explode_extensions(stripes.where(col("prefix") != ""))
    return _score_candidates(
        materialise(_drop_subsumed(candidates, prefix_stats, config.subsuming_percent)),
        prefix_stats,
    )


def top_collocations(collocations: DataFrame, per_language: int) -> DataFrame:
    """Return each language's top rows with a 1-based ``rank``, by descending score, descending count, then phrase."""

    def take_top_n(df: DataFrame, *partition_cols: Column) -> DataFrame:
        window = Window.partitionBy("lang", *partition_cols).orderBy(
            desc("score"), desc("a"), "phrase"
        )
        return df.withColumn("rank", row_number().over(window).cast("long")).where(
            col("rank") <= per_language
        )

    # A language may have billions of phrases, so take the top N per salt bucket before the final ranking in one task.
    salt = pmod(xxhash64("phrase"), get_parallelism(collocations.sparkSession))
    return take_top_n(take_top_n(collocations, salt)).select(
        "lang", "rank", *collocations.drop("lang").columns
    )


def _drop_subsumed(
    candidates: DataFrame, prefix_stats: DataFrame, subsuming_percent: int
) -> DataFrame:
    """Drop subsumed candidates. Counts never rise as a phrase grows, so one-word extensions on either side suffice."""
    without_first_word = substr("phrase", instr("phrase", " ") + 1).alias("phrase")
    null_count = lit(None).cast("long")
    count_dfs = [
        candidates.select(
            "lang", "phrase", col("count").alias("a"), lit(0).alias("longer")
        ),
        prefix_stats.select("lang", "phrase", null_count.alias("a"), "longer"),
        candidates.select(
            "lang",
            without_first_word,
            null_count.alias("a"),
            col("count").alias("longer"),
        ),
    ]
    phrases = (
        union_all(count_dfs)
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("a"), F.max("longer").alias("longer"))
    )
    return phrases.where(100 * col("longer") < subsuming_percent * col("a")).drop(
        "longer"
    )


def _score_candidates(candidates: DataFrame, prefix_stats: DataFrame) -> DataFrame:
    n_words = size(F.split("phrase", " "))

    def split_phrase(split: Column) -> tuple[Column, Column]:
        offsets = split, split - n_words
        return tuple(
            call_function("substring_index", col("phrase"), lit(" "), offset)
            for offset in offsets
        )

    def score_split(split: Column) -> Column:
        left, right = (element_at("totals", part) for part in split_phrase(split))
        return struct(
            association_score(col("a"), left, right, n).alias("score"),
            split,
            left.alias("l"),
            right.alias("r"),
        )

    splits = sequence(lit(1), n_words - 1)
    n = element_at("totals", lit(""))
    parts = array_distinct(
        array_append(
            flatten(transform(splits, lambda split: array(*split_phrase(split)))), ""
        )
    )
    totals = prefix_stats.select("lang", col("phrase").alias("part"), "total")
    joined = lookup_join(
        candidates.withColumn("part", explode(parts)), totals, ["lang", "part"], "inner"
    )
    totals_map = map_from_entries(collect_list(struct("part", "total"))).alias("totals")
    min_score_split = array_min(transform(splits, score_split))
    phrases = (
        joined.groupBy("lang", "phrase", "a")
        .agg(totals_map)
        .withColumn("weakest", min_score_split)
    )
    return phrases.select(
        "lang", "phrase", "a", "weakest.l", "weakest.r", n.alias("n"), "weakest.score"
    )


def association_score(
    count: Column, left: Column, right: Column, n_words: Column
) -> Column:
    """Return 1000 times a phrase's observed count over its expected count if its two parts were independent.

    Products use 38-digit decimals.
    """
    count, left, right, n_words = (
        value.cast("decimal(17, 0)") for value in (count, left, right, n_words)
    )
    return call_function("div", count * n_words * _SCORE_SCALE, left * right)
