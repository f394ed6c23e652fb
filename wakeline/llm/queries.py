"""Queries that run each operator on a full standard table with production parameters, plus reference SQL if possible.

The tables are Parquet datasets in one directory: ``documents`` (doc_id, text, lang), ``benchmark`` (item_id, text),
``labels`` (doc_id, quality), ``pages`` (page_id, url) and ``embeddings`` (vec_id, embedding).
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
    zeroifnull,
)

from wakeline.frames import create_local_df
from wakeline.llm.byte_bpe import ByteBpe
from wakeline.llm.collocations import top_collocations, mine_collocations
from wakeline.llm.decontamination import find_contamination
from wakeline.llm.embedding_dedup import group_similar_vectors
from wakeline.llm.language_id import train_language_identifier
from wakeline.llm.language_model import score_texts
from wakeline.llm.line_dedup import delete_repeated_runs
from wakeline.llm.near_duplicates import SimilarityConfig, group_near_duplicates
from wakeline.llm.quality import score_quality, train_quality_model
from wakeline.llm.secret_scan import BASE_DETECTORS, find_secrets
from wakeline.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

# Blocklist of adult, tracking, gambling, pharmacy and spam sites under each of the example domains.
BLOCKED_DOMAINS = [
    f"{site}.example.{tld}"
    for site in (
        "ads-track",
        "adult-x",
        "casino-win",
        "cheap-pills",
        "free-bets",
        "spam-farm",
    )
    for tld in ("com", "net", "org")
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning a small table across all cores because text processing is CPU-intensive."""
    docs = read_table(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    return docs.repartition(n_cores) if docs.rdd.getNumPartitions() < n_cores else docs


def load_default_tokenizer(folder: str | None = None) -> ByteBpe:
    """Load the multilingual tokenizer from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return ByteBpe.from_rank_file(
        f"{folder or os.environ['TOKENIZER_DIR']}/{RANK_FILE}"
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether a document is in the held-out fold. A null id gives null, which excludes the row from training."""
    return crc32(col("doc_id").cast("string")) % n_folds == fold


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_documents(spark, data_dir).select("doc_id", "text")


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matching benchmark items and maximum containment."""
    with_matches = find_contamination(
        _read_texts(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return with_matches.select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        size("matches").cast("long").alias("n_items"),
        zeroifnull(array_max("matches.containment")).alias("containment"),
    )


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, with the reason."""
    blocked = create_local_df(spark, zip(BLOCKED_DOMAINS), "domain string")
    return classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"),
        blocked,
        URL_RULES,
    ).drop("url")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts and a digest of the base detectors' matches, plus the spans of all secrets."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    base_kinds = [detector.kind for detector in BASE_DETECTORS]
    return find_secrets(_read_texts(spark, data_dir)).select(
        "doc_id",
        *[
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out 20% of the documents from training."""
    docs = read_documents(spark, data_dir)
    held_out = _in_fold(0, 5)
    predictions = train_language_identifier(docs.where(~held_out)).identify(
        docs.select("doc_id", "text")
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of three lines, or of fifty words, that duplicate earlier text in the corpus."""
    cleaned = delete_repeated_runs(_read_texts(spark, data_dir))
    return cleaned.select(
        "doc_id", "text", size("removed_lines").cast("long").alias("n_lines_removed")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using a Jaccard similarity threshold of 0.8 on word bigrams."""
    return group_near_duplicates(
        _read_texts(spark, data_dir), SimilarityConfig(shingle_words=2)
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and cluster using a cosine similarity threshold of 0.95."""
    return group_similar_vectors(read_table(spark, data_dir, "embeddings"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out the labels of 25% of the documents from training."""
    docs = _read_texts(spark, data_dir)
    held_out = _in_fold(2, 4)
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").where(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's likelihood under a trigram model, holding out 10% of the documents from training."""
    held_out = _in_fold(0, 10)
    scores = score_texts(_read_texts(spark, data_dir), is_training=~held_out)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, and digests of its token ids and of the decoded bytes."""
    encoded = load_default_tokenizer().round_trip(_read_texts(spark, data_dir))
    return encoded.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("token_ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations per language, among phrases of two to five words seen at least 100 times."""
    return top_collocations(
        mine_collocations(read_documents(spark, data_dir)), per_language=2000
    )


def _lower_sql(expr: str) -> str:
    return (
        f"translate({expr}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def _shingles_sql(table: str, id_column: str, pattern: str, width: int) -> str:
    """Return SQL that selects the distinct shingles of each ``id``, with their count as ``size``."""
    return f"""
        SELECT id, shingle, count(*) OVER (PARTITION BY id) AS size
        FROM (
            SELECT DISTINCT id, unnest(list_transform(
                range(1, greatest(len(words) - {width}, 0) + 2),
                lambda i: array_to_string(words[i : i + {width - 1}], ' '))) AS shingle
            FROM (SELECT {id_column} AS id, regexp_extract_all({_lower_sql("text")}, '{pattern}') AS words FROM {table})
            WHERE len(words) > 0
        )
    """


def _components_sql(table: str, id_column: str) -> str:
    """Return CTEs that compute connected ``components (id, component_id)`` from symmetric ``links (a, b)``."""
    return f"""
        reached (id, other) AS (
            SELECT {id_column}, {id_column} FROM {table} UNION SELECT id, b FROM reached JOIN links ON other = a
        ),
        components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)
    """


_PLAIN_WORD = r"[\pL\pM\pN]+"
_SPACED_WORD = r"[^\x20\x09-\x0D]+"

CONTAMINATED_DOCUMENTS_SQL = f"""
    WITH contained AS (
        SELECT d.id AS doc_id, count(*) / i.size AS share
        FROM ({_shingles_sql("documents", "doc_id", _PLAIN_WORD, 5)}) d
        JOIN ({_shingles_sql("benchmark", "item_id", _PLAIN_WORD, 5)}) i USING (shingle)
        GROUP BY d.id, i.id, i.size HAVING 100 * count(*) >= 80 * i.size
    )
    SELECT doc_id, count(share) > 0 AS contaminated, count(share) AS n_items, coalesce(max(share), 0) AS containment
    FROM documents LEFT JOIN contained USING (doc_id) GROUP BY doc_id
"""

PAGE_VERDICTS_SQL = f"""
    WITH rules (rule_verdict, rule_host, rule_path) AS (
        VALUES {", ".join(str((rule.verdict, rule.host, rule.path)) for rule in URL_RULES)}
    ),
    parts AS (
        SELECT page_id, {_lower_sql("regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1)")} AS host,
            regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path,
            '.' || regexp_replace(regexp_replace(host, '.*@', ''), '[.]?(:[0-9]*)?$', '') AS bare
        FROM pages
    ),
    judged AS (
        SELECT *, len(list_filter({BLOCKED_DOMAINS}, lambda listed: ends_with(bare, '.' || listed))) > 0 AS is_listed
        FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
        QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC) = 1
    )
    SELECT page_id, host, path, rule_host || rule_path AS rule,
        coalesce(rule_verdict, CASE WHEN is_listed THEN 'block' ELSE 'allow' END) AS verdict, is_listed
    FROM judged
"""

NEAR_DUPLICATE_DOCUMENTS_SQL = f"""
    WITH RECURSIVE shingles AS MATERIALIZED ({_shingles_sql("documents", "doc_id", _SPACED_WORD, 2)}),
    links AS MATERIALIZED (
        SELECT x.id AS a, y.id AS b FROM shingles x JOIN shingles y USING (shingle)
        GROUP BY x.id, y.id, x.size, y.size HAVING 100 * count(*) >= 80 * (x.size + y.size - count(*))
    ),
    {_components_sql("documents", "doc_id")}
    SELECT id AS doc_id, coalesce(size, 0) AS n_shingles, component_id, id = component_id AS kept
    FROM components LEFT JOIN (SELECT DISTINCT id, size FROM shingles) USING (id)
"""

NEAR_DUPLICATE_EMBEDDINGS_SQL = f"""
    WITH RECURSIVE vectors AS MATERIALIZED (
        SELECT vec_id, embedding::DOUBLE[] AS v FROM embeddings
        WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
            AND len(list_filter(embedding, lambda x: x <> 0)) > 0
    ),
    links AS MATERIALIZED (
        SELECT x.vec_id AS a, y.vec_id AS b FROM vectors x JOIN vectors y ON x.vec_id <> y.vec_id
        WHERE CASE WHEN len(x.v) = len(y.v) THEN list_cosine_similarity(x.v, y.v) >= 0.95 END
    ),
    {_components_sql("embeddings", "vec_id")}
    SELECT id AS vec_id, (SELECT count(*) FROM links WHERE a = id) AS n_links, component_id, id = component_id AS kept
    FROM components
"""

DOCUMENT_COLLOCATIONS_SQL = rf"""
    WITH pieces AS (
        SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(
            unnest(regexp_split_to_array({_lower_sql("text")}, '[.,;:!?\x0A-\x0D]')), '[^\x20\x09]+') AS words
        FROM documents
    ),
    counts AS MATERIALIZED (
        SELECT lang, phrase, count(*) AS f
        FROM (
            SELECT lang, unnest(flatten(list_transform(range(1, 6), lambda width: list_transform(
                range(1, len(words) - width + 2), lambda i: array_to_string(words[i : i + width - 1], ' '))))) AS phrase
            FROM pieces
        )
        GROUP BY ALL HAVING f >= 100
    ),
    sizes AS (SELECT lang, sum(len(words))::BIGINT AS n FROM pieces GROUP BY lang),
    cuts AS MATERIALIZED (
        SELECT *, unnest(range(1, len(words))) AS k
        FROM (SELECT lang, phrase, f AS a, string_split(phrase, ' ') AS words FROM counts)
    ),
    inside AS (
        SELECT lang, a, unnest(list_transform(
            range(1, len(words) - k + 2), lambda i: array_to_string(words[i : i + k - 1], ' '))) AS phrase
        FROM cuts
    ),
    scored AS (
        SELECT c.lang, c.phrase, a, x.f AS l, y.f AS r, n,
            (1000::HUGEINT * a * n // (x.f::HUGEINT * y.f))::BIGINT AS score
        FROM cuts c JOIN sizes s ON s.lang = c.lang
        JOIN counts x ON x.lang = c.lang AND x.phrase = array_to_string(words[:k], ' ')
        JOIN counts y ON y.lang = c.lang AND y.phrase = array_to_string(words[k + 1:], ' ')
        WHERE NOT EXISTS (FROM inside i WHERE i.lang = c.lang AND i.phrase = c.phrase AND i.a >= c.a)
        QUALIFY row_number() OVER (PARTITION BY c.lang, c.phrase ORDER BY score, k) = 1
    )
    SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
        phrase, a, l, r, n, score
    FROM scored QUALIFY rank <= 2000
"""
