"""Text scoring with an n-gram language model smoothed by deleted interpolation (Jelinek and Mercer, 1980).

A token's probability interpolates a uniform distribution with the maximum-likelihood estimates of every order. The
mixture weights depend on the token's *bucket*: its longest context seen in training, and that context's frequency
binned by powers of two. To learn the weights, a tenth of the training texts is held out from the counts, and
expectation-maximisation fits each bucket's weights to the held-out tokens. Scoring then uses all training counts.

Every n-gram in the corpus is counted, with no pruning. The counts stay distributed (see :mod:`wakeline.llm.counting`);
only totals and the mixture weights are collected to the driver. N-grams are keyed by 64-bit hashes, so with 10^12
distinct n-grams about one lookup in 20 million hits a hash collision.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, pmod, size, xxhash64

from wakeline.frames import arrow_schema_from_ddl, union_all
from wakeline.llm import arrays
from wakeline.llm.counting import (
    BLOCK_BYTES,
    count_distinct_keys,
    count_keys,
    lookup_counts,
    map_blocks_with_counts,
)
from wakeline.llm.tables import column, materialise_with_row_ids, sanitise_text
from wakeline.llm.words import ngram_hashes, split_words

MAX_ORDER = 5
BASE_SMOOTHING = 0.1

# Words never contain whitespace, so a newline is safe to use as the end token.
_END_TOKEN_HASH = np.uint64(xxhash.xxh3_64_intdigest(b"\n"))
_DELETED_INTERPOLATION_FOLDS = 10
_BUCKETS_PER_ORDER = 64
# For weight fitting, estimates are quantised to steps of 1/4 in log2 so they fit in a byte. The last code means zero.
_CODES_PER_OCTAVE, _ZERO_CODE = 4, 255
_MAX_EM_STEPS, _EM_TOLERANCE = 300, 1e-6


def score_texts(
    docs: DataFrame,
    is_training: Column,
    order: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Train on the rows where ``is_training`` is true and score every row. Tokens are words plus one end token.

    Returns one row per document: its id, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under a unigram model with add-0.1 smoothing), ``score`` (log10 probability under
    the interpolated model) and ``perplexity``. All out-of-vocabulary words map to a single unknown token.

    Training texts get optimistic scores, so filter on ``perplexity_if_unseen``. This leave-one-out perplexity excludes
    the row's own n-grams from the counts, which makes it comparable across training and non-training rows.

    A null or empty text consists of just the end token. Duplicate rows are counted once per occurrence. With no
    training rows, every token is unknown and both scores are 0.
    """
    if not 1 <= order <= MAX_ORDER:
        raise ValueError(f"The order must be 1 to {MAX_ORDER}")
    text = sanitise_text(text_column)
    is_counted = coalesce(is_training, lit(False))
    # Split by text hash so duplicates are held out together. Otherwise they would leak and overweight long contexts.
    is_held_out = is_counted & (pmod(xxhash64(text), _DELETED_INTERPOLATION_FOLDS) == 0)
    texts = docs.select(column(id_column), text, is_counted, is_held_out)
    id_type = texts.schema[0].dataType.simpleString()
    blocks = materialise_with_row_ids(
        _pack_blocks(texts.toDF("id", "text", "is_counted", "is_held_back"), id_type),
        "block",
    )

    split_totals = (
        blocks.groupBy("is_counted", "is_held_back")
        .agg(F.sum("n_tokens"), F.sum(size("ids")))
        .collect()
    )
    n_tokens = sum(row[2] for row in split_totals)
    counts_by_order = [
        count_keys(blocks, partial(_hash_block_ngrams, width=n), n_tokens)
        for n in range(1, order + 1)
    ]
    shard_counts = union_all(
        df.withColumn("order", lit(n)) for n, df in enumerate(counts_by_order, 1)
    )

    def build_model(kind: str, totals: list) -> _NgramCounts:
        return _NgramCounts(
            kind,
            order,
            sum(row[2] for row in totals),
            sum(row[3] for row in totals),
            vocab_size,
        )

    vocab_size = count_distinct_keys(counts_by_order[0])
    train_totals = [row for row in split_totals if row.is_counted]
    retained_model = build_model(
        "retained_counts", [row for row in train_totals if not row.is_held_back]
    )
    weights = _learn_weights(blocks, shard_counts, retained_model)
    return _score_blocks(
        blocks, shard_counts, build_model("counts", train_totals), weights, id_type
    ).withColumnRenamed("id", id_column)


def _pack_blocks(texts: DataFrame, id_type: str) -> DataFrame:
    """Pack texts from the same data split into block rows, with ``tokens`` dictionary-encoded by ``vocabulary``."""
    block_bytes = BLOCK_BYTES.of(texts.sparkSession)
    schema_ddl = (
        f"is_counted boolean, is_held_back boolean, ids array<{id_type}>, n_tokens long, "
        "lengths binary, vocabulary binary, tokens binary"
    )
    schema = arrow_schema_from_ddl(schema_ddl)

    def encode_block(chunk: pa.RecordBatch) -> pa.RecordBatch:
        vocabulary, indexes, lengths = split_words(chunk["text"])
        tokens = np.insert(indexes, np.cumsum(lengths), len(vocabulary))
        compressed = [
            [zstandard.compress(array, 1)]
            for array in (lengths + 1, np.append(vocabulary, _END_TOKEN_HASH), tokens)
        ]
        split_flags = [chunk["is_counted"][:1], chunk["is_held_back"][:1]]
        ids = arrays.to_list_array(chunk["id"], [len(chunk)])
        return pa.record_batch([*split_flags, ids, [len(tokens)], *compressed], schema)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_counted = batch["is_counted"]
            is_held_out = batch["is_held_back"]
            for split_mask in (
                pc.invert(is_counted),
                is_held_out,
                pc.and_not(is_counted, is_held_out),
            ):
                yield from map(
                    encode_block,
                    arrays.iter_chunks(batch.filter(split_mask), block_bytes),
                )

    return texts.mapInArrow(pack_batches, schema_ddl)


def _decompress_array(
    block: pa.Table | pa.RecordBatch, name: str, dtype: type
) -> np.ndarray:
    # Blocks are compressed explicitly because Spark's shuffle codec does poorly on numeric arrays.
    return np.frombuffer(zstandard.decompress(block[name][0].as_py()), dtype)


def _text_lengths(block: pa.Table | pa.RecordBatch) -> np.ndarray:
    return _decompress_array(block, "lengths", np.int64)


def _hash_block_ngrams(block: pa.Table | pa.RecordBatch, width: int) -> np.ndarray:
    hashes = _decompress_array(block, "vocabulary", np.uint64)[
        _decompress_array(block, "tokens", np.int32)
    ]
    return ngram_hashes(hashes, _text_lengths(block), width)


@dataclass(frozen=True)
class _NgramCounts:
    """Accessor for one column (``kind``) of the per-shard counts, with the totals of the texts it was counted from."""

    kind: str
    order: int
    n_tokens: int
    n_texts: int
    n_words: int

    def of_tokens(self, block: pa.Table, block_counts: pa.Table) -> list[np.ndarray]:
        """Return, for each order, the count of the n-gram ending at each token."""
        counts_by_order = (
            block_counts.filter(pc.equal(block_counts["order"], n))
            for n in range(1, self.order + 1)
        )
        return [
            lookup_counts(_hash_block_ngrams(block, n), order_counts, self.kind)
            for n, order_counts in enumerate(counts_by_order, 1)
        ]

    def evidence(
        self, lengths: np.ndarray, counts: list[np.ndarray], without_own: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's bucket and one row of maximum-likelihood estimates per order (0 for unseen contexts).

        Set ``without_own`` if each text's own n-grams have already been subtracted from ``counts`` (leave-one-out).
        """
        offsets = arrays.segment_offsets(lengths)
        buckets = np.zeros(offsets[-1], np.int32)
        estimates = np.empty((self.order, offsets[-1]))
        context_counts = np.repeat(self.n_tokens - without_own * lengths, lengths)
        for n, order_counts in enumerate(counts, 1):
            np.divide(order_counts, np.maximum(context_counts, 1), out=estimates[n - 1])
            buckets = np.where(
                context_counts > 0,
                n * _BUCKETS_PER_ORDER + np.frexp(context_counts)[1],
                buckets,
            )
            # The n-gram ending at the previous token is the next order's context. All texts share one start context.
            context_counts = np.roll(order_counts, 1)
            context_counts[offsets[:-1]] = self.n_texts - without_own
        return buckets, estimates


def _counts_within_texts(ngrams: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Count the occurrences of each token's n-gram within its own text."""
    keys = ngrams + arrays.segment_ids(lengths).view(np.uint64)
    _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
    return counts[inverse]


def fit_mixture(estimates: np.ndarray, frequencies: np.ndarray) -> np.ndarray:
    """Fit mixture weights by expectation-maximisation. ``estimates`` has a row per component and a column per event.

    Each component gets a pseudocount of one, so no weight becomes zero.
    """
    weights = np.full(len(estimates), 1 / len(estimates))
    for _ in range(_MAX_EM_STEPS):
        expected_counts = 1 + weights * (
            estimates @ (frequencies / (weights @ estimates))
        )
        weights, previous_weights = expected_counts / expected_counts.sum(), weights
        if np.abs(weights - previous_weights).max() < _EM_TOLERANCE:
            break
    return weights


def _learn_weights(
    blocks: DataFrame, shard_counts: DataFrame, retained_model: _NgramCounts
) -> np.ndarray:
    """Learn the interpolation weights of the uniform distribution and each order, with one column per bucket.

    All held-out tokens are aggregated by their quantised estimates, which bounds the rows per bucket at any corpus size.
    A bucket with no held-out tokens falls back to the nearest fitted bucket of the same order, then to equal weights.
    """
    shifts = 8 * np.arange(retained_model.order + 1)[:, None]

    def count_events(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        buckets, estimates = retained_model.evidence(
            _text_lengths(block), retained_model.of_tokens(block, block_counts)
        )
        codes = np.rint(
            -_CODES_PER_OCTAVE
            * np.log2(np.maximum(estimates, 2 ** (-_ZERO_CODE / _CODES_PER_OCTAVE)))
        )
        events, n = np.unique(
            (np.vstack((codes, buckets)).astype(np.int64) << shifts).sum(axis=0),
            return_counts=True,
        )
        return pa.table({"bucket": events >> shifts[-1], "event": events, "n": n})

    def fit_bucket(key: tuple, events: pa.Table) -> pa.Table:
        bucket = key[0].as_py()
        events = events.sort_by("event")
        codes = (
            events["event"].to_numpy() >> shifts[: bucket // _BUCKETS_PER_ORDER]
            & _ZERO_CODE
        )
        uniform = np.full(len(events), 1 / (retained_model.n_words + 1))
        estimates = np.vstack(
            (
                uniform,
                np.where(codes < _ZERO_CODE, 2 ** (-codes / _CODES_PER_OCTAVE), 0),
            )
        )
        return pa.table(
            {
                "bucket": [bucket],
                "weights": [fit_mixture(estimates, events["n"].to_numpy())],
            }
        )

    shard_counts = shard_counts.where("is_held_back").select(
        "block", "shard", "order", retained_model.kind
    )
    partial_counts = map_blocks_with_counts(
        blocks.where("is_held_back"),
        shard_counts,
        count_events,
        "bucket long, event long, n long",
    )
    events = partial_counts.groupBy("bucket", "event").agg(F.sum("n").alias("n"))
    fitted_weights = dict(
        events.groupBy("bucket")
        .applyInArrow(fit_bucket, "bucket long, weights array<double>")
        .collect()
    )

    weights = np.zeros(
        (retained_model.order + 1, (retained_model.order + 1) * _BUCKETS_PER_ORDER)
    )
    for bucket in range(weights.shape[1]):
        n = bucket // _BUCKETS_PER_ORDER
        neighbours = sorted(
            (abs(other - bucket), other)
            for other in fitted_weights
            if other // _BUCKETS_PER_ORDER == n
        )
        weights[: n + 1, bucket] = (
            fitted_weights[neighbours[0][1]] if neighbours else 1 / (n + 1)
        )
    return weights


def _score_blocks(
    blocks: DataFrame,
    shard_counts: DataFrame,
    model: _NgramCounts,
    weights: np.ndarray,
    id_type: str,
) -> DataFrame:
    schema_ddl = (
        f"id {id_type}, n_tokens long, n_known long, train_tokens long, "
        "base_score double, score double, score_if_unseen double"
    )
    schema = arrow_schema_from_ddl(schema_ddl)

    def sum_log_probs(probs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return np.add.reduceat(np.log10(probs), arrays.segment_offsets(lengths)[:-1])

    def interpolate(buckets: np.ndarray, estimates: np.ndarray) -> np.ndarray:
        probs = weights[0][buckets] / (model.n_words + 1)
        for order_weights, estimate in zip(weights[1:], estimates):
            probs += order_weights[buckets] * estimate
        return probs

    def score_block(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        ngram_counts = model.of_tokens(block, block_counts)
        lengths = _text_lengths(block)
        token_stats = [
            lengths,
            arrays.count_by_segment(ngram_counts[0] > 0, lengths),
            np.full(len(lengths), model.n_tokens),
        ]
        smoothed_total = model.n_tokens + BASE_SMOOTHING * (model.n_words + 1)
        base_scores = sum_log_probs(
            (ngram_counts[0] + BASE_SMOOTHING) / smoothed_total, lengths
        )
        scores = scores_if_unseen = sum_log_probs(
            interpolate(*model.evidence(lengths, ngram_counts)), lengths
        )
        if block["is_counted"][0].as_py():
            for n, order_counts in enumerate(ngram_counts, 1):
                order_counts -= _counts_within_texts(
                    _hash_block_ngrams(block, n), lengths
                )
            scores_if_unseen = sum_log_probs(
                interpolate(*model.evidence(lengths, ngram_counts, without_own=True)),
                lengths,
            )
        return pa.table(
            [
                pc.list_flatten(block["ids"]),
                *token_stats,
                base_scores,
                scores,
                scores_if_unseen,
            ],
            schema,
        )

    scored = map_blocks_with_counts(
        blocks,
        shard_counts.select("block", "shard", "order", model.kind),
        score_block,
        schema_ddl,
    )
    mean_log_probs = {
        f"perplexity{suffix}": col(f"score{suffix}") / col("n_tokens")
        for suffix in ("", "_if_unseen")
    }
    return scored.withColumns(
        {name: F.pow(10.0, -mean) for name, mean in mean_log_probs.items()}
    ).drop("score_if_unseen")
