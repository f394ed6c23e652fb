"""Compression-based language identification.

Each language has a Zstandard raw-content dictionary made of plain sample text. A document is assigned the language
whose dictionary compresses it best. Identification takes a single scan with no shuffle.
"""

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import batched, groupby

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    desc,
    greatest,
    isnotnull,
    length,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from wakeline.llm.tables import (
    BatchTransform,
    column,
    sanitise_text,
    unwrap_rows,
    with_batch_results,
    wrap_rows,
)
from wakeline.operators.joins import create_lookup_table
from wakeline.problems import log

UNDETERMINED = "und"

# In long texts, back-references to the text itself outweigh the dictionary, so short frames are compressed separately.
_FRAME_BYTES = 1024
_MIN_MATCH_BYTES = 6
_LANGUAGE_BATCH_SIZE = 64
_MIN_EXCERPT_BYTES = 64
_OVERSAMPLING = 2
_LETTERS_ONLY = bytes(
    byte if byte > 127 or chr(byte).isalpha() else 32 for byte in range(256)
)


def _normalise_text(text: str) -> bytes:
    """Lowercase the text and remove low-signal content: ASCII digits, punctuation and consecutive duplicate words."""
    return b" ".join(
        [
            word
            for word, _ in groupby(
                text.lower().encode().translate(_LETTERS_ONLY).split()
            )
        ]
    )


def _split_frames(text: str) -> list[bytes]:
    """Normalise the text and split it into frames for compression. Return an empty list if it has no letters."""
    data = b" %b " % _normalise_text(text) if any(map(str.isalpha, text)) else b""
    return [
        data[start : start + _FRAME_BYTES]
        for start in range(0, len(data), _FRAME_BYTES)
    ]


def _make_compressed_size_fn(content: bytes) -> Callable[[list[bytes]], int]:
    """Return a function that computes the total compressed size of frames, using ``content`` as the dictionary."""
    # Setting a target length makes the fast strategy store literals uncompressed. With Huffman coding, literals would
    # be almost as cheap as matches, and the wrong dictionary would score nearly as well as the right one.
    params = zstandard.ZstdCompressionParameters.from_level(
        1,
        source_size=_FRAME_BYTES,
        dict_size=len(content),
        strategy=zstandard.STRATEGY_FAST,
        target_length=1,
        min_match=_MIN_MATCH_BYTES,
        hash_log=max(zstandard.HASHLOG_MIN, (len(content) - 1).bit_length()),
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, compression_params=params
    ).compress
    return lambda frames: sum(map(len, map(compress, frames)))


@dataclass(frozen=True)
class LanguageIdentifier:
    dictionaries: Mapping[str, bytes] = field(repr=False)
    min_margin: float = 0.02

    def identify(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``rejected`` columns, based only on each document's full text.

        ``score`` is the relative margin, from 0 to 1, between the best and second-best compressed sizes. If only one
        language is known, the baseline is the size without a dictionary. Texts scoring below ``min_margin`` are
        rejected but keep their prediction. Ties are broken alphabetically. Texts that are null or have no letters are
        labelled ``und`` with score 0 and rejected, as are all texts if the model has no languages.
        """
        return with_batch_results(
            docs,
            sanitise_text(text_column),
            self._step,
            "lang_pred string, score double, rejected boolean",
        )

    def drop_rejected(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Return the documents whose language prediction is not rejected, unchanged."""
        return unwrap_rows(
            self.identify(wrap_rows(docs, text=column(text_column))).where(
                ~col("rejected")
            )
        )

    def _step(self) -> BatchTransform:
        language_batches = list(batched(self.dictionaries, _LANGUAGE_BATCH_SIZE))
        baseline_size_fn = _make_compressed_size_fn(b" ")

        # A compressor uses several times its dictionary's size in memory, so each task caches one batch at a time.
        @lru_cache(maxsize=1)
        def get_size_fns(languages: tuple[str, ...]) -> list:
            return [
                (_make_compressed_size_fn(self.dictionaries[language]), language)
                for language in languages
            ]

        def predict(
            frames: list[bytes], top_two: list[tuple[int, str]]
        ) -> tuple[str, float, bool]:
            if not frames or not top_two:
                return UNDETERMINED, 0.0, True
            (best_size, language), *others = top_two
            margin = max(
                0.0,
                1 - best_size / (others[0][0] if others else baseline_size_fn(frames)),
            )
            return language, margin, margin < self.min_margin

        def predict_batch(texts: pa.Array) -> zip:
            frames_by_text = list(map(_split_frames, texts.to_pylist()))
            top_two_by_text = [[] for _ in range(len(texts))]
            for size_fns in map(get_size_fns, language_batches):
                for frames, top_two in zip(frames_by_text, top_two_by_text):
                    top_two[:] = sorted(
                        top_two
                        + [
                            (size_fn(frames), language)
                            for size_fn, language in size_fns
                        ]
                    )[:2]
            return zip(*map(predict, frames_by_text, top_two_by_text))

        return predict_batch


def train_language_identifier(
    docs: DataFrame,
    language_column: str = "lang",
    text_column: str = "text",
    sample_texts: int = 400,
    dictionary_bytes: int = 128 << 10,
    total_bytes: int = 32 << 20,
    min_margin: float = LanguageIdentifier.min_margin,
) -> LanguageIdentifier:
    """Build a dictionary for each language from at most ``sample_texts`` of its distinct texts.

    Each dictionary is capped at ``dictionary_bytes``, split evenly among excerpts of the sampled texts. Space unused by
    short texts is reallocated to longer ones. Texts and excerpts are sampled by text hash, so duplicates count once and
    the result is independent of ids and row order. Rows with a null language or no letters are ignored.

    Any number of languages is supported. The combined dictionary size is capped at ``total_bytes``, allocated in
    proportion to the number of sampled texts. The rarest labels are dropped, with a warning, only if the budget cannot
    provide 64 bytes per language.
    """
    text = sanitise_text(text_column)
    labelled = docs.select(
        column(language_column).cast("string").alias("language"), text.alias("text")
    )
    labelled = labelled.where(isnotnull("language") & col("text").rlike(r"\p{L}"))
    labelled = labelled.withColumn("draw", shiftrightunsigned(xxhash64("text"), 1))
    counts_df = labelled.groupBy("language").agg(
        greatest(approx_count_distinct("draw"), lit(1)).alias("n")
    )
    text_counts = dict(
        counts_df.orderBy(desc("n"), "language").take(
            total_bytes // _MIN_EXCERPT_BYTES + 1
        )
    )
    if len(text_counts) * _MIN_EXCERPT_BYTES > total_bytes:
        log.warning(
            "Labels as rare as %r do not fit into total_bytes, and are not learned",
            text_counts.popitem()[0],
        )
    budgets = _allocate_budgets(
        {language: min(n, sample_texts) for language, n in text_counts.items()},
        dictionary_bytes,
        total_bytes,
    )

    # Normalisation shortens text, so fetch two characters for every byte of an excerpt's budget.
    sampling_plans = [
        (
            language,
            2.0**63 * _OVERSAMPLING * n_texts / text_counts[language],
            n_texts,
            2 * n_bytes // n_texts + 1,
        )
        for language, (n_texts, n_bytes) in budgets.items()
    ]
    sampling_plans = create_lookup_table(
        docs.sparkSession,
        sampling_plans,
        "language string, cutoff double, n_texts int, span int",
    )
    sampled = labelled.join(sampling_plans, "language").where(
        col("draw") <= col("cutoff")
    )
    start = 1 + col("draw") % greatest(length("text") - col("span") + 1, lit(1))
    excerpt = col("text").substr(start.cast("int"), col("span")).alias("excerpt")
    excerpts = sampled.select("language", "draw", excerpt, "n_texts").distinct()
    row_number = F.row_number().over(
        Window.partitionBy("language").orderBy("draw", "excerpt")
    )

    excerpts_by_language = defaultdict(list)
    for row in sorted(
        excerpts.withColumn("place", row_number)
        .where(col("place") <= col("n_texts"))
        .collect()
    ):
        excerpts_by_language[row.language].append(b" " + _normalise_text(row.excerpt))
    dictionaries = {
        language: _truncate_to_fit(parts, budgets[language][1] - 1) + b" "
        for language, parts in excerpts_by_language.items()
    }
    return LanguageIdentifier(dictionaries, min_margin)


def _allocate_budgets(
    text_counts: Mapping[str, int], dictionary_bytes: int, total_bytes: int
) -> dict[str, tuple[int, int]]:
    """Return the ``(n_texts, n_bytes)`` budget for each language."""
    remaining_bytes = total_bytes - len(text_counts) * _MIN_EXCERPT_BYTES
    total_texts = sum(text_counts.values())
    budgets = {}
    for language, n in text_counts.items():
        n_bytes = min(
            dictionary_bytes, _MIN_EXCERPT_BYTES + remaining_bytes * n // total_texts
        )
        budgets[language] = max(1, min(n, n_bytes // _MIN_EXCERPT_BYTES)), n_bytes
    return budgets


def _truncate_to_fit(parts: list[bytes], max_bytes: int) -> bytes:
    """Concatenate the parts, truncating each to the largest common length limit that fits within ``max_bytes``."""
    max_length = (
        bisect_right(
            range(max_bytes + 1),
            max_bytes,
            key=lambda limit: sum(min(len(part), limit) for part in parts),
        )
        - 1
    )
    return b"".join(part[:max_length] for part in parts)
