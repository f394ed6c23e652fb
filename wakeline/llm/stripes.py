"""Exact counts of frequent phrases in a corpus, using the stripes pattern (Lin and Dyer, 2010).

A *stripe* maps a prefix of words to the counts of the words that follow it. Each text block emits one stripe per
prefix, and stripes with the same prefix are summed element-wise. Every occurrence of the prefix is counted, under the
empty word if no candidate word follows it. A merged stripe therefore gives the prefix's own count, its frequent
extensions and their maximum count.

Prefixes grow by one word per pass. A phrase can only be frequent if the phrases obtained by dropping its first or last
word are both frequent, so a Bloom filter from the previous pass prunes most entries. The filter has a bounded size;
false positives add work but do not affect the counts. To handle skew, the stripe of a very frequent prefix is split
into *lanes*: sub-partitions by the hash of the following word.

Most stripes are tiny, so all stripes that a block sends to the same *shard* of prefixes are packed into one row.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from math import ceil
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    explode,
    lit,
    nullif,
    octet_length,
    unhex,
    zeroifnull,
)

from wakeline.frames import arrow_schema_from_ddl, get_parallelism, union_all
from wakeline.kernels.batches import group_offsets
from wakeline.llm import arrays
from wakeline.llm.counting import (
    BLOCK_BYTES,
    COUNTS,
    SHARD_KEYS,
    pack_counts,
    unpack_counts,
)
from wakeline.llm.hash_filter import HashFilter, build_hash_filter
from wakeline.llm.tables import materialise
from wakeline.llm.words import hash_values, ngram_hashes

# Phrases never span a stop character; spaces delimit the words within a phrase.
STOPS, SPACES = b".,;:!?\n\v\f\r", b" \t"

_LETTER, _SPACE, _STOP = range(3)
_BYTE_CLASSES = np.array(
    [
        _STOP if byte in STOPS else _SPACE if byte in SPACES else _LETTER
        for byte in range(256)
    ],
    np.uint8,
)

_TEXT_BYTES_PER_WORD = 6
_SHARDS_PER_TASK, _LANES_PER_SHARD = 8, 2
_SMALLEST_LANE, _MOST_LANES = 1 << 12, 1 << 20
_PARTIAL_STRIPES_SCHEMA = (
    f"shard long, keys binary, sizes {COUNTS}, words binary, counts {COUNTS}"
)
_MERGED_STRIPES_SCHEMA = "lang string, prefix string, total long, greatest long, extensions map<string, long>"


@dataclass(frozen=True)
class _FrequentPrefixes:
    """Task-side summary of the frequent phrases of one width: a Bloom filter and lane counts for ``heavy`` hitters."""

    width: int
    known: HashFilter | None
    heavy: np.ndarray
    heavy_lanes: np.ndarray

    def lanes_of(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.heavy):
            return np.ones(len(hashes), np.int64)
        n_lanes = self.heavy_lanes.take(
            np.searchsorted(self.heavy, hashes), mode="clip"
        )
        return np.where(arrays.isin_sorted(hashes, self.heavy), n_lanes, 1)


class _Stripes(NamedTuple):
    """Stripes in columnar form: a key and size per stripe, and the flattened words and counts of their entries.

    A key has three space-separated parts: ``whole`` or ``lane``, the hex-encoded language, and the prefix.
    """

    keys: pa.Array
    sizes: np.ndarray
    words: pa.Array
    counts: np.ndarray

    def packed(self, shards: np.ndarray) -> list:
        """Serialise the stripes into columns with one packed row per shard, given each stripe's shard."""
        order = np.argsort(shards, kind="stable")
        compress = zstandard.ZstdCompressor(1).compress
        (shard_ids, n_stripes), sizes = (
            np.unique(shards, return_counts=True),
            self.sizes[order],
        )
        entry_indices = np.repeat(
            arrays.segment_offsets(self.sizes)[order], sizes
        ) + arrays.segment_positions(sizes)
        n_entries = arrays.count_by_segment(sizes, n_stripes)
        lists = arrays.to_list_array(
            self.keys.take(order), n_stripes
        ), arrays.to_list_array(self.words.take(entry_indices), n_entries)
        keys, words = (
            _map_binary(pc.binary_join(texts, "\n").view(pa.binary()), compress)
            for texts in lists
        )
        return [
            shard_ids,
            keys,
            pack_counts(sizes, n_stripes),
            words,
            pack_counts(self.counts[entry_indices], n_entries),
        ]

    @classmethod
    def unpacked(cls, batch: pa.RecordBatch) -> Self:
        lines = (
            _map_binary(batch[name], zstandard.ZstdDecompressor().decompress)
            for name in ("keys", "words")
        )
        keys, words = (
            pc.split_pattern(texts.view(pa.string()), "\n").flatten() for texts in lines
        )
        return cls(
            keys, unpack_counts(batch["sizes"]), words, unpack_counts(batch["counts"])
        )

    @classmethod
    def sum_of(cls, partials: list[Self]) -> Self:
        """Merge partial stripes into one stripe per key by summing their counts element-wise."""
        keys, sizes, words, counts = zip(*partials)
        keys, words = (
            pa.concat_arrays(texts).dictionary_encode() for texts in (keys, words)
        )
        key_ids = np.repeat(
            keys.indices.to_numpy().astype(np.int64), np.concatenate(sizes)
        )
        entries, inverse = np.unique(
            key_ids * len(words.dictionary) + words.indices.to_numpy(),
            return_inverse=True,
        )
        (key_ids, word_ids), sums = np.divmod(entries, len(words.dictionary)), np.zeros(
            len(entries), np.int64
        )
        np.add.at(sums, inverse, np.concatenate(counts))
        return cls(
            keys.dictionary, np.bincount(key_ids), words.dictionary.take(word_ids), sums
        )

    def settled(self, min_count: int, schema: pa.Schema) -> pa.RecordBatch:
        """Reduce fully merged stripes to their totals and frequent extensions, dropping infrequent prefixes."""
        keys = pc.split_pattern(self.keys, " ", max_splits=2)
        totals = arrays.count_by_segment(self.counts, self.sizes)
        stripe_types, *key_columns = (
            pc.list_element(keys, index) for index in range(3)
        )
        is_frequent = (self.counts >= min_count) & (
            pc.binary_length(self.words).to_numpy() > 0
        )
        max_counts = np.maximum.reduceat(
            self.counts * is_frequent, arrays.segment_offsets(self.sizes)[:-1]
        )
        offsets = pa.array(
            arrays.segment_offsets(arrays.count_by_segment(is_frequent, self.sizes)),
            pa.int32(),
        )
        extensions = pa.MapArray.from_arrays(
            offsets, self.words.filter(is_frequent), self.counts[is_frequent]
        )
        batch = pa.record_batch([*key_columns, totals, max_counts, extensions], schema)
        return batch.filter(pc.or_(pc.equal(stripe_types, "lane"), totals >= min_count))


def _map_binary(values: pa.Array, func: Callable[[bytes], bytes]) -> pa.Array:
    return pa.array(map(func, values.to_numpy(zero_copy_only=False)), pa.binary())


class _TokenBlock:
    """A tokenized batch of ``lang`` and ``text`` rows. Each text must end with a stop character.

    Word ids are assigned in hash order, with 0 reserved for the empty word, so a lane is a contiguous range of ids.
    """

    def __init__(self, rows: pa.RecordBatch):
        data, sizes = arrays.unpacked(pc.ascii_lower(rows["text"]), np.uint8)
        byte_classes = _BYTE_CLASSES[data]
        is_letter = byte_classes == _LETTER
        starts, ends = (
            np.flatnonzero(np.diff(is_letter, prepend=False)).reshape(-1, 2).T
        )
        encoded = arrays.packed(data[is_letter], ends - starts).dictionary_encode()
        hashes = hash_values(encoded.dictionary)
        order = np.argsort(hashes)
        word_ids = np.empty_like(order)
        word_ids[order] = np.arange(1, len(order) + 1)
        self.vocabulary = pa.concat_arrays(
            [pa.array([b""]), encoded.dictionary.take(order)]
        ).view(pa.string())
        self.hashes = np.append(np.uint64(0), hashes[order])
        self.words = word_ids[encoded.indices.to_numpy()]
        self.piece_lengths = np.diff(
            np.searchsorted(starts, np.flatnonzero(byte_classes == _STOP)), prepend=0
        )
        languages = rows["lang"].dictionary_encode()
        text_offsets = np.searchsorted(starts, arrays.segment_offsets(sizes))
        self.language_names = languages.dictionary
        self.languages = np.repeat(languages.indices.to_numpy(), np.diff(text_offsets))

    def phrase_hashes(self, width: int) -> np.ndarray:
        """Return the hash of the ``width``-word n-gram ending at each word, salted with its language."""
        salts = hash_values(self.language_names.cast(pa.binary()))
        return ngram_hashes(
            self.hashes[self.words] + salts[self.languages], self.piece_lengths, width
        )

    def stripes(
        self, prefixes: _FrequentPrefixes, n_shards: int
    ) -> tuple[_Stripes, np.ndarray]:
        """Build one stripe per lane of each candidate prefix, and return the stripes with their shard ids."""
        end_positions, hashes, next_words = self._occurrences(prefixes)
        lags = range(prefixes.width - 1, -1, -1)
        prefix_ids = self.languages[end_positions].astype(np.int64)
        for lag in lags:
            pairs = pa.array(
                prefix_ids * len(self.hashes) + self.words[end_positions - lag]
            )
            prefix_ids = pairs.dictionary_encode().indices.to_numpy().astype(np.int64)
        representatives = np.zeros(prefix_ids.max(initial=0) + 1, np.int64)
        representatives[prefix_ids] = np.arange(len(prefix_ids))
        entries, counts = np.unique(
            prefix_ids * len(self.hashes) + next_words, return_counts=True
        )
        prefix_ids, next_words = np.divmod(entries, len(self.hashes))
        representatives = representatives[prefix_ids]

        n_lanes = prefixes.lanes_of(hashes[representatives])
        lanes = (self.hashes[next_words] >> 40).astype(np.int64) * n_lanes >> 24
        stripe_starts = np.flatnonzero(
            np.diff(prefix_ids, prepend=-1) | np.diff(lanes, prepend=-1)
        )
        positions = end_positions[representatives[stripe_starts]]
        words = [self.vocabulary.take(self.words[positions - lag]) for lag in lags]
        stripe_types = pc.if_else(n_lanes[stripe_starts] > 1, "lane", "whole")
        key_parts = (
            stripe_types,
            self.language_names.take(self.languages[positions]),
            *(words or [""]),
        )
        keys = pc.binary_join_element_wise(*key_parts, " ")
        sizes = np.diff(stripe_starts, append=len(entries))
        shards = (
            (hashes[representatives[stripe_starts]] >> 8).astype(np.int64)
            + lanes[stripe_starts]
        ) % n_shards
        return _Stripes(keys, sizes, self.vocabulary.take(next_words), counts), shards

    def _occurrences(
        self, prefixes: _FrequentPrefixes
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each prefix occurrence's end position, hash and next word id. The empty prefix precedes every word."""
        if not prefixes.width:
            return (
                np.arange(len(self.words)),
                np.zeros(len(self.words), np.uint64),
                self.words,
            )
        hashes = self.phrase_hashes(prefixes.width)
        positions = arrays.segment_positions(self.piece_lengths)
        is_frequent = (positions >= prefixes.width - 1) & prefixes.known.may_hold(
            hashes
        )
        end_positions = np.flatnonzero(is_frequent)
        return (
            end_positions,
            hashes[end_positions],
            np.append(self.words * (is_frequent & (positions > 0)), 0)[
                end_positions + 1
            ],
        )


def build_merged_stripes(texts: DataFrame, max_words: int, min_count: int) -> DataFrame:
    """Build merged stripes for the empty prefix and every frequent phrase of fewer than ``max_words`` words.

    ``texts`` must have non-null ``lang`` and ``text`` columns. The result has one row per stripe, or per lane if split:
    ``lang``, ``prefix``, ``total`` (sum of its counts), ``extensions`` (words that follow at least ``min_count`` times)
    and ``greatest`` (maximum count among those extensions).
    """
    spark = texts.sparkSession
    texts = texts.select(F.hex("lang"), concat("text", lit("."))).toDF("lang", "text")
    n_words = (
        texts.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
        / _TEXT_BYTES_PER_WORD
    )
    n_shards = max(get_parallelism(spark), ceil(n_words / SHARD_KEYS.of(spark)))
    empty_prefix = _FrequentPrefixes(
        0, None, np.zeros(1, np.uint64), np.array([n_shards])
    )
    passes = [_count_stripes(texts, empty_prefix, min_count, n_shards)]
    while len(passes) < max_words and (
        prefixes := _summarise_frequent_phrases(passes[-1], len(passes), n_shards)
    ):
        passes.append(_count_stripes(texts, prefixes, min_count, n_shards))
    return union_all(passes).withColumn("lang", unhex("lang").cast("string"))


def _count_stripes(
    texts: DataFrame, prefixes: _FrequentPrefixes, min_count: int, n_shards: int
) -> DataFrame:
    spark = texts.sparkSession
    partial_schema = arrow_schema_from_ddl(_PARTIAL_STRIPES_SCHEMA)
    merged_schema = arrow_schema_from_ddl(_MERGED_STRIPES_SCHEMA)
    block_bytes = BLOCK_BYTES.of(spark)
    shard_keys = SHARD_KEYS.of(spark)

    def emit_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            chunk
            for batch in batches
            for chunk in arrays.iter_chunks(batch, block_bytes)
        ):
            stripes, shards = _TokenBlock(block).stripes(prefixes, n_shards)
            yield pa.record_batch(stripes.packed(shards), partial_schema)

    def merge_stripes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Merge each shard's stripes incrementally, so entries repeated across blocks do not increase memory use."""
        batches_with_offsets = (
            (batch, group_offsets(pa.table(batch), ["shard"]))
            for batch in filter(len, batches)
        )
        runs = (
            batch[start:end]
            for batch, offsets in batches_with_offsets
            for start, end in pairwise(offsets)
        )
        for _, shard_batches in groupby(runs, lambda run: run["shard"][0]):
            buffered = []
            for shard_batch in shard_batches:
                buffered.append(_Stripes.unpacked(shard_batch))
                if sum(len(part.counts) for part in buffered[1:]) > shard_keys:
                    buffered = [_Stripes.sum_of(buffered)]
            yield _Stripes.sum_of(buffered).settled(min_count, merged_schema)

    n_tasks = max(get_parallelism(spark), ceil(n_shards / _SHARDS_PER_TASK))
    partial_stripes = texts.mapInArrow(
        emit_stripes, _PARTIAL_STRIPES_SCHEMA
    ).repartitionById(n_tasks, (col("shard") % n_tasks).cast("int"))
    return materialise(
        partial_stripes.sortWithinPartitions("shard").mapInArrow(
            merge_stripes, _MERGED_STRIPES_SCHEMA
        )
    )


def explode_extensions(stripes: DataFrame) -> DataFrame:
    """Explode merged stripes into one row of ``lang``, ``phrase`` and ``count`` per extension."""
    entries = stripes.select(
        "lang", "prefix", explode("extensions").alias("word", "count")
    )
    return entries.select(
        "lang",
        concat_ws(" ", nullif("prefix", lit("")), "word").alias("phrase"),
        "count",
    )


def _summarise_frequent_phrases(
    stripes: DataFrame, width: int, n_shards: int
) -> _FrequentPrefixes | None:
    """Summarise one pass's extensions for the next. The Bloom filter and heavy-hitter list are both bounded in size."""
    spark = stripes.sparkSession
    phrases = explode_extensions(stripes)
    n_phrases, n_occurrences, max_count = phrases.agg(
        count("*"), F.sum("count"), F.max("count")
    ).first()
    if not n_phrases:
        return None
    target_lane_size = max(
        _SMALLEST_LANE, n_occurrences // (_LANES_PER_SHARD * n_shards)
    )
    lane_size = max(
        min(SHARD_KEYS.of(spark), target_lane_size), ceil(n_occurrences / _MOST_LANES)
    )

    def hash_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes = (
                _TokenBlock(batch)
                .phrase_hashes(width)
                .view(np.int64)[width - 1 :: width]
            )
            yield pa.record_batch(
                {"hash": hashes, "lanes": -(-batch["count"].to_numpy() // lane_size)}
            )

    def hash_phrases(df: DataFrame) -> DataFrame:
        texts = df.select("lang", concat("phrase", lit(".")).alias("text"), "count")
        return texts.mapInArrow(hash_batches, "hash long, lanes long")

    heavy_hitters = np.zeros((2, 0), np.int64)
    if max_count > lane_size:
        heavy_hitters = np.array(
            hash_phrases(phrases.where(col("count") > lane_size)).toArrow().columns
        )
    hashes, n_lanes = heavy_hitters[:, np.argsort(heavy_hitters[0].astype(np.uint64))]
    bloom_filter = build_hash_filter(hash_phrases(phrases).select("hash"), n_phrases)
    return _FrequentPrefixes(width, bloom_filter, hashes.astype(np.uint64), n_lanes)
