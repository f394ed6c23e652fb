"""Detect short benchmark items in long documents using size-partitioned MinHash containment search.

The *containment* of an item in a document is the fraction of the item's word shingles that occur in the document.
Jaccard similarity tends to zero as documents grow, so items and documents are sketched asymmetrically:

* Items are partitioned by shingle count, in powers of two. An item's MinHash sketch is its k smallest hashes, where k
  is one more than the number of missing shingles allowed at the partition's upper size bound.
* For each partition, a document's sketch is all of its hashes up to the maximum hash in the partition's sketches, so it
  grows with the document. Documents too small to contain any of a partition's items skip that partition.

A document that contains an item must therefore share a minimum number of the item's sketch values, so there are no
false negatives. Candidates are verified against the full shingle sets. An item shorter than the shingle width becomes
a single shingle of its own length, and documents are also shingled at each of those widths.

If the item index is small enough to broadcast, the corpus is scanned once with no shuffle. Otherwise the sketches are
joined, which takes three or four scans regardless of the number of items.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    explode,
    isnull,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    unhex,
)

from wakeline.frames import repartition_for_tasks
from wakeline.llm import arrays
from wakeline.llm.hash_filter import build_hash_filter
from wakeline.llm.tables import (
    column,
    materialise,
    materialise_with_row_ids,
    sanitise_text,
    unwrap_rows,
    with_batch_results,
    wrap_rows,
)
from wakeline.llm.words import TokenizedTexts, multi_width_shingle_sets, split_words
from wakeline.operators.joins import broadcast_if_small, lookup_join
from wakeline.settings import BROADCAST_BYTES

# Each word takes at least two bytes of text and adds at most one shingle and one sketch entry (24 bytes) to the index.
_INDEX_BYTES_PER_TEXT_BYTE = 12
_INDEX_BYTES_PER_ITEM = 128
_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\pL\pM\pN]"


@dataclass(frozen=True)
class ContainmentConfig:
    """Match criteria: a document must contain at least ``percent`` percent of an item's distinct word shingles.

    A word is a run of letters, marks and digits, and matching is case-insensitive for A-Z, so markup and typography do
    not prevent a match. Items shorter than a shingle must occur in full. Items with fewer than ``min_words`` words
    never match.
    """

    shingle_words: int = 5
    percent: int = 80
    min_words: int = 1

    def __post_init__(self):
        if min(self.shingle_words, self.min_words) < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles and items need a word, and percent must be 1 to 100"
            )

    def may_lack(self, item_size: int | np.ndarray) -> int | np.ndarray:
        return item_size * (100 - self.percent) // 100


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    translation_table = np.array(
        [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)],
        np.uint8,
    )
    data, sizes = arrays.unpacked(
        pc.replace_substring_regex(texts, _NON_ASCII_SEPARATOR, " "), np.uint8
    )
    return split_words(arrays.packed(translation_table[data], sizes).view(pa.string()))


def _concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    return np.repeat(starts, sizes) + arrays.segment_positions(sizes)


@dataclass(frozen=True)
class _SizePartition:
    """Sorted sketch values for items of similar size, with the item index for each value."""

    least_document_size: int
    values: np.ndarray
    items: np.ndarray

    def hits(
        self, hashes: np.ndarray, sizes: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each document with a sketch match and its matching items, repeated once per shared value."""
        sketch_indices = np.flatnonzero(
            (hashes <= self.values[-1])
            & np.repeat(sizes >= self.least_document_size, sizes)
        )
        hit_indices = sketch_indices[
            arrays.isin_sorted(hashes[sketch_indices], self.values)
        ]
        doc_indices, counts = np.unique(
            np.searchsorted(np.cumsum(sizes), hit_indices, "right"), return_counts=True
        )
        for doc_index, values in zip(
            doc_indices.tolist(), arrays.split_segments(hashes[hit_indices], counts)
        ):
            starts, ends = (
                np.searchsorted(self.values, values, side) for side in ("left", "right")
            )
            yield doc_index, self.items[_concat_ranges(starts, ends - starts)]


class _ItemSketches:
    """Shingle sets, size partitions, sketches and match thresholds for a batch of items."""

    def __init__(self, texts: pa.Array, containment: ContainmentConfig):
        words = _tokenize(
            pc.if_else(_tokenize(texts).lengths >= containment.min_words, texts, "")
        )
        self.widths = np.minimum(words.lengths, containment.shingle_words)
        self.hashes, self.sizes = multi_width_shingle_sets(
            words, [containment.shingle_words]
        )
        self.starts = arrays.segment_offsets(self.sizes)
        self.size_bounds = 2 ** np.ceil(np.log2(np.maximum(self.sizes, 1))).astype(
            np.int64
        )
        self.sketch_sizes = np.minimum(
            containment.may_lack(self.size_bounds) + 1, self.sizes
        )
        self.values = self.hashes[_concat_ranges(self.starts[:-1], self.sketch_sizes)]
        self.needed_hits = self.sketch_sizes - containment.may_lack(self.sizes)
        self.needed_shingles = self.sizes - containment.may_lack(self.sizes)


class _ItemIndex(_ItemSketches):
    def __init__(self, items: pa.Table, containment: ContainmentConfig):
        super().__init__(items["text"].combine_chunks(), containment)
        self.ids = items["item_id"].to_pylist()
        self.partitions = []
        self.used_widths = sorted(
            {*self.widths.tolist(), containment.shingle_words} - {0}
        )
        item_indices = arrays.segment_ids(self.sketch_sizes)
        for bound in np.unique(self.size_bounds[item_indices]):
            entries = np.flatnonzero(self.size_bounds[item_indices] == bound)
            entries = entries[np.argsort(self.values[entries])]
            min_doc_size = self.needed_shingles[item_indices[entries]].min()
            self.partitions.append(
                _SizePartition(
                    min_doc_size, self.values[entries], item_indices[entries]
                )
            )

    def search(self, texts: pa.Array) -> list[list[tuple]]:
        """Return the ``(item_id, containment)`` matches for each text."""
        hashes, sizes = multi_width_shingle_sets(_tokenize(texts), self.used_widths)
        shingle_sets = arrays.split_segments(hashes, sizes)
        matches = defaultdict(list)
        for partition in self.partitions:
            for doc_index, hits in partition.hits(hashes, sizes):
                items, n_hits = np.unique(hits, return_counts=True)
                matches[doc_index] += self._verified(
                    items[n_hits >= self.needed_hits[items]], shingle_sets[doc_index]
                )
        return [matches[doc_index] for doc_index in range(len(texts))]

    def _verified(self, items: np.ndarray, doc_shingles: np.ndarray) -> list[tuple]:
        sizes = self.sizes[items]
        is_shared = arrays.isin_sorted(
            self.hashes[_concat_ranges(self.starts[items], sizes)], doc_shingles
        )
        shared_counts = arrays.count_by_segment(is_shared, sizes)
        match_indices = np.flatnonzero(shared_counts >= self.needed_shingles[items])
        return [
            (self.ids[items[i]], shared_counts[i] / sizes[i]) for i in match_indices
        ]


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    containment: ContainmentConfig = ContainmentConfig(),
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Add a ``matches`` column with the ``item_id`` and ``containment`` of each matching item, sorted by id.

    The array is empty if the text is uncontaminated, empty or null, or if there are no items. Duplicate items are
    reported once, and items without an id are reported with a null id.
    """
    items = items.select(
        column(item_id_column).alias("item_id"),
        sanitise_text(item_text_column).alias("text"),
    )
    docs_with_matches = _with_matches(
        wrap_rows(docs, text=sanitise_text(text_column)), items, containment
    )
    return unwrap_rows(docs_with_matches, matches=sort_array("matches"))


def drop_contaminated(
    docs: DataFrame,
    items: DataFrame,
    containment: ContainmentConfig = ContainmentConfig(),
    text_column: str = "text",
    item_text_column: str = "text",
) -> DataFrame:
    """Return the documents that match no item, unchanged. Rows with null or empty text are retained."""
    items = items.select(
        lit(0).alias("item_id"), sanitise_text(item_text_column).alias("text")
    )
    docs_with_matches = _with_matches(
        wrap_rows(docs, text=sanitise_text(text_column)), items, containment
    )
    return unwrap_rows(docs_with_matches.where(size("matches") == 0))


def _with_matches(
    rows: DataFrame, items: DataFrame, containment: ContainmentConfig
) -> DataFrame:
    items = items.distinct()
    text_bytes = octet_length(
        concat_ws(" ", col("item_id").cast("string"), "text")
    ).cast("long")
    index_bytes = (
        items.agg(
            F.sum(text_bytes * _INDEX_BYTES_PER_TEXT_BYTE + _INDEX_BYTES_PER_ITEM)
        ).first()[0]
        or 0
    )
    search_fn = (
        _search_by_index
        if index_bytes <= BROADCAST_BYTES.of(rows.sparkSession)
        else _search_by_join
    )
    return search_fn(rows, items, containment)


def _search_by_index(
    rows: DataFrame, items: DataFrame, containment: ContainmentConfig
) -> DataFrame:
    index = _ItemIndex(items.toArrow(), containment)
    schema = f"matches array<struct<item_id: {items.schema['item_id'].dataType.simpleString()}, containment: double>>"
    return with_batch_results(
        rows, col("text"), lambda: lambda texts: [index.search(texts)], schema
    )


def _search_by_join(
    rows: DataFrame, items: DataFrame, containment: ContainmentConfig
) -> DataFrame:
    """Find matches by joining document and item sketches. Texts are deduplicated by digest and matched once."""

    def sketch_items(texts: pa.Array) -> tuple:
        sketches = _ItemSketches(texts, containment)
        hash_columns = arrays.packed(
            sketches.hashes, sketches.sizes
        ), arrays.to_list_array(sketches.values.view(np.int64), sketches.sketch_sizes)
        return (
            sketches.widths,
            sketches.sizes,
            sketches.needed_hits,
            sketches.needed_shingles,
            *hash_columns,
        )

    sketch_schema = "width long, size long, needed_hits long, needed_shingles long, shingles binary, sketch array<long>"
    items = with_batch_results(
        items, col("text"), lambda: sketch_items, sketch_schema
    ).drop("text")
    items = materialise_with_row_ids(items.where(col("size") > 0), "item")
    widths = sorted(
        {*items.agg(collect_set("width")).first()[0], containment.shingle_words}
    )
    rows = rows.withColumn("digest", unhex(sha2("text", 256)))
    texts = rows.select("digest", "text")
    pairs = lookup_join(
        materialise(_find_candidate_pairs(texts, items, widths)),
        items.drop("sketch"),
        ["item"],
        "inner",
    )
    verified_pairs = _count_shared_shingles(pairs, texts, widths).where(
        col("shared") >= col("needed_shingles")
    )
    match = struct("item_id", (col("shared") / col("size")).alias("containment"))
    matches_by_digest = materialise(
        verified_pairs.groupBy("digest").agg(collect_list(match).alias("matches"))
    )
    return lookup_join(rows, matches_by_digest, ["digest"]).withColumn(
        "matches", coalesce("matches", array())
    )


def _find_candidate_pairs(
    texts: DataFrame, items: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Return the ``(digest, item)`` pairs whose sketches share enough values.

    A Bloom filter drops most non-matching hashes before the shuffle.
    """
    item_hashes = items.select(
        "item", "needed_hits", "needed_shingles", explode("sketch").alias("value")
    )
    bloom_filter = build_hash_filter(item_hashes.select("value"), item_hashes.count())

    def sketch_docs(batch: pa.Array) -> tuple:
        hashes, sizes = multi_width_shingle_sets(_tokenize(batch), widths)
        in_filter = bloom_filter.may_hold(hashes)
        return sizes, arrays.to_list_array(
            hashes[in_filter].view(np.int64), arrays.count_by_segment(in_filter, sizes)
        )

    doc_sketches = with_batch_results(
        texts, col("text"), lambda: sketch_docs, "n_shingles long, sketch array<long>"
    )
    doc_hashes = materialise(
        doc_sketches.select(
            "digest", "n_shingles", explode("sketch").alias("value")
        ).distinct()
    )
    hits = lookup_join(doc_hashes, item_hashes, ["value"], "inner").where(
        col("n_shingles") >= col("needed_shingles")
    )
    hit_counts = hits.groupBy("digest", "item", "needed_hits").count()
    return hit_counts.where(col("count") >= col("needed_hits")).select("digest", "item")


def _count_shared_shingles(
    pairs: DataFrame, texts: DataFrame, widths: Sequence[int]
) -> DataFrame:
    """Add ``shared``, the number of the item's shingles that occur in the text.

    Each text is shuffled once and sorted directly before its candidate rows, rather than repeated for every pair.
    """
    candidate_digests = broadcast_if_small(
        materialise(pairs.select("digest").distinct())
    )
    candidate_texts = texts.join(
        candidate_digests, "digest", "left_semi"
    ).dropDuplicates(["digest"])
    output_schema = pairs.select(
        "digest", "item_id", "size", "needed_shingles", col("size").alias("shared")
    ).schema

    def count_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared_counts = []
            for text, shingles in zip(batch["text"], batch["shingles"]):
                if text.is_valid:
                    doc_shingles = multi_width_shingle_sets(
                        _tokenize(pa.array([text])), widths
                    )[0]
                else:
                    shared_counts.append(
                        np.count_nonzero(
                            arrays.isin_sorted(
                                np.frombuffer(shingles.as_py(), np.uint64), doc_shingles
                            )
                        )
                    )
            pair_rows = batch.filter(batch["text"].is_null()).select(
                output_schema.names[:-1]
            )
            yield pair_rows.append_column("shared", pa.array(shared_counts, pa.int64()))

    texts_and_pairs = repartition_for_tasks(
        candidate_texts.unionByName(pairs, allowMissingColumns=True), "digest"
    )
    return texts_and_pairs.sortWithinPartitions("digest", isnull("text")).mapInArrow(
        count_shared, output_schema
    )
