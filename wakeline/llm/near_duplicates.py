"""Near-duplicate detection using bottom-k MinHash sketches with a single hash function.

1. A document's sketch holds its k smallest shingle hashes. Documents with identical shingle sets become one node.
2. An inverted index on sketch values generates candidate pairs. Similar sketches share most of their values, so it is
   enough to index each under its rarest ones (prefix filtering). Common phrases therefore produce no inverted lists,
   except among texts that contain nothing else, such as pages from one template. Those are reindexed under
   progressively wider :mod:`wakeline.llm.combinations` of their values until the lists are short.
3. Each pair's similarity is estimated from the sketch of its union, and pairs well below the threshold are dropped.
4. The remaining pairs are verified by exact Jaccard similarity. Full shingle sets are only loaded at this stage.

Thousands of near duplicates would produce millions of pairs that all pass the estimate. To avoid this, the members of
a long list are first compared only with its most central member, and those that overlap it form a *cluster* (the
``crowd`` column). Pairs are generated only across different clusters and unclustered documents. Within a cluster,
:mod:`wakeline.llm.crowds` handles steps 2 to 4.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    count,
    explode,
    first,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    max_by,
    min_by,
    posexplode,
    size,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from wakeline.frames import arrow_schema_from_ddl, union_all
from wakeline.llm import arrays
from wakeline.llm.combinations import SketchCombinations, plan_combinations
from wakeline.llm.components import (
    find_component_roots,
    min_by_component,
    replace_with_roots,
    include_root_nodes,
)
from wakeline.llm.counting import (
    BLOCK_BYTES,
    count_keys,
    lookup_counts,
    map_blocks_with_counts,
)
from wakeline.llm.crowds import find_roots_with_clusters
from wakeline.llm.similarity import SimilarityConfig
from wakeline.llm.tables import (
    document_key,
    join_by_document_key,
    materialise,
    materialise_with_row_ids,
    sanitise_text,
    unwrap_rows,
    with_batch_results,
)
from wakeline.llm.words import shingle_sets
from wakeline.operators.joins import broadcast_if_small, lookup_join, salted_join
from wakeline.settings import Setting

# An inverted list is considered long if it has more than this many members outside its largest cluster.
MAX_LIST_OUTLIERS = Setting("spark.wakeline.llm.listOutsiders", 16)

_PARITY_WORDS = 8
_MAX_SHORT_LIST_SIZE = 6
_MEMBERS_PER_TASK = 8_192
_ENTRY_SCHEMA = "node long, n_shingles long, n_retained long, n_needed long, parity array<long>, listed array<long>"


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group near duplicates, returning one row per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the document's connected component, and ``kept`` is true if it equals the
    row's id. A null text or one with no words has no shingles and matches nothing. Rows with a null id are matched as
    usual; ``component_id`` is null only if every id in the group is. Rows sharing an id are each matched on their own text.
    """
    doc_id = col("document.id")
    first_id = col("first.id")
    return _assign_groups(docs, similarity, id_column, text_column).select(
        doc_id.alias(id_column),
        "n_shingles",
        first_id.alias("component_id"),
        doc_id.eqNullSafe(first_id).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep only the first row of each group, with all its columns. If that row is itself duplicated, keep one copy."""
    grouped = _assign_groups(docs, similarity, id_column, text_column)
    row_counts = grouped.groupBy(
        "document", (col("document") == col("first")).alias("is_first")
    ).count()
    duplicates = materialise(
        row_counts.where(~col("is_first") | (col("count") > 1)).drop("count")
    )
    flagged = join_by_document_key(
        docs, document_key(id_column, text_column), duplicates
    )
    deduplicated = flagged.where(isnull("is_first")).select("row")
    if not duplicates.where("is_first").isEmpty():
        canonical_row = min_by("row", xxhash64(to_json("row"))).alias("row")
        deduplicated = deduplicated.union(
            flagged.where("is_first")
            .groupBy("document")
            .agg(canonical_row)
            .select("row")
        )
    return unwrap_rows(deduplicated)


def _assign_groups(
    docs: DataFrame, similarity: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's ``document`` key, its ``n_shingles`` and the key of the ``first`` document in its group."""
    texts = docs.select(
        document_key(id_column, text_column).alias("document"),
        sanitise_text(text_column).alias("text"),
    )
    sketched = materialise_with_row_ids(_compute_sketches(texts, similarity), "node")
    by_digest = sketched.where(col("n_shingles") > 0).groupBy("digest")
    min_node = F.min("node").alias("node")
    nodes = materialise(
        by_digest.agg(
            min_node, F.min("document").alias("document"), count("*").alias("copies")
        )
    )
    distinct_sketches = by_digest.agg(
        min_node,
        F.max("n_shingles").alias("n_shingles"),
        first("sketch").alias("sketch"),
    )
    entries = materialise(
        _build_index_entries(distinct_sketches.drop("digest"), similarity)
    )

    clusters = find_component_roots(_pair_with_centres(entries, similarity))
    node_sketches = sketched.select("node", "sketch")
    candidate_pairs = _meetings_across_crowds(
        entries, clusters, node_sketches, similarity
    )
    pairs = materialise(
        _filter_by_sketch_estimate(
            materialise(_overlapping(candidate_pairs, similarity)),
            node_sketches,
            similarity,
        )
    )
    paired_nodes = _ends(pairs).withColumn("root", lit(None).cast("long"))
    candidate_nodes = (
        include_root_nodes(clusters)
        .union(paired_nodes)
        .groupBy("node")
        .agg(F.max("root").alias("crowd"))
    )
    shingles = materialise(
        _full_sets(
            texts,
            materialise(candidate_nodes.join(nodes.select("node", "document"), "node")),
            similarity,
        )
    )
    edges = _filter_pairs(
        pairs, shingles.select("node", "shingles"), similarity.is_linked
    )
    if clusters.isEmpty():
        roots = find_component_roots(edges)
    else:
        roots = find_roots_with_clusters(
            shingles.where(isnotnull("crowd")), edges, similarity
        )

    duplicate_nodes = nodes.join(
        min_by_component(nodes, "document", roots), "node", "left"
    )
    duplicate_nodes = duplicate_nodes.where((col("copies") > 1) | isnotnull("least"))
    first_by_digest = materialise(
        duplicate_nodes.select("digest", coalesce("least", "document").alias("first"))
    )
    assigned = lookup_join(
        sketched.select("document", "n_shingles", "digest", "node"),
        first_by_digest,
        ["digest"],
    )
    return assigned.select(
        "document", "n_shingles", coalesce("first", "document").alias("first")
    )


def _compute_sketches(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    def sketch_chunk(chunk: pa.Array) -> tuple:
        hashes, sizes = shingle_sets(chunk, similarity.shingle_words)
        digests = [
            xxhash.xxh3_128_digest(text_hashes)
            for text_hashes in arrays.split_segments(hashes, sizes)
        ]
        bottom_k = hashes[arrays.segment_positions(sizes) < similarity.sketch_size]
        return (
            sizes,
            digests,
            arrays.packed(bottom_k, np.minimum(sizes, similarity.sketch_size)),
        )

    result_schema = "n_shingles long, digest binary, sketch binary"
    return with_batch_results(
        texts, col("text"), lambda: sketch_chunk, result_schema
    ).drop("text")


def _full_sets(
    texts: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Recompute the full shingle sets of the candidates, which is cheaper than storing them for every document."""

    def shingle_chunk(chunk: pa.Array) -> tuple:
        hashes, sizes = shingle_sets(chunk, similarity.shingle_words)
        return sizes, arrays.packed(hashes, sizes)

    candidate_texts = (
        texts.join(broadcast_if_small(candidates), "document")
        .drop("document")
        .dropDuplicates(["node"])
    )
    return with_batch_results(
        candidate_texts,
        col("text"),
        lambda: shingle_chunk,
        "n_shingles long, shingles binary",
    ).drop("text")


def _build_index_entries(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build an index entry for each node that may have a match. ``listed`` holds its index keys, rarest first.

    Prefix filtering: if two sketches share n values, the rarest shared value is not among the last n - 1 of either, so
    those are not indexed. Neither are values unique to one sketch. ``parity`` is a 512-bit XOR bitmap of the sketch.
    """
    block_bytes = BLOCK_BYTES.of(sketches.sparkSession)
    schema = arrow_schema_from_ddl(_ENTRY_SCHEMA)

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            chunk
            for batch in batches
            for chunk in arrays.iter_chunks(batch, block_bytes)
        ):
            values = arrays.unpacked(chunk["sketch"], np.uint64)[0]
            binary_columns = [
                [array.tobytes()]
                for array in (
                    chunk["node"].to_numpy(),
                    chunk["n_shingles"].to_numpy(),
                    values,
                )
            ]
            yield pa.record_batch(
                [*binary_columns, [len(values)]],
                ["nodes", "set_sizes", "values", "n_values"],
            )

    def unpack_values(block: pa.RecordBatch | pa.Table) -> np.ndarray:
        return arrays.unpacked(block["values"], np.uint64)[0]

    def build_entries(block: pa.Table, block_counts: pa.Table) -> pa.Table:
        nodes, set_sizes = (
            arrays.unpacked(block[name], np.int64)[0] for name in ("nodes", "set_sizes")
        )
        values = unpack_values(block)
        sizes = np.minimum(set_sizes, similarity.sketch_size)
        counts = lookup_counts(values, block_counts)
        sketch_ids = arrays.segment_ids(sizes)
        min_overlap = similarity.needed_overlap(set_sizes)
        # Sketches are sorted ascending and the sort is stable, so frequency ties break the same way in every sketch.
        by_rarity = np.lexsort((counts, sketch_ids))
        is_indexed = (
            arrays.segment_positions(sizes) <= (sizes - min_overlap)[sketch_ids]
        ) & (counts[by_rarity] > 1)
        index_keys = arrays.to_list_array(
            values[by_rarity[is_indexed]].view(np.int64),
            arrays.count_by_segment(is_indexed, sizes),
        )
        parity = np.zeros(len(nodes) * _PARITY_WORDS, np.int64)
        bits = (values % (64 * _PARITY_WORDS)).astype(np.int64)
        np.bitwise_xor.at(
            parity, sketch_ids * _PARITY_WORDS + bits // 64, 1 << (bits % 64)
        )
        parities = arrays.to_list_array(parity, np.full(len(nodes), _PARITY_WORDS))
        return pa.table(
            [nodes, set_sizes, sizes, min_overlap, parities, index_keys], schema
        )

    blocks = sketches.mapInArrow(
        pack_batches, "nodes binary, set_sizes binary, values binary, n_values long"
    )
    blocks = materialise_with_row_ids(blocks, "block").withColumns(
        {"is_counted": lit(True), "is_held_back": lit(False)}
    )
    shard_counts = count_keys(
        blocks, unpack_values, blocks.agg(zeroifnull(F.sum("n_values"))).first()[0]
    )
    return map_blocks_with_counts(
        blocks, shard_counts, build_entries, _ENTRY_SCHEMA
    ).where(size("listed") > 0)


def _build_inverted_lists(entries: DataFrame) -> DataFrame:
    member = struct(*entries.drop("listed").columns).alias("member")
    return entries.select(posexplode("listed").alias("rarity", "value"), member)


def _pair_with_centres(entries: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Pair each long list's members with its centre: the member with the fewest rarer values, likely the original."""
    members = _build_inverted_lists(entries)
    list_stats = members.groupBy("value").agg(
        F.min(struct("rarity", "member")).alias("centre"), count("*").alias("n")
    )
    centres = list_stats.where(col("n") > _MAX_SHORT_LIST_SIZE).select(
        "value", col("centre.member").alias("pivot")
    )
    candidate_pairs = salted_join(
        members, centres, ["value"], "inner", _MEMBERS_PER_TASK
    )
    return _overlapping(
        candidate_pairs.where(col("member.node") != col("pivot.node")), similarity
    )


def _meetings_across_crowds(
    entries: DataFrame,
    clusters: DataFrame,
    sketches: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Generate candidate (``member``, ``pivot``) pairs that share an inverted list but not a cluster.

    All members of a long list are reindexed, so a matching pair is found in a later round instead. Lists in the final
    round are paired regardless of length.
    """
    entries = materialise(
        replace_with_roots(entries.withColumn("root", col("node")), "root", clusters)
    )
    lists = materialise(_mixed_lists(entries))
    pair_dfs = []
    is_long = col("n_outsiders") > MAX_LIST_OUTLIERS.of(entries.sparkSession)
    for combinations in plan_combinations(similarity):
        if not _needs_splitting(lists):
            break
        pair_dfs.append(_pair_across_clusters(entries, lists.where(~is_long)))
        entries = materialise(
            _listed_again(entries, lists.where(is_long), sketches, combinations)
        )
        lists = materialise(_mixed_lists(entries))
    return union_all([*pair_dfs, _pair_across_clusters(entries, lists)])


def _mixed_lists(entries: DataFrame) -> DataFrame:
    """Return the ``largest`` cluster, ``n_members`` and ``n_outsiders`` of each list spanning multiple clusters.

    An unclustered node counts as its own cluster.
    """
    cluster_sizes = (
        _build_inverted_lists(entries)
        .groupBy("value", col("member.root").alias("root"))
        .count()
        .groupBy("value")
    )
    lists = cluster_sizes.agg(
        max_by("root", struct("count", "root")).alias("largest"),
        F.sum("count").alias("n_members"),
        (F.sum("count") - F.max("count")).alias("n_outsiders"),
    )
    return lists.where(col("n_outsiders") > 0)


def _needs_splitting(lists: DataFrame) -> bool:
    """Return whether the size-weighted mean outlier count is over the limit, or any list has too many for one task."""
    n_members = col("n_members").cast("double")
    n_outliers = col("n_outsiders")
    mean_exceeds_limit = F.sum(n_members * n_outliers) > F.sum(
        n_members
    ) * MAX_LIST_OUTLIERS.of(lists.sparkSession)
    return bool(
        lists.agg(mean_exceeds_limit | (F.max(n_outliers) > _MEMBERS_PER_TASK)).first()[
            0
        ]
    )


def _pair_across_clusters(entries: DataFrame, lists: DataFrame) -> DataFrame:
    """Pair the members of each list that are in different clusters. The pivot never comes from the largest cluster."""
    members = _build_inverted_lists(entries)
    member_root = col("member.root")
    pivot_root = col("pivot.root")
    largest_root = col("largest")
    pivots = (
        members.join(lists, "value")
        .where(member_root != largest_root)
        .select("value", largest_root, col("member").alias("pivot"))
    )
    candidate_pairs = salted_join(
        members, pivots, ["value"], "inner", _MEMBERS_PER_TASK
    )
    return candidate_pairs.where(
        (member_root == largest_root) | (member_root < pivot_root)
    ).select("member", "pivot")


def _listed_again(
    entries: DataFrame,
    lists: DataFrame,
    sketches: DataFrame,
    combinations: SketchCombinations,
) -> DataFrame:
    """Reindex the members of ``lists``, using combinations of their sketch values as the new index keys."""

    def compute_keys(chunk: pa.Array) -> tuple:
        keys = combinations.keys(*arrays.unpacked(chunk, np.uint64))
        return (arrays.to_list_array(keys.ravel(), np.full(*keys.shape)),)

    postings = entries.select("node", explode("listed").alias("value"))
    nodes = broadcast_if_small(
        materialise(
            lookup_join(postings, lists, ["value"], "inner").select("node").distinct()
        )
    )
    members = entries.drop("listed").join(sketches.join(nodes, "node"), "node")
    return with_batch_results(
        members, col("sketch"), lambda: compute_keys, "listed array<long>"
    ).drop("sketch")


def _overlapping(candidate_pairs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the distinct pairs whose set sizes and parity bitmaps do not rule out the required overlap.

    The Hamming distance between two parity bitmaps is a lower bound on the size of the sketches' symmetric difference.
    """
    member, pivot = col("member"), col("pivot")
    sizes = member["n_shingles"], pivot["n_shingles"]
    hamming_distance = sum(
        bit_count(member["parity"][i].bitwiseXOR(pivot["parity"][i]))
        for i in range(_PARITY_WORDS)
    )
    max_distance = (
        member["n_retained"]
        + pivot["n_retained"]
        - 2 * greatest(member["n_needed"], pivot["n_needed"])
    )
    filtered = candidate_pairs.where(
        (100 * least(*sizes) >= similarity.percent * greatest(*sizes))
        & (hamming_distance <= max_distance)
    )
    node_ids = member["node"], pivot["node"]
    return filtered.select(
        greatest(*node_ids).alias("member"), least(*node_ids).alias("pivot")
    ).distinct()


def _ends(pairs: DataFrame) -> DataFrame:
    return pairs.select(explode(F.array("member", "pivot")).alias("node"))


def _filter_by_sketch_estimate(
    pairs: DataFrame, sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep the pairs that pass the union-sketch estimate. A semi-join limits the shuffle to the sketches they need."""
    return _filter_pairs(
        pairs,
        sketches.join(broadcast_if_small(_ends(pairs)), "node", "left_semi"),
        similarity.is_likely,
    )


def _filter_pairs(
    pairs: DataFrame,
    node_sets: DataFrame,
    predicate: Callable[[np.ndarray, np.ndarray], bool],
) -> DataFrame:
    """Keep the pairs whose sets satisfy ``predicate``. ``node_sets`` holds each node and its packed, ascending values."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [
                arrays.split_segments(*arrays.unpacked(batch[side], np.uint64))
                for side in ("of_member", "of_pivot")
            ]
            yield batch.select(["member", "pivot"]).filter(
                pa.array(map(predicate, *sides), pa.bool_())
            )

    pairs_with_sets = pairs.join(node_sets.toDF("member", "of_member"), "member").join(
        node_sets.toDF("pivot", "of_pivot"), "pivot"
    )
    return pairs_with_sets.mapInArrow(filter_batches, "member long, pivot long")
