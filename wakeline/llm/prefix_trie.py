"""Build a prefix trie over a table of conversations to find shared prefixes and the savings from caching them.

1. Hash each turn's role and text to a 128-bit digest. A conversation is a *path* of digests, so no text is shuffled.
2. Sort the paths and split them into *shards* of bounded size. A hot prefix spans more shards instead of causing skew.
3. In each shard, dictionary-encode the turns, build a double-array trie from the paths, and traverse it to emit nodes.
4. Merge aggregates globally for nodes on a shard's first or last path, the only ones that can appear in other shards.

Very long conversations are split by depth into *bands*. Each band's path starts with an *anchor*, a digest of all
preceding turns, so the bands form independent tries whose totals are rolled up into their parent paths.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_prepend,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat_ws,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    length,
    lit,
    lpad,
    octet_length,
    row_number,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from wakeline.frames import arrow_schema_from_ddl, build_arrow_table
from wakeline.llm import arrays
from wakeline.llm.conversations import TurnColumns
from wakeline.llm.double_array import ROOT, DoubleArrayTrie
from wakeline.llm.tables import column, materialise
from wakeline.operators.joins import broadcast_if_small
from wakeline.operators.sequences import Sequences
from wakeline.settings import Setting

# Size limits: bytes of path data per shard (20 bytes per turn), and turns of a conversation stored in a single row.
SHARD_BYTES = Setting("spark.wakeline.llm.trieShardBytes", 2 << 20)
BAND_TURNS = Setting("spark.wakeline.llm.bandTurns", 1024)

_SYMBOL_BYTES = 16
_DIGESTS_PER_BATCH = 10_000
_TOTAL_COLUMNS = ("n_children", "n_leaves", "saved_bytes")
_NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", *_TOTAL_COLUMNS)
_SHARD_NODE_SCHEMA = (
    f"{', '.join(f'{name} long' for name in _NODE_COLUMNS)}, shard long, key binary, parent_key binary, n_bytes long, "
    "is_anchor boolean, is_tip boolean, ends array<long>"
)


@dataclass(frozen=True)
class PrefixTrie:
    """A trie in which each node is a distinct prefix of turns. Its *members* are the conversations with that prefix.

    ``nodes`` has one row per node, including the root at depth 0:

    * ``conv_id`` (the smallest member id) and ``depth``: the node's composite key.
    * ``parent_conv_id``: the ``conv_id`` of its parent node.
    * ``n_convs``, ``n_children`` and ``n_leaves``: the number of members, children and subtree leaves. The subtree
      includes the node itself.
    * ``saved_bytes``: the UTF-8 bytes of text in its subtree that members share with an earlier member.
    * ``ends_sha256``: a digest of the sorted, comma-separated ids of the members that end at this node.

    ``ends`` has one row per conversation: its ``conv_id``, and the ``node_conv_id`` and ``depth`` of its last node.
    """

    nodes: DataFrame
    ends: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    columns: TurnColumns = TurnColumns(),
) -> PrefixTrie:
    """Build the trie of all conversations, including any listed in ``conversations`` that have no turns.

    Two turns are equal if their role and full text match, treating null as empty. Turns are ordered by turn number
    (nulls first), then by digest; duplicate rows count as separate turns. Rows with a null id and extra columns are
    ignored. If there are no conversations, the trie has no nodes, not even a root.
    """
    band_turns = BAND_TURNS.of(turns.sparkSession)
    symbols = materialise(_encode_turns(columns.of(turns)))
    bands = _group_into_bands(symbols, band_turns)
    if conversations is not None:
        conv_ids = (
            conversations.select(column(columns.conv_id).cast("long").alias("conv_id"))
            .dropna()
            .distinct()
        )
        empty = conv_ids.join(symbols, "conv_id", "left_anti").withColumns(
            {"top": lit(0), "is_last": lit(True)}
        )
        bands = bands.unionByName(empty, allowMissingColumns=True)
    paths = materialise(_prepend_anchors(bands)).withColumns(
        {name: lit(0) for name in _TOTAL_COLUMNS}
    )
    deep_paths = paths.where(col("top") > 0)
    if not deep_paths.isEmpty():
        paths = _with_subtree_totals(
            paths,
            _build_trie_from_paths(deep_paths).nodes.where("is_anchor"),
            band_turns,
        )
    trie = _build_trie_from_paths(paths)
    is_output_node = ~col("is_anchor") | (col("depth") == 0)
    return PrefixTrie(trie.nodes.where(is_output_node).drop("is_anchor"), trie.ends)


def _encode_turns(turns: DataFrame) -> DataFrame:
    content = concat_ws(":", length("role"), "role", "text")
    symbol = substring(sha2(content, 256), 1, 2 * _SYMBOL_BYTES)
    return turns.select(
        "conv_id", "turn", symbol.alias("symbol"), octet_length("text").alias("size")
    )


def _group_into_bands(symbols: DataFrame, band_turns: int) -> DataFrame:
    """Return one row per conversation and band, with ``top`` (depth offset), ``symbols``, ``sizes`` and ``is_last``."""
    numbered = (
        Sequences.of(symbols, ["conv_id"], ["turn", "symbol"]).numbered("depth").rows
    )
    depth_offset = (col("depth") - 1 - (col("depth") - 1) % band_turns).alias("top")
    sorted_turns = sort_array(collect_list(struct("depth", "symbol", "size")))
    bands = numbered.groupBy("conv_id", depth_offset).agg(
        array_join(sorted_turns["symbol"], "").alias("symbols"),
        sorted_turns["size"].alias("sizes"),
    )
    bands = bands.withColumn(
        "is_last",
        lead("top").over(Window.partitionBy("conv_id").orderBy("top")).isNull(),
    )
    # A conversation that ends exactly on a band boundary is a member of the next anchor, so give it an empty band.
    band = struct("top", "symbols", "sizes", "is_last")
    empty = struct(col("top") + band_turns, lit(""), array(), lit(False)).cast(
        bands.drop("conv_id").schema
    )
    ends_at_anchor = col("is_last") & (size("sizes") == band_turns)
    return bands.select(
        "conv_id",
        inline(when(ends_at_anchor, array(band, empty)).otherwise(array(band))),
    )


def _prepend_anchors(bands: DataFrame) -> DataFrame:
    """Prepend each band's anchor to its binary ``path`` and ``sizes``. Anchors have size 0; the first is all zeros."""
    preceding = (
        Window.partitionBy("conv_id")
        .orderBy("top")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    hashes = [
        zeroifnull(bit_xor(xxhash64(lit(seed), "top", "symbols")).over(preceding))
        for seed in range(2)
    ]
    anchor = [lpad(F.hex(hash_col), _SYMBOL_BYTES, "0") for hash_col in hashes]
    return bands.select(
        "conv_id",
        "top",
        unhex(concat_ws("", *anchor, "symbols")).alias("path"),
        array_prepend(coalesce("sizes", array()), 0).alias("sizes"),
        "is_last",
    )


def _with_subtree_totals(
    paths: DataFrame, anchors: DataFrame, band_turns: int
) -> DataFrame:
    """Add the totals of the subtree below each path. An anchor's totals roll up through its smallest member only."""
    child_totals = anchors.select(
        "conv_id", (col("depth") - band_turns).alias("top"), *_TOTAL_COLUMNS
    )
    bottom_up = Window.partitionBy("conv_id").orderBy(desc("top"))
    # Subtract 1 because a path's last node counts as a leaf in its own band and is replaced by the leaves below it.
    totals = (
        col("n_children"),
        F.sum(col("n_leaves") - 1).over(bottom_up),
        F.sum("saved_bytes").over(bottom_up),
    )
    joined = paths.drop(*_TOTAL_COLUMNS).join(child_totals, ["conv_id", "top"], "left")
    return materialise(
        joined.withColumns(dict(zip(_TOTAL_COLUMNS, map(zeroifnull, totals))))
    )


def _build_trie_from_paths(paths: DataFrame) -> PrefixTrie:
    """Build a trie from materialised paths, setting ``is_anchor`` on the node for each path's first symbol."""
    shard_bytes = SHARD_BYTES.of(paths.sparkSession)
    schema = arrow_schema_from_ddl(_SHARD_NODE_SCHEMA)

    def build_partition_nodes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        shards = (
            shard
            for batch in batches
            for shard in arrays.iter_chunks(batch, shard_bytes)
        )
        for shard_id, shard in enumerate(shards, TaskContext.get().partitionId() << 32):
            yield pa.record_batch(_build_shard_nodes(shard, shard_id), schema)

    sorted_paths = paths.repartitionByRange("path", "conv_id").sortWithinPartitions(
        "path", "conv_id"
    )
    shard_nodes = materialise(
        sorted_paths.mapInArrow(build_partition_nodes, _SHARD_NODE_SCHEMA)
    )
    boundary_nodes = shard_nodes.where(isnotnull("key"))
    merged = materialise(_merged(boundary_nodes))
    id_lookup = broadcast_if_small(
        merged.select("shard", "key", col("conv_id").alias("least"))
    )

    interior = shard_nodes.where(isnull("key")).withColumn(
        "ends_sha256", sha2(_format_ids("ends"), 256)
    )
    deduplicated = merged.where("is_first").join(
        _compute_end_digests(boundary_nodes), "key"
    )
    node_cols = [
        "shard",
        col("parent_key").alias("key"),
        *_NODE_COLUMNS,
        "ends_sha256",
        "is_anchor",
    ]
    nodes = (
        interior.select(node_cols)
        .union(deduplicated.select(node_cols))
        .join(id_lookup, ["shard", "key"], "left")
    )
    nodes = nodes.withColumn(
        "parent_conv_id", coalesce("least", "parent_conv_id")
    ).drop("shard", "key", "least")
    last_node = coalesce("least", "conv_id").alias("node_conv_id"), "depth"
    ends = shard_nodes.join(id_lookup, ["shard", "key"], "left").select(
        explode("ends").alias("member"), *last_node
    )
    return PrefixTrie(nodes, ends.withColumnRenamed("member", "conv_id"))


def _build_shard_nodes(shard: pa.RecordBatch, shard_id: int) -> dict:
    """Return the node columns for one shard, aggregated over that shard's paths only."""
    symbols, lengths = arrays.unpacked(shard["path"], f"V{_SYMBOL_BYTES}")
    codes = (
        arrays.packed(symbols, np.ones(len(symbols), np.int64))
        .dictionary_encode()
        .indices.to_numpy()
    )
    trie = DoubleArrayTrie(codes, lengths)
    offsets = arrays.segment_offsets(lengths)
    ids = shard["conv_id"].to_numpy()
    visited = trie.walk(codes, lengths)
    path_indices = arrays.segment_ids(lengths)
    nodes, first_visits, n_convs = np.unique(
        visited, return_index=True, return_counts=True
    )
    parents = trie.check[nodes]
    last_nodes = visited[offsets[1:] - 1]
    n_bytes = shard["sizes"].flatten().to_numpy()[first_visits].astype(np.int64)
    n_children = trie.tally(parents)
    rollup = {
        name: trie.tally(last_nodes, shard[name].to_numpy()) for name in _TOTAL_COLUMNS
    }

    min_conv_ids = np.full(len(trie.check), np.iinfo(np.int64).max)
    np.minimum.at(min_conv_ids, visited, ids[path_indices])
    keys = np.full(len(trie.check), None)
    for boundary_path in (slice(offsets[1]), slice(offsets[-2], None)):
        keys[visited[boundary_path]] = np.fromiter(
            _prefix_digests(symbols[boundary_path]), object
        )
    terminal_paths = np.flatnonzero(shard["is_last"])
    terminal_paths = terminal_paths[
        np.argsort(last_nodes[terminal_paths], kind="stable")
    ]
    return {
        "conv_id": min_conv_ids[nodes],
        "depth": (
            shard["top"].to_numpy()[path_indices] + arrays.segment_positions(lengths)
        )[first_visits],
        "parent_conv_id": pa.array(min_conv_ids[parents], mask=parents == ROOT),
        "n_convs": n_convs,
        "n_children": (n_children + rollup["n_children"])[nodes],
        "n_leaves": trie.subtree_sums((n_children == 0) + rollup["n_leaves"])[nodes],
        "saved_bytes": trie.subtree_sums(
            trie.tally(nodes, (n_convs - 1) * n_bytes) + rollup["saved_bytes"]
        )[nodes],
        "shard": np.full(len(nodes), shard_id),
        "key": keys[nodes],
        "parent_key": keys[parents],
        "n_bytes": n_bytes,
        "is_anchor": parents == ROOT,
        "is_tip": n_children[nodes] == 0,
        "ends": arrays.to_list_array(
            ids[terminal_paths], trie.tally(last_nodes[terminal_paths])[nodes]
        ),
    }


def _prefix_digests(symbols: np.ndarray) -> Iterator[bytes]:
    digest = hashlib.blake2b(digest_size=_SYMBOL_BYTES)
    for symbol in symbols.tolist():
        digest.update(symbol)
        yield digest.digest()


def _merged(boundary_nodes: DataFrame) -> DataFrame:
    """Merge the aggregates of boundary nodes across shards, keeping one row per node and shard.

    The nodes that a shard shares with the previous shard form a chain from the top of the trie. A plain sum would
    double-count that chain's edges and miss one saved copy of its text. It would also count an extra leaf if the
    chain's last node was a leaf in the previous shard.
    """
    was_tip = lag("is_tip").over(Window.partitionBy("key").orderBy("shard"))
    flagged = boundary_nodes.withColumn("was_tip", was_tip).withColumn(
        "is_first", isnull("was_tip")
    )
    bottom_up = Window.partitionBy("shard", "is_first").orderBy(desc("depth"))
    overcounts = {
        "n_convs": lit(0),
        "n_children": (row_number().over(bottom_up) > 1).cast("long"),
        "n_leaves": F.max("was_tip").over(bottom_up).cast("long"),
        "saved_bytes": -F.sum("n_bytes").over(bottom_up),
    }
    adjusted = {
        name: col(name) - when(col("is_first"), 0).otherwise(delta)
        for name, delta in overcounts.items()
    }
    by_node = Window.partitionBy("key")
    totals = {name: F.sum(name).over(by_node) for name in adjusted} | {
        "conv_id": F.min("conv_id").over(by_node)
    }
    return flagged.withColumns(adjusted).withColumns(totals).drop("ends")


def _format_ids(ids_column: str) -> Column:
    return array_join(col(ids_column).cast("array<string>"), ",")


def _compute_end_digests(boundary_nodes: DataFrame) -> DataFrame:
    """Compute the digest of each boundary node's ``ends`` by streaming its per-shard chunks of ids through the hash."""
    ddl = "key binary, ends_sha256 string"
    schema = arrow_schema_from_ddl(ddl)

    def hash_ids(rows: Iterator[dict]) -> str:
        digest = hashlib.sha256()
        for index, ids in enumerate(row["ids"] for row in rows if row["ids"]):
            digest.update(f",{ids}".encode() if index else ids.encode())
        return digest.hexdigest()

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows_by_node = groupby(
            (row for batch in batches for row in batch.to_pylist()),
            lambda row: row["key"],
        )
        for digests in batched(
            ((key, hash_ids(rows)) for key, rows in rows_by_node), _DIGESTS_PER_BATCH
        ):
            yield from build_arrow_table(digests, schema).to_batches()

    id_chunks = boundary_nodes.select("key", "shard", _format_ids("ends").alias("ids"))
    return (
        id_chunks.repartition("key")
        .sortWithinPartitions("key", "shard")
        .mapInArrow(hash_partition, ddl)
    )
