"""Count 64-bit keys across the corpus and join the counts back to every occurrence.

One row per occurrence would shuffle many times the corpus size and skew each hot key onto a single task. Instead,
documents are packed into blocks of bounded size. Each block pre-aggregates its occurrences and sends one packed request
to each shard of the key space. The shard sums the requests and responds with only the counts, in request order. A key
therefore costs one entry per block regardless of its frequency, and no count table is ever broadcast.

With millions of shards, each request would hold a single key, and the shard of a hot key would receive a request from
every block. At that scale, requests go through *relays*, as in a tree aggregation. A relay merges the requests of
several blocks for a wide key range, forwards them as if it were a block, and routes the counts back. This bounds the
number of messages per task for any corpus size.

A blocks DataFrame has a unique ``block`` ID and two flags. ``is_counted`` controls whether the block's keys contribute
to the counts. ``is_held_back`` marks counted blocks that also need the counts excluding all held-back blocks.
"""

from collections.abc import Callable, Iterator
from math import ceil, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, xxhash64, zeroifnull

from wakeline.frames import arrow_schema_from_ddl, get_parallelism
from wakeline.llm.arrays import count_by_segment, packed, unpacked
from wakeline.llm.tables import materialise
from wakeline.settings import Setting

# Target input bytes per block and key occurrences per shard.
BLOCK_BYTES = Setting("spark.wakeline.llm.blockBytes", 6 << 20)
SHARD_KEYS = Setting("spark.wakeline.llm.shardKeys", 1 << 20)
# Approximate maximum number of requests sent by one block or relay.
FAN_OUT = Setting("spark.wakeline.llm.fanOut", 1 << 10)

_ROLE_COLUMNS = ("is_counted", "is_held_back")
# Most counts are small, so each is stored in one byte. The sentinel ``_LARGE`` refers to the next 64-bit large count.
COUNTS = "struct<small: binary, large: binary>"
_LARGE = 255
_REQUEST_SCHEMA = f"block long, is_counted boolean, is_held_back boolean, shard long, keys binary, counts {COUNTS}"
_RESPONSE_SCHEMA = f"block long, is_held_back boolean, shard long, counts {COUNTS}, retained_counts {COUNTS}, n_distinct long"


def pack_counts(counts: np.ndarray, sizes: np.ndarray) -> pa.Array:
    is_large = counts >= _LARGE
    small = packed(np.minimum(counts, _LARGE).astype(np.uint8), sizes)
    large = packed(counts[is_large], count_by_segment(is_large, sizes))
    return pa.StructArray.from_arrays([small, large], ["small", "large"])


def unpack_counts(packed_counts: pa.ChunkedArray) -> np.ndarray:
    small, large = packed_counts.flatten()
    counts = unpacked(small, np.uint8)[0].astype(np.int64)
    counts[counts == _LARGE] = unpacked(large, np.int64)[0]
    return counts


def count_keys(
    blocks: DataFrame,
    extract_keys: Callable[[pa.RecordBatch], np.ndarray],
    n_occurrences: int,
) -> DataFrame:
    """Return the shard responses for all blocks. ``extract_keys`` maps one row of ``blocks`` to its key occurrences."""
    spark = blocks.sparkSession
    n_shards = max(
        2, get_parallelism(spark), ceil(n_occurrences / SHARD_KEYS.of(spark))
    )
    n_levels = ceil(log(n_shards, max(2, FAN_OUT.of(spark))))
    n_ranges = [
        *(ceil(n_shards ** (level / n_levels)) for level in range(1, n_levels)),
        n_shards,
    ]
    schema = arrow_schema_from_ddl(_REQUEST_SCHEMA)

    def emit_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            keys, counts = np.unique(extract_keys(block), return_counts=True)
            yield pa.record_batch(
                _build_requests(
                    block.select(["block", *_ROLE_COLUMNS]), keys, counts, n_ranges[0]
                ),
                schema,
            )

    return _process_requests(
        blocks.mapInArrow(emit_requests, _REQUEST_SCHEMA), n_ranges
    )


def count_distinct_keys(responses: DataFrame) -> int:
    """Return the number of distinct keys in the counted blocks."""
    return responses.agg(zeroifnull(F.sum("n_distinct"))).first()[0]


def map_blocks_with_counts(
    blocks: DataFrame,
    responses: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup each block with its responses and apply ``func(block, responses)``."""
    return (
        blocks.groupBy("block")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(func, schema)
    )


def lookup_counts(
    keys: np.ndarray, responses: pa.Table, count_column: str = "counts"
) -> np.ndarray:
    """Look up ``counts`` or ``retained_counts`` in a block's responses for each of its key occurrences."""
    counts = unpack_counts(
        responses.select(["shard", count_column]).sort_by("shard")[count_column]
    )
    return counts[np.unique(keys, return_inverse=True)[1]]


def _build_requests(
    sender: pa.RecordBatch | pa.Table,
    keys: np.ndarray,
    counts: np.ndarray,
    n_ranges: int,
) -> list:
    """Build the columns of one request per non-empty range of the sorted ``keys``, tagged with the sender's first row."""
    shards, sizes = np.unique(keys // (2**64 // n_ranges + 1), return_counts=True)
    sender_columns = [pa.repeat(values[0], len(shards)) for values in sender.columns]
    return [
        *sender_columns,
        shards.astype(np.int64),
        packed(keys, sizes),
        pack_counts(counts, sizes),
    ]


def _build_responses(
    requests: pa.Table,
    sizes: np.ndarray,
    counts: np.ndarray,
    retained: np.ndarray,
    n_distinct: int,
) -> list:
    """Build the response columns. Only the first row carries ``n_distinct``, so summing it does not double count."""
    is_held_back = requests["is_held_back"].to_numpy()
    packed_counts = pack_counts(counts, sizes), pack_counts(
        retained, sizes * is_held_back
    )
    return [
        requests["block"],
        is_held_back,
        requests["shard"],
        *packed_counts,
        n_distinct * (np.arange(len(requests)) == 0),
    ]


def _process_requests(requests: DataFrame, n_ranges: list[int]) -> DataFrame:
    """Return the responses. ``n_ranges`` lists the number of key ranges per level, from this level down to the shards."""
    return materialise(
        _aggregate_in_shards(requests)
        if len(n_ranges) == 1
        else _aggregate_via_relays(requests, n_ranges)
    )


def _aggregate_in_shards(requests: DataFrame) -> DataFrame:
    schema = arrow_schema_from_ddl(_RESPONSE_SCHEMA)

    def aggregate_shard(group: pa.Table) -> pa.Table:
        keys, sizes = unpacked(group["keys"], np.uint64)
        is_counted, is_held_back = (
            np.repeat(group[flag].to_numpy(), sizes) for flag in _ROLE_COLUMNS
        )
        counts = unpack_counts(group["counts"]) * is_counted
        key_ids = np.unique(keys, return_inverse=True)[1]
        totals, retained = (
            np.bincount(key_ids, weights).astype(np.int64)
            for weights in (counts, counts * ~is_held_back)
        )
        responses = _build_responses(
            group,
            sizes,
            totals[key_ids],
            retained[key_ids[is_held_back]],
            np.count_nonzero(totals),
        )
        return pa.table(responses, schema)

    return requests.groupBy("shard").applyInArrow(aggregate_shard, _RESPONSE_SCHEMA)


def _aggregate_via_relays(requests: DataFrame, n_ranges: list[int]) -> DataFrame:
    request_schema = arrow_schema_from_ddl(_REQUEST_SCHEMA)
    response_schema = arrow_schema_from_ddl(_RESPONSE_SCHEMA)

    def merge_requests(group: pa.Table) -> pa.Table:
        keys, key_ids = np.unique(
            unpacked(group["keys"], np.uint64)[0], return_inverse=True
        )
        counts = np.bincount(key_ids, unpack_counts(group["counts"])).astype(np.int64)
        return pa.table(
            _build_requests(
                group.select(["relay", *_ROLE_COLUMNS]), keys, counts, n_ranges[1]
            ),
            request_schema,
        )

    def route_responses(group: pa.Table, responses: pa.Table) -> pa.Table:
        keys, sizes = unpacked(group["keys"], np.uint64)
        held_back_keys = keys if group["is_held_back"][0].as_py() else keys[:0]
        counts = lookup_counts(keys, responses), lookup_counts(
            held_back_keys, responses, "retained_counts"
        )
        return pa.table(
            _build_responses(
                group, sizes, *counts, responses["n_distinct"].to_numpy().sum()
            ),
            response_schema,
        )

    # A relay gets about as many keys as a shard. It serves one key range and one flag combination, which it inherits.
    n_relays = ceil(n_ranges[-1] / n_ranges[0])
    relay_id = col("shard") * n_relays + pmod(xxhash64("block", "shard"), n_relays)
    for flag in _ROLE_COLUMNS:
        relay_id = 2 * relay_id + col(flag).cast("long")
    requests = materialise(requests.withColumn("relay", relay_id))
    responses = _process_requests(
        requests.groupBy("relay").applyInArrow(merge_requests, _REQUEST_SCHEMA),
        n_ranges[1:],
    )
    return (
        requests.drop("counts")
        .groupBy("relay")
        .cogroup(responses.groupBy("block"))
        .applyInArrow(route_responses, _RESPONSE_SCHEMA)
    )
