from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpus import table
from wakeline.llm.arrays import unpacked
from wakeline.llm.counting import (
    FAN_OUT,
    SHARD_KEYS,
    count_distinct_keys,
    count_keys,
    lookup_counts,
    map_blocks_with_counts,
)

BLOCKS_SCHEMA = "block long, is_counted boolean, is_held_back boolean, keys binary"


def make_skewed_blocks() -> list[tuple]:
    """Build counted, uncounted and held-out blocks in which one hot key accounts for a third of all occurrences."""
    rng = np.random.default_rng(1)
    key_pool = np.append(
        rng.integers(2**64, size=3_000, dtype=np.uint64),
        np.array([0, 2**64 - 1], np.uint64),
    )
    keys_per_block = [
        np.append(rng.choice(key_pool, 600), np.repeat(key_pool[-2:], [1, 300]))
        for _ in range(20)
    ]
    return [
        (block_id, block_id % 5 > 0, block_id % 5 == 1, keys)
        for block_id, keys in enumerate(keys_per_block)
    ]


@pytest.mark.parametrize(
    "fan_out", [FAN_OUT.default, 4], ids=["directly", "through_two_levels_of_relays"]
)
def test_looks_up_key_count_for_every_occurrence(spark, configure, fan_out):
    configure(FAN_OUT.name, fan_out)
    configure(SHARD_KEYS.name, 400)
    rows = make_skewed_blocks()
    blocks = table(spark, [(*row[:3], row[3].tobytes()) for row in rows], BLOCKS_SCHEMA)

    def extract_keys(block: pa.RecordBatch | pa.Table) -> np.ndarray:
        return unpacked(block["keys"], np.uint64)[0]

    def lookup_block_counts(block: pa.Table, key_counts: pa.Table) -> pa.Table:
        keys = extract_keys(block)
        retained = lookup_counts(
            keys if block["is_held_back"][0].as_py() else keys[:0],
            key_counts,
            "retained_counts",
        )
        return pa.table(
            {
                "block": block["block"],
                "counts": [lookup_counts(keys, key_counts)],
                "retained": [retained],
            }
        )

    key_counts = count_keys(blocks, extract_keys, sum(len(row[3]) for row in rows))
    result = map_blocks_with_counts(
        blocks,
        key_counts,
        lookup_block_counts,
        "block long, counts array<long>, retained array<long>",
    )

    totals = Counter(
        key for _, is_counted, _, keys in rows if is_counted for key in keys
    )
    retained = totals - Counter(
        key for _, _, is_held_out, keys in rows if is_held_out for key in keys
    )
    assert sorted(map(tuple, result.collect())) == [
        (
            block_id,
            [totals[key] for key in keys],
            [retained[key] for key in keys if is_held_out],
        )
        for block_id, _, is_held_out, keys in rows
    ]
    assert count_distinct_keys(key_counts) == len(totals)
    assert key_counts.groupBy("block").count().agg(F.max("count")).first()[0] <= fan_out
