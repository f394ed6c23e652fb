"""Test the prefix trie against a reference dictionary of all prefixes. All conversation turns are synthetic."""

import random
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import table, with_clashing_columns
from tests.llm.test_chat_format import TURNS_SCHEMA, group_conversations
from wakeline.llm.conversations import TurnColumns
from wakeline.llm.double_array import FREE, DoubleArrayTrie
from wakeline.llm.prefix_trie import BAND_TURNS, SHARD_BYTES, build_prefix_trie
from wakeline.settings import BROADCAST_BYTES, SLICE_ROWS

PATHS = st.lists(st.lists(st.integers(0, 40), max_size=5), max_size=60)


def reference_trie_nodes(
    conversations: dict[int, list[tuple[str, str]]],
) -> list[tuple]:
    ids_by_prefix = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
            children[tuple(turns[:depth])].update(turns[depth : depth + 1])
    leaf_counts, bytes_saved, nodes = {}, {}, []
    for prefix, ids in sorted(ids_by_prefix.items(), key=lambda node: -len(node[0])):
        child_prefixes = [(*prefix, turn) for turn in children[prefix]]
        leaf_counts[prefix] = sum(leaf_counts[child] for child in child_prefixes) or 1
        bytes_saved[prefix] = sum(bytes_saved[child] for child in child_prefixes)
        bytes_saved[prefix] += (
            (len(ids) - 1) * len(prefix[-1][1].encode()) if prefix else 0
        )
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in ids
            if len(conversations[conv_id]) == len(prefix)
        )
        position = (
            ids[0],
            len(prefix),
            ids_by_prefix[prefix[:-1]][0] if prefix else None,
        )
        nodes.append(
            (
                *position,
                len(ids),
                len(child_prefixes),
                leaf_counts[prefix],
                bytes_saved[prefix],
                sha256(terminal_ids.encode()).hexdigest(),
            )
        )
    return sorted(nodes)


def make_branching_rows(n_conversations: int) -> list[tuple]:
    """Generate conversations that branch from any turn of an earlier one. A third copy the first; a few are long."""
    rng = random.Random(2)
    conversations = [[("system", "be kind"), ("user", "hi"), ("assistant", "hello")]]
    for index in range(1, n_conversations):
        parent = rng.choice(conversations)
        n_new = 150 if index % 100 == 1 else rng.randint(0, 3)
        new_turns = [
            (rng.choice(["user", "", None]), rng.choice(["yes", "né", "", None]))
            for _ in range(n_new)
        ]
        is_duplicate = index % 3 == 0
        conversations.append(
            conversations[0]
            if is_duplicate
            else parent[: rng.randint(0, len(parent) + 1)] + new_turns
        )
    ids = rng.sample(range(-1000, 1000), n_conversations)
    return [
        (conv_id, n, *turn)
        for conv_id, turns in zip(ids, conversations)
        for n, turn in enumerate(turns)
    ]


def flatten_paths(paths: list[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.array([code for path in paths for code in path], np.int64), np.array(
        list(map(len, paths)), np.int64
    )


@given(PATHS, PATHS)
def test_double_array_contains_exactly_the_inserted_prefixes(paths, other_paths):
    inserted = {
        tuple(path[: depth + 1]) for path in paths for depth in range(len(path))
    }
    queried = [
        tuple(path[: depth + 1])
        for path in paths + other_paths
        for depth in range(len(path))
    ]
    slots = dict(
        zip(
            queried,
            DoubleArrayTrie(*flatten_paths(paths)).walk(
                *flatten_paths(paths + other_paths)
            ),
        )
    )
    assert {prefix for prefix, slot in slots.items() if slot != FREE} == inserted
    assert len({slots[prefix] for prefix in inserted}) == len(inserted)


def test_double_array_stays_compact_with_many_paths():
    codes = np.random.default_rng(0).zipf(1.3, 50_000)
    trie = DoubleArrayTrie(np.unique(codes, return_inverse=True)[1], np.full(10_000, 5))
    assert len(trie.check) < 8 * sum(map(len, trie.levels))


@pytest.mark.parametrize(
    "settings",
    [
        {},
        {SHARD_BYTES: 1},
        {SHARD_BYTES: 900, BAND_TURNS: 3, SLICE_ROWS: 32, BROADCAST_BYTES: 0},
    ],
    ids=["few_shards", "a_shard_per_path", "as_if_large"],
)
def test_nodes_match_reference_trie(spark, configure, settings):
    for setting, value in settings.items():
        configure(setting.name, value)
    rows = make_branching_rows(300)
    conversations = group_conversations(rows) | {5000: [], 5001: []}
    conv_ids_df = table(
        spark, [(5000,), (5001,), (5001,), (None,), (rows[0][0],)], "conv_id long"
    )
    trie = build_prefix_trie(table(spark, rows, TURNS_SCHEMA), conv_ids_df)
    assert sorted(map(tuple, trie.nodes.collect())) == reference_trie_nodes(
        conversations
    )
    expected_ends = [
        (
            conv_id,
            min(
                other_id
                for other_id, other_turns in conversations.items()
                if other_turns[: len(turns)] == turns
            ),
            len(turns),
        )
        for conv_id, turns in conversations.items()
    ]
    assert sorted(map(tuple, trie.ends.collect())) == sorted(expected_ends)


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = "word " * 400_000
    rows = [
        (1, None, None, None),
        (1, 5, "user", long_text),
        (1, 5, "user", long_text),
        (None, 0, "user", "of no conversation"),
    ]
    rows += [
        (2, -3, "", ""),
        (2, 0, "user", long_text),
        (2, 1, "user", long_text + "!"),
        (3, 0, "a", ":b"),
        (4, 0, "a:", "b"),
    ]
    columns = TurnColumns("a.id", "depth", "symbol", "path")
    turns = with_clashing_columns(
        table(spark, rows, TURNS_SCHEMA).toDF(*vars(columns).values()),
        "top",
        "conv_id",
        "text",
    )
    nodes = build_prefix_trie(turns, columns=columns).nodes
    assert sorted(map(tuple, nodes.collect())) == reference_trie_nodes(
        group_conversations(rows)
    )
    assert build_prefix_trie(table(spark, [], TURNS_SCHEMA)).nodes.collect() == []


def test_tied_turns_are_ordered_consistently_across_conversations(spark):
    rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
    ]
    nodes = build_prefix_trie(table(spark, rows, TURNS_SCHEMA)).nodes.collect()
    assert sorted((node.depth, node.n_convs) for node in nodes) == [
        (0, 2),
        (1, 2),
        (2, 2),
    ]
