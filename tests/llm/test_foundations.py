import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    reference_connected_components,
    shingles_of,
    table,
    split_words,
)
from wakeline.llm import arrays
from wakeline.llm.components import EDGES_PER_TASK, find_component_roots
from wakeline.llm.tables import materialise, sanitise_text
from wakeline.llm.words import shingle_sets

TEXTS = st.lists(st.text("aAbé \t\n\x0b\x1c\xa0\0", max_size=14), max_size=6)


@given(TEXTS, st.integers(1, 4))
def test_hashed_shingle_overlaps_match_reference(texts, width):
    hashed = arrays.split_segments(*shingle_sets(pa.array(texts, pa.string()), width))
    reference = [shingles_of(split_words(text), width) for text in texts]
    assert all(np.array_equal(values, np.unique(values)) for values in hashed)
    assert [len(set(a) & set(b)) for a in hashed for b in hashed] == [
        len(a & b) for a in reference for b in reference
    ]


@given(
    st.lists(st.lists(st.integers(0, 2**64 - 1), max_size=4), max_size=5),
    st.integers(0, 5),
)
def test_packed_segments_round_trip_at_any_offset(segments, offset):
    packed = arrays.packed(
        np.array(sum(segments, []), np.uint64),
        np.array([len(segment) for segment in segments], int),
    )
    unpacked = arrays.split_segments(*arrays.unpacked(packed[offset:], np.uint64))
    assert [segment.tolist() for segment in unpacked] == segments[offset:]


def test_chunks_respect_size_limit_and_preserve_all_values():
    texts = ["x" * size for size in (5, 900, 0, 40, 40, 40, 40, 3)]
    chunks = list(arrays.iter_chunks(pa.array(texts), 100))
    assert [text for chunk in chunks for text in chunk.to_pylist()] == texts
    assert all(chunk.nbytes <= 100 or len(chunk) == 1 for chunk in chunks)


def test_sanitise_text_replaces_invalid_utf8(spark):
    df = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    assert df.select(sanitise_text("text")).first()[0] == "a\ufffdb"


def test_materialise_preserves_session_config(spark):
    original_conf = spark.conf.getAll
    assert materialise(spark.range(3)).count() == 3
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("task_links", [EDGES_PER_TASK.default, 40])
def test_connected_components_with_long_chain_hub_and_duplicate_edges(
    spark, configure, task_links
):
    configure(EDGES_PER_TASK.name, task_links)
    chain = random.Random(1).sample(range(120), 120)
    edges = [
        *zip(chain, chain[1:]),
        *[(199, leaf) for leaf in range(130, 190)],
        (121, 122),
        (122, 121),
        (125, 125),
    ]
    expected = [
        (node, min(group))
        for node, group in enumerate(reference_connected_components(200, edges))
        if node != min(group)
    ]
    roots = find_component_roots(table(spark, edges, "a long, b long").repartition(5))
    assert Counter(map(tuple, roots.collect())) == Counter(expected)
