import base64
import os
import random
import sys
import unicodedata
from itertools import batched
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    preserves_conflicting_columns,
    generate_text,
    table,
    with_clashing_columns,
)
from wakeline.llm.byte_bpe import (
    SPLIT_PATTERN,
    ByteBpe,
    split_at_whitespace,
    serialise_model,
)
from wakeline.llm.queries import RANK_FILE, load_default_tokenizer

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
FRAGMENTS = [
    *"a the I'll 'S 's 12 ٣ ! ... é e\u0301 日本語 😀 ▁ <unk> <s> <|endoftext|> Ā".split(),
    *" \n\t\r\0\x1c\x85\xa0\u2028",
]
WHITE_SPACE = regex.findall(r"\s", "".join(map(chr, range(sys.maxunicode))))


def build_tiktoken_encoding() -> tiktoken.Encoding:
    lines = map(
        bytes.split,
        Path(os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes().splitlines(),
    )
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def test_token_ids_match_tiktoken_and_round_trip(spark):
    rng = random.Random(1)
    chars = [
        char
        for char in map(chr, range(sys.maxunicode + 1))
        if unicodedata.category(char) != "Cs"
    ]
    texts = [
        "".join(rng.choices([*FRAGMENTS, " ", " "], k=rng.randint(1, 25)))
        for _ in range(2000)
    ]
    texts += [
        None,
        "",
        texts[0],
        generate_text(1, 100_000, "bb"),
        "a" * 5_001,
        " " * 3_000,
    ]
    texts += [
        "".join(f"a{char}'s" for char in batch) for batch in batched(chars, 20_000)
    ]
    rng.shuffle(texts)
    docs = with_clashing_columns(
        table(spark, [(None, text) for text in texts]), "token_ids"
    )
    encoded = load_default_tokenizer().round_trip(docs).collect()
    reference = build_tiktoken_encoding()
    assert len(encoded) == len(texts) and preserves_conflicting_columns(encoded)
    assert all(
        row.token_ids == reference.encode_ordinary(row.text or "") for row in encoded
    )
    assert all(row.decoded == (row.text or "").encode() for row in encoded)


@given(
    st.lists(
        st.lists(
            st.sampled_from([*FRAGMENTS, *WHITE_SPACE, *" \n" * 12]), max_size=12
        ).map("".join)
    )
)
def test_whitespace_split_preserves_pre_tokens(texts):
    texts = [*texts, *[f"a{space} \n b" for space in WHITE_SPACE]]
    pre_tokenize = regex.compile(SPLIT_PATTERN).findall
    for text, words in zip(
        texts, split_at_whitespace(pa.array(texts)).to_pylist(), strict=True
    ):
        assert [
            pre_token for word in words for pre_token in pre_tokenize(word.decode())
        ] == pre_tokenize(text)


def test_encodes_more_distinct_words_than_task_cache_holds(spark):
    texts = [
        " ".join(f"{number:x}" for number in range(start, start + 200_000))
        for start in (10**7, 10**8, 10**7)
    ]
    encoded = load_default_tokenizer().encode(
        table(spark, enumerate(texts)).coalesce(1)
    )
    reference = build_tiktoken_encoding()
    assert encoded.toArrow()["token_ids"].to_pylist() == list(
        map(reference.encode_ordinary, texts)
    )


def test_custom_split_pattern_can_span_whitespace(spark):
    tokenizer = ByteBpe(
        serialise_model(BYTE_RANKS | {b"a ": 256, b"a b": 257}), r"[^,]+|,"
    )
    encoded = tokenizer.encode(table(spark, enumerate(["a b,a c", "", None]))).orderBy(
        "doc_id"
    )
    assert [row.token_ids for row in encoded.collect()] == [[257, 44, 256, 99], [], []]


def test_handles_merge_ties_rank_gaps_and_tokens_unreachable_by_merging(spark):
    tokenizer = ByteBpe(
        serialise_model(BYTE_RANKS | {b"aa": 256, b"bc": 257, b"ab": 258, b"xyz": 300})
    )
    decoded = tokenizer.decode(
        tokenizer.encode(table(spark, enumerate(["aaa", "abc", "xyz", "xyzz"])))
    ).collect()
    expected = {
        "aaa": [256, 97],
        "abc": [97, 257],
        "xyz": [300],
        "xyzz": [120, 121, 122, 122],
    }
    assert {row.decoded.decode(): row.token_ids for row in decoded} == expected


def test_invalid_token_ids_decode_to_null(spark):
    id_lists = [[104, 255], [], None, [None], [-1], [256], [258], [10**6]]
    tokenizer = ByteBpe(serialise_model(BYTE_RANKS | {b"hi": 257}))
    decoded = tokenizer.decode(
        table(spark, enumerate(id_lists), "n long, token_ids array<int>")
    ).orderBy("n")
    assert [row.decoded for row in decoded.collect()] == [b"h\xff", b"", *[None] * 6]
    assert tokenizer.round_trip(table(spark, [])).collect() == []


@pytest.mark.parametrize(
    "ranks", [{b"a": 0}, BYTE_RANKS | {b"ab": 5}, BYTE_RANKS | {b"ab": 2**24}]
)
def test_rejects_invalid_vocabulary(ranks):
    with pytest.raises(ValueError):
        serialise_model(ranks)
