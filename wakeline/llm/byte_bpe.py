"""Byte-level BPE encoding and decoding, using a SentencePiece model built directly from a ranked vocabulary.

SentencePiece merges the adjacent pair with the highest score, leftmost first. Mapping each byte to one character,
scoring each piece by its negative rank and disabling normalisation makes this byte-level BPE. No training is needed.

With the default split pattern, no pre-token extends from a non-whitespace character into the whitespace after it. Texts
are split into *words* at those boundaries with vectorised operations, and only distinct words are tokenized in Python.
"""

import base64
import re
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from sentencepiece import SentencePieceProcessor

from wakeline import storage
from wakeline.llm import arrays
from wakeline.llm.split_patterns import expand_named_classes
from wakeline.llm.tables import column, sanitise_text, with_batch_results

# Default pre-tokenization pattern: contractions, words, numbers, other symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Bytes map to U+0100 through U+01FF, which have no special meaning in SentencePiece. Each is two bytes in UTF-8.
_BYTE_TO_CHAR = np.frombuffer("".join(map(chr, range(0x100, 0x200))).encode(), ">u2")
_CACHE_BYTES = 4 << 20
_IDS = "token_ids array<int>"
_DECODED = "decoded binary"

# Field numbers and enum values from SentencePiece's protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_MODEL_TYPE, _BPE = 3, 2
_NORMALIZER_NAME = 1
_ADDS_PREFIX = 3
_TRIMS_SPACES = 4
_ESCAPES_SPACES = 5
_NORMAL, _UNKNOWN, _CONTROL = 1, 2, 3


def _encode_varint(number: int) -> bytes:
    return (
        bytes([number])
        if number < 0x80
        else bytes([number & 0x7F | 0x80]) + _encode_varint(number >> 7)
    )


def _encode_field(field_number: int, value: int | float | bytes) -> bytes:
    """Encode one field in the protobuf wire format."""
    if isinstance(value, bytes):
        return (
            _encode_varint(field_number << 3 | 2) + _encode_varint(len(value)) + value
        )
    if isinstance(value, float):
        return _encode_varint(field_number << 3 | 5) + pack("<f", value)
    return _encode_varint(field_number << 3) + _encode_varint(value)


def _bytes_to_chars(values: pa.Array) -> list[str]:
    data, sizes = arrays.unpacked(values, np.uint8)
    return (
        arrays.packed(_BYTE_TO_CHAR[data], sizes)
        .view(pa.string())
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def _chars_to_bytes(strings: pa.Array) -> pa.Array:
    data, sizes = arrays.unpacked(strings, _BYTE_TO_CHAR.dtype)
    return arrays.packed(np.searchsorted(_BYTE_TO_CHAR, data).astype(np.uint8), sizes)


def serialise_model(ranks: Mapping[bytes, int]) -> bytes:
    """Serialise a SentencePiece BPE model with ranks as piece ids. Control pieces fill gaps, and ``<unk>`` is last."""
    tokens = {
        rank: text
        for rank, text in zip(
            ranks.values(), _bytes_to_chars(pa.array(ranks, pa.binary()))
        )
        if text
    }
    if any(bytes([byte]) not in ranks for byte in range(256)):
        raise ValueError("A byte-level vocabulary must hold all 256 single bytes")
    if (
        len(set(ranks.values())) < len(ranks)
        or not 0 <= min(tokens) <= max(tokens) < 2**24
    ):
        raise ValueError(
            "Ranks must be distinct, and from 0 to below 2^24 so that scores hold them exactly"
        )
    pieces = [
        (tokens[n], _NORMAL) if n in tokens else (f"<{n}>", _CONTROL)
        for n in range(max(tokens) + 1)
    ]
    entries = [
        _encode_field(_PIECE_TEXT, text.encode())
        + _encode_field(_PIECE_SCORE, float(-rank))
        + _encode_field(_PIECE_TYPE, kind)
        for rank, (text, kind) in enumerate([*pieces, ("<unk>", _UNKNOWN)])
    ]
    disabled_options = b"".join(
        _encode_field(option, 0)
        for option in (_ADDS_PREFIX, _TRIMS_SPACES, _ESCAPES_SPACES)
    )
    return (
        b"".join(_encode_field(_PIECES, entry) for entry in entries)
        + _encode_field(_TRAINER, _encode_field(_MODEL_TYPE, _BPE))
        + _encode_field(
            _NORMALIZER, _encode_field(_NORMALIZER_NAME, b"identity") + disabled_options
        )
    )


def split_at_whitespace(texts: pa.Array) -> pa.Array:
    """Split each text before every space or newline that is known to follow a non-whitespace character."""
    data, sizes = arrays.unpacked(texts, np.uint8)
    # In UTF-8, non-ASCII whitespace is either two bytes starting with C2, or three bytes starting with E1 to E3.
    may_follow_space = (
        np.roll(data <= 0x20, 1)
        | np.roll(data == 0xC2, 2)
        | np.roll((data >= 0xE1) & (data <= 0xE3), 3)
    )
    is_start = ((data == ord(" ")) | (data == ord("\n"))) & ~may_follow_space
    is_start[arrays.segment_offsets(sizes)[:-1][sizes > 0]] = True
    starts = np.flatnonzero(is_start)
    words = arrays.packed(data, np.diff(starts, append=len(data)))
    return arrays.to_list_array(
        words, np.diff(np.searchsorted(starts, arrays.segment_offsets(sizes)))
    )


class _TokenCache:
    """Caches the packed token ids of byte strings in two parallel arrays. Resets to its initial entries when full."""

    def __init__(self, strings: pa.Array, ids: pa.Array):
        self.first = self.entries = strings, ids

    def joined(
        self, string_lists: pa.Array, encode: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return the concatenated, packed token ids of each list. ``encode`` receives only distinct cache misses."""
        strings, ids = self.entries
        dict_array = pa.concat_arrays(
            [strings, string_lists.flatten()]
        ).dictionary_encode()
        ids = pa.concat_arrays([ids, encode(dict_array.dictionary[len(strings) :])])
        self.entries = (
            (dict_array.dictionary, ids)
            if dict_array.dictionary.nbytes + ids.nbytes <= _CACHE_BYTES
            else self.first
        )
        flat_ids, id_counts = arrays.unpacked(
            ids.take(dict_array.indices[len(strings) :]), np.int32
        )
        return arrays.packed(
            flat_ids,
            arrays.count_by_segment(id_counts, string_lists.value_lengths().to_numpy()),
        )


class _Codec:
    """A per-task SentencePiece wrapper that caches encoded words and pre-tokens."""

    def __init__(self, model: bytes, pattern: str, is_default_pattern: bool):
        self.processor = SentencePieceProcessor(model_proto=model)
        self.pattern = re.compile(pattern)
        self.is_usual_split = is_default_pattern
        pieces = pa.array(self.processor.id_to_piece(list(range(len(self.processor)))))
        is_token = pc.invert(pc.starts_with(pieces, "<"))
        self.tokens = pc.if_else(
            is_token, _chars_to_bytes(pc.if_else(is_token, pieces, "")), None
        )
        # Seed the cache so that a pre-token in the vocabulary encodes as one token, even if no merges produce it.
        ranks = np.flatnonzero(is_token).astype(np.int32)
        self.pre_tokens = _TokenCache(
            self.tokens.drop_null(), arrays.packed(ranks, np.ones_like(ranks))
        )
        self.words = _TokenCache(pa.array([], pa.binary()), pa.array([], pa.binary()))

    def encode(self, texts: pa.Array) -> pa.Array:
        if self.is_usual_split:
            ids = self.words.joined(split_at_whitespace(texts), self._split_and_merged)
        else:
            ids = self._split_and_merged(texts)
        return arrays.to_list_array(*arrays.unpacked(ids, np.int32))

    def _split_and_merged(self, texts: pa.Array) -> pa.Array:
        pre_token_lists = map(
            self.pattern.findall, texts.cast(pa.string()).to_numpy(zero_copy_only=False)
        )
        return self.pre_tokens.joined(
            pa.array(pre_token_lists, pa.list_(pa.binary())), self._merged
        )

    def _merged(self, pre_tokens: pa.Array) -> pa.Array:
        id_lists = (
            self.processor.encode(_bytes_to_chars(pre_tokens), num_threads=1)
            if len(pre_tokens)
            else []
        )
        ids = pa.array(id_lists, pa.list_(pa.int32()))
        return arrays.packed(ids.flatten().to_numpy(), ids.value_lengths().to_numpy())

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        unk_id = len(self.tokens) - 1
        tokens = self.tokens.take(np.where((ids < 0) | (ids > unk_id), unk_id, ids))
        decoded = pc.binary_join(
            arrays.to_list_array(
                tokens, id_lists.value_lengths().fill_null(0).to_numpy()
            ),
            b"",
        )
        return pc.if_else(id_lists.is_valid(), decoded, None)


@dataclass(frozen=True)
class ByteBpe:
    """A byte-level BPE tokenizer for DataFrames. Each operation is a single scan with no shuffle."""

    model: bytes = field(repr=False)
    pattern: str = SPLIT_PATTERN

    def __post_init__(self):
        if re.compile(expand_named_classes(self.pattern)).groups:
            raise ValueError("The split pattern must not have capturing groups")

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "ByteBpe":
        """Load a ``.tiktoken`` file, which has one Base64-encoded token and its rank per line."""
        lines = [
            line.split()
            for line in b"".join(storage.read_chunks(path)).splitlines()
            if line.strip()
        ]
        return cls(
            serialise_model(
                {base64.b64decode(token): int(rank) for token, rank in lines}
            ),
            pattern,
        )

    def encode(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Add a ``token_ids`` column, which is an empty array for null or empty text.

        Pre-tokens are encoded independently, and special tokens are treated as ordinary text.
        """
        return self._applied(
            docs,
            sanitise_text(text_column),
            lambda codec, texts: [codec.encode(texts)],
            _IDS,
        )

    def decode(self, docs: DataFrame, ids_column: str = "token_ids") -> DataFrame:
        """Add a binary ``decoded`` column, which is null if the id array is null or contains a null or unknown id."""
        return self._applied(
            docs,
            column(ids_column),
            lambda codec, id_lists: [codec.decode(id_lists)],
            _DECODED,
        )

    def round_trip(self, docs: DataFrame, text_column: str = "text") -> DataFrame:
        """Apply :meth:`encode` and then :meth:`decode` in a single pass through the Python worker."""

        def encode_and_decode(codec: _Codec, texts: pa.Array) -> list[pa.Array]:
            return [ids := codec.encode(texts), codec.decode(ids)]

        return self._applied(
            docs, sanitise_text(text_column), encode_and_decode, f"{_IDS}, {_DECODED}"
        )

    def _applied(
        self,
        docs: DataFrame,
        input_column: Column,
        batch_fn: Callable,
        output_schema: str,
    ) -> DataFrame:
        codec_args = (
            self.model,
            expand_named_classes(self.pattern),
            self.pattern == SPLIT_PATTERN,
        )
        return with_batch_results(
            docs,
            input_column,
            lambda: partial(batch_fn, _Codec(*codec_args)),
            output_schema,
        )
