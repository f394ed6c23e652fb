"""Vectorised 64-bit hashing of words, n-grams and shingle sets for batches of texts.

A word is a run of characters other than the space and U+0009 to U+000D, with A-Z lower-cased.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from wakeline.llm.arrays import (
    count_by_segment,
    segment_offsets,
    segment_positions,
    split_segments,
)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded texts: hashes of the distinct words, each word's index into them, and word counts per text."""

    vocabulary: np.ndarray
    indexes: np.ndarray
    lengths: np.ndarray


def hash_values(values: pa.Array) -> np.ndarray:
    """Return the 64-bit XXH3 hash of each binary value."""
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, values.to_numpy(zero_copy_only=False)),
        np.uint64,
        len(values),
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    # Leading or trailing whitespace produces an empty token.
    is_word = pc.binary_length(tokens.flatten()).to_numpy() > 0
    encoded = tokens.flatten().cast(pa.binary()).dictionary_encode()
    lengths = count_by_segment(is_word, tokens.value_lengths().to_numpy())
    return TokenizedTexts(
        hash_values(encoded.dictionary), encoded.indices.to_numpy()[is_word], lengths
    )


def _splitmix64_mix(hashes: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection on 64-bit integers."""
    hashes = (hashes ^ (hashes >> 30)) * 0xBF58476D1CE4E5B9
    hashes = (hashes ^ (hashes >> 27)) * 0x94D049BB133111EB
    return hashes ^ (hashes >> 31)


def ngram_hashes(hashes: np.ndarray, lengths: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of the ``width``-word n-gram ending at each word, truncated at the start of its text."""
    ngrams = hashes
    starts = segment_offsets(lengths)[:-1][lengths > 0]
    for _ in range(width - 1):
        prefix_hashes = np.roll(ngrams, 1)
        prefix_hashes[starts] = 0
        ngrams = _splitmix64_mix(prefix_hashes) + hashes
    return ngrams


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted hashes, and the shingle count per text.

    A text shorter than ``width`` words yields one shingle, and a text without words yields none.
    """
    return multi_width_shingle_sets(split_words(texts), [width])


def multi_width_shingle_sets(
    words: TokenizedTexts, widths: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the union of each text's :func:`shingle_sets` over ``widths``. A hash depends only on the word sequence."""
    hashes = words.vocabulary[words.indexes]
    lengths = words.lengths
    positions = segment_positions(words.lengths)
    is_complete = np.column_stack(
        [positions >= np.repeat(np.minimum(lengths, n) - 1, lengths) for n in widths]
    ).ravel()
    shingles = np.column_stack(
        [ngram_hashes(hashes, lengths, n) for n in widths]
    ).ravel()[is_complete]
    sizes = count_by_segment(is_complete, lengths * len(widths))
    for text_shingles in split_segments(shingles, sizes):
        text_shingles.sort()
    is_first_occurrence = shingles != np.roll(shingles, 1)
    is_first_occurrence[segment_offsets(sizes)[:-1][sizes > 0]] = True
    return shingles[is_first_occurrence], count_by_segment(is_first_occurrence, sizes)
