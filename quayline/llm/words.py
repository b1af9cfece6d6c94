"""Vectorized word tokenization and hashing of word and character n-grams."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from quayline.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    mix64,
)

_NON_WORD_CHARS = r"[^\pL\pN\pM\s]+"
# Scripts that are written without spaces.
_UNSPACED_SCRIPT_CHAR = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]\pM*)"
)


@dataclass(frozen=True)
class WordBatch:
    """A dictionary-encoded batch of tokenized texts.

    ``codes`` holds the words of all texts in order, as indices into ``vocabulary``. ``lengths`` holds the word count
    of each text.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    lengths: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return parent_indices(self.lengths)

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, stable across tasks."""
    byte_strings = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def split_words(texts: pa.Array) -> WordBatch:
    """Split texts into words on ASCII whitespace (space and U+0009 to U+000D)."""
    tokens = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    lengths = pc.list_value_length(tokens).to_numpy().astype(np.int64)
    encoded = tokens.flatten().dictionary_encode()
    codes = encoded.indices.to_numpy()
    # Splitting a text with no words yields a single empty token.
    is_word = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[codes]
    return WordBatch(
        encoded.dictionary,
        codes[is_word],
        lengths * is_word[lengths_to_offsets(lengths)[:-1]],
    )


def normalize_texts(texts: pa.Array) -> pa.Array:
    """NFKD-normalize and lowercase texts, replacing punctuation and other non-word characters with spaces."""
    return pc.replace_substring_regex(
        pc.utf8_lower(pc.utf8_normalize(texts, "NFKD")), _NON_WORD_CHARS, " "
    )


def segment_unspaced_scripts(texts: pa.Array) -> pa.Array:
    """Add spaces around each unspaced-script character and its combining marks, making it a separate word."""
    return pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_CHAR, r" \1 ")


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the count per text."""
    joined = "".join(texts.to_numpy(zero_copy_only=False))
    return (
        np.frombuffer(joined.encode("utf-32-le"), "<u4"),
        pc.utf8_length(texts).to_numpy(),
    )


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the hash of each sliding window of ``width`` values, indexed by start position."""
    windows = hashes[: max(len(hashes) - width + 1, 0)]
    for offset in range(1, width):
        windows = windows * GOLDEN_GAMMA + hashes[offset : offset + len(windows)]
    return windows


def shingle_hashes(words: WordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all ``width``-word shingles, including duplicates, and the shingle count per text.

    A text with fewer than ``width`` words yields a single shingle. A text with no words yields none.
    """
    # Zero-pad each text so that a short shingle does not extend into the next text.
    offsets = lengths_to_offsets(words.lengths + width)
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], words.lengths)] = words.hashes()
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    return (
        mix64(window_hashes(padded, width)[concat_ranges(offsets[:-1], counts)]),
        counts,
    )


def character_ngrams(
    vocabulary: pa.Array, orders: Sequence[int], bits: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the character n-grams of each space-padded word, hashed to ``bits`` bits, and the count per word."""
    space, separator = (pa.scalar(text, vocabulary.type) for text in (" ", ""))
    chars, lengths = code_points(
        pc.binary_join_element_wise(space, vocabulary, space, separator)
    )
    char_hashes = mix64(np.append(chars, np.zeros(max(orders), np.uint64)))
    buckets = np.empty((len(chars), len(orders)), np.int32)
    hashes = np.zeros(len(chars), np.uint64)
    for order in range(1, max(orders) + 1):
        hashes = (
            hashes + char_hashes[order - 1 : order - 1 + len(chars)]
        ) * GOLDEN_GAMMA
        if order in orders:
            buckets[:, orders.index(order)] = hashes >> (64 - bits)
    remaining_chars = np.repeat(lengths_to_offsets(lengths)[1:], lengths) - np.arange(
        len(chars)
    )
    counts = np.maximum(lengths[:, None] - np.array(orders) + 1, 0).sum(axis=1)
    return buckets[remaining_chars[:, None] >= np.array(orders)], counts
