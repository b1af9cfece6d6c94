"""Benchmark decontamination with approximate string matching.

An item that allows k edits is split into k + 1 disjoint n-grams. By the pigeonhole principle, every match contains at
least one of them unchanged. The n-grams are looked up by hash in a corpus scan, and only the text around a hit is
verified, with the bit-parallel edit distance of Myers (JACM 1999). The search does not shuffle the corpus.

Many items share a prefix, so each occurrence of that prefix is a hit for all of them. Candidates are therefore
prefiltered on bag-of-words overlap with the item. This check is cheap and has no false negatives.

Edit distance is measured in words, after normalizing case, punctuation and whitespace.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.llm.arrays import (
    GOLDEN_GAMMA,
    to_list_array,
    run_start_mask,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    chunk_by_size,
)
from quayline.llm.batches import map_text_batches, text_or_empty
from quayline.llm.words import (
    WordBatch,
    normalize_texts,
    segment_unspaced_scripts,
    split_words,
    window_hashes,
)
from quayline.runtime.workspace import materialize

ERROR_RATE = 0.2
MIN_WORDS = 5
BLOCK_BYTES = 16 * 2**20

_LEAK_FIELDS = ("item_id", "distance", "end_word")
_LEAKS = f"array<struct<{', '.join(f'{name}: bigint' for name in _LEAK_FIELDS)}>>"
_FILTER_BITS = 22
_HITS_PER_BATCH = 2**19
_LOOKUPS_PER_BATCH = 2**16
_BITS_PER_WORD = 16
_ITEM_OVERHEAD_BYTES = 64


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_words: int = MIN_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add a ``leaks`` column to ``docs`` listing the benchmark items found anywhere in each row's ``text``.

    An item (``item_id``, ``text``) of m words matches if it is within floor(m * ``error_rate``) word insertions,
    deletions or substitutions of a span of the document. Each leak holds the ``item_id``, the minimum edit
    ``distance``, and ``end_word``, the number of words up to the end of the first best match. Leaks are sorted.

    The benchmark is shipped to the tasks in blocks of ``block_bytes``, with one scan of the documents per block.

    Items with fewer than ``min_words`` words, including null and empty ones, are too short to indicate contamination
    and never match. Duplicate items count once, and an item with a null id is reported with a null ``item_id``. Each
    row is checked independently of its id, and a null or empty text has no leaks. An existing ``leaks`` column is
    replaced.
    """
    result_df = docs.withColumn("leaks", F.array().cast(_LEAKS))
    for block_idx, leaks in enumerate(
        _iter_leak_columns(benchmark, error_rate, min_words, block_bytes)
    ):
        # Materialize the intermediate result to release the previous block.
        result_df = (materialize(result_df) if block_idx else result_df).withColumn(
            "leaks", F.sort_array(F.concat("leaks", leaks))
        )
    return result_df


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_words: int = MIN_WORDS,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows in which ``find_leaks`` finds no leaks, preserving all columns."""
    for block_idx, leaks in enumerate(
        _iter_leak_columns(benchmark, error_rate, min_words, block_bytes)
    ):
        docs = (materialize(docs) if block_idx else docs).filter(F.size(leaks) == 0)
    return docs


def best_match(
    pattern: Sequence[Hashable], text: Iterable[Hashable]
) -> tuple[int, int]:
    """Return the minimum edit distance from ``pattern`` to any span of ``text``, and the end of the first such span.

    Each column of the edit distance matrix is encoded as two bit vectors of positive and negative vertical deltas.
    """
    symbol_masks: dict[Hashable, int] = defaultdict(int)
    for position, symbol in enumerate(pattern):
        symbol_masks[symbol] |= 1 << position
    full_mask = (1 << len(pattern)) - 1
    last_row_mask = 1 << (len(pattern) - 1)
    vert_pos = full_mask
    vert_neg = 0
    distance = len(pattern)
    best = distance, 0
    for end, symbol in enumerate(text, 1):
        match_mask = symbol_masks.get(symbol, 0)
        diag_zero = (
            (((match_mask & vert_pos) + vert_pos) ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance += bool(horiz_pos & last_row_mask) - bool(horiz_neg & last_row_mask)
        vert_neg = (horiz_pos << 1) & diag_zero & full_mask
        vert_pos = ((horiz_neg << 1) | ~(diag_zero | (horiz_pos << 1))) & full_mask
        if distance < best[0]:
            best = distance, end
    return best


@dataclass(frozen=True)
class _NgramIndex:
    """N-grams of one ``width``, sorted by ``hashes``, with their source ``items`` and word offsets (``places``)."""

    width: int
    hashes: np.ndarray
    items: np.ndarray
    places: np.ndarray

    def hits(self, words: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield bounded batches of positions in the hashed words and the indices of the n-grams that start there."""
        windows = window_hashes(words, self.width)
        prefix_filter = np.zeros(2**_FILTER_BITS, bool)
        prefix_filter[self.hashes >> (64 - _FILTER_BITS)] = True
        positions = np.flatnonzero(
            prefix_filter[(windows >> (64 - _FILTER_BITS)).view(np.int64)]
        )
        starts, stops = (
            np.searchsorted(self.hashes, windows[positions], side)
            for side in ("left", "right")
        )
        counts = stops - starts
        for chunk in chunk_by_size(counts, _HITS_PER_BATCH):
            yield np.repeat(positions[chunk], counts[chunk]), concat_ranges(
                starts[chunk], counts[chunk]
            )


class _VocabularyFilter:
    """Single-hash Bloom filter of (word, item) pairs. False positives are possible, but false negatives are not."""

    def __init__(self, words: np.ndarray, item_indices: np.ndarray):
        self.slot_bits = (_BITS_PER_WORD * max(len(words), 1)).bit_length()
        self.table = np.zeros(2**self.slot_bits // 8, np.uint8)
        np.bitwise_or.at(self.table, *self._slots(words, item_indices))

    def count(
        self,
        words: np.ndarray,
        item_indices: np.ndarray,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> np.ndarray:
        """Return an upper bound on how many words of each span occur in its item. Spans must be non-empty."""
        lengths = stops - starts
        counts = np.empty(len(item_indices), np.int64)
        for chunk in chunk_by_size(lengths, _LOOKUPS_PER_BATCH):
            byte_indices, bit_masks = self._slots(
                words[concat_ranges(starts[chunk], lengths[chunk])],
                np.repeat(item_indices[chunk], lengths[chunk]),
            )
            counts[chunk] = np.add.reduceat(
                (self.table[byte_indices] & bit_masks) > 0,
                lengths_to_offsets(lengths[chunk])[:-1],
            )
        return counts

    def _slots(
        self, words: np.ndarray, item_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        slots = (
            (words + item_indices.view(np.uint64)) * GOLDEN_GAMMA
            >> (64 - self.slot_bits)
        ).view(np.int64)
        return slots >> 3, np.uint8(1) << (slots & 7).astype(np.uint8)


class _BenchmarkIndex:
    """N-gram search index over one block of benchmark items."""

    def __init__(
        self, items: Sequence[tuple[int | None, str]], error_rate: float, min_words: int
    ):
        words = _tokenize(pa.array([text for _, text in items], pa.string()))
        self.ids = [item_id for item_id, _ in items]
        self.words = words.hashes()
        self.lengths = words.lengths
        self.offsets = lengths_to_offsets(words.lengths)
        # The epsilon keeps a product such as 0.29 * 100 from being rounded down to 28.
        self.budgets = np.floor(self.lengths * error_rate + 1e-9).astype(np.int64)

        self.vocabularies = _VocabularyFilter(self.words, words.owners)
        ngram_counts = np.where(self.lengths >= min_words, self.budgets + 1, 0)
        item_indices = parent_indices(ngram_counts)
        ordinals = concat_ranges(np.zeros_like(ngram_counts), ngram_counts)
        starts, ends = (
            boundary * self.lengths[item_indices] // ngram_counts[item_indices]
            for boundary in (ordinals, ordinals + 1)
        )
        self.pieces = []
        for width in np.unique(ends - starts).tolist():
            selected = np.flatnonzero(ends - starts == width)
            hashes = window_hashes(self.words, width)[
                self.offsets[item_indices[selected]] + starts[selected]
            ]
            order = np.argsort(hashes)
            self.pieces.append(
                _NgramIndex(
                    width,
                    hashes[order],
                    item_indices[selected][order],
                    starts[selected][order],
                )
            )

    def search(self, texts: pa.Array) -> pa.Array:
        words = _tokenize(texts)
        hashes = words.hashes()
        best_matches: dict[tuple[int, int], tuple[int, int]] = {}
        offsets = lengths_to_offsets(words.lengths)
        for doc_idx, item_idx, start, stop in self._stretches(hashes, offsets):
            pattern = self.words[self.offsets[item_idx] : self.offsets[item_idx + 1]]
            distance, end = best_match(pattern.tolist(), hashes[start:stop].tolist())
            if distance <= self.budgets[item_idx]:
                match = distance, start + end - int(offsets[doc_idx])
                best_matches[doc_idx, item_idx] = min(
                    match, best_matches.get((doc_idx, item_idx), match)
                )
        leaks = [
            (self.ids[item_idx], *match)
            for (_, item_idx), match in sorted(best_matches.items())
        ]
        leak_counts = np.bincount(
            np.array([doc_idx for doc_idx, _ in best_matches], np.int64),
            minlength=len(texts),
        )
        return to_list_array(
            pa.array(leaks, pa.struct(dict.fromkeys(_LEAK_FIELDS, pa.int64()))),
            leak_counts,
        )

    def _stretches(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[list[int]]:
        """Yield candidate spans around hits as [document index, item index, start, stop], merging overlaps."""
        for ngram_index in self.pieces:
            for positions, ngram_ids in ngram_index.hits(hashes):
                doc_indices, item_indices = (
                    np.searchsorted(offsets, positions, "right") - 1,
                    ngram_index.items[ngram_ids],
                )
                aligned_starts = positions - ngram_index.places[ngram_ids]
                starts = np.maximum(
                    aligned_starts - self.budgets[item_indices], offsets[doc_indices]
                )
                stops = np.minimum(
                    aligned_starts
                    + self.lengths[item_indices]
                    + self.budgets[item_indices],
                    offsets[doc_indices + 1],
                )
                order = np.lexsort((aligned_starts, item_indices, doc_indices))
                doc_indices, item_indices, starts, stops = (
                    values[order]
                    for values in (doc_indices, item_indices, starts, stops)
                )
                is_new_span = (
                    run_start_mask(doc_indices)
                    | run_start_mask(item_indices)
                    | (starts > np.roll(stops, 1))
                )
                doc_indices, item_indices, starts, stops = (
                    doc_indices[is_new_span],
                    item_indices[is_new_span],
                    starts[is_new_span],
                    stops[np.roll(is_new_span, -1)],
                )
                # Each edit removes at most one of the item's words.
                is_candidate = (
                    self.vocabularies.count(hashes, item_indices, starts, stops)
                    >= (self.lengths - self.budgets)[item_indices]
                )
                yield from np.column_stack([doc_indices, item_indices, starts, stops])[
                    is_candidate
                ].tolist()


def _tokenize(texts: pa.Array) -> WordBatch:
    return split_words(segment_unspaced_scripts(normalize_texts(texts)))


def _iter_leak_columns(
    benchmark: DataFrame, error_rate: float, min_words: int, block_bytes: int
) -> Iterator[Column]:
    """Yield one column expression per benchmark block that lists the leaks in ``text``."""
    if not 0 <= error_rate < 1 or min_words < 1:
        raise ValueError("error_rate must be in [0, 1) and min_words at least 1.")
    for block in _blocks(benchmark, block_bytes):
        yield map_text_batches(
            _BenchmarkIndex(block, error_rate, min_words).search, _LEAKS, "text"
        )


def _blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[tuple[int | None, str]]]:
    """Stream the distinct items in blocks of at most ``block_bytes``. An oversized item gets its own block."""
    items_df = benchmark.select(
        F.col("item_id").cast("bigint"), text_or_empty("text").alias("text")
    )
    items_df = items_df.withColumn(
        "size", F.octet_length("text") + _ITEM_OVERHEAD_BYTES
    )
    num_partitions = math.ceil(
        (items_df.agg(F.sum("size")).first()[0] or 1) / block_bytes
    )
    block, current_bytes = [], 0
    for item_id, text, size in (
        items_df.distinct().repartition(num_partitions).toLocalIterator()
    ):
        if block and current_bytes + size > block_bytes:
            yield block
            block, current_bytes = [], 0
        block.append((item_id, text))
        current_bytes += size
    if block:
        yield block
