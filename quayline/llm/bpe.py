"""Vectorized byte-level BPE tokenization that applies an existing vocabulary's merges to batches of documents.

Each task deduplicates the words in megabytes of text and concatenates their bytes. An inverted index tracks the
positions of each mergeable token pair. Merges are applied in rank order, at all matching positions at once, and only
the pairs adjacent to a merge are reindexed. Words are tokenized independently, so encoding each partition separately
gives the same result as encoding the whole corpus at once, with no shuffle.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator, Mapping
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column
from pyspark.sql import functions as F

from quayline.functions.columns import ColumnOrName, as_column
from quayline.llm.arrays import (
    to_list_array,
    run_start_mask,
    lengths_to_offsets,
    lookup_indices,
    concat_ranges,
    chunk_by_size,
)
from quayline.llm.batches import SLICE_BYTES, map_text_batches, release_memory

# Pre-tokenization pattern used by the GPT-2 family of vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
REPLAY_BYTES = 8 * 2**20

_NONE = -1
# Python strings and 64-bit positions use tens of bytes per input byte, so materialize them in chunks of this size.
_CHUNK_BYTES = 2**17


class BytePairCodec:
    """Byte-level BPE encoder and decoder. ``ranks`` maps token bytes to token IDs, and lower IDs merge first."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        id_to_token = {rank: token for token, rank in ranks.items()}
        if len(id_to_token) < len(ranks) or min(id_to_token) < 0:
            raise ValueError("Ranks must be different and not negative.")
        self.pattern = pattern
        self.tokens = pa.array(
            [id_to_token.get(rank) for rank in range(max(id_to_token) + 1)], pa.binary()
        )
        self.byte_ids = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        merges = sorted(
            (ranks[token[:split_at]] << 32 | ranks[token[split_at:]], rank)
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        )
        self._pairs = np.array([pair for pair, _ in merges], np.int64)
        self._merged = np.array([*(rank for _, rank in merges), _NONE], np.int32)

    @classmethod
    def from_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> BytePairCodec:
        """Load a local ``.tiktoken`` file with one Base64 token and rank per line. Only the driver needs the file."""
        with open(path, "rb") as vocab_file:
            entries = [line.split() for line in vocab_file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, text: ColumnOrName, batch_bytes: int = REPLAY_BYTES) -> Column:
        """Encode each full text as token IDs, matching tiktoken's ``encode_ordinary``.

        Null and empty texts produce an empty array. Special tokens are treated as ordinary text. Each task processes
        ``batch_bytes`` of text at a time, which bounds memory usage without affecting the result.
        """
        return map_text_batches(self._encode, "array<int>", text, batch_bytes)

    def round_trip(self, text: ColumnOrName, batch_bytes: int = REPLAY_BYTES) -> Column:
        """Encode and decode in a single pass, returning a struct of token ``ids`` and ``decoded`` bytes."""

        def encode_and_decode(texts: pa.Array) -> Iterator[pa.Array]:
            for ids in self._encode(texts):
                yield pa.StructArray.from_arrays(
                    [ids, self._decode(ids)], ["ids", "decoded"]
                )

        return map_text_batches(
            encode_and_decode, "ids array<int>, decoded binary", text, batch_bytes
        )

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode each array of token IDs to bytes, or null if the array is null or contains a null or unknown ID."""

        def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for id_lists in batches:
                for chunk in chunk_by_size(
                    pc.list_value_length(id_lists).fill_null(0).to_numpy(), SLICE_BYTES
                ):
                    yield self._decode(id_lists[chunk])

        return F.arrow_udf(apply, "binary")(as_column(ids))

    def merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token ID for each token pair, or -1 if the pair has no merge."""
        return self._merged[
            lookup_indices(self._pairs, left.astype(np.int64) << 32 | right)
        ]

    def _encode(self, texts: pa.Array) -> Iterator[pa.Array]:
        """Encode a batch in one merge pass, materializing Python strings, positions and IDs one chunk at a time."""
        words, chunks = self._split(texts)
        release_memory()
        ids, lengths = self._encode_words(words)
        offsets = lengths_to_offsets(lengths)
        for word_indices, words_per_text in chunks:
            ids_per_text = np.diff(
                lengths_to_offsets(lengths[word_indices])[
                    lengths_to_offsets(words_per_text)
                ]
            )
            yield to_list_array(
                ids[concat_ranges(offsets[word_indices], lengths[word_indices])],
                ids_per_text,
            )

    def _split(
        self, texts: pa.Array
    ) -> tuple[pa.Array, list[tuple[np.ndarray, np.ndarray]]]:
        """Pre-tokenize texts into a word dictionary and, for each chunk, its word indices and per-text word counts."""
        pretokenize = regex.compile(self.pattern).findall
        chunks, counts = [], []
        for span in chunk_by_size(pc.binary_length(texts).to_numpy(), _CHUNK_BYTES):
            matches = [pretokenize(text) for text in texts[span].to_pylist()]
            chunks.append(
                pa.array(
                    list(chain.from_iterable(matches)), pa.binary()
                ).dictionary_encode()
            )
            counts.append(np.array([len(words) for words in matches]))
        # Use the system pool: Arrow's default pool would retain the old buffers each time the hash table resizes.
        chunks = (
            pa.chunked_array(chunks).unify_dictionaries(pa.system_memory_pool()).chunks
        )
        return chunks[0].dictionary, [
            (chunk.indices.to_numpy(), n)
            for chunk, n in zip(chunks, counts, strict=True)
        ]

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token IDs of all words, in order, and the token count per word."""
        vocab_ids = pc.index_in(words, self.tokens).fill_null(_NONE).to_numpy()
        chunks = chunk_by_size(pc.binary_length(words).to_numpy(), _CHUNK_BYTES)
        tokens = (self._unmerged(words[chunk], vocab_ids[chunk]) for chunk in chunks)
        return _MergeReplayer(
            self, np.concatenate([[_NONE], *tokens], dtype=np.int32)
        ).run()

    def _unmerged(self, words: pa.Array, vocab_ids: np.ndarray) -> np.ndarray:
        """Return the initial tokens, with a separator after each word. ``vocab_ids`` holds whole-word IDs, or -1."""
        lengths = pc.binary_length(words).to_numpy()
        starts = lengths_to_offsets(lengths)[:-1]
        tokens = self.byte_ids[
            np.frombuffer(b"".join(words.to_numpy(zero_copy_only=False)), np.uint8)
        ]
        # A word in the vocabulary is encoded as a single token, even if no sequence of merges produces it.
        in_vocab = (vocab_ids != _NONE) & (lengths > 0)
        tokens[starts[in_vocab]] = vocab_ids[in_vocab]
        lengths = np.where(in_vocab, 1, lengths)
        return np.insert(
            tokens[concat_ranges(starts, lengths)], np.cumsum(lengths), _NONE
        )

    def _decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(_NONE).to_numpy()
        token_bytes = self.tokens.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self.tokens)))
        )
        joined = pc.binary_join(
            to_list_array(
                token_bytes, pc.list_value_length(id_lists).fill_null(0).to_numpy()
            ),
            b"",
        )
        return pc.if_else(id_lists.is_valid(), joined, None)


class _MergeReplayer:
    """Applies BPE merges to a doubly linked list of tokens, with a separator before and after each word.

    The index maps each merge rank to the positions of the left tokens of its pairs, packed as int32.
    Entries invalidated by an adjacent merge are deleted lazily, when their rank is processed.
    """

    def __init__(self, codec: BytePairCodec, tokens: np.ndarray):
        self.codec, self.tokens = codec, tokens
        self.gaps = np.flatnonzero(tokens == _NONE)
        self.before, self.after = (
            np.arange(step, len(tokens) + step, dtype=np.int32) for step in (-1, 1)
        )
        self.index: dict[int, bytearray] = {}
        self.waiting: list[int] = []
        for start in range(0, len(tokens) - 1, _CHUNK_BYTES):
            self._index(
                np.arange(
                    start, min(start + _CHUNK_BYTES, len(tokens) - 1), dtype=np.int32
                )
            )

    def run(self) -> tuple[np.ndarray, np.ndarray]:
        while self.waiting:
            rank = heapq.heappop(self.waiting)
            candidates = np.sort(np.frombuffer(self.index.pop(rank), np.int32))
            positions = candidates[
                run_start_mask(candidates) & (self._ranks_at(candidates) == rank)
            ]
            if len(positions):
                self._merge(rank, self._due(rank, positions))
        del self.before, self.after
        token_positions = np.flatnonzero(self.tokens != _NONE)
        return self.tokens[token_positions], np.diff(
            np.searchsorted(token_positions, self.gaps)
        )

    def _ranks_at(self, positions: np.ndarray) -> np.ndarray:
        return self.codec.merged(
            self.tokens[positions], self.tokens[self.after[positions]]
        )

    def _index(self, positions: np.ndarray) -> None:
        ranks = self._ranks_at(positions)
        order = np.argsort(ranks)[np.count_nonzero(ranks == _NONE) :]
        ranks = ranks[order]
        postings = memoryview(positions[order])
        starts = np.flatnonzero(run_start_mask(ranks)).tolist()
        for rank, start, stop in zip(
            ranks[starts].tolist(), starts, [*starts[1:], None], strict=False
        ):
            if rank not in self.index:
                self.index[rank] = bytearray()
                heapq.heappush(self.waiting, rank)
            self.index[rank] += postings[start:stop]

    def _due(self, rank: int, positions: np.ndarray) -> np.ndarray:
        """Select the positions that can be merged at once with the same result as sequential left-to-right merging."""
        first_in_word = run_start_mask(np.searchsorted(self.gaps, positions))
        if first_in_word.all():
            return positions
        if self._opens_lower_rank(rank, positions):
            self._index(positions[~first_in_word])
            return positions[first_in_word]
        # In a run of overlapping pairs, such as "aaaa", merge every other pair.
        indices = np.arange(len(positions))
        run_starts = np.where(
            positions == np.roll(self.after[positions], 1), 0, indices
        )
        return positions[(indices - np.maximum.accumulate(run_starts)) % 2 == 0]

    def _opens_lower_rank(self, rank: int, positions: np.ndarray) -> bool:
        """Return whether a merge could create a lower-ranked pair. This never happens with a trained vocabulary."""
        merged_ids = np.full(len(positions), rank, np.int32)
        left = np.concatenate(
            [self.tokens[self.before[positions]], merged_ids, merged_ids[:1]]
        )
        right = np.concatenate(
            [merged_ids, self.tokens[self.after[self.after[positions]]], merged_ids[:1]]
        )
        new_ranks = self.codec.merged(left, right)
        return bool(np.any((new_ranks != _NONE) & (new_ranks < rank)))

    def _merge(self, rank: int, positions: np.ndarray) -> None:
        right_positions = self.after[positions]
        next_positions = self.after[right_positions]
        self.tokens[positions], self.tokens[right_positions] = rank, _NONE
        self.after[positions], self.before[next_positions] = next_positions, positions
        self._index(np.concatenate([self.before[positions], positions]))
