"""Score texts with a hashed maximum-entropy language model trained on a full corpus.

Texts are split on ASCII whitespace, ASCII-lowercased and terminated with one end token. Tokens are identified by
64-bit keys. The most frequent words each get a dedicated event in the ``maxent`` softmax. All other words are bucketed
into shared events by suffix, and within an event a word's probability is proportional to its count plus one. Each
shared event reserves one pseudocount for unseen words, so the probabilities sum to 1 in every context.

The full word counts stay in a DataFrame. Only a bounded head of frequent words is sent to tasks; the tail is joined.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.llm.arrays import to_list_array, lengths_to_offsets, lookup_indices, mix64
from quayline.llm.batches import (
    map_text_batches,
    collect_array_sum,
    text_or_empty,
    rebatch_by_text_size,
)
from quayline.llm.maxent import FactoredSoftmax, context_features
from quayline.llm.words import split_words, hash_strings
from quayline.runtime.workspace import materialize

HEAD_WORDS = 2**20

_SUFFIX_BUCKETS = 512
_SUFFIX_LENGTH = 3
_END_TOKEN_KEY = 0
# Words are hashed and looked up once per slice, so larger slices than usual amortize the cost.
_SLICE_BYTES = 4 * 2**20
# Each task sends all its weights after every round, so it needs enough tokens to justify the transfer.
_TOKENS_PER_TASK_AND_ROUND = 5_000_000
_PARTIAL_SCORE_SCHEMA = (
    "n_tokens bigint, log_counts double, log_shares double, tail array<bigint>"
)


@dataclass(frozen=True)
class TokenBatch:
    """Dictionary-encoded tokens of a text batch. ``codes`` indexes into ``keys``, which is sorted for fast lookup."""

    keys: np.ndarray
    codes: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class EventVocabulary:
    """Mapping from token keys to softmax events.

    ``own`` holds the sorted keys of words with a dedicated event, and ``masses`` each event's total add-one count.
    ``numbers`` holds the event ids of the suffix buckets, followed by those of the dedicated words. Ids are assigned by
    descending mass, so most tokens fall into a few classes, whose weights are well trained and stay in the CPU cache.
    """

    own: np.ndarray
    numbers: np.ndarray
    masses: np.ndarray

    @classmethod
    def ranked(cls, dedicated_keys: np.ndarray, masses: np.ndarray) -> EventVocabulary:
        order = np.argsort(-masses, kind="stable")
        return cls(dedicated_keys, np.argsort(order), masses[order])

    def of(self, keys: np.ndarray) -> np.ndarray:
        indices = lookup_indices(self.own, keys)
        return self.numbers[
            np.where(indices >= 0, _SUFFIX_BUCKETS + indices, keys % _SUFFIX_BUCKETS)
        ]

    def in_context(self, tokens: TokenBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the context features and event id of each token."""
        events = self.of(tokens.keys)
        event_hashes = mix64(~events.view(np.uint64))
        return (
            context_features(event_hashes[tokens.codes], tokens.lengths),
            events[tokens.codes],
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained model. ``counts`` holds ``key`` and ``count`` per ``distinct`` token, summing to ``train_tokens``."""

    counts: DataFrame
    train_tokens: int
    distinct: int
    head_keys: np.ndarray
    head_counts: np.ndarray
    events: EventVocabulary
    softmax: FactoredSoftmax

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` for each row.

        ``score`` is the log10 probability of the whole text under the model, and ``base_score`` under an add-one
        smoothed unigram baseline. ``n_known`` counts the tokens seen in training. A null or empty text is a single end
        token. Rows are scored independently, regardless of their ids, and other columns are ignored.
        """
        score_batch = partial(
            _compute_partial_scores,
            self.head_keys,
            self.head_counts,
            self.events,
            self.softmax,
        )
        scored = docs.select(
            "doc_id",
            map_text_batches(
                score_batch, _PARTIAL_SCORE_SCHEMA, "text", _SLICE_BYTES
            ).alias("partial"),
        )
        # Materialize so that the nondeterministic row ids are stable before they are referenced.
        scored = materialize(
            scored.select(
                "doc_id", "partial.*", F.monotonically_increasing_id().alias("row")
            )
        )
        # A word that is rare in training may be frequent here. AQE then splits the skewed join partition.
        tail_counts = scored.select("row", F.explode("tail").alias("key")).join(
            self.counts, "key"
        )
        tail_stats = tail_counts.groupBy("row").agg(
            F.count("*").alias("known"),
            F.sum(F.log10(F.col("count") + 1)).alias("logs"),
        )

        log_counts = F.col("log_counts") + F.zeroifnull("logs")
        score = log_counts + F.col("log_shares")
        scored = scored.withColumn("tail", F.size("tail"))
        return scored.join(tail_stats, "row", "left").select(
            "doc_id",
            "n_tokens",
            (F.col("n_tokens") - F.col("tail") + F.zeroifnull("known")).alias(
                "n_known"
            ),
            (
                log_counts
                - F.col("n_tokens") * math.log10(self.train_tokens + self.distinct + 1)
            ).alias("base_score"),
            score.alias("score"),
            F.pow(F.lit(10), -score / F.col("n_tokens")).alias("perplexity"),
        )


def fit_language_model(
    docs: DataFrame,
    classes: int = 64,
    row_bits: int = 15,
    rounds: int = 2,
    rate: float = 0.5,
    damping: float = 20.0,
    head_words: int = HEAD_WORDS,
) -> LanguageModel:
    """Count the tokens in ``text``, then train for one epoch. Nulls count as empty text, and duplicate rows are kept.

    The model has ``classes`` classes of ``classes`` events each, and 2 ** ``row_bits`` weight rows per template. The
    corpus is split into ``rounds`` shards. For each shard, all tasks run AdaGrad from the same weights with the given
    ``rate`` and ``damping``, and their results are averaged. The weights, unlike the counts, therefore depend slightly
    on how the corpus is partitioned. With an empty corpus, all shared events are equally likely.
    """
    if classes**2 < _SUFFIX_BUCKETS or rounds < 1:
        raise ValueError(
            f"There must be a round, and at least {math.isqrt(_SUFFIX_BUCKETS - 1) + 1} classes."
        )
    texts = docs.select(text_or_empty("text").alias("text"))
    counts = texts.mapInArrow(_count_tokens, "key bigint, count bigint")
    counts = materialize(counts.groupBy("key").agg(F.sum("count").alias("count")))

    # Log-scale bins, eight per doubling of the count, keep the histogram bounded for any corpus.
    count_bin = F.floor(8 * F.log2("count"))
    histogram = counts.groupBy(
        count_bin.alias("level"), F.pmod("key", F.lit(_SUFFIX_BUCKETS)).alias("ending")
    )
    count_bins, suffix_buckets, distinct_counts, token_counts = _collect_numpy_columns(
        histogram.agg(F.count("*"), F.sum("count"))
    )
    exceeds_head_limit = (
        np.bincount(count_bins, distinct_counts)[::-1].cumsum() > head_words
    )
    head_keys, head_counts = _collect_numpy_columns(
        counts.filter(count_bin >= int(exceeds_head_limit.sum()))
    )
    key_order = np.argsort(head_keys)
    head_keys = head_keys[key_order]
    head_counts = head_counts[key_order]

    top_indices = np.sort(
        np.argsort(-head_counts, kind="stable")[: classes**2 - _SUFFIX_BUCKETS]
    )
    suffix_masses = np.bincount(
        suffix_buckets, token_counts + distinct_counts, _SUFFIX_BUCKETS
    )
    suffix_masses = suffix_masses - np.bincount(
        head_keys[top_indices] % _SUFFIX_BUCKETS,
        head_counts[top_indices] + 1,
        _SUFFIX_BUCKETS,
    )
    events = EventVocabulary.ranked(
        head_keys[top_indices],
        np.concatenate([suffix_masses + 1, head_counts[top_indices] + 1]),
    )

    softmax = FactoredSoftmax.untrained(events.masses, classes, row_bits)
    num_tasks = math.ceil(token_counts.sum() / rounds / _TOKENS_PER_TASK_AND_ROUND)
    for shard in range(rounds if num_tasks else 0):
        shard_texts = texts.filter(F.pmod(F.xxhash64("text"), F.lit(rounds)) == shard)
        softmax = _train_round(
            shard_texts.coalesce(num_tasks), events, softmax, rate, damping
        )
    return LanguageModel(
        counts,
        int(token_counts.sum()),
        int(distinct_counts.sum()),
        head_keys,
        head_counts,
        events,
        softmax,
    )


def _tokenize(texts: pa.Array) -> TokenBatch:
    """Tokenize texts, keying each word by its hash with the low bits taken from the hash of its suffix."""
    words = split_words(pc.ascii_lower(texts))
    suffixes = pc.utf8_slice_codeunits(
        words.vocabulary, -_SUFFIX_LENGTH
    ).dictionary_encode()
    suffix_hashes = hash_strings(suffixes.dictionary)[suffixes.indices.to_numpy()]
    keys = (
        hash_strings(words.vocabulary) // _SUFFIX_BUCKETS * _SUFFIX_BUCKETS
        + suffix_hashes % _SUFFIX_BUCKETS
    )
    codes = np.insert(words.codes, lengths_to_offsets(words.lengths)[1:], len(keys))
    keys, inverse = np.unique(
        np.append(keys.view(np.int64), _END_TOKEN_KEY), return_inverse=True
    )
    return TokenBatch(keys, inverse[codes], words.lengths + 1)


def _count_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_text_size(batches, 2 * _SLICE_BYTES):
        tokens = _tokenize(batch["text"])
        counts = np.bincount(tokens.codes, minlength=len(tokens.keys))
        yield pa.record_batch(
            {"key": tokens.keys[counts > 0], "count": counts[counts > 0]}
        )


def _train_round(
    texts: DataFrame,
    events: EventVocabulary,
    softmax: FactoredSoftmax,
    rate: float,
    damping: float,
) -> FactoredSoftmax:
    """Train a copy of the model in each task and average the parameters, weighted by token count."""

    def train_partition(sums: np.ndarray, batches: Iterator[pa.RecordBatch]) -> None:
        local_model = replace(
            softmax, weights=softmax.weights.copy(), squares=softmax.squares.copy()
        )
        num_tokens = 0
        for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
            features, targets = events.in_context(_tokenize(batch["text"]))
            local_model.learn(features, targets, rate, damping)
            num_tokens += len(targets)
        sums[:, :-2], sums[:, -2], sums[:, -1] = (
            local_model.weights,
            local_model.squares,
            1,
        )
        sums *= num_tokens

    num_rows, width = softmax.weights.shape
    sums = collect_array_sum(texts, train_partition, (num_rows, width + 2), np.float32)
    total_tokens = sums[0, -1]
    return (
        replace(
            softmax,
            weights=sums[:, :-2] / total_tokens,
            squares=sums[:, -2] / total_tokens,
        )
        if total_tokens
        else softmax
    )


def _compute_partial_scores(
    head_keys: np.ndarray,
    head_counts: np.ndarray,
    events: EventVocabulary,
    softmax: FactoredSoftmax,
    texts: pa.Array,
) -> pa.Array:
    """Compute the score terms of each text that do not require a join with the full counts.

    A token's probability is its count plus one, times its event's probability per unit of mass. The logs of both
    factors are summed per text. Tokens whose counts are not in the head are returned in ``tail``.
    """
    tokens = _tokenize(texts)
    features, targets = events.in_context(tokens)
    log_unit_probs = (
        softmax.log_probabilities(features, targets) / math.log(10)
        - np.log10(events.masses)[targets]
    )
    head_indices = lookup_indices(head_keys, tokens.keys)
    log_counts = np.zeros(len(head_indices))
    log_counts[head_indices >= 0] = np.log10(
        head_counts[head_indices[head_indices >= 0]] + 1
    )
    starts = lengths_to_offsets(tokens.lengths)[:-1]
    in_tail = (head_indices < 0)[tokens.codes]
    fields = {
        "n_tokens": pa.array(tokens.lengths),
        "log_counts": pa.array(np.add.reduceat(log_counts[tokens.codes], starts)),
        "log_shares": pa.array(np.add.reduceat(log_unit_probs, starts)),
        "tail": to_list_array(
            tokens.keys[tokens.codes[in_tail]],
            np.add.reduceat(in_tail, starts, dtype=np.int64),
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _collect_numpy_columns(small_df: DataFrame) -> list[np.ndarray]:
    return [column.to_numpy() for column in small_df.toArrow().columns]
