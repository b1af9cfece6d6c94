"""Language identification with error-correcting output codes (Dietterich and Bakiri, JAIR 1995).

Every language has a codeword. Each bit splits the languages into two groups, and a binary naive Bayes classifier
over character n-grams predicts it. Loss-weighted decoding (Escalera, Pujol and Radeva, TPAMI 2010) then picks the
nearest codeword, weighting each bit by its training accuracy for that language.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.functions.columns import ColumnOrName
from quayline.llm.arrays import count_distinct_pairs, lengths_to_offsets, chunk_by_size
from quayline.llm.batches import (
    map_text_batches,
    collect_array_sum,
    text_or_empty,
    rebatch_by_text_size,
)
from quayline.llm.words import character_ngrams, normalize_texts, split_words

UNDETERMINED = "und"
NGRAM_ORDERS = (1, 2, 3, 4, 5)
HASH_BITS = 17

_PREDICTION_SCHEMA = "lang string, score double, ambiguous boolean"
_MAX_EXHAUSTIVE_CLASSES = 6
_RANDOM_CODE_TRIALS = 200
# Small enough for a batch's weights to fit in the CPU cache.
_NGRAMS_PER_BATCH = 2**16
# Weight of the uniform distribution over hash buckets that is mixed into each language's n-gram distribution.
_SMOOTHING = 0.05
# Inverse temperature of the softmax over losses. It is halved for a text of ``_HALF_CONFIDENCE_NGRAMS`` n-grams.
_SHARPNESS = 8.0
_HALF_CONFIDENCE_NGRAMS = 50


@dataclass(frozen=True)
class BitClassifiers:
    """One linear classifier per bit over a text's n-gram frequencies. Typical texts have margins of -1 and 1."""

    weights: np.ndarray

    def margins(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a row of margins and the n-gram count for each text. Each distinct word is scored only once."""
        words = split_words(normalize_texts(texts))
        buckets, ngrams_per_word = character_ngrams(
            words.vocabulary, NGRAM_ORDERS, HASH_BITS
        )
        doc_indices, word_ids, word_counts = count_distinct_pairs(
            words.owners, words.codes
        )

        def sum_by_text(word_values: np.ndarray) -> np.ndarray:
            return np.bincount(
                doc_indices, word_values[word_ids] * word_counts, len(texts)
            )

        sums = [
            sum_by_text(word_scores)
            for word_scores in self._by_word(buckets, ngrams_per_word)
        ]
        num_ngrams = sum_by_text(ngrams_per_word)
        return np.column_stack(sums) / np.maximum(num_ngrams, 1)[:, None], num_ngrams

    def _by_word(self, buckets: np.ndarray, ngrams_per_word: np.ndarray) -> np.ndarray:
        """Sum the n-gram weights of each word, for each bit."""
        sums = np.empty((len(self.weights), len(ngrams_per_word)), np.float32)
        offsets = lengths_to_offsets(ngrams_per_word)
        for chunk in chunk_by_size(ngrams_per_word, _NGRAMS_PER_BATCH):
            start = offsets[chunk.start]
            stop = offsets[chunk.stop]
            bucket_indices = buckets[start:stop].astype(np.intp)
            word_starts = offsets[chunk] - start
            for word_scores, weights in zip(sums, self.weights, strict=True):
                word_scores[chunk] = np.add.reduceat(
                    weights.take(bucket_indices), word_starts
                )
        return sums


@dataclass(frozen=True)
class LanguageIdentifier:
    """Fitted classifier. Each language has a -1/1 codeword in ``code`` and bit weights summing to 1 in ``trust``."""

    languages: tuple[str, ...]
    code: np.ndarray
    classifiers: BitClassifiers
    trust: np.ndarray

    def predict(self, text: ColumnOrName, min_score_gap: float = 0.5) -> Column:
        """Classify each full text into a struct of the best ``lang``, its probability ``score``, and ``ambiguous``.

        A text is ambiguous if the top two scores differ by less than ``min_score_gap``. Ties go to the language
        that sorts first. A text that is null or has no letters is ``und`` and ambiguous with a score of 0, as
        is every text if the model has no languages.
        """
        return map_text_batches(
            partial(self._predictions, min_score_gap), _PREDICTION_SCHEMA, text
        )

    def losses(self, margins: np.ndarray) -> np.ndarray:
        """Compute the weighted exponential loss of each row of margins against each codeword.

        Margins are clipped to the typical range of [-1, 1] so that no single bit dominates the loss.
        """
        margins = np.clip(margins, -1, 1)
        return (
            np.exp(-margins) @ (self.trust * (self.code > 0)).T
            + np.exp(margins) @ (self.trust * (self.code < 0)).T
        )

    def _predictions(self, min_score_gap: float, texts: pa.Array) -> pa.Array:
        margins, num_ngrams = self.classifiers.margins(texts)
        exp_logits = np.exp(
            -self.losses(margins)
            * (_SHARPNESS * num_ngrams / (num_ngrams + _HALF_CONFIDENCE_NGRAMS))[
                :, None
            ]
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        # Prepend two zero columns for ``und``, which is selected only if no language has a positive probability.
        probs = np.pad(
            exp_logits / exp_logits.sum(axis=1, keepdims=True) * has_letter[:, None],
            ((0, 0), (2, 0)),
        )
        second_prob, top_prob = np.sort(probs, axis=1)[:, -2:].T
        predicted_langs = pa.array([UNDETERMINED, UNDETERMINED, *self.languages]).take(
            probs.argmax(axis=1)
        )
        is_ambiguous = (top_prob - second_prob < min_score_gap) | (top_prob == 0)
        return pa.StructArray.from_arrays(
            [predicted_langs, pa.array(top_prob), pa.array(is_ambiguous)],
            ["lang", "score", "ambiguous"],
        )


def fit_language_identifier(examples: DataFrame) -> LanguageIdentifier:
    """Train on all rows of ``text`` and ``lang``: one pass counts n-grams, and another measures per-bit accuracy.

    Rows with no language or no letters are ignored, and duplicate rows count each time. Languages are weighted
    equally regardless of their number of examples. Training uses one megabyte per language in each task.
    """
    examples = examples.select(
        text_or_empty("text").alias("text"), F.col("lang").cast("string").alias("lang")
    )
    examples = examples.filter(F.col("lang").isNotNull())
    all_languages = sorted(
        examples.select("lang").distinct().toArrow()["lang"].to_pylist()
    )
    ngram_counts = collect_array_sum(
        examples,
        partial(_accumulate_ngram_counts, all_languages),
        (len(all_languages), 2**HASH_BITS),
    )
    has_ngrams = ngram_counts.any(axis=1)
    languages = [
        lang
        for lang, has_examples in zip(all_languages, has_ngrams, strict=True)
        if has_examples
    ]

    code = build_codewords(len(languages))
    classifiers = _fit_naive_bayes(ngram_counts[has_ngrams], code)
    correct_counts = 1 + collect_array_sum(
        examples,
        partial(_accumulate_correct_bits, languages, code, classifiers),
        code.shape,
    )
    return LanguageIdentifier(
        tuple(languages),
        code,
        classifiers,
        correct_counts / correct_counts.sum(axis=1, keepdims=True),
    )


def build_codewords(num_classes: int) -> np.ndarray:
    """Build a code matrix with one -1/1 codeword per class.

    Small class counts use an exhaustive code. Otherwise, pick the code with the largest minimum Hamming distance among
    random balanced codes of 10 log2(num_classes) bits (Allwein, Schapire and Singer, JMLR 2000).
    """
    if num_classes < 2:
        return np.ones((num_classes, 1), np.int64)
    if num_classes <= _MAX_EXHAUSTIVE_CLASSES:
        return (
            (np.arange(1, 2 ** (num_classes - 1)) >> np.arange(num_classes)[:, None])
            & 1
        ) * 2 - 1
    balanced_code = np.tile(
        np.arange(num_classes)[:, None] % 2 * 2 - 1,
        math.ceil(10 * math.log2(num_classes)),
    )
    rng = np.random.default_rng(0)
    candidates = (
        rng.permuted(balanced_code, axis=0) for _ in range(_RANDOM_CODE_TRIALS)
    )
    return min(
        candidates,
        key=lambda code: (code @ code.T)[np.triu_indices(num_classes, 1)].max(),
    )


def _fit_naive_bayes(ngram_counts: np.ndarray, code: np.ndarray) -> BitClassifiers:
    """Fit each bit's weights as n-gram log-likelihood ratios, scaled so the mean class margins are -1 and 1."""
    if len(ngram_counts) < 2:
        return BitClassifiers(np.zeros((code.shape[1], 2**HASH_BITS), np.float32))
    frequencies = ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
    pos_freqs, neg_freqs = (
        (mask / mask.sum(axis=0)).T @ frequencies for mask in (code > 0, code < 0)
    )
    smoothing = _SMOOTHING / 2**HASH_BITS
    log_ratios = np.log((pos_freqs + smoothing) / (neg_freqs + smoothing))
    pos_mean, neg_mean = (
        (class_freqs * log_ratios).sum(axis=1, keepdims=True)
        for class_freqs in (pos_freqs, neg_freqs)
    )
    return BitClassifiers(
        (
            (2 * log_ratios - pos_mean - neg_mean)
            / np.maximum(pos_mean - neg_mean, 1e-9)
        ).astype(np.float32)
    )


def _iter_labelled_batches(
    languages: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Yield batches of texts and language indices, skipping rows with no letters or an unknown language."""
    for batch in rebatch_by_text_size(batches):
        lang_indices = pc.index_in(
            batch["lang"], pa.array(languages, batch["lang"].type)
        )
        is_valid = pc.and_(
            pc.match_substring_regex(batch["text"], r"\pL"), lang_indices.is_valid()
        )
        yield batch["text"].filter(is_valid), lang_indices.filter(is_valid).to_numpy()


def _accumulate_ngram_counts(
    languages: list[str], totals: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> None:
    for texts, lang_indices in _iter_labelled_batches(languages, batches):
        for lang_idx in np.unique(lang_indices):
            words = split_words(normalize_texts(texts.filter(lang_indices == lang_idx)))
            buckets, ngrams_per_word = character_ngrams(
                words.vocabulary, NGRAM_ORDERS, HASH_BITS
            )
            word_counts = np.bincount(
                words.codes, minlength=len(ngrams_per_word)
            ).astype(np.float64)
            np.add.at(
                totals[lang_idx], buckets, np.repeat(word_counts, ngrams_per_word)
            )


def _accumulate_correct_bits(
    languages: list[str],
    code: np.ndarray,
    classifiers: BitClassifiers,
    right: np.ndarray,
    batches: Iterator[pa.RecordBatch],
) -> None:
    for texts, lang_indices in _iter_labelled_batches(languages, batches):
        np.add.at(
            right, lang_indices, classifiers.margins(texts)[0] * code[lang_indices] > 0
        )
