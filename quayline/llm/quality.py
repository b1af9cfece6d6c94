"""Document quality scoring with regularised quadratic discriminant analysis (Friedman, JASA 1989).

Each class is modelled as a Gaussian over about a dozen text statistics. Good prose clusters tightly, whereas
low-quality text deviates in many directions. A linear classifier could not exploit this difference in covariance.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from quayline.functions.columns import ColumnOrName
from quayline.llm.arrays import count_distinct_pairs, parent_indices, sigmoid
from quayline.llm.batches import (
    map_text_batches,
    collect_array_sum,
    rebatch_by_text_size,
)
from quayline.llm.examples import select_binary_examples
from quayline.llm.words import code_points, shingle_hashes, split_words

STATISTICS = (
    "words",
    "word_length",
    "line_length",
    "capitals",
    "digits",
    "stops",
    "symbols",
    "short_words",
    "words_without_letters",
    "repeated_words",
    "commonest_word",
    "repeated_trigrams",
    "repeated_lines",
)

_CHAR_CLASSES = _LETTER, _CAPITAL, _DIGIT, _SPACE, _STOP, _SYMBOL = range(6)
# Standard sentence punctuation.
_PUNCTUATION = ".,;:?'\"‘’“”«»。、，"
_SHORT_WORD_LENGTH = 3
# Ratios are smoothed by adding this many words to each text's length, so short texts cannot produce extreme values.
_SMOOTHING_WORDS = 10
_LETTERS_PER_WORD = 5


@dataclass(frozen=True)
class Gaussian:
    """A multivariate normal distribution that stores the inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    inverse_factor: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> Gaussian:
        return cls(mean, np.linalg.inv(np.linalg.cholesky(covariance)))

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return the log density, omitting the constant term that depends only on the dimension."""
        squared_mahalanobis = np.square(
            (points - self.mean) @ self.inverse_factor.T
        ).sum(axis=1)
        return np.log(np.diag(self.inverse_factor)).sum() - squared_mahalanobis / 2


@dataclass(frozen=True)
class QualityModel:
    poor: Gaussian
    good: Gaussian
    prior_log_odds: float

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that the whole text is good. Null is scored as empty text, with no special handling."""
        return map_text_batches(self._probabilities, "double", text)

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        features = document_statistics(texts)
        return pa.array(
            sigmoid(
                self.good.log_density(features)
                - self.poor.log_density(features)
                + self.prior_log_odds
            )
        )


def fit_quality_model(
    examples: DataFrame, pooling: float = 0.02, shrinkage: float = 0.05
) -> QualityModel:
    """Fit the discriminant on ``text`` and ``label`` (1 is good) by accumulating moments in a single pass.

    Each class covariance is blended with the pooled covariance by ``pooling``, then shrunk towards a spherical one by
    ``shrinkage``. Rows with a null or non-binary label are ignored, and duplicates are not removed. If either class has
    no examples, all texts get the same score: (good + 1) / (examples + 2).
    """
    if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
        raise ValueError("pooling must be in [0, 1] and shrinkage in (0, 1].")
    num_features = len(STATISTICS)
    moments = collect_array_sum(
        select_binary_examples(examples),
        _accumulate_moments,
        (2, num_features + 1, num_features + 1),
    )
    class_counts = moments[:, 0, 0]
    prior_log_odds = float(np.log((class_counts[1] + 1) / (class_counts[0] + 1)))
    if not class_counts.all():
        standard_normal = Gaussian.of(np.zeros(num_features), np.eye(num_features))
        return QualityModel(standard_normal, standard_normal, prior_log_odds)

    means, covariances = zip(*map(_mean_and_covariance, moments), strict=True)
    pooled = np.average(covariances, axis=0, weights=class_counts)
    # The target is spherical in standardised units. The lower bounds keep it invertible when features are constant.
    variances = np.maximum(np.diag(_mean_and_covariance(moments.sum(axis=0))[1]), 1e-4)

    def regularise(covariance: np.ndarray) -> np.ndarray:
        blended = (1 - pooling) * covariance + pooling * pooled
        scale = max(np.mean(np.diag(blended) / variances), 1e-3)
        return (1 - shrinkage) * blended + shrinkage * scale * np.diag(variances)

    poor, good = map(Gaussian.of, means, map(regularise, covariances))
    return QualityModel(poor, good, prior_log_odds)


def document_statistics(texts: pa.Array) -> np.ndarray:
    """Compute ``STATISTICS`` per text. Sizes are log-transformed and ratios arcsine-transformed to improve normality."""

    def sum_by_text(text_ids: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, weights, len(texts))

    def arcsine_ratio(count: np.ndarray, total: np.ndarray) -> np.ndarray:
        return np.arcsin(np.sqrt(count / total))

    char_counts = _count_char_classes(texts)
    words = split_words(texts)
    visible_chars = (
        char_counts.sum(axis=1)
        - char_counts[:, _SPACE]
        + _SMOOTHING_WORDS * _LETTERS_PER_WORD
    )
    total_words = words.lengths + _SMOOTHING_WORDS

    text_ids, word_codes, word_freqs = count_distinct_pairs(words.owners, words.codes)
    has_letter = pc.match_substring_regex(words.vocabulary, r"\pL").to_numpy(
        zero_copy_only=False
    )
    is_short = has_letter & (
        pc.utf8_length(words.vocabulary).to_numpy() <= _SHORT_WORD_LENGTH
    )
    max_word_freqs = np.zeros(len(texts), np.int64)
    np.maximum.at(max_word_freqs, text_ids, word_freqs)

    trigrams, trigram_counts = shingle_hashes(words, 3)
    trigram_text_ids, _, trigram_freqs = count_distinct_pairs(
        parent_indices(trigram_counts), (trigrams >> 33).astype(np.int64)
    )

    lines = pc.split_pattern(texts, "\n")
    line_counts = pc.list_value_length(lines).to_numpy()
    encoded_lines = lines.flatten().dictionary_encode()
    line_text_ids, line_codes, line_freqs = count_distinct_pairs(
        parent_indices(line_counts), encoded_lines.indices.to_numpy()
    )
    repeated_bytes = sum_by_text(
        line_text_ids,
        (line_freqs - 1)
        * pc.binary_length(encoded_lines.dictionary).to_numpy()[line_codes],
    )

    statistics = {
        "words": np.log(total_words),
        "word_length": np.log(visible_chars / total_words),
        "line_length": np.log(total_words / line_counts),
        "capitals": arcsine_ratio(char_counts[:, _CAPITAL], visible_chars),
        "digits": arcsine_ratio(char_counts[:, _DIGIT], visible_chars),
        "stops": arcsine_ratio(char_counts[:, _STOP], visible_chars),
        "symbols": arcsine_ratio(char_counts[:, _SYMBOL], visible_chars),
        "short_words": arcsine_ratio(
            sum_by_text(text_ids, word_freqs * is_short[word_codes]), total_words
        ),
        "words_without_letters": arcsine_ratio(
            sum_by_text(text_ids, word_freqs * ~has_letter[word_codes]), total_words
        ),
        "repeated_words": arcsine_ratio(
            sum_by_text(text_ids, word_freqs - 1), total_words
        ),
        "commonest_word": arcsine_ratio(max_word_freqs, total_words),
        "repeated_trigrams": arcsine_ratio(
            sum_by_text(trigram_text_ids, trigram_freqs - 1), total_words
        ),
        "repeated_lines": arcsine_ratio(
            repeated_bytes,
            pc.binary_length(texts).to_numpy() + _SMOOTHING_WORDS * _LETTERS_PER_WORD,
        ),
    }
    return np.column_stack([statistics[name] for name in STATISTICS])


def _count_char_classes(texts: pa.Array) -> np.ndarray:
    """Count the characters in each text by character class."""
    char_codes, lengths = code_points(texts)
    distinct_codes = np.flatnonzero(np.bincount(char_codes))
    class_lookup = np.zeros(char_codes.max(initial=0) + 1, np.uint8)
    class_lookup[distinct_codes] = [
        _classify_char(chr(code)) for code in distinct_codes
    ]
    flat_indices = (
        np.repeat(np.arange(len(texts)) * len(_CHAR_CLASSES), lengths)
        + class_lookup[char_codes]
    )
    return np.bincount(flat_indices, minlength=len(texts) * len(_CHAR_CLASSES)).reshape(
        len(texts), len(_CHAR_CLASSES)
    )


def _classify_char(character: str) -> int:
    if character.isspace():
        return _SPACE
    if character in _PUNCTUATION:
        return _STOP
    if character.isupper():
        return _CAPITAL
    return {"L": _LETTER, "M": _LETTER, "N": _DIGIT}.get(
        unicodedata.category(character)[0], _SYMBOL
    )


def _accumulate_moments(moments: np.ndarray, batches: Iterator[pa.RecordBatch]) -> None:
    """Accumulate the outer products of (1, statistics) per class, giving the count, sums and cross-products."""
    for batch in rebatch_by_text_size(batches):
        features = np.column_stack(
            [np.ones(len(batch)), document_statistics(batch["text"])]
        )
        for label in (0, 1):
            class_features = features[batch["label"].to_numpy() == label]
            moments[label] += class_features.T @ class_features


def _mean_and_covariance(moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    mean = moments[0, 1:] / moments[0, 0]
    return mean, moments[1:, 1:] / moments[0, 0] - np.outer(mean, mean)
