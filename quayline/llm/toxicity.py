"""Toxicity scoring with a linear classifier over character n-grams scaled by naive Bayes log-count ratios.

Follows Wang and Manning (ACL 2012). Scaling reduces the effective regularisation of discriminative n-grams, and
character n-grams match inflected and misspelled forms of a word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.functions.columns import ColumnOrName
from quayline.llm.arrays import (
    to_list_array,
    count_distinct_pairs,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    sigmoid,
)
from quayline.llm.batches import (
    map_text_batches,
    sum_array_blocks,
    rebatch_by_text_size,
)
from quayline.llm.examples import select_binary_examples
from quayline.llm.words import WordBatch, character_ngrams, normalize_texts, split_words
from quayline.runtime.workspace import materialize, materialize_with_metrics

NGRAM_ORDERS = (3, 4, 5, 6, 7, 8)
HASH_BITS = 22

# Critical value of the G statistic at p = 0.001.
_G_TEST_THRESHOLD = 10.83
_SMOOTHING = 2
_EXAMPLES_PER_TASK = 10_000
# Each character produces up to six n-grams, so use smaller batches than usual.
_SLICE_BYTES = 2**19


@dataclass(frozen=True)
class NgramFeatures:
    """The hash ``buckets`` selected as features, with their log-count ``ratios``."""

    buckets: np.ndarray
    ratios: np.ndarray

    def found_in(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sorted (text, feature) index pairs and their values, ratio * (1 + ln(term frequency))."""
        words, buckets, counts = _extract_ngrams(texts)
        is_feature = np.zeros(2**HASH_BITS, bool)
        is_feature[self.buckets] = True
        feature_mask = is_feature[buckets]
        feature_ids = np.searchsorted(self.buckets, buckets[feature_mask])
        counts = np.bincount(
            parent_indices(counts)[feature_mask], minlength=len(counts)
        )
        text_ids, feature_ids, term_freqs = _count_ngrams_by_text(
            words.owners, words.codes, feature_ids, counts
        )
        return (
            text_ids,
            feature_ids,
            self.ratios[feature_ids] * (1 + np.log(term_freqs)),
        )

    def vectors(self, texts: pa.Array) -> pa.Array:
        """Return the features of each text as a serialised MLlib sparse vector."""
        text_ids, feature_ids, values = self.found_in(texts)
        counts = np.bincount(text_ids, minlength=len(texts))
        fields = [
            pa.array(np.zeros(len(texts), np.int8)),
            pa.array(np.full(len(texts), len(self.buckets), np.int32)),
            to_list_array(feature_ids.astype(np.int32), counts),
            to_list_array(values, counts),
        ]
        return pa.StructArray.from_arrays(fields, VectorUDT.sqlType().names)


@dataclass(frozen=True)
class ToxicityModel:
    features: NgramFeatures
    weights: np.ndarray
    intercept: float

    def score(self, text: ColumnOrName) -> Column:
        """Return the probability that the whole text is toxic. Null and empty texts are scored as having no features.

        Feature values are not normalised by length, so surrounding benign text does not dilute toxic content.
        """
        return map_text_batches(self._probabilities, "double", text, _SLICE_BYTES)

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        text_ids, feature_ids, values = self.features.found_in(texts)
        return pa.array(
            sigmoid(
                np.bincount(text_ids, self.weights[feature_ids] * values, len(texts))
                + self.intercept
            )
        )


def fit_toxicity_model(
    examples: DataFrame, max_features: int = 2**16, penalty: float = 1.0
) -> ToxicityModel:
    """Fit the classifier on ``text`` and ``label`` (1 is toxic).

    A single pass computes each n-gram's document frequency per class. Up to ``max_features`` n-grams whose frequencies
    differ significantly become the features of a logistic regression, which minimises the summed log loss plus
    ``penalty`` / 2 times the squared L2 norm of the weights.

    Rows with a null or non-binary label are ignored, and duplicates are not removed. If no feature is significant,
    every text's score is the fraction of toxic examples, or 0 if there are no examples.
    """
    toxic_count = F.count_if(F.col("label") == 1)
    examples, metrics = materialize_with_metrics(
        select_binary_examples(examples), rows=F.count("*"), toxic=toxic_count
    )
    features = _select_significant_features(_bucket_counts(examples), max_features)
    if not len(features.buckets):
        return ToxicityModel(
            features,
            np.zeros(0),
            _log_odds(metrics["toxic"], metrics["rows"] - metrics["toxic"]),
        )

    vector = map_text_batches(features.vectors, VectorUDT(), "text", _SLICE_BYTES)
    training_df = examples.select("label", vector.alias("features"))
    regression = LogisticRegression(
        regParam=penalty / metrics["rows"], standardization=False, maxIter=60, tol=1e-5
    )
    model = regression.fit(
        materialize(training_df).coalesce(
            math.ceil(metrics["rows"] / _EXAMPLES_PER_TASK)
        )
    )
    return ToxicityModel(features, model.coefficients.toArray(), model.intercept)


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows whose ``text`` scores below the threshold, preserving all columns."""
    return docs.filter(model.score("text") < threshold)


def _extract_ngrams(texts: pa.Array) -> tuple[WordBatch, np.ndarray, np.ndarray]:
    """Return the words, the n-gram hash buckets of each distinct word, and the n-gram count per distinct word."""
    words = split_words(normalize_texts(texts))
    return words, *character_ngrams(words.vocabulary, NGRAM_ORDERS, HASH_BITS)


def _count_ngrams_by_text(
    text_ids: np.ndarray, word_codes: np.ndarray, ngrams: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expand each text's words into n-grams and count the occurrences of each distinct (text, n-gram) pair."""
    return count_distinct_pairs(
        np.repeat(text_ids, counts[word_codes]),
        ngrams[
            concat_ranges(lengths_to_offsets(counts)[word_codes], counts[word_codes])
        ],
    )


def _bucket_counts(examples: DataFrame) -> DataFrame:
    """Count the ``clean`` and ``toxic`` texts per ``bucket``. Both counts are packed into one int64 for aggregation."""

    def accumulate_doc_freqs(
        counts: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> None:
        for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
            words, *ngrams = _extract_ngrams(batch["text"])
            text_ids, buckets, _ = _count_ngrams_by_text(
                *count_distinct_pairs(words.owners, words.codes)[:2], *ngrams
            )
            np.add.at(
                counts, buckets, np.where(batch["label"].to_numpy(), 2**32, 1)[text_ids]
            )

    blocks = materialize(
        sum_array_blocks(examples, accumulate_doc_freqs, (2**HASH_BITS,), np.int64)
    )
    packed_counts = blocks.select(
        "start", F.posexplode("values").alias("place", "both")
    ).filter(F.col("both") > 0)
    return packed_counts.select(
        (F.col("start") + F.col("place")).alias("bucket"),
        (F.col("both") % 2**32).alias("clean"),
        F.shiftright("both", 32).alias("toxic"),
    )


def _select_significant_features(counts: DataFrame, max_features: int) -> NgramFeatures:
    """Select the top buckets whose counts pass a G-test and compute their log-count ratios."""
    totals = (
        counts.agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
        .first()
        .asDict()
    )
    if not all(totals.values()):
        return NgramFeatures(np.zeros(0, np.int64), np.zeros(0))
    # Scale each class's counts up to the overall total to correct for class imbalance.
    scaled = {
        name: F.col(name) * (sum(totals.values()) / total)
        for name, total in totals.items()
    }
    bucket_total = F.col("clean") + F.col("toxic")
    g_statistic = 2 * sum(
        F.zeroifnull(F.col(name) * F.ln(count / bucket_total))
        for name, count in scaled.items()
    )
    ratio = F.ln((scaled["toxic"] + _SMOOTHING) / (scaled["clean"] + _SMOOTHING))
    top_buckets = (
        counts.filter(g_statistic >= _G_TEST_THRESHOLD)
        .orderBy(F.desc(g_statistic), "bucket")
        .limit(max_features)
    )
    selected = (
        top_buckets.select("bucket", ratio.alias("ratio")).toArrow().sort_by("bucket")
    )
    return NgramFeatures(selected["bucket"].to_numpy(), selected["ratio"].to_numpy())


def _log_odds(toxic_count: int, clean_count: int) -> float:
    if not toxic_count:
        return -math.inf
    return math.log(toxic_count / clean_count) if clean_count else math.inf
