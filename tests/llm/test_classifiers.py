"""Tests for the quality and toxicity classifiers and their training example sampling."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from quayline.llm import batches
from quayline.llm.examples import in_fold, sample_labelled_examples
from quayline.llm.jobs import quality_scores, toxicity_scores
from quayline.llm.quality import document_statistics, fit_quality_model
from quayline.llm.toxicity import (
    HASH_BITS,
    NGRAM_ORDERS,
    drop_toxic,
    fit_toxicity_model,
)
from quayline.llm.words import character_ngrams
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    evaluate_column,
    make_documents_df,
    random_text,
    write_corpus,
)
from tests.support import frame, sorted_rows

HIGH_QUALITY_TEXTS = [
    random_text(seed, 40 + 3 * seed).capitalize() + "." for seed in range(60)
]
LOW_QUALITY_TEXTS = [
    *(random_text(seed, 30 + seed).replace(" ", " | ") for seed in range(20)),
    *(random_text(seed, 30 + seed).upper().replace(" ", "!! ") for seed in range(20)),
    *(f"{random_text(seed, 2)} " * (20 + seed) for seed in range(20)),
]
# Synthetic stand-in for a toxic word.
TOXIC_WORD = "zwyxquack"


def make_labeled_df(spark, negatives, positives):
    return frame(
        spark,
        [*((text, 0) for text in negatives), *((text, 1) for text in positives)],
        "text string, label int",
    )


@pytest.fixture(scope="module")
def insult_model(spark):
    toxic_texts = [
        f"{random_text(seed, 20)} {TOXIC_WORD} {random_text(seed + 50, 20)}"
        for seed in range(100, 125)
    ]
    return fit_toxicity_model(
        make_labeled_df(spark, [*HIGH_QUALITY_TEXTS, *EDGE_CASE_TEXTS], toxic_texts)
    )


def test_discriminant_matches_reference_formula(spark):
    pooling, shrinkage = 0.3, 0.4
    model = fit_quality_model(
        make_labeled_df(spark, LOW_QUALITY_TEXTS, HIGH_QUALITY_TEXTS[:50]),
        pooling,
        shrinkage,
    )
    class_features = [
        document_statistics(pa.array(texts))
        for texts in (LOW_QUALITY_TEXTS, HIGH_QUALITY_TEXTS[:50])
    ]
    covariances = [np.cov(features.T, bias=True) for features in class_features]
    pooled_cov = (60 * covariances[0] + 50 * covariances[1]) / 110
    variances = np.maximum(np.vstack(class_features).var(axis=0), 1e-4)
    test_features = document_statistics(
        pa.array([*HIGH_QUALITY_TEXTS[50:], *LOW_QUALITY_TEXTS[:5], ""])
    )
    for class_model, features, covariance in zip(
        (model.poor, model.good), class_features, covariances, strict=True
    ):
        blended_cov = (1 - pooling) * covariance + pooling * pooled_cov
        shrunk_cov = (1 - shrinkage) * blended_cov + shrinkage * np.mean(
            np.diag(blended_cov) / variances
        ) * np.diag(variances)
        centered = test_features - features.mean(axis=0)
        expected = (
            -(
                np.linalg.slogdet(shrunk_cov)[1]
                + np.einsum(
                    "ij,jk,ik->i", centered, np.linalg.inv(shrunk_cov), centered
                )
            )
            / 2
        )
        assert class_model.log_density(test_features) == pytest.approx(
            expected, rel=1e-6
        )


def test_quality_score_uses_full_text_and_handles_edge_cases(spark):
    model = fit_quality_model(
        make_labeled_df(spark, [*LOW_QUALITY_TEXTS, None], HIGH_QUALITY_TEXTS)
    )
    text_with_spam_suffix = f"{HIGH_QUALITY_TEXTS[30]} {'buy now ' * 5000}"
    clean_score, spam_score, *edge_case_scores = evaluate_column(
        spark,
        [HIGH_QUALITY_TEXTS[30], text_with_spam_suffix, *EDGE_CASE_TEXTS],
        model.score("text"),
    )
    assert clean_score > 0.99 and spam_score < 0.01
    assert (
        all(0 <= score <= 1 for score in edge_case_scores)
        and edge_case_scores[0] == edge_case_scores[1]
    )


@pytest.mark.parametrize(
    "zeros, ones, quality, toxicity",
    [([], [], 0.5, 0), (["a b c"] * 2, [], 0.25, 0), ([], ["d"], 2 / 3, 1)],
)
def test_scores_are_constant_when_a_class_is_missing(
    spark, zeros, ones, quality, toxicity
):
    for fit, expected in ((fit_quality_model, quality), (fit_toxicity_model, toxicity)):
        scores = evaluate_column(
            spark,
            [None, HIGH_QUALITY_TEXTS[0]],
            fit(make_labeled_df(spark, zeros, ones)).score("text"),
        )
        assert scores == pytest.approx([expected] * 2)


def test_character_ngrams_are_extracted_per_padded_word():
    words = ["a", "süß", "abcabcabc", "😀b"]
    buckets, counts = character_ngrams(pa.array(words), (2, 3, 5), 31)
    ngrams = [
        [
            padded[start : start + n]
            for start in range(len(padded))
            for n in (2, 3, 5)
            if start + n <= len(padded)
        ]
        for padded in (f" {word} " for word in words)
    ]
    flat_ngrams = [ngram for word_ngrams in ngrams for ngram in word_ngrams]
    assert counts.tolist() == [len(word_ngrams) for word_ngrams in ngrams]
    assert (
        len(set(zip(flat_ngrams, buckets, strict=True)))
        == len(set(flat_ngrams))
        == len(set(buckets))
    )


def test_toxic_word_ngrams_have_highest_ratios(insult_model):
    features = insult_model.features
    toxic_mask = np.isin(
        features.buckets,
        character_ngrams(pa.array([TOXIC_WORD]), NGRAM_ORDERS, HASH_BITS)[0],
    )
    assert toxic_mask.sum() == 39 and features.ratios[
        toxic_mask
    ].min() > features.ratios[~toxic_mask].max(initial=1)


def test_toxicity_detects_variants_and_toxic_word_at_end_of_long_text(
    spark, insult_model
):
    long_text = random_text(999, 50_000)
    toxic_texts = [
        f"You {TOXIC_WORD.upper()}!",
        f"such {TOXIC_WORD}s",
        f"{long_text} {TOXIC_WORD}",
    ]
    clean_texts = [long_text, random_text(998, 30), *EDGE_CASE_TEXTS]
    scores = evaluate_column(
        spark, toxic_texts + clean_texts, insult_model.score("text")
    )
    assert [score >= 0.5 for score in scores] == [True] * len(toxic_texts) + [
        False
    ] * len(clean_texts)


def test_drop_toxic_leaves_other_rows_unchanged(spark, insult_model):
    docs_df = make_documents_df(
        spark, [(1, TOXIC_WORD), (None, "fine"), (2, None), (2, None)]
    ).withColumn("score", F.lit(9))
    assert sorted_rows(drop_toxic(docs_df, insult_model)) == sorted_rows(
        [(None, "fine", 9), (2, None, 9), (2, None, 9)]
    )


def test_sampling_drops_invalid_labels_and_deduplicates_examples(spark):
    docs_df = make_documents_df(
        spark,
        [(1, "a"), (2, "a"), (3, None), (4, "d"), (5, "e"), (6, "f"), (None, "g")],
    )
    label_rows = [
        (1, 1),
        (1, 1),
        (2, 1),
        (3, 0),
        (4, 0),
        (4, 1),
        (5, None),
        (6, 7),
        (None, 1),
        (99, 0),
    ]
    labels_df = frame(spark, label_rows, "doc_id bigint, toxic int")
    examples_df = sample_labelled_examples(
        docs_df.withColumn("label", F.lit(5)), labels_df, "toxic"
    )
    assert sorted_rows(examples_df) == [("", 0), ("a", 1)]


def test_sampling_respects_limit_and_is_independent_of_partitioning(spark):
    docs_df = spark.range(2000).selectExpr(
        "id AS doc_id", "string(id) AS text", "int(id % 2) AS toxic"
    )
    sampled_rows = sorted_rows(sample_labelled_examples(docs_df, docs_df, "toxic", 100))
    assert len(sampled_rows) == 100 and sampled_rows == sorted_rows(
        sample_labelled_examples(docs_df, docs_df.repartition(7), "toxic", 100)
    )


def test_folds_are_assigned_by_crc32_of_doc_id(spark):
    ids = [None, -5, *range(40), 2**62]
    result_df = make_documents_df(spark, [(doc_id, "") for doc_id in ids]).select(
        "doc_id", in_fold(4, 2)
    )
    assert sorted_rows(result_df) == sorted_rows(
        (doc_id, doc_id is not None and zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id in ids
    )


@pytest.mark.parametrize("cores_per_lane", [1, 64])
def test_collect_array_sum_aggregates_across_tasks(spark, monkeypatch, cores_per_lane):
    monkeypatch.setattr(batches, "_CORES_PER_LANE", cores_per_lane)

    def accumulate_counts(totals, record_batches):
        for batch in record_batches:
            np.add.at(totals.ravel(), batch["id"].to_numpy() % totals.size, 1)

    assert (
        batches.collect_array_sum(
            spark.range(120_000, numPartitions=9),
            accumulate_counts,
            (2, 20_000),
            np.int32,
        )
        == 3
    ).all()


@pytest.mark.parametrize(
    "job, label", [(quality_scores, "quality"), (toxicity_scores, "toxic")]
)
def test_held_out_accuracy_on_sample_data(spark, sample_dir, job, label):
    scores_df = job(spark, sample_dir)
    assert scores_df.dtypes == [
        ("doc_id", "bigint"),
        ("held_out", "boolean"),
        ("score", "double"),
        ("predicted", "int"),
    ]
    held_out_df = scores_df.filter("held_out").join(
        spark.read.parquet(f"{sample_dir}/labels.parquet"), "doc_id"
    )
    assert (
        held_out_df.agg(
            F.avg((F.col("predicted") == F.col(label)).cast("int"))
        ).first()[0]
        > 0.95
    )


@pytest.mark.parametrize(
    "job, folds, fold", [(quality_scores, 4, 2), (toxicity_scores, 5, 0)]
)
def test_held_out_labels_do_not_affect_scores(
    spark, tmp_path_factory, job, folds, fold
):
    texts = [
        *HIGH_QUALITY_TEXTS,
        *(f"{text} {TOXIC_WORD}" for text in LOW_QUALITY_TEXTS),
    ]

    def compute_scores(flip):
        flipped_ids = {
            doc_id
            for doc_id in range(120)
            if flip and zlib.crc32(str(doc_id).encode()) % folds == fold
        }
        label_rows = [
            (doc_id, int((doc_id >= 60) != (doc_id in flipped_ids)))
            for doc_id in range(120)
        ]
        tables = {
            "documents": [
                (doc_id, text, None, None, None) for doc_id, text in enumerate(texts)
            ],
            "labels": [(doc_id, label, label) for doc_id, label in label_rows],
        }
        return [
            row[2]
            for row in sorted_rows(
                job(spark, write_corpus(tmp_path_factory.mktemp("corpus"), **tables))
            )
        ]

    assert compute_scores(flip=True) == pytest.approx(
        compute_scores(flip=False), abs=1e-6
    )
