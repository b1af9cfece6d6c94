import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayline.llm.jobs import fluency_scores
from quayline.llm.language_model import fit_language_model
from quayline.llm.maxent import FactoredSoftmax, context_features
from quayline.llm.plain_sql import UNIGRAM_SCORES
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    random_text,
    run_sql,
    write_corpus,
)
from tests.support import assert_same_rows, sorted_rows


def test_probabilities_sum_to_one_before_and_after_training():
    rng = np.random.default_rng(0)
    prior_counts = rng.integers(1, 50, 22)
    softmax = FactoredSoftmax.untrained(prior_counts, 5, 6)
    events = rng.integers(22, size=5000)
    features = context_features(events.astype(np.uint64) + 9, np.array([5000]))

    def predict_probabilities():
        return np.exp(
            softmax.log_probabilities(
                np.repeat(features[:, 7:8], 22, axis=1), np.arange(22)
            )
        )

    assert predict_probabilities() == pytest.approx(
        prior_counts / prior_counts.sum(), rel=1e-5
    )
    softmax.learn(features, events, rate=0.5, damping=1)
    assert softmax.weights.any() and predict_probabilities().sum() == pytest.approx(1)


def test_training_step_matches_numerical_gradient():
    rng = np.random.default_rng(1)
    events = rng.integers(9, size=300) % rng.integers(1, 10, size=300)
    features = context_features(events.astype(np.uint64) + 9, np.array([100, 200]))
    trained_model, perturbed_model = (
        FactoredSoftmax.untrained(np.ones(9), 3, 2) for _ in range(2)
    )
    trained_model.learn(features, events, rate=1e3, damping=1e12)

    def compute_log_likelihood(index, weight):
        perturbed_model.weights[:] = 0
        perturbed_model.weights[index] = weight
        return perturbed_model.log_probabilities(features, events).sum()

    numerical_gradient = [
        (compute_log_likelihood(index, 0.01) - compute_log_likelihood(index, -0.01))
        / 0.02
        for index in np.ndindex(perturbed_model.weights.shape)
    ]
    assert 1e3 * trained_model.weights.ravel() == pytest.approx(
        numerical_gradient, abs=0.02
    )


def make_skewed_events(count):
    events = np.random.default_rng(3).zipf(1.3, count) % 60
    return context_features(events.astype(np.uint64) + 9, np.array([count])), events


@pytest.mark.parametrize("count", [0, 1, 1024, 20_011])
def test_training_matches_reference_adagrad(count):
    features, events = make_skewed_events(count)
    softmax = FactoredSoftmax.untrained(np.arange(60, 0, -1), 8, 10)
    weights = np.zeros(softmax.weights.shape)
    squared_gradient_sums = np.zeros(len(softmax.weights))
    stride = -(-count // 1024)
    for start in range(stride):
        weight_rows, prior_rows, targets = softmax._steps(
            features[:, start::stride], events[start::stride]
        )
        exp_logits = np.exp(
            softmax.priors[prior_rows] + weights[weight_rows].sum(axis=0)
        )
        gradients = np.zeros_like(weights)
        for template_rows in weight_rows:
            np.add.at(
                gradients,
                template_rows,
                exp_logits / exp_logits.sum(axis=1, keepdims=True) - np.eye(8)[targets],
            )
        squared_gradient_sums += (gradients**2).sum(axis=1)
        weights -= 0.5 * gradients / np.sqrt(20 + squared_gradient_sums)[:, None]
    softmax.learn(features, events, rate=0.5, damping=20)
    assert softmax.weights == pytest.approx(weights, abs=1e-4)
    assert softmax.squares == pytest.approx(squared_gradient_sums, rel=1e-3)


@pytest.mark.parametrize("count", [0, 1, 5000])
def test_batch_scoring_matches_per_token_scoring(count):
    softmax, (features, events) = FactoredSoftmax.untrained(
        np.arange(60, 0, -1), 8, 6
    ), make_skewed_events(count)
    softmax.learn(features, events, rate=0.5, damping=20)
    per_token_scores = [
        softmax.log_probabilities(features[:, [n]], events[[n]])[0]
        for n in range(count)
    ]
    assert softmax.log_probabilities(features, events).tolist() == per_token_scores


def test_softmax_is_not_recomputed_for_duplicate_contexts(monkeypatch):
    softmax, (features, events) = FactoredSoftmax.untrained(
        np.arange(60, 0, -1), 8, 6
    ), make_skewed_events(3000)
    original_exp, batch_sizes = np.exp, []
    monkeypatch.setattr(
        np,
        "exp",
        lambda logits, out: batch_sizes.append(len(logits))
        or original_exp(logits, out=out),
    )

    def count_softmax_evaluations(repeats):
        batch_sizes.clear()
        softmax.log_probabilities(np.tile(features, repeats), np.tile(events, repeats))
        return sum(batch_sizes)

    assert (
        0
        < count_softmax_evaluations(1)
        == count_softmax_evaluations(5)
        < 2 * len(events)
    )


def test_unigram_baseline_matches_reference_sql_and_model_outperforms_it(
    spark, sample_dir
):
    scores = fluency_scores(spark, sample_dir).toArrow()
    assert_same_rows(
        scores.drop_columns(["score", "perplexity"]),
        run_sql(sample_dir, UNIGRAM_SCORES),
    )
    held_out_totals = scores.to_pandas().query("held_out").sum()
    assert (
        held_out_totals.score - held_out_totals.base_score
    ) / held_out_totals.n_tokens > 0.15


def test_skip_gram_features_capture_dependency_across_random_word(spark):
    rng = random.Random(2)

    def make_text(shift):
        return " ".join(
            f"a{(n := rng.randrange(8))} w{rng.randrange(500)} b{(n + shift) % 8}"
            for _ in range(100)
        )

    model = fit_language_model(
        make_documents_df(spark, [(None, make_text(0)) for _ in range(80)])
    )
    unshifted, shifted = sorted_rows(
        model.score(
            make_documents_df(spark, [(0, make_text(0)), (1, make_text(1))])
        ).select("doc_id", "score")
    )
    assert unshifted[1] - shifted[1] > 100


def test_unigram_scores_are_independent_of_head_vocabulary_size(spark):
    train_df = make_documents_df(
        spark, [(seed, random_text(seed, 300, "abc")) for seed in range(20)]
    )
    docs_df = make_documents_df(
        spark,
        [
            (1, random_text(99, 300, "abcd")),
            (None, "ab ab"),
            (None, "ab ab"),
            (2, None),
        ],
    )
    docs_df = docs_df.withColumns(dict.fromkeys(["row", "tail", "partial"], F.lit(1)))
    result_dfs = [
        fit_language_model(train_df, row_bits=8, head_words=head_size).score(docs_df)
        for head_size in (0, 20, 10_000)
    ]
    for result_df in result_dfs[1:]:
        assert_same_rows(
            result_df.drop("score", "perplexity"),
            result_dfs[0].drop("score", "perplexity"),
        )
    assert result_dfs[0].count() == 4


@pytest.mark.parametrize(
    "ids",
    [range(10, 10 + len(EDGE_CASE_TEXTS)), [2], []],
    ids=["odd", "only held out", "empty"],
)
def test_edge_case_texts_and_empty_training_set(spark, tmp_path, ids):
    data_dir = write_corpus(
        tmp_path,
        documents=[
            (*record, None, None, None) for record in zip(ids, EDGE_CASE_TEXTS[::-1])
        ],
    )
    scores = fluency_scores(spark, data_dir).toArrow()
    assert_same_rows(
        scores.drop_columns(["score", "perplexity"]), run_sql(data_dir, UNIGRAM_SCORES)
    )
    assert all(-math.inf < score < 0 for score in scores["score"].to_pylist())
