"""Tests for the models on holdout data and on empty or degenerate training data."""

import os
import random

import numpy as np
import pandas as pd
import pytest

from quayline.datasets import CLICKSTREAM, TRANSACTIONS
from quayline.models import anomalies, currencies, purchases, segments
from quayline.sources.rates import RateSnapshot
from tests.made_up import VALID_RESPONSE, day
from tests.support import (
    assert_same_rows,
    query_fact_rows,
    frame,
    sorted_rows,
    parse_utc,
    write_tables,
)


@pytest.fixture
def large_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")


def test_currency_imputation_covers_expected_rows_and_is_deterministic(
    spark, awkward_dir
):
    actual = sorted_rows(currencies.impute_currency(spark, awkward_dir))
    assert_same_rows(
        [row[:6] for row in actual],
        query_fact_rows(awkward_dir, "transactions_to_predict"),
    )
    assert all(
        row[6] in ("USD", "EUR", "INR", "GBP", "JPY") and 0 < row[7] <= 1
        for row in actual
    )
    assert sorted_rows(currencies.impute_currency(spark, awkward_dir)) == actual


def test_currency_imputation_beats_majority_class_baseline(spark, large_dir):
    test_pdf = (
        currencies.impute_currency(spark, large_dir)
        .where("row_kind = 'test'")
        .toArrow()
        .to_pandas()
    )
    baseline = (
        test_pdf.currency
        == query_fact_rows(large_dir, "commonest_training_currency")[0][0]
    ).mean()
    assert (
        len(test_pdf) > 1_000
        and (test_pdf.currency == test_pdf.predicted_currency).mean() > baseline + 0.5
    )


def test_predicted_currency_is_null_without_training_rows(spark, tmp_path):
    transactions = [("T1", 1, 5.0, "EUR", str(day(0)), day(0))]
    input_dir = write_tables(
        tmp_path, raw_transactions=transactions, rate_responses=[VALID_RESPONSE]
    )
    assert sorted_rows(currencies.impute_currency(spark, input_dir))[0][5:] == (
        "test",
        None,
        None,
    )


def test_holdout_sessions_have_correct_labels(spark, data_dir):
    expected = [
        (session, purchased)
        for session, purchased, age in query_fact_rows(data_dir, "session_outcomes")
        if age < 33
    ]
    actual = sorted_rows(purchases.predict_purchase(spark, data_dir, holdout_days=33))
    assert actual and [row[:2] for row in actual] == expected
    assert all(0 <= row[2] <= 1 for row in actual)


def test_purchase_model_auc_exceeds_threshold(spark, large_dir):
    scored_pdf = purchases.predict_purchase(spark, large_dir).toArrow().to_pandas()
    n_pos = scored_pdf.purchased.sum()
    n_neg = (~scored_pdf.purchased).sum()
    auc = (
        scored_pdf.probability.rank()[scored_pdf.purchased].sum()
        - n_pos * (n_pos + 1) / 2
    ) / (n_pos * n_neg)
    assert auc > 0.8


def test_features_do_not_leak_events_after_second_click(spark):
    def make_click(session_id, minute, page):
        return (
            1,
            session_id,
            page,
            parse_utc(f"2025-09-01 10:{minute}"),
            "mobile",
            "Here",
        )

    def build_features(clicks, payment_times):
        payments_df = frame(
            spark,
            [(1, parse_utc(time)) for time in payment_times],
            "user_id bigint, txn_time timestamp",
        )
        features_df = purchases.build_session_features(
            frame(spark, clicks, CLICKSTREAM.schema), payments_df, within_seconds=60
        )
        return sorted_rows(features_df.where("session_id = 's'").drop("purchased"))

    initial = [make_click("s", 20, "/"), make_click("s", 21, "/cart")]
    later = [make_click("s", 22, "/checkout"), make_click("t", 20, "/")]
    assert build_features(initial, ["2025-08-01"]) == build_features(
        initial + later, ["2025-08-01", "2025-09-01 10:20"]
    )


def test_segmentation_returns_measures_for_every_user(spark, awkward_dir):
    assert_same_rows(
        segments.segment_users(spark, awkward_dir).drop("segment"),
        query_fact_rows(awkward_dir, "user_measures"),
    )


def test_segmentation_converges_to_compact_clusters(spark, sample_dir):
    users_pdf = segments.segment_users(spark, sample_dir).toArrow().to_pandas()
    log_measures = np.log1p(users_pdf[list(segments.MEASURES)])
    points = (log_measures - log_measures.mean()) / log_measures.std(ddof=0)
    centroids = points.groupby(users_pdf.segment).mean()
    distances = pd.DataFrame(
        {
            segment: ((points - centroid) ** 2).sum(axis=1)
            for segment, centroid in centroids.iterrows()
        }
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (distances.idxmin(axis=1) == users_pdf.segment).mean() >= 0.97
    assert (
        distances.to_numpy()[users_pdf.index, users_pdf.segment].sum()
        <= 0.35 * (points**2).to_numpy().sum()
    )


@pytest.mark.parametrize("values", [[3, 3], [0, 0, 9]])
def test_fewer_points_than_segments(spark, values):
    actual = sorted_rows(
        segments.with_segments(
            frame(spark, [(value,) for value in values], "n int"), ["n"], 5, seed=0
        )
    )
    assert len(actual) == len(values) and len(set(actual)) == len(
        {segment for _, segment in actual}
    ) == len(set(values))


def test_injected_anomalies_score_highest_with_expected_reason(spark):
    rng = random.Random(9)
    normal_rows = [
        (
            f"{user}-{n}",
            user,
            10**user * rng.uniform(0.7, 1.4),
            "EUR",
            parse_utc(f"2025-09-01 {4 * user + n % 4:02}:00"),
        )
        for user in (1, 2, 3)
        for n in range(150)
    ]
    anomalous_rows = [
        ("amount", 1, 1000.0, "EUR", parse_utc("2025-09-01 05:00")),
        ("currency", 2, 200.0, "USD", parse_utc("2025-09-01 09:00")),
        ("hour", 3, 1000.0, "EUR", parse_utc("2025-09-01 05:00")),
    ]
    df = frame(
        spark,
        [*normal_rows, *anomalous_rows, (None,) * 5, ("new", 4, 0.0, "XXX", None)],
        TRANSACTIONS.schema,
    )
    scored = (
        anomalies.score_transactions(df, RateSnapshot({"USD": 1.0, "EUR": 0.5}))
        .orderBy("score")
        .collect()
    )
    assert len(scored) == 455 and all(row.score >= 0 for row in scored)
    assert {(row.txn_id, row.main_reason) for row in scored[-3:]} == {
        (row[0], row[0]) for row in anomalous_rows
    }


def test_rare_page_section_is_weighted_separately_from_unseen_sections(spark):
    common_rows = [
        (f"/{n}", f"/{m}", "d", "none", m == 0) for n in range(60) for m in range(5)
    ]
    schema = (
        ", ".join(f"{name} string" for name in purchases.FEATURES)
        + ", purchased boolean"
    )
    training_df = frame(
        spark, [*common_rows, *[("/rare", "/1", "d", "none", True)] * 3], schema
    )
    sessions_df = frame(
        spark,
        [(section, "/1", "d", "none", None) for section in ("/rare", "/unseen")],
        schema,
    )
    rare_prob, unseen_prob = (
        row[-1]
        for row in sorted_rows(
            purchases.with_purchase_probability(training_df, sessions_df)
        )
    )
    assert rare_prob > 0.5 > unseen_prob
