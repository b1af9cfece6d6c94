"""Predict from the first two clicks whether a session will lead to a payment."""

from __future__ import annotations

import json
from functools import partial

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayline.datasets import CLICKSTREAM, TRANSACTIONS
from quayline.functions.times import is_within_seconds
from quayline.models.holdout import holdout_start
from quayline.operators.joins import GroupSummary
from quayline.operators.sequences import as_of_join
from quayline.plans.inputs import InputTables
from quayline.plans.sessions import get_session_clicks
from quayline.runtime.session import run_concurrently
from quayline.runtime.workspace import materialize, materialize_with_metrics

CLICK_ORDER = ["click_time", "page_url", "user_id", "device", "location"]
OPENING_FEATURES = ["first_section", "second_section", "device"]
FEATURES = [*OPENING_FEATURES, "last_payment"]

# Number of feature hashing buckets, each with one model coefficient.
MAX_WEIGHTS = 2**15


def _get_opening_features(clicks: DataFrame) -> DataFrame:
    """Extract each session's first user (``opener``) and the ``OPENING_FEATURES`` from its first two clicks."""
    # Spark applies the rank limit in each task before the shuffle, so very large sessions do not cause skew.
    ranked = clicks.withColumn(
        "nth",
        F.row_number().over(Window.partitionBy("session_id").orderBy(CLICK_ORDER)),
    )
    section = F.regexp_extract("page_url", "^/?[^/?#]*", 0)
    sessions = (
        ranked.filter("nth <= 2").withColumn("section", section).groupBy("session_id")
    )
    return sessions.agg(
        F.min_by("user_id", "nth").alias("opener"),
        F.min_by("section", "nth").alias("first_section"),
        F.max(F.when(F.col("nth") == 2, F.col("section"))).alias("second_section"),
        F.max("device").alias("device"),
    )


def _get_session_users(clicks: DataFrame) -> DataFrame:
    """Return one row per session and user, with the session's ``started_at``, ``ended_at`` and opening features."""
    user_intervals = clicks.groupBy("session_id", "user_id").agg(
        F.min("click_time").alias("came"), F.max("click_time").alias("left")
    )
    combined = materialize(
        user_intervals.unionByName(
            _get_opening_features(clicks), allowMissingColumns=True
        )
    )
    sessions = combined.groupBy("session_id").agg(
        F.min("came").alias("started_at"),
        F.max("left").alias("ended_at"),
        F.count("came").alias("users"),
        *(F.max(name).alias(name) for name in ("opener", *OPENING_FEATURES)),
    )
    users = combined.filter("came IS NOT NULL").select("session_id", "user_id")
    return GroupSummary(sessions, ["session_id"], "users").joined_to(users)


def build_session_features(
    clicks: DataFrame, payments: DataFrame, within_seconds: int
) -> DataFrame:
    """Return each session's ``started_at``, ``FEATURES`` and ``purchased`` label.

    The label is true if any of the session's users paid between its first click and ``within_seconds`` after its last.
    Features use only the first two clicks and earlier history: ``last_payment`` is the log-bucketed time since the
    first user's previous payment.
    """
    # Materialize the payments: the join reads them twice, each time in a union whose branches share the task slots.
    users, payments = run_concurrently(
        clicks.sparkSession,
        partial(_get_session_users, clicks),
        partial(materialize, payments),
    )
    # "turn" is a tiebreaker: a payment exactly at session start sorts after it, so it cannot leak into the history.
    users = users.withColumn("turn", F.lit(0))
    payments = payments.withColumn("turn", F.lit(1))
    joined = as_of_join(
        users,
        payments,
        ["user_id"],
        ["started_at", "turn"],
        ["txn_time", "turn"],
        ["before", "after"],
    )
    seconds_since_payment = F.unix_seconds("started_at") - F.unix_seconds(
        "before.txn_time"
    )
    first_user_recency = F.max(
        F.when(F.col("user_id") == F.col("opener"), seconds_since_payment)
    )
    sessions = joined.groupBy("session_id", "started_at", *OPENING_FEATURES).agg(
        F.floor(F.log1p(first_user_recency)).cast("string").alias("last_payment"),
        (
            F.count_if(is_within_seconds("ended_at", "after.txn_time", within_seconds))
            > 0
        ).alias("purchased"),
    )
    return sessions.fillna("none", FEATURES)


def with_purchase_probability(
    train_df: DataFrame, sessions: DataFrame, weights: int = MAX_WEIGHTS
) -> DataFrame:
    """Fit a logistic regression of ``purchased`` on the ``FEATURES``, and append its ``probability`` to sessions.

    All features are categorical, so the model is fit on their distinct combinations, weighted by session count.
    If the training data has fewer than two classes, fitting is skipped and every session gets the same probability.
    """
    samples, metrics = materialize_with_metrics(
        train_df.groupBy(
            *FEATURES, F.col("purchased").cast("double").alias("label")
        ).count(),
        sessions=F.zeroifnull(F.sum("count")),
        paid=F.zeroifnull(F.sum(F.expr("count * label"))),
    )
    if metrics["paid"] in (0, metrics["sessions"]):
        return sessions.withColumn(
            "probability", F.lit((metrics["paid"] + 1) / (metrics["sessions"] + 2))
        )

    hasher = FeatureHasher(
        inputCols=FEATURES, outputCol="features", numFeatures=weights
    )
    model = LogisticRegression(
        weightCol="count", regParam=0.001, maxIter=20, tol=1e-3
    ).fit(hasher.transform(samples))

    # Score with the coefficients directly: the model cannot be serialized once the SparkSession has used observations.
    coefs = F.from_json(
        F.lit(json.dumps(model.coefficients.toArray().tolist())), "array<double>"
    )
    features = F.unwrap_udt("features")
    terms = F.zip_with(
        features["indices"],
        features["values"],
        lambda index, value: F.get(coefs, index) * value,
    )
    log_odds = F.aggregate(terms, F.lit(model.intercept), lambda acc, term: acc + term)
    return (
        hasher.transform(sessions)
        .withColumn("probability", 1 / (1 + F.exp(-log_odds)))
        .drop("features")
    )


def predict_purchase(
    spark: SparkSession,
    data_dir: str,
    holdout_days: int = 7,
    pay_within_minutes: int = 30,
) -> DataFrame:
    """Train on earlier sessions and return the actual outcome and predicted probability of each holdout session."""
    inputs = InputTables(spark, data_dir)
    payments = inputs.typed(TRANSACTIONS).select("user_id", "txn_time").distinct()
    sessions, cutoff = run_concurrently(
        spark,
        lambda: materialize(
            build_session_features(
                get_session_clicks(inputs), payments, 60 * pay_within_minutes
            )
        ),
        lambda: holdout_start(inputs.raw(CLICKSTREAM), holdout_days),
    )
    is_held_out = F.col("started_at") >= cutoff
    scored = with_purchase_probability(
        sessions.filter(~is_held_out), sessions.filter(is_held_out)
    )
    return scored.select("session_id", "purchased", "probability")
