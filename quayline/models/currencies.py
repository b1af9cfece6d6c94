"""Impute the currency of transactions whose code is missing or unknown.

The model is naive Bayes on two signals: users mostly pay in one currency, and each currency has its own order of
magnitude. Training takes two aggregations, and predictions are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayline.datasets import TRANSACTIONS
from quayline.functions.values import log_magnitude
from quayline.models.holdout import holdout_start
from quayline.operators.currency import with_exchange_rate
from quayline.operators.joins import GroupSummary
from quayline.plans.inputs import InputTables
from quayline.runtime.session import run_concurrently
from quayline.runtime.workspace import materialize

# Weight of the global prior, as an equivalent number of the user's own transactions.
_PRIOR_WEIGHT = 0.5
# Standard deviation floor that prevents overconfidence for currencies with few or identical amounts.
_MIN_STDDEV = 0.5
# Rounding removes floating-point differences caused by Spark's nondeterministic summation order.
_DECIMALS = 6


def _build_currency_profiles(rows: DataFrame) -> Column:
    """Return an array of all labels, each with its ``prior`` and the ``mean`` and ``spread`` of its log amounts."""
    stats = rows.filter("label IS NOT NULL").groupBy("label")
    stats = stats.agg(
        F.count("*").alias("uses"),
        F.round(F.zeroifnull(F.avg("size")), _DECIMALS).alias("mean"),
        F.round(F.greatest(F.std("size"), F.lit(_MIN_STDDEV)), _DECIMALS).alias(
            "spread"
        ),
    )
    profiles = stats.withColumn(
        "prior",
        _PRIOR_WEIGHT * F.col("uses") / F.sum("uses").over(Window.partitionBy()),
    )
    return profiles.select(
        F.sort_array(F.collect_list(F.struct("label", "prior", "mean", "spread")))
    ).scalar()


def _count_user_currencies(rows: DataFrame) -> GroupSummary:
    """Count payments per currency, as the ``habits`` map, for each user who has unlabelled rows."""
    label_counts = (
        rows.filter("user_id IS NOT NULL")
        .groupBy("user_id", "label")
        .agg(F.count("*").alias("uses"))
    )
    users = label_counts.groupBy("user_id").agg(
        F.map_from_entries(
            F.collect_list(F.when(F.isnotnull("label"), F.struct("label", "uses")))
        ).alias("habits"),
        F.sum(F.when(F.isnull("label"), F.col("uses"))).alias("unlabelled"),
    )
    return GroupSummary(users.filter("unlabelled > 0"), ["user_id"], "unlabelled")


def _odds(code: Column) -> Column:
    """Return a struct of a currency's unnormalized posterior for the row (``odds``) and its ``label``."""
    # Use Student's t with four degrees of freedom, so one amount in the wrong units cannot outweigh the user's history.
    z_score = (F.col("size") - code["mean"]) / code["spread"]
    likelihood = F.coalesce((1 + z_score**2 / 4) ** -2.5 / code["spread"], F.lit(1.0))
    user_prior = F.zeroifnull(F.try_element_at("habits", code["label"])) + code["prior"]
    return F.struct(
        (user_prior * likelihood).alias("odds"), code["label"].alias("label")
    )


def predict_currencies(rows: DataFrame) -> DataFrame:
    """Train on the rows with a ``label`` and return the rest with ``predicted_currency`` and ``confidence``.

    Labels must have low cardinality, like the currency codes of one rate snapshot. If no rows are labelled, both
    output columns are null.
    """
    df = materialize(rows.withColumn("size", log_magnitude("amount")))
    unlabelled = (
        _count_user_currencies(df)
        .joined_to(df.filter("label IS NULL"))
        .withColumn("codes", _build_currency_profiles(df))
    )
    best_candidate = F.array_max("candidates")
    total_odds = F.aggregate(
        "candidates.odds", F.lit(0.0), lambda acc, odds: acc + odds
    )
    return unlabelled.withColumn("candidates", F.transform("codes", _odds)).select(
        *rows.drop("label").columns,
        best_candidate["label"].alias("predicted_currency"),
        F.try_divide(best_candidate["odds"], total_odds).alias("confidence"),
    )


def impute_currency(
    spark: SparkSession, data_dir: str, holdout_days: int = 7
) -> DataFrame:
    """Predict a currency for each cleaned transaction whose code has no exchange rate (``imputed``).

    Transactions in the holdout period that do have a rate are also predicted (``test``), to measure accuracy.
    """
    inputs = InputTables(spark, data_dir)
    rates, cutoff = run_concurrently(
        spark,
        lambda: inputs.rates,
        lambda: holdout_start(inputs.raw(TRANSACTIONS), holdout_days),
    )
    row_kind = F.when(F.isnull("rate"), "imputed").when(
        F.col("txn_time") >= cutoff, "test"
    )
    df = (
        with_exchange_rate(inputs.cleaned(TRANSACTIONS), rates, "null")
        .withColumn("row_kind", row_kind)
        .drop("rate")
    )
    return predict_currencies(
        df.withColumn("label", F.when(F.isnull("row_kind"), F.col("currency")))
    )
