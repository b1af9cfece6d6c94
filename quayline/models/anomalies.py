"""Anomaly scoring of transactions against each user's typical behaviour."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.datasets import TRANSACTIONS
from quayline.functions.times import hour_of_day
from quayline.functions.values import log_magnitude
from quayline.operators.currency import with_exchange_rate
from quayline.operators.joins import GroupSummary
from quayline.plans.inputs import InputTables
from quayline.runtime.workspace import materialize_with_metrics
from quayline.sources.rates import RateSnapshot

# Weight of the global prior, as an equivalent number of the user's own transactions.
_PRIOR_WEIGHT = 3
# Variance floor that keeps scores finite for users who always pay the same amount.
_MIN_VARIANCE = 0.01
_PARTS_OF_DAY = 6


def _build_user_profiles(rows: DataFrame) -> GroupSummary:
    """Aggregate each user's log-amount moments and payment counts by currency and by time-of-day bucket."""
    daypart_aggs = {
        f"part{part}": F.count_if(F.col("part") == part)
        for part in range(_PARTS_OF_DAY)
    }
    total_aggs = {
        "payments": F.count("*"),
        "sizes": F.count("size"),
        "size_total": F.sum("size"),
        "square_total": F.sum(F.col("size") ** 2),
    }
    currency_stats = rows.filter("user_id IS NOT NULL").groupBy("user_id", "code")
    currency_stats = currency_stats.agg(
        *(agg.alias(name) for name, agg in {**total_aggs, **daypart_aggs}.items())
    )
    profiles = currency_stats.groupBy("user_id").agg(
        *(F.sum(name).alias(name) for name in total_aggs),
        F.map_from_entries(F.collect_list(F.struct("code", "payments"))).alias("codes"),
        F.array(*map(F.sum, daypart_aggs)).alias("parts"),
    )
    return GroupSummary(profiles, ["user_id"], "payments")


def _amount_score(mean: float, variance: float) -> Column:
    """Return half the squared z-score of the log amount, relative to the user's other transactions.

    The user's leave-one-out moments are shrunk towards the global ``mean`` and ``variance``.
    """
    log_amt = F.col("size")
    weight = F.zeroifnull(F.col("sizes") - 1) + _PRIOR_WEIGHT
    user_mean = (
        F.zeroifnull(F.col("size_total") - log_amt) + _PRIOR_WEIGHT * mean
    ) / weight
    second_moment = (
        F.zeroifnull(F.col("square_total") - log_amt**2)
        + _PRIOR_WEIGHT * (variance + mean**2)
    ) / weight
    return (log_amt - user_mean) ** 2 / (
        2 * F.greatest(second_moment - user_mean**2, F.lit(_MIN_VARIANCE))
    )


def _rarity_score(count: Column, counts: Column) -> Column:
    """Return the log ratio of the user's highest category count to ``count``."""
    return F.ln(F.array_max(counts) / count)


def score_transactions(transactions: DataFrame, rates: RateSnapshot) -> DataFrame:
    """Append ``amount_in_usd``, three component scores, their sum as ``score``, and the ``main_reason``.

    Each component is the log-likelihood ratio of the user's typical transaction to this one, so 0 means typical and
    the components are additive. A transaction is excluded from its own expected amount, and the global prior serves
    as the baseline when the user is null or has few transactions. Amounts in an unknown currency are not scored, and
    all unknown currencies are treated as one category.
    """
    enriched = with_exchange_rate(transactions, rates, "null").select(
        "*",
        F.expr("amount / coalesce(rate, 1D)").alias("amount_in_usd"),
        log_magnitude(F.expr("amount / rate")).alias("size"),
        F.when(F.isnotnull("rate"), F.col("currency")).otherwise("").alias("code"),
        (hour_of_day("txn_time") * _PARTS_OF_DAY / 24).cast("int").alias("part"),
    )
    df, global_stats = materialize_with_metrics(
        enriched,
        mean=F.zeroifnull(F.avg("size")),
        variance=F.greatest(F.var_pop("size"), F.lit(_MIN_VARIANCE)),
    )
    components = {
        "amount": _amount_score(**global_stats),
        "currency": _rarity_score(
            F.try_element_at("codes", "code"), F.map_values("codes")
        ),
        "hour": _rarity_score(F.get("parts", "part"), F.col("parts")),
    }
    component_scores = (
        F.zeroifnull(score).alias(f"{reason}_score")
        for reason, score in components.items()
    )
    scored = (
        _build_user_profiles(df)
        .joined_to(df)
        .select(*transactions.columns, "amount_in_usd", *component_scores)
    )

    scores = {reason: F.col(f"{reason}_score") for reason in components}
    reasons = (
        F.struct(score.alias("score"), F.lit(reason).alias("reason"))
        for reason, score in scores.items()
    )
    top_component = F.greatest(*reasons)
    main_reason = F.when(top_component["score"] > 0, top_component["reason"])
    return scored.withColumns(
        {"score": sum(scores.values()), "main_reason": main_reason}
    )


def score_unusual_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every cleaned transaction by how unusual its amount, currency and hour are for its user.

    High scores suggest amounts in the wrong units or account takeover.
    """
    inputs = InputTables(spark, data_dir)
    return score_transactions(inputs.cleaned(TRANSACTIONS), inputs.rates)
