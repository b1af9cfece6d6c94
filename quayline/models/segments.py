"""User segmentation by browsing activity and spend."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.datasets import CLICKSTREAM
from quayline.functions.values import is_positive_finite
from quayline.operators.cleaning import union_batches
from quayline.plans.inputs import InputTables
from quayline.runtime.workspace import materialize_with_metrics

MEASURES = ("click_count", "session_count", "txn_count", "gross_usd")


def with_segments(
    df: DataFrame, measures: Sequence[str], segments: int, seed: int
) -> DataFrame:
    """Append ``segment`` using k-means clustering on the measures, which must be non-negative.

    Each measure is log-transformed and standardized, so that neither spend nor a few heavy users dominate.
    """
    logs = [F.log1p(name) for name in measures]
    df, stats = materialize_with_metrics(
        df, means=F.array(*map(F.avg, logs)), spreads=F.array(*map(F.stddev_pop, logs))
    )
    moments = zip(logs, stats["means"], stats["spreads"], strict=True)
    scaled_features = [
        (value - mean) / stddev for value, mean, stddev in moments if stddev
    ]
    if not scaled_features:
        return df.withColumn("segment", F.lit(0))
    features_df = df.withColumn("features", array_to_vector(F.array(scaled_features)))
    model = KMeans(
        k=segments, seed=seed, maxIter=40, tol=0.01, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def segment_users(
    spark: SparkSession, data_dir: str, segments: int = 5, seed: int = 0
) -> DataFrame:
    """Return each user's click, session and transaction counts, gross spend and assigned segment."""
    inputs = InputTables(spark, data_dir)
    clicks = inputs.cleaned(CLICKSTREAM).selectExpr(
        "user_id", "session_id", "true AS is_click"
    )
    transactions = inputs.transactions_in_usd().selectExpr(
        "user_id", "amount_in_usd", "false AS is_click"
    )
    is_click = F.col("is_click")
    usd = F.col("amount_in_usd")
    activity = union_batches([clicks, transactions]).filter("user_id IS NOT NULL")
    users = activity.groupBy("user_id").agg(
        F.count_if(is_click).alias("click_count"),
        F.count_distinct("session_id").alias("session_count"),
        F.count_if(~is_click).alias("txn_count"),
        F.sum(F.when(is_positive_finite(usd), usd).otherwise(0.0)).alias("gross_usd"),
    )
    return with_segments(users, MEASURES, segments, seed)
