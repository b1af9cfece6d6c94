"""Approximate aggregations for data that is too large to count exactly every day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.datasets import CLICKSTREAM, TRANSACTIONS, Dataset
from quayline.functions.times import utc_date
from quayline.operators import sketches
from quayline.plans.inputs import InputTables, union_per_dataset
from quayline.runtime.alerts import resolve_output_root
from quayline.sinks.merge_table import MergeTable

# Columns prone to skew, where a single value can dominate.
KEY_COLUMNS = {
    TRANSACTIONS: ("user_id", "currency"),
    CLICKSTREAM: ("user_id", "session_id", "page_url", "device", "location"),
}


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each raw column to within a few percent."""
    return InputTables(spark, data_dir).report_on_sources(sketches.column_cardinality)


def approx_amount_quantiles(
    spark: SparkSession, data_dir: str, percentiles: Sequence[int] = (1, 25, 50, 75, 99)
) -> DataFrame:
    """Estimate USD amount percentiles per currency. An outlier currency indicates incorrect units or exchange rates."""
    transactions = InputTables(spark, data_dir).transactions_in_usd()
    quantiles = sketches.approx_quantiles_by_key(
        transactions, "currency", "amount_in_usd", percentiles
    )
    return quantiles.selectExpr(
        "currency", "percentile", "value_count AS txn_count", "estimate AS usd_estimate"
    )


def frequent_values(
    spark: SparkSession, data_dir: str, min_share: float = 0.01
) -> DataFrame:
    """Find heavy hitters in the raw key columns, such as shared accounts and placeholder codes."""
    inputs = InputTables(spark, data_dir)
    return union_per_dataset(
        lambda dataset: sketches.find_frequent_values(
            inputs.raw(dataset), KEY_COLUMNS[dataset], min_share
        )
    )


def approx_active_users(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    windows: Sequence[int] = (1, 7, 28),
) -> DataFrame:
    """Estimate daily, weekly and 28-day active users from one stored HyperLogLog sketch per day.

    The rows in ``data_dir`` are merged incrementally into the sketches under ``root``, so later runs need only new
    rows. The merge is idempotent.
    """
    inputs = InputTables(spark, data_dir)
    root = resolve_output_root(spark, root)
    sketch_table = MergeTable(
        spark, f"{root}/active_user_sketches", "activity_date date, users binary"
    )

    def select_user_activity(dataset: Dataset) -> DataFrame:
        return (
            inputs.typed(dataset)
            .select("user_id", utc_date(dataset.time_column).alias("activity_date"))
            .dropna()
        )

    new_sketches = (
        union_per_dataset(select_user_activity)
        .groupBy("activity_date")
        .agg(sketches.distinct_sketch("user_id").alias("users"))
    )
    sketch_table.replace(
        new_sketches.union(sketch_table.read())
        .groupBy("activity_date")
        .agg(F.hll_union_agg("users").alias("users"))
    )
    estimates = sketches.approx_rolling_distinct(
        sketch_table.read(), "activity_date", "users", windows
    )
    return estimates.withColumnRenamed("estimate", "user_estimate")
