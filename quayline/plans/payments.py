"""Reports on the cleaned transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayline.datasets import TRANSACTIONS
from quayline.functions.columns import matching_labels
from quayline.functions.times import time_bucket, utc_date, utc_week
from quayline.functions.values import is_positive_finite
from quayline.operators.cleaning import union_batches
from quayline.operators.joins import GroupSummary
from quayline.operators.sequences import (
    with_row_number,
    slice_width,
    with_recent_previous,
)
from quayline.plans.inputs import InputTables
from quayline.plans.merging import VERSION_ORDER
from quayline.runtime.session import create_small_df
from quayline.runtime.workspace import materialize


def revenue_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up USD revenue and refunds by day and currency, by day, and overall. ``grain`` identifies the level."""
    transactions = InputTables(spark, data_dir).transactions_in_usd()
    rollup_input = transactions.withColumns(
        {"txn_date": utc_date("txn_time"), "counts": F.lit(True)}
    )
    # A rollup of empty input returns no rows, so add an uncounted sentinel row to guarantee a grand total.
    rollup_input = union_batches(
        [rollup_input, create_small_df(spark, [(False,)], "counts boolean")]
    )
    grain = (
        F.when(F.grouping_id() == 0, "day_currency")
        .when(F.grouping_id() == 1, "day")
        .otherwise("total")
    )
    usd_amount = F.col("amount_in_usd")
    zero = F.lit(0.0)
    totals = rollup_input.rollup("txn_date", "currency").agg(
        grain.alias("grain"),
        F.count_if("counts").alias("txn_count"),
        F.count_distinct("user_id").alias("payers"),
        F.sum(F.greatest(usd_amount, zero)).alias("gross_usd"),
        F.sum(F.least(usd_amount, zero)).alias("refunds_usd"),
        F.coalesce(F.sum(usd_amount), zero).alias("net_usd"),
    )
    return totals.filter("txn_count > 0 OR grain = 'total'").selectExpr(
        "grain", "* EXCEPT (grain)"
    )


def top_spenders(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Return each week's top users by spend, excluding refunds, with their share of the weekly total."""
    spenders = (
        InputTables(spark, data_dir)
        .transactions_in_usd()
        .filter(
            F.isnotnull("user_id")
            & F.isnotnull("txn_time")
            & is_positive_finite("amount")
        )
        .groupBy(utc_week("txn_time").alias("week_start"), "user_id")
        .agg(F.count("*").alias("txn_count"), F.sum("amount_in_usd").alias("usd_total"))
    )
    # A rank-only window lets each task shuffle just its local top N per week, so weekly totals are joined separately.
    rank = F.row_number().over(
        Window.partitionBy("week_start").orderBy(F.desc("usd_total"), "user_id")
    )
    top_users = spenders.withColumn("place", rank).filter(F.col("place") <= places)
    weekly_totals = spenders.groupBy("week_start").agg(
        F.sum("usd_total").alias("week_total")
    )
    ranked_df = top_users.join(weekly_totals, "week_start").withColumn(
        "week_share", F.try_divide("usd_total", "week_total")
    )
    return ranked_df.select(
        "week_start", "place", "user_id", "txn_count", "usd_total", "week_share"
    )


def double_charges(
    spark: SparkSession, data_dir: str, within_seconds: int = 60
) -> DataFrame:
    """Find payments that closely follow one with the same user, amount and currency but a different ``txn_id``."""
    payments = (
        InputTables(spark, data_dir).cleaned(TRANSACTIONS).dropna().filter("amount > 0")
    )
    payment_pairs = with_recent_previous(
        payments,
        ["user_id", "amount", "currency"],
        ["txn_time", "txn_id"],
        within_seconds,
    )
    return payment_pairs.filter("previous.txn_id <> txn_id").selectExpr(
        *TRANSACTIONS.columns,
        "previous.txn_id AS previous_txn_id",
        "previous.txn_time AS previous_time",
    )


def transaction_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history of each ``txn_id`` with multiple versions, including validity periods and changed columns.

    The table is read and cleaned once. Only IDs that still have multiple versions after cleaning are sorted.
    """
    cleaned_df = materialize(
        InputTables(spark, data_dir)
        .first_landings(TRANSACTIONS)
        .filter("txn_id IS NOT NULL")
    )
    multi_version_ids = GroupSummary(
        cleaned_df.groupBy("txn_id").count().filter("count > 1"), ["txn_id"], "count"
    )
    versions = materialize(
        multi_version_ids.joined_to(cleaned_df, "inner").drop("count")
    )
    # Rows with a null timestamp sort by amount next, so bucket them in ~1% steps to limit skew from placeholder IDs.
    amount_bucket = F.when(
        F.isnull("txn_time"),
        F.signum("amount") * F.rint(100 * F.log1p(F.abs("amount"))),
    )
    bucket_key = F.struct(
        "landed_on", time_bucket("txn_time", slice_width(versions)), amount_bucket + 0.0
    )
    history = with_row_number(
        versions, ["txn_id"], VERSION_ORDER, bucket_key, min_rows=2
    )

    value_columns = [name for name in TRANSACTIONS.columns if name != "txn_id"]
    change_conditions = {
        name: F.isnotnull("previous") & ~F.equal_null(name, f"previous.{name}")
        for name in value_columns
    }
    return history.select(
        "txn_id",
        F.col("position").cast("int").alias("version_no"),
        *value_columns,
        F.col("landed_on").alias("valid_from"),
        F.col("next.landed_on").alias("valid_to"),
        matching_labels(change_conditions).alias("changed"),
    )
