"""User-level reports that combine clickstream and transaction data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayline.datasets import CLICKSTREAM, Dataset
from quayline.functions.times import utc_week
from quayline.operators.cleaning import union_batches
from quayline.operators.graphs import connected_components
from quayline.operators.joins import GroupSummary, find_hot_keys
from quayline.operators.sequences import as_of_join, slice_width
from quayline.plans.inputs import InputTables, union_per_dataset
from quayline.runtime.workspace import materialize


def sessions_per_user(inputs: InputTables) -> DataFrame:
    """Return ``session_count`` per user. Uses raw clicks because cleaning cannot change the count."""
    clicks_by_user = inputs.raw(CLICKSTREAM).groupBy("user_id")
    return clicks_by_user.agg(F.count_distinct("session_id").alias("session_count"))


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's clicks, sessions, transactions, USD total, first and last activity, and top device."""
    inputs = InputTables(spark, data_dir)

    def time_range_aggs(time_column: str) -> list[Column]:
        return [
            F.min(time_column).alias("first_seen"),
            F.max(time_column).alias("last_seen"),
        ]

    clicks = inputs.cleaned(CLICKSTREAM)
    transactions = inputs.transactions_in_usd()
    click_stats = clicks.groupBy("user_id", "device").agg(
        F.count("*").alias("click_count"), *time_range_aggs("click_time")
    )
    txn_stats = transactions.groupBy("user_id").agg(
        F.count("*").alias("txn_count"),
        F.sum("amount_in_usd").alias("usd_total"),
        *time_range_aggs("txn_time"),
    )
    combined_stats = union_batches(
        [click_stats, sessions_per_user(inputs), txn_stats]
    ).filter("user_id IS NOT NULL")
    device_sort_key = F.when(
        F.isnotnull("device"), F.struct(-F.col("click_count"), "device")
    )
    return combined_stats.groupBy("user_id").agg(
        *(
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("click_count", "session_count", "txn_count")
        ),
        F.sum("usd_total").alias("usd_total"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min_by("device", device_sort_key).alias("main_device"),
    )


def last_click_attribution(
    spark: SparkSession, data_dir: str, within_minutes: int = 30
) -> DataFrame:
    """Join each cleaned transaction to the user's latest click in the preceding ``within_minutes``, if any.

    Timestamp ties are broken by the greatest page, session, device and location, in that order.
    """
    inputs = InputTables(spark, data_dir)
    lookback_seconds = 60 * within_minutes
    transactions = inputs.transactions_in_usd()
    tiebreaker = F.max(F.struct("page_url", "session_id", "device", "location")).alias(
        "winner"
    )
    clicks = inputs.typed(CLICKSTREAM).groupBy("user_id", "click_time").agg(tiebreaker)
    clicks = clicks.select("user_id", "click_time", "winner.*")

    def join_last_click(user_filter: Column, slice_seconds: int) -> DataFrame:
        sides = transactions.filter(user_filter), clicks.filter(user_filter)
        return as_of_join(
            *sides,
            ["user_id"],
            ["txn_time"],
            ["click_time"],
            ["before"],
            lookback_seconds,
            slice_seconds,
        )

    # Time slices narrower than the lookback window need an extra aggregation, which is only worthwhile for hot keys.
    width_seconds = slice_width(clicks)
    events = union_per_dataset(lambda dataset: inputs.raw(dataset).select("user_id"))
    hot_users = (
        find_hot_keys(events, "user_id") if width_seconds < lookback_seconds else []
    )
    is_hot = F.isnotnull("user_id") & F.col("user_id").isin(hot_users)
    joined = join_last_click(~is_hot, max(width_seconds, lookback_seconds))
    if hot_users:
        joined = joined.unionByName(join_last_click(is_hot, width_seconds))
    click_columns = ("click_time", "session_id", "page_url", "device", "location")
    return joined.select(
        *transactions.columns, *(f"before.{name}" for name in click_columns)
    )


def retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into cohorts by first-seen week and count each cohort's active and paying users per week.

    Both windows have one row per week in each partition, regardless of user activity or cohort size.
    """
    inputs = InputTables(spark, data_dir)

    def select_activity(dataset: Dataset) -> DataFrame:
        is_payment = F.col("amount") > 0 if dataset.has_amounts else F.lit(False)
        valid_events = inputs.typed(dataset).filter(
            F.isnotnull("user_id") & F.isnotnull(dataset.time_column)
        )
        return valid_events.select(
            "user_id",
            utc_week(dataset.time_column).alias("week"),
            is_payment.alias("pays"),
        )

    cohorts = (
        union_per_dataset(select_activity)
        .groupBy("user_id", "week")
        .agg(F.bool_or("pays").alias("pays"))
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy("user_id")))
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since"),
        )
        .agg(
            F.count("*").alias("active_users"), F.count_if("pays").alias("paying_users")
        )
    )
    # Every user in a cohort is active in its first week, so the maximum is the cohort size.
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return cohorts.select(
        "cohort_week",
        "weeks_since",
        cohort_size.alias("cohort_size"),
        "active_users",
        "paying_users",
        (F.col("active_users") / cohort_size).alias("retention"),
    )


def link_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users transitively connected by shared sessions, using the minimum user ID as the group ID.

    Linking each user to the session's minimum user ID gives the same connected components as linking all pairs.
    """
    clicks = InputTables(spark, data_dir).raw(CLICKSTREAM).filter("user_id IS NOT NULL")
    session_users = materialize(clicks.select("session_id", "user_id").distinct())
    sessions = (
        session_users.dropna()
        .groupBy("session_id")
        .agg(F.min("user_id").alias("hub"), F.count("*").alias("users"))
    )
    shared = GroupSummary(
        sessions.filter("users > 1"), ["session_id"], "users"
    ).joined_to(session_users, "inner")
    members = connected_components(
        shared.filter("user_id <> hub").selectExpr("user_id AS source", "hub AS target")
    )

    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    linked = (
        GroupSummary(groups, ["component"], "group_size")
        .joined_to(members)
        .withColumnRenamed("node", "user_id")
    )
    users = session_users.select("user_id").distinct().join(linked, "user_id", "left")
    return users.selectExpr(
        "user_id",
        "coalesce(group_id, user_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )
