"""Reports on the cleaned clicks and their sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.datasets import CLICKSTREAM, TRANSACTIONS
from quayline.functions.columns import string_array
from quayline.functions.times import utc_date
from quayline.functions.values import strip_query_and_fragment
from quayline.operators.graphs import page_rank
from quayline.operators.joins import GroupSummary
from quayline.operators.sequences import as_of_join, with_previous
from quayline.plans.inputs import InputTables
from quayline.runtime.workspace import materialize

# Grouping columns, in addition to the date, for each grain of the traffic summary. Ordered by Spark grouping ID.
_TRAFFIC_GRAINS = {
    "device_location": ["device", "location"],
    "device": ["device"],
    "location": ["location"],
    "day": [],
}


def traffic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily clicks, sessions and users by device, location, both, and overall. ``grain`` identifies the level."""
    # Grouping sets replicate their input rows, so pre-aggregate each session's clicks first.
    visits = (
        InputTables(spark, data_dir)
        .cleaned(CLICKSTREAM)
        .filter("click_time IS NOT NULL")
        .groupBy(
            utc_date("click_time").alias("click_date"),
            "device",
            "location",
            "session_id",
            "user_id",
        )
        .agg(F.count("*").alias("clicks"))
    )
    # Each grain is grouped once by session and once by user. These columns are the two lowest bits of the grouping ID.
    grouping_sets = [
        ["click_date", *dimensions, id_column]
        for dimensions in _TRAFFIC_GRAINS.values()
        for id_column in ("session_id", "user_id")
    ]
    subtotals = visits.groupingSets(
        grouping_sets, "click_date", "device", "location", "session_id", "user_id"
    ).agg(
        F.get(
            string_array(_TRAFFIC_GRAINS), F.shiftright(F.grouping_id(), 2).cast("int")
        ).alias("grain"),
        (F.sum("clicks") * F.grouping("user_id")).alias("clicks"),
    )
    totals = subtotals.groupBy("click_date", "grain", "device", "location").agg(
        F.sum("clicks").alias("click_count"),
        F.count("session_id").alias("session_count"),
        F.count("user_id").alias("user_count"),
    )
    return totals.select(
        "click_date",
        "grain",
        "device",
        "location",
        "click_count",
        "session_count",
        "user_count",
    )


def get_session_clicks(inputs: InputTables) -> DataFrame:
    """Return the cleaned clicks with a non-null session ID and timestamp."""
    return inputs.cleaned(CLICKSTREAM).filter(
        "session_id IS NOT NULL AND click_time IS NOT NULL"
    )


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start and end times, click, page and user counts, and entry and exit pages per ``session_id``."""
    page_view = F.when(F.isnotnull("page_url"), F.struct("click_time", "page_url"))
    sessions = get_session_clicks(InputTables(spark, data_dir)).groupBy("session_id")
    return sessions.agg(
        F.min("click_time").alias("started_at"),
        F.max("click_time").alias("ended_at"),
        F.count("*").alias("click_count"),
        F.count_distinct(strip_query_and_fragment("page_url")).alias("page_count"),
        F.count_distinct("user_id").alias("user_count"),
        strip_query_and_fragment(F.min(page_view)["page_url"]).alias("entry_page"),
        strip_query_and_fragment(F.max(page_view)["page_url"]).alias("exit_page"),
    )


def _get_click_transitions(inputs: InputTables) -> DataFrame:
    """Return one row per pair of consecutive clicks in a session."""
    clicks = (
        get_session_clicks(inputs)
        .filter("page_url IS NOT NULL")
        .select("session_id", "click_time", "page_url")
    )
    click_pairs = with_previous(
        clicks, ["session_id"], ["click_time", "page_url"]
    ).filter("previous IS NOT NULL")
    return click_pairs.select(
        "session_id",
        strip_query_and_fragment("previous.page_url").alias("from_page"),
        strip_query_and_fragment("page_url").alias("to_page"),
    )


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transitions and sessions per page pair, with the pair's share of the source page's outgoing transitions."""
    transitions = materialize(
        _get_click_transitions(InputTables(spark, data_dir))
        .groupBy("from_page", "to_page")
        .agg(
            F.count("*").alias("move_count"),
            F.count_distinct("session_id").alias("session_count"),
        )
    )
    outgoing_totals = transitions.groupBy("from_page").agg(
        F.sum("move_count").alias("all_moves"), F.count("*").alias("targets")
    )
    transitions_with_totals = GroupSummary(
        outgoing_totals, ["from_page"], "targets"
    ).joined_to(transitions)
    return transitions_with_totals.selectExpr(
        *transitions.columns, "move_count / all_moves AS share"
    )


def page_importance(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank of each page, with edges weighted by transition count."""
    edges = (
        _get_click_transitions(InputTables(spark, data_dir))
        .groupBy("from_page", "to_page")
        .count()
        .toDF("source", "target", "weight")
    )
    return page_rank(edges, iterations, damping).withColumnRenamed("node", "page")


def fill_missing_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each anonymous click's user from its session's nearest ``earlier`` click, or else the nearest ``later``.

    Ties on timestamp are broken by the lowest user ID. Imputed values are never propagated to other clicks.
    """
    # One aggregation deduplicates anonymous clicks and reduces the rest to one row per session and timestamp.
    is_anonymous = F.isnull("user_id")
    detail_columns = (
        F.when(is_anonymous, F.col(name)).alias(name)
        for name in ("page_url", "device", "location")
    )
    clicks = (
        InputTables(spark, data_dir)
        .typed(CLICKSTREAM)
        .groupBy("session_id", "click_time", is_anonymous, *detail_columns)
    )
    clicks = materialize(
        clicks.agg(F.min("user_id").alias("user_id")).select(CLICKSTREAM.columns)
    )
    anonymous_clicks = clicks.filter(is_anonymous).drop("user_id")
    identified_clicks = clicks.filter(~is_anonymous).select(
        "session_id", "click_time", "user_id"
    )

    joined_df = as_of_join(
        anonymous_clicks,
        identified_clicks,
        ["session_id"],
        ["click_time"],
        ["click_time"],
        ["before", "after"],
    )
    filled_from = (
        F.when(F.isnotnull("before"), "earlier")
        .when(F.isnotnull("after"), "later")
        .otherwise("none")
    )
    return joined_df.select(
        *anonymous_clicks.columns,
        F.coalesce("before.user_id", "after.user_id").alias("filled_user_id"),
        filled_from.alias("filled_from"),
    )


def _build_funnel_events(
    clicks: DataFrame, product_prefix: str, cart_page: str, checkout_page: str
) -> DataFrame:
    """Return one row per cart or checkout click, plus one row per session aggregating all its other clicks."""
    page = F.col("page")
    click_time = F.col("click_time")
    is_checkout = page == checkout_page
    return (
        clicks.withColumn("page", strip_query_and_fragment("page_url"))
        .groupBy(
            "session_id",
            F.when(page == cart_page, click_time).alias("cart_at"),
            F.when(is_checkout, click_time).alias("checkout_at"),
            F.when(is_checkout, F.col("user_id")).alias("user_id"),
        )
        .agg(
            F.min(click_time).alias("started_at"),
            F.min(F.when(page.startswith(product_prefix), click_time)).alias(
                "product_at"
            ),
        )
    )


def _aggregate_funnel_steps(events: DataFrame) -> DataFrame:
    """Return each session's first product view, first subsequent cart click, last checkout and last paid checkout."""
    first_views = events.groupBy("session_id").agg(
        F.min("product_at").alias("viewed_at"),
        F.count("cart_at").alias("carts"),
        F.count("*").alias("marks"),
    )
    # A cart click counts only after the session's first product view, so join that timestamp back to the events.
    first_views = GroupSummary(
        first_views,
        ["session_id"],
        "marks",
        needed=F.expr("viewed_at IS NOT NULL AND carts > 0"),
    )
    cart_at = F.col("cart_at")
    sessions = first_views.joined_to(events).groupBy("session_id")
    return sessions.agg(
        F.min("started_at").alias("started_at"),
        F.min("product_at").alias("viewed_at"),
        F.min(F.when(cart_at > F.col("viewed_at"), cart_at)).alias("carted_at"),
        F.max("checkout_at").alias("last_checkout_at"),
        F.max(F.when(F.col("is_paid"), F.col("checkout_at"))).alias("last_paid_at"),
    )


def purchase_funnel(
    spark: SparkSession,
    data_dir: str,
    product_prefix: str = "/product/",
    cart_page: str = "/cart",
    checkout_page: str = "/checkout",
    pay_within_minutes: int = 30,
) -> DataFrame:
    """Count the sessions per start date that reach each funnel step in order: product view, cart, checkout, payment.

    Each session reduces to a few timestamps that duplicates cannot affect, so the input is not deduplicated first.
    """
    inputs = InputTables(spark, data_dir)
    clicks = inputs.typed(CLICKSTREAM).filter(
        "session_id IS NOT NULL AND click_time IS NOT NULL"
    )
    events = _build_funnel_events(clicks, product_prefix, cart_page, checkout_page)
    payments = (
        inputs.typed(TRANSACTIONS)
        .filter("amount > 0")
        .select("user_id", "txn_time")
        .distinct()
    )
    events = as_of_join(
        events,
        payments,
        ["user_id"],
        ["checkout_at"],
        ["txn_time"],
        ["after"],
        60 * pay_within_minutes,
    )
    events = materialize(
        events.withColumn("is_paid", F.isnotnull("after")).drop("user_id", "after")
    )
    sessions_by_date = _aggregate_funnel_steps(events).groupBy(
        utc_date("started_at").alias("start_date")
    )
    return sessions_by_date.agg(
        F.count("*").alias("session_count"),
        F.count("viewed_at").alias("viewed"),
        F.count("carted_at").alias("carted"),
        F.count_if(F.expr("last_checkout_at > carted_at")).alias("checked_out"),
        F.count_if(F.expr("last_paid_at > carted_at")).alias("paid"),
    )
