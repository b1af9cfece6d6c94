"""Exchange rate service monitoring and currency conversion at current and historical rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayline.datasets import TRANSACTIONS
from quayline.functions.columns import string_array
from quayline.functions.names import ascii_upper
from quayline.functions.times import end_of_day, utc_date
from quayline.operators.currency import (
    QUOTED_CURRENCIES,
    RateTimeline,
    convert_currency,
    with_exchange_rate,
    convert_from_usd,
)
from quayline.operators.sequences import as_of_join, with_previous
from quayline.plans.inputs import InputTables
from quayline.runtime.alerts import resolve_output_root
from quayline.runtime.session import run_concurrently
from quayline.sinks.merge_table import MergeTable
from quayline.sources.rates import (
    RESPONSE_ORDER,
    get_valid_responses,
    validate_responses,
    latest_valid_response,
    report_failed_responses,
)

RATE_HISTORY_SCHEMA = (
    "rate_date date, currency string, rate double, response_id bigint, age_days int"
)


def rate_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rates from the latest valid response, and log warnings for any failed responses after it."""
    inputs = InputTables(spark, data_dir)
    snapshot_metadata = {
        "response_id": F.lit(inputs.rates.response_id).cast("bigint"),
        "fetched_at": F.timestamp_micros(F.lit(inputs.rates.fetched_micros)),
    }
    is_newer = F.struct(*RESPONSE_ORDER) > F.struct(
        *(snapshot_metadata[name].alias(name) for name in RESPONSE_ORDER)
    )
    report_failed_responses(
        validate_responses(inputs.table("rate_responses").filter(is_newer))
    )
    return inputs.rates.to_frame(spark).withColumns(snapshot_metadata)


def rate_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status of each rate service response, and log warnings for failures."""
    validated_df = validate_responses(
        InputTables(spark, data_dir).table("rate_responses")
    )
    report_failed_responses(validated_df)
    return validated_df.withColumn(
        "rate_count", F.array_size(F.map_keys("rates"))
    ).drop("rates")


def rate_quotes(
    spark: SparkSession, data_dir: str, codes: Sequence[str] | None = QUOTED_CURRENCIES
) -> DataFrame:
    """Return each valid response's rates for ``codes`` (all if None), with the ``ratio`` to the previous quote."""
    currency_codes = (
        F.map_keys("rates") if codes is None else string_array(dict.fromkeys(codes))
    )
    quotes = (
        get_valid_responses(InputTables(spark, data_dir).table("rate_responses"))
        .withColumn("currency", F.explode(currency_codes))
        .withColumn("rate", F.try_element_at("rates", "currency"))
        .withColumn("is_quoted", F.isnotnull("rate"))
        .drop("rates")
    )
    quote_pairs = with_previous(quotes, ["currency", "is_quoted"], RESPONSE_ORDER)
    return quote_pairs.selectExpr(
        "response_id", "fetched_at", "currency", "rate", "rate / previous.rate AS ratio"
    )


def rate_lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate lookup outcome and USD total per currency value. Amounts without a rate are treated as USD.

    A ``near_miss`` is a value that would match if it were trimmed and uppercased.
    """
    inputs = InputTables(spark, data_dir)
    transactions_by_currency = inputs.transactions_in_usd().groupBy("currency")
    totals = transactions_by_currency.agg(
        F.count("*").alias("txn_count"), F.sum("amount_in_usd").alias("usd_total")
    )
    exact_lookup = with_exchange_rate(totals, inputs.rates, "null")
    normalized_lookup = with_exchange_rate(
        exact_lookup,
        inputs.rates,
        "null",
        name="tidied_rate",
        code=ascii_upper(F.trim("currency")),
    )
    outcome = (
        F.when(F.isnull("currency"), "missing")
        .when(F.isnotnull("rate"), "matched")
        .when(F.isnotnull("tidied_rate"), "near_miss")
        .otherwise("unknown")
    )
    rate_used = F.coalesce("rate", F.lit(1.0))
    return normalized_lookup.select(
        "currency",
        outcome.alias("outcome"),
        rate_used.alias("rate_used"),
        "txn_count",
        "usd_total",
    )


def convert_to_quoted_currencies(
    spark: SparkSession, data_dir: str, codes: Sequence[str] = QUOTED_CURRENCIES
) -> DataFrame:
    """Convert each cleaned transaction to USD and the quoted currencies. Unknown currencies are left unconverted."""
    inputs = InputTables(spark, data_dir)
    return convert_from_usd(
        convert_currency(inputs.cleaned(TRANSACTIONS), inputs.rates, "null"),
        inputs.rates,
        codes,
    )


def rate_history(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store daily rates, forward-filling the last valid response across outages. ``age_days`` measures staleness.

    The table is rebuilt from the responses, so a rerun adds no duplicates. The window runs over one row per day.
    """
    date_window = Window.orderBy("day")
    days_until_next = F.coalesce(
        F.datediff(F.lead("day").over(date_window), "day"), F.lit(1)
    )
    quotes = (
        validate_responses(InputTables(spark, data_dir).table("rate_responses"))
        .groupBy(utc_date("fetched_at").alias("day"))
        .agg(latest_valid_response().alias("newest"))
        .withColumns(
            {
                "used": F.last("newest", ignorenulls=True).over(date_window),
                "days": days_until_next,
            }
        )
        .select(
            "day",
            "used.*",
            F.explode(F.expr("sequence(0, days - 1)")).alias("days_later"),
        )
        .withColumn("rate_date", F.date_add("day", F.col("days_later")))
        .withColumn("age_days", F.datediff("rate_date", utc_date("fetched_at")))
        .select("*", F.explode("rates").alias("currency", "rate"))
    )
    table = MergeTable(
        spark, f"{resolve_output_root(spark, root)}/rate_history", RATE_HISTORY_SCHEMA
    )
    table.replace(quotes)
    return table.read()


def rate_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rate service outage, from first failure to next valid response, with its transaction count."""
    inputs = InputTables(spark, data_dir)
    timeline = RateTimeline(
        validate_responses(inputs.table("rate_responses")).drop("rates")
    )

    # A transaction is in an outage if and only if the last response before it, of any status, is a failure.
    transaction_responses = timeline.with_response(
        inputs.cleaned(TRANSACTIONS).select("txn_time"), "txn_time"
    )
    transaction_counts = transaction_responses.groupBy("response_id").agg(
        F.count("*").alias("txn_count")
    )
    failures = timeline.responses.filter("status <> 'ok'").join(
        transaction_counts, "response_id", "left"
    )

    # Failures belong to the same outage when they share the same next valid response.
    valid_responses = timeline.responses.filter("status = 'ok'").select(*RESPONSE_ORDER)
    failures_with_recovery = as_of_join(
        failures, valid_responses, [], RESPONSE_ORDER, RESPONSE_ORDER, ["after"]
    )
    outages = failures_with_recovery.groupBy("after").agg(
        F.min_by("response_id", F.struct(*RESPONSE_ORDER)).alias("first_response_id"),
        F.min("fetched_at").alias("started_at"),
        F.col("after.fetched_at").alias("recovered_at"),
        F.count("*").alias("failures"),
        F.zeroifnull(F.sum("txn_count")).alias("txn_count"),
    )
    return outages.drop("after")


def convert_at_txn_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each cleaned transaction to USD using the rates available as of its transaction time."""
    inputs = InputTables(spark, data_dir)
    return inputs.rate_timeline().convert(inputs.cleaned(TRANSACTIONS), "txn_time")


def fx_revaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return USD totals per ingest date and currency at that date's rates and at current rates, with the FX gain."""
    inputs = InputTables(spark, data_dir)
    timeline, rates = run_concurrently(
        spark, inputs.rate_timeline, lambda: inputs.rates
    )
    totals = (
        inputs.first_landings(TRANSACTIONS)
        .filter("amount IS NOT NULL")
        .groupBy(F.col("landed_on").alias("ingest_date"), "currency")
        .agg(F.count("*").alias("txn_count"), F.sum("amount").alias("amount"))
    )
    booked_totals = timeline.with_rate(
        totals, end_of_day("ingest_date")
    ).withColumnRenamed("rate", "booked_rate")
    totals_with_rates = with_exchange_rate(
        booked_totals, rates, "null", name="current_rate"
    ).dropna(subset=["booked_rate", "current_rate"])
    return totals_with_rates.selectExpr(
        "ingest_date",
        "currency",
        "txn_count",
        "booked_rate",
        "current_rate",
        "amount / booked_rate AS booked_usd",
        "amount / current_rate AS current_usd",
        "if(booked_rate = current_rate, 0D, current_usd - booked_usd) AS gain_usd",
    )
