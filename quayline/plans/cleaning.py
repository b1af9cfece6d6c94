"""Jobs that run the transform stage on the raw tables, either end to end or as individual steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.datasets import CLICKSTREAM, TRANSACTIONS
from quayline.operators import cleaning, currency
from quayline.plans.inputs import InputTables


def _get_error_mode(strict: bool) -> cleaning.OnError:
    return "raise" if strict else "null"


def clean_transactions(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Deduplicate transactions, convert timestamps to UTC and add ``amount_in_usd`` at the current exchange rates.

    Rows that share only a ``txn_id`` are all kept, and a currency without a rate is treated as USD. Unparseable
    timestamps become null, or fail the job if ``strict``. Fails fast if there is no successful rate response.
    """
    inputs = InputTables(spark, data_dir)
    return cleaning.clean(
        inputs.source(TRANSACTIONS), inputs.rates, _get_error_mode(strict)
    )


def clean_clickstream(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Distinct clicks with UTC times. Unreadable times become null, or fail the job if ``strict``."""
    return cleaning.clean(
        InputTables(spark, data_dir).source(CLICKSTREAM),
        on_error=_get_error_mode(strict),
    )


def timestamps_to_utc(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return each raw row's timestamp string, its UTC value and a status: ``ok``, ``missing`` or ``unreadable``."""

    def select_event_times(raw: DataFrame) -> DataFrame:
        time_text = F.col(cleaning.event_time_column(raw))
        return raw.select(time_text.alias("time_text"), time_text.alias("utc_time"))

    raw_times = InputTables(spark, data_dir).report_on_sources(select_event_times)
    status = (
        F.when(F.isnull("time_text"), "missing")
        .when(F.isnull("utc_time"), "unreadable")
        .otherwise("ok")
    )
    return cleaning.timestamps_to_utc(
        raw_times, ["utc_time"], on_error=_get_error_mode(strict)
    ).withColumn("status", status)


def drop_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the raw transactions. Timestamps compare as strings, so format variants are kept."""
    return cleaning.drop_duplicates(InputTables(spark, data_dir).source(TRANSACTIONS))


def rate_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the current exchange ``rate`` to every raw transaction, defaulting to 1 if its currency has no rate."""
    inputs = InputTables(spark, data_dir)
    return currency.with_exchange_rate(
        cleaning.nan_to_null(inputs.raw(TRANSACTIONS)), inputs.rates
    )


def convert_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add ``amount_in_usd`` to every raw transaction, giving the value of a delivery before cleaning."""
    inputs = InputTables(spark, data_dir)
    return currency.convert_currency(
        cleaning.nan_to_null(inputs.raw(TRANSACTIONS)), inputs.rates
    )


def duplicate_clicks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate clicks with their occurrence count, number of distinct timestamp strings and landing dates.

    The table is scanned once and shuffled once, after map-side aggregation. Only duplicates and clicks without a
    parseable timestamp go through a second shuffle.
    """
    raw = (
        InputTables(spark, data_dir)
        .raw(CLICKSTREAM)
        .withColumn("time_text", F.col("click_time"))
    )
    # A valid timestamp has few formats, but unparseable strings are unbounded, so each starts in its own group.
    unparseable_text = F.when(F.isnull("click_time"), F.col("time_text")).alias(
        "unreadable_text"
    )
    groups = cleaning.typed(raw).groupBy(*CLICKSTREAM.columns, unparseable_text)
    # collect_set drops nulls, but inside a struct a null timestamp string still counts as a distinct value.
    arrivals = F.collect_set(F.struct("time_text", "landed_on"))
    candidates = groups.agg(
        F.count("*").alias("copies"),
        F.size(F.array_distinct(arrivals["time_text"])).alias("spellings"),
        arrivals["landed_on"].alias("days"),
    ).filter("copies > 1 OR click_time IS NULL")

    by_day = candidates.select("*", F.posexplode("days").alias("position", "landed_on"))
    is_first_in_group = F.col("position") == 0
    click_stats = by_day.groupBy(CLICKSTREAM.columns).agg(
        F.sum(F.when(is_first_in_group, F.col("copies"))).alias("copies"),
        F.sum(F.when(is_first_in_group, F.col("spellings"))).alias("spellings"),
        F.size(F.collect_set("landed_on")).cast("bigint").alias("deliveries"),
        F.min("landed_on").alias("first_landed_on"),
        F.max("landed_on").alias("last_landed_on"),
    )
    return click_stats.filter("copies > 1")
