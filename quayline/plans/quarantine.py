"""Quarantine invalid transactions and publish them once they are repaired."""

from __future__ import annotations

import string
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.datasets import TRANSACTIONS
from quayline.errors import QuaylineError
from quayline.functions.times import utc_date
from quayline.operators.cleaning import typed, union_batches
from quayline.operators.currency import convert_currency
from quayline.operators.joins import null_safe_anti_join
from quayline.operators.quality import with_rejection_reasons
from quayline.plans.inputs import InputTables
from quayline.plans.merging import build_date_pushdown_filter
from quayline.plans.publishing import publish
from quayline.runtime.alerts import log, resolve_output_root
from quayline.runtime.session import run_concurrently
from quayline.runtime.workspace import (
    parse_dates_metric,
    distinct_dates_metric,
    materialize_with_metrics,
    observe_metrics,
    utc_today,
)
from quayline.sinks.day_store import QUARANTINE, DatePartitionedStore, published
from quayline.sources.rates import RateSnapshot

# Maps source column names to replacement expressions, which must keep the types of the raw schema.
Repair = Mapping[str, Column]


def _normalize_currency() -> Repair:
    return {
        "currency": F.translate(
            F.trim("currency"), string.ascii_lowercase, string.ascii_uppercase
        )
    }


REPAIRS: dict[str, Callable[[], Repair]] = {
    "tidy_currency": _normalize_currency,
    "none": dict,
}


def get_quarantine_store(spark: SparkSession, root: str) -> DatePartitionedStore:
    return DatePartitionedStore(
        spark, root, QUARANTINE, f"{TRANSACTIONS.raw_schema}, reasons array<string>"
    )


def quarantine_transactions(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    ingest_date: date | None = None,
) -> DataFrame:
    """Publish complete, convertible transactions and quarantine the rest in raw form with their rejection ``reasons``.

    Returns the ingest date's quarantined rows, read back from ``<root>/quarantined_transactions``.
    """
    inputs = InputTables(spark, data_dir)
    root, ingest_date = resolve_output_root(spark, root), ingest_date or utc_today()
    quarantine_store = get_quarantine_store(spark, root)
    validated_df = with_rejection_reasons(inputs.raw(TRANSACTIONS), inputs.rates)
    rejected_df, observation = observe_metrics(
        validated_df.filter("size(reasons) > 0"), rows=F.count("*")
    )
    publish_result, _ = run_concurrently(
        spark,
        lambda: publish(
            typed(validated_df.filter("size(reasons) = 0")),
            TRANSACTIONS,
            inputs.rates,
            root,
            ingest_date,
        ),
        lambda: quarantine_store.write_day(rejected_df, ingest_date),
    )
    log.info(
        "transactions: %d rows passed and %d were quarantined",
        publish_result.extracted,
        observation.get["rows"],
    )
    return quarantine_store.read([ingest_date]).drop("ingest_date")


def release_quarantine(
    spark: SparkSession,
    data_dir: str,
    root: str,
    repairs: Sequence[str] = ("tidy_currency",),
    ingest_date: date | None = None,
) -> DataFrame:
    """Repair the quarantined transactions and publish those that pass validation, using the current rates.

    ``tidy_currency`` trims and uppercases the currency code. With ``none``, rows pass only if a rate has since become
    available for their currency. Returns the quarantined and published row counts per currency.
    """
    if unknown_repairs := set(repairs) - set(REPAIRS):
        raise QuaylineError(
            f"There is no repair {min(unknown_repairs)!r}. Choose from {', '.join(REPAIRS)}."
        )
    repair_exprs = {
        column: expr for name in repairs for column, expr in REPAIRS[name]().items()
    }
    return release_repaired_rows(
        get_quarantine_store(spark, root),
        repair_exprs,
        InputTables(spark, data_dir).rates,
        ingest_date,
    )


def release_repaired_rows(
    quarantine_store: DatePartitionedStore,
    repair_exprs: Repair,
    rates: RateSnapshot,
    ingest_date: date | None = None,
) -> DataFrame:
    """Append rows that are valid after repair to the ``ingest_date`` partition, skipping any published before.

    Rows are removed from quarantine only after the append. If a run is interrupted between the two steps, a rerun
    skips them as already published. Invalid rows stay in raw form. Returns, per repaired currency, the quarantine's
    ``rows_before`` and ``rows_after``, and the ingest date's ``published_rows`` and ``usd_total``.
    """
    published_store = published(
        quarantine_store.spark, quarantine_store.root, TRANSACTIONS
    )
    ingest_date = ingest_date or utc_today()
    for store in (quarantine_store, published_store):
        store.repair()

    def repair_and_validate(df: DataFrame) -> DataFrame:
        repaired_df = df.select(
            *TRANSACTIONS.columns, F.struct("*").alias("delivered")
        ).withColumns(dict(repair_exprs))
        return with_rejection_reasons(repaired_df, rates).withColumn(
            "passes", F.size("reasons") == 0
        )

    is_valid = F.col("passes")
    validated_df, metrics = materialize_with_metrics(
        typed(repair_and_validate(quarantine_store.read())).select(
            *TRANSACTIONS.columns, "passes", "delivered.ingest_date"
        ),
        released=F.count_if(is_valid),
        remaining=F.count_if(~is_valid),
        days=distinct_dates_metric(F.when(is_valid, F.col("ingest_date"))),
        event_days=distinct_dates_metric(F.when(is_valid, utc_date("txn_time"))),
    )
    if affected_dates := parse_dates_metric(metrics["days"]):
        existing_df = published_store.read().filter(
            build_date_pushdown_filter(
                F.col("txn_time"), parse_dates_metric(metrics["event_days"])
            )
        )
        valid_df = validated_df.filter(is_valid).select(TRANSACTIONS.columns).distinct()
        new_df = null_safe_anti_join(valid_df, existing_df, TRANSACTIONS.columns)
        published_store.append(
            convert_currency(new_df, rates).withColumn(
                "ingest_date", F.lit(ingest_date)
            )
        )
        invalid_df = (
            repair_and_validate(quarantine_store.stored(affected_dates))
            .filter(~is_valid)
            .select("delivered.*")
        )
        quarantine_store.rewrite_days(
            affected_dates, invalid_df, quarantine_store.new_archive("released")
        )
    log.info(
        "transactions: %d rows were released and %d remain in quarantine",
        metrics["released"],
        metrics["remaining"],
    )

    remaining_df = quarantine_store.read().withColumns(dict(repair_exprs))
    summary_inputs = {
        "rows_before": validated_df,
        "rows_after": remaining_df,
        "published_rows": published_store.read([ingest_date]),
    }
    combined_df = union_batches(
        df.drop("txn_time").withColumn("part", F.lit(name))
        for name, df in summary_inputs.items()
    )
    count_exprs = (
        F.count_if(F.col("part") == name).alias(name) for name in summary_inputs
    )
    return (
        combined_df.groupBy("currency")
        .agg(*count_exprs, F.sum("amount_in_usd").alias("usd_total"))
        .filter("rows_before > 0")
    )
