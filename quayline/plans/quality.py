"""Data quality checks, reconciliation and monitoring for the raw data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayline.datasets import CLICKSTREAM, DATASETS, TRANSACTIONS, Dataset
from quayline.errors import ReconciliationError
from quayline.functions.times import utc_date
from quayline.operators import quality
from quayline.operators.cleaning import (
    count_duplicates,
    nan_to_null,
    typed,
    union_batches,
)
from quayline.plans.inputs import InputTables, union_per_dataset
from quayline.plans.publishing import publish
from quayline.runtime.alerts import resolve_output_root, log_row_warnings
from quayline.runtime.session import run_concurrently
from quayline.runtime.workspace import materialize, materialize_with_metrics, utc_today
from quayline.sinks.day_store import DatePartitionedStore, published

REQUIRED_CLICK_COLUMNS = tuple(CLICKSTREAM.columns)
METRICS_SCHEMA = (
    "dataset string, column_name string, row_count bigint, null_count bigint, blank_count bigint, "
    "invalid_count bigint, distinct_count bigint"
)


def check_missing(
    spark: SparkSession, data_dir: str, required: Sequence[str] = REQUIRED_CLICK_COLUMNS
) -> DataFrame:
    """Return cleaned clicks missing required values, listing the columns. Unparseable timestamps count as missing."""
    return quality.check_missing(
        InputTables(spark, data_dir).cleaned(CLICKSTREAM), required
    )


def compute_expected_totals(raw_df: DataFrame) -> DataFrame:
    """Compute control totals per currency: raw row count, raw amount, and expected duplicate counts by type."""
    raw_variants = typed(
        count_duplicates(nan_to_null(raw_df.select(TRANSACTIONS.columns)))
    )
    deduplicated_df = raw_variants.groupBy(TRANSACTIONS.columns).agg(
        F.sum("copies").alias("copies"), F.count("*").alias("spellings")
    )
    row_count = F.col("copies")
    variant_count = F.col("spellings")
    return deduplicated_df.groupBy("currency").agg(
        F.sum(row_count).alias("raw_rows"),
        F.sum(row_count - variant_count).alias("exact_copies"),
        F.sum(variant_count - 1).alias("time_copies"),
        F.sum(row_count * F.col("amount")).alias("raw_amount"),
    )


def reconcile(expected_totals: DataFrame, published_df: DataFrame) -> DataFrame:
    """Compare published rows with ``compute_expected_totals``, and raise if a currency's row counts do not balance."""
    combined_df = union_batches(
        [
            expected_totals,
            published_df.selectExpr(
                "currency", "amount", "amount_in_usd", "true AS is_published"
            ),
        ]
    )
    totals = combined_df.groupBy("currency").agg(
        *(
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("raw_rows", "exact_copies", "time_copies")
        ),
        F.count("is_published").alias("published_rows"),
        F.sum("raw_amount").alias("raw_amount"),
        F.sum("amount").alias("published_amount"),
        F.sum("amount_in_usd").alias("published_usd"),
    )
    is_unbalanced = F.expr("raw_rows <> exact_copies + time_copies + published_rows")
    totals, metrics = materialize_with_metrics(
        totals, unbalanced=F.count_if(is_unbalanced)
    )
    if metrics["unbalanced"]:
        log_row_warnings(
            totals.filter(is_unbalanced),
            "{currency}: {published_rows} of {raw_rows} raw rows were published",
        )
        raise ReconciliationError(
            f"The row counts of {metrics['unbalanced']} currencies do not balance."
        )
    return totals


def reconcile_transactions(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    ingest_date: date | None = None,
) -> DataFrame:
    """Publish the cleaned transactions and reconcile them per currency against control totals from the raw data."""
    inputs = InputTables(spark, data_dir)
    root, ingest_date = resolve_output_root(spark, root), ingest_date or utc_today()
    _, expected_totals = run_concurrently(
        spark,
        lambda: publish(
            inputs.typed(TRANSACTIONS), TRANSACTIONS, inputs.rates, root, ingest_date
        ),
        lambda: materialize(compute_expected_totals(inputs.raw(TRANSACTIONS))),
    )
    return reconcile(
        expected_totals, published(spark, root, TRANSACTIONS).read([ingest_date])
    )


def daily_quality_metrics(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Store null, blank, invalid and distinct counts per dataset, landing date and column, and return the table.

    A rerun overwrites only the date partitions that it covers.
    """
    inputs = InputTables(spark, data_dir)
    store = DatePartitionedStore(
        spark,
        resolve_output_root(spark, root),
        "quality_metrics",
        METRICS_SCHEMA,
        "landed_on",
    )
    metrics = union_per_dataset(
        lambda dataset: quality.delivery_metrics(
            inputs.raw(dataset), dataset, inputs.rates
        )
    )
    store.write_days(metrics)
    return store.read().select(metrics.columns)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of cleaned rows by days from event to first landing, to size the late-data allowance.

    The window runs over aggregated data, with one row per lag value.
    """
    inputs = InputTables(spark, data_dir)

    def compute_arrival_lags(dataset: Dataset) -> DataFrame:
        timestamped_df = inputs.first_landings(dataset).filter(
            F.isnotnull(dataset.time_column)
        )
        return timestamped_df.select(
            F.datediff("landed_on", utc_date(dataset.time_column)).alias("lag_days")
        )

    lag_counts = (
        union_per_dataset(compute_arrival_lags)
        .groupBy("dataset", "lag_days")
        .agg(F.count("*").alias("row_count"))
    )
    row_count_sum = F.sum("row_count")
    dataset_window = Window.partitionBy("dataset")
    return lag_counts.withColumn(
        "cumulative_share",
        row_count_sum.over(dataset_window.orderBy("lag_days"))
        / row_count_sum.over(dataset_window),
    )


def volume_alerts(
    spark: SparkSession, data_dir: str, low: float = 0.5, high: float = 1.5
) -> DataFrame:
    """Compare daily raw row counts with the preceding week's median, and warn on missing, low or high volumes."""
    inputs = InputTables(spark, data_dir)
    landing_dates = union_per_dataset(
        lambda dataset: inputs.raw(dataset).select("landed_on")
    )
    volumes = materialize(
        quality.check_daily_volumes(
            landing_dates, [dataset.name for dataset in DATASETS], low, high
        )
    )
    log_row_warnings(
        volumes.filter("status IN ('missing', 'low', 'high')"),
        "The {dataset} delivery of {landed_on} is {status}: {row_count} rows against a baseline of {baseline}",
    )
    return volumes
