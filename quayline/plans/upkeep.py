"""Maintenance jobs for published datasets: date range reads, compaction, retention and warehouse export.

No job here deletes data. Files removed from a dataset are archived under ``<root>/_archive``.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.datasets import CLICKSTREAM, TRANSACTIONS, Dataset
from quayline.plans.inputs import labelled, run_per_dataset
from quayline.runtime.alerts import append_log, log
from quayline.runtime.session import create_small_df
from quayline.runtime.workspace import utc_today
from quayline.sinks.compaction import TARGET_FILE_BYTES, Compaction
from quayline.sinks.day_store import published
from quayline.sinks.warehouse import WarehouseTable


def read_published_range(
    spark: SparkSession, root: str, last: date | None = None, days: int = 7
) -> DataFrame:
    """Return transaction totals per ingest date and currency for the ``days`` days ending on ``last``.

    ``last`` defaults to the latest published date. Files in other partitions are neither listed nor read.
    """
    store = published(spark, root, TRANSACTIONS)
    last = last or max(store.days(), default=utc_today())
    grouped = store.read_range(last - timedelta(days - 1), last).groupBy(
        "ingest_date", "currency"
    )
    return grouped.agg(
        F.count("*").alias("txn_count"),
        F.sum("amount_in_usd").alias("usd_total"),
        F.min("txn_time").alias("earliest_txn"),
    )


def compact_partitions(
    spark: SparkSession,
    root: str,
    dataset: Dataset = CLICKSTREAM,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Compact a published dataset and return each partition's final row count and before/after file counts."""
    store = published(spark, root, dataset)
    before = create_small_df(
        spark,
        Compaction(store, target_bytes).run().items(),
        "ingest_date date, files_before bigint",
    )
    after = store.file_sizes().selectExpr("ingest_date", "file_count AS files_after")
    session_metrics = (
        {"session_count": F.count_distinct("session_id")}
        if "session_id" in dataset.columns
        else {}
    )
    return (
        store.counts(**session_metrics)
        .join(before, "ingest_date")
        .join(after, "ingest_date")
    )


def expire_partitions(
    spark: SparkSession, root: str, today: date | None = None, retention_days: int = 30
) -> DataFrame:
    """Archive partitions older than the last ``retention_days`` days (including ``today``) in both published datasets.

    Expired partitions are logged to ``_logs/expired_days`` before they are moved. Returns each partition's
    ``outcome`` and its row counts before and after.
    """
    if retention_days < 1:
        raise ValueError(f"At least one day must be kept, not {retention_days}")
    cutoff_date = (today or utc_today()) - timedelta(retention_days - 1)

    def expire_dataset(dataset: Dataset) -> DataFrame:
        store = published(spark, root, dataset)
        before = store.row_counts()
        if expired := {
            day: count for day, count in before.items() if day < cutoff_date
        }:
            log_entries = create_small_df(
                spark, expired.items(), "ingest_date date, row_count bigint"
            )
            append_log(labelled(log_entries, dataset), root, "expired_days")
            archive = store.archive(expired, "expired")
            log.info(
                "%s: %d expired days are in %s",
                dataset.name,
                len(expired),
                archive.path,
            )
        after = store.row_counts()
        rows = [
            (day, "expired" if day in expired else "kept", count, after.get(day, 0))
            for day, count in before.items()
        ]
        return create_small_df(
            spark,
            rows,
            "ingest_date date, outcome string, rows_before bigint, rows_after bigint",
        )

    return run_per_dataset(spark, expire_dataset)


def export_to_warehouse(
    spark: SparkSession, root: str, namespace: str, remove_absent: bool = False
) -> DataFrame:
    """Sync the datasets under ``root`` to the ``<namespace>.transactions`` and ``<namespace>.clickstream`` tables.

    The namespace may be in any catalog configured in the session. Returns source and target row counts per ingest
    date and whether it was ``loaded`` or ``unchanged``. A date that is no longer published is reported as
    ``only_in_warehouse``, or ``removed`` from the warehouse if ``remove_absent`` is set.
    """

    def export_dataset(dataset: Dataset) -> DataFrame:
        return WarehouseTable(
            published(spark, root, dataset), f"{namespace}.{dataset.name}"
        ).sync(remove_absent)

    return run_per_dataset(spark, export_dataset)
