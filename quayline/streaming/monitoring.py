"""Streaming aggregates, persisted to tables that a dashboard can read at any time.

Spark maintains the running totals and emits those that changed. Upserting totals rather than increments makes batch
replays idempotent.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayline.datasets import CLICKSTREAM, TRANSACTIONS, Dataset
from quayline.functions.columns import any_of
from quayline.functions.times import is_invalid_time, utc_date, utc_hour
from quayline.functions.values import is_missing
from quayline.operators.joins import null_safe_anti_join
from quayline.runtime.alerts import log_row_warnings
from quayline.sinks.merge_table import MergeTable
from quayline.sources.rates import RateSnapshot
from quayline.streaming.job import StreamingJob
from quayline.streaming.publishing import deduplicate_transactions


class HourlyRevenueStream(StreamingJob):
    """Aggregates USD revenue by hour and currency. A transaction updates its event hour however late it arrives."""

    @cached_property
    def table(self) -> MergeTable:
        schema = "hour_start timestamp, currency string, txn_count bigint, usd_total double, largest_usd double"
        return MergeTable(
            self.spark,
            f"{self.root}/hourly_revenue",
            schema,
            F.year(utc_date("hour_start")),
        )

    def start(self, raw_df: DataFrame, rates: RateSnapshot) -> list[StreamingQuery]:
        transactions_df = deduplicate_transactions(raw_df, rates).filter(
            "txn_time IS NOT NULL"
        )
        totals_df = transactions_df.groupBy(
            utc_hour("txn_time").alias("hour_start"), "currency"
        ).agg(
            F.count("*").alias("txn_count"),
            F.sum("amount_in_usd").alias("usd_total"),
            F.max("amount_in_usd").alias("largest_usd"),
        )
        return [self._for_each_update(totals_df, "hourly_revenue", self._store)]

    def _store(self, totals_df: DataFrame) -> None:
        self.table.upsert(totals_df, ["hour_start", "currency"])

    def result(self) -> DataFrame:
        return self.table.read()


def _flag_row_defects(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    return raw_df.select(
        F.lit(dataset.name).alias("dataset"),
        "landed_on",
        any_of(is_missing(name, data_type) for name, data_type in dataset.fields).alias(
            "is_incomplete"
        ),
        is_invalid_time(dataset.time_column).alias("is_unreadable"),
    )


class QualityAlertStream(StreamingJob):
    """Counts incomplete rows and unparseable timestamps per delivery, and warns as soon as its ``alert`` becomes true.

    An alert fires on any unparseable timestamp, which would fail a strict load, or on too high a ratio of incomplete rows.
    """

    keys = ("dataset", "landed_on")

    @cached_property
    def table(self) -> MergeTable:
        count_fields = (
            "row_count bigint, incomplete_rows bigint, unreadable_times bigint"
        )
        schema = f"dataset string, landed_on date, {count_fields}, alert boolean"
        return MergeTable(self.spark, f"{self.root}/delivery_quality", schema)

    def start(
        self,
        transactions_df: DataFrame,
        clicks_df: DataFrame,
        max_incomplete: float = 0.25,
    ) -> list[StreamingQuery]:
        flagged_df = _flag_row_defects(transactions_df, TRANSACTIONS).union(
            _flag_row_defects(clicks_df, CLICKSTREAM)
        )
        counts_df = flagged_df.groupBy(*self.keys).agg(
            F.count("*").alias("row_count"),
            F.count_if("is_incomplete").alias("incomplete_rows"),
            F.count_if("is_unreadable").alias("unreadable_times"),
        )
        exceeds_threshold = F.col("incomplete_rows") > max_incomplete * F.col(
            "row_count"
        )
        quality_df = counts_df.withColumn(
            "alert", (F.col("unreadable_times") > 0) | exceeds_threshold
        )
        return [self._for_each_update(quality_df, "delivery_quality", self._store)]

    def _store(self, quality_df: DataFrame) -> None:
        log_row_warnings(
            null_safe_anti_join(
                quality_df.filter("alert"), self.table.read().filter("alert"), self.keys
            ),
            "Alert for {dataset} of {landed_on}: {incomplete_rows} of {row_count} rows are incomplete"
            " and {unreadable_times} have unreadable times",
        )
        self.table.upsert(quality_df, self.keys)

    def result(self) -> DataFrame:
        return self.table.read()
