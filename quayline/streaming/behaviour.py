"""Streaming jobs that track user behaviour over time. They count deduplicated, on-time rows with a non-null user ID."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayline.datasets import CLICKSTREAM, TRANSACTIONS
from quayline.functions.times import is_within_seconds
from quayline.operators.cleaning import union_batches
from quayline.operators.sequences import count_recent, assign_visit_ids
from quayline.runtime.workspace import materialize
from quayline.streaming.backlog import BacklogJob
from quayline.streaming.job import EVERY_MINUTE


class VisitStream(BacklogJob):
    """Sessionizes each user's clicks into visits, which end after ``gap_minutes`` of inactivity.

    A visit is written as soon as no on-time click can extend it. Until then it is carried over as merged segments.
    """

    name = "visits"
    datasets = (CLICKSTREAM,)
    carried_schema = "user_id bigint, session_id string, first_click timestamp, last_click timestamp, clicks bigint"
    result_schema = "user_id bigint, started_at timestamp, ended_at timestamp, click_count bigint, session_count bigint"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        trigger: Mapping[str, Any] = EVERY_MINUTE,
        gap_minutes: int = 30,
    ):
        super().__init__(spark, root, trigger)
        self.gap_seconds = 60 * gap_minutes

    def start(self, raw_df: DataFrame) -> list[StreamingQuery]:
        return self._follow(raw_df)

    def _settle(self, df: DataFrame, cutoff: Column) -> tuple[DataFrame, DataFrame]:
        segments_df = materialize(self._pieces(df))
        is_open = is_within_seconds("ended_at", cutoff, self.gap_seconds)
        return self._visits(segments_df.filter(~is_open)), segments_df.filter(is_open)

    def _results(self, df: DataFrame) -> DataFrame:
        return self._visits(self._pieces(df))

    def _pieces(self, clicks_df: DataFrame) -> DataFrame:
        segments_df = clicks_df.selectExpr(
            "*", "click_time AS first_click", "click_time AS last_click", "1L AS clicks"
        )
        return assign_visit_ids(
            union_batches([segments_df, self.carried.read()]), self.gap_seconds
        )

    @staticmethod
    def _visits(segments_df: DataFrame) -> DataFrame:
        by_visit = segments_df.groupBy("user_id", "started_at", "ended_at")
        return by_visit.agg(
            F.sum("clicks").alias("click_count"),
            F.count_distinct("session_id").alias("session_count"),
        )


class ClicksBeforePurchaseStream(BacklogJob):
    """Counts the user's clicks in the ``within_minutes`` lookback window of each transaction.

    Either stream may run ahead. A day's transactions are written once both streams have advanced past it, and its last
    clicks are carried over for the next day's first transactions.
    """

    name = "clicks_before_purchase"
    datasets = (TRANSACTIONS, CLICKSTREAM)
    carried_schema = "user_id bigint, click_time timestamp"
    result_schema = f"{TRANSACTIONS.schema}, click_count bigint, first_click timestamp, last_click timestamp"

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        trigger: Mapping[str, Any] = EVERY_MINUTE,
        within_minutes: int = 30,
    ):
        super().__init__(spark, root, trigger)
        self.within_seconds = 60 * within_minutes

    def start(
        self, transactions_df: DataFrame, clicks_df: DataFrame
    ) -> list[StreamingQuery]:
        return self._follow(transactions_df, clicks_df)

    def _settle(self, df: DataFrame, cutoff: Column) -> tuple[DataFrame, DataFrame]:
        return self._results(df), self._clicks(df).filter(
            is_within_seconds("click_time", cutoff, self.within_seconds)
        )

    def _results(self, df: DataFrame) -> DataFrame:
        transactions_df = df.filter("txn_time IS NOT NULL").select(TRANSACTIONS.columns)
        counts_df = count_recent(
            transactions_df,
            self._clicks(df),
            ["user_id"],
            "txn_time",
            "click_time",
            self.within_seconds,
        )
        return counts_df.toDF(
            *TRANSACTIONS.columns, "click_count", "first_click", "last_click"
        )

    def _clicks(self, df: DataFrame) -> DataFrame:
        return (
            df.filter("click_time IS NOT NULL")
            .select("user_id", "click_time")
            .union(self.carried.read())
        )
