"""Streaming jobs that buffer pending rows in a table and finalize them by event date.

Spark's session windows and stream-stream joins keep all of a user's state in one task, and the join emits every pair,
so skew from a shared account would stall them. Here a micro-batch only appends its rows to their event-date partitions.
Once no on-time row can arrive for a day, it is deduplicated and finalized once, using the time-bucketed batch operators.
"""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Mapping
from datetime import date, timedelta
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayline.datasets import Dataset
from quayline.functions.times import start_of_day, utc_date
from quayline.operators.cleaning import union_batches
from quayline.runtime.alerts import log
from quayline.runtime.filesystem import StateFile
from quayline.runtime.workspace import (
    parse_dates_metric,
    distinct_dates_metric,
    observe_metrics,
)
from quayline.sinks.day_store import DatePartitionedStore
from quayline.sinks.merge_table import MergeTable
from quayline.streaming.job import EVERY_MINUTE, StreamingJob
from quayline.streaming.timeliness import (
    MAX_LATE_DAYS,
    SENTINEL_DATE,
    filter_on_time_rows,
)


class BacklogJob(StreamingJob):
    """Buffers each batch's on-time rows with a non-null user ID and appends finalized results to ``<root>/<name>``.

    ``backlog`` holds the rows of days that are still open. ``carried`` holds the small carry-over state that later days
    need from finalized ones, and is committed together with the first open day. Every step is idempotent on restart.
    """

    name: str
    datasets: tuple[Dataset, ...]
    carried_schema: str
    result_schema: str

    def __init__(
        self, spark: SparkSession, root: str, trigger: Mapping[str, Any] = EVERY_MINUTE
    ):
        super().__init__(spark, root, trigger)
        fields = dict(field for dataset in self.datasets for field in dataset.fields)
        schema = ", ".join(
            f"{column} {data_type}" for column, data_type in fields.items()
        )
        self._stacked = Dataset(
            self.name,
            (("dataset", "string"), *fields.items()),
            self.datasets[0].time_column,
        )
        self.backlog = DatePartitionedStore(
            spark, root, f"{self.name}_backlog", schema, "open_day"
        )
        self.carried = MergeTable(
            spark, f"{self.root}/_state/{self.name}/carried", self.carried_schema
        )
        self.store = DatePartitionedStore(
            spark, root, self.name, self.result_schema, "settled_on"
        )
        self._progress = StateFile(spark, f"{self.root}/_state/{self.name}/progress")

    def result(self) -> DataFrame:
        """Return the finalized results plus provisional results for the open days."""
        provisional_df = self._results(
            self._distinct_rows(self._first_open_day(), date.max)
        )
        return self.store.read().drop("settled_on").unionByName(provisional_df)

    def _follow(self, *streams: DataFrame) -> list[StreamingQuery]:
        """Start one query over the union of the raw streams, so each batch has the new rows of all ``datasets``."""
        raw_df = union_batches(
            stream.select(
                F.lit(dataset.name).alias("dataset"), *dataset.columns, "landed_on"
            )
            for dataset, stream in zip(self.datasets, streams, strict=True)
        )
        return [self._for_each_batch(raw_df, self.name, self._take_in)]

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        first_open_day = self._first_open_day()
        landing_dates = self._add_to_backlog(batch_df, batch_id, first_open_day)
        latest_dates = self._days_reached(landing_dates, batch_id)
        cutoff = min(latest_dates) - timedelta(MAX_LATE_DAYS)
        if cutoff > first_open_day:
            final_df, carryover_df = self._settle(
                self._distinct_rows(first_open_day, cutoff), start_of_day(F.lit(cutoff))
            )
            self.store.append_once(
                final_df.withColumn("settled_on", F.lit(max(latest_dates))),
                f"{self.name}-{batch_id}",
            )
            self.carried.replace(
                carryover_df, note={"first_open_day": cutoff.isoformat()}
            )
        self.backlog.archive(
            [day for day in self.backlog.days() if day < cutoff], "settled"
        )

    def _add_to_backlog(
        self, batch_df: DataFrame, batch_id: int, first_open_day: date
    ) -> dict[str, list[date]]:
        """Append a batch's on-time rows and return all landing dates of each dataset present in the batch.

        Both happen in one pass. Filters are not pushed down to a batch's scans, so each extra action would reread it all.
        """
        date_metrics = {
            dataset.name: distinct_dates_metric(
                F.when(F.col("dataset") == dataset.name, F.col("landed_on"))
            )
            for dataset in self.datasets
        }
        # Task retries do not change a set of dates, so it is safe to observe before the shuffle.
        observed_df, observation = observe_metrics(batch_df, **date_metrics)
        if self.backlog.append_once(
            self._dated(observed_df, first_open_day), f"{self.name}-{batch_id}"
        ):
            metrics = observation.get
        else:
            metrics = batch_df.select(
                *(metric.alias(name) for name, metric in date_metrics.items())
            ).first()
        return {
            name: parse_dates_metric(metrics[name])
            for name in date_metrics
            if metrics[name]
        }

    def _dated(self, batch_df: DataFrame, first_open_day: date) -> DataFrame:
        """Keep on-time rows with a user ID and add ``open_day``. A shared time column lets one filter cover all datasets."""
        time_cols = {dataset.time_column: dataset.name for dataset in self.datasets}
        shared_col = self._stacked.time_column
        df = filter_on_time_rows(
            batch_df.filter(F.isnotnull("user_id")).withColumn(
                shared_col, F.coalesce(*time_cols)
            ),
            self._stacked,
        )
        restored_cols = {
            column: F.when(F.col("dataset") == name, F.col(shared_col))
            for column, name in time_cols.items()
        }
        # An out-of-order row whose event date is already finalized is assigned to the first open day.
        open_day = F.greatest(utc_date(shared_col), F.lit(first_open_day))
        return (
            df.withColumn("open_day", open_day)
            .withColumns(restored_cols)
            .drop("dataset", "landed_on")
        )

    def _days_reached(
        self, landing_dates: Mapping[str, list[date]], batch_id: int
    ) -> list[date]:
        """Update and return the latest landing date of each stream. Log a warning for out-of-order dates."""
        progress = self._progress.load() or {
            "days": {
                dataset.name: SENTINEL_DATE.isoformat() for dataset in self.datasets
            }
        }
        latest_dates = {
            dataset: date.fromisoformat(day)
            for dataset, day in progress["days"].items()
        }
        if progress.get("batch_id") != batch_id:
            for name, dates in landing_dates.items():
                min_date, max_date = min(dates), max(dates)
                if min_date < latest_dates[name]:
                    log.warning(
                        "%s: %s came after %s, so settled results may miss it",
                        name,
                        min_date,
                        latest_dates[name],
                    )
                latest_dates[name] = max(latest_dates[name], max_date)
            iso_dates = {name: day.isoformat() for name, day in latest_dates.items()}
            self._progress.save({"batch_id": batch_id, "days": iso_dates})
        return list(latest_dates.values())

    def _first_open_day(self) -> date:
        return date.fromisoformat(
            self.carried.note.get("first_open_day", SENTINEL_DATE.isoformat())
        )

    def _distinct_rows(self, start_date: date, cutoff: date) -> DataFrame:
        """Read the backlog in ``[start_date, cutoff)``, deduplicating each dataset separately to allow column pruning."""
        df = self.backlog.read_range(start_date, cutoff - timedelta(1))
        return union_batches(
            df.filter(F.isnotnull(dataset.time_column))
            .select(dataset.columns)
            .distinct()
            for dataset in self.datasets
        )

    @abstractmethod
    def _settle(self, df: DataFrame, cutoff: Column) -> tuple[DataFrame, DataFrame]:
        """Return the finalized results and the carry-over state, given all pending rows before the cutoff."""

    @abstractmethod
    def _results(self, df: DataFrame) -> DataFrame:
        """Compute results from these rows and the carry-over state, assuming no more rows arrive."""
