"""Incremental loads and merges. Each is idempotent: a rerun, even after an interruption, adds no duplicates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.datasets import CLICKSTREAM, DATASETS, TRANSACTIONS, Dataset
from quayline.functions.columns import any_of
from quayline.functions.times import end_of_day, start_of_day, utc_date
from quayline.operators.cleaning import first_landings, typed
from quayline.operators.currency import convert_currency
from quayline.operators.joins import (
    with_join_hint,
    estimate_size_bytes,
    null_safe_anti_join,
)
from quayline.plans.inputs import InputTables, split_by_landing_date, union_per_dataset
from quayline.runtime.alerts import resolve_output_root
from quayline.runtime.session import run_concurrently
from quayline.runtime.workspace import (
    parse_dates_metric,
    distinct_dates_metric,
    materialize,
    materialize_with_metrics,
)
from quayline.sinks.day_store import DatePartitionedStore, published
from quayline.sinks.ledger import FileLedger, UnassignedRowStore
from quayline.sinks.merge_table import MergeTable
from quayline.sources.csv_files import CsvFiles
from quayline.sources.landed import report_rejected_files
from quayline.sources.rates import RateSnapshot

# Sort key for the versions of a transaction. The version with the greatest key is the latest.
VERSION_ORDER = ("landed_on", "txn_time", "amount", "currency", "user_id")

_MAX_TIME_RANGES = 8


def _get_covering_ranges(days: Sequence[date]) -> list[tuple[date, date]]:
    """Return at most ``_MAX_TIME_RANGES`` date ranges that cover the sorted ``days``, excluding the widest gaps."""
    if not days:
        return []
    gaps = sorted(
        nlargest(_MAX_TIME_RANGES - 1, pairwise(days), key=lambda gap: gap[1] - gap[0])
    )
    start_dates = [days[0], *(gap_end for _, gap_end in gaps)]
    end_dates = [*(gap_start for gap_start, _ in gaps), days[-1]]
    return list(zip(start_dates, end_dates, strict=True))


def build_date_pushdown_filter(time: Column, days: Sequence[date]) -> Column:
    """Build a predicate for Parquet row group pruning. It matches null timestamps, ``days`` and possibly other days."""
    time_ranges = (
        (start_of_day(F.lit(start)), end_of_day(F.lit(end)))
        for start, end in _get_covering_ranges(days)
    )
    return any_of(
        [time.isNull(), *(time.between(*time_range) for time_range in time_ranges)]
    )


class IncrementalLoad:
    """Loads CSV files that are not yet in the ledger and appends the rows that have not been published before.

    Rows are appended before their files are recorded in the ledger. If a run is interrupted between the two steps,
    the next run reads those files again and skips the rows that are already published.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.ledger = FileLedger(spark, root)

    def run(self, files: DataFrame, rates: RateSnapshot) -> None:
        new_files = files.select("file_path", "landed_on").join(
            self.ledger.read(), "file_path", "left_anti"
        )
        new_files, metrics = materialize_with_metrics(
            new_files,
            days=distinct_dates_metric("landed_on"),
            size_bytes=estimate_size_bytes(new_files),
        )
        if not (days := parse_dates_metric(metrics["days"])):
            return
        # Filter by landing date to avoid reading the content of old files.
        recent_files = files.filter(F.col("landed_on").isin(days))
        files_to_load = CsvFiles(
            recent_files.join(
                with_join_hint(new_files, metrics["size_bytes"]),
                "file_path",
                "left_semi",
            )
        )
        *_, validation_results = run_concurrently(
            self.spark,
            *(
                partial(self._append_new_rows, files_to_load, dataset, rates)
                for dataset in DATASETS
            ),
            partial(self._judge, files_to_load),
        )
        self.ledger.record(validation_results)

    def _judge(self, files: CsvFiles) -> DataFrame:
        validation_results = materialize(files.verdicts().select(*self.ledger.columns))
        report_rejected_files(validation_results)
        return validation_results

    def _append_new_rows(
        self, files: CsvFiles, dataset: Dataset, rates: RateSnapshot
    ) -> None:
        store = published(self.spark, self.root, dataset)
        incoming_df = first_landings(files.records(dataset).drop("file_path"))
        if store.days():
            # Duplicates share a timestamp, so only compare against stored rows with the same event dates.
            incoming_df, metrics = materialize_with_metrics(
                incoming_df, days=distinct_dates_metric(utc_date(dataset.time_column))
            )
            existing_df = store.read().filter(
                build_date_pushdown_filter(
                    F.col(dataset.time_column), parse_dates_metric(metrics["days"])
                )
            )
            incoming_df = null_safe_anti_join(incoming_df, existing_df, dataset.columns)
        output_df = convert_currency(incoming_df, rates).withColumnRenamed(
            "landed_on", "ingest_date"
        )
        store.append(output_df, sort_by=dataset.time_column)

    def summary(self) -> DataFrame:
        """Return the counts of accepted files, their records and new rows per dataset and ingest date."""
        group_keys = ["dataset", "ingest_date"]
        accepted_files = (
            self.ledger.read()
            .filter("status = 'accepted'")
            .withColumnRenamed("landed_on", "ingest_date")
        )
        file_totals = accepted_files.groupBy(group_keys).agg(
            F.count("*").alias("file_count"),
            F.sum("record_count").alias("record_count"),
        )
        published_df = union_per_dataset(
            lambda dataset: published(self.spark, self.root, dataset)
            .read()
            .select("ingest_date")
        )
        return file_totals.join(
            published_df.groupBy(group_keys).agg(F.count("*").alias("new_rows")),
            group_keys,
            "left",
        ).fillna(0, "new_rows")


def incremental_load(
    spark: SparkSession, data_dir: str, root: str | None = None, runs: int = 3
) -> DataFrame:
    """Incrementally load the landed CSV files in batches of whole days, and return a summary per ingest date."""
    inputs = InputTables(spark, data_dir)
    loader = IncrementalLoad(spark, resolve_output_root(spark, root))
    rates, file_batches = run_concurrently(
        spark,
        lambda: inputs.rates,
        lambda: split_by_landing_date(inputs.table("csv_files"), runs),
    )
    for files in file_batches:
        loader.run(files, rates)
    return loader.summary()


class LatestTransactions:
    """A table holding the latest version of each transaction, partitioned by the week that version landed.

    A merge scans the IDs of the whole table, but rewrites only the partitions that gain or may lose a row.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        schema = f"{TRANSACTIONS.published_schema}, landed_on date"
        self.table = MergeTable(
            spark, f"{root}/latest_transactions", schema, F.trunc("landed_on", "week")
        )
        self.without_id = UnassignedRowStore(
            spark, f"{root}/transactions_without_id", TRANSACTIONS
        )

    def merge(self, raw_df: DataFrame, rates: RateSnapshot) -> None:
        """Upsert transactions by ``txn_id``. Rows with a null ID are stored separately."""
        typed_df = typed(raw_df)
        run_concurrently(
            self.spark,
            lambda: self._merge_versions(typed_df.filter("txn_id IS NOT NULL"), rates),
            lambda: self.without_id.add(typed_df.filter("txn_id IS NULL")),
        )

    def _merge_versions(self, versions: DataFrame, rates: RateSnapshot) -> None:
        matched_df = self.table.read().join(
            versions.select("txn_id").distinct(), "txn_id", "left_semi"
        )
        affected_partitions = self.table.partitions_of(
            versions.select("landed_on").union(matched_df.select("landed_on"))
        )
        candidates = convert_currency(versions, rates).unionByName(
            self.table.read(affected_partitions)
        )
        latest_df = candidates.groupBy("txn_id").agg(
            F.max(F.struct(*VERSION_ORDER, "amount_in_usd")).alias("latest")
        )
        self.table.replace(latest_df.select("txn_id", "latest.*"), affected_partitions)


def upsert_transactions(
    spark: SparkSession, data_dir: str, root: str | None = None, batches: int = 3
) -> DataFrame:
    """Upsert the raw transactions in batches into the table of latest versions, and return that table."""
    inputs = InputTables(spark, data_dir)
    target = LatestTransactions(spark, resolve_output_root(spark, root))
    rates, raw_batches = run_concurrently(
        spark,
        lambda: inputs.rates,
        lambda: split_by_landing_date(inputs.raw(TRANSACTIONS), batches),
    )
    for batch_df in raw_batches:
        target.merge(batch_df, rates)
    return target.table.read()


class ClicksByDay:
    """A table of cleaned clicks, partitioned by UTC event date, with the date each click first landed."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.store = DatePartitionedStore(
            spark,
            root,
            "clicks_by_day",
            f"{CLICKSTREAM.schema}, landed_on date",
            "click_date",
        )
        self.without_time = UnassignedRowStore(
            spark, f"{root}/clicks_without_time", CLICKSTREAM
        )

    def merge(self, raw_df: DataFrame) -> None:
        """Append clicks that are not stored yet. Only their date partitions are read, and no file is rewritten."""
        incoming_df = first_landings(typed(raw_df)).withColumn(
            "click_date", utc_date("click_time")
        )
        clicks, metrics = materialize_with_metrics(
            incoming_df, days=distinct_dates_metric("click_date")
        )
        existing_clicks = self.store.read(parse_dates_metric(metrics["days"]))
        new_clicks = null_safe_anti_join(
            clicks.filter("click_date IS NOT NULL"),
            existing_clicks,
            CLICKSTREAM.columns,
        )
        run_concurrently(
            self.spark,
            lambda: self.store.append(new_clicks),
            lambda: self.without_time.add(
                clicks.filter("click_date IS NULL").drop("click_date")
            ),
        )

    def summary(self) -> DataFrame:
        """Return the click count, late-arriving click count and latest landing date per event date."""
        clicks_by_date = self.store.read().groupBy("click_date")
        return clicks_by_date.agg(
            F.count("*").alias("click_count"),
            F.count_if(F.expr("landed_on > click_date")).alias("late_count"),
            F.max("landed_on").alias("last_added_on"),
        )


def merge_late_clicks(
    spark: SparkSession, data_dir: str, root: str | None = None, batches: int = 3
) -> DataFrame:
    """Merge the raw clicks in landing order into the store partitioned by event date, and return its summary."""
    target = ClicksByDay(spark, resolve_output_root(spark, root))
    for batch_df in split_by_landing_date(
        InputTables(spark, data_dir).raw(CLICKSTREAM), batches
    ):
        target.merge(batch_df)
    return target.summary()
