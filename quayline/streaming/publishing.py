"""Streaming jobs that publish transactions, clicks and landed files as they arrive."""

from __future__ import annotations

from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayline.datasets import CLICKSTREAM, DATASETS, TRANSACTIONS, Dataset
from quayline.functions.times import SECONDS_PER_DAY, MICROS_PER_SECOND, end_of_day
from quayline.operators.cleaning import drop_local_duplicates, typed, union_batches
from quayline.operators.currency import RateTimeline, convert_currency
from quayline.operators.joins import null_safe_anti_join
from quayline.runtime.alerts import log
from quayline.runtime.filesystem import StateFile
from quayline.runtime.session import run_concurrently
from quayline.runtime.workspace import materialize, materialize_with_metrics
from quayline.sinks.day_store import CLICKS_ASIDE, DatePartitionedStore, published
from quayline.sinks.ledger import FileLedger
from quayline.sinks.merge_table import MergeTable
from quayline.sources.csv_files import CsvFiles
from quayline.sources.landed import report_rejected_files
from quayline.sources.rates import (
    VALID_RESPONSES_SCHEMA,
    RateSnapshot,
    validate_responses,
    get_latest_response_per_day,
    report_failed_responses,
)
from quayline.streaming.job import StreamingJob
from quayline.streaming.timeliness import (
    STATE_RETENTION_DAYS,
    deduplicate_on_time_rows,
    with_route,
)


def deduplicate_transactions(raw_df: DataFrame, rates: RateSnapshot) -> DataFrame:
    """Keep the first occurrence of each transaction in a stream and add ``amount_in_usd``.

    A payment must never be counted twice, however late a duplicate arrives, so there is no watermark: the state holds
    every distinct transaction.
    """
    # The state store compares keys bytewise. Adding zero normalizes -0.0 to 0.0.
    typed_df = typed(drop_local_duplicates(raw_df)).withColumn(
        "amount", F.col("amount") + 0.0
    )
    return convert_currency(typed_df.dropDuplicates(TRANSACTIONS.columns), rates)


class TransactionStream(StreamingJob):
    """Publishes cleaned, deduplicated transactions with USD amounts, partitioned by landing date."""

    def start(self, raw_df: DataFrame, rates: RateSnapshot) -> list[StreamingQuery]:
        deduped_df = deduplicate_transactions(raw_df, rates).withColumnRenamed(
            "landed_on", "ingest_date"
        )
        return [
            self._append_to(deduped_df, published(self.spark, self.root, TRANSACTIONS))
        ]

    def result(self) -> DataFrame:
        return published(self.spark, self.root, TRANSACTIONS).read().drop("ingest_date")


class ClickStream(StreamingJob):
    """Publishes deduplicated on-time clicks. Quarantines late, future and null-timestamp clicks, including duplicates.

    On-time clicks are also quarantined, as ``out_of_order``, if they are delivered after the deduplication state for
    their day has expired, since there is no longer a way to tell whether they were already published.
    """

    name = CLICKSTREAM.name

    @cached_property
    def aside(self) -> DatePartitionedStore:
        return DatePartitionedStore(
            self.spark, self.root, CLICKS_ASIDE, f"{CLICKSTREAM.schema}, route string"
        )

    def start(self, raw_df: DataFrame) -> list[StreamingQuery]:
        deduped_df = deduplicate_on_time_rows(raw_df, CLICKSTREAM).withColumn(
            "route", F.lit("first")
        )
        routed_df = deduped_df.unionByName(
            with_route(raw_df, CLICKSTREAM).select(deduped_df.columns)
        )
        return [
            self._for_each_batch(
                routed_df.withColumnRenamed("landed_on", "ingest_date"),
                self.name,
                self._route_batch,
            )
        ]

    def _route_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Route a batch to both outputs. It holds every raw row with its route, plus deduplicated rows tagged ``first``."""
        state = StateFile(self.spark, f"{self.root}/_state/{self.name}")
        max_micros = F.lit(state.load().get("newest_micros")).cast("bigint")
        click_micros = F.unix_micros("click_time")
        route = F.col("route")
        is_first = route == "first"
        is_on_time = route == "published"
        df, metrics = materialize_with_metrics(
            batch_df.filter(
                ~is_on_time
                | (
                    click_micros
                    <= max_micros
                    - STATE_RETENTION_DAYS * SECONDS_PER_DAY * MICROS_PER_SECOND
                )
            ),
            newest_micros=F.greatest(max_micros, F.max(F.when(is_first, click_micros))),
            doubtful=F.count_if(is_on_time),
        )
        quarantine_df = df.filter(~is_first & ~is_on_time)
        if metrics["doubtful"]:
            log.warning(
                "%s: %d clicks came out of order; those not published go aside",
                self.name,
                metrics["doubtful"],
            )
            dropped_df = null_safe_anti_join(
                df.filter(is_on_time), df.filter(is_first), CLICKSTREAM.columns
            )
            quarantine_df = quarantine_df.union(
                dropped_df.withColumn("route", F.lit("out_of_order"))
            )
        store = published(self.spark, self.root, CLICKSTREAM)
        load_id = f"{self.name}-{batch_id}"
        run_concurrently(
            self.spark,
            lambda: store.append_once(df.filter(is_first).drop("route"), load_id),
            lambda: self.aside.append_once(quarantine_df, load_id),
        )
        state.save({"newest_micros": metrics["newest_micros"]})

    def result(self) -> DataFrame:
        """Return the published and quarantined rows, each with its ``route``."""
        published_df = (
            published(self.spark, self.root, CLICKSTREAM)
            .read()
            .withColumn("route", F.lit("published"))
        )
        return published_df.unionByName(self.aside.read()).drop("ingest_date")


class LandedFileStream(StreamingJob):
    """Validates, cleans and publishes each CSV file independently, and records its status in the ledger.

    Published rows include their source ``file_path``.
    """

    name = "landed_files"

    def store(self, dataset: Dataset) -> DatePartitionedStore:
        return DatePartitionedStore(
            self.spark,
            self.root,
            dataset.name,
            f"{dataset.published_schema}, file_path string",
        )

    def start(self, files_df: DataFrame, rates: RateSnapshot) -> list[StreamingQuery]:
        return [
            self._for_each_batch(
                files_df, self.name, partial(self._load_batch, rates=rates)
            )
        ]

    def _load_batch(
        self, batch_df: DataFrame, batch_id: int, rates: RateSnapshot
    ) -> None:
        files = CsvFiles(batch_df)
        load_id = f"{self.name}-{batch_id}"

        def append_dataset(dataset: Dataset) -> None:
            converted_df = convert_currency(files.records(dataset).distinct(), rates)
            self.store(dataset).append_once(
                converted_df.withColumnRenamed("landed_on", "ingest_date"), load_id
            )

        def record_in_ledger() -> None:
            report_rejected_files(
                FileLedger(self.spark, self.root).record(files.verdicts(), load_id)
            )

        run_concurrently(
            self.spark,
            *(partial(append_dataset, dataset) for dataset in DATASETS),
            record_in_ledger,
        )

    def result(self) -> DataFrame:
        """Return each file in the ledger with its record count and published row count."""
        paths_df = union_batches(
            self.store(dataset).read().select("file_path") for dataset in DATASETS
        )
        counts_df = paths_df.groupBy("file_path").agg(F.count("*").alias("found"))
        files_df = (
            FileLedger(self.spark, self.root)
            .read()
            .join(counts_df, "file_path", "left")
        )
        return files_df.selectExpr(
            "file_path",
            "dataset",
            "landed_on AS ingest_date",
            "status = 'accepted' AS accepted",
            "if(status = 'accepted', record_count, 0) AS record_count",
            "coalesce(found, 0) AS published_rows",
        )


class LiveRateStream(StreamingJob):
    """Converts each transaction using the latest valid rates as of the end of its landing date.

    Responses and transactions share one query, so each batch stores its new rates before converting anything,
    and the stored rates survive restarts and rate service outages. A day's responses must arrive no later
    than its transactions.
    """

    name = "live_rates"

    @cached_property
    def closing_rates(self) -> MergeTable:
        return MergeTable(
            self.spark, f"{self.root}/closing_rates", VALID_RESPONSES_SCHEMA
        )

    @cached_property
    def store(self) -> DatePartitionedStore:
        schema = f"{TRANSACTIONS.schema}, response_id bigint, amount_in_usd double"
        return DatePartitionedStore(
            self.spark, self.root, "converted_transactions", schema, "landed_on"
        )

    def start(self, raw_df: DataFrame, responses_df: DataFrame) -> list[StreamingQuery]:
        # Sources are polled in this order, so a transaction is never read ahead of a response that arrived before it.
        return [
            self._for_each_batch(
                union_batches([raw_df, responses_df]), self.name, self._convert_batch
            )
        ]

    def _convert_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        validated_df = materialize(
            validate_responses(batch_df.filter("response_id IS NOT NULL"))
        )
        latest_df = get_latest_response_per_day(
            validated_df.filter("status = 'ok'")
            .drop("status")
            .union(self.closing_rates.read())
        )
        run_concurrently(
            self.spark,
            lambda: self.closing_rates.replace(latest_df),
            lambda: report_failed_responses(validated_df),
        )
        transactions_df = typed(
            batch_df.filter("response_id IS NULL").select(
                *TRANSACTIONS.columns, "landed_on"
            )
        )
        converted_df = RateTimeline(self.closing_rates.read()).convert(
            transactions_df, end_of_day("landed_on")
        )
        self.store.append_once(converted_df.drop("rate"), f"{self.name}-{batch_id}")

    def result(self) -> DataFrame:
        return self.store.read().select(
            *TRANSACTIONS.columns, "landed_on", "response_id", "amount_in_usd"
        )
