"""Multi-day batch loads and backfills.

A delivery is the set of a dataset's raw rows that share a ``landed_on`` date, which becomes its ingest date. Each
delivery is deduplicated independently, so duplicates across landing dates are retained. Dates are processed as keys
within one Spark job rather than in a per-day loop.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.datasets import DATASETS, TRANSACTIONS, Dataset
from quayline.errors import ReconciliationError
from quayline.functions.times import end_of_day, is_invalid_time
from quayline.operators.cleaning import typed
from quayline.operators.currency import convert_currency
from quayline.plans.inputs import (
    InputTables,
    get_landing_dates,
    union_per_dataset,
    run_per_dataset,
)
from quayline.runtime.alerts import (
    append_log,
    log,
    resolve_output_root,
    log_row_warnings,
)
from quayline.runtime.filesystem import StateFile
from quayline.runtime.session import create_small_df, run_concurrently
from quayline.sinks.day_store import published
from quayline.sources.rates import RateSnapshot


def clean_deliveries(raw_df: DataFrame, rates: RateSnapshot | None = None) -> DataFrame:
    """Clean and deduplicate each delivery independently, renaming ``landed_on`` to ``ingest_date``."""
    deduplicated = (
        typed(raw_df).distinct().withColumnRenamed("landed_on", "ingest_date")
    )
    return deduplicated if rates is None else convert_currency(deduplicated, rates)


def publish_deliveries(
    raw_df: DataFrame, dataset: Dataset, rates: RateSnapshot | None, root: str
) -> int:
    """Overwrite the ingest date partition of each delivery in ``raw_df`` and return the number of rows written."""
    return published(raw_df.sparkSession, root, dataset).write_days(
        clean_deliveries(raw_df, rates)
    )


def _filter_by_landing_dates(raw_df: DataFrame, days: Sequence[date]) -> DataFrame:
    return raw_df.filter(F.col("landed_on").isin(list(days)))


class ResumableLoad:
    """A multi-delivery load that can be interrupted at any point and resumed on the same ``root``.

    The state file records which attempt wrote each finished delivery. It also pins the first attempt's exchange rates
    until the load completes. Deliveries that arrive after completion start a new load with the then-current rates.
    Deliveries are written in batches of ``days_per_step`` and checkpointed only after each write, so an interruption
    loses at most one batch, and any partial output is overwritten on retry.
    """

    def __init__(self, inputs: InputTables, root: str, days_per_step: int = 64):
        self.inputs = inputs
        self.root = root
        self.days_per_step = days_per_step
        self._state = StateFile(inputs.spark, f"{root}/_state/resumable_load")

    def run(self) -> None:
        """Make one attempt to load all pending deliveries."""
        state = self._state.load() or {"attempt": 0, "rates": None, "finished": {}}
        state["rates"] = state["rates"] or asdict(self.inputs.rates)
        state["attempt"] += 1
        self._state.save(state)
        rates = RateSnapshot(**state["rates"])
        for dataset in DATASETS:
            finished = state["finished"].setdefault(dataset.name, {})
            pending = [
                day
                for day in get_landing_dates(self.inputs.raw(dataset))
                if day.isoformat() not in finished
            ]
            log.info(
                "%s: %d deliveries are finished and %d are pending",
                dataset.name,
                len(finished),
                len(pending),
            )
            for start in range(0, len(pending), self.days_per_step):
                days = pending[start : start + self.days_per_step]
                self.write(dataset, days, rates)
                finished.update({day.isoformat(): state["attempt"] for day in days})
                self._state.save(state)
        self._state.save(state | {"rates": None})

    def write(
        self, dataset: Dataset, days: Sequence[date], rates: RateSnapshot
    ) -> None:
        """Publish one batch of deliveries."""
        publish_deliveries(
            _filter_by_landing_dates(self.inputs.raw(dataset), days),
            dataset,
            rates,
            self.root,
        )

    def summary(self) -> DataFrame:
        """Return each output partition's row count and USD total, with the attempt that completed it, if any."""
        spark = self.inputs.spark

        def compute_daily_totals(dataset: Dataset) -> DataFrame:
            usd_amount = (
                F.col("amount_in_usd")
                if dataset.has_amounts
                else F.lit(None).cast("double")
            )
            by_date = published(spark, self.root, dataset).read().groupBy("ingest_date")
            return by_date.agg(
                F.count("*").alias("row_count"), F.sum(usd_amount).alias("usd_total")
            )

        finished = [
            (name, date.fromisoformat(day), attempt)
            for name, days in self._state.load().get("finished", {}).items()
            for day, attempt in days.items()
        ]
        attempts = create_small_df(
            spark, finished, "dataset string, ingest_date date, attempt int"
        )
        return union_per_dataset(compute_daily_totals).join(
            attempts, ["dataset", "ingest_date"], "left"
        )


def resume_etl(spark: SparkSession, data_dir: str, root: str) -> DataFrame:
    """Load every delivery that earlier attempts on ``root`` have not finished, and summarize the output."""
    load = ResumableLoad(InputTables(spark, data_dir), root)
    load.run()
    return load.summary()


@dataclass(frozen=True)
class _StrictDeliveryResult:
    """Row counts and publish status for one delivery in a strict load."""

    delivered: int
    unreadable_times: int
    cleaned: int | None
    is_published: bool

    def stages(self) -> Iterator[tuple[str, int | None, str, str | None]]:
        """Yield the name, row count, status and error of each stage."""
        yield "read", self.delivered, "ok", None
        if self.unreadable_times:
            yield "utc", None, "failed", f"Unreadable time text in {self.unreadable_times} rows"
            yield "deduplicated", None, "skipped", None
            yield "published", None, "skipped", None
            return
        yield "utc", self.delivered, "ok", None
        yield "deduplicated", self.cleaned, "ok", None
        if self.is_published:
            yield "published", self.cleaned, "ok", None
        else:
            yield "published", None, "failed", "No rate response is ok"


def _run_strict_load(
    raw_df: DataFrame, dataset: Dataset, rates: RateSnapshot | None, root: str
) -> DataFrame:
    """Publish the valid deliveries and return the stage log. Only per-day counts are collected to the driver."""
    store = published(raw_df.sparkSession, root, dataset)
    daily_counts = (
        raw_df.groupBy("landed_on")
        .agg(F.count("*"), F.count_if(is_invalid_time(dataset.time_column)))
        .collect()
    )
    valid_days = [day for day, _, invalid_count in daily_counts if not invalid_count]

    can_publish = rates is not None or not dataset.has_amounts
    if can_publish:
        written_count = publish_deliveries(
            _filter_by_landing_dates(raw_df, valid_days), dataset, rates, root
        )
        cleaned_counts = store.row_counts(valid_days)
        if sum(cleaned_counts.values()) != written_count:
            raise ReconciliationError(
                f"{written_count} rows were written, but {sum(cleaned_counts.values())} were read back."
            )
    else:
        cleaned_counts = dict(
            clean_deliveries(_filter_by_landing_dates(raw_df, valid_days))
            .groupBy("ingest_date")
            .count()
            .collect()
        )
    store.archive(
        [
            day
            for day, _, invalid_count in daily_counts
            if invalid_count or not can_publish
        ],
        "failed",
    )

    log_entries = [
        (day, *stage)
        for day, raw_count, invalid_count in daily_counts
        for stage in _StrictDeliveryResult(
            raw_count, invalid_count, cleaned_counts.get(day), can_publish
        ).stages()
    ]
    schema = (
        "ingest_date date, stage string, row_count bigint, status string, error string"
    )
    return create_small_df(raw_df.sparkSession, log_entries, schema)


def stage_counts(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Load each delivery in strict mode and log the count, status and error of its four stages to ``_logs/stages``.

    A delivery fails if any timestamp is unparseable or required exchange rates are unavailable. A failed delivery has
    no published files afterwards and does not block the others. The timestamp column is validated first, so deliveries
    with invalid timestamps are never shuffled.
    """
    inputs = InputTables(spark, data_dir)
    root = resolve_output_root(spark, root)

    def run_load(dataset: Dataset) -> DataFrame:
        return _run_strict_load(
            inputs.raw(dataset),
            dataset,
            inputs.rates_if_any() if dataset.has_amounts else None,
            root,
        )

    stage_log = append_log(run_per_dataset(spark, run_load), root, "stages")
    log_row_warnings(
        stage_log.filter("status = 'failed'"),
        "{dataset} of {ingest_date} failed at stage {stage}: {error}",
    )
    return stage_log


def backfill_transactions(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Rebuild each transactions partition with the exchange rates as of its ingest date, and return the rows.

    ``_logs/backfill_rates`` records the response used for each date. Dates before the first valid response are
    skipped with a warning.
    """
    inputs = InputTables(spark, data_dir)
    root = resolve_output_root(spark, root)
    raw_df = inputs.raw(TRANSACTIONS)
    timeline = inputs.rate_timeline()
    store = published(spark, root, TRANSACTIONS)
    as_of_time = end_of_day("ingest_date")

    def rebuild_partitions() -> None:
        converted = timeline.convert(clean_deliveries(raw_df), as_of_time)
        store.write_days(
            converted.filter("response_id IS NOT NULL").drop("response_id", "rate")
        )

    def log_rate_responses() -> None:
        daily_responses = timeline.with_response(
            raw_df.selectExpr("landed_on AS ingest_date").distinct(), as_of_time
        )
        skipped = append_log(daily_responses, root, "backfill_rates").filter(
            "response_id IS NULL"
        )
        log_row_warnings(
            skipped, "Ingest day {ingest_date} is skipped: no rates were known by then"
        )

    run_concurrently(spark, rebuild_partitions, log_rate_responses)
    return store.read().select("ingest_date", *TRANSACTIONS.published_columns)
