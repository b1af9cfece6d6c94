"""Run a streaming job by name, reading each input table's directory as a file stream."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from quayline.errors import QuaylineError
from quayline.plans.inputs import InputTables
from quayline.sources.tables import stream_table, table_path
from quayline.streaming.behaviour import ClicksBeforePurchaseStream, VisitStream
from quayline.streaming.job import AVAILABLE_NOW, StreamingJob
from quayline.streaming.monitoring import HourlyRevenueStream, QualityAlertStream
from quayline.streaming.publishing import (
    ClickStream,
    LandedFileStream,
    LiveRateStream,
    TransactionStream,
)


@dataclass(frozen=True)
class StreamSpec:
    """A job class and the inputs to its ``start``: one stream per table, optionally followed by the current rates."""

    job: type[StreamingJob]
    tables: Sequence[str]
    needs_rates: bool = False


STREAMS = {
    "transactions": StreamSpec(
        TransactionStream, ["raw_transactions"], needs_rates=True
    ),
    "clickstream": StreamSpec(ClickStream, ["raw_clickstream"]),
    "landed_files": StreamSpec(LandedFileStream, ["csv_files"], needs_rates=True),
    "live_rates": StreamSpec(LiveRateStream, ["raw_transactions", "rate_responses"]),
    "hourly_revenue": StreamSpec(
        HourlyRevenueStream, ["raw_transactions"], needs_rates=True
    ),
    "quality_alerts": StreamSpec(
        QualityAlertStream, ["raw_transactions", "raw_clickstream"]
    ),
    "visits": StreamSpec(VisitStream, ["raw_clickstream"]),
    "clicks_before_purchase": StreamSpec(
        ClicksBeforePurchaseStream, ["raw_transactions", "raw_clickstream"]
    ),
}


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    active_queries = list(queries)
    try:
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()


def run_stream(
    spark: SparkSession,
    data_dir: str,
    root: str,
    name: str,
    keep_running: bool = False,
    batch_bytes: int | None = None,
) -> DataFrame:
    """Run a streaming job on the files added since its last run on ``root``, and return its result so far.

    The job stops once it has caught up, unless ``keep_running`` is set. ``batch_bytes`` limits the input size per batch.
    """
    if name not in STREAMS:
        raise QuaylineError(
            f"There is no stream {name!r}. Choose from {', '.join(STREAMS)}."
        )
    spec = STREAMS[name]
    rates = [InputTables(spark, data_dir).rates] if spec.needs_rates else []
    sources = (
        stream_table(spark, table_path(data_dir, table), table, batch_bytes)
        for table in spec.tables
    )
    job = (
        spec.job(spark, root) if keep_running else spec.job(spark, root, AVAILABLE_NOW)
    )
    await_all(job.start(*sources, *rates))
    return job.result()
