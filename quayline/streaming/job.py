"""Trigger, checkpoint and configuration handling shared by all streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quayline.runtime.session import settings
from quayline.sinks.day_store import DatePartitionedStore

EVERY_MINUTE = {"processingTime": "1 minute"}
AVAILABLE_NOW = {"availableNow": True}

# State is stored off-heap in RocksDB with changelog checkpointing, so it can far exceed executor memory.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}


class StreamingJob(ABC):
    """Base class for streaming jobs. ``trigger`` holds the keyword arguments for ``DataStreamWriter.trigger``."""

    def __init__(
        self, spark: SparkSession, root: str, trigger: Mapping[str, Any] = EVERY_MINUTE
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.trigger = trigger

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's output so far."""

    def _start(self, writer: DataStreamWriter, name: str) -> StreamingQuery:
        """Start a query. Settings already on the session take precedence over the defaults."""
        defaults = {
            **_STATE_SETTINGS,
            "spark.sql.shuffle.partitions": str(
                self.spark.sparkContext.defaultParallelism
            ),
        }
        config = {
            key: self.spark.conf.get(key, value) for key, value in defaults.items()
        }
        with settings(self.spark, config):
            return writer.trigger(**self.trigger).start(
                checkpointLocation=f"{self.root}/_checkpoints/{name}"
            )

    def _append_to(self, df: DataFrame, store: DatePartitionedStore) -> StreamingQuery:
        """Append each micro-batch to a store exactly once.

        Spark's file sink would write one file per task and day, and its metadata log would prevent later compaction.
        """

        def append_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not store.append_once(batch_df, f"{store.name}-{batch_id}"):
                # Force evaluation, because streaming state only advances when the batch is computed.
                batch_df.write.format("noop").mode("append").save()

        return self._for_each_batch(df, store.name, append_batch)

    def _for_each_batch(
        self, df: DataFrame, name: str, handler: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call ``handler`` on each micro-batch. It must be idempotent, as a restart may replay the last batch."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Streaming may disable adaptive query execution, which the handler needs to split large partitions.
            with settings(
                batch_df.sparkSession, {"spark.sql.adaptive.enabled": "true"}
            ):
                handler(batch_df, batch_id)

        return self._start(df.writeStream.foreachBatch(process_batch), name)

    def _for_each_update(
        self, totals_df: DataFrame, name: str, handler: Callable[[DataFrame], None]
    ) -> StreamingQuery:
        """Call ``handler`` on the aggregates updated by each micro-batch. It must be idempotent."""

        def process_updates(updates_df: DataFrame, _batch_id: int) -> None:
            # Without caching, every action on the updates would reload and recommit the state.
            updates_df.persist()
            try:
                handler(updates_df)
            finally:
                updates_df.unpersist()

        return self._start(
            totals_df.writeStream.outputMode("update").foreachBatch(process_updates),
            name,
        )
