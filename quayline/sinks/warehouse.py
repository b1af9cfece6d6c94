"""Export a published dataset to a warehouse table through a Spark catalog."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from urllib.parse import quote

from pyspark.sql import DataFrame

from quayline.errors import ReconciliationError
from quayline.runtime.alerts import log
from quayline.runtime.filesystem import StateFile
from quayline.runtime.session import (
    create_empty_df,
    settings,
    create_small_df,
    run_concurrently,
)
from quayline.sinks.day_store import DatePartitionedStore
from quayline.sinks.parquet import PARQUET_SETTINGS

_WRITE_SETTINGS = {
    **PARQUET_SETTINGS,
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


class WarehouseTable:
    """A table that mirrors a store. Each ingest-day partition is either fully overwritten or left unchanged."""

    def __init__(self, store: DatePartitionedStore, table: str):
        self.spark = store.spark
        self.store = store
        self.table = table
        self._state = StateFile(
            store.spark, f"{store.root}/_state/warehouse/{quote(table, safe='')}"
        )

    def sync(self, remove_absent: bool = False) -> DataFrame:
        """Load the days that are new or whose files changed since the last export, and reconcile the row counts.

        Days are marked as exported only after the counts match, so the next sync retries a failed export. Days missing
        from the store, such as expired ones, are ``only_in_warehouse``, or ``removed`` with ``remove_absent``.
        """
        exported = (
            self._state.load() if self.spark.catalog.tableExists(self.table) else {}
        )
        file_stats, source_counts = run_concurrently(
            self.spark, self.store.file_sizes().collect, self.store.row_counts
        )
        fingerprints = {
            row[self.store.day_column]: row.fingerprint for row in file_stats
        }
        changed = [
            day
            for day, fingerprint in fingerprints.items()
            if exported.get(day.isoformat()) != fingerprint
        ]
        self._load(
            [day for day in changed if source_counts[day]],
            emptied=[day for day in changed if not source_counts[day]],
        )

        target_counts = self._row_counts()
        absent_days = sorted(target_counts.keys() - source_counts.keys())
        if absent_days and remove_absent:
            self._load([], emptied=absent_days)
            target_counts = self._row_counts()
        elif absent_days:
            log.warning(
                "%s has %d days that are not in %s",
                self.table,
                len(absent_days),
                self.store.path,
            )
        if mismatched_days := [
            day
            for day, count in source_counts.items()
            if target_counts.get(day, 0) != count
        ]:
            self._state.save({})
            raise ReconciliationError(
                f"{len(mismatched_days)} days of {self.table} differ from {self.store.path}."
            )
        self._state.save(
            {day.isoformat(): fingerprint for day, fingerprint in fingerprints.items()}
        )
        outcomes = {
            day: "loaded" if day in changed else "unchanged" for day in source_counts
        }
        outcomes |= dict.fromkeys(
            absent_days, "removed" if remove_absent else "only_in_warehouse"
        )
        return create_small_df(
            self.spark,
            [
                (day, outcome, source_counts.get(day, 0), target_counts.get(day, 0))
                for day, outcome in outcomes.items()
            ],
            f"{self.store.day_column} date, outcome string, published_rows bigint, warehouse_rows bigint",
        )

    def _row_counts(self) -> dict[date, int]:
        return dict(
            self.spark.table(self.table)
            .groupBy(self.store.day_column)
            .count()
            .collect()
        )

    def _load(self, days: Sequence[date], emptied: Sequence[date]) -> None:
        day_column = self.store.day_column
        schema = f"{self.store.schema}, {day_column} date"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.table} ({schema}) PARTITIONED BY ({day_column})"
        )
        if days:
            with settings(self.spark, _WRITE_SETTINGS):
                self.store.read(days).write.insertInto(self.table, overwrite=True)
        # Dynamic partition overwrite only affects days that have rows, so clear empty days explicitly.
        for day in emptied:
            statement = f"INSERT OVERWRITE {self.table} PARTITION ({day_column} = DATE'{day}') SELECT * FROM {{nothing}}"
            self.spark.sql(
                statement, nothing=create_empty_df(self.spark, self.store.schema)
            )
