"""Parquet datasets with one folder per day: ``<root>/<name>/ingest_date=YYYY-MM-DD/``."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.datasets import Dataset
from quayline.errors import ReconciliationError, StorageError
from quayline.runtime.filesystem import FileSystem, StateFile
from quayline.runtime.session import create_empty_df, create_small_df, with_settings
from quayline.runtime.workspace import new_run_id, observe_metrics, utc_today
from quayline.sinks.parquet import rebalance, write_parquet

# Stores for unpublished rows, located alongside the published datasets.
QUARANTINE = "quarantined_transactions"
CLICKS_ASIDE = "clickstream_aside"

# Each task keeps one file open per date to avoid a sort. Beyond this limit, it sorts the remaining rows.
_CONCURRENT_WRITER_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "16"}


class DatePartitionedStore:
    """A Parquet dataset whose partition date is stored only in the path. Concurrent writers are not supported."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        name: str,
        schema: str,
        day_column: str = "ingest_date",
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.name = name
        self.schema = schema
        self.day_column = day_column
        self.path = f"{self.root}/{name}"
        self.files = FileSystem(spark, self.root)

    def under(self, root: str) -> DatePartitionedStore:
        """Return a store with the same name, schema and partition column under another root."""
        return DatePartitionedStore(
            self.spark, root, self.name, self.schema, self.day_column
        )

    def new_staging(self, reason: str) -> DatePartitionedStore:
        """Return a new store for staging partitions."""
        return self.under(f"{self.root}/_staging/{reason}-{new_run_id()}")

    def new_archive(self, reason: str) -> DatePartitionedStore:
        """Return a new store for archiving partitions removed from this one."""
        return self.under(f"{self.root}/_archive/{reason}-{new_run_id()}")

    def day_path(self, day: date) -> str:
        return f"{self.path}/{self.day_column}={day.isoformat()}"

    def days(self) -> list[date]:
        """List the dates that have a partition directory, oldest first."""
        prefix = f"{self.day_column}="
        names = self.files.children(self.path)
        return [
            date.fromisoformat(name.removeprefix(prefix))
            for name in names
            if name.startswith(prefix)
        ]

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read rows with their partition column. If ``days`` is given, files in other partitions are not listed."""
        schema = f"{self.schema}, {self.day_column} date"
        paths = list(
            filter(
                self.files.exists,
                [self.path] if days is None else map(self.day_path, days),
            )
        )
        if not paths:
            return create_empty_df(self.spark, schema)
        return (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )

    def stored(self, days: Iterable[date]) -> DataFrame:
        """Read the given partitions, which must contain files, with schema merging enabled."""
        return self.spark.read.options(basePath=self.path, mergeSchema=True).parquet(
            *map(self.day_path, days)
        )

    def read_range(self, start_date: date, end_date: date) -> DataFrame:
        """Read the partitions from ``start_date`` to ``end_date``, inclusive."""
        return self.read(day for day in self.days() if start_date <= day <= end_date)

    def row_counts(self, days: Iterable[date] | None = None) -> dict[date, int]:
        """Return the row count for each given date, defaulting to all existing partitions."""
        days = self.days() if days is None else list(days)
        counts_by_day = dict(self.read(days).groupBy(self.day_column).count().collect())
        return {day: counts_by_day.get(day, 0) for day in days}

    def counts(self, **metrics: Column) -> DataFrame:
        """Return ``row_count`` and any additional count metrics per partition. Empty partitions report zeros."""
        metrics = {"row_count": F.count("*"), **metrics}
        counts_df = (
            self.read()
            .groupBy(self.day_column)
            .agg(*(metric.alias(name) for name, metric in metrics.items()))
        )
        partitions_df = create_small_df(
            self.spark, zip(self.days()), f"{self.day_column} date"
        )
        return partitions_df.join(counts_df, self.day_column, "left").fillna(0)

    def file_sizes(self) -> DataFrame:
        """Return each partition's ``file_count``, ``size_bytes`` and ``fingerprint``, using only the file listing."""
        if self.days():
            listing = self.spark.read.format("binaryFile").load(self.path)
        else:
            listing = create_empty_df(
                self.spark, f"{self.day_column} date, path string, length bigint"
            )
        return listing.groupBy(
            F.col(self.day_column).cast("date").alias(self.day_column)
        ).agg(
            F.count("*").alias("file_count"),
            F.sum("length").alias("size_bytes"),
            F.bit_xor(F.xxhash64("path", "length")).alias("fingerprint"),
        )

    def write_day(self, df: DataFrame, day: date | None = None) -> None:
        """Overwrite one partition (default: today in UTC), even if ``df`` is empty. Other partitions are unaffected.

        New rows are written to staging first. Existing files stay in place until the staged row count is verified,
        and are then archived.
        """
        day = day or utc_today()
        staged = self.new_staging("day")
        output_df, observation = observe_metrics(
            df.drop(self.day_column), rows=F.count("*")
        )
        write_parquet(output_df, staged.day_path(day))
        self.repair()
        if self.files.exists(self.day_path(day)):
            staged._expect_rows(observation.get["rows"])
            self.exchange(staged, self.new_archive("replaced"))
        else:
            self.files.move(staged.day_path(day), self.day_path(day))

    def rewrite_days(
        self,
        days: Sequence[date],
        df: DataFrame,
        archive: DatePartitionedStore,
        is_gathered: bool = False,
    ) -> None:
        """Like ``write_day`` for multiple partitions, which ``df`` may read from. Those without rows are emptied."""
        staged = self.new_staging("days")
        staged._expect_rows(staged.write_days(df, is_gathered))
        for day in set(days) - set(staged.days()):
            self.files.make_folder(staged.day_path(day))
        self.exchange(staged, archive)

    def write_days(self, df: DataFrame, is_gathered: bool = False) -> int:
        """Overwrite the partitions present in ``df`` in a single job and return the number of rows written.

        Set ``is_gathered`` to skip rebalancing when ``df`` is already clustered by date, i.e. it was read from a
        store and has not been shuffled since.
        """
        output_df = (
            with_settings(df, _CONCURRENT_WRITER_SETTINGS)
            if is_gathered
            else rebalance(df, self.day_column)
        )
        output_df, observation = observe_metrics(output_df, rows=F.count("*"))
        write_parquet(output_df, self.path, "overwrite", [self.day_column])
        return observation.get["rows"]

    def append(self, df: DataFrame, sort_by: str | None = None) -> None:
        """Append rows to their partitions. Sorting lets later reads skip row groups on the ``sort_by`` column."""
        output_df = rebalance(df, self.day_column)
        if sort_by:
            output_df = output_df.sortWithinPartitions(self.day_column, sort_by)
        write_parquet(output_df, self.path, "append", [self.day_column])

    def append_once(self, df: DataFrame, load_id: str) -> bool:
        """Append rows idempotently: retrying with the same ``load_id``, even after a crash, adds them only once.

        Rows are written to staging and then moved into place. A retry reuses the staged output and moves any
        remaining files. Returns whether this call evaluated ``df``.
        """
        staged = self.under(f"{self.root}/_staging/{load_id}")
        marker = f"{staged.path}/_WRITTEN"
        is_new = not self.files.exists(marker)
        if is_new:
            staged.write_days(df)
            self.files.write_bytes(marker, b"")
        for day in staged.days():
            self.files.move_into(staged.day_path(day), self.day_path(day))
        return is_new

    def archive(self, days: Iterable[date], reason: str) -> DatePartitionedStore:
        """Move the given partitions, unchanged, to a new archive store and return that store."""
        archive = self.new_archive(reason)
        for day in days:
            if self.files.exists(self.day_path(day)):
                self.files.move(self.day_path(day), archive.day_path(day))
        return archive

    def exchange(
        self, staged: DatePartitionedStore, archive: DatePartitionedStore
    ) -> None:
        """Swap in the staged partitions and archive the ones they replace.

        Each swap takes two renames. A journal entry written first lets ``repair`` recover from a crash between them.
        """
        self.repair()
        journal = self._exchange_note()
        journal.save({"staged": staged.root, "archive": archive.root})
        for day in staged.days():
            if self.files.exists(self.day_path(day)):
                self.files.move(self.day_path(day), archive.day_path(day))
            self.files.move(staged.day_path(day), self.day_path(day))
        journal.save({})

    def repair(self) -> None:
        """Recover from an interrupted ``exchange`` by moving in staged partitions whose old files were archived."""
        journal = self._exchange_note()
        if not (roots := journal.load()):
            return
        staged = self.under(roots["staged"])
        archive = self.under(roots["archive"])
        for day in set(staged.days()) & set(archive.days()):
            if self.files.exists(self.day_path(day)):
                raise StorageError(
                    f"{day} was written anew while its earlier rows waited in {staged.day_path(day)}."
                )
            self.files.move(staged.day_path(day), self.day_path(day))
        journal.save({})

    def _exchange_note(self) -> StateFile:
        return StateFile(self.spark, f"{self.root}/_state/exchange/{self.name}")

    def _expect_rows(self, expected: int) -> None:
        if (actual := self.read().count()) != expected:
            raise ReconciliationError(
                f"{expected} rows were written to {self.path}, but {actual} were read back."
            )


def published(spark: SparkSession, root: str, dataset: Dataset) -> DatePartitionedStore:
    """Return the store that holds a dataset's published, cleaned rows."""
    return DatePartitionedStore(spark, root, dataset.name, dataset.published_schema)


def write_partition(
    df: DataFrame, root: str, dataset: str, ingest_date: date | None = None
) -> None:
    """Publish any DataFrame as one ``ingest_date`` partition of a dataset, replacing the partition if it exists."""
    DatePartitionedStore(
        df.sparkSession, root, dataset, df.drop("ingest_date").schema.toDDL()
    ).write_day(df, ingest_date)
