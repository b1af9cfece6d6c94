"""Append-only tables: the ledger of processed files and the store of unassigned rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayline.datasets import Dataset
from quayline.operators.cleaning import first_landings
from quayline.operators.joins import null_safe_anti_join
from quayline.runtime.filesystem import FileSystem
from quayline.runtime.session import create_empty_df
from quayline.runtime.workspace import new_run_id
from quayline.sinks.parquet import rebalance, write_parquet


def _read_parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    if not FileSystem(spark, path).exists(path):
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)


class FileLedger:
    """Persistent log of every file processed under a root, with its status and record count."""

    schema = "file_path string, dataset string, landed_on date, status string, record_count bigint"
    columns = ("file_path", "dataset", "landed_on", "status", "record_count")

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.path = f"{root}/_logs/files"

    def read(self) -> DataFrame:
        return _read_parquet_or_empty(self.spark, self.path, self.schema)

    def record(self, file_statuses: DataFrame, run_id: str | None = None) -> DataFrame:
        """Record file statuses and return the stored entries. Idempotent for a given ``run_id``."""
        path = f"{self.path}/run_id={run_id or new_run_id()}"
        write_parquet(rebalance(file_statuses.select(*self.columns)), path, "overwrite")
        return _read_parquet_or_empty(self.spark, path, self.schema)


class UnassignedRowStore:
    """Deduplicated store of a dataset's typed rows that a job cannot assign, each with its first landing date."""

    def __init__(self, spark: SparkSession, path: str, dataset: Dataset):
        self.spark = spark
        self.path = path
        self.dataset = dataset

    def read(self) -> DataFrame:
        return _read_parquet_or_empty(
            self.spark, self.path, f"{self.dataset.schema}, landed_on date"
        )

    def add(self, df: DataFrame) -> None:
        write_parquet(
            null_safe_anti_join(first_landings(df), self.read(), self.dataset.columns),
            self.path,
            "append",
        )
