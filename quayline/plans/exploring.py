"""Exploratory profiling, previews and sampling of the input datasets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.datasets import CLICKSTREAM, DATASETS, TRANSACTIONS, Dataset
from quayline.operators import profiling
from quayline.operators.cleaning import union_batches
from quayline.operators.sketches import sample_by_key
from quayline.plans.inputs import InputTables, run_per_dataset
from quayline.runtime.alerts import resolve_output_root
from quayline.sinks.parquet import write_parquet
from quayline.sources.landed import is_readable, report_rejected_files
from quayline.sources.workbooks import Workbooks


def profile_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the type and missing values of each raw column, with its dataset's row count and duplicate count.

    Use ``preview_dataset`` to see sample rows.
    """
    return InputTables(spark, data_dir).report_on_sources(profiling.profile)


def preview_dataset(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Return five raw rows of a dataset to accompany its profile."""
    return profiling.preview(InputTables(spark, data_dir).source(dataset))


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the stored type of each raw column and how many of its values parse as numbers and as timestamps."""
    return InputTables(spark, data_dir).report_on_sources(profiling.type_profile)


def null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each raw column. Unlike the full profile, this shuffles no rows."""
    return InputTables(spark, data_dir).report_on_sources(profiling.null_counts)


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the exact duplicate rows in each raw dataset."""
    return InputTables(spark, data_dir).report_on_sources(profiling.duplicate_count)


def record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each dataset after cleaning."""
    inputs = InputTables(spark, data_dir)
    return union_batches(
        profiling.record_count(inputs.cleaned(dataset), dataset.name)
        for dataset in DATASETS
    )


def preview(
    spark: SparkSession, data_dir: str, rows: int = profiling.PREVIEW_ROWS
) -> DataFrame:
    """Return a deterministic preview of the earliest cleaned clicks."""
    clicks = InputTables(spark, data_dir).typed(CLICKSTREAM).drop("landed_on")
    return profiling.preview_distinct(clicks, ["click_time"], rows)


def profile_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each readable workbook's headers, cell types, missing values and duplicates, and report unreadable ones.

    Use ``preview_workbook`` to see sample records.
    """
    workbooks = Workbooks(InputTables(spark, data_dir).table("workbook_files"))
    report_rejected_files(workbooks.verdicts().filter(~is_readable()))
    return workbooks.profile()


def preview_workbook(spark: SparkSession, data_dir: str, file_path: str) -> DataFrame:
    """Return the first five records of a workbook to accompany its profile. No other workbook is decoded."""
    workbook_df = (
        InputTables(spark, data_dir)
        .table("workbook_files")
        .filter(F.col("file_path") == file_path)
    )
    return Workbooks(workbook_df).preview(file_path)


def sample_users(
    spark: SparkSession,
    data_dir: str,
    root: str | None = None,
    fraction: float = 0.1,
    seed: int = 0,
) -> DataFrame:
    """Write all cleaned rows for a deterministic sample of users to ``<root>/<dataset>`` and return counts per user.

    Users are sampled by a hash of their ID and the seed, so both datasets select the same users without a join, and
    the filter is applied at the scan, before any shuffle.
    """
    inputs = InputTables(spark, data_dir)
    root = resolve_output_root(spark, root)

    def write_sample(dataset: Dataset) -> DataFrame:
        path = f"{root}/{dataset.name}"
        write_parquet(
            sample_by_key(inputs.cleaned(dataset), "user_id", fraction, seed), path
        )
        return spark.read.schema(dataset.schema).parquet(path).select("user_id")

    by_user = run_per_dataset(spark, write_sample).groupBy("user_id")
    return by_user.agg(
        F.count_if(F.col("dataset") == TRANSACTIONS.name).alias("txn_count"),
        F.count_if(F.col("dataset") == CLICKSTREAM.name).alias("click_count"),
    )
