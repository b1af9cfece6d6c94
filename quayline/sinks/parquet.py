"""Helpers for writing Parquet files that other tools interpret correctly."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from quayline.runtime.session import settings

# Spark's default, INT96, carries neither the UTC flag nor statistics for skipping row groups.
PARQUET_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}

# By default Parquet checks the page size at most every 100 rows, which is too infrequent when a row holds a file.
LARGE_VALUE_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "1",
}


def write_parquet(
    df: DataFrame,
    path: str,
    mode: str = "errorifexists",
    partition_by: Sequence[str] = (),
    options: Mapping[str, str] | None = None,
) -> None:
    """Write ``df`` without repartitioning. A partitioned overwrite replaces only the partitions present in ``df``."""
    writer = df.write.mode(mode).partitionBy(*partition_by).options(**options or {})
    with settings(df.sparkSession, PARQUET_SETTINGS):
        writer.option(
            "partitionOverwriteMode", "dynamic" if partition_by else "static"
        ).parquet(path)


def rebalance(df: DataFrame, *columns: str) -> DataFrame:
    """Cluster rows by the given columns so that each task does not write a small file to every partition.

    Unlike ``repartition``, this lets adaptive query execution split a skewed partition across multiple tasks.
    """
    return df.hint("rebalance", *columns)
