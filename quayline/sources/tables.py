"""The input tables of the daily load. Schemas are declared, so opening a table reads no data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from quayline.datasets import CLICKSTREAM, TRANSACTIONS
from quayline.runtime.session import read_with_settings

FILES_SCHEMA = "file_path string, dataset string, landed_on date, content binary"
FILE_TABLES = {"csv": "csv_files", "xlsb": "workbook_files"}

SCHEMAS = {
    "raw_transactions": TRANSACTIONS.raw_schema,
    "raw_clickstream": CLICKSTREAM.raw_schema,
    "rate_responses": "response_id bigint, fetched_at timestamp, http_status int, body string",
    "csv_files": FILES_SCHEMA,
    "workbook_files": FILES_SCHEMA,
    "input_manifest": "file_path string, file_format string, dataset string, due_on date",
}

# Spark reads batches of 4,096 rows by default, regardless of size, and each row of a file table holds an entire file.
_SMALL_BATCH_SETTINGS = {"spark.sql.parquet.columnarReaderBatchSize": "8"}


def table_path(data_dir: str, table: str) -> str:
    """Return the table's path, which may be a file or a directory of files."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    path = table_path(data_dir, table)
    return _read_with_table_settings(
        spark, table, lambda session: session.read.schema(SCHEMAS[table]).parquet(path)
    )


def stream_table(
    spark: SparkSession, folder: str, table: str, batch_bytes: int | None = None
) -> DataFrame:
    """Stream a table's Parquet files from a directory as they arrive, oldest file first."""
    options = {"recursiveFileLookup": True} | (
        {} if batch_bytes is None else {"maxBytesPerTrigger": batch_bytes}
    )
    return _read_with_table_settings(
        spark,
        table,
        lambda session: session.readStream.load(
            folder, "parquet", SCHEMAS[table], **options
        ),
    )


def _read_with_table_settings(
    spark: SparkSession, table: str, read: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    return (
        read_with_settings(spark, _SMALL_BATCH_SETTINGS, read)
        if table in FILE_TABLES.values()
        else read(spark)
    )
