"""Daily load without a landing zone: read export files from a path and fetch rates directly from the service."""

from __future__ import annotations

import time
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.datasets import DATASETS, Dataset
from quayline.errors import StorageError
from quayline.functions.values import parse_as
from quayline.operators.cleaning import typed, union_batches
from quayline.plans.inputs import InputTables
from quayline.plans.publishing import checked_rates, load_dataset, log_run
from quayline.runtime.alerts import report_findings, resolve_output_root
from quayline.runtime.filesystem import FileSystem
from quayline.runtime.session import create_small_df, run_concurrently
from quayline.runtime.workspace import utc_today
from quayline.sinks.parquet import write_parquet
from quayline.sources import landed
from quayline.sources.csv_reader import CSV_SUFFIXES, CsvExports
from quayline.sources.folders import MAX_CONTENT_BYTES, Folder
from quayline.sources.rate_service import request_rates
from quayline.sources.rates import validate_responses, report_failed_responses
from quayline.sources.tables import SCHEMAS, table_path
from quayline.sources.workbooks import Workbooks


def fetch_rates(
    spark: SparkSession, data_dir: str, url: str, timeout_seconds: float = 30
) -> DataFrame:
    """Fetch the current USD rates, append the response to the ``rate_responses`` table and return its status.

    Failed requests are also stored, and a warning is logged. Loads then fall back to the latest valid rates.
    """
    response = (time.time_ns(), datetime.now(UTC), *request_rates(url, timeout_seconds))
    responses = create_small_df(spark, [response], SCHEMAS["rate_responses"])
    write_parquet(responses, table_path(data_dir, "rate_responses"), "append")
    validated = validate_responses(responses)
    report_failed_responses(validated)
    return validated.drop("rates")


def _open_csv_exports(folder: Folder, dataset: str | None = None) -> CsvExports:
    return CsvExports(folder, folder.exports(dataset, CSV_SUFFIXES))


def _open_workbooks(folder: Folder, dataset: str | None = None) -> Workbooks:
    # Truncate workbooks too large for one binary value. The result is not a valid archive and is rejected as malformed.
    bytes_to_read = F.when(
        F.col("size_bytes") <= MAX_CONTENT_BYTES, F.col("size_bytes")
    ).otherwise(1)
    return Workbooks(
        folder.read(
            folder.exports(dataset, ".xlsb").withColumn("size_bytes", bytes_to_read)
        )
    )


def _report_and_check_accepted(
    validation_results: DataFrame, skipped_files: DataFrame, root: str
) -> bool:
    """Report rejected files, skipped files and dropped columns, and return whether any file was accepted."""
    accepted_files = validation_results.filter(landed.is_accepted())
    extra_columns = accepted_files.select(
        "file_path", F.array_except("names", landed.source_columns()).alias("columns")
    )
    message = "The undocumented columns {columns} of {file_path} are not published"
    is_empty, *_ = run_concurrently(
        validation_results.sparkSession,
        accepted_files.isEmpty,
        lambda: landed.report_rejected_files(validation_results, root),
        lambda: report_findings(
            skipped_files,
            "File {file_path} is passed over for its name",
            root,
            "passed_over_files",
        ),
        lambda: report_findings(
            extra_columns.filter(F.size("columns") > 0),
            message,
            root,
            "dropped_columns",
        ),
    )
    return not is_empty


def _read_export(
    spark: SparkSession, export_dir: str, root: str, strict: bool, dataset: Dataset
) -> DataFrame | None:
    """Read typed records from a dataset's CSV and XLSB exports, or return None if no export is usable."""
    fs, dfs = FileSystem(spark, export_dir), []
    if paths := list(
        filter(
            fs.exists,
            (f"{export_dir}/{dataset.name}{suffix}" for suffix in CSV_SUFFIXES),
        )
    ):
        csv_exports = _open_csv_exports(folder := Folder(spark, paths), dataset.name)
        if _report_and_check_accepted(
            csv_exports.verdicts(), folder.others(*CSV_SUFFIXES), root
        ):
            parsed_columns = {
                name: parse_as(name, data_type)
                for name, data_type in dataset.fields
                if name != dataset.time_column
            }
            dfs.append(
                typed(
                    csv_exports.texts(dataset).withColumns(parsed_columns),
                    "raise" if strict else "null",
                )
            )
    if fs.exists(path := f"{export_dir}/{dataset.name}.xlsb"):
        workbooks = _open_workbooks(folder := Folder(spark, path), dataset.name)
        if _report_and_check_accepted(
            workbooks.verdicts(), folder.others(".xlsb"), root
        ):
            dfs.append(workbooks.records(dataset))
    return union_batches(dfs) if dfs else None


def publish_exports(
    spark: SparkSession,
    data_dir: str,
    export_dir: str,
    root: str | None = None,
    ingest_date: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Clean and publish ``<export_dir>/<dataset>.csv`` and ``<dataset>.xlsb``, each a file or a directory of files.

    Exchange rates come from the responses in ``data_dir``. CSV files may be of any size, and each has its own header.
    With ``strict``, an unparseable timestamp in a CSV file fails its dataset. File validation, statuses, counts and logs
    match ``run_etl``. Undocumented columns are dropped and logged to ``_logs/dropped_columns``.

    Gzipped CSV files (``.csv.gz``) are supported. Files with unsupported names are skipped and logged to
    ``_logs/passed_over_files``.
    """
    root, ingest_date = resolve_output_root(spark, root), ingest_date or utc_today()
    rates = checked_rates(InputTables(spark, data_dir).table("rate_responses"), root)
    read_dataset = partial(_read_export, spark, export_dir, root, strict)
    load_tasks = (
        partial(load_dataset, read_dataset, dataset, rates, root, ingest_date)
        for dataset in DATASETS
    )
    return log_run(spark, run_concurrently(spark, *load_tasks), root, ingest_date).drop(
        "error", "ingest_date"
    )


def profile_exports(
    spark: SparkSession, path: str, log_root: str | None = None
) -> DataFrame:
    """Profile the headers, types, missing values and duplicates of the raw CSV and XLSB files at or under a path.

    A missing path, empty or malformed files, and files with unsupported names produce warnings. If ``log_root`` is set,
    they are also logged to its ``_logs/unreadable_files``. Use ``preview_export`` to see sample records.
    """
    folder = Folder(spark, path)
    readers = dict(
        zip(
            ("csv", "xlsb"),
            run_concurrently(
                spark,
                partial(_open_csv_exports, folder),
                partial(_open_workbooks, folder),
            ),
        )
    )
    missing = (
        [] if FileSystem(spark, path).exists(path) else [(*folder.paths, "missing")]
    )
    skipped_files = folder.others(*CSV_SUFFIXES, ".xlsb").withColumn(
        "status", F.lit("passed over")
    )
    unreadable = [
        create_small_df(spark, missing, "file_path string, status string"),
        skipped_files,
    ]
    unreadable += [
        landed.get_rejected_files(reader.verdicts()).filter(~landed.is_readable())
        for reader in readers.values()
    ]
    report_findings(
        union_batches(unreadable),
        "File {file_path} is {status}",
        log_root,
        "unreadable_files",
    )
    return union_batches(
        reader.profile().select(F.lit(file_format).alias("file_format"), "*")
        for file_format, reader in readers.items()
    )


def preview_export(spark: SparkSession, path: str) -> DataFrame:
    """Return the first five records of a CSV or XLSB file, without type conversion, to accompany its profile."""
    folder = Folder(spark, path)
    if folder.files.filter(F.col("file_path").isin(folder.paths)).isEmpty():
        raise StorageError(f"{path} is not a file.")
    if path.lower().endswith(".xlsb"):
        return _open_workbooks(folder).preview(*folder.paths)
    return _open_csv_exports(folder).preview()
