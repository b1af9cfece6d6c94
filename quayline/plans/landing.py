"""Ingestion of a directory of delivered files into the landed-file tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.operators.cleaning import union_batches
from quayline.operators.joins import null_safe_anti_join
from quayline.operators.quality import audit_inputs
from quayline.plans.files import warn_of_absent_files
from quayline.runtime.alerts import report_findings
from quayline.runtime.filesystem import FileSystem
from quayline.runtime.session import create_empty_df, run_concurrently
from quayline.runtime.workspace import materialize
from quayline.sinks.parquet import LARGE_VALUE_OPTIONS, rebalance, write_parquet
from quayline.sources.folders import MAX_CONTENT_BYTES, Folder
from quayline.sources.landed import FILE_COLUMNS, with_size
from quayline.sources.tables import FILE_TABLES, SCHEMAS, read_table, table_path

LAYOUT = "landing/<dataset>/<YYYY-MM-DD>/<name>.csv or .xlsb"

_LAYOUT_PATTERN = (
    rf"\Alanding/([^/]+)/(\d{{4}}-\d\d-\d\d)/[^/]+\.({'|'.join(FILE_TABLES)})\z"
)


def land_folder(
    spark: SparkSession, root: str, input_dir: str, manifest_path: str | None = None
) -> DataFrame:
    """Ingest a directory's files into the landed-file tables under root and reconcile them against the manifest.

    Files matching landing/<dataset>/<YYYY-MM-DD>/<name>.csv or .xlsb are stored regardless of content. Other files
    are reported, as are missing and empty ones. Each path is stored once, so a rerun reads only new files. Entries in
    the Parquet table at manifest_path are appended to the manifest under root. The root can then serve as the
    data_dir of run_etl, audit_inputs and validate_files. The input directory is not modified.
    """
    folder = Folder(spark, input_dir)
    delivered = _parse_landing_paths(folder)
    run_concurrently(
        spark,
        *(
            partial(_store_new_files, folder, delivered, file_format, root)
            for file_format in FILE_TABLES
        ),
        partial(_store_manifest_entries, spark, manifest_path, root),
    )

    metadata_dfs = (
        with_size(read_table(spark, root, table)).select(
            F.lit(file_format).alias("file_format"),
            *FILE_COLUMNS,
            "size_bytes",
            F.sha2("content", 256).alias("sha256"),
        )
        for file_format, table in FILE_TABLES.items()
    )
    stored_files = materialize(union_batches(metadata_dfs))
    audit = materialize(
        audit_inputs(read_table(spark, root, "input_manifest"), stored_files)
    )
    stored_sizes = stored_files.select(
        F.col("file_path").alias("name"), F.col("size_bytes").alias("stored_bytes")
    )
    size_mismatch_reason = F.when(
        F.expr("size_bytes <> stored_bytes"),
        "a file of another size was landed under its path",
    )
    skip_reasons = delivered.join(stored_sizes, "name", "left").select(
        F.col("name").alias("file_path"),
        F.coalesce("obstacle", size_mismatch_reason).alias("reason"),
    )
    run_concurrently(
        spark,
        lambda: warn_of_absent_files(audit, root),
        lambda: report_findings(
            skip_reasons.dropna(),
            "File {file_path} is not landed: {reason}",
            root,
            "files_not_landed",
        ),
    )
    join_keys = ["file_format", "file_path"]
    return (
        audit.select(*join_keys, "status")
        .join(stored_files, join_keys, "left")
        .select(*stored_files.columns, "status")
    )


def _parse_landing_paths(folder: Folder) -> DataFrame:
    """Parse dataset, landing date and format from each relative path (``name``). ``obstacle`` holds any skip reason."""
    dataset, day, file_format = (
        F.regexp_extract("name", _LAYOUT_PATTERN, group) for group in (1, 2, 3)
    )
    files = folder.files.withColumn("name", folder.relative_path())
    files = files.withColumns(
        {
            "dataset": dataset,
            "landed_on": day.try_cast("date"),
            "file_format": file_format,
        }
    )
    skip_reason = F.when(F.isnull("landed_on"), f"its path is not {LAYOUT}")
    skip_reason = skip_reason.when(
        F.col("size_bytes") > MAX_CONTENT_BYTES,
        "it is too large, so use publish_exports",
    )
    return files.withColumn("obstacle", skip_reason)


def _read_table_or_empty(spark: SparkSession, root: str, table: str) -> DataFrame:
    exists = FileSystem(spark, root).exists(table_path(root, table))
    return (
        read_table(spark, root, table)
        if exists
        else create_empty_df(spark, SCHEMAS[table])
    )


def _store_new_files(
    folder: Folder, delivered: DataFrame, file_format: str, root: str
) -> None:
    table = FILE_TABLES[file_format]
    existing_paths = _read_table_or_empty(folder.spark, root, table).select(
        F.col("file_path").alias("name")
    )
    new_files = delivered.filter(
        F.isnull("obstacle") & (F.col("file_format") == file_format)
    ).join(existing_paths, "name", "left_anti")
    file_contents = (
        folder.read(new_files)
        .withColumn("file_path", F.col("name"))
        .select(*FILE_COLUMNS, "content")
    )
    write_parquet(
        file_contents, table_path(root, table), "append", options=LARGE_VALUE_OPTIONS
    )


def _store_manifest_entries(
    spark: SparkSession, manifest_path: str | None, root: str
) -> None:
    existing_entries = _read_table_or_empty(spark, root, "input_manifest")
    incoming_entries = (
        spark.read.schema(existing_entries.schema).parquet(manifest_path)
        if manifest_path
        else existing_entries
    )
    new_entries = null_safe_anti_join(
        incoming_entries.distinct(), existing_entries, existing_entries.columns
    )
    write_parquet(rebalance(new_entries), table_path(root, "input_manifest"), "append")
