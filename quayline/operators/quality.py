"""Data-quality checks. Each returns its findings as rows and leaves it to the caller to warn or fail."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayline.datasets import Dataset
from quayline.functions.columns import (
    any_of,
    choose,
    matching_labels,
    quoted,
    string_array,
)
from quayline.functions.times import is_invalid_time
from quayline.functions.values import is_missing, parse_as
from quayline.operators.cleaning import count_duplicates, nan_to_null
from quayline.operators.columns import compute_once
from quayline.operators.currency import with_exchange_rate
from quayline.operators.joins import GroupSummary
from quayline.sources.rates import RateSnapshot

BASELINE_DAYS = 7


def validate_schema(df: DataFrame, expected: str | StructType) -> DataFrame:
    """Return one row per column that is ``missing``, ``extra`` or of the wrong ``type``.

    A string column is accepted for any type if all its values parse. ``bad_values`` counts the parse failures.
    """
    fields = StructType.fromDDL(expected) if isinstance(expected, str) else expected
    expected_types = {field.name: field.dataType.simpleString() for field in fields}
    actual_types = dict(df.dtypes)

    def describe_column(name: str) -> Column:
        bad_values = F.lit(None)
        if actual_types.get(name) == "string" and name in expected_types:
            bad_values = F.count(quoted(name)) - F.count(
                parse_as(quoted(name), expected_types[name])
            )
        description = F.struct(
            F.lit(name),
            F.lit(expected_types.get(name)),
            F.lit(actual_types.get(name)),
            bad_values,
        )
        return description.cast(
            "struct<column_name string, expected string, actual string, bad_values bigint>"
        )

    columns = df.agg(
        F.array(*map(describe_column, {**expected_types, **actual_types})).alias(
            "columns"
        )
    ).select(F.inline("columns"))
    issue = (
        F.when(F.isnull("actual"), "missing")
        .when(F.isnull("expected"), "extra")
        .when(F.expr("coalesce(bad_values > 0, actual <> expected)"), "type")
    )
    findings = columns.select(
        "column_name", "expected", "actual", issue.alias("issue"), "bad_values"
    )
    return findings.filter("issue IS NOT NULL")


def check_missing(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return the rows missing a required value, listing the affected columns in ``missing_columns``."""
    if not required:
        raise ValueError("Name at least one required column.")
    dtypes = dict(df.dtypes)
    missing_checks = {name: is_missing(quoted(name), dtypes[name]) for name in required}
    return df.filter(any_of(missing_checks.values())).withColumn(
        "missing_columns", matching_labels(missing_checks)
    )


def with_rejection_reasons(transactions: DataFrame, rates: RateSnapshot) -> DataFrame:
    """Add ``reasons``, listing every completeness or conversion check that a raw transaction fails."""
    reasons = {
        "no_txn_id": F.isnull("txn_id"),
        "no_user_id": F.isnull("user_id"),
        "no_amount": F.isnull("amount"),
        "no_currency": F.isnull("currency"),
        "unknown_currency": F.isnotnull("currency") & F.isnull("rate"),
        "no_time": F.isnull("txn_time"),
        "unreadable_time": is_invalid_time("txn_time"),
    }
    with_rates = with_exchange_rate(nan_to_null(transactions), rates, on_unknown="null")
    return compute_once(with_rates, "reasons", matching_labels(reasons)).drop("rate")


def _count_delivered_values(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Count the occurrences (``copies``) of each distinct value per ``landed_on`` and ``column_name``.

    Values are unpivoted into one column per type (``text``, ``whole`` or ``real``) to avoid casting them.
    """
    value_types = {"text": "string", "whole": "bigint", "real": "double"}
    dtypes = dict(raw.dtypes)
    nulls = {dtype: F.lit(None).cast(dtype) for dtype in value_types.values()}
    value_structs = [
        F.struct(
            F.lit(column_index).alias("place"),
            *(
                (F.col(name) if dtypes[name] == dtype else nulls[dtype]).alias(field)
                for field, dtype in value_types.items()
            ),
        )
        for column_index, name in enumerate(dataset.columns)
    ]
    value_counts = count_duplicates(
        nan_to_null(raw).select("landed_on", F.inline(F.array(*value_structs)))
    )
    return value_counts.withColumn(
        "column_name", F.get(string_array(dataset.columns), "place")
    )


def delivery_metrics(
    raw: DataFrame, dataset: Dataset, rates: RateSnapshot
) -> DataFrame:
    """Count null, blank, invalid and distinct values per ``landed_on`` and source column.

    Values are pre-aggregated before the shuffle, so each distinct value is validated only once.
    """
    value_counts = with_exchange_rate(
        _count_delivered_values(raw, dataset), rates, on_unknown="null", code="text"
    )
    is_null = F.expr("text IS NULL AND whole IS NULL AND real IS NULL")
    is_invalid = {
        dataset.time_column: is_invalid_time("text"),
        "currency": F.isnotnull("text") & F.isnull("rate"),
    }

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("copies")).otherwise(0))

    return value_counts.groupBy("landed_on", "column_name").agg(
        F.sum("copies").alias("row_count"),
        count_rows_where(is_null).alias("null_count"),
        count_rows_where(F.trim("text") == "").alias("blank_count"),
        count_rows_where(choose("column_name", is_invalid)).alias("invalid_count"),
        F.count_if(~is_null).alias("distinct_count"),
    )


def _daily_volumes(landed_rows: DataFrame, datasets: Sequence[str]) -> DataFrame:
    """Return each dataset's daily ``row_count`` from the first to the last landing date, filling gaps with 0."""
    counts = landed_rows.groupBy("dataset", "landed_on").agg(
        F.count("*").alias("row_count")
    )
    date_range = counts.select(
        F.sequence(
            F.unix_date(F.min("landed_on")), F.unix_date(F.max("landed_on"))
        ).alias("days")
    )
    date_spine = date_range.select(F.explode("days").alias("day")).select(
        F.explode(string_array(datasets)).alias("dataset"),
        F.date_from_unix_date("day").alias("landed_on"),
        F.lit(0).alias("row_count"),
    )
    return (
        counts.unionByName(date_spine)
        .groupBy("dataset", "landed_on")
        .agg(F.sum("row_count").alias("row_count"))
    )


def check_daily_volumes(
    landed_rows: DataFrame, datasets: Sequence[str], min_ratio: float, max_ratio: float
) -> DataFrame:
    """Compare each dataset's daily row count with the median of the preceding week.

    ``landed_rows`` has a ``dataset`` and a ``landed_on`` per row. The window operates on one aggregated row per day.
    """
    baseline_window = (
        Window.partitionBy("dataset")
        .orderBy("landed_on")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    row_count = F.col("row_count")
    baseline = F.col("baseline")
    status = (
        F.when(row_count == 0, "missing")
        .when(baseline.isNull(), "no_baseline")
        .when(row_count < min_ratio * baseline, "low")
        .when(row_count > max_ratio * baseline, "high")
        .otherwise("ok")
    )
    return (
        _daily_volumes(landed_rows, datasets)
        .withColumn(
            "earlier", F.sort_array(F.collect_list("row_count").over(baseline_window))
        )
        .withColumn(
            "baseline",
            F.when(
                F.size("earlier") == BASELINE_DAYS, F.get("earlier", BASELINE_DAYS // 2)
            ),
        )
        .withColumn("status", status)
        .drop("earlier")
    )


def audit_inputs(manifest: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Reconcile the manifest with the landed files, marking each ``ok``, ``empty``, ``missing`` or ``unannounced``.

    ``landed_files`` has ``file_format``, ``file_path``, ``landed_on`` and ``size_bytes``. If the manifest lists a
    file more than once, its earliest due date applies.
    """
    join_keys = ["file_format", "file_path"]
    expected_files = manifest.groupBy(join_keys).agg(
        F.min("due_on").alias("due_on"), F.count("*").alias("announcements")
    )
    status = (
        F.when(F.isnull("size_bytes"), "missing")
        .when(F.isnull("announcements"), "unannounced")
        .when(F.col("size_bytes") == 0, "empty")
        .otherwise("ok")
    )
    return expected_files.join(landed_files, join_keys, "full").select(
        *join_keys,
        status.alias("status"),
        "size_bytes",
        "due_on",
        F.datediff("landed_on", "due_on").alias("days_late"),
    )


def mark_duplicate_files(files: DataFrame) -> DataFrame:
    """Add ``copy_of``, the path of the earliest landed file with the same format, dataset and ``digest``.

    It is null for that earliest file itself and for files without a digest.
    """
    dedup_keys = ["file_format", "dataset", "digest"]
    original_path = F.min_by("file_path", F.struct("landed_on", "file_path"))
    groups = files.groupBy(dedup_keys).agg(
        original_path.alias("original"), F.count("*").alias("copies")
    )
    joined = GroupSummary(groups.filter("copies > 1"), dedup_keys, "copies").joined_to(
        files
    )
    return joined.select(
        *files.columns, F.nullif("original", "file_path").alias("copy_of")
    )
