"""The transform stage: standardize column names, parse timestamps as UTC, deduplicate and convert amounts to USD."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from typing import Literal

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.datasets import DATASETS
from quayline.errors import SchemaError
from quayline.functions.columns import quoted
from quayline.functions.names import standardize_column_name
from quayline.functions.times import parse_time, parse_time_with_format
from quayline.functions.values import FLOAT_TYPES
from quayline.operators.columns import compute_once
from quayline.operators.currency import OnUnknown, convert_currency
from quayline.sources.rates import RateSnapshot

OnError = Literal["raise", "null"]


def standardize_column_names(headers: Iterable[str]) -> list[str]:
    """Return the standardized name of each header, raising ``SchemaError`` if two names collide."""
    seen: dict[str, str] = {}
    for header in headers:
        name = standardize_column_name(header)
        if name in seen:
            raise SchemaError(
                f"The headers {seen[name]!r} and {header!r} would both be named {name!r}."
            )
        seen[name] = header
    return list(seen)


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its standardized name, raising ``SchemaError`` if two names collide."""
    return df.toDF(*standardize_column_names(df.columns))


def event_time_column(df: DataFrame) -> str:
    """Return the name of the event time column: ``txn_time`` if present, otherwise ``click_time``."""
    candidates = [dataset.time_column for dataset in DATASETS]
    for name in candidates:
        if name in df.columns:
            return name
    raise SchemaError(
        f"Expected a column {' or '.join(candidates)}, but found {df.columns}."
    )


def timestamps_to_utc(
    df: DataFrame,
    columns: Sequence[str] | None = None,
    fmt: str | None = None,
    on_error: OnError = "raise",
) -> DataFrame:
    """Convert ``columns`` to UTC timestamps, defaulting to the event time column.

    Values without an offset are treated as UTC, regardless of the session time zone. ``fmt`` is a Spark datetime
    pattern for strings in a custom format. Unparseable values fail the job (``raise``) or become null (``null``).
    """
    if on_error not in ("raise", "null"):
        raise ValueError(f"on_error must be 'raise' or 'null', not {on_error!r}")
    dtypes = dict(df.dtypes)
    for name in [event_time_column(df)] if columns is None else columns:
        if name not in dtypes:
            raise SchemaError(f"Expected a column {name}, but found {df.columns}.")
        if dtypes[name] == "timestamp":
            continue
        text = F.col(quoted(name)).cast("string")
        timestamp = (
            parse_time_with_format(text, fmt)
            if fmt and dtypes[name] == "string"
            else parse_time(text)
        )
        if on_error == "raise":
            parse_error = F.raise_error(
                F.concat(F.lit(f"Unreadable time in {name}: "), text)
            )
            timestamp = F.when(text.isNotNull(), F.coalesce(timestamp, parse_error))
        df = compute_once(df, name, timestamp)
    return df


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in floating-point columns, so that counts and comparisons only need to handle null."""
    exprs = {
        name: F.nanvl(quoted(name), F.lit(None).cast(dtype))
        for name, dtype in df.dtypes
        if dtype in FLOAT_TYPES
    }
    return df.withColumns(exprs) if exprs else df


def typed(df: DataFrame, on_error: OnError = "null") -> DataFrame:
    """Make raw rows comparable by parsing the event time to a timestamp and replacing NaN with null."""
    return timestamps_to_utc(nan_to_null(df), on_error=on_error)


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Deduplicate the whole DataFrame on all columns, treating null and NaN as equal.

    Partial aggregation removes duplicates in each task before the shuffle, so heavily duplicated rows cause no skew.
    """
    return nan_to_null(df).distinct()


def drop_local_duplicates(df: DataFrame) -> DataFrame:
    """Drop exact duplicates within each Arrow batch, without a shuffle. Duplicates across batches remain.

    Streaming deduplication shuffles every duplicate of a row to the one task that holds its state. Running this first
    keeps a heavily duplicated row from overloading that task.
    """

    def deduplicate_batches(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)


def count_duplicates(df: DataFrame, name: str = "copies") -> DataFrame:
    """Return the distinct rows, each with its occurrence count."""
    return df.groupBy(*map(quoted, df.columns)).agg(F.count("*").alias(name))


def first_landings(df: DataFrame) -> DataFrame:
    """Deduplicate on all columns except ``landed_on``, keeping each row's earliest ingestion date."""
    key_columns = [quoted(name) for name in df.columns if name != "landed_on"]
    return df.groupBy(key_columns).agg(F.min("landed_on").alias("landed_on"))


def clean(
    df: DataFrame,
    rates: RateSnapshot | None = None,
    on_error: OnError = "raise",
    on_unknown: OnUnknown = "identity",
) -> DataFrame:
    """Run the full transform stage with one shuffle. Extra columns are preserved and included in deduplication.

    Timestamps are parsed before deduplication, so rows that differ only in timestamp format are duplicates. Amounts
    are converted last, and only if ``rates`` is given and the DataFrame has ``amount`` and ``currency``.
    """
    deduplicated = typed(normalize_columns(df), on_error).distinct()
    return (
        deduplicated
        if rates is None
        else convert_currency(deduplicated, rates, on_unknown)
    )


def union_batches(batches: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping all rows and columns and filling missing columns with null."""
    batches = list(batches)
    if not batches:
        raise ValueError("There are no batches to stack.")
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), batches
    )
