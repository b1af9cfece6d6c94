"""Late-data rules and the state retention derived from them.

A row is on time if its event date is between ``MAX_LATE_DAYS`` before and ``MAX_EARLY_DAYS`` after its landing date.
As long as deliveries arrive in date order, this limits how far out of order on-time rows can be, so state stays bounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayline.datasets import Dataset
from quayline.functions.times import MIN_DATE, utc_date
from quayline.operators.cleaning import drop_local_duplicates, typed

MAX_LATE_DAYS = 3
MAX_EARLY_DAYS = 1
STATE_RETENTION_DAYS = MAX_LATE_DAYS + 1 + MAX_EARLY_DAYS

# Placeholder for the latest landing date of a stream with no data yet. It precedes every valid timestamp.
SENTINEL_DATE = MIN_DATE


def with_route(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Cast raw rows and add ``route``: ``no_time``, ``late``, ``future``, or ``published`` for on-time rows."""
    lag_days = F.datediff("landed_on", utc_date(dataset.time_column))
    route = (
        F.when(F.isnull(dataset.time_column), "no_time")
        .when(lag_days > MAX_LATE_DAYS, "late")
        .when(lag_days < -MAX_EARLY_DAYS, "future")
        .otherwise("published")
    )
    return typed(raw_df).withColumn("route", route)


def filter_on_time_rows(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the on-time rows with their typed source columns and ``landed_on``."""
    return (
        with_route(raw_df.select(*dataset.columns, "landed_on"), dataset)
        .filter("route = 'published'")
        .drop("route")
    )


def deduplicate_on_time_rows(raw_df: DataFrame, dataset: Dataset) -> DataFrame:
    """Keep the first on-time occurrence of each row in a stream. State is evicted once no on-time duplicate can arrive.

    The watermark may silently drop rows that are ``STATE_RETENTION_DAYS`` or more behind the latest event time of an
    earlier batch. Such rows only occur in out-of-order deliveries.
    """
    on_time_df = filter_on_time_rows(drop_local_duplicates(raw_df), dataset)
    return on_time_df.withWatermark(
        dataset.time_column, f"{STATE_RETENTION_DAYS} days"
    ).dropDuplicates(dataset.columns)
