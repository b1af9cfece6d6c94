"""Approximate aggregations using bounded-size sketches that merge across tasks, so they are unaffected by skew."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.functions.columns import ColumnOrName
from quayline.operators.cleaning import nan_to_null
from quayline.operators.columns import aggregate_per_column

# HyperLogLog with 2^14 registers has a standard error of about 0.8%.
_HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 4_000
# Counters per potentially frequent value. Keeps the count error below a tenth of the threshold.
_COUNTERS_PER_VALUE = 30


def distinct_sketch(value: ColumnOrName) -> Column:
    """Aggregate non-null values into an HLL sketch. They are hashed first because the sketch ignores empty strings."""
    return F.hll_sketch_agg(
        F.when(F.isnotnull(value), F.xxhash64(value)), _HLL_LG_CONFIG_K
    )


def approx_top_values(value: ColumnOrName, k: int, max_items_tracked: int) -> Column:
    """Aggregate the approximate ``k`` most frequent values, as structs of ``item`` and an estimated ``count``."""
    return F.call_function("approx_top_k", value, F.lit(k), F.lit(max_items_tracked))


def column_cardinality(df: DataFrame) -> DataFrame:
    """Return the exact non-null count and the approximate distinct count of each column."""
    estimates = aggregate_per_column(
        nan_to_null(df),
        df.columns,
        value_count=lambda value, _: F.count(value),
        distinct_estimate=lambda value, _: F.least(
            F.count(value), F.hll_sketch_estimate(distinct_sketch(value))
        ),
    )
    return estimates.drop("position", "data_type")


def approx_quantiles_by_key(
    df: DataFrame, key: str, value: str, percentiles: Sequence[int]
) -> DataFrame:
    """Return the exact ``value_count`` and an ``estimate`` (always an observed value) per key and ``percentile``."""
    probabilities = [percentile / 100 for percentile in percentiles]
    groups = (
        df.filter(F.isnotnull(value))
        .groupBy(key)
        .agg(
            F.count("*").alias("value_count"),
            F.approx_percentile(value, probabilities, _QUANTILE_ACCURACY).alias(
                "found"
            ),
        )
    )
    pairs = F.arrays_zip(F.lit(list(percentiles)), "found")
    return groups.select(
        key, "value_count", F.inline(pairs).alias("percentile", "estimate")
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], min_support: float
) -> DataFrame:
    """Return all non-null values with a relative frequency of at least ``min_support``, and none below half of it."""

    def get_top_values(value: Column, _dtype: str) -> Column:
        top = approx_top_values(
            value,
            math.ceil(2 / min_support),
            math.ceil(_COUNTERS_PER_VALUE / min_support),
        )
        return top.cast("array<struct<value_text string, count_estimate bigint>>")

    top_values = aggregate_per_column(
        df, columns, row_count=lambda *_: F.count("*"), top=get_top_values
    )
    # A threshold midway between min_support and half of it leaves the widest margin for estimation error.
    is_frequent = F.col("count_estimate") >= 0.75 * min_support * F.col("row_count")
    values = top_values.select("column_name", "row_count", F.inline("top"))
    return values.filter(F.isnotnull("value_text") & is_frequent).drop("row_count")


def approx_rolling_distinct(
    daily_sketches: DataFrame, day: str, sketch: str, windows: Sequence[int]
) -> DataFrame:
    """Return the distinct count ``estimate`` for each trailing window length and each day that has a sketch."""
    return (
        daily_sketches.withColumn("window_days", F.explode(F.lit(list(windows))))
        .withColumn("days_later", F.explode(F.expr("sequence(0, window_days - 1)")))
        .groupBy(F.date_add(day, F.col("days_later")).alias(day), "window_days")
        .agg(
            F.hll_sketch_estimate(F.hll_union_agg(sketch)).alias("estimate"),
            F.min("days_later").alias("idle_days"),
        )
        .filter("idle_days = 0")
        .drop("idle_days")
    )


def sample_by_key(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Sample a fraction of the non-null keys and return all their rows. Selection depends only on the key and seed."""
    if not 0 <= fraction <= 1:
        raise ValueError(f"fraction must lie between 0 and 1, not {fraction}")
    # Scale the upper 53 bits of the hash to [0, 1).
    normalized_hash = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed).cast("bigint"), key), 11) / 2.0**53
    )
    return df.filter(F.isnotnull(key) & (normalized_hash < fraction))
