"""Monitors for source drift and consistency issues that row-level validation cannot detect."""

from __future__ import annotations

from string import digits

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayline.datasets import CLICKSTREAM, TRANSACTIONS, Dataset
from quayline.functions.names import lower_case, strip
from quayline.functions.times import is_invalid_time
from quayline.operators.joins import GroupSummary
from quayline.operators.quality import BASELINE_DAYS
from quayline.plans.inputs import InputTables, union_per_dataset
from quayline.runtime.alerts import log_row_warnings
from quayline.runtime.workspace import materialize

# Categorical columns used as grouping keys in reports.
CATEGORY_COLUMNS = {TRANSACTIONS: ["currency"], CLICKSTREAM: ["device", "location"]}


def resent_deliveries(
    spark: SparkSession, data_dir: str, min_share: float = 0.5
) -> DataFrame:
    """For each pair of landing dates, count the cleaned rows first seen on one and redelivered on the other.

    ``share`` is that count as a fraction of all rows first seen on the earlier date. At or above ``min_share``, the
    delivery is flagged as resent and a warning is logged: loads that deduplicate per day have published it twice.
    """
    inputs = InputTables(spark, data_dir)

    def get_landing_date_pairs(dataset: Dataset) -> DataFrame:
        rows = (
            inputs.typed(dataset)
            .groupBy(dataset.columns)
            .agg(F.collect_set("landed_on").alias("days"))
        )
        return rows.select(
            F.array_min("days").alias("first_landed_on"),
            F.explode("days").alias("landed_on"),
        )

    # A date's largest overlap is with itself, so the maximum is the number of rows first seen on that date.
    new_row_count = F.max("shared_rows").over(
        Window.partitionBy("dataset", "first_landed_on")
    )
    overlaps = materialize(
        union_per_dataset(get_landing_date_pairs)
        .groupBy("dataset", "first_landed_on", "landed_on")
        .agg(F.count("*").alias("shared_rows"))
        .withColumn("share", F.col("shared_rows") / new_row_count)
        .withColumn("is_resent", F.col("share") >= min_share)
        .filter("landed_on > first_landed_on")
    )
    log_row_warnings(
        overlaps.filter("is_resent"),
        "The {dataset} delivery of {first_landed_on} came again on {landed_on}",
    )
    return overlaps


def time_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, unparseable count and landing date range of each timestamp string pattern.

    Patterns mask every digit as 9. A new pattern that never parses indicates that a source has changed its format.
    """
    inputs = InputTables(spark, data_dir)

    def select_raw_timestamps(dataset: Dataset) -> DataFrame:
        return inputs.raw(dataset).select(
            "landed_on", F.col(dataset.time_column).alias("text")
        )

    pattern = F.translate("text", digits, "9" * len(digits))
    by_pattern = (
        union_per_dataset(select_raw_timestamps)
        .filter("text IS NOT NULL")
        .groupBy("dataset", pattern.alias("shape"))
    )
    return by_pattern.agg(
        F.count("*").alias("row_count"),
        F.count_if(is_invalid_time("text")).alias("unreadable_count"),
        F.min("landed_on").alias("first_landed_on"),
        F.max("landed_on").alias("last_landed_on"),
    )


def _unpivot_category_columns(inputs: InputTables) -> DataFrame:
    """Unpivot the raw category columns into rows of ``dataset``, ``landed_on``, ``column_name`` and ``value``."""
    return union_per_dataset(
        lambda dataset: inputs.raw(dataset).unpivot(
            "landed_on", CATEGORY_COLUMNS[dataset], "column_name", "value"
        )
    )


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find currencies, devices and locations that differ from a more common value only in case or outer whitespace.

    Cleaning does not normalize strings, so each variant forms a separate group in every report. The result maps each
    variant to its most frequent spelling, ``usual_value``, with raw row counts for both. Ties go to the spelling that
    sorts first.
    """
    group_keys = ["dataset", "column_name", "folded"]
    spellings = materialize(
        _unpivot_category_columns(InputTables(spark, data_dir))
        .filter("value IS NOT NULL")
        .groupBy("dataset", "column_name", "value")
        .agg(F.count("*").alias("row_count"))
        .withColumn("folded", lower_case(strip("value")))
    )
    canonical_values = spellings.groupBy(group_keys).agg(
        F.min_by("value", F.struct(-F.col("row_count"), "value")).alias("usual_value"),
        F.max("row_count").alias("usual_count"),
        F.count("*").alias("spellings"),
    )
    joined = GroupSummary(
        canonical_values.filter("spellings > 1"), group_keys, "spellings"
    ).joined_to(spellings, "inner")
    variants = joined.filter("value <> usual_value")
    return variants.select(
        "dataset", "column_name", "value", "row_count", "usual_value", "usual_count"
    )


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in each delivery's currency, device and location distributions against the previous week.

    ``distance`` is the total variation distance, from 0 to 1: the fraction of raw rows that would have to change value
    to match the baseline. ``top_mover`` is the value whose share changed most. Null is treated as a category. Dates
    with an empty baseline are omitted.
    """
    group_keys = ["dataset", "column_name", "landed_on"]
    count = F.col("count")
    is_current_day = F.col("days_later") == 0
    value_counts = materialize(
        _unpivot_category_columns(InputTables(spark, data_dir))
        .groupBy(*group_keys, "value")
        .count()
        .withColumn("days_later", F.explode(F.sequence(F.lit(0), F.lit(BASELINE_DAYS))))
        .withColumn("landed_on", F.date_add("landed_on", F.col("days_later")))
        .groupBy(*group_keys, "value")
        .agg(
            F.sum(F.when(is_current_day, count).otherwise(0)).alias("today"),
            F.sum(F.when(is_current_day, 0).otherwise(count)).alias("earlier"),
        )
    )
    totals = value_counts.groupBy(group_keys).agg(
        F.sum("today").alias("row_count"),
        F.sum("earlier").alias("baseline_rows"),
        F.count("*").alias("values"),
    )
    joined = GroupSummary(totals, group_keys, "values").joined_to(value_counts, "inner")
    share_change = F.abs(F.expr("today / row_count - earlier / baseline_rows"))
    by_delivery = joined.filter("row_count > 0 AND baseline_rows > 0").groupBy(
        *group_keys, "row_count", "baseline_rows"
    )
    return by_delivery.agg(
        (F.sum(share_change) / 2).alias("distance"),
        F.min_by("value", F.struct(-share_change, "value")).alias("top_mover"),
    )
