"""User data erasure: remove all rows for the specified users from an output root."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayline.datasets import Dataset
from quayline.errors import StorageError
from quayline.functions.values import parse_whole_number
from quayline.operators.joins import GroupSummary, fits_broadcast
from quayline.plans.inputs import run_per_dataset
from quayline.runtime.alerts import append_log, log
from quayline.runtime.filesystem import FileSystem
from quayline.runtime.session import create_empty_df, create_small_df
from quayline.runtime.workspace import (
    parse_dates_metric,
    distinct_dates_metric,
    materialize,
    materialize_with_metrics,
    new_run_id,
)
from quayline.sinks.day_store import (
    CLICKS_ASIDE,
    QUARANTINE,
    DatePartitionedStore,
    published,
)


def erase_users(
    spark: SparkSession, root: str, ids_path: str, handover_dir: str
) -> DataFrame:
    """Remove all rows for the users listed in a text file, one ID per line, from the published datasets.

    The original files are moved to handover_dir, outside the root. The job deletes no files: erasure is complete only
    once you delete that directory. Returns row and user counts per ingest date, before and after erasure.
    """
    lines = spark.read.text(ids_path).filter(F.trim("value") != "")
    invalid_id_error = F.raise_error(F.concat(F.lit("This is no user id: "), "value"))
    return erase(
        lines.select(
            F.coalesce(parse_whole_number("value"), invalid_id_error).alias("user_id")
        ),
        root,
        handover_dir,
    )


def erase(users: DataFrame, root: str, handover_dir: str) -> DataFrame:
    """Rewrite affected partitions without the rows whose ``user_id`` is in ``users``. Null and unknown IDs are ignored.

    Erasure also covers the quarantine, the excluded clicks, and all copies of these stores in ``_archive`` and
    ``_staging``. Remaining rows keep all their columns, and other partitions are untouched. Removed row counts are
    logged to ``_logs/erased_rows`` without user IDs. Rerun the job to complete an interrupted erasure.
    """
    spark = users.sparkSession
    root_prefix, handover_prefix = (
        FileSystem(spark, path).qualified(path) + "/" for path in (root, handover_dir)
    )
    if handover_prefix.startswith(root_prefix):
        raise StorageError(f"{handover_dir} must lie outside {root}.")
    listed = materialize(
        users.select(
            F.col("user_id").cast("bigint"), F.lit(True).alias("is_listed")
        ).distinct()
    )
    handover_dir = f"{handover_dir.rstrip('/')}/erasure-{new_run_id()}"

    def erase_from_dataset(dataset: Dataset) -> DataFrame:
        store = published(spark, root, dataset)
        daily_user_counts, rewritten_days = _erase_with_copies(
            store, listed, handover_dir, root
        )
        return materialize(
            _compare_erasure_counts(store, daily_user_counts, rewritten_days)
        )

    daily_counts = run_per_dataset(spark, erase_from_dataset)
    for name in (QUARANTINE, CLICKS_ASIDE):
        _erase_with_copies(
            DatePartitionedStore(spark, root, name, "user_id bigint"),
            listed,
            handover_dir,
            root,
        )
    count_columns = ("rows_before", "rows_after", "users_before", "users_after")
    return daily_counts.select(
        "dataset",
        "ingest_date",
        *count_columns,
        F.expr("rows_after < rows_before").alias("rewritten"),
    )


def _compare_erasure_counts(
    store: DatePartitionedStore,
    daily_user_counts: DataFrame,
    rewritten_days: list[date],
) -> DataFrame:
    """Return each partition's row and user counts before erasure (from ``daily_user_counts``) and after.

    Rows are recounted in every partition. Counting distinct users requires a shuffle, so unchanged partitions reuse
    their previous user count.
    """
    before = daily_user_counts.groupBy("ingest_date").agg(
        F.sum("count"), F.count("user_id")
    )
    before = before.toDF("ingest_date", "rows_before", "users_before")
    is_rewritten = F.col("ingest_date").isin(rewritten_days)
    after = store.counts(users=_count_distinct_users(is_rewritten)).toDF(
        "ingest_date", "rows_after", "users_after"
    )
    users_after = F.when(is_rewritten, F.col("users_after")).otherwise(
        F.col("users_before")
    )
    return (
        after.join(before, "ingest_date", "left")
        .fillna(0)
        .withColumn("users_after", users_after)
    )


def _count_distinct_users(condition: Column) -> Column:
    return F.count_distinct(F.when(condition, F.col("user_id")))


def _erase_with_copies(
    store: DatePartitionedStore, listed: DataFrame, handover_dir: str, log_root: str
) -> tuple[DataFrame, list[date]]:
    """Erase users from a store and its archived and staged copies. Return the store's ``_erase_from_store`` result."""
    run_dirs = [
        f"{subdir}/{run_id}"
        for subdir in ("/_archive", "/_staging")
        for run_id in store.files.children(store.root + subdir)
    ]
    store.repair()
    result = _erase_from_store(store, listed, handover_dir, log_root)
    for run_dir in run_dirs:
        _erase_with_copies(
            store.under(store.root + run_dir), listed, handover_dir + run_dir, log_root
        )
    return result


def _erase_from_store(
    store: DatePartitionedStore, listed: DataFrame, handover_dir: str, log_root: str
) -> tuple[DataFrame, list[date]]:
    """Erase users from one store. Return the pre-erasure row ``count`` per date and user, and the rewritten dates."""
    if not store.days():
        return (
            create_empty_df(
                store.spark, "ingest_date date, user_id bigint, count bigint"
            ),
            [],
        )
    daily_user_counts = (
        store.read()
        .groupBy("ingest_date", "user_id")
        .count()
        .join(listed, "user_id", "left")
    )
    daily_user_counts, metrics = materialize_with_metrics(
        daily_user_counts,
        days=distinct_dates_metric(F.when(F.col("is_listed"), F.col("ingest_date"))),
    )
    if days := parse_dates_metric(metrics["days"]):
        _rewrite(
            store,
            days,
            daily_user_counts.filter(F.col("ingest_date").isin(days)),
            handover_dir,
            log_root,
        )
    return daily_user_counts, days


def _rewrite(
    store: DatePartitionedStore,
    days: list[date],
    daily_user_counts: DataFrame,
    handover_dir: str,
    log_root: str,
) -> None:
    # Row counts for all users let the join split skewed keys such as shared accounts, even those not being erased.
    user_totals = daily_user_counts.groupBy("user_id").agg(
        F.bool_or("is_listed").alias("_is_listed"), F.sum("count").alias("_rows")
    )
    summary = GroupSummary(
        user_totals, ["user_id"], "_rows", needed=F.col("_is_listed")
    )
    existing_df = store.stored(days)
    retained_df = (
        summary.joined_to(existing_df)
        .filter(F.isnull("_is_listed"))
        .to(existing_df.schema)
    )
    # A broadcast join preserves partitioning; only a shuffle join requires repartitioning by date.
    preserves_partitioning = fits_broadcast(summary.measured["size_bytes"])
    store.rewrite_days(
        days, retained_df, store.under(handover_dir), preserves_partitioning
    )

    erased_counts = (
        daily_user_counts.filter("is_listed")
        .groupBy("ingest_date")
        .agg(F.sum("count"))
        .orderBy("ingest_date")
        .collect()
    )
    for day, row_count in erased_counts:
        log.info("%d rows were erased from %s", row_count, store.day_path(day))
    log_entries = create_small_df(
        store.spark, erased_counts, "ingest_date date, row_count bigint"
    )
    append_log(
        log_entries.withColumn("folder", F.lit(store.path)), log_root, "erased_rows"
    )
