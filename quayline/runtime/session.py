"""Helpers for building a Spark session and using an existing one without leaking configuration changes."""

from __future__ import annotations

import threading
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Performance and housekeeping settings only; they do not affect results.
DEFAULT_SPARK_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_MAX_CONCURRENT_STEPS = 8

_lock = threading.Lock()
_setting_ref_counts: Counter[tuple[int, str]] = Counter()
_original_settings: dict[tuple[int, str], str | None] = {}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. ``master`` defaults to the one set by ``spark-submit``."""
    builder = SparkSession.builder.appName("quayline").config(
        map={**DEFAULT_SPARK_CONFIG, **(config or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override settings that Spark only exposes at session level.

    Contexts may overlap across threads. The last one to exit restores the original value.
    """
    scoped_keys = {key: (id(spark), key) for key in values}
    with _lock:
        for key, scoped_key in scoped_keys.items():
            if not _setting_ref_counts[scoped_key]:
                _original_settings[scoped_key] = spark.conf.get(key, None)
            spark.conf.set(key, values[key])
            _setting_ref_counts[scoped_key] += 1
    try:
        yield
    finally:
        with _lock:
            for key, scoped_key in scoped_keys.items():
                _setting_ref_counts[scoped_key] -= 1
                if _setting_ref_counts[scoped_key]:
                    continue
                if (original := _original_settings.pop(scoped_key)) is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, original)


def read_with_settings(
    spark: SparkSession,
    values: Mapping[str, str],
    read_fn: Callable[[SparkSession], DataFrame],
) -> DataFrame:
    """Return a DataFrame in this session whose scan always uses the given settings, even as part of a later query.

    A file scan takes its settings from the session that created it, so the scan is created in a cloned session.
    """
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession(), dict(values)
    )
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(
            spark._jsparkSession,
            read_fn(cloned_session)._jdf.queryExecution().analyzed(),
        ),
        spark,
    )


def with_settings(df: DataFrame, values: Mapping[str, str]) -> DataFrame:
    """Rebind a DataFrame to a cloned session with the given settings, so jobs in other threads are unaffected."""
    spark = df.sparkSession
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession(), dict(values)
    )
    dataset_class = getattr(spark._jvm, "org.apache.spark.sql.classic.Dataset")
    return DataFrame(
        dataset_class.ofRows(
            cloned_session._jsparkSession, df._jdf.queryExecution().analyzed()
        ),
        cloned_session,
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for a DataFrame. For a file scan, this is the total file size."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_source_bytes(df: DataFrame) -> int:
    """Estimate the total size of a DataFrame's sources. Unlike the output estimate, this is not inflated by joins."""
    leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
    return sum(int(leaves.apply(i).stats().sizeInBytes()) for i in range(leaves.size()))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently so that straggler tasks in one do not leave the cluster idle.

    Returns results in input order. Exceptions are raised only after all steps have finished.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few metadata rows. Uses Arrow so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimizer can prune from joins and unions."""
    return (
        spark.range(0)
        .select(F.inline(F.lit(None).cast(f"array<struct<{schema}>>")))
        .limit(0)
    )
