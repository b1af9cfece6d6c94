"""Helpers for the working directory shared by all executors and for checkpointing intermediate results."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from datetime import UTC, date, datetime
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quayline.errors import StorageError
from quayline.functions.columns import ColumnOrName, as_column

_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session on a single machine may leave it unset. It then gets a temporary folder that lasts as long as
    the process.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    with _lock:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(configured_dir or _get_temp_folder(sc.master))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def _get_temp_folder(master: str) -> str:
    if not master.startswith("local"):
        raise StorageError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    temp_dir = tempfile.mkdtemp(prefix="quayline-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def utc_today() -> date:
    return datetime.now(UTC).date()


def new_run_id() -> str:
    """Generate a unique run ID that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared working directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{new_run_id()}"


def observe_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that are collected during the next action.

    Attach them after the last shuffle. Spark counts each task of the final stage once, whereas an earlier stage
    can run twice when an executor is lost.
    """
    observation = Observation()
    return (
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to the shared working directory so that it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return _reset_oversized_estimate(df.checkpoint())


def _reset_oversized_estimate(checkpointed_df: DataFrame) -> DataFrame:
    """Reset a checkpointed DataFrame's size estimate to unknown if it overflows a 64-bit integer.

    A checkpoint inherits its plan's estimate, and every join multiplies the estimates of its inputs. In iterative
    jobs the value soon reaches millions of digits, and planning takes longer than execution.
    """
    plan = checkpointed_df._jdf.logicalPlan()
    spark = checkpointed_df.sparkSession
    if plan.stats().sizeInBytes() < 2**63:
        return checkpointed_df
    return DataFrame(
        spark._jsparkSession.internalCreateDataFrame(plan.rdd(), plan.schema(), False),
        spark,
    )


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute aggregate metrics in the same pass."""
    observed_df, observation = observe_metrics(df, **metrics)
    return materialize(observed_df), observation.get


def distinct_dates_metric(date_column: ColumnOrName) -> Column:
    """Collect distinct dates as strings for ``parse_dates_metric``, since observations cannot return dates."""
    return F.collect_set(as_column(date_column)).cast("array<string>")


def parse_dates_metric(date_strings: list[str]) -> list[date]:
    return sorted(map(date.fromisoformat, date_strings))
