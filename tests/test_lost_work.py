"""Tests for task retries and for results that must survive executor loss."""

import pytest
from pyspark import TaskContext

from quayline.catalog import get_jobs
from quayline.sinks.day_store import DatePartitionedStore
from tests.made_up import day
from tests.support import assert_same_rows, sorted_rows


def fail_first_attempt(df):
    """Return the same rows, but make each task fail its first attempt after emitting all of them."""

    def emit_then_fail_once(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("failure made up for the test")

    return df.mapInArrow(emit_then_fail_once, df.schema)


def simulate_executor_loss(spark):
    """Drop all shuffle output and cached blocks to simulate losing every executor."""
    java_context = spark.sparkContext._jsc
    java_context.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        java_context.sc().env().executorId()
    )
    for cached_rdd in java_context.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


def test_retried_write_task_does_not_duplicate_rows(spark, root):
    store = DatePartitionedStore(spark, root, "numbers", "id bigint")
    store.write_day(fail_first_attempt(spark.range(50_000, numPartitions=3)), day(0))
    assert store.row_counts() == {day(0): 50_000}


@pytest.mark.parametrize("name", ["link_users", "segment_users"])
def test_iterative_job_result_survives_executor_loss(spark, awkward_dir, name):
    result_df = get_jobs()[name](spark, awkward_dir)
    rows_before = sorted_rows(result_df)
    simulate_executor_loss(spark)
    assert_same_rows(result_df, rows_before)
