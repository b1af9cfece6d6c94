import threading
from types import SimpleNamespace

import pytest

from quayline.errors import StorageError
from quayline.runtime import alerts, workspace
from quayline.runtime.session import estimate_size_bytes, settings, run_concurrently
from quayline.sources import landed
from quayline.sources.tables import read_table, stream_table
from tests.support import get_executed_plan

CONFIG_KEY = "spark.sql.parquet.outputTimestampType"


def test_workspace_uses_configured_checkpoint_dir(spark):
    assert workspace.new_folder_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir") + "/x-"
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    fake_context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=None
    )
    with pytest.raises(StorageError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(sparkContext=fake_context, conf={}))


def test_settings_are_restored_only_after_last_concurrent_context_exits(spark):
    first_entered, second_entered, first_exited = (threading.Event() for _ in range(3))

    def run_first():
        with settings(spark, {CONFIG_KEY: "TIMESTAMP_MICROS"}):
            first_entered.set()
            second_entered.wait(30)
        first_exited.set()

    def run_second():
        first_entered.wait(30)
        with settings(spark, {CONFIG_KEY: "TIMESTAMP_MICROS"}):
            second_entered.set()
            first_exited.wait(30)
            return spark.conf.get(CONFIG_KEY)

    assert run_concurrently(spark, run_first, run_second) == [None, "TIMESTAMP_MICROS"]
    assert spark.conf.get(CONFIG_KEY, None) is None


def test_every_finding_is_logged_and_stored(spark, root, caplog):
    alerts.report_findings(spark.range(1_200), "Row {id} is 100% odd", root, "odd_rows")
    assert sorted(caplog.messages) == sorted(
        f"Row {row_id} is 100% odd" for row_id in range(1_200)
    )
    assert spark.read.parquet(f"{root}/_logs/odd_rows").count() == 1_200


def test_missing_output_root_logs_trial_run_message(spark, caplog):
    assert alerts.resolve_output_root(spark, "given") == "given" and not caplog.messages
    assert (
        alerts.resolve_output_root(spark, None) in caplog.text
        and "trial run" in caplog.text
    )


def test_only_landed_files_use_small_reader_batch_size(spark, sample_dir):
    def get_avg_batch_size(table_name):
        scan_df = read_table(spark, sample_dir, table_name).select("dataset")
        assert scan_df.sparkSession is spark and scan_df.collect()
        metrics = scan_df._jdf.queryExecution().executedPlan().child().metrics()
        return (
            metrics.apply("numOutputRows").value()
            / metrics.apply("numInputBatches").value()
        )

    assert get_avg_batch_size("csv_files") <= 8 < get_avg_batch_size("input_manifest")


@pytest.mark.parametrize("bytes_per_core, is_shuffled", [(2**27, True), (1, False)])
def test_micro_batch_repartitioning_depends_on_size(
    spark, awkward_dir, root, monkeypatch, bytes_per_core, is_shuffled
):
    monkeypatch.setattr(landed, "_BYTES_PER_CORE", bytes_per_core)
    plans = []
    base_writer = stream_table(
        spark, f"{awkward_dir}/csv_files.*", "csv_files"
    ).writeStream
    writer = base_writer.foreachBatch(
        lambda batch, _: plans.append(
            get_executed_plan(landed.spread(batch, batch, "file_path"))
        )
    )
    writer.trigger(availableNow=True).start(checkpointLocation=root).awaitTermination()
    assert ["Exchange" in plan for plan in plans] == [is_shuffled]


def test_materialize_keeps_size_estimates_bounded_across_iterations(spark):
    df = spark.range(9)
    for _ in range(6):
        df = workspace.materialize(df.join(df, "id").join(df, "id"))
        assert estimate_size_bytes(df) < 2**63
    assert df.count() == 9
