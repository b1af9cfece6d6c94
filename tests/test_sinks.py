from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quayline.runtime.filesystem import FileSystem, StateFile
from quayline.runtime.workspace import utc_today
from quayline.sinks.day_store import DatePartitionedStore, write_partition
from quayline.sinks.merge_table import MergeTable
from tests.made_up import day
from tests.support import get_data_file_mtimes, frame, sorted_rows, stopping, parse_utc


@pytest.fixture
def store(spark, root):
    return DatePartitionedStore(spark, root, "things", "n int")


def make_dated_df(spark, *records):
    return frame(
        spark,
        [(n, day(day_offset)) for n, day_offset in records],
        "n int, ingest_date date",
    )


def test_parquet_files_use_utc_and_omit_partition_and_index_columns(spark, root):
    write_partition(
        frame(spark, [(parse_utc("2025-09-01 10:00"),)], "time timestamp"),
        root,
        "things",
    )
    table = pq.read_table(f"{root}/things/ingest_date={utc_today()}", partitioning=None)
    assert [(field.name, str(field.type)) for field in table.schema] == [
        ("time", "timestamp[us, tz=UTC]")
    ]
    assert sorted_rows(table) == [(parse_utc("2025-09-01 10:00"),)]


def test_rerun_overwrites_only_target_partition_even_with_empty_input(spark, store):
    store.write_days(make_dated_df(spark, (1, 0), (2, 1), (3, 2), (4, 3)))
    mtimes_before = get_data_file_mtimes(store.day_path(day(3)))
    store.write_day(make_dated_df(spark), day(0))
    store.write_day(make_dated_df(spark, (5, 9), (6, 9)), day(1))
    store.write_days(make_dated_df(spark, (7, 2)))
    assert sorted_rows(store.read()) == [
        (4, day(3)),
        (5, day(1)),
        (6, day(1)),
        (7, day(2)),
    ]
    assert sorted_rows(store.counts()) == [
        (day(0), 0),
        (day(1), 2),
        (day(2), 1),
        (day(3), 1),
    ]
    assert get_data_file_mtimes(store.day_path(day(3))) == mtimes_before


@pytest.mark.parametrize("days", [0, 3, 40])
def test_prepartitioned_write_creates_one_file_per_day_regardless_of_days_per_task(
    spark, store, days
):
    df = make_dated_df(
        spark, *((n, day_offset) for n in range(2) for day_offset in range(days))
    ).coalesce(1)
    conf_before = spark.conf.getAll
    assert store.write_days(df, is_gathered=True) == 2 * days
    assert (
        sorted_rows(store.read()) == sorted_rows(df)
        and len(get_data_file_mtimes(store.path)) == days
    )
    assert spark.conf.getAll == conf_before


def test_read_range_prunes_partitions(spark, store):
    assert store.read().count() == 0
    store.write_days(make_dated_df(spark, (1, 0), (2, 1), (3, 4)))
    assert sorted_rows(store.read_range(day(1), day(3))) == [(2, day(1))]
    assert all(
        f"ingest_date={day(1)}" in path
        for path in store.read_range(day(1), day(3)).inputFiles()
    )
    assert store.read_range(day(2), day(3)).count() == 0


@pytest.mark.parametrize("method, call", [("write_bytes", 1), ("move", 1), ("move", 2)])
def test_append_once_is_idempotent_after_interruption(spark, store, method, call):
    store.append_once(make_dated_df(spark, (1, 0)), "first")
    with stopping(FileSystem, method, call):
        store.append_once(make_dated_df(spark, (2, 0), (3, 1)), "second")
    for _ in range(2):
        store.append_once(make_dated_df(spark, (2, 0), (3, 1)), "second")
    assert sorted_rows(store.read()) == [(1, day(0)), (2, day(0)), (3, day(1))]


def test_truncated_state_file_falls_back_to_previous_version(spark, root):
    state = StateFile(spark, root)
    assert state.load() == {}
    for step in range(3):
        state.save({"step": step})
    assert state.load() == {"step": 2}
    # Simulate corruption by truncating the latest state file.
    for path in Path(root).glob("*state-0.json*"):
        path.write_bytes(b"")
    assert state.load() == {"step": 1}


def test_merge_table_rewrites_only_changed_partitions_and_bounds_file_count(
    spark, root
):
    table = MergeTable(
        spark, root, "key int, value int", partition_by=F.expr("key DIV 10")
    )
    table.replace(frame(spark, [(1, 0), (2, 0), (11, 0), (21, 0)], table.schema))
    mtimes_before = get_data_file_mtimes(f"{root}/part=1")
    for value in (1, 2, 3):
        table.upsert(frame(spark, [(2, value), (3, value)], table.schema), ["key"])
    table.replace(frame(spark, [], table.schema), ["2"])
    assert sorted(sorted_rows(table.read())) == [(1, 0), (2, 3), (3, 3), (11, 0)]
    assert get_data_file_mtimes(f"{root}/part=1") == mtimes_before
    assert len(get_data_file_mtimes(f"{root}/part=0")) == 2


def test_interrupted_replace_leaves_table_unchanged(spark, root):
    table = MergeTable(spark, root, "n int")
    for n in (1, 2):
        table.replace(frame(spark, [(n,)], "n int"), note={"n": n})
    with stopping(StateFile, "save"):
        table.replace(table.read().selectExpr("n + 10 AS n"), note={"n": 12})
    assert (sorted_rows(table.read()), table.note) == ([(2,)], {"n": 2})
    table.replace(table.read().selectExpr("n + 1 AS n"))
    assert sorted_rows(table.read()) == [(3,)]


def test_overwrite_failing_in_final_stage_leaves_partition_unchanged(spark, store):
    store.write_day(make_dated_df(spark, (1, 0)), day(0))
    with pytest.raises(Exception, match="made up for the test"):
        store.write_day(
            spark.range(9).select(
                F.raise_error("made up for the test").cast("int").alias("n")
            ),
            day(0),
        )
    assert sorted_rows(store.read()) == [(1, day(0))]


def test_overwrite_interrupted_between_renames_is_completed_by_next_write(spark, store):
    store.write_day(make_dated_df(spark, (1, 0)), day(0))
    with stopping(FileSystem, "move", 2):
        store.write_day(make_dated_df(spark, (2, 0)), day(0))
    store.write_day(make_dated_df(spark, (3, 1)), day(1))
    assert sorted_rows(store.read()) == [(2, day(0)), (3, day(1))]
