import math
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from quayline.datasets import CLICKSTREAM, TRANSACTIONS
from quayline.errors import ReconciliationError, StorageError
from quayline.plans import erasure, upkeep
from quayline.runtime.filesystem import FileSystem
from quayline.sinks import compaction, day_store
from quayline.sinks.day_store import published
from tests.made_up import day, midnight
from tests.support import (
    get_data_file_mtimes,
    frame,
    get_executed_plan,
    sorted_rows,
    stopping,
)


@pytest.fixture
def clicks(spark, root):
    """Return a clickstream store with two six-file partitions and one single-file partition."""
    store = published(spark, root, CLICKSTREAM)
    df = frame(
        spark,
        [(n % 50, f"s{n % 5}", "/", midnight(0), None, None) for n in range(120)],
        CLICKSTREAM.schema,
    )
    for day_offset, num_files in enumerate([6, 6, 1]):
        store.write_day(df.repartition(num_files), day(day_offset))
    return store


@pytest.fixture
def transactions(spark, root):
    store = published(spark, root, TRANSACTIONS)
    records = [
        ("T", 1, 1.0, None, midnight(-day_offset), 2.0, day(day_offset))
        for day_offset in (0, 1, 1, 3)
    ]
    store.write_days(
        frame(spark, records, f"{TRANSACTIONS.published_schema}, ingest_date date")
    )
    return store


def test_range_read_filters_by_ingest_date(spark, root, transactions):
    result_df = upkeep.read_published_range(spark, root, days=3)
    assert sorted_rows(result_df) == [
        (day(1), None, 2, 4.0, midnight(-1)),
        (day(3), None, 1, 2.0, midnight(-3)),
    ]
    assert len(result_df.inputFiles()) == 2


def test_compaction_preserves_rows_and_skips_compacted_partitions(spark, root, clicks):
    rows_before = sorted_rows(clicks.read())
    compacted_mtimes = get_data_file_mtimes(clicks.day_path(day(2)))
    report_rows = sorted_rows(upkeep.compact_partitions(spark, root))
    assert report_rows == [
        (day(0), 120, 5, 6, 1),
        (day(1), 120, 5, 6, 1),
        (day(2), 120, 5, 1, 1),
    ]
    assert sorted_rows(clicks.read()) == rows_before
    assert get_data_file_mtimes(clicks.day_path(day(2))) == compacted_mtimes


def test_large_partition_is_compacted_into_multiple_files(spark, root, clicks):
    partition_bytes = sum(
        path.stat().st_size for path in Path(clicks.day_path(day(0))).glob("*.parquet")
    )
    report_rows = sorted_rows(
        upkeep.compact_partitions(
            spark, root, target_bytes=math.ceil(partition_bytes / 2.5)
        )
    )
    assert report_rows[0] == (day(0), 120, 5, 6, 3)


@pytest.mark.parametrize("rename", [2, 3])
def test_compaction_recovers_from_failure_between_renames(clicks, rename):
    rows_before = sorted_rows(clicks.read())
    with stopping(FileSystem, "move", rename):
        compaction.Compaction(clicks).run()
    compaction.Compaction(clicks).run()
    assert (
        sorted_rows(clicks.read()) == rows_before
        and len(get_data_file_mtimes(clicks.path)) == 3
    )


def test_compaction_keeps_original_files_when_reconciliation_fails(clicks, monkeypatch):
    mtimes_before = get_data_file_mtimes(clicks.path)
    original_write = compaction.write_parquet
    monkeypatch.setattr(
        compaction,
        "write_parquet",
        lambda df, *args, **kwargs: original_write(df.limit(200), *args, **kwargs),
    )
    with pytest.raises(ReconciliationError):
        compaction.Compaction(clicks).run()
    assert get_data_file_mtimes(clicks.path) == mtimes_before


def test_retention_logs_and_archives_only_expired_partitions(spark, root, transactions):
    mtimes_before = get_data_file_mtimes(transactions.path)
    report_df = upkeep.expire_partitions(spark, root, today=day(3), retention_days=3)
    assert sorted_rows(report_df.drop("dataset")) == [
        (day(0), "expired", 1, 0),
        (day(1), "kept", 2, 2),
        (day(3), "kept", 1, 1),
    ]
    assert [
        row[2] for row in sorted_rows(upkeep.expire_partitions(spark, root, day(3), 3))
    ] == ["kept", "kept"]
    (archive_dir,) = Path(root, "_archive").iterdir()
    assert (
        get_data_file_mtimes(transactions.path)
        | get_data_file_mtimes(f"{archive_dir}/transactions")
        == mtimes_before
    )
    assert [
        row[:3] for row in sorted_rows(spark.read.parquet(f"{root}/_logs/expired_days"))
    ] == [("transactions", day(0), 1)]


def test_export_loads_only_new_and_changed_partitions(spark, root, transactions):
    def run_export():
        return [
            row[1:]
            for row in sorted_rows(upkeep.export_to_warehouse(spark, root, "exported"))
        ]

    spark.sql("CREATE NAMESPACE exported")
    assert run_export() == [
        (day(0), "loaded", 1, 1),
        (day(1), "loaded", 2, 2),
        (day(3), "loaded", 1, 1),
    ]
    corrected_df = frame(
        spark, [("U", 1, 1.0, "EUR", None, 9.0)], TRANSACTIONS.published_schema
    )
    transactions.write_day(corrected_df, day(0))
    transactions.write_day(corrected_df.limit(0), day(1))
    assert run_export() == [
        (day(0), "loaded", 1, 1),
        (day(1), "loaded", 0, 0),
        (day(3), "unchanged", 1, 1),
    ]
    assert sorted_rows(spark.table("exported.transactions")) == sorted_rows(
        transactions.read()
    )

    transactions.archive([day(0)], "expired")
    assert run_export()[0] == (day(0), "only_in_warehouse", 0, 1)
    assert sorted_rows(
        upkeep.export_to_warehouse(spark, root, "exported", remove_absent=True)
    )[0][2:] == ("removed", 0, 0)
    assert sorted_rows(spark.table("exported.transactions")) == sorted_rows(
        transactions.read()
    )


def test_compaction_preserves_columns_across_mixed_schemas(spark, root, clicks):
    clicks.append(
        clicks.read([day(0)])
        .limit(3)
        .selectExpr("*", "'a.csv' AS file_path", "map(1, 2) AS tags")
    )
    rows_before = sorted_rows(clicks.stored([day(0)]))
    upkeep.compact_partitions(spark, root)
    assert (
        sorted_rows(clicks.stored([day(0)])) == rows_before
        and len(get_data_file_mtimes(clicks.day_path(day(0)))) == 1
    )


def test_erasure_includes_archive_recovers_from_failure_and_preserves_other_data(
    spark, tmp_path, root
):
    store = published(spark, root, CLICKSTREAM)
    for day_offset, user_ids in [(0, [1]), (0, [1, 2, None]), (1, [1, 3]), (2, [2])]:
        store.write_day(
            frame(
                spark,
                [(user_id, "kept") for user_id in user_ids],
                "user_id bigint, note string",
            ),
            day(day_offset),
        )
    unaffected_mtimes = get_data_file_mtimes(store.day_path(day(2)))
    (tmp_path / "ids.txt").write_text("1\n3\n\n1\n99\n")
    erasure_args = spark, root, str(tmp_path / "ids.txt"), str(tmp_path / "handover")
    with stopping(FileSystem, "move", 2):
        erasure.erase_users(*erasure_args)

    report_rows = [row[1:] for row in sorted_rows(erasure.erase_users(*erasure_args))]
    assert report_rows == [
        (day(0), 2, 2, 1, 1, False),
        (day(1), 2, 0, 2, 0, True),
        (day(2), 1, 1, 1, 1, False),
    ]
    assert sorted_rows(store.stored([day(0)])) == [
        (2, "kept", day(0)),
        (None, "kept", day(0)),
    ]
    assert get_data_file_mtimes(store.day_path(day(2))) == unaffected_mtimes
    tables = [
        pq.read_table(f"{root}/{path}")
        for path in get_data_file_mtimes(root)
        if not path.startswith("_logs")
    ]
    assert {
        user_id for table in tables for user_id in table["user_id"].to_pylist()
    } == {2, None}
    assert (
        spark.read.parquet(f"{root}/_logs/erased_rows")
        .filter(f"folder = '{store.path}'")
        .first()
        .row_count
        == 2
    )
    with pytest.raises(StorageError, match="outside"):
        erasure.erase_users(*erasure_args[:3], f"{root}/inside")


def run_erasure(spark, root, *user_ids):
    report_df = erasure.erase(
        frame(spark, zip(user_ids), "user_id bigint"), root, f"{root}-handover"
    )
    return sorted(sorted_rows(report_df.drop("dataset")))


@pytest.fixture
def write_plans(monkeypatch):
    """Capture the executed plan of each DataFrame that a store writes after this fixture is set up."""
    plans = []
    original_write = day_store.write_parquet

    def capture_plan_and_write(df, *args):
        plans.append(get_executed_plan(df))
        original_write(df, *args)

    monkeypatch.setattr(day_store, "write_parquet", capture_plan_and_write)
    return plans


def test_erasure_does_not_shuffle_retained_rows(spark, root, clicks, write_plans):
    expected_rows = sorted_rows(clicks.read().filter("user_id != 1"))
    files_before = get_data_file_mtimes(clicks.path)
    run_erasure(spark, root, 1)
    (plan,) = write_plans
    assert "Exchange hashpartitioning" not in plan
    assert sorted_rows(clicks.read()) == expected_rows and len(
        get_data_file_mtimes(clicks.path)
    ) <= len(files_before)


def test_erasure_repartitions_by_ingest_date_after_shuffle_join(
    spark, root, clicks, write_plans, as_if_large
):
    run_erasure(spark, root, 1)
    (plan,) = write_plans
    assert (
        "Exchange hashpartitioning(ingest_date" in plan
        and len(get_data_file_mtimes(clicks.path)) == 3
    )


@pytest.mark.parametrize("is_large", [False, True])
def test_erasure_report_handles_null_users_duplicates_and_empty_partitions(
    spark, root, request, is_large
):
    if is_large:
        request.getfixturevalue("as_if_large")
    store = published(spark, root, CLICKSTREAM)
    for day_offset, user_ids in enumerate(
        [[1, 1, 2, 2, 2, 2, None], [1], [], [None, None], [2, 3, 3]]
    ):
        store.write_day(frame(spark, zip(user_ids), "user_id bigint"), day(day_offset))
    first_report = run_erasure(spark, root, 1, 1, None, 99)
    assert first_report == [
        (day(0), 7, 5, 2, 1, True),
        (day(1), 1, 0, 1, 0, True),
        (day(2), 0, 0, 0, 0, False),
        (day(3), 2, 2, 0, 0, False),
        (day(4), 3, 3, 2, 2, False),
    ]
    assert run_erasure(spark, root, 1) == [
        (date, row_count, row_count, user_count, user_count, False)
        for date, _, row_count, _, user_count, _ in first_report
    ]
