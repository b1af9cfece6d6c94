"""Tests that loads produce the same rows when interrupted, rerun or batched differently."""

from pathlib import Path

import pytest

from quayline.datasets import CLICKSTREAM, DATASETS, TRANSACTIONS
from quayline.plans import deliveries, merging
from quayline.plans.inputs import InputTables, split_by_landing_date
from quayline.plans.plain_sql import load_statements
from quayline.runtime.filesystem import StateFile
from quayline.sinks.day_store import published
from quayline.sinks.ledger import FileLedger
from tests.made_up import VALID_RESPONSE, day, midnight, make_rate_body
from tests.support import (
    assert_matches_sql,
    get_data_file_mtimes,
    sorted_rows,
    query_rows,
    stopping,
    write_tables,
)


def make_transaction(day_offset, time="2025-10-27"):
    return "T1", 1, 5.0, "EUR", time, day(day_offset)


def make_click(day_offset, time="2025-10-27"):
    return 1, "s", "/", time, "d", "l", day(day_offset)


def test_resumed_load_skips_completed_days_and_reuses_original_rates(
    spark, tmp_path, root
):
    raw_tables = {
        "raw_transactions": [
            make_transaction(0),
            make_transaction(0),
            make_transaction(1),
            make_transaction(2),
        ],
        "raw_clickstream": [make_click(0)],
    }
    initial_dir = write_tables(
        tmp_path / "first", **raw_tables, rate_responses=[VALID_RESPONSE]
    )
    resume_dir = write_tables(
        tmp_path / "later",
        **raw_tables,
        rate_responses=[(2, midnight(1), 200, make_rate_body(EUR=5))],
    )
    with stopping(StateFile, "save", call=3):
        deliveries.ResumableLoad(
            InputTables(spark, initial_dir), root, days_per_step=1
        ).run()
    committed_file, uncommitted_file = sorted(get_data_file_mtimes(root).items())

    expected = [
        ("clickstream", day(0), 1, None, 2),
        ("transactions", day(0), 1, 10.0, 1),
        ("transactions", day(1), 1, 10.0, 2),
        ("transactions", day(2), 1, 10.0, 2),
    ]
    assert sorted_rows(deliveries.resume_etl(spark, resume_dir, root)) == expected
    final_mtimes = get_data_file_mtimes(root)
    assert (
        committed_file in final_mtimes.items()
        and uncommitted_file[0] not in final_mtimes
    )
    assert sorted_rows(deliveries.resume_etl(spark, resume_dir, root)) == expected
    assert get_data_file_mtimes(root) == final_mtimes


def test_delivery_that_fails_on_rerun_leaves_no_published_files(spark, tmp_path, root):
    def run_load(run_name, clicks):
        input_dir = write_tables(
            tmp_path / run_name,
            raw_transactions=[make_transaction(0)],
            raw_clickstream=clicks,
        )
        return deliveries.stage_counts(spark, input_dir, root)

    run_load("first", [make_click(0), make_click(1)])
    failures_df = run_load(
        "second", [make_click(0, None), make_click(1, "junk")]
    ).filter("status = 'failed'")
    failed_stages = sorted_rows(failures_df.select("dataset", "ingest_date", "stage"))
    assert failed_stages == [
        ("clickstream", day(1), "utc"),
        ("transactions", day(0), "published"),
    ]
    assert published(spark, root, CLICKSTREAM).days() == [day(0)]
    assert not get_data_file_mtimes(f"{root}/transactions")
    assert spark.read.parquet(f"{root}/_logs/stages").count() == 24


def test_backfill_logs_rates_used_and_skipped_days(spark, tmp_path, root, caplog):
    responses = [
        (7, midnight(1), 200, make_rate_body(EUR=0.5)),
        (3, midnight(3), 200, make_rate_body(EUR=5)),
    ]
    input_dir = write_tables(
        tmp_path,
        raw_transactions=[make_transaction(n) for n in range(4)],
        rate_responses=responses,
    )
    result_df = deliveries.backfill_transactions(spark, input_dir, root).select(
        "ingest_date", "amount_in_usd"
    )
    assert sorted_rows(result_df) == [(day(1), 10.0), (day(2), 10.0), (day(3), 1.0)]
    rates_log_df = spark.read.parquet(f"{root}/_logs/backfill_rates").drop("run_id")
    assert sorted_rows(rates_log_df) == [
        (day(0), None),
        (day(1), 7),
        (day(2), 7),
        (day(3), 3),
    ]
    assert caplog.messages == [
        f"Ingest day {day(0)} is skipped: no rates were known by then"
    ]


def test_incremental_load_recovers_from_interruption_and_skips_processed_files(
    spark, awkward_dir, root
):
    inputs = InputTables(spark, awkward_dir)
    load = merging.IncrementalLoad(spark, root)
    files_df = inputs.table("csv_files")
    with stopping(FileLedger, "record"):
        load.run(files_df.filter("file_path LIKE '%/0.csv'"), inputs.rates)
    partial_mtimes = get_data_file_mtimes(root)
    load.run(files_df, inputs.rates)
    final_mtimes = get_data_file_mtimes(root)
    load.run(files_df, inputs.rates)
    assert (
        partial_mtimes
        and partial_mtimes.items() <= final_mtimes.items()
        and get_data_file_mtimes(root) == final_mtimes
    )
    assert_matches_sql(
        load.summary(), awkward_dir, load_statements()["incremental_load"]
    )
    for dataset in DATASETS:
        full_load_rows = sorted_rows(
            row[:-1]
            for row in query_rows(
                awkward_dir, load_statements()[f"publish_{dataset.name}"]
            )
        )
        assert (
            sorted_rows(published(spark, root, dataset).read().drop("ingest_date"))
            == full_load_rows
        )


def test_upserts_are_atomic_idempotent_and_order_independent(spark, awkward_dir, root):
    inputs = InputTables(spark, awkward_dir)
    latest = merging.LatestTransactions(spark, root)
    first_batch, second_batch = (
        inputs.raw(TRANSACTIONS).filter(f"hash(txn_time) {op} 0") for op in ("<", ">=")
    )
    latest.merge(first_batch, inputs.rates)
    rows_before = sorted_rows(latest.table.read())
    with stopping(StateFile, "save"):
        latest.merge(second_batch, inputs.rates)
    assert sorted_rows(latest.table.read()) == rows_before
    for batch in (second_batch, first_batch):
        latest.merge(batch, inputs.rates)
    assert_matches_sql(
        latest.table.read(), awkward_dir, load_statements()["upsert_transactions"]
    )
    null_id_query = (
        "SELECT * EXCLUDE (landed_on) FROM cleaned_transactions WHERE txn_id IS NULL"
    )
    assert sorted_rows(latest.without_id.read().drop("landed_on")) == query_rows(
        awkward_dir, null_id_query
    )


def test_late_click_merge_is_idempotent_and_writes_only_affected_partitions(
    spark, tmp_path, root
):
    raw_clicks = [
        make_click(0),
        make_click(0, "2025-10-20"),
        make_click(0, "junk"),
        make_click(1),
        make_click(1, "2025-10-20 01:00"),
        make_click(1, None),
    ]
    first_batch, second_batch = split_by_landing_date(
        InputTables(spark, write_tables(tmp_path, raw_clickstream=raw_clicks)).raw(
            CLICKSTREAM
        ),
        5,
    )
    clicks = merging.ClicksByDay(spark, root)
    clicks.merge(first_batch)
    mtimes_before = get_data_file_mtimes(clicks.store.path)
    clicks.merge(second_batch)
    clicks.merge(second_batch)
    (added_file,) = (
        get_data_file_mtimes(clicks.store.path).items() ^ mtimes_before.items()
    )
    assert Path(added_file[0]).parent.name == "click_date=2025-10-20"
    assert sorted_rows(clicks.summary()) == [
        (day(-7), 2, 2, day(1)),
        (day(0), 1, 0, day(0)),
    ]
    assert sorted_rows(clicks.without_time.read()) == [make_click(0, None)]


@pytest.mark.parametrize("batches", [1, 4, 1_000])
def test_landing_date_batches_cover_every_row_exactly_once(spark, tmp_path, batches):
    raw_df = InputTables(
        spark,
        write_tables(tmp_path, raw_clickstream=[make_click(n * n) for n in range(6)]),
    ).raw(CLICKSTREAM)
    assert sorted_rows(
        row
        for batch in split_by_landing_date(raw_df, batches)
        for row in sorted_rows(batch)
    ) == sorted_rows(raw_df)


def test_deliveries_after_completed_load_use_updated_rates(spark, tmp_path, root):
    responses = [VALID_RESPONSE, (2, midnight(30), 200, make_rate_body(EUR=5))]
    for run_number in (1, 2):
        tables = {
            "raw_transactions": [make_transaction(0), make_transaction(30)][
                :run_number
            ],
            "rate_responses": responses[:run_number],
        }
        result_df = deliveries.resume_etl(
            spark, write_tables(tmp_path / str(run_number), **tables), root
        )
    assert sorted_rows(result_df.select("ingest_date", "usd_total")) == [
        (day(0), 10.0),
        (day(30), 1.0),
    ]
