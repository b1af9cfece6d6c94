"""Tests for the streaming jobs, covering checkpoint restarts between batches and recovery from mid-batch failures."""

from itertools import count

import pyarrow.parquet as pq
import pytest

from quayline.runtime.filesystem import FileSystem, StateFile
from quayline.sinks.day_store import DatePartitionedStore
from quayline.sinks.ledger import FileLedger
from quayline.sinks.merge_table import MergeTable
from quayline.sources.rates import RateSnapshot
from quayline.sources.tables import SCHEMAS, stream_table
from quayline.streaming.behaviour import ClicksBeforePurchaseStream, VisitStream
from quayline.streaming.job import AVAILABLE_NOW
from quayline.streaming.monitoring import HourlyRevenueStream, QualityAlertStream
from quayline.streaming.publishing import (
    ClickStream,
    LandedFileStream,
    LiveRateStream,
    TransactionStream,
)
from tests.made_up import TRANSACTION_HEADERS, day, midnight, make_rate_body
from tests.support import (
    make_arrow_table,
    get_data_file_mtimes,
    get_executed_plan,
    sorted_rows,
    stopping,
    parse_utc,
)

RATES = RateSnapshot({"EUR": 0.5})


@pytest.fixture
def feed(spark, tmp_path, root):
    """Return a function that appends a batch to each source table and runs a job over all available input."""
    file_ids = count()

    def run_job(job_type, *args, **batches):
        for table, records in batches.items():
            (tmp_path / table).mkdir(exist_ok=True)
            if records:
                pq.write_table(
                    make_arrow_table(records, SCHEMAS[table]),
                    tmp_path / table / f"{next(file_ids)}.parquet",
                )
        job = job_type(spark, root, AVAILABLE_NOW)
        run_job.queries = job.start(
            *(stream_table(spark, str(tmp_path / table), table) for table in batches),
            *args,
        )
        for query in run_job.queries:
            query.awaitTermination()
        return job

    return run_job


def make_timestamp(day_offset, time_of_day="00:00"):
    return f"{day(day_offset)} {time_of_day}"


def make_transaction(txn_id, time, ingest_day_offset, amount=5.0, user=1):
    return txn_id, user, amount, "EUR", time, day(ingest_day_offset)


def make_click(time, ingest_day_offset, user=1, session="s"):
    return user, session, "/", time, None, None, day(ingest_day_offset)


def test_deduplicates_transactions_regardless_of_lateness(feed):
    feed(
        TransactionStream,
        RATES,
        raw_transactions=[
            make_transaction("A", make_timestamp(0), 0),
            make_transaction("B", None, 0),
        ]
        * 2,
    )
    later_batch = [
        make_transaction("C", make_timestamp(900), 900),
        make_transaction("A", f"{day(0)}T02:00+02:00", 900),
        make_transaction("B", "junk", 900),
    ]
    job = feed(TransactionStream, RATES, raw_transactions=later_batch)
    assert sorted_rows(job.result().select("txn_id", "amount_in_usd")) == [
        ("A", 10.0),
        ("B", 10.0),
        ("C", 10.0),
    ]


@pytest.mark.parametrize("step", ["write_bytes", "move_into"])
def test_mid_batch_failure_preserves_rows_and_deduplication_state(feed, root, step):
    with stopping(FileSystem, step):
        feed(
            TransactionStream,
            RATES,
            raw_transactions=[
                make_transaction(str(n), make_timestamp(0), 0) for n in range(20)
            ],
        )
    job = feed(
        TransactionStream,
        RATES,
        raw_transactions=[
            make_transaction(str(n), make_timestamp(0), 1) for n in range(30)
        ],
    )
    assert sorted_rows(job.result().select("txn_id")) == sorted_rows(
        (str(n),) for n in range(30)
    )
    assert len(get_data_file_mtimes(f"{root}/transactions")) == 2


def test_click_deduplication_state_expires_after_allowed_lateness(feed):
    feed(
        ClickStream,
        raw_clickstream=[
            make_click(make_timestamp(0), 0),
            make_click(make_timestamp(4, "23:59:59.999999"), 3),
        ],
    )
    feed(
        ClickStream,
        raw_clickstream=[make_click(None, 3), make_click(make_timestamp(5), 3)],
    )
    feed(
        ClickStream,
        raw_clickstream=[
            make_click(make_timestamp(0), 3),
            make_click(make_timestamp(0), 3, user=2),
            make_click(make_timestamp(30), 30),
        ],
    )
    job = feed(ClickStream, raw_clickstream=[make_click(make_timestamp(0), 31)] * 2)
    assert feed.queries[0].lastProgress.stateOperators[0].numRowsRemoved == 3
    assert sorted_rows(job.result().groupBy("route").count()) == [
        ("future", 1),
        ("late", 2),
        ("no_time", 1),
        ("published", 4),
    ]


def test_file_is_published_once_when_batch_is_replayed(feed):
    content = f"{TRANSACTION_HEADERS}\nA,1,5,EUR,2025-10-27\nA,1,5.0,EUR,2025-10-27\n".encode()
    with stopping(FileLedger, "record"):
        feed(
            LandedFileStream,
            RATES,
            csv_files=[
                ("a", "transactions", day(0), content),
                ("b", "other", day(0), b""),
            ],
        )
    job = feed(
        LandedFileStream, RATES, csv_files=[("c", "transactions", day(0), content)]
    )
    ledger_df = job.result().drop("dataset", "ingest_date")
    assert sorted_rows(ledger_df) == [
        ("a", True, 2, 1),
        ("b", False, 0, 0),
        ("c", True, 2, 1),
    ]


def test_live_rates_persist_across_failures_and_restarts(feed, caplog):
    def run_batch(transactions, responses):
        return feed(
            LiveRateStream, raw_transactions=transactions, rate_responses=responses
        )

    responses = [
        (1, midnight(1), 200, make_rate_body(EUR=0.5)),
        (3, midnight(3), 200, make_rate_body(EUR=5)),
    ]
    run_batch(
        [make_transaction("early", None, 0), make_transaction("first", None, 1)],
        responses,
    )
    with stopping(DatePartitionedStore, "days"):
        run_batch(
            [make_transaction("outage", None, 2), make_transaction("new", None, 3)],
            [(2, midnight(2), 500, None)],
        )
    result_df = (
        run_batch([], []).result().select("txn_id", "response_id", "amount_in_usd")
    )
    assert sorted_rows(result_df) == [
        ("early", None, None),
        ("first", 1, 10.0),
        ("new", 3, 1.0),
        ("outage", 1, 10.0),
    ]
    assert f"Rate response 2 of {day(2)} failed: malformed" in caplog.messages


def test_late_row_updates_hourly_revenue_without_double_counting_on_replay(feed):
    feed(
        HourlyRevenueStream,
        RATES,
        raw_transactions=[
            make_transaction("A", make_timestamp(0), 0),
            make_transaction("B", make_timestamp(400), 400),
        ],
    )
    late_batch = [
        make_transaction("A", make_timestamp(0), 401),
        make_transaction("C", make_timestamp(0, "00:59"), 401, -1.0),
    ]
    with stopping(StateFile, "save"):
        feed(HourlyRevenueStream, RATES, raw_transactions=late_batch)
    job = feed(HourlyRevenueStream, RATES, raw_transactions=[])
    assert sorted_rows(job.result()) == [
        (midnight(0), "EUR", 2, 8.0, 10.0),
        (midnight(400), "EUR", 1, 10.0, 10.0),
    ]


def test_warns_once_when_day_crosses_alert_threshold(feed, caplog):
    def run_batch(*transactions):
        return sorted_rows(
            feed(
                QualityAlertStream, raw_transactions=transactions, raw_clickstream=[]
            ).result()
        )

    valid = make_transaction("A", make_timestamp(0), 0)
    incomplete = make_transaction(None, make_timestamp(0), 0)
    assert (
        run_batch(valid, valid, valid, incomplete)
        == [("transactions", day(0), 4, 1, 0, False)]
        and not caplog.messages
    )
    assert run_batch(incomplete) == [("transactions", day(0), 5, 2, 0, True)]
    assert run_batch(make_transaction("A", "junk", 0)) == [
        ("transactions", day(0), 6, 2, 1, True)
    ]
    assert len(caplog.messages) == 1


def test_visits_stay_open_until_no_click_can_extend_them(feed):
    feed(
        VisitStream,
        raw_clickstream=[
            make_click(make_timestamp(0, "23:30"), 0),
            make_click(make_timestamp(1, "00:30"), 1),
            make_click(make_timestamp(4), 4, user=2),
        ],
    )
    job = feed(
        VisitStream,
        raw_clickstream=[
            make_click(make_timestamp(1), 4, session="t"),
            make_click(make_timestamp(1, "00:30"), 4),
        ],
    )
    merged_visit = (
        1,
        parse_utc(make_timestamp(0, "23:30")),
        parse_utc(make_timestamp(1, "00:30")),
        3,
        2,
    )
    assert job.store.read().count() == 0 and merged_visit in sorted_rows(job.result())

    with stopping(DatePartitionedStore, "append_once"):
        feed(VisitStream, raw_clickstream=[make_click(make_timestamp(5), 5, user=3)])
    job = feed(
        VisitStream,
        raw_clickstream=[make_click(make_timestamp(5, "00:30:00.000001"), 5, user=3)],
    )
    assert sorted_rows(job.store.read()) == [(*merged_visit, day(5))]
    assert [row[0] for row in sorted_rows(job.result())] == [1, 2, 3, 3]
    assert (
        job.backlog.read().filter("user_id = 1").count()
        == job.carried.read().count()
        == 0
    )


def test_batch_only_appends_to_backlog_when_no_day_is_finalized(feed, root):
    job = feed(
        VisitStream,
        raw_clickstream=[
            make_click(make_timestamp(day_offset), day_offset)
            for day_offset in range(6)
        ],
    )
    mtimes_before = get_data_file_mtimes(root)
    feed(
        VisitStream,
        raw_clickstream=[
            make_click(make_timestamp(4, "00:10"), 5),
            make_click(make_timestamp(4), 5),
        ],
    )
    (added_file,) = get_data_file_mtimes(root).items() ^ mtimes_before.items()
    assert added_file[0].startswith(f"visits_backlog/open_day={day(4)}")
    assert [row[3] for row in sorted(sorted_rows(job.result()))] == [1, 1, 1, 1, 2, 1]


def test_warns_on_out_of_order_ingest_date(feed, caplog):
    for day_offset in (9, 2):
        feed(
            VisitStream,
            raw_clickstream=[make_click(make_timestamp(day_offset), day_offset)],
        )
    assert caplog.messages == [
        f"clickstream: {day(2)} came after {day(9)}, so settled results may miss it"
    ]


@pytest.mark.parametrize("ahead", ["raw_transactions", "raw_clickstream"])
def test_join_is_correct_when_either_stream_lags(feed, ahead):
    click_times = ["09:29:59.999999", "09:30", "10:00", "10:00", "10:00:00.000001"]
    batches = {
        "raw_transactions": [
            [
                make_transaction("A", make_timestamp(0, "10:00"), 0),
                make_transaction("B", make_timestamp(20), 20),
            ],
            [make_transaction("C", make_timestamp(40), 40)],
        ],
        "raw_clickstream": [
            [
                *(
                    make_click(make_timestamp(0, time_of_day), 0)
                    for time_of_day in click_times
                ),
                make_click(make_timestamp(19), 19),
            ],
            [make_click(make_timestamp(40), 40)],
        ],
    }
    for table in sorted(batches, key=lambda name: name != ahead):
        for records in batches[table]:
            job = feed(
                ClicksBeforePurchaseStream,
                **dict.fromkeys(batches, []) | {table: records},
            )
    assert [(row[0], *row[5:]) for row in sorted_rows(job.result())] == [
        (
            "A",
            2,
            parse_utc(make_timestamp(0, "09:30")),
            parse_utc(make_timestamp(0, "10:00")),
        ),
        ("B", 0, None, None),
        ("C", 1, midnight(40), midnight(40)),
    ]
    assert sorted_rows(job.store.read().select("txn_id")) == [("A",), ("B",)]


def test_deduplicates_transactions_when_clickstream_is_ahead(feed):
    original_txn = make_transaction("A", make_timestamp(0), 0)
    feed(
        ClicksBeforePurchaseStream,
        raw_transactions=[original_txn],
        raw_clickstream=[
            make_click(make_timestamp(0), 0),
            make_click(make_timestamp(9), 9),
        ],
    )
    duplicate_and_new_txns = [
        make_transaction("A", make_timestamp(0), 3),
        make_transaction("B", make_timestamp(0), 3),
    ]
    feed(
        ClicksBeforePurchaseStream,
        raw_transactions=duplicate_and_new_txns,
        raw_clickstream=[],
    )
    job = feed(
        ClicksBeforePurchaseStream,
        raw_transactions=[make_transaction("C", make_timestamp(4), 4)],
        raw_clickstream=[],
    )
    assert sorted_rows(job.store.read().select("txn_id", "click_count")) == [
        ("A", 1),
        ("B", 1),
    ]


def test_lookback_window_includes_clicks_from_previous_finalized_day(feed):
    clicks = [
        make_click(make_timestamp(0, "23:29"), 0),
        make_click(make_timestamp(0, "23:30"), 0),
        make_click(make_timestamp(4), 4),
    ]
    feed(
        ClicksBeforePurchaseStream,
        raw_transactions=[make_transaction("A", make_timestamp(4), 4, user=2)],
        raw_clickstream=clicks,
    )
    job = feed(
        ClicksBeforePurchaseStream,
        raw_transactions=[make_transaction("B", make_timestamp(1), 4)],
        raw_clickstream=[],
    )
    assert sorted_rows(job.result().select("txn_id", "click_count")) == [
        ("A", 0),
        ("B", 1),
    ]
    assert job.backlog.days() == [day(1), day(4)]


def test_each_source_is_read_once_per_batch(feed):
    clicks = [
        make_click(make_timestamp(day_offset), day_offset) for day_offset in range(5)
    ]
    feed(
        ClicksBeforePurchaseStream,
        raw_transactions=[make_transaction("A", make_timestamp(4), 4)] * 2,
        raw_clickstream=clicks,
    )
    assert [source.numInputRows for source in feed.queries[0].lastProgress.sources] == [
        2,
        5,
    ]


def test_carryover_scan_pushes_down_time_filter_and_skips_transactions(
    feed, monkeypatch
):
    plans = []
    monkeypatch.setattr(
        MergeTable,
        "replace",
        lambda _, carryover_df, note: plans.append(get_executed_plan(carryover_df)),
    )
    clicks = [
        make_click(make_timestamp(0, "23:30"), 0),
        make_click(make_timestamp(4), 4),
    ]
    feed(
        ClicksBeforePurchaseStream,
        raw_transactions=[make_transaction("A", make_timestamp(4), 4)],
        raw_clickstream=clicks,
    )
    assert "GreaterThanOrEqual(click_time" in plans[0]
    assert plans[0].count("FileScan") == 1 and "txn_id" not in plans[0]


def test_filtered_rows_still_advance_stream_progress(feed):
    feed(
        ClicksBeforePurchaseStream,
        raw_transactions=[make_transaction(None, make_timestamp(0), 0)] * 2,
        raw_clickstream=[make_click(make_timestamp(0), 0)],
    )
    # The unparseable timestamp is synthetic test data.
    transactions = [
        make_transaction("no user", make_timestamp(4), 4, user=None),
        make_transaction("no time", None, 4),
        make_transaction("future", make_timestamp(6), 4),
    ]
    clicks = [
        make_click(make_timestamp(5), 5, user=None),
        make_click("junk", 5),
        make_click(make_timestamp(0), 5, session="late"),
    ]
    job = feed(
        ClicksBeforePurchaseStream,
        raw_transactions=transactions,
        raw_clickstream=clicks,
    )
    assert sorted_rows(
        job.store.read().select("txn_id", "click_count", "settled_on")
    ) == [(None, 1, day(5))]
    assert job.result().count() == 1


@pytest.mark.parametrize(
    "owner, step",
    [(FileSystem, "write_bytes"), (FileSystem, "move_into"), (StateFile, "save")],
)
def test_batch_replayed_after_failure_finalizes_days_once(feed, owner, step):
    transactions = [
        make_transaction("A", make_timestamp(0), 0),
        make_transaction("B", make_timestamp(4), 4),
    ]
    clicks = [make_click(make_timestamp(0), 0), make_click(make_timestamp(5), 5)]
    with stopping(owner, step):
        feed(
            ClicksBeforePurchaseStream,
            raw_transactions=transactions,
            raw_clickstream=clicks,
        )
    job = feed(ClicksBeforePurchaseStream, raw_transactions=[], raw_clickstream=[])
    assert sorted_rows(job.store.read().select("txn_id", "settled_on")) == [
        ("A", day(5))
    ]
    assert sorted_rows(job.result().select("txn_id", "click_count")) == [
        ("A", 1),
        ("B", 0),
    ]


@pytest.mark.parametrize(
    "job_type, total",
    [(TransactionStream, "count(*)"), (HourlyRevenueStream, "sum(txn_count)")],
)
def test_deduplication_treats_zero_and_negative_zero_as_equal(feed, job_type, total):
    job = feed(
        job_type,
        RATES,
        raw_transactions=[
            make_transaction("A", make_timestamp(0), 0, amount)
            for amount in (0.0, -0.0)
        ],
    )
    assert sorted_rows(job.result().selectExpr(total)) == [(1,)]


def test_out_of_order_clicks_are_published_or_quarantined(feed, caplog):
    for day_offset in (20, 1, 21, 2):
        job = feed(
            ClickStream,
            raw_clickstream=[
                make_click(make_timestamp(day_offset), day_offset, user=day_offset)
            ],
        )
    routes = dict(sorted_rows(job.result().select("user_id", "route")))
    assert (
        routes == {20: "published", 1: "published", 21: "published", 2: "out_of_order"}
        and job.result().count() == 4
    )
    assert "came out of order" in caplog.text
