"""The daily load from landed files, and the gates around it. All files here are made up for the tests."""

import logging
import shutil

import pyarrow.parquet as pq
import pytest

from quayline.datasets import TRANSACTIONS
from quayline.errors import ReconciliationError
from quayline.plans import quality, quarantine
from quayline.plans.inputs import InputTables
from quayline.sinks.day_store import DatePartitionedStore, published
from tests import made_up
from tests.made_up import day
from tests.support import (
    get_data_file_mtimes,
    sorted_rows,
    query_rows,
    stopping,
    parse_utc,
    write_tables,
)

FILES = {
    "csv_files": made_up.make_landed_file_rows(made_up.CSV_FILES, "csv"),
    "workbook_files": made_up.make_landed_file_rows(made_up.WORKBOOKS, "xlsb"),
}


def test_every_raw_row_is_either_quarantined_or_published(
    spark, awkward_dir, root, caplog
):
    caplog.set_level(logging.INFO, "quayline")
    quarantined_count = quarantine.quarantine_transactions(
        spark, awkward_dir, root, day(0)
    ).count()
    query = """SELECT txn_id, user_id, amount, currency, txn_time, amount / rate
        FROM typed_transactions JOIN current_rates USING (currency)"""
    valid_rows = [row for row in query_rows(awkward_dir, query) if None not in row]
    assert sorted_rows(
        published(spark, root, TRANSACTIONS).read().drop("ingest_date")
    ) == sorted_rows(set(valid_rows))
    assert (
        len(valid_rows) + quarantined_count
        == InputTables(spark, awkward_dir).raw(TRANSACTIONS).count()
    )
    assert (
        f"transactions: {len(valid_rows)} rows passed and {quarantined_count} were quarantined"
        in caplog.messages
    )


@pytest.mark.parametrize(
    "damage",
    [lambda df: df.filter("currency IS NOT NULL"), lambda df: df.union(df.limit(1))],
)
def test_reconciliation_fails_on_missing_or_duplicated_rows(spark, awkward_dir, damage):
    inputs = InputTables(spark, awkward_dir)
    with pytest.raises(ReconciliationError, match="1 currencies"):
        quality.reconcile(
            quality.compute_expected_totals(inputs.raw(TRANSACTIONS)),
            damage(inputs.transactions_in_usd()),
        )


def test_quality_metrics_rerun_overwrites_only_affected_partitions(
    spark, tmp_path, root
):
    def run_quality_metrics(run_name, *day_offsets):
        clicks = [(1, "s", "/", None, "d", "l", day(offset)) for offset in day_offsets]
        data_dir = write_tables(
            tmp_path / run_name,
            raw_clickstream=clicks,
            rate_responses=[made_up.VALID_RESPONSE],
        )
        return quality.daily_quality_metrics(spark, data_dir, root)

    run_quality_metrics("first", 0, 1)
    mtimes_before = get_data_file_mtimes(f"{root}/quality_metrics/landed_on={day(0)}")
    assert (
        sorted_rows(
            run_quality_metrics("second", 1, 1).select("landed_on", "row_count")
        )
        == [(day(0), 1)] * 6 + [(day(1), 2)] * 6
    )
    assert (
        mtimes_before
        and get_data_file_mtimes(f"{root}/quality_metrics/landed_on={day(0)}")
        == mtimes_before
    )


def test_volume_alerts_warn_only_outside_inclusive_thresholds(spark, tmp_path, caplog):
    counts = [4] * 7 + [2, 6, 1, 7, 0, 4]
    clicks = [
        (1, "s", "/", None, "d", "l", day(offset))
        for offset, count in enumerate(counts)
        for _ in range(count)
    ]
    data_dir = write_tables(tmp_path, raw_clickstream=clicks)
    alerts_df = quality.volume_alerts(spark, data_dir).filter("dataset = 'clickstream'")
    statuses = [row.status for row in alerts_df.orderBy("landed_on").collect()]
    assert statuses == ["no_baseline"] * 7 + [
        "ok",
        "ok",
        "low",
        "high",
        "missing",
        "ok",
    ]
    assert sum("clickstream" in message for message in caplog.messages) == 3


def test_quarantine_release_retry_publishes_repaired_rows_exactly_once(
    spark, tmp_path, root
):
    currencies_by_txn = {
        "A": ["EUR", "eur"],
        "B": [" eur", "Eur ", "eur"],
        "C": ["xxx"],
        None: ["usd"],
    }
    raw_rows = [
        (txn_id, 1, 5.0, code, "2025-10-27", day(0))
        for txn_id, codes in currencies_by_txn.items()
        for code in codes
    ]
    data_dir = write_tables(
        tmp_path, raw_transactions=raw_rows, rate_responses=[made_up.VALID_RESPONSE]
    )
    quarantine.quarantine_transactions(spark, data_dir, root, day(0))
    with stopping(DatePartitionedStore, "exchange"):
        quarantine.release_quarantine(spark, data_dir, root, ingest_date=day(1))
    summary_df = quarantine.release_quarantine(
        spark, data_dir, root, ingest_date=day(1)
    )
    assert sorted_rows(summary_df) == [
        ("EUR", 4, 0, 1, 10.0),
        ("USD", 1, 1, 0, None),
        ("XXX", 1, 1, 0, None),
    ]
    published_df = (
        published(spark, root, TRANSACTIONS).read().select("txn_id", "ingest_date")
    )
    assert sorted_rows(published_df) == [("A", day(0)), ("B", day(1))]
    assert sorted_rows(
        quarantine.get_quarantine_store(spark, root).read().select("currency")
    ) == [("usd",), ("xxx",)]
    mtimes_before = get_data_file_mtimes(root)
    quarantine.release_quarantine(spark, data_dir, root)
    assert get_data_file_mtimes(root) == mtimes_before
