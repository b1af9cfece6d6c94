import math
from datetime import date

import pytest
from hypothesis import strategies as st
from pyspark.errors import PySparkException

from quayline.errors import SchemaError
from quayline.operators import cleaning
from quayline.plans import cleaning as cleaning_jobs
from quayline.sources.rates import RateSnapshot
from tests.made_up import day
from tests.support import (
    frame,
    sorted_rows,
    get_shuffle_row_counts,
    parse_utc,
    write_tables,
)

RATES = RateSnapshot({"USD": 1.0, "EUR": 0.5})
RAW_SCHEMA = (
    "txn_id string, user_id bigint, amount double, currency string, txn_time string"
)


def test_normalize_columns_standardizes_names_and_reports_collisions(spark):
    df = spark.range(1).selectExpr("1", "2")
    assert cleaning.normalize_columns(df.toDF(" Txn Time ", "A.b")).columns == [
        "txn_time",
        "a.b",
    ]
    with pytest.raises(SchemaError, match="'User ID' and 'user_id'"):
        cleaning.normalize_columns(df.toDF("User ID", "user_id"))


def test_only_event_time_is_converted_by_default(spark):
    df = frame(
        spark, [("2025-09-01", "2025-09-02")], "click_time string, txn_time string"
    )
    assert sorted_rows(cleaning.timestamps_to_utc(df)) == [
        ("2025-09-01", parse_utc("2025-09-02"))
    ]
    assert sorted_rows(cleaning.timestamps_to_utc(df.drop("txn_time"))) == [
        (parse_utc("2025-09-01"),)
    ]
    assert sorted_rows(cleaning.timestamps_to_utc(df, df.columns)) == [
        (parse_utc("2025-09-01"), parse_utc("2025-09-02"))
    ]
    with pytest.raises(SchemaError, match="txn_time or click_time"):
        cleaning.timestamps_to_utc(df.toDF("a", "b"))


def test_dates_and_naive_timestamps_are_treated_as_utc(spark):
    df = spark.sql(
        "SELECT TIMESTAMP_NTZ'2025-09-01 10:00:00' AS a, DATE'2025-09-01' AS b"
    )
    assert sorted_rows(cleaning.timestamps_to_utc(df, ["a", "b"])) == [
        (parse_utc("2025-09-01 10:00"), parse_utc("2025-09-01"))
    ]


@pytest.mark.parametrize(
    "text, pattern",
    [
        ("01.09.2025 10:00", "dd.MM.yyyy HH:mm"),
        ("01.09.2025 12:00+0200", "dd.MM.yyyy HH:mmZ"),
    ],
)
def test_parses_custom_timestamp_format(spark, text, pattern):
    converted_df = cleaning.timestamps_to_utc(
        frame(spark, [(text,)], "txn_time string"), fmt=pattern
    )
    assert sorted_rows(converted_df) == [(parse_utc("2025-09-01 10:00"),)]


def test_invalid_timestamps_raise_or_become_null_and_nulls_pass_through(spark):
    df = frame(spark, [("junk",), (None,)], "click_time string")
    assert sorted_rows(cleaning.timestamps_to_utc(df, on_error="null")) == [
        (None,),
        (None,),
    ]
    assert sorted_rows(cleaning.timestamps_to_utc(df.filter("click_time IS NULL"))) == [
        (None,)
    ]
    with pytest.raises(PySparkException, match="Unreadable time in click_time: junk"):
        cleaning.timestamps_to_utc(df).collect()


@pytest.mark.parametrize(
    "job", ["clean_transactions", "clean_clickstream", "timestamps_to_utc"]
)
def test_strict_jobs_fail_on_invalid_timestamps(spark, awkward_dir, job):
    with pytest.raises(PySparkException, match="Unreadable time"):
        getattr(cleaning_jobs, job)(spark, awkward_dir, strict=True).collect()


def test_clean_parses_timestamps_before_deduplicating_and_keeps_extra_columns(spark):
    records = [
        ("T1", 10.0, "EUR", "2025-09-01 12:00:00", "x"),
        ("T1", 10.0, "EUR", "2025-09-01T17:30:00+05:30", "x"),
        ("T1", 11.0, "EUR", "2025-09-01 12:00:00", "x"),
        ("T2", math.nan, None, None, None),
        ("T2", None, None, None, None),
    ]
    df = frame(
        spark, records, "a string, b double, c string, d string, e string"
    ).repartition(5)
    cleaned_df = cleaning.clean(
        df.toDF(" Txn ID", "AMOUNT", "Currency ", "Txn Time", "App.Build"), RATES
    )
    assert cleaned_df.columns == [
        "txn_id",
        "amount",
        "currency",
        "txn_time",
        "app.build",
        "amount_in_usd",
    ]
    assert sorted_rows(cleaned_df) == [
        ("T1", 10.0, "EUR", parse_utc("2025-09-01 12:00"), "x", 20.0),
        ("T1", 11.0, "EUR", parse_utc("2025-09-01 12:00"), "x", 22.0),
        ("T2", None, None, None, None, None),
    ]


def test_first_landings_keeps_earliest_duplicate(spark):
    df = frame(
        spark,
        [(None, date(2025, 9, 3)), (None, date(2025, 9, 2))],
        "a string, landed_on date",
    )
    assert sorted_rows(cleaning.first_landings(df)) == [(None, date(2025, 9, 2))]


def test_drop_local_duplicates_keeps_each_distinct_row_once_per_partition(spark):
    unique_rows = [
        (None,) * 5,
        ("", None, None, "", ""),
        ("T2", 1, math.inf, "EUR", "junk"),
    ]
    df = frame(
        spark, [("T1", 1, 2.5, "EUR", "2025-09-01")] * 3_000 + unique_rows, RAW_SCHEMA
    ).repartition(3)
    deduped_df = cleaning.drop_local_duplicates(df)
    assert deduped_df.count() == 3 + len(unique_rows) and sorted_rows(
        deduped_df.distinct()
    ) == sorted_rows(df.distinct())


def test_union_batches_aligns_columns_by_name(spark):
    first_df = frame(spark, [(1, 2), (1, 2)], "a int, b int")
    second_df = frame(spark, [(4, 3)], "c int, b int")
    union_df = cleaning.union_batches([first_df, second_df])
    assert union_df.columns == ["a", "b", "c"]
    assert sorted_rows(union_df) == [(1, 2, None), (1, 2, None), (None, 3, 4)]


_ROW_STRATEGY = st.tuples(
    st.sampled_from(["T1", None]),
    st.sampled_from([1, None]),
    st.sampled_from([0.0, -0.0, 2.5, math.nan, None]),
    st.sampled_from(["EUR", "eur", None]),
    st.sampled_from(["2025-09-01", "2025-09-01T02:00+02:00", "junk", None]),
)


def duplicate_clicks(spark, data_dir, *clicks):
    raw_rows = [
        (user, None, "/", time, None, None, day(day_offset))
        for user, time, day_offset in clicks
    ]
    return cleaning_jobs.duplicate_clicks(
        spark, write_tables(data_dir, raw_clickstream=raw_rows)
    )


def test_unique_clicks_are_shuffled_only_once(spark, tmp_path):
    clicks = [(user, "2025-09-01 10:00", 0) for user in (*range(100), 7, 8)]
    assert get_shuffle_row_counts(duplicate_clicks(spark, tmp_path, *clicks)) == [
        2,
        100,
    ]


def test_duplicate_clicks_are_counted_across_formats_nulls_and_invalid_timestamps(
    spark, tmp_path
):
    naive = "2025-09-01 10:00"
    aware = "2025-09-01T12:00+02:00"
    parseable = [
        (1, naive, 0),
        (1, naive, 0),
        (1, naive, 2),
        (1, aware, 2),
        (2, naive, 0),
        *[(None, naive, 1)] * 2,
    ]
    # The invalid timestamps are synthetic.
    mixed_duplicates = [
        (3, "junk", 1),
        (3, "junk", 3),
        (3, "", 3),
        (3, None, 3),
        (3, None, 4),
    ]
    unique_raw_clicks = [(4, "junk", 0), (4, None, 0), (5, "junk", 0), (6, None, 0)]
    duplicates_df = duplicate_clicks(
        spark, tmp_path, *parseable, *mixed_duplicates, *unique_raw_clicks
    )
    assert sorted_rows(
        duplicates_df.drop("session_id", "page_url", "device", "location")
    ) == [
        (1, parse_utc(naive), 4, 2, 2, day(0), day(2)),
        (3, None, 5, 3, 3, day(1), day(4)),
        (4, None, 2, 2, 1, day(0), day(0)),
        (None, parse_utc(naive), 2, 1, 1, day(1), day(1)),
    ]
