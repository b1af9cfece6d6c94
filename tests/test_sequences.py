"""Compare time-sliced operators with brute-force results, using slices much narrower and wider than the event gaps."""

import random
from collections import Counter
from datetime import timedelta

import pytest

from quayline.functions.times import time_bucket
from quayline.operators import sequences
from quayline.operators.joins import GroupSummary
from quayline.runtime.session import settings
from tests.support import frame, get_executed_plan, sorted_rows, parse_utc

EVENTS_SCHEMA = "key int, time timestamp, id int"
parametrize_widths = pytest.mark.parametrize("width", [7, 100_000])


def events(seed, count, keys=(1, 1, 1, 2, 3)):
    rng = random.Random(seed)
    epoch = parse_utc("1970-01-01")
    return [
        (rng.choice(keys), epoch + timedelta(seconds=5 * rng.randrange(-60, 60)), n)
        for n in range(count)
    ]


def reference_lag_lead(records):
    """Yield (record, previous record, next record, row number) in sorted order within each key."""
    for key in {record[0] for record in records}:
        group = sorted(record for record in records if record[0] == key)
        yield from zip(
            group, [None, *group], [*group[1:], None], range(1, len(group) + 1)
        )


@parametrize_widths
def test_with_previous_matches_reference_lag(spark, width):
    records = events(1, 200)
    result_df = sequences.with_previous(
        frame(spark, records, EVENTS_SCHEMA), ["key"], ["time", "id"], width
    )
    expected = [
        (row[2], prev_row and prev_row[2])
        for row, prev_row, *_ in reference_lag_lead(records)
    ]
    assert sorted_rows(
        result_df.selectExpr("id", "previous.id AS other")
    ) == sorted_rows(expected)


@parametrize_widths
def test_with_recent_previous_ignores_rows_outside_lookback(spark, width):
    records = events(2, 200)
    result_df = sequences.with_recent_previous(
        frame(spark, records, EVENTS_SCHEMA), ["key"], ["time", "id"], 10, width
    )
    expected = [
        (
            row[2],
            (
                prev_row[2]
                if prev_row and row[1] - prev_row[1] <= timedelta(seconds=10)
                else None
            ),
        )
        for row, prev_row, *_ in reference_lag_lead(records)
    ]
    assert sorted_rows(
        result_df.selectExpr("id", "previous.id AS other")
    ) == sorted_rows(expected)


@parametrize_widths
def test_with_row_number_matches_reference(spark, width):
    records = events(3, 200)
    df = frame(spark, [*records, (9, parse_utc("1970-01-01"), 999)], EVENTS_SCHEMA)
    result_df = sequences.with_row_number(
        df, ["key"], ["time", "id"], time_bucket("time", width), min_rows=2
    )
    expected = [
        (row[2], n, prev_row and prev_row[2], next_row and next_row[2])
        for row, prev_row, next_row, n in reference_lag_lead(records)
    ]
    assert sorted_rows(
        result_df.selectExpr("id", "position", "previous.id AS a", "next.id AS b")
    ) == sorted_rows(expected)


@parametrize_widths
@pytest.mark.parametrize("within", [None, 0, 20])
def test_as_of_join(spark, width, within):
    left = [*events(4, 150, (1, 1, 2, 4, None)), (1, None, 998)]
    right = [*events(5, 60, (1, 1, 2, 3, None)), (1, None, 999)]

    def find_match_id(row, direction, select_nearest):
        candidates = [
            right_row
            for right_row in right
            if row[0] == right_row[0] and None not in (*row, *right_row)
        ]
        tolerance = timedelta.max if within is None else timedelta(seconds=within)
        matches = [
            right_row
            for right_row in candidates
            if timedelta(0) <= direction * (row[1] - right_row[1]) <= tolerance
        ]
        return select_nearest(matches)[2] if matches else None

    input_dfs = frame(spark, left * 2, EVENTS_SCHEMA), frame(
        spark, right, EVENTS_SCHEMA
    )
    result_df = sequences.as_of_join(
        *input_dfs, ["key"], ["time"], ["time"], ["before", "after"], within, width
    )
    expected = [
        (*row, find_match_id(row, 1, max), find_match_id(row, -1, min))
        for row in left * 2
    ]
    assert sorted_rows(
        result_df.selectExpr("key", "time", "id", "before.id AS a", "after.id AS b")
    ) == sorted_rows(expected)


@pytest.mark.parametrize("within", [None, 20])
def test_as_of_join_parallelism_scales_with_row_count_despite_compression(
    spark, within
):
    def get_max_partition_rows(row_count):
        left_df = spark.range(row_count).selectExpr(
            "id % 5000 AS key", "timestamp_seconds(10) AS time"
        )
        right_df = spark.range(5000).selectExpr(
            "id AS key", "timestamp_seconds(0) AS time"
        )
        joined_df = sequences.as_of_join(
            left_df, right_df, ["key"], ["time"], ["time"], within_seconds=within
        )
        counts_df = (
            joined_df.filter("before IS NOT NULL")
            .selectExpr("spark_partition_id() AS task")
            .groupBy("task")
            .count()
        )
        partition_sizes = [size for _, size in counts_df.collect()]
        assert sum(partition_sizes) == row_count
        return max(partition_sizes)

    with settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        assert get_max_partition_rows(4_000_000) < 1.3 * get_max_partition_rows(
            2_000_000
        )


@parametrize_widths
def test_count_recent_matches_reference(spark, width):
    left = events(6, 100, (1, 2, 4))
    right = events(7, 200)
    input_dfs = frame(spark, left, EVENTS_SCHEMA), frame(spark, right, EVENTS_SCHEMA)
    expected = []
    for key, time, event_id in left:
        recent_times = [
            ts
            for right_key, ts, _ in right
            if right_key == key and time - timedelta(seconds=15) <= ts <= time
        ]
        expected.append(
            (
                key,
                time,
                event_id,
                len(recent_times),
                min(recent_times, default=None),
                max(recent_times, default=None),
            )
        )
    assert sorted_rows(
        sequences.count_recent(*input_dfs, ["key"], "time", "time", 15, width)
    ) == sorted_rows(expected)


def test_summary_join_splits_skewed_key_across_partitions(spark, as_if_large):
    df = frame(
        spark,
        [*((1, n) for n in range(300)), (2, 0), (None, 0), (None, 1)],
        "key int, id int",
    )
    joined_df = GroupSummary(df.groupBy("key").count(), ["key"], "count").joined_to(df)
    assert sorted_rows(joined_df) == sorted_rows(
        [
            *((1, n, 300) for n in range(300)),
            (2, 0, 1),
            (None, 0, None),
            (None, 1, None),
        ]
    )
    assert "Broadcast" not in get_executed_plan(joined_df)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_sizes = Counter(
            sorted_rows(joined_df.selectExpr("spark_partition_id()", "count"))
        )
    assert max(partition_sizes.values()) < 150


def test_summary_join_splits_exact_duplicates_across_partitions(spark, as_if_large):
    df = spark.range(320, numPartitions=32).selectExpr("1 + id DIV 1000 AS key")
    joined_df = GroupSummary(df.groupBy("key").count(), ["key"], "count").joined_to(
        df, "inner"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_sizes = Counter(
            sorted_rows(joined_df.selectExpr("spark_partition_id()", "count"))
        )
    assert partition_sizes.total() == 320 and max(partition_sizes.values()) < 160


def test_summary_retains_skewed_key_even_if_not_needed(spark, as_if_large):
    sizes_df = frame(
        spark,
        [(1, 300, False), (2, 1, False), (3, 1, True)],
        "key int, size int, is_needed boolean",
    )
    assert sorted_rows(
        GroupSummary(sizes_df, ["key"], "size", needed=sizes_df.is_needed).frame.select(
            "key"
        )
    ) == [(1,), (3,)]


@pytest.mark.parametrize(
    "partitions, seconds", [(8, 3_600), (2_016, 300), (1_000_000, 10)]
)
def test_slice_width_decreases_with_more_shuffle_partitions(spark, partitions, seconds):
    with settings(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        assert sequences.slice_width(spark.range(1)) == seconds


@pytest.mark.parametrize("first_width, second_width", [(3, 100), (100, 3)])
def test_incremental_sessionization_with_different_slice_widths(
    spark, first_width, second_width
):
    records = [(user, f"s{n % 3}", time, time, 1) for user, time, n in events(8, 120)]
    schema = "user_id int, session_id string, first_click timestamp, last_click timestamp, clicks bigint"
    first_batch = frame(spark, records[:70], schema)
    second_batch = frame(spark, records[70:], schema)
    combined_df = (
        sequences.assign_visit_ids(first_batch, 20, first_width)
        .select(second_batch.columns)
        .union(second_batch)
    )
    result_df = (
        sequences.assign_visit_ids(combined_df, 20, second_width)
        .groupBy("user_id", "started_at", "ended_at")
        .sum("clicks")
    )

    visits = []
    for user, time in sorted((record[0], record[2]) for record in records):
        if (
            not visits
            or visits[-1][0] != user
            or time - visits[-1][2] > timedelta(seconds=20)
        ):
            visits.append([user, time, time, 0])
        visits[-1][2:] = time, visits[-1][3] + 1
    assert sorted_rows(result_df) == sorted_rows(visits)
