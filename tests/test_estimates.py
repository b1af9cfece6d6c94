"""Test that estimates and samples stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right

from quayline.operators import sketches
from quayline.plans import estimates, exploring
from tests.made_up import day
from tests.support import query_fact_rows, frame, sorted_rows, write_tables


def is_within_tolerance(estimate, exact):
    return abs(estimate - exact) <= max(0.05 * exact, 2)


def test_column_cardinality(spark, data_dir):
    exact_rows = query_fact_rows(data_dir, "column_cardinality")
    for actual, expected in zip(
        sorted_rows(estimates.approx_column_cardinality(spark, data_dir)),
        exact_rows,
        strict=True,
    ):
        assert (
            actual[:3] == expected[:3]
            and is_within_tolerance(actual[3], expected[3])
            and actual[3] <= actual[2]
        )


def test_cardinality_counts_empty_strings_and_ignores_nan(spark):
    df = frame(
        spark, [("", math.nan, 0.0), ("", None, -0.0)], "a string, b double, c double"
    )
    assert sorted_rows(sketches.column_cardinality(df)) == [
        ("a", 2, 1),
        ("b", 0, 0),
        ("c", 2, 1),
    ]


def test_amount_quantiles(spark, data_dir):
    amounts_by_currency = dict(query_fact_rows(data_dir, "sorted_amounts"))
    actual = sorted_rows(estimates.approx_amount_quantiles(spark, data_dir))
    assert len(actual) == 5 * len(amounts_by_currency)
    for currency, percentile, count, estimate in actual:
        amounts = amounts_by_currency[currency]
        target_rank = count * percentile / 100
        tolerance = 0.001 * count + 1
        assert count == len(amounts) and estimate in amounts
        assert (
            bisect_left(amounts, estimate) + 1 - tolerance
            <= target_rank
            <= bisect_right(amounts, estimate) + tolerance
        )


def test_frequent_values(spark, data_dir):
    estimated_counts = {
        row[:3]: row[3]
        for row in sorted_rows(estimates.frequent_values(spark, data_dir))
    }
    for *key, count, total in query_fact_rows(data_dir, "value_counts"):
        estimate = estimated_counts.pop(tuple(key), None)
        if estimate is None:
            assert key[2] is None or count < 0.01 * total
        else:
            assert (
                key[2] is not None
                and count >= 0.005 * total
                and abs(estimate - count) <= 0.005 * total
            )
    assert not estimated_counts


def test_active_users(spark, data_dir):
    activity = [
        row for row in query_fact_rows(data_dir, "active_days") if None not in row
    ]
    actual = sorted_rows(estimates.approx_active_users(spark, data_dir))
    assert [row[:2] for row in actual] == sorted_rows(
        {(date, window_days) for date, _ in activity for window_days in (1, 7, 28)}
    )
    for window_end, window_days, estimate in actual:
        assert is_within_tolerance(
            estimate,
            len(
                {
                    user
                    for date, user in activity
                    if 0 <= (window_end - date).days < window_days
                }
            ),
        )


def test_active_users_are_updated_incrementally(spark, tmp_path, root):
    for day_offset, users in enumerate([(1, 2), (2, 3)]):
        clicks = [
            (user, "s", "/", str(day(day_offset)), "d", "l", day(day_offset))
            for user in users
        ]
        data_dir = write_tables(tmp_path / str(day_offset), raw_clickstream=clicks)
        result_df = estimates.approx_active_users(spark, data_dir, root, [2])
    assert sorted_rows(result_df) == [(day(0), 2, 2), (day(1), 2, 3)]


def test_sample_is_deterministic_and_keeps_all_rows_per_user(spark, data_dir):
    population = query_fact_rows(data_dir, "rows_per_user")
    sample = sorted_rows(exploring.sample_users(spark, data_dir))
    assert set(sample) <= set(population)
    assert (
        abs(len(sample) - 0.1 * len(population)) <= 1.5 * math.sqrt(len(population)) + 1
    )
    assert sorted_rows(exploring.sample_users(spark, data_dir)) == sample
    assert sorted_rows(exploring.sample_users(spark, data_dir, seed=1)) != sample
