"""Tests for the physical plan properties that determine job cost at scale."""

import pytest

from quayline.catalog import get_jobs
from quayline.plans import users
from tests.support import get_executed_plan


@pytest.fixture
def plan(spark, sample_dir):
    return lambda job_name: get_executed_plan(get_jobs()[job_name](spark, sample_dir))


def test_cleaning_uses_one_shuffle_one_broadcast_join_and_no_python_udfs(plan):
    plan_text = plan("clean_transactions")
    assert (
        plan_text.count("Exchange hashpartitioning")
        == plan_text.count("BroadcastHashJoin")
        == plan_text.count("FileScan")
        == 1
    )
    assert (
        "Python" not in plan_text
        and "Arrow" not in plan_text
        and "landed_on" not in plan_text
    )


def test_time_filter_does_not_reparse_timestamp_and_other_filters_are_pushed_down(plan):
    plan_text = plan("session_summary")
    assert plan_text.count("as timestamp_ntz)") == 1
    assert "PushedFilters: [IsNotNull(session_id)]" in plan_text


def test_ranking_applies_partial_window_group_limit_before_shuffle(plan):
    assert any(
        "WindowGroupLimit" in line and "Partial" in line
        for line in plan("top_spenders").splitlines()
    )


@pytest.mark.parametrize("name", ["last_click_attribution", "double_charges"])
def test_windows_are_partitioned_by_time_slice(plan, name):
    windows = [
        line for line in plan(name).splitlines() if "windowspecdefinition" in line
    ]
    assert windows and all("_slice" in line for line in windows)


@pytest.mark.parametrize(
    "name",
    ["convert_at_txn_time", "rate_outages", "fx_revaluation", "last_click_attribution"],
)
def test_range_lookups_are_equi_joins(plan, name):
    assert "NestedLoop" not in plan(name) and "Cartesian" not in plan(name)


@pytest.mark.parametrize(
    "name, scans, shuffles",
    [
        ("duplicate_clicks", 1, 2),
        ("transaction_versions", 0, 5),
        ("fill_missing_users", 0, 3),
    ],
)
def test_large_tables_are_not_rescanned_after_aggregation(
    plan, as_if_large, name, scans, shuffles
):
    plan_text = plan(name)
    assert (
        plan_text.count("FileScan") == scans
        and plan_text.count("Exchange hashpartitioning") <= shuffles
    )
    assert "Expand" not in plan_text


def test_attribution_at_cluster_scale_skips_summary_without_user_skew(
    plan, monkeypatch
):
    monkeypatch.setattr(users, "slice_width", lambda _: 30)
    plan_text = plan("last_click_attribution")
    assert (
        plan_text.count("FileScan") == 2
        and plan_text.count("Exchange hashpartitioning") == 3
    )


def test_subtotals_and_distinct_counts_share_one_expand_node(plan):
    assert plan("traffic_summary").count("Expand") == 1
