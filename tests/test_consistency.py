"""Test that the monitors detect injected anomalies. Their metrics are compared with SQL in ``test_jobs_match_sql``."""

import pytest

from quayline.plans import consistency
from tests.made_up import day
from tests.support import sorted_rows, write_tables


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, clicks: job(
        spark, write_tables(tmp_path, raw_clickstream=clicks)
    ).drop("dataset")


def make_click(day_offset=0, user=1, time="2025-10-27", device=None):
    return user, "s", "/", time, device, None, day(day_offset)


def test_distinguishes_resent_delivery_from_isolated_duplicate(run, caplog):
    original_clicks = [make_click(0, user) for user in range(4)]
    resent_clicks = [
        make_click(1, user, "2025-10-27T00:00Z") for user in (0, 0, 1, 2, 9)
    ]
    result_df = run(
        consistency.resent_deliveries,
        [*original_clicks, *resent_clicks, make_click(2, 0)],
    )
    assert sorted_rows(result_df) == [
        (day(0), day(1), 3, 0.75, True),
        (day(0), day(2), 1, 0.25, False),
    ]
    assert caplog.messages == [
        f"The clickstream delivery of {day(0)} came again on {day(1)}"
    ]


def test_reports_new_time_format_with_first_seen_date(run):
    clicks = [
        make_click(0),
        make_click(1, time="2025-02-30"),
        make_click(2, time="27.10.2025"),
        make_click(3, time=None),
    ]
    formats_df = run(consistency.time_formats, clicks)
    assert sorted_rows(formats_df) == [
        ("99.99.9999", 1, 1, day(2), day(2)),
        ("9999-99-99", 2, 1, day(0), day(1)),
    ]


def test_variants_map_to_most_frequent_spelling(run):
    devices = [
        "mobile",
        "mobile",
        "Mobile",
        "\tmobile\xa0",
        "mo bile",
        "ÉCRAN",
        "écran",
        None,
    ]
    variants_df = run(
        consistency.spelling_variants, [make_click(device=device) for device in devices]
    )
    assert dict(sorted_rows(variants_df.select("value", "usual_value"))) == {
        "Mobile": "mobile",
        "\tmobile\xa0": "mobile",
        "écran": "ÉCRAN",
    }


def test_drift_is_zero_for_identical_and_one_for_disjoint_distributions(run):
    devices_by_day = {0: ["a", "b"], 1: ["a", "b"] * 3, 2: [None, None], 10: ["a"]}
    drift_df = run(
        consistency.category_drift,
        [
            make_click(n, device=device)
            for n, devices in devices_by_day.items()
            for device in devices
        ],
    )
    device_drift_df = drift_df.filter("column_name = 'device'").drop("column_name")
    assert sorted_rows(device_drift_df) == [
        (day(1), 6, 2, 0.0, "a"),
        (day(2), 2, 8, 1.0, None),
    ]
