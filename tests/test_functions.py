"""The expressions for times, numbers and names. The damaged texts are made up for the tests."""

import math
from datetime import date

import pytest

from quayline.functions import names, times, values
from quayline.functions.columns import quoted, string_array
from tests.support import frame, sorted_rows, parse_utc


@pytest.fixture
def evaluate(spark):
    def evaluate_expr(build_expr, inputs, dtype="string"):
        return dict(
            sorted_rows(
                frame(spark, [(value,) for value in inputs], f"x {dtype}").select(
                    "x", build_expr("x")
                )
            )
        )

    return evaluate_expr


def test_parse_time_accepts_supported_formats(evaluate):
    expected = {
        "2025-09-01": "2025-09-01 00:00",
        "  2025-09-01 10:00 ": "2025-09-01 10:00",
        "2025-09-01T10:00Z": "2025-09-01 10:00",
        "2025-09-01 10:00-00:30": "2025-09-01 10:30",
        "2025-09-01T23:30:00-04:00": "2025-09-02 03:30",
        "2025-09-01T10:00:00+18:00": "2025-08-31 16:00",
        "2025-09-01 10:00:00.5": "2025-09-01 10:00:00.5",
        "2025-09-01 10:00:00.999999999Z": "2025-09-01 10:00:00.999999",
        "1969-12-31 23:59:59.9999999": "1969-12-31 23:59:59.999999",
        "2025-03-09 02:30:00": "2025-03-09 02:30",
        "2024-02-29": "2024-02-29 00:00",
        "1678-01-01": "1678-01-01 00:00",
        "2261-12-31 23:59:59": "2261-12-31 23:59:59",
        "09/02/2025 10:00": "2025-09-02 10:00",
        " 12/31/2025 23:59:58": "2025-12-31 23:59:58",
    }
    assert evaluate(times.parse_time, expected) == {
        text: parse_utc(timestamp) for text, timestamp in expected.items()
    }


def test_parse_time_returns_null_for_invalid_input(evaluate):
    texts = [
        *(
            None,
            "",
            " ",
            "junk",
            "now",
            "epoch",
            "2025",
            "2025-9-1",
            "20250901",
            "2025-09-01Z",
            "2025-09-01T10",
        ),
        *(
            "2025-02-29",
            "2025-13-01",
            "2025-00-10",
            "2025-09-01 24:00",
            "2025-09-01 10:60",
            "2025-09-01 10:00:60",
        ),
        *(
            "2025-09-01 10:00.5",
            "2025-09-01 10:00:00.",
            "2025-09-01 10:00:00.1234567890",
            "2025-09-01t10:00z",
        ),
        *(
            "2025-09-01 10:00+18:01",
            "2025-09-01 10:00+0530",
            "2025-09-01 10:00 Z",
            "2025-09-01  10:00",
        ),
        *("1677-12-31", "2262-01-01", "\t2025-09-01", "2025-09-01\n", "٢٠٢٥-09-01"),
        *(
            "09/01/2025",
            "31/01/2025 10:00",
            "09/01/2025T10:00",
            "09/01/2025 10:00:00Z",
            "09/01/2025 10:00:00.5",
        ),
    ]
    assert evaluate(times.parse_time, texts) == dict.fromkeys(texts)


def test_converts_excel_serial_dates(evaluate):
    valid_cases = {
        45901.5: parse_utc("2025-09-01 12:00"),
        45901 + 1.4 / 86_400_000: parse_utc("2025-09-01 00:00:00.001"),
        45902 - 0.4 / 86_400_000: parse_utc("2025-09-02"),
        -0.25: parse_utc("1899-12-29 18:00"),
        -81081.0: parse_utc("1678-01-01"),
        132219.5: parse_utc("2261-12-31 12:00"),
    }
    expected = valid_cases | dict.fromkeys([-81081.5, 132220.0, 1e300, -math.inf, None])
    assert evaluate(times.serial_time, expected, "double") == expected
    assert list(evaluate(times.serial_time, [math.nan], "double").values()) == [None]


def test_calendar_functions_use_utc_before_and_after_epoch(evaluate):
    timestamps = [parse_utc("2025-11-03 00:10"), parse_utc("1969-12-31 23:59:59.5")]
    for build_expr, expected in [
        (times.utc_date, [date(2025, 11, 3), date(1969, 12, 31)]),
        (times.utc_week, [date(2025, 11, 3), date(1969, 12, 29)]),
        (
            times.utc_hour,
            [parse_utc("2025-11-03 00:00"), parse_utc("1969-12-31 23:00")],
        ),
        (times.hour_of_day, [0, 23]),
    ]:
        assert evaluate(build_expr, timestamps, "timestamp") == dict(
            zip(timestamps, expected)
        )


def test_parse_whole_number(evaluate):
    expected = {
        "17": 17,
        " +17.00 ": 17,
        "-0": 0,
        "007": 7,
        "-9223372036854775808": -(2**63),
    }
    expected |= dict.fromkeys(
        ["17.5", "1e3", "guest", "9223372036854775808", ".0", "1 7", "\t17", ""]
    )
    assert evaluate(values.parse_whole_number, expected) == expected


def test_parse_number(evaluate):
    expected = {" -1.5e2 ": -150.0, ".5": 0.5, "5.": 5.0, "+3": 3.0, "1E-2": 0.01}
    expected |= dict.fromkeys(
        ["1,204.50", "inf", "Infinity", "12d", "0x10", ".", "e5", "1e", ""]
    )
    assert evaluate(values.parse_number, expected) == expected


def test_null_tokens_match_exactly(evaluate):
    expected = dict.fromkeys(values.NULL_TOKENS) | {
        text: text for text in (" NA", "na", "NONE", " ", "0")
    }
    assert evaluate(values.null_if_token, expected) == expected


def test_column_name_standardization_matches_in_spark_and_python(evaluate):
    expected = {
        " Txn Time ": "txn_time",
        "A  B": "a__b",
        "Page-URL": "page-url",
        "a.b": "a.b",
        "\tAmount\xa0　\n": "amount",
        "In\xa0Side\tToo": "in\xa0side\ttoo",
        "Région": "région",
        "ÉTAT CIVIL": "état_civil",
        "": "",
    }
    assert evaluate(names.standard_name, expected) == expected
    assert {
        header: names.standardize_column_name(header) for header in expected
    } == expected


def test_literals_and_identifiers_preserve_special_characters(spark):
    texts = ["it's", "back\\slash\\", "${env:HOME}", 'a "b"\nc', "100%_", "\\u0041"]
    assert spark.range(1).select(string_array(texts)).first()[0] == texts
    assert spark.range(1).toDF("a.`b` c").select(quoted("a.`b` c")).first()[0] == 0
