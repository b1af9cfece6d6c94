"""Judging responses and converting amounts. The responses, damaged ones included, are made up for the tests."""

import math

import pytest
from pyspark.errors import PySparkException

from quayline.errors import RatesError
from quayline.operators.currency import convert_currency, convert_from_usd
from quayline.plans import rates as rate_jobs
from quayline.sources.rates import RateSnapshot, get_current_rates, validate_responses
from quayline.sources.tables import SCHEMAS
from tests.made_up import midnight, make_rate_body
from tests.support import frame, sorted_rows, write_tables

RATES = RateSnapshot({"USD": 1.0, "EUR": 0.5})
RESPONSES_SCHEMA = SCHEMAS["rate_responses"]


def with_rates(rates_text: str) -> str:
    return f'{{"result":"success","conversion_rates":{rates_text}}}'


VALID_BODY = with_rates('{"USD":1,"EUR":9.2e-1}')
BODIES_BY_STATUS = {
    "ok": [
        VALID_BODY,
        f" \n{VALID_BODY}\r\n",
        '{"x":[{"result":1}],"marker":{},"conversion_rates":{"eur":1,"EUR":2},"result":"succ\\u0065ss"}',
    ],
    "malformed": [
        *(
            None,
            "",
            " ",
            "null",
            "5",
            '""',
            '"text"',
            "[]",
            f"[{VALID_BODY}]",
            "<html>Bad gateway</html>",
        ),
        *(
            VALID_BODY[:-1],
            VALID_BODY[:-9],
            f"{VALID_BODY} x",
            f"{VALID_BODY}}}",
            f"{VALID_BODY}]",
            f"{VALID_BODY},{{}}",
            f"{VALID_BODY},{{}}]",
            VALID_BODY * 2,
        ),
        *(
            VALID_BODY.replace('"', "'"),
            with_rates('{"USD":NaN}'),
            with_rates('{"USD":01}'),
            with_rates('{"USD":1,}'),
        ),
    ],
    "api_error": [
        "{}",
        '{"result":"error"}',
        VALID_BODY.replace("success", "SUCCESS"),
        VALID_BODY.replace("result", "Result"),
    ],
    "no_rates": [
        '{"result":"success"}',
        *map(with_rates, ["{}", "null", "[1]", "5", '""', '"{\\"USD\\":1}"']),
    ],
    "bad_rates": [
        with_rates(f'{{"USD":1,"EUR":{rate},"GBP":2}}')
        for rate in (
            "0",
            "-1",
            "null",
            '"0.9"',
            '"NaN"',
            '""',
            "true",
            "1e999",
            "[1]",
            '{"a":1,"a":2}',
            '1,"EUR":1',
        )
    ],
}


def test_validate_responses_assigns_expected_status_to_each_body(spark):
    cases = [
        (body, status) for status, bodies in BODIES_BY_STATUS.items() for body in bodies
    ]
    responses_df = frame(
        spark,
        [(n, midnight(0), 200, body) for n, (body, _) in enumerate(cases)],
        RESPONSES_SCHEMA,
    )
    validated_by_id = {
        row.response_id: row for row in validate_responses(responses_df).collect()
    }
    assert [
        (body, validated_by_id[n].status) for n, (body, _) in enumerate(cases)
    ] == cases
    assert validated_by_id[0].rates == {"USD": 1.0, "EUR": 0.92}


def test_valid_body_is_rejected_without_successful_http_status(spark):
    responses_df = frame(
        spark,
        [(1, midnight(0), 503, VALID_BODY), (2, midnight(0), None, VALID_BODY)],
        RESPONSES_SCHEMA,
    )
    assert (
        sorted_rows(validate_responses(responses_df).select("status", "rates"))
        == [("api_error", None)] * 2
    )
    with pytest.raises(RatesError):
        get_current_rates(responses_df)


def test_snapshot_uses_latest_valid_response_and_warns_about_newer_failures(
    spark, tmp_path, caplog
):
    responses = [
        (9, midnight(0), 200, make_rate_body(OLD=3)),
        (1, midnight(0), 500, None),
        (2, midnight(1), 200, make_rate_body(EUR=1)),
        (3, midnight(1), 200, make_rate_body(EUR=2)),
        (4, midnight(1), 500, None),
    ]
    input_dir = write_tables(tmp_path, rate_responses=responses)
    assert sorted_rows(rate_jobs.rate_snapshot(spark, input_dir)) == [
        ("EUR", 2.0, 3, midnight(1))
    ]
    assert caplog.messages == ["Rate response 4 of 2025-10-28 failed: malformed"]
    assert sorted_rows(
        rate_jobs.rate_quotes(spark, input_dir, None).select(
            "currency", "rate", "ratio"
        )
    ) == sorted_rows([("OLD", 3.0, None), ("EUR", 1.0, None), ("EUR", 2.0, 2.0)])


@pytest.mark.parametrize(
    "pairs",
    [
        [],
        [("EUR", 0.0)],
        [("EUR", None)],
        [("EUR", math.nan)],
        [("EUR", math.inf)],
        [(None, 1.0)],
        [("A", 1.0)] * 2,
    ],
)
def test_snapshot_rejects_invalid_rate_pairs(pairs):
    with pytest.raises(RatesError):
        RateSnapshot.from_pairs(pairs)


def test_conversion_divides_by_rate_and_applies_unknown_currency_policy(spark):
    records = [
        (1, 5.0, "EUR"),
        (2, -5.0, "EUR"),
        (3, None, "EUR"),
        (4, 7.0, "eur"),
        (5, 7.0, None),
    ]
    df = frame(spark, records, "id int, amount double, currency string")
    assert [row[3] for row in sorted_rows(convert_currency(df, RATES))] == [
        10.0,
        -10.0,
        None,
        7.0,
        7.0,
    ]
    assert [row[3] for row in sorted_rows(convert_currency(df, RATES, "null"))] == [
        10.0,
        -10.0,
        None,
        None,
        None,
    ]
    assert convert_currency(df.filter("id < 4"), RATES, "error").count() == 3
    with pytest.raises(PySparkException, match="No exchange rate for currency eur"):
        convert_currency(df.filter("id < 5"), RATES, "error").collect()
    assert convert_currency(df.drop("currency"), RATES).columns == ["id", "amount"]


def test_convert_from_usd_returns_null_for_missing_rate(spark):
    converted_df = convert_from_usd(
        frame(spark, [(10.0,)], "amount_in_usd double"), RATES, ["EUR", "JPY"]
    )
    assert sorted_rows(converted_df) == [(10.0, 5.0, None)]
    assert dict(converted_df.dtypes)["amount_in_jpy"] == "double"


def test_rate_history_is_idempotent(spark, awkward_dir, root):
    first_run_rows = sorted_rows(rate_jobs.rate_history(spark, awkward_dir, root))
    assert (
        sorted_rows(rate_jobs.rate_history(spark, awkward_dir, root)) == first_run_rows
    )
