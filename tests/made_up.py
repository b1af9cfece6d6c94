"""Input tables full of ties, limits and damage. Every row, file and response here is made up for the tests."""

from __future__ import annotations

import json
import math
import random
from datetime import date, datetime, timedelta

from tests.workbook_builder import (
    BLANK_CELL,
    ERROR_CELL,
    SharedString,
    make_rk_cell,
    make_formula_cell,
    build_workbook,
)

FIRST_DAY = date(2025, 10, 27)
TRANSACTION_HEADERS = "txn_id,user_id,amount,currency,txn_time"
CLICK_HEADERS = "user_id,session_id,page_url,click_time,device,location"


def day(offset: int) -> date:
    return FIRST_DAY + timedelta(offset)


def midnight(offset: int) -> datetime:
    return datetime.combine(day(offset), datetime.min.time())


def make_rate_body(**rates: object) -> str:
    return json.dumps({"result": "success", "conversion_rates": rates})


VALID_RESPONSE = (1, midnight(0), 200, make_rate_body(USD=1, EUR=0.5, INR=80))

# Gaps between a user's events, at and around the thresholds the jobs use.
_TIME_GAPS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, 1, 30, 60, 60.000001, 899, 900, 1800, 1800.000001, 9000)
]
_EDGE_CASE_TIMES = [
    None,
    "",
    " ",
    "junk",
    "2025-02-30",
    "1970-01-01",
    "1969-12-31 23:59:59.5",
    "1678-01-01",
    "2262-01-01",
]
_PAGES = [
    "/",
    "/product/a?x=1",
    "/product/b#top",
    "/cart",
    "/cart?a#b",
    "/Cart",
    "/checkout",
    "/checkout#x?y",
    "",
]
_DEVICES = ["mobile", "Mobile", "desktop", "", None]
_LOCATIONS = ["Ä", "\U0001f30d", "\uffee", None]


def _format_time_randomly(rng: random.Random, event_time: datetime) -> str | None:
    if rng.random() < 0.06 and event_time.day % 3:
        return rng.choice(_EDGE_CASE_TIMES)
    local_time = event_time + timedelta(hours=5, minutes=30)
    variants = [
        f" {event_time} ",
        f"{event_time.isoformat()}Z",
        f"{local_time.isoformat()}+05:30",
    ]
    return rng.choice(
        variants
        if event_time.microsecond
        else [*variants, f"{event_time:%m/%d/%Y %H:%M:%S}"]
    )


def _generate_raw_tables(rng: random.Random) -> tuple[list[tuple], list[tuple]]:
    transactions, clicks = [], []
    for _ in range(160):
        user_id = rng.choice([7, 7, 7, None, -(2**63), 2**63 - 1, *range(1, 12)])
        session_id = rng.choice(
            ["hot", "hot", None, "", f"s{rng.randrange(60)}", f"s{rng.randrange(60)}"]
        )
        event_time = midnight(rng.randrange(12)) + timedelta(
            minutes=rng.choice([0, 15, 600, 1410, 1439])
        )
        amount = rng.choice(
            [
                None,
                math.nan,
                0.0,
                -0.0,
                -12.5,
                10.0,
                10.0,
                round(rng.uniform(1, 900), 2),
            ]
        )
        currency = rng.choice(
            ["USD", "EUR", "EUR", "INR", "GBP", "eur", " USD", "", "XXX", None]
        )
        for _ in range(rng.randrange(1, 10)):
            event_time += rng.choice(_TIME_GAPS)
            device_and_location = (rng.choice(_DEVICES), rng.choice(_LOCATIONS))
            click = (
                rng.choice([user_id, user_id, user_id, None, rng.randrange(40)]),
                session_id,
                rng.choice([*_PAGES, None]),
            )
            txn_id = rng.choice(
                [None, "hot", *(f"T{rng.randrange(400)}" for _ in range(6))]
            )
            transaction = (txn_id, user_id, amount, currency)
            has_transaction = rng.random() < 0.6
            for _ in range(rng.choice([1, 1, 1, 2, 3])):
                landed_on = event_time.date() + timedelta(
                    rng.choice([0, 0, 0, 0, 1, 3, 4, 28, -1, -2])
                )
                clicks.append(
                    (
                        *click,
                        _format_time_randomly(rng, event_time),
                        *device_and_location,
                        landed_on,
                    )
                )
                if has_transaction:
                    transactions.append(
                        (
                            *transaction,
                            _format_time_randomly(rng, event_time),
                            landed_on,
                        )
                    )
    transactions.append(("endless", 99, math.inf, "JPY", "2025-10-28 10:00", day(1)))
    return transactions, clicks


def _generate_responses(rng: random.Random) -> list[tuple]:
    failures = [
        (None, None),
        (502, "<html>Bad gateway</html>"),
        (200, '{"result":"error"}'),
        (200, '{"result":"success"}'),
        (200, make_rate_body(USD=1, EUR=0)),
        (200, make_rate_body(USD=1)[:-1]),
        (503, make_rate_body(USD=1)),
    ]
    responses = []
    for response_id in rng.sample(range(1000), 60):
        day_offset = rng.choice([0, 1, 2, 3, 4, 7, 8, 9, 10, 12])
        currencies = rng.sample(["EUR", "INR", "GBP", "JPY"], rng.choice([3, 4]))
        success = (
            200,
            make_rate_body(
                USD=1, **{code: round(rng.uniform(0.5, 150), 4) for code in currencies}
            ),
        )
        response = (
            rng.choice(failures)
            if day_offset in (0, 4, 12) or rng.random() < 0.3
            else success
        )
        responses.append(
            (
                response_id,
                midnight(day_offset)
                + timedelta(minutes=rng.choice([0, 15, 600, 1439])),
                *response,
            )
        )
    return responses


CSV_FILES = {
    "transactions": [
        f"{TRANSACTION_HEADERS}\nT1,1,10.5,EUR,2025-10-27 10:00\nT1,1.0,1.05e1,EUR,2025-10-27T15:30+05:30\nT2,,NA,,\n",
        '\ufeff Txn Time ,AMOUNT,"Currency\xa0",User ID,txn_id,a.b\r\n\r\n10/27/2025 10:00,10.5,EUR,+1,T1,7\r\njunk,x',
        f'{TRANSACTION_HEADERS}\n"T,3",guest,"1,204.50", EUR ,2025-02-30\n'
        '"T""4",9223372036854775808,inf,"null",\n""\n \n',
        f"\n\n{TRANSACTION_HEADERS}",
        f"{TRANSACTION_HEADERS}\nT5,1,1,USD,2025-10-27\nT6,1,1,USD,2025-10-27,one too many\n",
        f'{TRANSACTION_HEADERS}\nT5,1,1,USD,2025-10-27\nT6,1,1,USD,"never ""closed\n',
        f"{TRANSACTION_HEADERS},Txn ID\nT7,1,1,USD,2025-10-27,T8\n",
        "txn_id;user_id;amount;currency;txn_time\nT9;1;1;USD;2025-10-27\n",
        "txn_id,amount,ÉTAT,it's `odd`,,${x}\nT9,.5,1,2,3,4\nT9,-7,x,,,\n",
        "",
        "\ufeff\r\n",
    ],
    "clickstream": [
        f'{CLICK_HEADERS}\n1,s1,"/a?q=""x"",\r\ny\nz",2025-10-27,back\\slash,a"b\n'
        '2,s1,"/b"tail,1970-01-01,\U0001f4f1,x\ry\n',
        f"{CLICK_HEADERS}\n2,s1,/btail,1970-01-01T00:00Z,\U0001f4f1,x\ry\n,,,,,\n3,s2,/{'long' * 5000},,N/A, NA\n",
        f"{CLICK_HEADERS}\n1,s1,/,2025-10-27,mobile,Z\xfcrich\n".encode("latin-1"),
        f"{CLICK_HEADERS},txn_time,amount\n4,s3,/,2025-10-28,mobile,Here,2025-01-01,5\n",
        f'"{CLICK_HEADERS}',
    ],
    "../returns": ["id,Reason\n1,broken\n2,\n"],
}

WORKBOOKS = {
    "transactions": [
        build_workbook(
            [
                [BLANK_CELL],
                [*map(SharedString, TRANSACTION_HEADERS.upper().split(","))],
                [
                    "T1",
                    make_rk_cell(1),
                    make_rk_cell(1050, hundredths=True),
                    SharedString("EUR"),
                    45957 + 10 / 24,
                ],
                [
                    "W1",
                    "2.0",
                    make_formula_cell(4.0),
                    "XXX",
                    "2025-10-27T10:00:00.123456789Z",
                ],
                ["W1", 2.0, "4", "XXX", "2025-10-27 10:00:00.123456"],
                [" W,2 ", 2.5, math.inf, 'a "b"\r\nc', "junk"],
                [ERROR_CELL, True, "NA", 5.0, BLANK_CELL],
            ],
            [["Notes"], ["on the second tab"]],
        ),
        build_workbook([["txn_id", "amount"], ["W3", 1.0]]),
        b"<html>The link has expired</html>",
    ],
    "clickstream": [
        build_workbook(
            [CLICK_HEADERS.split(","), [4.0, "s3", "/", 45958.0, "mobile", "Here"]]
        ),
        b"",
    ],
}


def _as_bytes(content: str | bytes) -> bytes:
    return content.encode() if isinstance(content, str) else content


def make_landed_file_rows(files: dict[str, list], extension: str) -> list[tuple]:
    """Build rows for a landed-files table, appending a redelivery of each dataset's first file."""
    return [
        (f"{dataset}/{index}.{extension}", dataset, day(index // 2), _as_bytes(content))
        for dataset, contents in files.items()
        for index, content in enumerate([*contents, contents[0]])
    ]


def generate_edge_case_tables(seed: int = 20251027) -> dict[str, list[tuple]]:
    rng = random.Random(seed)
    transactions, clicks = _generate_raw_tables(rng)
    return {
        "raw_transactions": transactions,
        "raw_clickstream": clicks,
        "rate_responses": _generate_responses(rng),
        "csv_files": make_landed_file_rows(CSV_FILES, "csv"),
        "workbook_files": make_landed_file_rows(WORKBOOKS, "xlsb"),
        "input_manifest": [
            ("transactions/0.csv", "csv", "transactions", day(1)),
            ("transactions/0.csv", "csv", None, day(-2)),
            ("transactions/0.csv", "xlsb", "transactions", day(0)),
            ("transactions/9.csv", "csv", "transactions", None),
            ("transactions/0.xlsb", "xlsb", "transactions", day(3)),
        ],
    }
