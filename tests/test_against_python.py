"""The time and CSV expressions against Python's own parsers, on damaged text that is made up for the tests."""

import csv
import io
import random
import re
from datetime import UTC, datetime, timedelta

from quayline.functions.times import parse_time
from quayline.functions.values import NULL_TOKENS
from quayline.sources.csv_files import CsvFiles
from quayline.sources.landed import is_readable, place_of
from quayline.sources.tables import FILES_SCHEMA
from tests.made_up import day
from tests.support import frame, sorted_rows

VALID_TIMES = [
    "2024-02-29",
    "2025-12-31T23:59Z",
    "1678-01-01 00:00-17:59",
    "2261-10-30 19:50:59.123456789",
    "1969-09-01T20:00:00.5+18:00",
    "12/31/2025 23:59",
    "02/28/1900 00:00:59",
]


def reference_parse_time(text):
    text = text.strip(" ")
    if us_match := re.fullmatch(r"(\d\d)/(\d\d)/(\d{4})( \d\d:\d\d(?::\d\d)?)", text):
        text = us_match.expand(r"\3-\1-\2\4")
    if not re.fullmatch(
        r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):\d\d(:\d\d(\.\d{1,9})?)?(Z|[+-]\d\d:[0-5]\d)?)?",
        text,
    ):
        return None
    try:
        parsed = datetime.fromisoformat(text)
    except ValueError:
        return None
    if not 1678 <= parsed.year <= 2261 or abs(
        parsed.utcoffset() or timedelta()
    ) > timedelta(hours=18):
        return None
    return parsed.astimezone(UTC).replace(tzinfo=None) if parsed.tzinfo else parsed


def test_parse_time_matches_python_on_mutated_strings(spark):
    rng, texts = random.Random(4), set()
    while len(texts) < 40_000:
        text = rng.choice(VALID_TIMES)
        for _ in range(rng.randrange(1, 4)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice([*"0123456789" * 2, *" -+:./TZ", ""])
                + text[pos + rng.choice([0, 1, 1]) :]
            )
        texts.add(text)
    expected = {text: reference_parse_time(text) for text in texts}
    assert sum(timestamp is not None for timestamp in expected.values()) > 1_000
    assert (
        dict(
            sorted_rows(
                frame(spark, zip(texts), "text string").select(
                    "text", parse_time("text")
                )
            )
        )
        == expected
    )


def reference_parse_records(body):
    """Parse a CSV body with columns a, b and c. Return None if a record has extra fields or an unclosed quote."""
    *records, sentinel = filter(
        None, csv.reader(io.StringIO(f"{body}\nend", newline=""))
    )
    if sentinel != ["end"] or any(len(record) > 3 for record in records):
        return None
    return [
        [None if text in NULL_TOKENS else text for text in [*record, "", ""][:3]]
        for record in records
    ]


def test_csv_parser_matches_python_on_random_input(spark):
    rng = random.Random(5)
    tokens = ['"', '"', ",", ",", "\n", "\r\n", "x", " ", "\\", "é", "NA"]
    bodies = {
        str(index): "".join(rng.choices(tokens, k=rng.randrange(25)))
        for index in range(3_000)
    }
    file_rows = [
        (path, "any", day(0), f"a,b,c\n{body}".encode())
        for path, body in bodies.items()
    ]
    files = CsvFiles(frame(spark, file_rows, FILES_SCHEMA))
    expected = {path: reference_parse_records(body) for path, body in bodies.items()}

    expected_counts = {
        path: None if records is None else len(records)
        for path, records in expected.items()
    }
    assert (
        dict(sorted_rows(files.verdicts().select("file_path", "record_count")))
        == expected_counts
    )
    parsed_df = files.columns(
        is_readable(), {name: place_of(name) for name in "abc"}
    ).drop("dataset", "landed_on")
    assert sorted_rows(parsed_df) == sorted_rows(
        (path, *record)
        for path, records in expected.items()
        for record in records or []
    )
