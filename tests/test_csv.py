"""The two CSV readers. The files, damaged ones included, are made up for the tests."""

import csv
import io
import random

import pytest

from quayline.datasets import TRANSACTIONS
from quayline.errors import SchemaError
from quayline.functions import csv_text
from quayline.functions.values import NULL_TOKENS
from quayline.sources.csv_files import CsvFiles
from quayline.sources.csv_reader import read_csv
from quayline.sources.landed import is_readable
from quayline.sources.tables import FILES_SCHEMA
from tests.made_up import CLICK_HEADERS, day
from tests.support import frame, sorted_rows, parse_utc


def csv_files(spark, dataset, *contents):
    file_rows = [
        (str(index), dataset, day(0), text.encode())
        for index, text in enumerate(contents)
    ]
    return CsvFiles(frame(spark, file_rows, FILES_SCHEMA))


@pytest.mark.parametrize("block_records", [3, csv_text.BLOCK_RECORDS])
def test_round_trips_csv_writer_output(spark, monkeypatch, block_records):
    monkeypatch.setattr(csv_text, "BLOCK_RECORDS", block_records)
    rng = random.Random(1)
    tokens = [
        '"',
        '""',
        ",",
        "\n",
        "\r\n",
        "\r",
        "\\",
        " ",
        "a",
        "é",
        "\U0001f600",
        " ",
        "\x00",
        "$1",
        "NA",
    ]
    contents, expected = [], []
    for index in range(40):
        records = [
            ["".join(rng.choices(tokens, k=rng.randrange(5))) for _ in range(5)]
            for _ in range(index % 11)
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        writer = csv.writer(
            buffer, quoting=quoting, lineterminator=rng.choice(["\r\n", "\n", "\r\n\n"])
        )
        writer.writerows(
            [["user_id", "session_id", "page_url", "device", "location", "click_time"]]
        )
        writer.writerows([index, *record] for record in records)
        contents.append(buffer.getvalue())
        expected += [
            (index, *(None if text in NULL_TOKENS else text for text in record))
            for record in records
        ]
    files = csv_files(spark, "clickstream", *contents)
    assert sorted_rows(
        files.scan().drop("file_path", "dataset", "txn_id", "amount", "currency")
    ) == sorted_rows(expected)
    assert sorted_rows(
        files.verdicts().select("file_path", "record_count")
    ) == sorted_rows((str(n), n % 11) for n in range(40))


def test_large_file_with_large_field_is_fully_accepted_or_rejected(spark):
    large_field = 'say "hi",\n' * 100_000
    body = "".join(
        f"{n},s,/,2025-09-01,d,l\n" for n in range(10_000)
    ) + '0,s,"{}"\n'.format(large_field.replace('"', '""'))
    files = csv_files(
        spark,
        "clickstream",
        f"{CLICK_HEADERS}\n{body}",
        f"{CLICK_HEADERS}\n{body}1,2,3,4,5,6,7",
    )
    assert sorted_rows(files.verdicts().select("status", "record_count")) == [
        ("accepted", 10_001),
        ("malformed", None),
    ]
    assert sorted_rows(
        files.scan().selectExpr("count(*)", "sum(user_id)", "max(page_url)")
    ) == [(10_001, 49_995_000, large_field)]


def test_read_csv_infers_schema_from_all_values(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        ' User ID,Amount,A.b,Void\n1,2,"c ""q""",NA\nNone,2.5,back\\,\n'
    )
    df = read_csv(spark, str(tmp_path))
    assert df.dtypes == [
        ("user_id", "bigint"),
        ("amount", "double"),
        ("a.b", "string"),
        ("void", "string"),
    ]
    assert sorted_rows(df) == [(1, 2.0, 'c "q"', None), (None, 2.5, "back\\", None)]


def test_read_csv_applies_schema_by_column_name(spark, tmp_path):
    text = 'Txn Time,Currency,Amount,User ID,Txn ID,Note\n09/01/2025 10:00,EUR,x,7.0,"a\nb",\n'
    (tmp_path / "a.csv").write_text(text)
    df = read_csv(spark, str(tmp_path), TRANSACTIONS.schema)
    assert sorted_rows(df) == [("a\nb", 7, None, "EUR", parse_utc("2025-09-01 10:00"))]
    with pytest.raises(SchemaError, match="lack the columns"):
        read_csv(spark, str(tmp_path), "device string")


def test_read_csv_aligns_reordered_columns_and_rejects_name_collisions(spark, tmp_path):
    for name, text in {
        "1.csv": "a,b\n1,2\n",
        "2.csv": "b,a\n2,1\n",
        "3.csv": "a,A\n1,2\n",
    }.items():
        (tmp_path / name).write_text(text)
    assert (
        sorted_rows(read_csv(spark, [f"{tmp_path}/1.csv", f"{tmp_path}/2.csv"]))
        == [(1, 2)] * 2
    )
    with pytest.raises(SchemaError, match="'a' and 'A'"):
        read_csv(spark, f"{tmp_path}/3.csv")


def test_read_csv_pads_missing_fields_and_rejects_extra_fields(spark, tmp_path):
    text = ',amount,currency\n0,"1,204.50"\n1,5,EUR\n'
    (tmp_path / "short.csv").write_text(text)
    (tmp_path / "long.csv").write_text(f"{text}2,1,204.50,EUR\n")
    assert sorted_rows(read_csv(spark, f"{tmp_path}/short.csv")) == [
        (0, "1,204.50", None),
        (1, "5", "EUR"),
    ]
    with pytest.raises(SchemaError, match="long.csv .* more fields than headers"):
        read_csv(spark, f"{tmp_path}/long.csv", "amount double").collect()
