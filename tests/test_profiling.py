import math

from quayline.datasets import TRANSACTIONS
from quayline.operators import quality
from tests.support import frame, sorted_rows


def table(spark):
    records = [
        ("a", None),
        ("a", math.nan),
        ("a", None),
        ("", 1.0),
        (None, 0.0),
        (None, -0.0),
    ]
    return frame(spark, records, "a string, b double").toDF("odd.name", "copies")


def test_validate_schema_reports_missing_extra_and_mistyped_columns(spark):
    records = [("1", "x", 1.0, 1, 1.0), ("2.0", "2025-09-01", 1.0, 1, 1.0)]
    df = frame(
        spark,
        records,
        "user_id string, txn_time string, currency double, note int, amount double",
    )
    assert sorted_rows(quality.validate_schema(df, TRANSACTIONS.schema)) == [
        ("currency", "string", "double", "type", None),
        ("note", None, "int", "extra", None),
        ("txn_id", "string", None, "missing", None),
        ("txn_time", "timestamp", "string", "type", 1),
    ]
    assert sorted_rows(quality.validate_schema(df.select("note"), "note bigint")) == [
        ("note", "bigint", "int", "type", None)
    ]


def test_check_missing_reports_only_required_columns(spark):
    result_df = quality.check_missing(table(spark), ["copies"])
    assert sorted_rows(result_df.select("missing_columns")) == [(["copies"],)] * 3
