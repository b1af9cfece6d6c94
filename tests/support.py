"""Test helpers for writing input tables and comparing results."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from quayline.plans.plain_sql import FACT_SQL_DIRS, load_statements, prepend_ctes
from quayline.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "binary": pa.binary(),
}


def parse_utc(text: str) -> datetime:
    """Parse a UTC timestamp as a naive datetime, matching the output of ``sorted_rows``."""
    return datetime.fromisoformat(text)


def make_arrow_table(records: Iterable[tuple], schema: str) -> pa.Table:
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, schema.split(", "))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, record, strict=True)) for record in records],
        arrow_schema,
    )


def frame(spark: SparkSession, records: Iterable[tuple], schema: str) -> DataFrame:
    """Create a DataFrame, treating naive datetimes as UTC."""
    return spark.createDataFrame(make_arrow_table(records, schema), schema)


def write_tables(data_dir: Path, **tables: list[tuple]) -> str:
    """Write all input tables as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def run_statement(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def query_rows(data_dir: str, query: str) -> list[tuple]:
    """Run a query that may reference the library's shared CTEs and return its sorted rows."""
    return sorted_rows(run_statement(data_dir, prepend_ctes(query)))


def query_fact_rows(data_dir: str, name: str) -> list[tuple]:
    """Run the named SQL statement from ``FACT_SQL_DIRS`` and return its sorted rows."""
    statements = {
        name: sql
        for sql_dir in FACT_SQL_DIRS
        for name, sql in load_statements(sql_dir).items()
    }
    return sorted_rows(run_statement(data_dir, statements[name]))


def _sort_key(row: tuple) -> tuple:
    non_floats = [repr(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]


def _strip_timezone(value: object) -> object:
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the result's rows as tuples in a deterministic order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted((tuple(map(_strip_timezone, row)) for row in result), key=_sort_key)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(
    actual: DataFrame | pa.Table | Iterable[tuple],
    expected: DataFrame | pa.Table | Iterable[tuple],
):
    """Assert that the rows match in any order, tolerating float differences caused by summation order."""
    actual = sorted_rows(actual)
    expected = sorted_rows(expected)
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(_values_match, row, expected_row)
        ), f"got {row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition("[")[0].partition("<")[0])
        for field in table.schema
    ]


def assert_matches_sql(result_df: DataFrame, data_dir: str, statement: str) -> None:
    actual = result_df.toArrow()
    expected = run_statement(data_dir, statement)
    assert _get_column_types(actual) == _get_column_types(
        expected
    ), f"got {_get_column_types(actual)}, expected {_get_column_types(expected)}"
    assert_same_rows(actual, expected)


def get_data_file_mtimes(base_dir: str) -> dict[str, int]:
    """Map the relative path of each Parquet file under a directory to its modification time."""
    return {
        str(path.relative_to(base_dir)): path.stat().st_mtime_ns
        for path in Path(base_dir).rglob("*.parquet")
    }


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_shuffle_row_counts(df: DataFrame) -> list[int]:
    """Execute a DataFrame of fewer than 1,000 rows and return the row count of each shuffle, in ascending order."""
    df.collect()
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return sorted(
        map(
            int,
            re.findall(
                r"ShuffleQueryStage \(\d+\), Statistics\(.*rowCount=(\d+)\)", plan
            ),
        )
    )


@contextmanager
def stopping(owner: type, method: str, call: int = 1) -> Iterator[None]:
    """Simulate a crash just before the given call (1-based) of a method, and assert that the block fails with it."""
    original = getattr(owner, method)
    call_counter = count(1)

    def fail_on_nth_call(*args, **kwargs):
        if next(call_counter) == call:
            raise InterruptedError("stopped by the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(owner, method, fail_on_nth_call)
        yield
