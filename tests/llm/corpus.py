"""Small corpora. All their texts are made up for the tests."""

from __future__ import annotations

import random
import zlib
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_arrow_table, frame

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r ",
    "x",
    "?! 42",
    "\x00\x1c\x85\xa0",
    "漢字とかな 😀 é é İß",
    "a" * 200_000,
]


def random_text(seed: int, num_words: int, alphabet: str = "abcdefghilmnoprstu") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def replace_words(text: str, positions: list[int], prefix: str = "edit") -> str:
    """Replace the word at each of the given positions with ``prefix`` followed by its index."""
    return " ".join(
        f"{prefix}{index}" if index in positions else word
        for index, word in enumerate(text.split())
    )


def make_documents_df(
    spark: SparkSession, records: list[tuple[int | None, str | None]]
) -> DataFrame:
    return frame(spark, records, "doc_id bigint, text string")


def write_corpus(output_dir: Path, **tables: list[tuple]) -> str:
    """Write all corpus tables as Parquet. Omitted tables are written empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def evaluate_column(spark: SparkSession, texts: list[str | None], column) -> list:
    """Evaluate a column expression for each ``text`` value and return the results in input order."""
    rows = (
        make_documents_df(spark, list(enumerate(texts)))
        .select("doc_id", column.alias("value"))
        .collect()
    )
    return [row.value for row in sorted(rows, key=lambda row: row.doc_id)]
