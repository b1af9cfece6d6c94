"""Helpers for adding expensive columns and computing per-column aggregates."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayline.functions.columns import quoted

# Builds an aggregate expression from a column and its data type name.
Measure = Callable[[Column, str], Column]


def compute_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add or replace an expensive column so that it is evaluated only once per row.

    Predicate pushdown normally inlines a column's whole expression into later filters on it. Wrapping the expression
    in a generator prevents this, while filters on other columns are still pushed down to the scan.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def aggregate_per_column(
    df: DataFrame, columns: Sequence[str], **measures: Measure
) -> DataFrame:
    """Return one row per column with ``position``, ``column_name``, ``data_type`` and the measures, in one pass."""
    dtypes = dict(df.dtypes)
    structs = []
    for position, name in enumerate(columns, start=1):
        column = F.col(quoted(name))
        aggregates = (measure(column, dtypes[name]) for measure in measures.values())
        structs.append(
            F.struct(F.lit(position), F.lit(name), F.lit(dtypes[name]), *aggregates)
        )
    summary = df.select(F.array(*structs).alias("rows"))
    return summary.select(
        F.inline("rows").alias("position", "column_name", "data_type", *measures)
    )
