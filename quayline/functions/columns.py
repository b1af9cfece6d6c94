"""Helpers for referencing columns and combining conditions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return F.col(value) if isinstance(value, str) else value


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats it literally. Headers may contain dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def choose(key: ColumnOrName, cases: Mapping[str, Column]) -> Column:
    """Return the expression mapped to ``key``, or null if none matches. Only the matching case is evaluated."""
    key = as_column(key)
    return F.coalesce(*(F.when(key == name, expr) for name, expr in cases.items()))


def string_array(values: Iterable[str]) -> Column:
    """Return an array literal typed as ``array<string>``, even when empty."""
    return F.lit(list(values)).cast("array<string>")


def matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the labels whose condition is true, in input order."""
    labels = (
        F.when(condition, label).otherwise("")
        for label, condition in conditions.items()
    )
    return F.array_remove(F.array(*labels), "")
