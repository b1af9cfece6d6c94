"""Null token handling, numeric parsing and other scalar expressions."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayline.functions.columns import ColumnOrName, as_column
from quayline.functions.times import parse_time

# Strings that exporters write for null. These are the default pandas missing-value markers.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

FLOAT_TYPES = ("float", "double")

# Inferred types, ordered from narrowest to widest.
TYPE_WIDENING_ORDER = ("empty", "bigint", "double", "string")

_DIGITS = r"\A *+[+-]?+\d++ *+\z"
_WHOLE_NUMBER = r"\A *+[+-]?+\d++(?:\.0*+)?+ *+\z"
_NUMBER = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"


def null_if_token(text: ColumnOrName) -> Column:
    text = as_column(text)
    return F.when(~text.isin(*NULL_TOKENS), text)


def parse_whole_number(text: ColumnOrName) -> Column:
    """Parse a 64-bit integer. Accepts ``17.0`` because exporters write IDs that way when a column contains nulls."""
    text = as_column(text)
    return F.when(
        text.rlike(_WHOLE_NUMBER), F.substring_index(text, ".", 1).try_cast("bigint")
    )


def parse_number(text: ColumnOrName) -> Column:
    """Parse a decimal string as a double. Unlike a cast, this rejects ``inf``, ``12d`` and hexadecimal strings."""
    text = as_column(text)
    return F.when(text.rlike(_NUMBER), text.cast("double"))


def parse_as(text: ColumnOrName, data_type: str) -> Column:
    """Parse a string as the given type, returning null on failure."""
    parsers = {
        "bigint": parse_whole_number,
        "double": parse_number,
        "timestamp": parse_time,
    }
    return (
        parsers[data_type](text)
        if data_type in parsers
        else as_column(text).try_cast(data_type)
    )


def type_rank(text: ColumnOrName) -> Column:
    """Return the index in ``TYPE_WIDENING_ORDER`` of the narrowest type that can represent the value."""
    text = as_column(text)
    return (
        F.when(text.isNull(), TYPE_WIDENING_ORDER.index("empty"))
        .when(~text.rlike(_NUMBER), TYPE_WIDENING_ORDER.index("string"))
        .when(
            text.rlike(_DIGITS) & text.try_cast("bigint").isNotNull(),
            TYPE_WIDENING_ORDER.index("bigint"),
        )
        .otherwise(TYPE_WIDENING_ORDER.index("double"))
    )


def is_missing(value: ColumnOrName, data_type: str) -> Column:
    """Return true for null, and for NaN in floating-point types."""
    return (
        F.isnull(value) | F.isnan(value)
        if data_type in FLOAT_TYPES
        else F.isnull(value)
    )


def is_positive_finite(number: ColumnOrName) -> Column:
    """Return true for positive, finite numbers. NaN is excluded because Spark orders it above infinity."""
    number = as_column(number)
    return (number > 0) & (number < math.inf)


def is_whole(number: ColumnOrName) -> Column:
    return (F.abs(number) < math.inf) & (as_column(number) == F.rint(number))


def log_magnitude(number: ColumnOrName) -> Column:
    """Return the natural log of the absolute value, or null for zero and non-finite values."""
    magnitude = F.abs(number)
    return F.when(is_positive_finite(magnitude), F.ln(magnitude))


def strip_query_and_fragment(url: ColumnOrName) -> Column:
    """Remove the query string and fragment from a URL."""
    return F.substring_index(F.substring_index(url, "?", 1), "#", 1)
