"""Column name standardization: trim whitespace, lowercase, and replace spaces with underscores."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayline.functions.columns import ColumnOrName, as_column


def standardize_column_name(header: str) -> str:
    """Standardize a DataFrame column name."""
    return header.strip().lower().replace(" ", "_")


def standard_name(header: ColumnOrName) -> Column:
    """Column-expression equivalent of ``standardize_column_name``, for headers stored as row values."""
    return F.translate(lower_case(strip(header)), " ", "_")


def strip(text: ColumnOrName) -> Column:
    """Strip leading and trailing Unicode whitespace. Spark's ``trim`` removes only ASCII spaces."""
    return F.regexp_replace(
        text, r"\A\p{IsWhite_Space}++|(?<!\p{IsWhite_Space})\p{IsWhite_Space}++\z", ""
    )


def lower_case(text: ColumnOrName) -> Column:
    """Lowercase text with an ASCII fast path. Spark's ``lower`` takes seconds per executor to load Unicode tables."""
    text = as_column(text)
    needs_unicode = text.rlike(r"[^\p{ASCII}\p{Ll}]")
    return F.when(needs_unicode, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def ascii_upper(text: ColumnOrName) -> Column:
    """Uppercase ASCII letters only."""
    return F.translate(text, ascii_lowercase, ascii_uppercase)
