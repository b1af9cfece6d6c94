"""Column expressions for parsing the CSV dialect of the landed files.

Fields are comma-delimited and records end in LF or CRLF. A field that starts with a double quote may contain
commas, line breaks and doubled quotes. Backslash is not an escape character, and empty lines are skipped.

The patterns never backtrack, so matching takes linear time and constant stack space regardless of field length.
"""

from __future__ import annotations

from codecs import BOM_UTF8

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayline.functions.columns import ColumnOrName, as_column

BLOCK_RECORDS = 2_000

_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'
# A bare carriage return is field data, not a line terminator.
_UNQUOTED_FIELD = r"(?>[^,\r\n]*)(?:\r(?!\n)[^,\r\n]*+)*+"
_FIELD = rf'(?:{_QUOTED_FIELD}|(?!")){_UNQUOTED_FIELD}'
_RECORD = rf"{_FIELD}(?:,{_FIELD})*+"
_EMPTY_LINES = r"(?:\r?\n)*+"
_LINE_ENDS = r"(?:\r?\n)++"


def decode(content: ColumnOrName) -> Column:
    """Decode file bytes as UTF-8, stripping any BOM and appending a newline. Return null for invalid UTF-8."""
    content = as_column(content)
    has_bom = content.substr(1, len(BOM_UTF8)) == F.lit(BOM_UTF8)
    return decode_lines(
        F.when(has_bom, F.substr(content, F.lit(len(BOM_UTF8) + 1))).otherwise(content)
    )


def decode_lines(content: ColumnOrName) -> Column:
    """Like ``decode``, but for complete lines from within a file, where a BOM is preserved as data."""
    return F.concat(F.try_validate_utf8(as_column(content).cast("string")), F.lit("\n"))


def is_blank(text: ColumnOrName) -> Column:
    return as_column(text).rlike(rf"\A{_LINE_ENDS}\z")


def strip_leading_empty_lines(text: ColumnOrName) -> Column:
    return F.regexp_replace(text, rf"\A{_LINE_ENDS}", "")


def first_record(text: ColumnOrName) -> Column:
    """Return the first record, or an empty string if there is none or it has an unterminated quote."""
    return F.regexp_extract(text, rf"\A{_EMPTY_LINES}({_RECORD}){_LINE_ENDS}", 1)


def blocks(text: ColumnOrName, width: Column) -> Column:
    """Split text into blocks of up to ``BLOCK_RECORDS`` complete records, each with at most ``width`` fields.

    Splitting stops at the first record with too many fields or an unterminated quote. The last block is then empty.
    """
    valid_record = rf"{_FIELD}(?:,{_FIELD}){{0,%d}}+"
    pattern = rf"\G(?:{_EMPTY_LINES}((?:{valid_record}{_LINE_ENDS}){{1,{BLOCK_RECORDS}}}+)|(?s:.+))"
    return F.regexp_extract_all(text, F.format_string(pattern, width - 1), 1)


def records(block: ColumnOrName) -> Column:
    """Split a block into records. The first regex alternative is a fast path for lines without quotes."""
    return F.regexp_extract_all(
        block, F.lit(rf'\G((?>[^"\r\n]+)|{_RECORD}){_LINE_ENDS}'), 1
    )


def fields(record: ColumnOrName) -> Column:
    """Split a record into fields, preserving their quotes."""
    record = as_column(record)
    quote_aware_split = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(f"({_FIELD}),"), 1
    )
    return F.when(record.contains('"'), quote_aware_split).otherwise(
        F.split(record, ",")
    )


def unquote(field: ColumnOrName) -> Column:
    """Strip a field's enclosing quotes and unescape doubled quotes. Text after the closing quote is left unchanged."""
    field = as_column(field)
    return F.when(
        field.startswith('"'), F.regexp_replace(field, r'(?s)\A"|"("|.*)', "$1")
    ).otherwise(field)
