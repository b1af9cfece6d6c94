"""Timestamp parsing and date arithmetic in UTC."""

from __future__ import annotations

import re
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayline.functions.columns import ColumnOrName, as_column

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MILLIS_PER_DAY = SECONDS_PER_DAY * 1_000

# Limit years to 1678-2261 so that readers using nanosecond timestamps can load the published files.
MIN_DATE = date(1678, 1, 1)
MAX_DATE = date(2261, 12, 31)
_YEAR = r"(?:2[01]\d\d|1[7-9]\d\d|16[89]\d|167[89]|22[0-5]\d|226[01])"

_ZONE = r"(?:Z|[+-]\d\d:\d\d)?"
_ISO_WITH_SECONDS = (
    rf"\A *{_YEAR}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d{{1,9}})?{_ZONE} *\z"
)
_ISO_WITHOUT_SECONDS = rf"\A *{_YEAR}-\d\d-\d\d(?:[ T]\d\d:\d\d{_ZONE})? *\z"
_MONTH_FIRST = rf"\A *\d\d/\d\d/{_YEAR} \d\d:\d\d(?::\d\d)? *\z"

_UNIX_EPOCH = date(1970, 1, 1)
_SPREADSHEET_EPOCH = date(1899, 12, 30)


def as_utc(timestamp_ntz: ColumnOrName) -> Column:
    """Interpret a timezone-naive timestamp as UTC. A cast would use the session time zone."""
    elapsed = as_column(timestamp_ntz) - F.expr("TIMESTAMP_NTZ '1970-01-01'")
    return F.timestamp_micros(
        F.call_function("div", elapsed, F.expr("INTERVAL '0.000001' SECOND"))
    )


def parse_time(text: ColumnOrName) -> Column:
    """Parse a timestamp string, returning null if it is invalid.

    Supported formats are ``YYYY-MM-DD``, optionally followed by ``HH:MM[:SS[.fraction]][Z|+HH:MM]``, and
    ``MM/DD/YYYY HH:MM[:SS]``. The offset defaults to UTC. Spark's cast is far more lenient (it accepts a bare year),
    so the format is checked first and the cast only validates the date, time and offset values.
    """
    text = as_column(text)
    iso_text = (
        F.when(text.rlike(_ISO_WITH_SECONDS), text)
        .when(
            text.rlike(_ISO_WITHOUT_SECONDS),
            F.regexp_replace(text, r"(?<=[ T]\d\d:\d\d)", ":00"),
        )
        .when(
            text.rlike(_MONTH_FIRST),
            F.regexp_replace(text, "(..)/(..)/(....)", "$3-$1-$2"),
        )
    )
    # The date contains two dashes, so a third indicates a negative UTC offset.
    has_offset = text.contains("+") | (F.substring_index(text, "-", 3) != text)
    return F.when(has_offset, iso_text.try_cast("timestamp_ltz")).otherwise(
        as_utc(iso_text.try_cast("timestamp_ntz"))
    )


def parse_time_with_format(text: ColumnOrName, pattern: str) -> Column:
    """Parse a string with a Spark datetime pattern, assuming UTC unless the pattern includes a time zone."""
    pattern_letters = re.sub("'[^']*'", "", pattern)
    if re.search("[VzOXxZ]", pattern_letters):
        return F.try_to_timestamp(F.trim(text), F.lit(pattern))
    return F.try_to_timestamp(
        F.concat(F.trim(text), F.lit(" Z")), F.lit(f"{pattern} X")
    )


def is_invalid_time(text: ColumnOrName) -> Column:
    """Return true for non-null strings that fail timestamp parsing. Null counts as missing, not invalid."""
    return F.isnotnull(text) & F.isnull(parse_time(text))


def serial_time(days: ColumnOrName) -> Column:
    """Convert a spreadsheet serial date to a millisecond-precision timestamp, or null outside the supported years."""
    days = as_column(days)
    # Handle whole days separately to preserve the precision of the fractional part.
    whole_days = F.floor(days)
    unix_day = whole_days - (_UNIX_EPOCH - _SPREADSHEET_EPOCH).days
    millis = unix_day * MILLIS_PER_DAY + F.floor(
        (days - whole_days) * MILLIS_PER_DAY + 0.5
    )
    min_millis = (MIN_DATE - _UNIX_EPOCH).days * MILLIS_PER_DAY
    max_millis = ((MAX_DATE - _UNIX_EPOCH).days + 1) * MILLIS_PER_DAY - 1
    is_overflow_safe = F.abs(days) < 1e6
    return F.when(
        is_overflow_safe & millis.between(min_millis, max_millis),
        F.timestamp_millis(millis),
    )


def time_bucket(instant: ColumnOrName, seconds: int) -> Column:
    """Return the index of the fixed-width time bucket containing the timestamp."""
    return F.floor(F.unix_seconds(instant) / seconds)


def utc_date(instant: ColumnOrName) -> Column:
    return F.date_from_unix_date(time_bucket(instant, SECONDS_PER_DAY).cast("int"))


def utc_week(instant: ColumnOrName) -> Column:
    """Return the Monday of the timestamp's UTC week."""
    return F.trunc(utc_date(instant), "week")


def utc_hour(instant: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_seconds(
        time_bucket(instant, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def hour_of_day(instant: ColumnOrName) -> Column:
    return F.pmod(time_bucket(instant, SECONDS_PER_HOUR), F.lit(24)).cast("int")


def start_of_day(day: ColumnOrName) -> Column:
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def end_of_day(day: ColumnOrName) -> Column:
    """Return the last microsecond of the UTC day."""
    return F.timestamp_micros(F.unix_micros(start_of_day(F.date_add(day, 1))) - 1)


def is_within_seconds(start: ColumnOrName, end: ColumnOrName, seconds: int) -> Column:
    """Check ``start >= end - seconds``. Comparing ``start`` directly allows predicate pushdown for constant ``end``."""
    return as_column(start) >= F.timestamp_micros(
        F.unix_micros(end) - seconds * MICROS_PER_SECOND
    )
