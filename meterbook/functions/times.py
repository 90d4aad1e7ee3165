"""Parsing and arithmetic for timestamps without a time zone (``timestamp_ntz``).

These functions are independent of the session time zone, so results are consistent across sessions
and daylight-saving transitions. ``date_format``, ``date_trunc`` and ``timestampdiff`` depend on it,
so they are not used on these timestamps.
"""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    LongType,
    TimestampNTZType,
    TimestampType,
)

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR

_EPOCH = date(1970, 1, 1)
_WHOLE_SECONDS_LENGTH = len("YYYY-MM-DD HH:MM:SS")
_WHOLE_SECONDS_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_OFFSET_LENGTH = len("+HH:MM")
_TIMESTAMP_PATTERN = (
    r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(?:\.\d++)?"
    r"(?:Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)?\z"
)


def format_utc_now() -> str:
    """Return the current UTC time as ``YYYY-MM-DD HH:MM:SS``."""
    return datetime.now(timezone.utc).replace(tzinfo=None).isoformat(" ", "seconds")


def midnight(day: date) -> Column:
    """Return the start of a day as a ``timestamp_ntz``."""
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def clock_seconds(time: Column | str) -> Column:
    """Convert a timestamp to wall-clock seconds since 1970-01-01 00:00:00."""
    return F.unix_timestamp(time)


def from_clock_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a ``timestamp_ntz``; the inverse of :func:`clock_seconds`."""
    return midnight(_EPOCH) + seconds * F.expr("INTERVAL 1 SECOND")


def _from_epoch_micros(micros: Column) -> Column:
    return midnight(_EPOCH) + micros * F.expr("INTERVAL 1 MICROSECOND")


def _try_parse_timestamp(text: Column) -> Column:
    text = F.trim(text)
    offset = F.substring(text, -_OFFSET_LENGTH, _OFFSET_LENGTH)
    local_text = F.left(text, F.length(text) - _OFFSET_LENGTH)
    utc_timestamp = local_text.try_cast("timestamp_ntz") - offset.try_cast(
        "interval hour to minute"
    )
    has_offset = offset.startswith("+") | offset.startswith("-")
    parsed = F.when(has_offset, utc_timestamp).otherwise(text.try_cast("timestamp_ntz"))
    return F.when(text.rlike(_TIMESTAMP_PATTERN), parsed)


def coerce_timestamp(value: Column, data_type: DataType) -> Column:
    """Convert a source value to a ``timestamp_ntz``, returning null if it is invalid.

    Zone-aware timestamps and strings with an offset are converted to UTC; naive timestamps are unchanged.
    Bigints are treated as epoch nanoseconds, which is how Spark reads nanosecond Parquet timestamps.
    """
    if isinstance(data_type, (TimestampNTZType, DateType)):
        return value.cast("timestamp_ntz")
    if isinstance(data_type, TimestampType):
        return _from_epoch_micros(F.unix_micros(value))
    if isinstance(data_type, LongType):
        return _from_epoch_micros(F.call_function("div", value, F.lit(1000)))
    return _try_parse_timestamp(value.cast("string"))


def nullify_out_of_range_timestamp(time: Column) -> Column:
    """Replace timestamps outside years 1 to 9999, the range :func:`format_seconds` supports, with null."""
    return F.when(
        time.between(
            midnight(date.min), F.lit(datetime.max.isoformat()).cast("timestamp_ntz")
        ),
        time,
    )


def format_seconds(time: Column) -> Column:
    """Format a timestamp as ``YYYY-MM-DD HH:MM:SS``, dropping fractional seconds."""
    return F.substring(time.cast("string"), 1, _WHOLE_SECONDS_LENGTH)


def parse_seconds(text: Column) -> Column:
    """Parse a string produced by :func:`format_seconds`. Nulls are preserved; malformed input fails the job."""
    parsed = F.when(text.rlike(_WHOLE_SECONDS_PATTERN), text.try_cast("timestamp_ntz"))
    parse_error = F.raise_error(F.concat(F.lit("Malformed time text: "), text))
    return F.coalesce(parsed, F.when(text.isNotNull(), parse_error))


def date_of(time: str) -> Column:
    """Extract the date from a timestamp."""
    return F.col(time).cast("date")


def month_start(time: str) -> Column:
    """Truncate a date or timestamp to the first day of its month, for use as a cheap grouping key."""
    return F.trunc(date_of(time), "month")


def format_month(date_col: str) -> Column:
    """Format a date as ``YYYY-MM``."""
    return F.substring(F.col(date_col).cast("string"), 1, len("YYYY-MM"))


def parse_month(month_col: str) -> Column:
    """Parse a ``YYYY-MM`` string as the first day of that month."""
    return F.concat(month_col, F.lit("-01")).cast("date")


def month_index(date_col: Column | str) -> Column:
    """Return an index that increments by one each calendar month."""
    return F.year(date_col) * 12 + F.month(date_col)
