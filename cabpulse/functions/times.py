"""Timestamp arithmetic, parsing, formatting and bucketing.

All functions operate on epoch microseconds, so minutes, hours and days are in UTC regardless of the
session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    concat_ws,
    date_from_unix_date,
    lit,
    lpad,
    pmod,
    sequence,
    timestamp_micros,
    transform,
    translate,
    unix_micros,
    when,
)

from cabpulse.functions.columns import ColumnOrName, as_column

SECOND_US = 1_000_000
MINUTE_US = 60 * SECOND_US
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US

# The feed's only valid timestamp format: YYYY-MM-DDThh:mm:ss.fZ with one to six fractional digits.
ISO_TIMESTAMP_PATTERN = (
    r"^(?!0000)\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{1,6}Z\z"
)


def truncating_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers, truncating towards zero; ``/`` would cast to double and lose precision."""
    return call_function("div", dividend, lit(divisor))


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers without loss of precision, rounding towards negative infinity."""
    return truncating_divide(dividend - pmod(dividend, divisor), divisor)


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the signed number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def add_micros(time: ColumnOrName, micros: Column | int) -> Column:
    """Add a signed number of microseconds to a timestamp."""
    return timestamp_micros(unix_micros(time) + micros)


def time_bucket_index(time: ColumnOrName, width_us: int) -> Column:
    """Return the index, counted from the epoch, of the ``width_us`` bucket containing a timestamp."""
    return floor_divide(unix_micros(time), width_us)


def floor_time(time: ColumnOrName, width_us: int = MINUTE_US) -> Column:
    """Round a timestamp down to the start of its ``width_us`` bucket."""
    micros = unix_micros(time)
    return timestamp_micros(micros - pmod(micros, width_us))


def ceil_time(time: ColumnOrName, width_us: int = MINUTE_US) -> Column:
    """Round a timestamp up to the first bucket boundary at or after it."""
    return floor_time(add_micros(time, width_us - 1), width_us)


def utc_date(time: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket_index(time, DAY_US).cast("int"))


def time_sequence(
    start: ColumnOrName, end: ColumnOrName, step_us: int = MINUTE_US
) -> Column:
    """Return an array of timestamps from ``start`` to ``end`` inclusive, in steps of ``step_us``."""
    epoch_micros = sequence(
        unix_micros(start), unix_micros(end), lit(step_us).cast("long")
    )
    return transform(epoch_micros, lambda micros: timestamp_micros(micros))


def parse_time_text(text: ColumnOrName) -> Column:
    """Parse a timestamp string in the feed's format; return null for any other format or an invalid date."""
    text = as_column(text)
    return when(text.rlike(ISO_TIMESTAMP_PATTERN), text.try_cast("timestamp"))


def format_iso_seconds(time: ColumnOrName) -> Column:
    """Format a timestamp as YYYY-MM-DDThh:mm:ss, without fractional seconds or a time zone."""
    micros = unix_micros(time)
    hours, minutes, seconds = (
        lpad(truncating_divide(pmod(micros, period_us), unit_us).cast("string"), 2, "0")
        for period_us, unit_us in (
            (DAY_US, HOUR_US),
            (HOUR_US, MINUTE_US),
            (MINUTE_US, SECOND_US),
        )
    )
    return concat(
        utc_date(time).cast("string"), lit("T"), concat_ws(":", hours, minutes, seconds)
    )


def time_text(time: ColumnOrName) -> Column:
    """Format a timestamp in the feed's format, with microsecond precision."""
    fraction = lpad(pmod(unix_micros(time), SECOND_US).cast("string"), 6, "0")
    return concat(format_iso_seconds(time), lit("."), fraction, lit("Z"))


def folder_label(time: ColumnOrName) -> Column:
    """Format a timestamp as YYYYMMDDThhmmssZ, which sorts chronologically and is safe to use in paths."""
    return concat(translate(format_iso_seconds(time), "-:", ""), lit("Z"))
