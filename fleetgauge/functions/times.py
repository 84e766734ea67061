"""UTC date and time arithmetic on timestamp columns.

Everything is computed from epoch values, so results do not depend on the session time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = 60
HOUR = 3600
DAY = 86400
MICROS_PER_SECOND = 1_000_000

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59, the range of a SQL timestamp.
MIN_EPOCH = -62135596800
MAX_EPOCH = 253402300799


def from_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp, truncating toward zero. NaN and out-of-range values become null."""
    return F.when(
        seconds.between(MIN_EPOCH, MAX_EPOCH),
        F.timestamp_seconds(seconds.cast("bigint")),
    )


def floor_time(timestamp: Column | str, seconds: int) -> Column:
    """Round ``timestamp`` down to the start of its epoch-aligned interval of the given length."""
    epoch = F.unix_seconds(timestamp)
    return F.timestamp_seconds(epoch - F.pmod(epoch, F.lit(seconds)))


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    """Add a whole number of seconds to ``timestamp``."""
    return F.timestamp_micros(
        F.unix_micros(timestamp) + F.lit(seconds).cast("bigint") * MICROS_PER_SECOND
    )


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / MICROS_PER_SECOND


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / DAY).cast("int"))


def second_of_day(timestamp: Column | str) -> Column:
    """Return the whole seconds since midnight UTC."""
    return F.pmod(F.unix_seconds(timestamp), F.lit(DAY))


def hour_label(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH`` in UTC."""
    return F.concat(
        utc_date(timestamp).cast("string"),
        F.lit(" "),
        _two_digits(second_of_day(timestamp) / HOUR),
    )


def minute_label(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH_mm`` in UTC. The underscore avoids escaping in directory names."""
    return F.concat(
        hour_label(timestamp),
        F.lit("_"),
        _two_digits(second_of_day(timestamp) % HOUR / MINUTE),
    )


def _two_digits(number: Column) -> Column:
    return F.lpad(F.floor(number).cast("string"), 2, "0")
