"""UTC date and time arithmetic on epoch microseconds, independent of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from depotwatch.functions.integers import floor_div

MILLISECOND = 1_000
SECOND = 1_000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Years 1 to 9999 in epoch microseconds. The upper bound is exclusive.
MIN_TIMESTAMP_MICROS = -62_135_596_800 * SECOND
MAX_TIMESTAMP_MICROS = 253_402_300_800 * SECOND


def to_micros(duration: timedelta) -> int:
    return duration // timedelta(microseconds=1)


def timestamp_literal(unix_micros: int) -> Column:
    return F.timestamp_micros(F.lit(unix_micros))


def bucket(timestamp: Column | str, width: int) -> Column:
    """Return the index, counted from the Unix epoch, of the ``width``-microsecond bucket containing ``timestamp``."""
    return floor_div(F.unix_micros(timestamp), width)


def bucket_start(bucket_index: Column, width: int) -> Column:
    return F.timestamp_micros(bucket_index.cast("long") * width)


def truncate(timestamp: Column | str, width: int) -> Column:
    return bucket_start(bucket(timestamp, width), width)


def shift(timestamp: Column | str, offset_micros: Column | int) -> Column:
    return F.timestamp_micros(F.unix_micros(timestamp) + offset_micros)


def elapsed_micros(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return F.unix_micros(end) - F.unix_micros(start)


def date_from_epoch_day(epoch_day: Column) -> Column:
    return F.date_from_unix_date(epoch_day.cast("int"))


def utc_date(timestamp: Column | str) -> Column:
    return date_from_epoch_day(bucket(timestamp, DAY))


def utc_week_start(timestamp: Column | str) -> Column:
    """Return the Monday of the week containing ``timestamp``."""
    day = utc_date(timestamp)
    return F.date_sub(day, F.weekday(day))


def hour_of_day(timestamp: Column | str) -> Column:
    return F.pmod(bucket(timestamp, HOUR), F.lit(24)).cast("int")


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format ``timestamp`` in UTC, for example ``2025-03-03 07:00:05.000``."""
    parts = [
        F.pmod(bucket(timestamp, unit), F.lit(modulus))
        for unit, modulus in (
            (HOUR, 24),
            (MINUTE, 60),
            (SECOND, 60),
            (MILLISECOND, 1000),
        )
    ]
    return F.format_string(
        "%s %02d:%02d:%02d.%03d", utc_date(timestamp).cast("string"), *parts
    )
