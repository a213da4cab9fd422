"""Event time parsing and bucketing. Everything uses UTC, regardless of the session time zone."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

# Feed timestamp format: ISO 8601 with second precision, followed by Z, +/-hh or +/-hhmm.
_DATETIME_PATTERN = r"(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d"
_FRACTION_PATTERN = r"(?:\.\d{1,6})?"
_UTC_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?:\d\d)?)"


def parse_event_time(text: Column, *, strict: bool = False) -> Column:
    """Parse ``text`` as a timestamp, returning null if it is invalid. ``strict`` rejects fractional seconds."""
    pattern = rf"\A{_DATETIME_PATTERN}{'' if strict else _FRACTION_PATTERN}{_UTC_OFFSET_PATTERN}\z"
    return F.when(text.rlike(pattern), text.try_cast("timestamp"))


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_millis(duration: timedelta) -> int:
    """Convert a duration to milliseconds."""
    return duration // timedelta(milliseconds=1)


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding toward negative infinity."""
    return F.call_function("div", value - F.pmod(value, divisor), F.lit(divisor))


def time_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the timestamp's bucket index, counting buckets of size ``width`` from the epoch."""
    return floor_div(F.unix_micros(timestamp), to_micros(width))


def time_bucket_start(bucket: Column, width: timedelta) -> Column:
    """Return the start timestamp for a bucket index from ``time_bucket``."""
    return F.timestamp_micros(bucket * to_micros(width))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate the timestamp to the UTC hour."""
    return time_bucket_start(time_bucket(timestamp, HOUR), HOUR)


def utc_date(timestamp: Column | str) -> Column:
    """Return the timestamp's UTC date."""
    return F.date_from_unix_date(time_bucket(timestamp, DAY))


def time_of_day_bucket(timestamp: Column | str, width: timedelta) -> Column:
    """Return the timestamp's zero-based bucket index within its day, for buckets of size ``width``."""
    return F.pmod(time_bucket(timestamp, width), DAY // width)
