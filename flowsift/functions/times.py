"""UTC date and time arithmetic on epoch microseconds, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowsift.functions.numbers import floor_div

SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)


def to_micros(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def to_millis(duration: timedelta) -> int:
    """Convert a duration to milliseconds."""
    return duration // timedelta(milliseconds=1)


def format_interval(duration: timedelta) -> str:
    """Format a duration as an interval string for Spark windows and watermarks."""
    return f"{to_millis(duration)} milliseconds"


def timestamp_or_now(dt: datetime | None) -> Column:
    """Return a timestamp literal, or the current timestamp for None. Naive datetimes are UTC."""
    if dt is None:
        return F.current_timestamp()
    return F.lit(dt if dt.tzinfo else dt.replace(tzinfo=UTC))


def add_interval(timestamp: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp, unaffected by daylight saving transitions."""
    return F.timestamp_micros(F.unix_micros(timestamp) + to_micros(duration))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds from `start` to `end`, rounded down."""
    return floor_div(micros_between(start, end), to_micros(SECOND))


def bucket_index(timestamp: Column | str, width: timedelta) -> Column:
    """Return the index of the epoch-aligned time bucket containing the timestamp."""
    return floor_div(F.unix_micros(timestamp), to_micros(width))


def bucket_start(index: Column, width: timedelta) -> Column:
    """Return the start timestamp of the time bucket at `index`."""
    return F.timestamp_micros(index * to_micros(width))


def truncate(timestamp: Column | str, width: timedelta) -> Column:
    """Truncate a timestamp to the start of its epoch-aligned time bucket."""
    epoch_micros = F.unix_micros(timestamp)
    return F.timestamp_micros(
        epoch_micros - F.pmod(epoch_micros, F.lit(to_micros(width)))
    )


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(bucket_index(timestamp, DAY).cast("int"))


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_day(timestamp), "month")


def format_utc(timestamp: Column | str) -> Column:
    """Format a timestamp in UTC without trailing fractional zeros, e.g. '2024-01-17 08:05:09.1203'."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(timestamp), epoch).cast(
        "string"
    )


def format_hour(hour_start: Column | str) -> Column:
    """Format the start of an hour in UTC, e.g. '2024-01-17 08:00'."""
    return F.substring_index(format_utc(hour_start), ":", 2)


def format_iso_millis(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO 8601 truncated to milliseconds, e.g. '2024-01-17T08:05:09.120Z'."""
    whole_seconds = F.translate(format_utc(truncate(timestamp, SECOND)), " ", "T")
    fraction = F.lpad(
        F.pmod(F.unix_millis(timestamp), F.lit(1000)).cast("string"), 3, "0"
    )
    return F.concat(whole_seconds, F.lit("."), fraction, F.lit("Z"))
