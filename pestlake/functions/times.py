"""Arithmetic on `timestamp_ntz` that is independent of the session time zone.

`date_format`, `timestampdiff` and `unix_micros` all convert through the session time zone and give
incorrect results at daylight-saving transitions.
"""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)

# JSON options that round-trip timestamps without losing precision.
LOSSLESS_JSON = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"}


def instant(timestamp: datetime | None = None) -> Column:
    """Return a UTC `timestamp_ntz` literal, defaulting to now. Naive values are treated as UTC."""
    timestamp = timestamp or datetime.now(UTC)
    if timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def days(count: int) -> Column:
    """Return an interval of `count` 24-hour days."""
    return F.make_dt_interval(F.lit(count))


def seconds_between(start: Column, end: Column) -> Column:
    """Return exact seconds from `start` to `end`, as a decimal that sums without rounding error."""
    return (end - start).cast("decimal(18,6)")


def hours_between(start: Column, end: Column) -> Column:
    """Return the fractional hours from `start` to `end`."""
    return seconds_between(start, end).cast("double") / 3600


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since the Unix epoch."""
    return (seconds_between(instant(EPOCH), timestamp) * 1_000_000).cast("bigint")


def period_number(timestamp: Column, length_days: int) -> Column:
    """Return the index of the timestamp's tumbling window of `length_days` since the Unix epoch."""
    return F.floor(F.unix_date(timestamp.cast("date")) / length_days)


def month_start(timestamp: Column) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(timestamp.cast("date"), "month")
