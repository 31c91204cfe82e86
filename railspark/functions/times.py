"""Wall-clock timestamp arithmetic, independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit, trunc

EPOCH = datetime(1970, 1, 1)


def _column(value: Column | str | int) -> Column:
    return col(value) if isinstance(value, str) else lit(value)


def timestamp_ntz_lit(value: datetime) -> Column:
    """Convert a datetime to a TIMESTAMP_NTZ literal."""
    return lit(value.isoformat(" ")).cast("timestamp_ntz")


def add_minutes(timestamp: Column | str, minutes: Column | str | int) -> Column:
    """Add whole minutes to `timestamp`. Return null if either argument is null."""
    return _column(timestamp) + expr("INTERVAL 1 MINUTE") * _column(minutes)


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the exact number of microseconds from `start` to `end`."""
    seconds = (_column(end) - _column(start)).cast("decimal(20,6)")
    return (seconds * 1_000_000).cast("bigint")


def epoch_seconds(timestamp: Column | str) -> Column:
    """Return the number of whole seconds since the Unix epoch."""
    return (_column(timestamp) - timestamp_ntz_lit(EPOCH)).cast("bigint")


def date_of(timestamp: Column | str) -> Column:
    """Return the date part of `timestamp`."""
    return _column(timestamp).cast("date")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month, as a date."""
    return trunc(date_of(timestamp), "month")
