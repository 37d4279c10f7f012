"""Arithmetic on wall-clock timestamps.

All timestamps are ``TIMESTAMP_NTZ``. Spark's ``date_trunc`` and ``unix_timestamp`` convert such values
through the session time zone, which shifts those that fall in a DST gap; these functions do not.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def add_seconds(timestamp: Column, seconds: Column) -> Column:
    """Add a whole number of seconds to a timestamp."""
    return timestamp + seconds.cast("interval second")


def epoch_second(timestamp: Column) -> Column:
    """Return the number of whole seconds since the Unix epoch."""
    return (timestamp - _epoch()).cast("long")


def from_epoch_second(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp. Inverse of :func:`epoch_second`."""
    return add_seconds(_epoch(), seconds)


def epoch_hour(timestamp: Column) -> Column:
    """Return the timestamp's hour index since the Unix epoch. Consecutive hours differ by one."""
    return F.floor(epoch_second(timestamp) / SECONDS_PER_HOUR)


def hour_start(hour_index: Column) -> Column:
    """Return the start timestamp of an :func:`epoch_hour` index."""
    return from_epoch_second(hour_index * SECONDS_PER_HOUR)


def epoch_month(timestamp: Column) -> Column:
    """Return the timestamp's month index, counted from January of year 0. Consecutive months differ by one."""
    return F.year(timestamp) * 12 + F.month(timestamp) - 1


def split_epoch_month(month_index: Column) -> list[Column]:
    """Split an :func:`epoch_month` index into ``year`` and ``month`` (1-12) columns."""
    return [
        F.floor(month_index / 12).cast("int").alias("year"),
        (month_index % 12 + 1).cast("int").alias("month"),
    ]


def year_and_month(timestamp: Column | str) -> list[Column]:
    """Extract ``year`` and ``month`` (1-12) columns from a timestamp or date."""
    return [F.year(timestamp).alias("year"), F.month(timestamp).alias("month")]


def calendar_fields(
    date_col: str = "local_day", hour_col: str = "local_hour"
) -> list[Column]:
    """Return ``year``, ``month`` (1-12), ``day`` (of the month) and ``hour`` (0-23) columns for a date and hour."""
    return [
        *year_and_month(date_col),
        F.dayofmonth(date_col).alias("day"),
        F.col(hour_col).alias("hour"),
    ]
