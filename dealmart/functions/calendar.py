"""Date arithmetic on ``timestamp_ntz`` columns, independent of the session time zone."""

from __future__ import annotations

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from dealmart.functions.columns import ColumnOrName, column


def timestamp_literal(value: datetime | date) -> Column:
    """Convert a naive UTC datetime, or a date at midnight, to a timestamp literal."""
    return F.lit(value.isoformat()).cast("timestamp_ntz")


def min_timestamp() -> Column:
    """Return a literal earlier than any parseable timestamp."""
    return F.lit("0000-01-01").cast("timestamp_ntz")


def span(duration: timedelta) -> Column:
    """Convert a duration to an interval of whole seconds for timestamp arithmetic."""
    return F.lit(int(duration.total_seconds())).cast("interval second")


def day_of(timestamp: ColumnOrName) -> Column:
    """Return the date part of a timestamp."""
    return column(timestamp).cast("date")


def month_of(timestamp: ColumnOrName) -> Column:
    """Return the first day of the timestamp's month."""
    return F.trunc(day_of(timestamp), "month")


def days_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the calendar days from ``start`` to ``end``, counting date boundaries rather than 24-hour periods."""
    return F.datediff(day_of(end), day_of(start)).cast("bigint")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return F.unix_timestamp(end) - F.unix_timestamp(start)
