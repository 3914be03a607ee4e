"""Arithmetic on timestamps without a time zone (`timestamp_ntz`).

Spark's `date_trunc`, `timestampdiff` and `unix_*` functions convert through the session time zone,
which shifts timestamps around DST transitions. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import date_format, lit, lpad, unix_date, window

from meterlake.functions.numbers import ColumnOrName, as_column, integer_divide
from meterlake.periods import EPOCH, Period

MICROSECOND = timedelta(microseconds=1)
ONE_HOUR = timedelta(hours=1)


def start_of_day(day: date) -> Column:
    """Return midnight at the start of `day` as a `timestamp_ntz`."""
    return lit(day.isoformat()).cast("timestamp_ntz")


def micros_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of whole microseconds from `start` to `end`."""
    return integer_divide(as_column(end) - as_column(start), MICROSECOND)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of seconds from `start` to `end`, including the fractional part."""
    return micros_between(start, end) / 1e6


def time_bucket_start(timestamp: ColumnOrName, duration: str) -> Column:
    """Return the start of the tumbling window of `duration` (e.g. "1 hour") containing `timestamp`.

    This is the cheapest way to bucket timestamps, as it needs no calendar arithmetic. Spark allows
    only one time window expression per projection and drops rows with a null timestamp.
    """
    return window(timestamp, duration).start


def epoch_hour(timestamp: ColumnOrName) -> Column:
    """Return the number of whole wall-clock hours from 1970-01-01 to `timestamp`."""
    return unix_date(as_column(timestamp).cast("date")).cast("bigint") * 24 + F.hour(
        timestamp
    )


def hour_start(hours_since_epoch: ColumnOrName) -> Column:
    """Convert an `epoch_hour` value to the timestamp at the start of that hour."""
    return start_of_day(EPOCH) + lit(ONE_HOUR) * as_column(hours_since_epoch)


def in_period(timestamp: ColumnOrName, period: Period) -> Column:
    """Return whether a timestamp or date falls within `period`."""
    timestamp = as_column(timestamp)
    return (timestamp >= period.start) & (timestamp < period.end)


def month_label(month: ColumnOrName) -> Column:
    """Format a month as `yyyy-MM`."""
    return date_format(month, "yyyy-MM")


def hour_label(hour: ColumnOrName) -> Column:
    """Format an hour of the day as a zero-padded, two-digit string."""
    return lpad(as_column(hour).cast("string"), 2, "0")
