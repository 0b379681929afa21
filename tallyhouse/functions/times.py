"""Calendar and duration expressions over timezone-naive timestamps, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    date_format,
    dayofweek,
    expr,
    hour,
    lit,
    make_dt_interval,
    rpad,
    to_date,
)

SECONDS_PER_DAY = 86400.0
# Day and month names are right-padded with spaces to the length of "Wednesday" and "September".
NAME_WIDTH = 9


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def clock_seconds(timestamp: Column | str) -> Column:
    """Return the number of whole seconds since 0001-01-01 00:00:00.

    Unlike ``unix_timestamp`` and ``date_trunc``, subtracting naive timestamps is unaffected by daylight saving time.
    """
    return (_to_column(timestamp) - expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")).cast(
        "long"
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return signed seconds from ``start`` to ``end``, truncating both to whole seconds."""
    return clock_seconds(end) - clock_seconds(start)


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return signed, fractional days from ``start`` to ``end``, or null if either is null."""
    return seconds_between(start, end) / SECONDS_PER_DAY


def hour_start(timestamp: Column | str) -> Column:
    """Truncate ``timestamp`` to the hour."""
    return to_date(timestamp).cast("timestamp_ntz") + make_dt_interval(
        lit(0), hour(timestamp)
    )


def is_on_time(delivered_at: Column | str, deadline: Column | str) -> Column:
    """Return whether delivery occurred at or before the deadline. Undelivered orders are not on time."""
    return coalesce(_to_column(delivered_at) <= _to_column(deadline), lit(False))


def year_month(timestamp: Column | str) -> Column:
    """Format ``timestamp`` as a year-month label such as ``2017-10``."""
    return date_format(to_date(timestamp), "yyyy-MM")


def month_number(year: Column | str, month: Column | str) -> Column:
    """Return a sequential month index for computing differences in calendar months."""
    return _to_column(year) * 12 + _to_column(month)


def day_of_week(day: Column | str) -> Column:
    """Return the day of the week, from 0 (Sunday) to 6 (Saturday)."""
    return dayofweek(day) - 1


def is_weekend(day: Column | str) -> Column:
    """Return whether the day is a Saturday or a Sunday."""
    return day_of_week(day).isin(0, 6)


def day_name(day: Column | str) -> Column:
    """Return the English weekday name, padded to a fixed width."""
    return rpad(date_format(day, "EEEE"), NAME_WIDTH, " ")


def month_name(day: Column | str) -> Column:
    """Return the English month name, padded to a fixed width."""
    return rpad(date_format(day, "MMMM"), NAME_WIDTH, " ")
