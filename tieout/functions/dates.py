"""Date arithmetic. Timestamps are timezone-naive, and results do not depend on the session time zone."""

from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_sub,
    datediff,
    expr,
    floor,
    greatest,
    least,
    lit,
    next_day,
    sequence,
    trunc,
    weekday,
    when,
)

_REFERENCE_MONDAY = date(1970, 1, 5)
_EPOCH = datetime(1970, 1, 1)


def last_month_end(day: date) -> date:
    """Return the last day of the month preceding the given date's month."""
    return day.replace(day=1) - timedelta(days=1)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a wall-clock datetime to a ``timestamp_ntz`` literal."""
    return lit(timestamp.isoformat(" ")).cast("timestamp_ntz")


def posting_day() -> Column:
    """Return the row's effective date, derived from ``posted_at``."""
    return col("posted_at").cast("date")


def truncate_to_month(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in calendar days."""
    return datediff(end, start).cast("bigint")


def seconds_between(start: Column, end: Column) -> Column:
    """Return ``end`` minus ``start`` in whole seconds, truncated toward zero."""
    return (end - start).cast("bigint")


def to_microseconds(timestamp: Column) -> Column:
    """Convert a timestamp to epoch microseconds, preserving sort order."""
    return (
        (timestamp - timestamp_ntz_literal(_EPOCH)).cast("decimal(20,6)") * 1_000_000
    ).cast("bigint")


def day_range(start: Column, end: Column) -> Column:
    """Return the dates from ``start`` to ``end`` inclusive. An empty range is null, which explodes to no rows."""
    return when(start <= end, sequence(start, end))


def month_range(start: Column, end: Column) -> Column:
    """Return month start dates from the month of ``start`` through that of ``end``, or null for an empty range."""
    start_month = truncate_to_month(start)
    return when(
        start_month <= end, sequence(start_month, end, expr("INTERVAL 1 MONTH"))
    )


def business_days_before(day: Column) -> Column:
    """Count weekdays from a fixed reference date to ``day``. Subtract two results to count business days."""
    weeks = floor(datediff(day, lit(_REFERENCE_MONDAY)) / 7)
    return weeks * 5 + least(weekday(day), lit(5))


def business_day_on_or_after(day: Column) -> Column:
    """Roll weekend dates forward to Monday, leaving weekdays unchanged."""
    return when(weekday(day) < 5, day).otherwise(next_day(day, "Mon"))


def business_day_on_or_before(day: Column) -> Column:
    """Roll weekend dates back to Friday, leaving weekdays unchanged."""
    return date_sub(day, greatest(weekday(day) - 4, lit(0)))
