"""Date arithmetic in UTC, independent of the session time zone."""

from datetime import date, datetime, time, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    datediff,
    floor,
    lit,
    unix_seconds,
    weekday,
)

SECONDS_PER_DAY = 86_400
DAYS_PER_YEAR = 365.25


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def utc_midnight(day: date) -> Column:
    """Return the start of a UTC day as a timestamp literal, which allows predicate pushdown."""
    return lit(datetime.combine(day, time.min, timezone.utc))


def years_between(start: Column | str, end: Column | str) -> Column:
    """Return the year fraction between two dates, based on calendar days."""
    return datediff(end, start) / DAYS_PER_YEAR


def is_weekday(day: Column | str) -> Column:
    """Check whether a date falls on Monday to Friday."""
    return weekday(day) <= 4
