"""Date arithmetic that is independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    dayofmonth,
    floor,
    lit,
    make_date,
    month,
    timestamp_seconds,
    unix_date,
    unix_seconds,
    year,
)

SECONDS_PER_DAY = 86_400


def as_date(value: date | str) -> date:
    """Normalize a date parameter given as a date or as an ISO string from the command line."""
    return date.fromisoformat(value) if isinstance(value, str) else value


def month_number(day: Column | str) -> Column:
    """Return the months since January of year 0, so consecutive months differ by one across year boundaries."""
    return year(day) * 12 + month(day) - 1


def month_number_of(day: date | str) -> int:
    """Return the ``month_number`` of a Python date or ISO string."""
    day = as_date(day)
    return day.year * 12 + day.month - 1


def first_whole_month(day: Column | str) -> Column:
    """Return the ``month_number`` of the first month that starts on or after ``day``."""
    return month_number(day) + (dayofmonth(day) > 1).cast("int")


def month_start(month_index: Column) -> Column:
    """Return the first day of the month with the given ``month_number``."""
    return make_date(floor(month_index / 12).cast("int"), month_index % 12 + 1, lit(1))


def utc_midnight(day: Column | str) -> Column:
    return timestamp_seconds(unix_date(day).cast("long") * SECONDS_PER_DAY)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
