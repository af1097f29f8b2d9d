"""Strict date parsing and calendar arithmetic, independent of the session time zone."""

import calendar
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import lit, substring, when

# A plain cast would also accept year-only strings, single-digit months and year zero.
_DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"\d{2}:\d{2}:\d{2}"


def parse_date_prefix(text: Column | str) -> Column:
    """Parse the first 10 characters as a date, returning null unless they are a valid ``yyyy-MM-dd``."""
    prefix = substring(text, 1, 10)
    return when(prefix.rlike(rf"\A{_DATE_PATTERN}\z"), prefix.try_cast("date"))


def parse_timestamp_strict(text: Column) -> Column:
    """Parse a string as ``timestamp_ntz``, returning null unless it is exactly a valid ``yyyy-MM-dd HH:mm:ss``."""
    return when(
        text.rlike(rf"\A{_DATE_PATTERN} {_TIME_PATTERN}\z"),
        text.try_cast("timestamp_ntz"),
    )


def start_of_day(day: Column | date) -> Column:
    """Return the start of ``day`` as a ``timestamp_ntz``."""
    return lit(day).cast("timestamp_ntz")


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact elapsed seconds, including fractions, between two ``timestamp_ntz`` columns."""
    return (end - start).cast("decimal(18,6)")


def subtract_months(day: date, months: int) -> date:
    """Subtract ``months`` from a date, clamping to the last day of the resulting month."""
    year, month_index = divmod(day.year * 12 + day.month - 1 - months, 12)
    month = month_index + 1
    return date(year, month, min(day.day, calendar.monthrange(year, month)[1]))


def lookback_start(report_date: date, months: int) -> date:
    """Return the first day of the lookback window, which excludes the date exactly ``months`` months earlier."""
    return subtract_months(report_date, months) + timedelta(days=1)


def month_starts(report_date: date, months: int) -> list[date]:
    """Return the start dates of the report month and the preceding ``months`` months, oldest first."""
    return [
        subtract_months(report_date.replace(day=1), offset)
        for offset in range(months, -1, -1)
    ]


def month_end(day: date) -> date:
    """Return the last day of the month containing ``day``."""
    return day.replace(day=calendar.monthrange(day.year, day.month)[1])
