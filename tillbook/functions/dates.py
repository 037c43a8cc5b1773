"""Calendar labels and arithmetic."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    datediff,
    expr,
    lit,
    lpad,
    month,
    to_date,
    weekofyear,
    year,
)


def month_label(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return date_format(date_col, "yyyy-MM")


def month_start(month_col: Column | str) -> Column:
    """Return the first day of a ``yyyy-MM`` month."""
    return to_date(month_col, "yyyy-MM")


def week_label(date_col: Column | str) -> Column:
    """Format as calendar year and ISO week to match the dashboards: 2024-12-30 is ``2024-W01``."""
    week = lpad(weekofyear(date_col).cast("string"), 2, "0")
    return concat(date_format(date_col, "yyyy"), lit("-W"), week)


def weekday_name(date_col: Column | str) -> Column:
    """Return the English name of the day of the week."""
    return date_format(date_col, "EEEE")


def calendar_months_between(end: Column | str, start: Column | str) -> Column:
    """Count the calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return (year(end) - year(start)) * 12 + month(end) - month(start)


def days_until(as_of: date, date_col: Column | str) -> Column:
    """Count the days from ``date_col`` to ``as_of``; negative if ``date_col`` is later."""
    return datediff(lit(as_of), date_col)


def is_in_dates(column: str, dates: Iterable[date]) -> Column:
    """Check whether ``column`` is in ``dates``, avoiding the per-value JVM calls of ``isin``."""
    date_literals = ", ".join(f"DATE '{day}'" for day in dates)
    return expr(f"{column} IN ({date_literals})" if date_literals else "false")
