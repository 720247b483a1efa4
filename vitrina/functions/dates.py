"""Date and time expressions that do not depend on the session time zone."""

from __future__ import annotations

from calendar import monthrange
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def iso_weekday(date_col: str | Column) -> Column:
    """Return the ISO weekday, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(date_col) + 1


def micros_of_day(timestamp_col: str) -> Column:
    """Return microseconds since midnight, the unit used for opening hours."""
    elapsed = f"{timestamp_col} - CAST(date({timestamp_col}) AS TIMESTAMP_NTZ)"
    return F.expr(f"({elapsed}) DIV INTERVAL 1 MICROSECOND")


def parse_clock(text: Column) -> Column:
    """Parse ``09:30:00``, ``24:00:00``, etc. to microseconds since midnight; null if invalid."""
    elapsed = text.try_cast("interval hour to second")
    micros = F.call_function("div", elapsed, F.expr("INTERVAL 1 MICROSECOND"))
    return F.when(micros.between(0, 86_400_000_000), micros)


def seconds_of_day(timestamp_col: str) -> Column:
    """Return whole seconds since midnight."""
    return F.floor(micros_of_day(timestamp_col) / 1_000_000).cast("int")


def completed_years_between(start: str, end: str) -> Column:
    """Return the full years between two dates, as for an age; negative if ``end`` is earlier."""

    def to_yyyymmdd(date_col: str) -> str:
        return (
            f"(year({date_col}) * 10000L + month({date_col}) * 100 + day({date_col}))"
        )

    return F.expr(f"({to_yyyymmdd(end)} - {to_yyyymmdd(start)}) DIV 10000")


def last_completed_year(end: str, max_year: int) -> Column:
    """Return the year before that of ``end``, capped at ``max_year``; null gives ``max_year``."""
    return F.least(F.year(end) - 1, F.lit(max_year))


def in_period(
    date_col: str, year: int, month: int | None = None, day_of_month: int | None = None
) -> Column:
    """Check whether a date matches a year and, optionally, a month and/or day of the month.

    Uses a date range so that Parquet predicate pushdown can skip files, which
    ``year(day) = 2025`` would prevent.
    """
    if month is not None and not 1 <= month <= 12:
        return F.lit(False)
    last_month = month or 12
    end_date = date(year, last_month, monthrange(year, last_month)[1])
    in_range = F.col(date_col).between(date(year, month or 1, 1), end_date)
    return (
        in_range
        if day_of_month is None
        else in_range & (F.dayofmonth(date_col) == day_of_month)
    )
