"""Date helpers for UTC dates, reporting periods and the April to March fiscal year."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# The fiscal year starts this many months after the calendar year.
FISCAL_OFFSET_MONTHS = 3

# Maps each reporting grain to its period length as a SQL interval.
GRAINS = {
    "day": "1 DAY",
    "week": "7 DAYS",
    "month": "1 MONTH",
    "quarter": "3 MONTHS",
    "year": "12 MONTHS",
    "fiscal_year": "12 MONTHS",
}


def utc_day(timestamp_col: str) -> Column:
    """Return the UTC date of a timestamp column."""
    # div truncates towards zero, so add an offset to keep pre-epoch values positive and subtract it afterwards.
    offset_days = 10_000_000
    epoch_days_sql = f"(unix_micros({timestamp_col}) + {offset_days * MICROS_PER_DAY}) div {MICROS_PER_DAY} - {offset_days}"
    return F.expr(f"date_from_unix_date(int({epoch_days_sql}))")


def hours_between(start: Column | str, end: Column | str) -> Column:
    """Return the signed, fractional number of hours from `start` to `end`."""
    return (F.unix_micros(end) - F.unix_micros(start)) / MICROS_PER_HOUR


def utc_midnight(date_col: Column | str) -> Column:
    """Return the timestamp of midnight UTC at the start of a date."""
    return F.timestamp_micros(F.unix_date(date_col).cast("long") * MICROS_PER_DAY)


def period_start(date_col: Column | str, grain: str) -> Column:
    """Truncate `date_col` to the first day of its period. Weeks start on Monday."""
    if grain not in GRAINS:
        raise ValueError(f"unknown grain {grain!r}; choose from {', '.join(GRAINS)}")
    if grain == "day":
        return F.col(date_col) if isinstance(date_col, str) else date_col
    if grain == "fiscal_year":
        return F.make_date(
            fiscal_year(date_col), F.lit(1 + FISCAL_OFFSET_MONTHS), F.lit(1)
        )
    return F.trunc(date_col, grain)


def period_start_date(day: date, grain: str) -> date:
    """Truncate a Python date to the first day of its period. Driver-side equivalent of `period_start`."""
    if grain in ("day", "week"):
        return day - timedelta(day.weekday() if grain == "week" else 0)
    period_months = {"month": 1, "quarter": 3, "year": 12, "fiscal_year": 12}[grain]
    offset_months = FISCAL_OFFSET_MONTHS if grain == "fiscal_year" else 0
    total_months = day.year * 12 + day.month - 1
    year, month = divmod(
        total_months - (total_months - offset_months) % period_months, 12
    )
    return date(year, month + 1, 1)


def fiscal_year(date_col: Column | str) -> Column:
    """Return the fiscal year of `date_col`, identified by the calendar year in which it starts."""
    return F.year(F.add_months(date_col, -FISCAL_OFFSET_MONTHS))


def fiscal_quarter(date_col: Column | str) -> Column:
    """Return the fiscal quarter of `date_col`, where Q1 is April to June."""
    return F.quarter(F.add_months(date_col, -FISCAL_OFFSET_MONTHS))


def calendar_months_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of calendar months from `start` to `end`, ignoring the day of the month."""
    return (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)


def period_sequence(
    start: Column | str | date, end: Column | str | date, grain: str
) -> Column:
    """Return an array of period start dates, from the period containing `start` through the one containing `end`."""
    start, end = (
        F.lit(bound) if isinstance(bound, date) else bound for bound in (start, end)
    )
    bounds = period_start(start, grain), period_start(end, grain)
    return F.sequence(*bounds, F.expr(f"INTERVAL {GRAINS[grain]}"))
