"""Date expressions: compact dates, week and month labels, trailing windows."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    """Accept a ``date``, ``datetime`` or ISO text and return a ``date``."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def compact_date(col) -> Column:
    """Parse ``yyyyMMdd`` text to a date; anything else becomes NULL."""
    c = F.col(col) if isinstance(col, str) else col
    text = F.trim(c)
    return F.when(text.rlike(r"^\d{8}$"), F.try_to_date(text, "yyyyMMdd"))


def to_compact(col) -> Column:
    """Format a date back to ``yyyyMMdd`` text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "yyyyMMdd")


def week_number(col) -> Column:
    """Week of year with weeks starting on Sunday; days before the year's
    first Sunday are week 0 (the ``%U`` convention)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.floor((F.dayofyear(c) + 7 - F.dayofweek(c)) / 7).cast("int")


def week_label(col) -> Column:
    """``<year>-<week>`` without zero padding, e.g. ``2025-0`` or ``2024-52``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.concat_ws("-", F.year(c).cast("string"), week_number(c).cast("string"))


def week_label_year(label: Column) -> Column:
    """Numeric year of a week label, for ordering."""
    return F.split(label, "-").getItem(0).cast("int")


def week_label_week(label: Column) -> Column:
    """Numeric week of a week label, for ordering (labels sort wrongly as text)."""
    return F.split(label, "-").getItem(1).cast("int")


def month_start(col) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.trunc(c, "month")


def month_label(col) -> Column:
    """Month name and year, e.g. ``January 2025``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.date_format(c, "MMMM yyyy")


def days_before(as_of, days: int) -> Column:
    """The date ``as_of - days`` as a literal Column (folded by Catalyst)."""
    return F.lit(as_date(as_of) - dt.timedelta(days=days))


def months_before(as_of, months: int) -> Column:
    return F.add_months(F.lit(as_date(as_of)), -months)


def timestamp_days_before(as_of, days: int) -> Column:
    """Midnight UTC of ``as_of - days`` as a timestamp literal."""
    d = as_date(as_of) - dt.timedelta(days=days)
    return F.lit(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)).cast("timestamp")


def trailing_window(df, col: str, as_of, n: int, unit: str = "days",
                    strict: bool = False, bounded: bool = False):
    """Keep rows whose ``col`` lies in the trailing window ending at ``as_of``.

    ``col >= as_of - n`` (``>`` when strict); with ``bounded`` also
    ``col <= as_of``. Units are days, weeks or months. The bound is a
    literal, so the comparison reaches the Parquet scan as a pushed filter.
    """
    if unit == "days":
        lower = days_before(as_of, n)
    elif unit == "weeks":
        lower = days_before(as_of, 7 * n)
    elif unit == "months":
        d = as_date(as_of)
        month = d.month - 1 - n
        year = d.year + month // 12
        month = month % 12 + 1
        day = min(d.day, calendar.monthrange(year, month)[1])
        lower = F.lit(dt.date(year, month, day))
    else:
        raise ValueError(f"unknown unit {unit!r}")
    c = F.col(col)
    cond = c > lower if strict else c >= lower
    if bounded:
        cond = cond & (c <= F.lit(as_date(as_of)))
    return df.where(cond)
