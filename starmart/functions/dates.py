"""Day keys and calendar arithmetic."""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def date_from_key(col: Column | str) -> Column:
    """The day a yyyyMMdd integer names."""
    c = _c(col)
    return F.make_date(F.floor(c / 10000).cast("int"), (F.floor(c / 100) % 100).cast("int"),
                       (c % 100).cast("int"))


def key_from_date(col: Column | str) -> Column:
    """The yyyyMMdd integer of a day."""
    c = _c(col)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def day_key(day: dt.date | str) -> int:
    """yyyyMMdd of a Python date (or ISO string)."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return day.year * 10000 + day.month * 100 + day.day


def as_date(day: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(day) if isinstance(day, str) else day


def shift_months(day: dt.date | str, months: int) -> dt.date:
    """``day`` plus ``months`` calendar months in one step, clamped to month end.

    Same rule as Spark's ``add_months``: 2025-03-31 minus 3 months is 2024-12-31
    and minus 6 months is 2024-09-30.
    """
    day = as_date(day)
    years, month0 = divmod(day.month - 1 + months, 12)
    year, month = day.year + years, month0 + 1
    return dt.date(year, month, min(day.day, calendar.monthrange(year, month)[1]))


def month_name(year: Column, month: Column) -> Column:
    """Full English month name."""
    return F.date_format(F.make_date(year, month, F.lit(1)), "MMMM")
