"""Date helpers: typed months, parsing of source timestamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    """Parse ``yyyy-MM-dd`` (or pass a date through)."""
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def month_start(value) -> dt.date:
    """First day of a month given as ``yyyy-MM``, ``yyyyMM`` or a date."""
    if isinstance(value, dt.date):
        return value.replace(day=1)
    text = str(value).replace("-", "")
    return dt.date(int(text[:4]), int(text[4:6]), 1)


def month_end(value) -> dt.date:
    start = month_start(value)
    return add_months(start, 1) - dt.timedelta(days=1)


def add_months(day: dt.date, months: int) -> dt.date:
    index = day.year * 12 + day.month - 1 + months
    return dt.date(index // 12, index % 12 + 1, 1)


def days(n: int) -> dt.timedelta:
    return dt.timedelta(days=n)


def sale_date_from_text(text: Column) -> Column:
    """Date of the first ten characters of a ``yyyy-MM-dd ...`` text, NULL if invalid."""
    return F.try_to_date(F.substring(text, 1, 10), "yyyy-MM-dd")


def yyyymm(day: Column) -> Column:
    return F.date_format(day, "yyyyMM")


def yyyymmdd(day: Column) -> Column:
    return F.date_format(day, "yyyyMMdd")
