"""Reporting periods.  Parameters are plain dates; the Column forms carry periods per row."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def previous_month_start(as_of) -> dt.date:
    """First day of the month before ``as_of``."""
    d = as_date(as_of)
    first = d.replace(day=1)
    return (first - dt.timedelta(days=1)).replace(day=1)


def report_week(as_of) -> tuple[dt.date, dt.date]:
    """Sunday-to-Saturday week reported on ``as_of``: start = as_of - (weekday + 8) days (Monday = 0)."""
    d = as_date(as_of)
    start = d - dt.timedelta(days=d.weekday() + 8)
    return start, start + dt.timedelta(days=6)


def preceding_sunday(as_of) -> dt.date:
    """Latest Sunday strictly before ``as_of``."""
    d = as_date(as_of)
    return d - dt.timedelta(days=d.weekday() + 1)


def month_start(c) -> Column:
    return F.trunc(F.col(c) if isinstance(c, str) else c, "MM")


def week_end(c) -> Column:
    return F.date_add(F.col(c) if isinstance(c, str) else c, 6)
