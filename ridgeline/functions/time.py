"""Time helpers; every business date here is a UTC calendar date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(c: str | Column) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    return F.to_date(F.convert_timezone(None, F.lit("UTC"), _c(c)))


def whole_seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds elapsed from ``start`` to ``end``, truncated toward zero."""
    return F.timestamp_diff("SECOND", _c(start), _c(end))


def whole_units_between(unit: str, start: str | Column, end: str | Column) -> Column:
    """Whole ``unit`` s elapsed (TIMESTAMP_DIFF semantics: truncated elapsed time)."""
    return F.timestamp_diff(unit, _c(start), _c(end))


def week_start_sunday(d: str | Column) -> Column:
    """The Sunday on or before a date (weeks that start on Sunday)."""
    return F.date_sub(_c(d), F.dayofweek(_c(d)) - 1)
