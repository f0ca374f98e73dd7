"""Column expressions shared by the analyses.

All of them are built-in Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Days in an average year; turns day counts into person-years.
DAYS_PER_YEAR = 365.25


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_year(date: str | Column) -> Column:
    """Calendar year of a date, as int."""
    return F.year(col(date)).cast("int")


def age_decile(year: str | Column, year_of_birth: str | Column) -> Column:
    """Ten-year age band at ``year``: the age in whole years divided by 10, truncated toward zero.

    Ages -9 to 9 give 0 and -12 gives -1; a NULL birth year gives NULL.
    """
    age = col(year).cast("int") - col(year_of_birth).cast("int")
    return F.call_function("div", age, F.lit(10)).cast("int")


def days_between(start: str | Column, end: str | Column) -> Column:
    """Days from ``start`` to ``end``, without adding one; NULL when either is NULL."""
    return F.datediff(col(end), col(start))


def whole_years(start: str | Column, end: str | Column) -> Column:
    """Days from ``start`` to ``end`` over 365.25, truncated toward zero to a bigint."""
    return (days_between(start, end) / F.lit(DAYS_PER_YEAR)).cast("long")


def ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """Double-valued ``numerator / denominator``; NULL when the denominator is 0 or NULL."""
    return F.try_divide(col(numerator).cast("double"), col(denominator).cast("double"))


def year_start(year: int) -> Column:
    return F.lit(dt.date(year, 1, 1))


def within_years(date: str | Column, first: int | None, last: int | None) -> Column:
    """``first <= year(date) <= last``, either bound optional, written as a date range.

    A date range on the bare column lets the Parquet reader skip row groups by their statistics,
    which a predicate on ``year(date)`` would not.
    """
    c = col(date)
    cond = F.lit(True)
    if first is not None:
        cond = cond & (c >= year_start(first))
    if last is not None and last < dt.MAXYEAR:
        cond = cond & (c < year_start(last + 1))
    return cond
