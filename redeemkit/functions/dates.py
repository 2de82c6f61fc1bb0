"""Compact ``yyyyMMdd`` dates as delivered by the raw exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPACT_FORMAT = "yyyyMMdd"
COMPACT_PATTERN = "^[0-9]{8}$"


def compact(day: dt.date | str) -> str:
    """Render a date as the raw ``yyyyMMdd`` text."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return day.strftime("%Y%m%d")


def as_date(day: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(day) if isinstance(day, str) else day


def parse_compact(c: Column) -> Column:
    """Text to DATE: exactly eight digits forming a real calendar day, else NULL.

    No trimming is done, so `` 20160512`` is not a date.  Impossible days such
    as ``20160230`` give NULL because the parser is strict.
    """
    return F.when(c.rlike(COMPACT_PATTERN), F.try_to_date(c, COMPACT_FORMAT))


def is_bad_compact(c: Column) -> Column:
    """True when a present value is not a valid compact date."""
    return c.isNotNull() & parse_compact(c).isNull()


def days_between(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later`` (negative if reversed)."""
    return F.datediff(later, earlier)


def raw_range_hint(c: Column, start, end) -> Column:
    """Predicate on the raw text that every valid date in [start, end] satisfies.

    Valid compact dates sort as text in calendar order, so this string range
    can be pushed down to the Parquet reader (row-group statistics) before
    the exact typed filter runs.  ``None`` bounds are open.
    """
    cond = c.isNotNull()
    if start is not None:
        cond = cond & (c >= F.lit(compact(start)))
    if end is not None:
        cond = cond & (c <= F.lit(compact(end)))
    return cond
