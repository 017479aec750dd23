"""Month arithmetic on first-of-month ``date`` columns, free of session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_date_lit(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, dt.datetime):
        value = value.date()
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def first_of_month(c) -> Column:
    return F.trunc(_col(c), "month")


def is_first_of_month(c) -> Column:
    return F.dayofmonth(_col(c)) == 1


def midnight_utc_seconds(c) -> Column:
    """Seconds since the epoch of midnight UTC of a date."""
    return F.unix_date(_col(c)).cast("long") * SECONDS_PER_DAY


def midpoint_timestamp(a, b) -> Column:
    """Timestamp halfway between midnight UTC of two dates."""
    return F.timestamp_seconds((midnight_utc_seconds(a) + midnight_utc_seconds(b)) / 2)


def month_sequence(start, end) -> Column:
    """Array of first-of-month dates from ``start``'s month through ``end``; empty if none."""
    lo = first_of_month(to_date_lit(start))
    hi = to_date_lit(end)
    return F.when(
        hi >= lo, F.sequence(lo, hi, F.expr("INTERVAL 1 MONTH"))
    ).otherwise(F.array().cast("array<date>"))


def python_months(start, end) -> list[dt.date]:
    """First-of-month dates between two dates, inclusive, as Python dates (for parameters)."""
    if isinstance(start, str):
        start = dt.date.fromisoformat(start)
    if isinstance(end, str):
        end = dt.date.fromisoformat(end)
    cur = start.replace(day=1)
    out = []
    while cur <= end:
        out.append(cur)
        cur = (cur.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return out


def add_months_py(d: dt.date, n: int) -> dt.date:
    """Python-side month shift of a first-of-month date."""
    idx = d.year * 12 + (d.month - 1) + n
    return dt.date(idx // 12, idx % 12 + 1, 1)
