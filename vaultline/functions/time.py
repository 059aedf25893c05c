"""Dates, cut-offs and the posting order.

A balance "at date d" is the latest posting with txn_time <= d 00:00:00: the
cut-off is midnight at the start of the date, as the source report compares a
DATE with a date-time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

def as_date(d) -> dt.date:
    if isinstance(d, dt.datetime):
        return d.date()
    if isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d))


def as_datetime(t) -> dt.datetime:
    if isinstance(t, dt.datetime):
        return t
    if isinstance(t, dt.date):
        return dt.datetime.combine(t, dt.time())
    return dt.datetime.fromisoformat(str(t))


def cutoff(d) -> Column:
    """d 00:00:00 as a zone-free timestamp literal."""
    return F.lit(as_date(d)).cast(T.TimestampNTZType())


def instant(t) -> Column:
    """A zone-free timestamp literal for a date-time."""
    return F.lit(as_datetime(t).isoformat(sep=" ")).cast(T.TimestampNTZType())


def posting_order(time_col: str = "txn_time", id_col: str = "txn_id") -> Column:
    """The posting order (txn_time, then txn_id) as one comparable struct.

    `max` / `max_by` over it pick the latest posting; the aggregation still
    combines map-side, so a hot account is reduced before any shuffle.
    """
    return F.struct(F.col(time_col).alias("t"), F.col(id_col).alias("i"))


def month_start(c: Column) -> Column:
    return F.trunc(c, "month")


def month_ends(first_month, last_month) -> list[dt.date]:
    """Last calendar day of every month from first_month to last_month."""
    a, b = as_date(first_month).replace(day=1), as_date(last_month).replace(day=1)
    out = []
    while a <= b:
        nxt = (a.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        out.append(nxt - dt.timedelta(days=1))
        a = nxt
    return out


def days(from_day, to_day) -> list[dt.date]:
    a, b = as_date(from_day), as_date(to_day)
    return [a + dt.timedelta(days=i) for i in range((b - a).days + 1)]
