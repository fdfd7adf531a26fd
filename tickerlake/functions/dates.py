"""UTC calendar arithmetic that does not depend on the session time zone.

``to_date`` on a timestamp follows ``spark.sql.session.timeZone``; the snapshot
date is defined as the UTC date, so it is computed from the instant's epoch
microseconds instead. Everything stays a built-in expression inside codegen.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp (23:59:59.999999 stays on its day)."""
    micros = F.unix_micros(_col(ts))
    # (m - pmod(m, D)) is an exact multiple of D, so the division is exact.
    days = (micros - F.pmod(micros, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def day_start(d: str | Column | _dt.date) -> Column:
    """Timestamp of 00:00:00 UTC on a date (a literal or a date column)."""
    if isinstance(d, _dt.date):
        days = (d - _dt.date(1970, 1, 1)).days
        return F.timestamp_micros(F.lit(days * MICROS_PER_DAY))
    return F.timestamp_micros(F.unix_date(_col(d)).cast("bigint") * F.lit(MICROS_PER_DAY))


def on_utc_date(ts: str | Column, d: _dt.date) -> Column:
    """Predicate: the timestamp falls on UTC date ``d``.

    Written as a half-open timestamp range so it reaches the Parquet scan as a
    pushed filter (row-group and partition skipping).
    """
    t = _col(ts)
    return (t >= day_start(d)) & (t < day_start(d + _dt.timedelta(days=1)))


def date_parts(d: str | Column) -> list[Column]:
    """Year, month and day of a date as 64-bit integers."""
    c = _col(d)
    return [
        F.year(c).cast("bigint").alias("year"),
        F.month(c).cast("bigint").alias("month"),
        F.dayofmonth(c).cast("bigint").alias("day"),
    ]
