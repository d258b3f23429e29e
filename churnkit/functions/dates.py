"""Date arithmetic for tenure and recency features."""

from __future__ import annotations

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


def date_lit(value) -> Column:
    """A date literal, or the given Column unchanged (a per-row as-of date)."""
    if isinstance(value, Column):
        return value
    return F.lit(as_date(value))


def days_since(c, as_of) -> Column:
    """``as_of`` minus a date, in days, as a long; NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.datediff(date_lit(as_of), col).cast("long")


def recency_days(c, as_of, missing: int = 9999) -> Column:
    """Days since a date, ``missing`` when there is no date."""
    return F.coalesce(days_since(c, as_of), F.lit(missing).cast("long"))


def month_start(c) -> Column:
    """First day of the date's calendar month."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trunc(col, "month")


def utc_date(c) -> Column:
    """Calendar date of a timestamp in UTC, independent of the session time zone."""
    col = F.col(c) if isinstance(c, str) else c
    return F.to_date(F.to_utc_timestamp(col, F.current_timezone()))


def utc_hour_start(c) -> Column:
    """Start of the UTC hour holding a timestamp, whatever the session time zone."""
    col = F.col(c) if isinstance(c, str) else c
    return F.timestamp_seconds(F.floor(F.unix_seconds(col) / 3600) * 3600)
