"""Dates: names of dated keys, and the day of an event."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 24 * 60 * 60 * 1000


def unpadded_date(run_date) -> str:
    """Render a date as year-month-day without zero padding, e.g. 2026-3-2.

    Accepts a `datetime.date`, a `datetime.datetime` or ISO text such as '2026-03-02'.
    """
    if isinstance(run_date, str):
        run_date = _dt.date.fromisoformat(run_date.strip()[:10])
    return f"{run_date.year}-{run_date.month}-{run_date.day}"


def dated_key(prefix: str, run_date) -> str:
    """Key name `prefix-<unpadded run_date>`, e.g. access-user-os-2026-3-2."""
    return f"{prefix}-{unpadded_date(run_date)}"


def utc_day(epoch_ms: Column) -> Column:
    """UTC date of a time in epoch milliseconds, whatever the session's time zone."""
    days = (epoch_ms - F.pmod(epoch_ms, F.lit(DAY_MS))) / F.lit(DAY_MS)
    return F.date_add(F.lit(_dt.date(1970, 1, 1)), days.cast("int"))
