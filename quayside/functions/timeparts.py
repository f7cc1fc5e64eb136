"""UTC time parts computed from instants, independent of the session zone.

Windows from ``F.window`` are aligned to the Unix epoch, so minute and hour
windows are UTC-aligned already; days are taken from whole seconds since the
epoch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(ts: Column) -> Column:
    """Calendar day (UTC) of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour_start(ts: Column) -> Column:
    """Start of the UTC hour of an instant."""
    return F.window(ts, "1 hour").start


def utc_second(ts: Column) -> Column:
    """Whole seconds since the epoch of an instant."""
    return F.floor(F.unix_micros(ts) / 1000000).cast("long")


def truncate_div(value: Column, divisor: int) -> Column:
    """Integer division truncating toward zero (SQL semantics, not floor)."""
    return ((value - value % divisor) / divisor).cast("long")


def window_of_second(second: Column, seconds: int) -> tuple[Column, Column]:
    """(start, end) instants of the epoch-aligned window holding ``second``."""
    start = F.timestamp_seconds(F.floor(second / seconds) * seconds)
    return start, F.timestamp_seconds(F.floor(second / seconds) * seconds + seconds)
