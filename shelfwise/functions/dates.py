"""Date and time expressions shared by the jobs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def ts(value: str | dt.datetime) -> Column:
    """A zone-free timestamp literal."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    # From text: a Python datetime would pass through the time zone of the process.
    return F.lit(value.isoformat(" ")).cast("timestamp_ntz")


def literal(value: object, kind: str) -> Column:
    """A literal of SQL type ``kind``; times keep what their clock shows."""
    return ts(value) if isinstance(value, dt.datetime) else F.lit(value).cast(kind)


def day(value: str | dt.date) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def date_key(date_col: Column) -> Column:
    """``yyyyMMdd`` as an int."""
    return (F.year(date_col) * 10000 + F.month(date_col) * 100 + F.dayofmonth(date_col)).cast("int")


def month_label(ts_col: Column) -> Column:
    """``yyyy-MM`` of a timestamp or date."""
    return F.date_format(ts_col, "yyyy-MM")


def floor_seconds_between(start: Column, end: Column) -> Column:
    """Whole seconds from ``start`` to ``end``, floored (negative when end precedes start)."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return ((micros - F.pmod(micros, F.lit(1_000_000))) / F.lit(1_000_000)).cast("bigint")


def wall_clock_instant(c: Column) -> Column:
    """A zone-free timestamp as the instant when clocks in UTC show it, for event-time watermarks."""
    # Built from its parts: differences of timestamps pass through the session's time zone.
    seconds = F.unix_date(c.cast("date")).cast("bigint") * 86_400 + F.hour(c) * 3600 + F.minute(c) * 60
    return F.timestamp_micros(seconds * 1_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("bigint"))


def instant_wall_clock(c: Column) -> Column:
    """What clocks in UTC show at an instant; the inverse of ``wall_clock_instant``."""
    seconds = F.floor(F.unix_micros(c) / F.lit(1_000_000).cast("decimal(7,0)"))
    days = F.floor(seconds / F.lit(86_400).cast("decimal(5,0)"))
    left = (F.unix_micros(c) - days * 86_400_000_000).cast("decimal(18,0)") / F.lit(1_000_000)
    return F.date_from_unix_date(days.cast("int")).cast("timestamp_ntz") + F.make_dt_interval(secs=left.cast("decimal(18,6)"))
