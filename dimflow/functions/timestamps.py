"""Arithmetic on wall-clock timestamps (``timestamp_ntz``) that never consults a time zone.

Spark's ``timestamp_diff`` converts its arguments to zoned timestamps in the
session time zone, so across a daylight-saving change a difference of wall-clock
values can gain or lose an hour. These helpers work on the wall-clock fields.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_micros(ts: str | Column) -> Column:
    """Microseconds from 1970-01-01 00:00:00 to the wall-clock value, as a long."""
    ts = _col(ts)
    day = F.unix_date(F.to_date(ts)).cast("long")
    minutes_of_day = (F.hour(ts) * 60 + F.minute(ts)).cast("long")
    second_micros = (F.date_part(F.lit("SECOND"), ts) * MICROS_PER_SECOND).cast("long")
    return day * MICROS_PER_DAY + minutes_of_day * (60 * MICROS_PER_SECOND) + second_micros


def micros_between(start: str | Column, end: str | Column) -> Column:
    return wall_micros(end) - wall_micros(start)


def _truncating_div(value: Column, divisor: int) -> Column:
    """Integral division of longs, truncated toward zero."""
    return F.call_function("div", value, F.lit(divisor))


def whole_seconds_between(start: str | Column, end: str | Column) -> Column:
    """Whole seconds from start to end, truncated toward zero; null if either is null."""
    return _truncating_div(micros_between(start, end), MICROS_PER_SECOND)


def whole_days_between(start: str | Column, end: str | Column) -> Column:
    """Whole days from start to end, truncated toward zero; null if either is null."""
    return _truncating_div(micros_between(start, end), MICROS_PER_DAY)
