"""Arithmetic on ``TIMESTAMP_NTZ`` values with second precision.

Nothing here depends on the session time zone, so results are unaffected by daylight saving time.
"""

import math
from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86_400


def timestamp_literal(value: datetime | date) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal. A date is treated as midnight."""
    return F.expr(f"TIMESTAMP_NTZ '{value}'")


def day_array(days: Iterable[date]) -> Column:
    """Return an array literal of ``days`` in ascending order."""
    return F.expr(f"CAST(array({_date_literals(days)}) AS array<date>)")


def day_of(column: str) -> Column:
    """Cast a timestamp column to a date."""
    return F.expr(f"CAST({column} AS date)")


def on_days(column: str, days: Iterable[date]) -> Column:
    """Return whether a date or timestamp column falls on one of ``days``."""
    literals = _date_literals(days)
    return F.expr(f"CAST({column} AS date) IN ({literals})" if literals else "false")


def epoch_seconds(column: str) -> Column:
    """Return the seconds since 1970-01-01 00:00:00, negative for earlier timestamps."""
    return F.expr(f"CAST({column} - TIMESTAMP_NTZ '1970-01-01' AS bigint)")


def seconds_between(start: str, end: str) -> Column:
    """Return the seconds elapsed between two timestamp columns."""
    return F.expr(f"CAST({end} - {start} AS bigint)")


def plus_seconds(column: str, seconds: int) -> Column:
    """Add a fixed, possibly negative, number of seconds to a timestamp column."""
    return F.expr(f"{column} + INTERVAL {seconds} SECONDS")


def round_to_second(timestamp: Column) -> Column:
    """Round a ``TIMESTAMP_NTZ`` column to the nearest second, rounding half up."""
    shifted = timestamp + F.expr("INTERVAL 0.5 SECONDS")
    return shifted - F.make_dt_interval(secs=F.extract(F.lit("SECOND"), shifted) % 1)


def max_day_offset(seconds: int) -> int:
    """Return the most day boundaries an offset of ``seconds`` can cross, preserving its sign."""
    return int(math.copysign(math.ceil(abs(seconds) / DAY_SECONDS), seconds))


def expand_days(days: Iterable[date], seconds: int) -> set[date]:
    """Return ``days`` plus the dates up to ``seconds`` after them, or before them if negative."""
    min_offset, max_offset = sorted((0, max_day_offset(seconds)))
    ordinals = {
        day.toordinal() + offset
        for day in days
        for offset in range(min_offset, max_offset + 1)
    }
    return {date.fromordinal(n) for n in ordinals if 1 <= n <= date.max.toordinal()}


def _date_literals(days: Iterable[date]) -> str:
    return ", ".join(f"DATE '{day}'" for day in sorted(days))
