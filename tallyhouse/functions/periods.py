"""Helpers for hour boundaries and calendar periods in UTC."""

from collections.abc import Iterable
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    inline,
    lit,
    pmod,
    struct,
    timestamp_micros,
    to_date,
    trunc,
    unix_micros,
    when,
)

HOUR = timedelta(hours=1)
HOUR_MS = 3_600_000

# Reporting grains, finest first. Each one rolls up into the next.
GRAINS = ("day", "month", "quarter")


def micros(duration: timedelta) -> int:
    """Convert a duration to whole microseconds."""
    return duration // timedelta(microseconds=1)


def floor_hour(timestamp: Column | str) -> Column:
    """Truncate `timestamp` to the hour. Uses plain arithmetic because it runs on every fact row."""
    epoch_micros = unix_micros(timestamp)
    return timestamp_micros(epoch_micros - pmod(epoch_micros, lit(micros(HOUR))))


def ceil_hour(timestamp: Column | str) -> Column:
    """Return the first hour boundary at or after `timestamp`."""
    return floor_hour(timestamp_micros(unix_micros(timestamp) + (micros(HOUR) - 1)))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / 1e6


def days_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional 24-hour days."""
    return seconds_between(start, end) / timedelta(days=1).total_seconds()


def period_start(timestamp: Column | str, grain: str) -> Column:
    """Truncate a timestamp or date to the start date of its day, month or quarter."""
    if grain not in GRAINS:
        raise ValueError(f"grain must be one of {GRAINS}, not {grain!r}")
    day = to_date(timestamp)
    return day if grain == "day" else trunc(day, grain)


def period_start_date(day: date, grain: str) -> date:
    """Truncate a Python date to the start of its period, like `period_start`."""
    quarter_month = day.month - (day.month - 1) % 3
    period_starts = (day, day.replace(day=1), date(day.year, quarter_month, 1))
    return period_starts[GRAINS.index(grain)]


def explode_grains(timestamp: Column | str) -> Column:
    """Explode `timestamp` into one row per grain, with the columns `grain` and `period_start`."""
    periods = [
        struct(
            lit(grain).alias("grain"),
            period_start(timestamp, grain).alias("period_start"),
        )
        for grain in GRAINS
    ]
    return inline(array(*periods))


def is_in_periods(period: Column, periods: Iterable[date | None]) -> Column:
    """Check whether `period` is in `periods`, where None matches null. Never returns null."""
    period_set = set(periods)
    return when(period.isNull(), None in period_set).otherwise(
        period.isin(sorted(period_set - {None}))
    )
