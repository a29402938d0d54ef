"""Scalar column expressions shared by the operators.

Everything here is a built-in Spark expression, so it stays inside
whole-stage code generation. Time arithmetic goes through epoch
microseconds, which keeps UTC dates and hours independent of the session
time zone.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from ranklane.config import PRIOR_SUCCESSES, PRIOR_TRIALS, UTC

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def as_instant(value) -> datetime:
    """Normalise a run time given as datetime or ISO text to an aware UTC datetime."""
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=UTC)
    return value.astimezone(UTC)


def ts_lit(value) -> Column:
    """A timestamp literal for an instant."""
    return F.lit(as_instant(value))


def in_window(ts: Column, as_of, hours: float) -> Column:
    """Half-open trailing window ``as_of - hours <= ts < as_of``."""
    end = as_instant(as_of)
    start = end - timedelta(hours=hours)
    return (ts >= F.lit(start)) & (ts < F.lit(end))


def trailing(ts: Column, as_of, seconds: float) -> Column:
    """Trailing stretch with an open lower bound: ``as_of - seconds < ts <= as_of``."""
    end = as_instant(as_of)
    start = end - timedelta(seconds=seconds)
    return (ts > F.lit(start)) & (ts <= F.lit(end))


def smoothed_rate(num: Column, den: Column) -> Column:
    """Beta-smoothed rate ``(num + 1) / (den + 20)``."""
    return (num.cast("double") + F.lit(PRIOR_SUCCESSES)) / (den.cast("double") + F.lit(PRIOR_TRIALS))


def epoch_micros(ts: Column) -> Column:
    return F.unix_micros(ts)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_of_day(ts: Column) -> Column:
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_HOUR)), F.lit(24)).cast("int")


def truncate_to(ts: Column, seconds: int) -> Column:
    """Floor an instant to a multiple of ``seconds`` since the epoch."""
    step = seconds * MICROS_PER_SECOND
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(step)) * F.lit(step))


def is_type(event_type: str) -> Column:
    """Exact, case-sensitive event type test."""
    return F.col("event_type") == F.lit(event_type)


def safe_ratio(num: Column, den: Column, default=None) -> Column:
    """``num / den`` as double, ``default`` when ``den`` is 0 or null."""
    out = F.try_divide(num.cast("double"), den.cast("double"))
    return out if default is None else F.coalesce(out, F.lit(default).cast("double"))
