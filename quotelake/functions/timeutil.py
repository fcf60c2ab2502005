"""UTC calendar helpers that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
UTC = dt.timezone.utc


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_micros(instant: dt.datetime) -> int:
    """Microseconds since the epoch of an aware datetime (naive means UTC)."""
    if instant.tzinfo is None:
        instant = instant.replace(tzinfo=UTC)
    delta = instant - dt.datetime(1970, 1, 1, tzinfo=UTC)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


def from_micros(micros: int) -> dt.datetime:
    """The aware datetime of microseconds since the epoch."""
    return dt.datetime(1970, 1, 1, tzinfo=UTC) + dt.timedelta(microseconds=micros)


def ts_lit(instant: dt.datetime) -> Column:
    """A TIMESTAMP literal for an instant, independent of the session time zone."""
    return F.timestamp_micros(F.lit(to_micros(instant)))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a TIMESTAMP."""
    days = F.floor(F.unix_micros(_col(ts)) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_year_month(ts: Column | str) -> Column:
    """``yyyy-MM`` of a TIMESTAMP's UTC date."""
    return F.date_format(utc_date(ts), "yyyy-MM")


def next_run_instant(ts: Column | str, run_time: dt.time) -> Column:
    """The first daily run instant (at ``run_time`` UTC) at or after ``ts``."""
    offset = (run_time.hour * 3600 + run_time.minute * 60 + run_time.second) * 1_000_000 \
        + run_time.microsecond
    micros = F.unix_micros(_col(ts))
    into_day = F.pmod(micros - F.lit(offset), F.lit(MICROS_PER_DAY))
    run = F.when(into_day == 0, micros).otherwise(micros - into_day + F.lit(MICROS_PER_DAY))
    return F.timestamp_micros(run)


def daily_instants(first: dt.datetime, last: dt.datetime) -> list[dt.datetime]:
    """Every daily run instant from ``first`` to ``last`` inclusive (same time of day)."""
    out, at = [], first
    while at <= last:
        out.append(at)
        at = at + dt.timedelta(days=1)
    return out
