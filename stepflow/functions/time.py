"""Zone-free arithmetic on ``timestamp_ntz`` columns.

Spark converts zone-less timestamps through the session time zone in several
built-ins (``timestampdiff``, ``date_trunc``, casts to ``long``). Every helper
here is built from calendar fields (``to_date``, ``hour``, ``minute``) and
day-time intervals only, so results never depend on the session zone and stay
inside whole-stage codegen.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH_DATE = _dt.date(1970, 1, 1)


def epoch_ntz() -> Column:
    """The zone-less timestamp 1970-01-01 00:00:00."""
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def minute_index(ts: Column) -> Column:
    """Whole minutes from 1970-01-01 00:00 to ``ts`` truncated to the minute.

    Differences of two indexes count the minute boundaries crossed between
    the times, so 08:00:50 to 08:01:10 is one minute. NULL stays NULL.
    """
    days = F.datediff(F.to_date(ts), F.lit(_EPOCH_DATE)).cast("long")
    return days * 1440 + F.hour(ts).cast("long") * 60 + F.minute(ts).cast("long")


def minutes_between(start: Column, end: Column) -> Column:
    """Minute boundaries crossed from ``start`` to ``end`` (NULL if either is)."""
    return minute_index(end) - minute_index(start)


def from_minute_index(minutes: Column) -> Column:
    """Inverse of :func:`minute_index`: the zone-less timestamp of a minute."""
    days = F.floor(minutes / F.lit(1440))
    rest = minutes - days * F.lit(1440)
    return epoch_ntz() + F.make_dt_interval(days.cast("int"), F.lit(0), rest.cast("int"), F.lit(0))


def truncate_to_minute(ts: Column) -> Column:
    return from_minute_index(minute_index(ts))


def truncate_to_hour(ts: Column) -> Column:
    return from_minute_index(F.floor(minute_index(ts) / 60) * 60)


def add_hours(ts: Column, hours: int) -> Column:
    """``ts`` plus a fixed number of hours, staying zone-less."""
    return ts + F.make_dt_interval(F.lit(0), F.lit(hours))


def day_of(ts: Column) -> Column:
    """Calendar date of a zone-less timestamp."""
    return F.to_date(ts)


def hours_between(start: Column, end: Column) -> Column:
    """Exact elapsed hours (fractional, microsecond precision) from start to end."""
    seconds = F.extract(F.lit("SECOND"), end - start)
    days = F.extract(F.lit("DAY"), end - start)
    hours = F.extract(F.lit("HOUR"), end - start)
    minutes = F.extract(F.lit("MINUTE"), end - start)
    return (
        days.cast("double") * 24.0
        + hours.cast("double")
        + minutes.cast("double") / 60.0
        + seconds.cast("double") / 3600.0
    )


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal from a ``datetime`` or ISO text."""
    text = value.isoformat(sep=" ") if isinstance(value, _dt.datetime) else str(value)
    return F.expr(f"TIMESTAMP_NTZ'{text}'")
