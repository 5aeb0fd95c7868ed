"""Time expressions that do not depend on the session time zone.

Calendar bounds are computed on UTC epoch microseconds, so a session set to
another zone cannot shift a week, day or hour boundary.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR
MICROS_PER_WEEK = 7 * MICROS_PER_DAY
# 1970-01-05 00:00 UTC, the first Monday of the epoch.
EPOCH_MONDAY_MICROS = 4 * MICROS_PER_DAY

# Full ISO-8601 date-time with an explicit offset: YYYY-MM-DDTHH:MM:SS,
# optional fraction of 1 to 6 digits, then Z or +HH:MM / -HH:MM.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:\d{2})\z"


def to_micros(value) -> int:
    """UTC epoch microseconds of a datetime or 'YYYY-MM-DD HH:MM:SS' text.

    Naive values are read as UTC.
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    delta = value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * MICROS_PER_SECOND + delta.microseconds


def instant(value) -> Column:
    """A timestamp literal for a UTC instant."""
    return F.timestamp_micros(F.lit(to_micros(value)))


def micros(ts: Column | str) -> Column:
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def floor_to(ts: Column | str, step_micros: int, origin_micros: int = 0) -> Column:
    """Start of the ``step`` bucket (aligned to ``origin``) holding ``ts``."""
    u = micros(ts)
    return F.timestamp_micros(u - F.pmod(u - F.lit(origin_micros), F.lit(step_micros)))


def monday_of(ts: Column | str) -> Column:
    """Monday 00:00 UTC of the week holding ``ts`` (a Monday midnight maps to itself)."""
    return floor_to(ts, MICROS_PER_WEEK, EPOCH_MONDAY_MICROS)


def hour_of(ts: Column | str) -> Column:
    return floor_to(ts, MICROS_PER_HOUR)


def day_start(ts: Column | str) -> Column:
    return floor_to(ts, MICROS_PER_DAY)


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of ``ts``."""
    u = micros(ts)
    return F.date_from_unix_date(((u - F.pmod(u, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("int"))


def shift(ts: Column | str, seconds: int = 0, days: int = 0) -> Column:
    """``ts`` moved by a fixed number of seconds and 24-hour days."""
    u = micros(ts)
    return F.timestamp_micros(u + F.lit((days * 86_400 + seconds) * MICROS_PER_SECOND))


def last_week_bounds(as_of) -> tuple[Column, Column]:
    """Closed bounds of the calendar week before the one holding ``as_of``."""
    monday = monday_of(instant(as_of))
    return shift(monday, days=-7), monday


def trailing_start(as_of, days: int = 7) -> Column:
    """Inclusive start of the trailing window ending at ``as_of``."""
    return shift(instant(as_of), days=-days)


def parse_iso_instant(text: Column | str) -> Column:
    """UTC instant of a full ISO-8601 date-time with offset, else NULL.

    The shape check comes first because the plain cast also accepts partial
    texts such as '2024'.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(ISO_INSTANT_PATTERN), t.try_cast("timestamp"))


def iso_utc_text(ts: Column | str) -> Column:
    """ISO-8601 text of ``ts`` in UTC: YYYY-MM-DDTHH:MM:SS[.ffffff]+00:00.

    The fraction appears only when the microseconds are not zero.
    """
    u = micros(ts)
    day = F.date_from_unix_date(((u - F.pmod(u, F.lit(MICROS_PER_DAY))) / MICROS_PER_DAY).cast("int"))
    in_day = F.pmod(u, F.lit(MICROS_PER_DAY))
    secs = (in_day / MICROS_PER_SECOND).cast("long")
    frac = F.pmod(u, F.lit(MICROS_PER_SECOND))
    clock = F.format_string("%02d:%02d:%02d", (secs / 3600).cast("int"),
                            F.pmod((secs / 60).cast("int"), F.lit(60)), F.pmod(secs, F.lit(60)))
    fraction = F.when(frac != 0, F.format_string(".%06d", frac)).otherwise(F.lit(""))
    return F.concat(day.cast("string"), F.lit("T"), clock, fraction, F.lit("+00:00"))
