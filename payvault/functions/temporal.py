"""UTC calendar arithmetic that does not depend on the session time zone."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400
SECONDS_PER_HOUR = 3_600

# 'yyyy-MM-dd HH:mm:ss' with an optional fraction of any length.
STAGED_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"
# The envelope's 'yyyy-MM-ddTHH:mm:ss' with an optional fraction of up to three digits.
ENVELOPE_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,3})?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(_col(ts)) / SECONDS_PER_DAY).cast("int"))


def utc_midnight(date) -> Column:
    """Midnight UTC at the start of a date, as a timestamp."""
    return F.timestamp_seconds(F.unix_date(_col(date)).cast("long") * SECONDS_PER_DAY)


def utc_hour(ts) -> Column:
    """An instant truncated to the start of its UTC hour."""
    secs = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(F.floor(secs / SECONDS_PER_HOUR) * SECONDS_PER_HOUR)


def parse_whole_seconds(text) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss[.f...]' as a UTC instant cut to whole seconds.

    Null when the text does not have that shape or names no valid instant
    (month 13, February 30, hour 24 ...).  Dropping the fraction truncates.
    """
    s = _col(text)
    parsed = F.try_to_timestamp(F.concat(F.substring(s, 1, 19), F.lit("+0000")), F.lit("yyyy-MM-dd HH:mm:ssZ"))
    return F.when(s.rlike(STAGED_TIME_PATTERN), parsed)


def parse_envelope_time(text) -> Column:
    """Parse the envelope's 'yyyy-MM-ddTHH:mm:ss[.SSS]' as a UTC instant, keeping milliseconds."""
    s = _col(text)
    base = F.try_to_timestamp(F.concat(F.substring(s, 1, 19), F.lit("+0000")), F.lit("yyyy-MM-dd'T'HH:mm:ssZ"))
    frac = F.coalesce(F.regexp_extract(s, r"\.([0-9]{1,3})\z", 1), F.lit(""))
    millis = F.when(frac == "", F.lit(0)).otherwise(F.rpad(frac, 3, "0").cast("int"))
    value = F.timestamp_micros(F.unix_micros(base) + millis.cast("long") * 1000)
    return F.when(s.rlike(ENVELOPE_TIME_PATTERN) & base.isNotNull(), value)


def as_date(value) -> dt.date:
    """Accept a date or ISO text for a job parameter."""
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def utc_instant(day: dt.date) -> dt.datetime:
    """Midnight UTC of a Python date, as an aware datetime literal."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def on_utc_days(ts, first_day, last_day=None) -> Column:
    """Half-open instant range covering UTC days first..last inclusive.

    Written as a range on the raw column, so Parquet receives it as a pushed
    filter and row groups outside the days are skipped.
    """
    first = as_date(first_day)
    last = as_date(last_day) if last_day is not None else first
    start = utc_instant(first)
    end = utc_instant(last + dt.timedelta(days=1))
    c = _col(ts)
    return (c >= F.lit(start)) & (c < F.lit(end))


def on_any_utc_day(ts, days: Iterable) -> Column:
    """Instants on any of the given UTC days, however many there are.

    The range from the first to the last day reaches the Parquet scan; if days
    between them are missing, a hashed set of dates removes the rest.
    """
    wanted = sorted({as_date(d) for d in days})
    if not wanted:
        return F.lit(False)
    within = on_utc_days(ts, wanted[0], wanted[-1])
    if (wanted[-1] - wanted[0]).days + 1 == len(wanted):
        return within
    return within & utc_date(ts).isin(wanted)
