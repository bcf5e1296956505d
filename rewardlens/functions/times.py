"""Time expressions that do not depend on the session time zone.

Instants are handled as microseconds since the epoch (``unix_micros``), so
truncation, local dates and hours under a fixed offset and UTC weeks are
plain integer arithmetic that whole-stage codegen compiles.  Users of the
platform live in Singapore, which has kept UTC+8 all year since 1982.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from rewardlens.functions.numbers import floor_div

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Singapore local time: zone name and its fixed offset from UTC in hours.
LOCAL_ZONE = "Asia/Singapore"
LOCAL_OFFSET_HOURS = 8

# ISO 8601 date-time with a mandatory offset (Z or +hh:mm / -hh:mm) and an
# optional fraction, as written by the web servers.
ISO_INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_seconds(c: Column | str) -> Column:
    """Truncate an instant toward the past to a whole second (NULL stays NULL)."""
    micros = F.unix_micros(_col(c))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_SECOND)))


def local_day_number(c: Column | str, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Days since 1970-01-01 of the wall-clock date at a fixed UTC offset."""
    return floor_div(F.unix_micros(_col(c)) + F.lit(offset_hours * MICROS_PER_HOUR), MICROS_PER_DAY)


def local_date(c: Column | str, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Calendar date of an instant at a fixed UTC offset (Singapore by default)."""
    return F.date_from_unix_date(local_day_number(c, offset_hours).cast("int"))


def local_hour(c: Column | str, offset_hours: int = LOCAL_OFFSET_HOURS) -> Column:
    """Hour of day, 0-23, of an instant at a fixed UTC offset."""
    micros = F.unix_micros(_col(c)) + F.lit(offset_hours * MICROS_PER_HOUR)
    return floor_div(F.pmod(micros, F.lit(MICROS_PER_DAY)), MICROS_PER_HOUR).cast("int")


def utc_date(c: Column | str) -> Column:
    """Calendar date of an instant in UTC."""
    return local_date(c, 0)


def week_start(c: Column | str) -> Column:
    """Monday 00:00:00 UTC of the ISO week holding the instant."""
    days = floor_div(F.unix_micros(_col(c)), MICROS_PER_DAY)
    # 1970-01-01 was a Thursday, three days after a Monday.
    monday = days - F.pmod(days + 3, F.lit(7))
    return F.timestamp_micros(monday * MICROS_PER_DAY)


def utc_text(c: Column | str) -> Column:
    """An instant as ``yyyy-MM-dd HH:mm:ss`` text in UTC, whatever the session zone."""
    seconds = floor_div(F.unix_micros(_col(c)), 1_000_000)
    # A zone-less time has no clock changes that could shift or skip an hour.
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return (epoch + F.make_dt_interval(secs=seconds)).cast("string")


def wall_clock(c: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Wall-clock time of an instant in ``zone`` as TIMESTAMP_NTZ."""
    return F.convert_timezone(None, F.lit(zone), _col(c)).cast("timestamp_ntz")


def parse_iso_instant(text: Column | str) -> Column:
    """Read ISO 8601 text with an offset as a UTC instant truncated to whole seconds.

    Returns NULL for anything else: no offset, a bare date, epoch digits,
    slashes, or an impossible date or time such as 30 February or hour 25.
    """
    t = _col(text)
    return F.when(t.rlike(ISO_INSTANT_PATTERN), whole_seconds(F.try_to_timestamp(t)))


def is_iso_instant(text: Column | str) -> Column:
    """True when the text is an ISO 8601 date-time with an offset that names a real instant."""
    t = _col(text)
    return F.coalesce(t.rlike(ISO_INSTANT_PATTERN) & F.try_to_timestamp(t).isNotNull(), F.lit(False))


def instant(value: str | dt.datetime) -> dt.datetime:
    """A timezone-aware UTC datetime from ``'YYYY-MM-DD HH:MM:SS'`` text or a datetime.

    Naive values are read as UTC; the result is safe to pass to ``F.lit``
    whatever the session zone.
    """
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def truncated_range(start: str | dt.datetime, end: str | dt.datetime) -> tuple[dt.datetime, dt.datetime]:
    """Raw-column bounds ``[lo, hi)`` equivalent to ``start <= whole_seconds(t) <= end``.

    Filtering the raw column keeps the predicate pushable to the Parquet scan.
    """
    lo, hi = instant(start), instant(end)
    if lo.microsecond:
        lo = lo.replace(microsecond=0) + dt.timedelta(seconds=1)
    hi = hi.replace(microsecond=0) + dt.timedelta(seconds=1)
    return lo, hi
