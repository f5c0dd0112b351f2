"""Date and time arithmetic on UTC timestamps.

All calculations use microseconds since the epoch, so results are independent of the session and
host time zones.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    from_utc_timestamp,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    regexp_replace,
    timestamp_micros,
    unix_micros,
    when,
)

from airshed.functions.logic import reusable

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# The common pattern matches the feeds' usual ISO-8601 format. In the general pattern, the
# separators, time of day, minutes, seconds, fraction and offset are all optional.
_COMMON_ISO_PATTERN = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
_GENERAL_ISO_PATTERN = (
    r"^(\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be UTC."""
    return dt.astimezone(timezone.utc) if dt.tzinfo else dt.replace(tzinfo=timezone.utc)


def timestamp_literal(dt: datetime) -> Column:
    """Create a timestamp literal."""
    return timestamp_micros(lit((as_utc(dt) - EPOCH) // MICROSECOND))


def date_literal(day: date) -> Column:
    """Create a date literal. Unlike ``lit``, this supports years before 1000."""
    return lit(day.isoformat()).cast("date")


@reusable
def shifted(time: Column | str, step: timedelta, count: Column | int = 1) -> Column:
    """Add ``count * step`` to a timestamp."""
    return timestamp_micros(unix_micros(time) + _duration_micros(step) * count)


def elapsed_time(
    start: Column | str, end: Column | str, unit: timedelta = SECOND
) -> Column:
    """Return the duration from ``start`` to ``end`` as a fractional multiple of ``unit``."""
    return (unix_micros(end) - unix_micros(start)) / (unit // MICROSECOND)


@reusable
def slot(time: Column | str, step: timedelta) -> Column:
    """Return the index of the epoch-aligned bucket of width ``step`` that contains ``time``."""
    return call_function("div", _floored_micros(time, step), _duration_micros(step))


def slot_start(slot_index: Column, step: timedelta) -> Column:
    """Return the start timestamp for a bucket index from :func:`slot`."""
    return timestamp_micros(slot_index * _duration_micros(step))


@reusable
def floor_time(time: Column | str, step: timedelta) -> Column:
    """Round a timestamp down to a multiple of ``step``."""
    return timestamp_micros(_floored_micros(time, step))


@reusable
def date_of(time: Column | str, zone: str = "UTC") -> Column:
    """Return the date of a timestamp in the given time zone."""
    return date_from_unix_date(slot(_to_local_time(time, zone), DAY).cast("int"))


def clamp_date(day: Column | str) -> Column:
    """Clamp a date to the range Python supports, years 1 to 9999.

    A device that sends milliseconds instead of seconds produces dates about 50,000 years ahead.
    """
    clamped = least(greatest(day, date_literal(date.min)), date_literal(date.max))
    return when(isnotnull(day), clamped)


def expand_with_adjacent_days(days: Iterable[date]) -> set[date]:
    """Return the given dates plus the day before and after each, within Python's date range."""
    ordinals = {day.toordinal() + offset for day in days for offset in (-1, 0, 1)}
    return {date.fromordinal(n) for n in ordinals if 1 <= n <= date.max.toordinal()}


@reusable
def hour_of(time: Column | str, zone: str = "UTC") -> Column:
    """Return the hour (0 to 23) of a timestamp in the given time zone."""
    return pmod(slot(_to_local_time(time, zone), HOUR), lit(24)).cast("int")


def parse_iso(text: Column) -> Column:
    """Parse an ISO-8601 timestamp, assuming UTC if it has no offset. Return null if malformed.

    A plain cast would accept strings such as ``2024`` and use the session time zone when the offset
    is missing, so less common formats are normalised first, with missing fields set to zero.
    """
    reformatted = regexp_replace(
        text, _GENERAL_ISO_PATTERN, r"$1-$2-$3T$4:$5:$6.$7\0$8"
    )
    zero_filled = regexp_replace(reformatted, r"(?<=[T:])(?=[:.])", "00")
    normalized = regexp_replace(zero_filled, r"\.\d+\z", "$0Z")
    iso_text = when(text.rlike(_COMMON_ISO_PATTERN), text).when(
        text.rlike(_GENERAL_ISO_PATTERN), normalized
    )
    return iso_text.try_cast("timestamp_ltz")


@reusable
def _duration_micros(step: timedelta) -> Column:
    return lit(step // MICROSECOND).cast("long")


def _floored_micros(time: Column | str, step: timedelta) -> Column:
    micros = unix_micros(time)
    return micros - pmod(micros, _duration_micros(step))


def _to_local_time(time: Column | str, zone: str) -> Column | str:
    return time if zone == "UTC" else from_utc_timestamp(time, zone)
