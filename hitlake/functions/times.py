"""Arithmetic on timezone-naive UTC timestamps (TIMESTAMP_NTZ).

``date_trunc``, ``date_format`` and numeric casts convert through the session time zone, which shifts timestamps that
fall in a daylight saving gap. These expressions are independent of the session time zone.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_sub,
    expr,
    lit,
    pmod,
    timestamp_micros,
    unix_micros,
    weekday,
    window,
)

MINUTE = 60
HOUR = 3600
MICROS_PER_SECOND = 1_000_000

# Midnight on a Monday that precedes every timestamp, so offsets from it are never negative.
_ORIGIN = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def to_naive_utc(moment: datetime) -> datetime:
    """Convert ``moment`` to a naive UTC datetime. Naive input is assumed to be UTC already."""
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def timestamp(moment: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal; ``lit`` would interpret ``moment`` in the system time zone."""
    return expr(f"TIMESTAMP_NTZ '{to_naive_utc(moment).isoformat(' ')}'")


def interval_seconds(seconds: int) -> Column:
    """Return an interval literal for timestamp arithmetic and duration comparisons."""
    return expr(f"INTERVAL '{seconds:d}' SECOND")


def period_number(column: str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period that contains the timestamp."""
    return expr(f"(`{column}` - {_ORIGIN}) div INTERVAL '{period_seconds:d}' SECOND")


def period_start(period_index: Column, period_seconds: int) -> Column:
    """Return the start timestamp for an index computed by ``period_number``."""
    return expr(_ORIGIN) + period_index * interval_seconds(period_seconds)


def epoch_micros(column: str) -> Column:
    return expr(f"(`{column}` - {_EPOCH}) div {_MICROSECOND}")


def whole_units_between(start: str, end: str, micros_per_unit: int) -> Column:
    """Return the time from ``start`` to ``end`` in whole units, rounded toward negative infinity."""
    micros = epoch_micros(end) - epoch_micros(start)
    return call_function(
        "div", micros - pmod(micros, lit(micros_per_unit)), lit(micros_per_unit)
    )


def as_instant(column: str) -> Column:
    """Convert to the timezone-aware timestamp type, which watermarks require."""
    return timestamp_micros(epoch_micros(column))


def as_utc(instant: Column) -> Column:
    """Convert back to TIMESTAMP_NTZ in UTC; the inverse of ``as_instant``."""
    return expr(_EPOCH) + unix_micros(instant) * expr(_MICROSECOND)


def day_of(column: str = "tp_timestamp") -> Column:
    return expr(f"CAST(`{column}` AS DATE)")


def week_of(column: str) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return date_sub(day_of(column), weekday(day_of(column)))


def minute_of(column: str = "tp_timestamp") -> Column:
    return window(column, "1 minute")["start"]


def hour_of(column: str = "tp_timestamp") -> Column:
    return window(column, "1 hour")["start"]
