"""Arithmetic on timezone-naive UTC timestamps (``timestamp_ntz``).

Spark's ``date_format``, ``date_trunc`` and ``timestampdiff`` convert through the session time zone,
which shifts timestamps that fall in a daylight saving gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = datetime(1970, 1, 1)
SECONDS_PER_HOUR = 3600


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def timestamp_literal(timestamp: datetime) -> Column:
    """Create a ``timestamp_ntz`` literal."""
    return F.lit(timestamp.isoformat(sep=" ")).cast("timestamp_ntz")


def to_calendar_date(timestamp: Column | str) -> Column:
    """Cast a timestamp to its calendar date."""
    return _to_column(timestamp).cast("date")


def start_of_day(date: Column | str) -> Column:
    """Return the midnight timestamp at the start of a date."""
    return _to_column(date).cast("timestamp_ntz")


def days_between(start: Column | str, end: Column | str) -> Column:
    """Count calendar days from ``start`` to ``end``: 23:59 to 00:01 is one day."""
    return F.datediff(to_calendar_date(end), to_calendar_date(start)).cast("bigint")


def add_days(timestamp: Column | str, days: Column | int) -> Column:
    """Add whole days to a timestamp, preserving the time of day."""
    return _to_column(timestamp) + F.make_dt_interval(F.lit(days).cast("int"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return elapsed seconds as a decimal with microsecond precision."""
    return (_to_column(end) - _to_column(start)).cast("decimal(18,6)")


def epoch_seconds(timestamp: Column | str) -> Column:
    """Return seconds since the Unix epoch, rounded down."""
    return F.floor(seconds_between(timestamp_literal(EPOCH), timestamp)).cast("bigint")


def epoch_hours(timestamp: Column | str) -> Column:
    """Return hours since the Unix epoch, rounded down."""
    return F.unix_date(to_calendar_date(timestamp)).cast("bigint") * 24 + F.hour(
        timestamp
    )


def from_epoch_micros(micros: Column | str) -> Column:
    """Convert microseconds since the Unix epoch to a timestamp."""
    return timestamp_literal(EPOCH) + F.expr("INTERVAL '0.000001' SECOND") * _to_column(
        micros
    )


def format_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSSSSS``."""
    text = _to_column(timestamp).cast("string")
    return F.rpad(F.rpad(text, F.greatest(F.length(text), F.lit(20)), "."), 26, "0")
