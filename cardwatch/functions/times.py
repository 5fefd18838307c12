"""Date and time arithmetic on timezone-naive (``TIMESTAMP_NTZ``) values.

Spark's ``timestampdiff`` and ``unix_micros`` convert through the session time zone, where daylight
saving time can skip or repeat an hour. These helpers avoid that by using interval arithmetic.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    expr,
    map_from_arrays,
    timestamp_micros,
    try_element_at,
    unix_micros,
)

# An extract is loaded at 06:00 on the day after its date.
LOAD_DELAY = timedelta(days=1, hours=6)

MICROSECOND = timedelta(microseconds=1)
SECOND = timedelta(seconds=1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)

_EPOCH = datetime(1970, 1, 1)


def interval(span: timedelta) -> Column:
    return expr(f"INTERVAL {span // MICROSECOND} MICROSECONDS")


def time_sql(timestamp: datetime) -> str:
    return f"TIMESTAMP_NTZ '{timestamp.replace(tzinfo=None).isoformat()}'"


def day_sql(day: date) -> str:
    return f"DATE '{day.isoformat()}'"


def time_literal(timestamp: datetime) -> Column:
    return expr(time_sql(timestamp))


def day_literal(day: date) -> Column:
    return expr(day_sql(day))


def day_array(days: Sequence[date]) -> Column:
    return expr(f"CAST(array({', '.join(map(day_sql, days))}) AS ARRAY<DATE>)")


def next_extract_date(days: Sequence[date]) -> Column:
    """Return the date in ``days`` that follows the row's ``extract_date``, or null for the last."""
    next_date_map = map_from_arrays(day_array(days[:-1]), day_array(days[1:]))
    return try_element_at(next_date_map, "extract_date")


def previous_extract(days: Sequence[date]) -> Column:
    return next_extract_date(days[::-1])


def day_of(timestamp_col: str) -> Column:
    return col(timestamp_col).cast("date")


def midnight(day: Column) -> Column:
    """Return the start-of-day timestamp for a date."""
    return day.cast("timestamp_ntz")


def due_at(extract_date: date) -> datetime:
    """Return the scheduled load time for an extract date."""
    return datetime.combine(extract_date, datetime.min.time()) + LOAD_DELAY


def scheduled_run_time(extract_date: Column) -> Column:
    """Return the scheduled load time for a date column, matching ``due_at``."""
    return midnight(extract_date) + interval(LOAD_DELAY)


def elapsed(start: Column, end: Column, unit: timedelta) -> Column:
    """Count whole units from ``start`` to ``end``: 60 min 59 s truncates to 60 minutes."""
    return call_function("div", end - start, interval(unit))


def epoch_micros(timestamp: Column) -> Column:
    return elapsed(time_literal(_EPOCH), timestamp, MICROSECOND)


def to_instant(timestamp: Column) -> Column:
    """Convert ``TIMESTAMP_NTZ``, read as UTC, to the ``TIMESTAMP`` type that watermarks require."""
    return timestamp_micros(epoch_micros(timestamp))


def from_instant(instant: Column) -> Column:
    """Convert a ``TIMESTAMP`` to a ``TIMESTAMP_NTZ`` in UTC."""
    return time_literal(_EPOCH) + interval(MICROSECOND) * unix_micros(instant)
