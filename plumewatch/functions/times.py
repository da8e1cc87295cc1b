"""Event-time arithmetic on epoch milliseconds, independent of the session time zone."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    call_function,
    date_from_unix_date,
    explode,
    lit,
    pmod,
)

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

# Larger timestamps (after the year 2096) come from clocks that use the wrong unit.
MAX_EVENT_TIME_MS = 4_000_000_000_000


def is_valid_event_time(millis: Column) -> Column:
    """Check that an epoch timestamp is within the valid event-time range."""
    return millis.between(0, MAX_EVENT_TIME_MS)


def period_start(timestamp: Column, period_length: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``period_length``."""
    return timestamp - pmod(timestamp, lit(period_length))


def period_index(timestamp: Column, period_length: int) -> Column:
    """Return the number of whole periods since the epoch, using exact integer arithmetic."""
    return call_function(
        "div", period_start(timestamp, period_length), lit(period_length)
    )


def utc_date(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(period_index(millis, DAY_MS).cast("int"))


def utc_hour_of_day(millis: Column) -> Column:
    """Extract the UTC hour (0 to 23) from epoch milliseconds."""
    return pmod(period_index(millis, HOUR_MS), lit(24)).cast("int")


def midnight_ms(day: date) -> int:
    """Return the start of a UTC date in epoch milliseconds."""
    return (day - date(1970, 1, 1)).days * DAY_MS


def explode_day_and_all(day: Column) -> Column:
    """Explode a date into two period labels: the date as YYYY-MM-DD, and 'all'."""
    return explode(array(day.cast("string"), lit("all")))
