"""Timezone-naive date and timestamp helpers. Results do not depend on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_sub,
    datediff,
    expr,
    floor,
    lit,
    overlay,
    weekday,
    when,
)

HOUR = 3_600
DAY = 86_400
MAX_STAY_NIGHTS = 365
UNKNOWN_DAY = "unknown"

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def real_date(text: Column) -> Column:
    """Parse a ``yyyy-MM-dd`` string, returning null unless it is a valid date in the years 1 to 9999."""
    return when(~text.startswith("0000"), text.try_cast("date"))


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with any single-character date/time separator, returning null if invalid."""
    normalized = overlay(text, lit(" "), 11)
    return when(~text.startswith("0000"), normalized.try_cast("timestamp_ntz"))


def to_seconds(time: Column) -> Column:
    """Convert a timestamp to wall-clock seconds since the epoch, rounded down."""
    return floor((time - expr(_EPOCH)).cast("decimal(18,6)")).cast("bigint")


def from_seconds(seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp. Inverse of :func:`to_seconds`."""
    return expr(_EPOCH) + seconds * expr("INTERVAL '1' SECOND")


def format_day(day: Column) -> Column:
    """Format a date as ``yyyy-MM-dd``, or ``unknown`` if it is null."""
    return coalesce(day.cast("string"), lit(UNKNOWN_DAY))


def week_start(day: Column) -> Column:
    """Return the Monday on or before ``day``."""
    return date_sub(day, weekday(day))


def valid_nights(checkin: Column, checkout: Column) -> Column:
    """Return the length of stay in nights, or null if it is not between 1 and ``MAX_STAY_NIGHTS``."""
    nights = datediff(checkout, checkin)
    return when(nights.between(1, MAX_STAY_NIGHTS), nights)


def is_late(time: Column, delivered_at: Column) -> Column:
    """Check whether a message arrived more than 24 hours after its event time. False if either timestamp is null."""
    return coalesce(delivered_at - time > expr("INTERVAL '24' HOUR"), lit(False))
