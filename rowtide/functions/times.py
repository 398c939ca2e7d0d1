"""Epoch and UTC date conversions, all independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    timestamp_millis,
    unix_seconds,
    when,
)

# Bounds of the years 1 to 9999, in days and in milliseconds since 1970-01-01.
FIRST_DAY, LAST_DAY = -719_162, 2_932_896
FIRST_MILLI = -62_135_596_800_000
LAST_MILLI = 253_402_300_799_999

MILLISECOND = timedelta(milliseconds=1)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_SECONDS_PER_DAY = 86_400


def timestamp_from_millis(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp, or null outside years 1 to 9999, where ``timestamp_millis`` can fail."""
    return when(millis.between(FIRST_MILLI, LAST_MILLI), timestamp_millis(millis))


def date_from_days(days: Column) -> Column:
    """Convert epoch days to a date, or null outside years 1 to 9999."""
    return when(days.between(FIRST_DAY, LAST_DAY), date_from_unix_date(days))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def epoch_millis(dt: datetime) -> int:
    """Convert a datetime, which must be timezone-aware, to whole epoch milliseconds."""
    return (dt - _EPOCH) // MILLISECOND
