"""Time-based retention for stored messages and dead letters."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, timestamp_millis, unix_millis

from rowtide.functions.times import MILLISECOND, epoch_millis
from rowtide.operators.joins import lookup_join

DEFAULT_TOPIC_RETENTION = timedelta(days=7)
DEAD_LETTER_RETENTION = timedelta(days=60)


def with_expiry(
    messages: DataFrame,
    settings: DataFrame,
    now: datetime,
    default: timedelta = DEFAULT_TOPIC_RETENTION,
) -> DataFrame:
    """Add an ``is_expired`` flag for messages older than their topic's retention period.

    ``settings`` has one ``retention_ms`` per ``topic``. A negative value means unlimited retention.
    Null values and unlisted topics fall back to ``default``.
    """
    retention_ms = coalesce("retention_ms", lit(default // MILLISECOND))
    is_expired = (retention_ms >= 0) & (
        epoch_millis(now) - unix_millis("timestamp") > retention_ms
    )
    with_settings = lookup_join(
        messages, settings.select("topic", "retention_ms"), ["topic"]
    )
    return with_settings.select(*messages.columns, is_expired.alias("is_expired"))


def filter_retained_messages(
    messages: DataFrame,
    settings: DataFrame,
    now: datetime,
    default: timedelta = DEFAULT_TOPIC_RETENTION,
) -> DataFrame:
    """Drop the messages that :func:`with_expiry` flags as expired."""
    return (
        with_expiry(messages, settings, now, default)
        .where("NOT is_expired")
        .drop("is_expired")
    )


def filter_retained_dead_letters(
    dead_letters: DataFrame, now: datetime, retention: timedelta = DEAD_LETTER_RETENTION
) -> DataFrame:
    """Return the dead letters whose ``failed_at`` is within the retention period."""
    return dead_letters.where(
        col("failed_at") >= timestamp_millis(lit(epoch_millis(now - retention)))
    )
