"""Summarize the dead-letter log and recover change events from it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    octet_length,
    struct,
    when,
    zeroifnull,
)

from rowtide.functions.changes import is_valid
from rowtide.functions.columns import struct_field_paths, first_match
from rowtide.functions.times import utc_date
from rowtide.operators.merging import keep_latest
from rowtide.operators.parsing import parse_values
from rowtide.operators.positions import POSITION_COLUMNS
from rowtide.tables import ENVELOPE, FLATTENED, Table

STILL_DEAD = "still_dead"


def summarize_dead_letters(dead_letters: DataFrame) -> DataFrame:
    """Count dead letters, distinct messages, tombstones and bytes by UTC failure date, topic and reason.

    A message fails at most once per timestamp, so records are deduplicated without shuffling their payloads.
    """
    payload_sizes = dead_letters.select(
        *POSITION_COLUMNS,
        "failed_at",
        "failure_reason",
        "kafka_ts",
        octet_length("raw_value").alias("n"),
    )
    return (
        payload_sizes.distinct()
        .groupBy(utc_date("failed_at").alias("failed_date"), "topic", "failure_reason")
        .agg(
            count("*").alias("n_letters"),
            count_distinct("partition", "offset").alias("n_messages"),
            count_if(isnull("n")).alias("n_tombstones"),
            F.sum(zeroifnull("n")).alias("raw_bytes"),
            F.min("kafka_ts").alias("oldest_kafka_ts"),
        )
    )


def revalidate_dead_letters(
    dead_letters: DataFrame, tables: Sequence[Table]
) -> DataFrame:
    """Reparse each message's latest dead letter with the current table schemas, trying envelope then flattened.

    Returns the original ``letter``, the ``outcome`` (a wire format, or ``still_dead``) and the recovered
    ``event``, whose columns can be merged like those of any parsed message.
    """
    wire_formats = (ENVELOPE, FLATTENED)
    df = keep_latest(dead_letters, POSITION_COLUMNS, "failed_at").select(
        struct("*").alias("letter")
    )
    for wire_format in wire_formats:
        messages = df.select(
            "*",
            *struct_field_paths("letter", [*POSITION_COLUMNS, "kafka_ts", "raw_value"]),
        )
        events = parse_values(
            messages, [table.sent_as(wire_format) for table in tables]
        )
        event = struct(*(name for name in events.columns if name not in df.columns))
        df = events.select(*df.columns, when(is_valid(), event).alias(wire_format))
    outcome = first_match(
        (isnotnull(wire_format), wire_format) for wire_format in wire_formats
    ).otherwise(STILL_DEAD)
    return df.select(
        "letter", outcome.alias("outcome"), coalesce(*wire_formats).alias("event")
    )
