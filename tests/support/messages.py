"""Builders for synthetic CDC messages."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path
from typing import NamedTuple

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rowtide import Table
from rowtide.functions.times import epoch_millis
from rowtide.operators.parsing import parse_messages
from rowtide.sources.messages import MESSAGE_COLUMNS
from rowtide.tables import schema_ddl
from tests.support.spark import make_arrow_table, make_df

NOTES = Table("notes", {"id": "bigint", "text": "string"})
NOON = datetime(2025, 1, 2, 12, tzinfo=UTC)
NOON_MS = epoch_millis(NOON)


class Message(NamedTuple):
    topic: str
    partition: int
    offset: int
    timestamp: datetime
    key: bytes | None
    value: bytes | None


def make_envelope(
    op: str | None, row: dict | None, lsn: int | None, ts_ms: int | None = NOON_MS
) -> str:
    images = (
        {"before": row, "after": None} if op == "d" else {"before": None, "after": row}
    )
    return json.dumps(
        {
            "payload": {
                **images,
                "source": {"lsn": lsn, "ts_ms": ts_ms},
                "op": op,
                "ts_ms": ts_ms,
            }
        }
    )


def make_note_change(
    op: str,
    lsn: int | None,
    key: int = 1,
    text: str | None = "",
    ts_ms: int | None = NOON_MS,
) -> str:
    """Build a change envelope for the notes table. ``text`` defaults to the operation and LSN, e.g. ``u@20``."""
    row = (
        {"id": key}
        if op == "d"
        else {"id": key, "text": f"{op}@{lsn}" if text == "" else text}
    )
    return make_envelope(op, row, lsn, ts_ms)


def make_messages(
    table: Table,
    values: Iterable[str | None],
    first_offset: int = 0,
    partition: int = 0,
) -> list[Message]:
    return [
        Message(
            table.topic,
            partition,
            offset,
            NOON,
            None,
            None if value is None else value.encode(),
        )
        for offset, value in enumerate(values, first_offset)
    ]


def make_messages_df(spark: SparkSession, messages: Iterable[Message]) -> DataFrame:
    return make_df(spark, schema_ddl(MESSAGE_COLUMNS), messages)


def make_events_df(
    spark: SparkSession,
    table: Table,
    values: Iterable[str | None],
    first_offset: int = 0,
) -> DataFrame:
    return parse_messages(
        make_messages_df(spark, make_messages(table, values, first_offset)), [table]
    )


def deliver(directory: Path, messages: Iterable[Message]) -> None:
    """Atomically add a Parquet file of messages to a directory, so a running stream never reads a partial file."""
    directory.mkdir(parents=True, exist_ok=True)
    temp_file = directory / "_draft"
    pq.write_table(make_arrow_table(schema_ddl(MESSAGE_COLUMNS), messages), temp_file)
    temp_file.rename(directory / f"{len(list(directory.iterdir())):04}.parquet")
