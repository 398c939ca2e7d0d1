"""Job helpers for resolving work directories and running streams until all available data is processed."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rowtide.operators.parsing import parse_messages
from rowtide.operators.routing import get_table_topics
from rowtide.sinks.batches import BatchWriter
from rowtide.sources.messages import MESSAGE_ORDER, MessageSource
from rowtide.sources.offsets import StartOffsets
from rowtide.storage import Location, create_scratch_folder
from rowtide.streaming.ingest import Ingest, IngestSettings
from rowtide.streaming.pieces import chunk_by_row_limit
from rowtide.streaming.runner import DRAIN, await_all, start_stream
from rowtide.tables import Table

CHECKPOINT_DIR = "checkpoint"


def resolve_work_dir(spark: SparkSession, work_dir: str | None) -> Location:
    return (
        Location(spark, work_dir) if work_dir else create_scratch_folder(spark, "job")
    )


def build_backlog_ingest(
    source: MessageSource, tables: Sequence[Table], work_root: Location, **settings
) -> Ingest:
    """Build an ingest under ``work_root`` that stops once the backlog is drained, unless ``pace`` is overridden."""
    return Ingest(
        work_root.spark,
        source,
        tables,
        IngestSettings.under(work_root.path, **{"pace": DRAIN, **settings}),
    )


def drain_messages(
    source: MessageSource,
    topics: list[str] | None,
    writer: BatchWriter,
    work_root: Location,
    transform: Callable[[DataFrame], DataFrame] = lambda messages: messages,
    start_offsets: StartOffsets | None = None,
) -> None:
    """Stream the given topics (all if ``None``) through ``transform`` to ``writer`` until they are drained."""
    messages = source.stream(
        work_root / CHECKPOINT_DIR,
        topics,
        start_offsets or StartOffsets(),
        DRAIN.batch_cap,
    )
    await_all(
        [start_stream(transform(messages), writer, work_root / CHECKPOINT_DIR, DRAIN)]
    )


def drain_events(
    source: MessageSource,
    tables: Sequence[Table],
    writer: BatchWriter,
    work_root: Location,
) -> None:
    """Drain the tables' topics, parsing messages across all cores and passing the events to ``writer``."""
    chunked_writer = chunk_by_row_limit(
        writer,
        work_root / CHECKPOINT_DIR,
        None,
        MESSAGE_ORDER,
        partial(parse_messages, tables=tables),
    )
    drain_messages(source, get_table_topics(tables), chunked_writer, work_root)
