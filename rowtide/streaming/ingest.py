"""Main job: ingest a CDC stream into per-table archives and current-state tables, and a shared dead-letter log."""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager, nullcontext
from dataclasses import dataclass, field, replace
from functools import partial
from threading import Event
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, struct
from pyspark.sql.streaming import StreamingQuery

from rowtide.concurrency import run_concurrently, create_thread_pool
from rowtide.operators.metrics import merge_counts
from rowtide.operators.parsing import parse_messages
from rowtide.operators.routing import dispatch_by_topic, get_table_topics
from rowtide.operators.skew import estimate_size_bytes, repartition_by_size
from rowtide.sinks.batches import CHUNK_COLUMN, BatchId, BatchWriter, CommitCallback
from rowtide.sinks.catalog import DEFAULT_DATABASE
from rowtide.sinks.dead_letters import DEAD_LETTERS, DeadLetterLog
from rowtide.sinks.lake import ARCHIVE, STATE, Lake
from rowtide.sources.folders import DEFAULT_MAX_BYTES_PER_TRIGGER
from rowtide.sources.messages import MESSAGE_ORDER, MessageSource
from rowtide.sources.offsets import StartOffsets
from rowtide.storage import Location, cached
from rowtide.streaming.merge_log import MergeLog
from rowtide.streaming.pieces import chunk_by_row_limit
from rowtide.streaming.progress import ProgressLog
from rowtide.streaming.readers import Reader, resolve_readers
from rowtide.streaming.runner import (
    BatchListener,
    Pace,
    await_all,
    write_concurrently,
    start_stream,
    run_timed_actions,
)
from rowtide.tables import Table

logger = logging.getLogger(__name__)

ALL_OUTPUTS = (ARCHIVE, STATE, DEAD_LETTERS)

# Limits how many directories a state table reader has to open while a backlog is being committed.
_CHUNKS_PER_PASS = 256


@dataclass(frozen=True)
class IngestSettings:
    """Output locations and read options for an ingest job.

    Archives are written to ``<target_path>/raw/<table>`` and state tables to ``<target_path>/current/<table>``.
    ``topics`` restricts the subscription, which defaults to the topics of all declared tables.
    Set ``database`` to None to skip catalog registration. If ``merge_log_path`` is set, per-batch merge
    metrics are logged to ``<merge_log_path>/<table>``. If ``progress_path`` is set, each output's row count,
    duration and offsets are logged there for every batch.
    """

    target_path: str
    checkpoint_path: str
    dead_letter_path: str
    topics: Collection[str] | None = None
    starting_offsets: StartOffsets = field(default_factory=StartOffsets)
    database: str | None = DEFAULT_DATABASE
    archive_format: str = "parquet"
    state_format: str = "parquet"
    pace: Pace = field(default_factory=Pace)
    outputs: Collection[str] = ALL_OUTPUTS
    merge_log_path: str | None = None
    progress_path: str | None = None

    def __post_init__(self) -> None:
        if not self.outputs or not set(self.outputs) <= set(ALL_OUTPUTS):
            raise ValueError(
                f"outputs must be one or more of {ALL_OUTPUTS}, not {self.outputs!r}"
            )

    @classmethod
    def under(cls, root: str, **settings) -> IngestSettings:
        """Create settings that store the outputs and checkpoints under one root directory."""
        return cls(root, f"{root}/checkpoints", f"{root}/{DEAD_LETTERS}", **settings)


class _Output(NamedTuple):
    sink: str
    table: Table


class Ingest:
    """Reads and parses the stream once for all outputs that started together, and writes them concurrently.

    An output is one table's archive, state or dead letters. Each resumes from its own progress,
    regardless of which others are enabled, and skips replayed batches. A new output, such as one for a
    newly declared table, begins at the starting offsets without affecting the others.

    If the checkpoints are lost, the stream is reread from the earliest offset. An archive or dead-letter
    log then skips each partition up to its highest stored offset, which assumes in-order delivery within
    a partition, as a broker provides. A state table reapplies the changes, which is idempotent.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: MessageSource,
        tables: Sequence[Table],
        settings: IngestSettings,
        listener: BatchListener | None = None,
    ) -> None:
        """``listener`` is called after a batch is written to all outputs, before its checkpoint is committed."""
        self.tables = [
            table
            for table in tables
            if settings.topics is None or table.topic in settings.topics
        ]
        if not self.tables:
            raise ValueError(
                f"no declared table has its topic among {settings.topics!r}"
            )
        for table in tables:
            if table not in self.tables:
                logger.info("leaving out %s, whose topic is not subscribed", table.name)

        target = Location(spark, settings.target_path)
        lake = Lake(
            target,
            self.tables,
            settings.database,
            settings.archive_format,
            settings.state_format,
        )
        self.archives = lake.archives
        self.states = lake.states
        self.dead_letters = DeadLetterLog(Location(spark, settings.dead_letter_path))
        self.merge_logs = {
            name: MergeLog(Location(spark, settings.merge_log_path) / name, state)
            for name, state in self.states.items()
            if settings.merge_log_path
        }
        self.progress = (
            ProgressLog(Location(spark, settings.progress_path))
            if settings.progress_path
            else None
        )
        self._spark = spark
        self._source = source
        self._settings = settings
        sinks = [sink for sink in ALL_OUTPUTS if sink in settings.outputs]
        self._outputs = {
            f"{sink}/{table.name}": _Output(sink, table)
            for table in self.tables
            for sink in sinks
        }
        self._listener = listener

    def run(self, stop_event: Event | None = None) -> Ingest:
        """Run until ``stop_event`` is set, a query fails or, with no trigger interval, the input is drained."""
        with self.running() as queries:
            await_all(queries, stop_event)
        return self

    @contextmanager
    def running(self) -> Iterator[list[StreamingQuery]]:
        """Open all streams, then start their queries, and stop them when the context exits.

        State tables from a previous run are re-registered in the catalog immediately.
        """
        for state in self.states.values():
            state.register()
        readers = self._readers()
        pace = self._settings.pace
        streams = [
            self._source.stream(
                reader.checkpoint,
                get_table_topics(self._tables(reader)),
                self._start(reader),
                pace.batch_cap,
            )
            for reader in readers
        ]
        with ExitStack() as stack:
            queries = []
            for reader, messages in zip(readers, streams, strict=True):
                parse, write = partial(self._events, reader), partial(
                    self._write, reader
                )
                write_chunks = (
                    partial(self._write_pieces, reader) if self._can_draft() else None
                )
                chunked_writer = chunk_by_row_limit(
                    write,
                    reader.checkpoint,
                    pace.batch_cap,
                    MESSAGE_ORDER,
                    parse,
                    write_chunks,
                )
                queries.append(
                    start_stream(messages, chunked_writer, reader.checkpoint, pace)
                )
                stack.callback(queries[-1].stop)
            yield queries

    def backfill(self) -> Ingest:
        """Load the messages before the starting offsets as one static batch, with no row limit.

        The stream later starts at exactly those offsets, so each message is processed by either the
        backfill or the stream, never both. The backfill is idempotent.
        """
        for reader in self._readers():
            topics = get_table_topics(self._tables(reader))
            source_df = self._source.read(self._spark, topics)
            backlog = source_df.where(
                self._start(reader)
                .pin(source_df, reader.checkpoint)
                .not_reached(topics)
            )
            backfill_reader = replace(reader, writer=f"backfill-{reader.writer}")
            fits_cache = estimate_size_bytes(backlog) <= DEFAULT_MAX_BYTES_PER_TRIGGER
            messages = (
                repartition_by_size(backlog, MESSAGE_ORDER) if fits_cache else backlog
            )
            self._write(
                backfill_reader,
                self._events(reader, messages),
                BatchId(backfill_reader.writer),
                fits_cache,
            )
        return self

    def _readers(self) -> list[Reader]:
        return resolve_readers(
            Location(self._spark, self._settings.checkpoint_path),
            list(self._outputs),
            self._lacking,
        )

    def _lacking(self, output: str) -> StartOffsets:
        """Derive the resume offsets for an output without a checkpoint from the data it already contains."""
        sink, table = self._outputs[output]
        log = {ARCHIVE: self.archives[table.name], DEAD_LETTERS: self.dead_letters}.get(
            sink
        )
        if log is None or log.is_new():
            return StartOffsets()
        return StartOffsets.after(log.read().where(col("topic") == table.topic))

    def _start(self, reader: Reader) -> StartOffsets:
        return (
            StartOffsets() if reader.is_recovering else self._settings.starting_offsets
        )

    def _tables(self, reader: Reader) -> list[Table]:
        return [
            table
            for table in self.tables
            if any(self._outputs[name].table == table for name in reader.outputs)
        ]

    def _events(self, reader: Reader, messages: DataFrame) -> DataFrame:
        """Parse messages, dropping ``before`` and ``after`` from the shared batch as the outputs only need ``image``."""
        return parse_messages(messages, self._tables(reader)).drop("before", "after")

    def _write(
        self, reader: Reader, events: DataFrame, batch: BatchId, cache: bool = True
    ) -> None:
        batch = replace(batch, writer=reader.writer)
        with cached(events) if cache else nullcontext():
            counts = _counts(
                events.withColumn(CHUNK_COLUMN, lit(0)), self._tables(reader)
            )[0]
            _log_batch_counts(counts, batch)
            target_outputs = self._due(reader, counts)
            seconds = _durations_by_output(
                write_concurrently(
                    self._writers(reader, target_outputs), events, batch
                ),
                target_outputs,
            )
            if self.progress and target_outputs:
                self.progress.record(events, batch, seconds)
            if self._listener and target_outputs:
                self._listener(events, batch, seconds)

    def _can_draft(self) -> bool:
        """Return whether all chunks can be staged together.

        Listeners and merge logs read the outputs between chunks, so they need each chunk written separately.
        """
        tables = [*self.archives.values(), *self.states.values()]
        return (
            not self._listener
            and not self.merge_logs
            and all(table.can_draft for table in tables)
        )

    def _write_pieces(
        self, reader: Reader, events: DataFrame, chunks: Sequence[BatchId]
    ) -> Iterator[BatchId]:
        """Stage the files for all chunks in one job per output, then commit each chunk to all outputs in order."""
        counts = _counts(events, self._tables(reader))
        target_outputs = self._due(
            reader, {name for chunk_counts in counts.values() for name in chunk_counts}
        )
        commit_callbacks, seconds = run_timed_actions(
            events.sparkSession, self._drafters(reader, target_outputs, events)
        )
        commit_progress = self.progress and self.progress.draft(
            events, chunks[0].number, _durations_by_output(seconds, target_outputs)
        )
        states = [
            self.states[table.name]
            for sink, table in map(self._outputs.get, reader.outputs)
            if sink == STATE
        ]
        with create_thread_pool(events.sparkSession, len(commit_callbacks)) as pool:
            for chunk_number, chunk in enumerate(chunks, 1):
                batch = replace(chunk, writer=reader.writer)
                _log_batch_counts(counts[chunk.piece], batch)
                for future in [
                    pool.submit(commit, batch) for commit in commit_callbacks
                ]:
                    future.result()
                if commit_progress:
                    commit_progress(batch)
                if chunk_number % _CHUNKS_PER_PASS == 0 or chunk_number == len(chunks):
                    run_concurrently(
                        events.sparkSession, *(state.fold for state in states)
                    )
                yield chunk

    def _due(self, reader: Reader, table_names: Collection[str]) -> dict[str, _Output]:
        return {
            name: self._outputs[name]
            for name in reader.outputs
            if self._outputs[name].table.name in table_names
        }

    def _writers(
        self, reader: Reader, outputs: dict[str, _Output]
    ) -> dict[str, BatchWriter]:
        """Build a writer for each archive and state table, and one for the shared dead-letter log."""

        def with_filter(predicate: Column, write: BatchWriter) -> BatchWriter:
            return lambda events, batch: write(events.where(predicate), batch)

        writers = {
            **{
                f"{ARCHIVE}/{name}": archive.write
                for name, archive in self.archives.items()
            },
            **{
                f"{STATE}/{name}": target.merge
                for name, target in (self.states | self.merge_logs).items()
            },
            DEAD_LETTERS: partial(self.dead_letters.write, signature=reader.name),
        }
        return {
            name: with_filter(predicate, writers[name])
            for name, predicate in _build_output_filters(reader, outputs).items()
        }

    def _drafters(
        self, reader: Reader, outputs: dict[str, _Output], events: DataFrame
    ) -> dict[str, Callable[[], CommitCallback]]:
        """Like :meth:`_writers`, but build staging actions for events tagged with a chunk ID."""
        stage_fns = {
            **{
                f"{ARCHIVE}/{name}": archive.draft
                for name, archive in self.archives.items()
            },
            **{f"{STATE}/{name}": state.draft for name, state in self.states.items()},
            DEAD_LETTERS: partial(self.dead_letters.draft, signature=reader.name),
        }
        return {
            name: partial(stage_fns[name], events.where(predicate))
            for name, predicate in _build_output_filters(reader, outputs).items()
        }


def _build_output_filters(
    reader: Reader, outputs: dict[str, _Output]
) -> dict[str, Column]:
    """Build the event filter for each archive and state table, and for the shared dead-letter log."""

    def build_filter(sink: str, table: Table) -> Column:
        return (col("topic") == table.topic) & reader.outputs[
            f"{sink}/{table.name}"
        ].reached()

    filters = {
        name: build_filter(*output)
        for name, output in outputs.items()
        if output.sink != DEAD_LETTERS
    }
    if dead_letter_tables := [
        table for sink, table in outputs.values() if sink == DEAD_LETTERS
    ]:
        filters[DEAD_LETTERS] = dispatch_by_topic(
            dead_letter_tables, partial(build_filter, DEAD_LETTERS)
        )
    return filters


def _durations_by_output(
    seconds: Mapping[str, float], outputs: Collection[str]
) -> dict[str, float]:
    """Return each output's write duration. Dead-letter outputs share one write, so each reports its full duration."""
    return {
        output: seconds.get(output, seconds.get(DEAD_LETTERS)) for output in outputs
    }


def _counts(
    events: DataFrame, tables: Sequence[Table]
) -> dict[int, dict[str, list[int]]]:
    """Count the events, upserted keys and deleted keys per chunk, for each table present in that chunk."""
    key = dispatch_by_topic(
        tables,
        lambda table: array(
            *(col("image")[name].cast("string") for name in table.keys)
        ),
    )
    keyed_events = events.withColumn("image", struct(key.alias("key")))
    counts = defaultdict(dict)
    for chunk_id, name, *metrics in merge_counts(
        keyed_events, ["key"], by=[CHUNK_COLUMN, "table_name"]
    ).collect():
        counts[chunk_id][name] = metrics
    return counts


def _log_batch_counts(counts: Mapping[str, Sequence[int]], batch: BatchId) -> None:
    for name, metrics in sorted(counts.items()):
        logger.info(
            "batch %s of %s: %d events, %d upserted keys, %d deleted keys",
            batch,
            name,
            *metrics,
        )
