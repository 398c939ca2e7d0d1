"""Start checkpointed ``foreachBatch`` queries and await their termination."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from threading import Event
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rowtide.concurrency import run_concurrently
from rowtide.sinks.batches import BatchId, BatchWriter
from rowtide.storage import Location, cached, scratch_scope

logger = logging.getLogger(__name__)

_POLL_SECONDS = 1

# Called with a batch's rows, its ID and each output's write duration in seconds.
BatchListener = Callable[[DataFrame, BatchId, Mapping[str, float]], None]


@dataclass(frozen=True)
class Pace:
    """Trigger and batch size settings for a stream.

    A batch is triggered every ``interval``. If that is None, the stream processes the available data and stops.
    Outputs receive at most ``batch_cap`` messages at a time; with None, only the source's own limit applies.
    """

    interval: str | None = "30 seconds"
    batch_cap: int | None = 10_000

    @property
    def trigger(self) -> dict[str, str | bool]:
        return (
            {"availableNow": True}
            if self.interval is None
            else {"processingTime": self.interval}
        )


DRAIN = Pace(interval=None, batch_cap=None)
CAPPED_DRAIN = Pace(interval=None)


def start_stream(
    rows: DataFrame, write: BatchWriter, checkpoint: Location, pace: Pace
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``write``. A failed batch is replayed with the same ID on restart."""
    writer = rows.writeStream.foreachBatch(partial(write_batch, write)).option(
        "checkpointLocation", checkpoint.path
    )
    return writer.trigger(**pace.trigger).start()


def write_batch(write: BatchWriter, rows: DataFrame, number: int) -> None:
    """Write a micro-batch for the query running in this thread, then clean up its temporary data."""
    query_id = rows.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")
    # A cached batch is read too few times to justify compression. This only affects the query's own session.
    rows.sparkSession.conf.set("spark.sql.inMemoryColumnarStorage.compressed", "false")
    with scratch_scope():
        write(rows, BatchId(query_id, number))


def write_concurrently(
    outputs: Mapping[str, BatchWriter], rows: DataFrame, batch: BatchId
) -> dict[str, float]:
    """Write a batch to all outputs concurrently, and return each output's duration in seconds."""
    _, seconds = run_timed_actions(
        rows.sparkSession,
        {name: partial(output, rows, batch) for name, output in outputs.items()},
    )
    logger.info(
        "batch %s written: %s",
        batch,
        ", ".join(f"{name} {s:.1f} s" for name, s in seconds.items()),
    )
    return seconds


def run_timed_actions(
    spark: SparkSession, actions: Mapping[str, Callable[[], Any]]
) -> tuple[list[Any], dict[str, float]]:
    """Run named actions concurrently, and return their results and their durations in seconds."""
    timed_results = run_concurrently(
        spark, *(partial(_time_action, action) for action in actions.values())
    )
    return [result for result, _ in timed_results], {
        name: duration
        for name, (_, duration) in zip(actions, timed_results, strict=True)
    }


def fan_out(outputs: Mapping[str, BatchWriter]) -> BatchWriter:
    """Return a writer that sends each non-empty batch to all outputs, caching it so that it is parsed only once."""

    def write_all(rows: DataFrame, batch: BatchId) -> None:
        with cached(rows):
            if rows.count():
                write_concurrently(outputs, rows, batch)

    return write_all


def await_all(
    queries: Sequence[StreamingQuery], stop_event: Event | None = None
) -> None:
    """Wait until all queries terminate or ``stop_event`` is set. If one fails, stop the others and raise its error."""
    try:
        active_queries = list(queries)
        while active_queries and not (stop_event and stop_event.is_set()):
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(_POLL_SECONDS)
            ]
    finally:
        for query in queries:
            query.stop()


def _time_action(action: Callable[[], Any]) -> tuple[Any, float]:
    start_time = time.monotonic()
    return action(), time.monotonic() - start_time
