"""Persistent log of ingest progress metrics, per output and micro-batch."""

from __future__ import annotations

import hashlib
from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    current_timestamp,
    explode,
    greatest,
    lit,
    map_from_arrays,
    map_from_entries,
    sort_array,
    struct,
    substring_index,
    to_json,
)

from rowtide.sinks.append_log import AppendLog
from rowtide.sinks.batches import CHUNK_COLUMN, BatchId, CommitCallback
from rowtide.storage import Location

_PROGRESS_COLUMNS = {
    "output": "string",
    "topic": "string",
    "batch_id": "bigint",
    "piece": "bigint",
    "rows_read": "bigint",
    "duration_ms": "bigint",
    "end_offsets": "string",
    "finished_at": "timestamp",
}


class ProgressLog(AppendLog):
    """Metrics stored at an ingest's ``progress_path``. Unlike a query's ``recentProgress``, they survive restarts."""

    def __init__(self, location: Location) -> None:
        super().__init__(location, _PROGRESS_COLUMNS, identity=["output"])

    def record(
        self, events: DataFrame, batch: BatchId, seconds: Mapping[str, float]
    ) -> None:
        """Log one row per output. ``end_offsets`` is JSON with the batch's highest offset in each partition."""
        progress_df = _compute_progress(
            events.withColumn(CHUNK_COLUMN, lit(batch.piece)), batch.number, seconds
        )
        self.append(progress_df, batch, _output_group_id(seconds))

    def draft(
        self, events: DataFrame, batch_number: int, seconds: Mapping[str, float]
    ) -> CommitCallback:
        """Like :meth:`record`, but stage the rows for all chunks of a batch and return a commit callback.

        An output writes the files for all chunks in one job, so its ``seconds`` are prorated across
        the chunks by row count, and all chunks have the same ``finished_at``.
        """
        return self.draft_appends(
            _compute_progress(events, batch_number, seconds).repartition(CHUNK_COLUMN),
            _output_group_id(seconds),
        )

    def report(self, messages: DataFrame) -> DataFrame:
        """Return the log with ``backlog_rows``: how many of the current source messages were unread after each batch."""
        source_counts = messages.groupBy("topic").agg(count("*").alias("n_present"))
        window = Window.partitionBy("output", "topic").orderBy(
            "finished_at", "batch_id", "piece"
        )
        backlog = greatest(lit(0), col("n_present") - F.sum("rows_read").over(window))
        return (
            self.read()
            .join(source_counts, "topic", "left")
            .select(*self.columns, backlog.alias("backlog_rows"))
        )


def _compute_progress(
    events: DataFrame, batch_number: int, seconds: Mapping[str, float]
) -> DataFrame:
    partition_stats = events.groupBy(
        CHUNK_COLUMN, "table_name", "topic", "partition"
    ).agg(count("*").alias("n"), F.max("offset").alias("end"))
    end_offsets = map_from_entries(sort_array(collect_list(struct("partition", "end"))))
    topic_stats = partition_stats.groupBy(CHUNK_COLUMN, "table_name", "topic").agg(
        F.sum("n").alias("rows_read"), to_json(end_offsets).alias("end_offsets")
    )
    durations_ms = lit([int(duration * 1000) for duration in seconds.values()]).cast(
        "array<bigint>"
    )
    exploded_df = topic_stats.select(
        "*",
        explode(map_from_arrays(lit(list(seconds)), durations_ms)).alias(
            "output", "duration_ms"
        ),
        lit(batch_number).cast("long").alias("batch_id"),
        col(CHUNK_COLUMN).cast("long").alias("piece"),
        current_timestamp().alias("finished_at"),
    )
    row_fraction = col("rows_read") / F.sum("rows_read").over(
        Window.partitionBy("output")
    )
    output_stats = exploded_df.where(
        substring_index("output", "/", -1) == col("table_name")
    )
    return output_stats.withColumn(
        "duration_ms", ceil(col("duration_ms") * row_fraction)
    )


def _output_group_id(outputs: Collection[str]) -> str:
    """Hash the output names. Groups split from one reader share a writer ID, so each needs its own commit signature."""
    return hashlib.sha256(" ".join(sorted(outputs)).encode()).hexdigest()
