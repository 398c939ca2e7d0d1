"""Persistent log of per-batch merge metrics for a state table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from rowtide.concurrency import run_concurrently
from rowtide.operators.metrics import merge_counts
from rowtide.sinks.append_log import AppendLog
from rowtide.sinks.batches import BatchId
from rowtide.sinks.state import StateTable
from rowtide.storage import Location, materialize

_HELD = ("n_events", "n_upserts", "n_delete_keys")
_CHANGED = ("n_inserted", "n_updated", "n_deleted")
_METRIC_COLUMNS = ("batch_id", "piece", *_HELD, *_CHANGED, "n_live")


class MergeLog(AppendLog):
    """Merges batches into a state table, and logs each batch's input counts and affected row counts.

    A difference between the two indicates stale or duplicate changes. The metrics row is written before
    the state table is updated, so a replay either finds the row or recomputes the same values.
    """

    def __init__(self, location: Location, state: StateTable) -> None:
        super().__init__(location, dict.fromkeys(_METRIC_COLUMNS, "bigint"))
        self._state = state
        self._n_live: int | None = None

    def merge(self, events: DataFrame, batch: BatchId) -> None:
        """Log and merge one batch. Live rows are counted once per run, then tracked incrementally."""
        changes = materialize(self._state.prepare(events))
        n_live = None
        if not self.has(batch):
            input_counts_df = merge_counts(events, self._state.table.keys)
            affected_counts_df = self._state.tally(changes)
            input_counts, affected_counts = run_concurrently(
                events.sparkSession, input_counts_df.first, affected_counts_df.first
            )
            n_before = (
                self._state.read().count() if self._n_live is None else self._n_live
            )
            n_live = n_before + affected_counts.n_inserted - affected_counts.n_deleted
            metrics = zip(
                _METRIC_COLUMNS,
                (batch.number, batch.piece, *input_counts, *affected_counts, n_live),
                strict=True,
            )
            single_row_df = events.sparkSession.range(1, numPartitions=1)
            self.append(
                single_row_df.withColumns(
                    {name: lit(value).cast("long") for name, value in metrics}
                ),
                batch,
            )
        self._state.merge_prepared(changes, batch)
        self._n_live = n_live
