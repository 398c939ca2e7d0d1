"""The dead-letter log: messages that could not be applied, stored as human-readable JSON."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from rowtide.functions.changes import is_valid
from rowtide.operators.dead_letters import STILL_DEAD, revalidate_dead_letters
from rowtide.operators.parsing import DECODED_COLUMNS
from rowtide.operators.positions import POSITION_COLUMNS
from rowtide.sinks.append_log import AppendLog
from rowtide.sinks.batches import CHUNK_COLUMN, BatchId, CommitCallback
from rowtide.storage import Location, write_table
from rowtide.tables import Table

DEAD_LETTERS = "dlq"
DEAD_LETTER_COLUMNS = {
    **DECODED_COLUMNS,
    "failed_at": "timestamp",
    "failure_reason": "string",
}
NULL_OR_PARSE_ERROR = "null_value_or_parse_error"


class DeadLetterLog(AppendLog):
    """A log of rejected messages from all topics, stored in one folder.

    Tombstones and malformed values share the reason ``null_value_or_parse_error``; a null
    ``raw_value`` identifies a tombstone. All other events keep their own failure reason.
    """

    def __init__(self, location: Location) -> None:
        super().__init__(
            location, DEAD_LETTER_COLUMNS, "json", identity=POSITION_COLUMNS
        )

    def write(self, events: DataFrame, batch: BatchId, signature: str = "done") -> None:
        """Append a batch's invalid events, rebalancing them to avoid many small files."""
        self.append(_to_dead_letters(events).hint("rebalance"), batch, signature)

    def draft(self, events: DataFrame, signature: str = "done") -> CommitCallback:
        """Like :meth:`write`, but stage all chunks of a batch and return a callback that commits one chunk."""
        return self.draft_appends(
            _to_dead_letters(events).hint("rebalance", CHUNK_COLUMN), signature
        )


def _to_dead_letters(events: DataFrame) -> DataFrame:
    reason = when(
        col("is_tombstone") | col("is_malformed"), NULL_OR_PARSE_ERROR
    ).otherwise(col("failure_reason"))
    return events.where(~is_valid()).withColumns(
        {"failed_at": col("processed_at"), "failure_reason": reason}
    )


def replay(
    dead_letters: DataFrame, tables: Sequence[Table], target: Location
) -> tuple[DataFrame, DeadLetterLog]:
    """Revalidate dead letters, write two outputs under ``target`` and return both.

    ``recovered`` holds events that a state table can merge, each with its matching wire format as
    the ``outcome``. ``dlq`` is a new log of the remaining failures, with one record per message.
    """
    is_still_invalid = col("outcome") == STILL_DEAD
    remaining_log = DeadLetterLog(target / DEAD_LETTERS)
    revalidated_df = revalidate_dead_letters(dead_letters, tables).persist()
    try:
        recovered_df = write_table(
            revalidated_df.where(~is_still_invalid).select("outcome", "event.*"),
            target / "recovered",
        )
        remaining_log.create(revalidated_df.where(is_still_invalid).select("letter.*"))
    finally:
        revalidated_df.unpersist()
    return recovered_df, remaining_log
