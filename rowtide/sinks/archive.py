"""The audit archive: every change message for a table, partitioned by event date."""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, day, make_date, month, year

from rowtide.functions.changes import operation_label
from rowtide.functions.times import utc_date
from rowtide.operators.parsing import DECODED_COLUMNS, parse_values
from rowtide.operators.positions import POSITION_COLUMNS
from rowtide.operators.skew import salt_column
from rowtide.sinks.append_log import AppendLog
from rowtide.sinks.batches import CHUNK_COLUMN, BatchId, CommitCallback
from rowtide.storage import Location
from rowtide.tables import Table

DATE_PARTITIONS = ("year", "month", "day")
ARCHIVE_COLUMNS = {
    **DECODED_COLUMNS,
    "is_tombstone": "boolean",
    "cdc_op": "string",
    "cdc_ts_ms": "bigint",
    "src_db": "string",
    "src_table": "string",
    "src_lsn": "bigint",
    "src_tx_id": "bigint",
    "tx_id": "string",
    "event_time": "timestamp",
    "op_label": "string",
    "processed_at": "timestamp",
    **dict.fromkeys(DATE_PARTITIONS, "int"),
}

_SALTS_PER_DATE = 8


def event_date() -> Column:
    """Build an archived row's event date from its partition columns."""
    return make_date(*DATE_PARTITIONS)


class Archive(AppendLog):
    """A log of all of a table's messages, valid or invalid, excluding tombstones.

    Row images are not stored separately: they remain in ``raw_value``, along with any columns
    that were undeclared at ingestion time. Messages without a usable capture time go to the
    null date partition.
    """

    def __init__(
        self,
        location: Location,
        data_format: str = "parquet",
        catalog_name: str | None = None,
    ) -> None:
        super().__init__(
            location,
            ARCHIVE_COLUMNS,
            data_format,
            DATE_PARTITIONS,
            POSITION_COLUMNS,
            catalog_name,
        )

    def write(self, events: DataFrame, batch: BatchId) -> None:
        """Archive one batch of events.

        Late-arriving changes put nearly every date in every task, so writing without a shuffle would
        produce a file per task and date. Instead, each date is salted into a few buckets, and Spark's
        rebalance splits skewed partitions and coalesces small ones.
        """
        self.append(
            self._dated(events).hint("rebalance", *DATE_PARTITIONS, "_salt"), batch
        )

    def draft(self, events: DataFrame) -> CommitCallback:
        """Like :meth:`write`, but stage all chunks of a batch and return a callback that commits one chunk."""
        return self.draft_appends(
            self._dated(events).hint("rebalance", CHUNK_COLUMN, *DATE_PARTITIONS)
        )

    def read_dates(self, start_date: date, end_date: date) -> DataFrame:
        """Read the rows in an inclusive date range, pruning all other partitions."""
        return self.read().where(event_date().between(start_date, end_date))

    def events(self, table: Table) -> DataFrame:
        """Reparse the archived messages using the table's current schema."""
        return parse_values(self.read().select(*DECODED_COLUMNS), [table])

    def _dated(self, events: DataFrame) -> DataFrame:
        return events.where("NOT is_tombstone").withColumns(self._derived_columns)

    @cached_property
    def _derived_columns(self) -> dict[str, Column]:
        event_date = utc_date("event_time")
        return {
            "op_label": operation_label(col("cdc_op")),
            "year": year(event_date),
            "month": month(event_date),
            "day": day(event_date),
            "_salt": salt_column(["partition"], _SALTS_PER_DATE),
        }
