"""Deduplicate an at-least-once stream into a feed that contains each change exactly once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rowtide.functions.changes import is_valid
from rowtide.operators.merging import changed_row_columns
from rowtide.storage import Location
from rowtide.streaming.runner import Pace
from rowtide.tables import Table, schema_ddl

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class DeduplicatedFeed:
    """A table's changes, deduplicated by operation, LSN and row, and appended by Spark's file sink when first seen.

    Duplicates can arrive arbitrarily late, so there is no watermark and the state grows with
    the feed. It is kept in Spark's RocksDB state store, where each change costs one lookup
    regardless of its lateness or the size of the history.
    """

    def __init__(self, location: Location, table: Table) -> None:
        self._location = location
        self._table = table

    def read(self) -> DataFrame:
        schema = schema_ddl(
            {"cdc_op": "string", "src_lsn": "bigint", **self._table.columns}
        )
        return self._location.spark.read.schema(schema).parquet(self._location.path)

    def start(
        self, events: DataFrame, checkpoint: Location, pace: Pace
    ) -> StreamingQuery:
        """Start the streaming query that deduplicates valid events and appends them to the feed."""
        changes = (
            events.where(is_valid())
            .select("cdc_op", "src_lsn", *changed_row_columns(self._table))
            .dropDuplicates()
        )
        writer = changes.writeStream.option(
            "checkpointLocation", checkpoint.path
        ).trigger(**pace.trigger)
        conf = events.sparkSession.conf
        previous_provider = conf.get(_STATE_STORE_SETTING)
        conf.set(_STATE_STORE_SETTING, _ROCKSDB_PROVIDER)
        try:
            return writer.start(self._location.path, "parquet")
        finally:
            conf.set(_STATE_STORE_SETTING, previous_provider)
