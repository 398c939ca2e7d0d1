"""A table replica with soft deletes: deleted rows are retained and flagged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, max_by, struct, when

from rowtide.functions.changes import change_order, is_delete, is_valid
from rowtide.operators.merging import changed_row_columns
from rowtide.sinks.batches import BatchId
from rowtide.sinks.keyed_table import KeyedTable
from rowtide.storage import Location, empty_dataframe
from rowtide.tables import Table, schema_ddl

_FLAG_COLUMNS = {"is_deleted": "boolean", "_cdc_op": "string", "_cdc_lsn": "bigint"}


class SoftDeleteTable:
    """Stores every key seen, with its last known values and whether its latest change was a delete.

    A delete event contains little more than its key, so the values and the flag can come from different
    changes. The change order of each is tracked separately, and a late-arriving change may replace either.
    """

    def __init__(self, location: Location, table: Table) -> None:
        self._table = table
        self._store = KeyedTable(location, self._combine)

    def read(self) -> DataFrame:
        columns = {**self._table.columns, **_FLAG_COLUMNS}
        if not self._store.exists():
            return empty_dataframe(self._store.location.spark, schema_ddl(columns))
        return self._store.read().select(*columns)

    def write(self, events: DataFrame, batch: BatchId) -> None:
        """Merge the valid changes of one batch."""
        changes = events.where(is_valid()).select(
            *changed_row_columns(self._table),
            when(~is_delete(), change_order()).alias("_cdc_values_order"),
            is_delete().alias("is_deleted"),
            col("cdc_op").alias("_cdc_op"),
            col("src_lsn").alias("_cdc_lsn"),
            change_order().alias("_cdc_order"),
        )
        if not changes.isEmpty():
            self._store.write(changes, batch)

    def _combine(self, df: DataFrame) -> DataFrame:
        latest = df.groupBy(*self._table.keys).agg(
            max_by(
                struct(*self._table.value_columns, "_cdc_values_order"),
                "_cdc_values_order",
            ).alias("_values"),
            max_by(struct(*_FLAG_COLUMNS, "_cdc_order"), "_cdc_order").alias("_flags"),
        )
        return latest.select(*self._table.keys, "_values.*", "_flags.*")
