"""The current state of a source table: the latest row for every key that has not been deleted."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count_if,
    first,
    isnotnull,
    lit,
    max_by,
    struct,
    when,
)

from rowtide.functions.changes import (
    CHANGE_ORDER_TYPE,
    SNAPSHOT_READ,
    change_order,
    is_delete,
    is_valid,
    max_change_order_at,
)
from rowtide.operators.merging import AUDIT_COLUMNS, audit_columns, changed_row_columns
from rowtide.sinks.batches import CHUNK_COLUMN, BatchId, CommitCallback
from rowtide.sinks.catalog import quoted, register_table, register_view
from rowtide.sinks.state_stores import (
    MergeStore,
    ParquetStore,
    StateStore,
    latest_rows,
    merge_precedence,
)
from rowtide.storage import Location, empty_dataframe
from rowtide.tables import Table, schema_ddl

AUDIT_TYPES = {
    "_cdc_event_time": "timestamp",
    "_cdc_op": "string",
    "_cdc_lsn": "bigint",
    "_cdc_processed_at": "timestamp",
}
_METADATA_COLUMNS = {
    **AUDIT_TYPES,
    "_cdc_order": CHANGE_ORDER_TYPE,
    "_cdc_deleted": "boolean",
}

# The only event columns that a merge reads.
MERGED_EVENT_COLUMNS = (
    "failure_reason",
    "image",
    "partition",
    "offset",
    *AUDIT_COLUMNS.values(),
)


def read_state(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet state table's active rows by path, as the catalog exposes them, without a table definition."""
    stored_df = ParquetStore.at(Location(spark, path)).read()
    data_columns = (name for name in stored_df.columns if name not in _METADATA_COLUMNS)
    return stored_df.where("NOT _cdc_deleted").select(*data_columns, *AUDIT_TYPES)


class StateTable:
    """A current-state table whose content does not depend on batch boundaries, arrival order or redelivery.

    Every row stores the change order of the event that wrote it, and a delete leaves a hidden,
    key-only tombstone. A late-arriving older change therefore cannot overwrite or restore a row.
    """

    def __init__(
        self,
        location: Location,
        table: Table,
        database: str | None = None,
        table_format: str = "parquet",
    ) -> None:
        """If ``database`` is set, the view ``<database>.<table>`` is refreshed after every write.

        Any ``table_format`` other than Parquet must support ``MERGE INTO``, and stores the rows in
        ``<database>.<table>_stored``.
        """
        self.table = table
        self._spark = location.spark
        self._database = database
        self._store: StateStore
        if table_format == "parquet":
            self._store = ParquetStore(location, table.keys)
        elif database:
            self._store = MergeStore(
                location, table.keys, table_format, database, f"{table.name}_stored"
            )
        else:
            raise ValueError(
                f"a state table in the format {table_format!r} needs a database"
            )

    def exists(self) -> bool:
        return self._store.exists()

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the active rows with their audit columns, optionally filtered to the keys in ``matching``."""
        stored_df = self.read_stored(matching)
        return stored_df.where("NOT _cdc_deleted").selectExpr(
            *self._visible(stored_df.columns)
        )

    def read_stored(self, matching: DataFrame | None = None) -> DataFrame:
        """Return the rows as stored, including tombstones (``_cdc_deleted``) and each row's ``_cdc_order``."""
        if self.exists():
            return self._store.read(matching)
        return empty_dataframe(
            self._spark, schema_ddl({**self.table.columns, **_METADATA_COLUMNS})
        )

    def merge(self, events: DataFrame, batch_id: BatchId | None = None) -> None:
        """Merge any valid change events in a single commit. The first non-empty merge creates the table."""
        self._apply(self._stored_form(events), batch_id, unique=False)

    @property
    def can_draft(self) -> bool:
        """Whether writes can be staged. Table formats write and commit in one step, so only Parquet supports this."""
        return isinstance(self._store, ParquetStore)

    def draft(self, events: DataFrame) -> CommitCallback:
        """Stage a :meth:`merge` for all chunks of a batch. The catalog exposes them after the next :meth:`fold`."""
        return self._store.draft(
            events.where(is_valid()).select(*self._stored_columns, CHUNK_COLUMN)
        )

    def fold(self) -> None:
        """Compact the folders added by staged chunks, and point the catalog entry at the result."""
        self._store.fold()
        self.register()

    def prepare(self, events: DataFrame) -> DataFrame:
        """Return each key's latest valid change in stored form, for :meth:`effect_of` and :meth:`merge_prepared`."""
        return latest_rows(self._stored_form(events), self.table.keys)

    def merge_prepared(
        self, changes: DataFrame, batch_id: BatchId | None = None
    ) -> None:
        """Like :meth:`merge`, for changes already deduplicated by :meth:`prepare`."""
        self._apply(changes, batch_id, unique=True)

    def effect_of(self, changes: DataFrame) -> DataFrame:
        """Return the signed row deltas that merging the prepared changes would produce.

        Active rows for the affected keys have a ``_cdc_sign`` of -1 before the merge and 1 after it.
        """
        active_row = when(~col("_cdc_deleted"), struct(*self.table.columns))
        stored_df = self.read_stored(
            matching=changes.select(*self.table.keys)
        ).withColumn("_cdc_is_stored", lit(True))
        old_row = first(when(col("_cdc_is_stored"), active_row), ignorenulls=True)
        before_after_df = (
            stored_df.unionByName(changes, allowMissingColumns=True)
            .groupBy(*self.table.keys)
            .agg(
                old_row.alias("_cdc_old"),
                max_by(active_row, merge_precedence()).alias("_cdc_new"),
            )
        )
        deltas_df = before_after_df.selectExpr(
            "stack(2, -1L, _cdc_old, 1L, _cdc_new) AS (_cdc_sign, _cdc_row)"
        )
        return deltas_df.where(isnotnull("_cdc_row")).select("_cdc_row.*", "_cdc_sign")

    def tally(self, changes: DataFrame) -> DataFrame:
        """Return one row counting the active rows that merging the prepared changes would insert, update and delete."""
        keys = list(self.table.keys)
        stored_df = self.read_stored(matching=changes.select(*keys))
        previous_df = stored_df.select(
            *keys, struct("_cdc_order", "_cdc_deleted").alias("_cdc_was")
        )
        newer_df = changes.join(previous_df, keys, "left").where(
            "_cdc_was IS NULL OR _cdc_order > _cdc_was._cdc_order"
        )
        was_active = col("_cdc_was._cdc_deleted").eqNullSafe(False)
        is_active = ~col("_cdc_deleted")
        return newer_df.select(
            count_if(~was_active & is_active).alias("n_inserted"),
            count_if(was_active & is_active).alias("n_updated"),
            count_if(was_active & ~is_active).alias("n_deleted"),
        )

    def adopt(self, df: DataFrame) -> None:
        """Import rows that are unique by key and have the audit columns, such as a table maintained by another job.

        Their offsets are unknown and treated as the maximum, so only a change with a higher LSN can replace them.
        """
        order = max_change_order_at(
            col("_cdc_lsn"), streamed=col("_cdc_op") != SNAPSHOT_READ
        )
        self._store.write(
            df.withColumns({"_cdc_order": order, "_cdc_deleted": lit(False)}),
            unique=True,
        )
        self.register()

    def compact(self, forget_deletes_below: int | None = None) -> None:
        """Compact a Parquet table into one folder and, in any format, optionally purge old tombstones.

        The active rows are also exported as plain files. Until the next merge, the catalog entry is a table
        over that export, which other SQL engines can read. An interrupted rewrite changes nothing.
        ``forget_deletes_below`` must be an LSN below which no change will be redelivered.
        """
        if forget_deletes_below is None:
            self._store.rewrite()
        else:
            self._store.rewrite(
                f"NOT _cdc_deleted OR _cdc_lsn IS NULL OR _cdc_lsn >= {forget_deletes_below:d}"
            )
        self._store.export(self.read())
        self.register()

    def remove_replaced(self) -> None:
        """Delete the folders written and superseded by this run, without waiting for their readers to finish."""
        self._store.remove_replaced()

    def stale_folders(self) -> list[str]:
        """List the folders holding older table versions, including deleted rows, that the table owner can remove."""
        return self._store.stale_folders()

    def register(self) -> None:
        """Point the catalog entry at the latest active rows."""
        if not self._database or not self.exists():
            return
        if export_location := self._store.exported():
            register_table(
                export_location,
                self._database,
                self.table.name,
                self.read().schema.toNullable().toDDL(),
            )
        else:
            columns = ", ".join(self._visible(self._store.read().columns))
            query = (
                f"SELECT {columns} FROM ({self._store.as_sql()}) WHERE NOT _cdc_deleted"
            )
            register_view(self._spark, self._database, self.table.name, query)

    def _apply(
        self, changes: DataFrame, batch_id: BatchId | None, unique: bool
    ) -> None:
        if not changes.isEmpty():
            self._store.write(changes, batch_id, unique)
            self.register()

    def _stored_form(self, events: DataFrame) -> DataFrame:
        return events.where(is_valid()).select(*self._stored_columns)

    @cached_property
    def _stored_columns(self) -> list[Column]:
        internal_columns = change_order().alias("_cdc_order"), is_delete().alias(
            "_cdc_deleted"
        )
        return [*changed_row_columns(self.table), *audit_columns(), *internal_columns]

    def _visible(self, stored_names: list[str]) -> list[str]:
        """Build the SQL select list exposed to readers. Columns declared after the last write read as null."""
        existing = [
            quoted(name) for name in stored_names if name not in _METADATA_COLUMNS
        ]
        declared = self.table.columns.items()
        missing = [
            f"CAST(NULL AS {dtype}) AS {quoted(name)}"
            for name, dtype in declared
            if name not in stored_names
        ]
        return [*existing, *missing, *AUDIT_TYPES]
