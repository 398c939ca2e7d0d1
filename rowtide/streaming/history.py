"""SCD Type 2 history of selected table columns, with support for late-arriving changes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, isnull, lit, when

from rowtide.functions.changes import is_valid
from rowtide.functions.columns import struct_field_paths
from rowtide.operators.history import SORT_KEY_TYPE, tracked_values, collapse_value_runs
from rowtide.operators.joins import lookup_join
from rowtide.operators.key_ranges import KeyRanges
from rowtide.operators.merging import keep_latest
from rowtide.sinks.batches import BatchId
from rowtide.sinks.keyed_table import KeyedTable
from rowtide.storage import Location, empty_dataframe, materialize
from rowtide.tables import Table, schema_ddl, struct_ddl


class ColumnHistory:
    """Maintains the validity periods of the tracked column values for each key.

    A late change can split a period at any point, so the tracked values of all changes are logged.
    For each key in a batch, periods are recomputed starting from the one containing its earliest
    change, so a hot key whose changes arrive in order has only its last period rewritten.
    Additional changes never reduce the period count, so rows are simply upserted by key and run number.

    Both tables are sorted by key and change order. A batch reads only the data pages for its keys, each
    from that key's earliest change onward, so one late change does not widen the scan for other keys.
    """

    def __init__(
        self, location: Location, table: Table, columns: Sequence[str]
    ) -> None:
        self._keys = list(table.keys)
        self._columns = list(columns)
        value_type = struct_ddl({name: table.columns[name] for name in columns})
        self._logged = schema_ddl(
            {**table.key_columns, "_place": SORT_KEY_TYPE, "_value": value_type}
        )
        self._log = KeyedTable(
            location / "values", lambda df: df.distinct(), order=[*self._keys, "_place"]
        )
        self._runs = KeyedTable(
            location / "periods", self._newest, order=[*self._keys, "_run"]
        )

    def read(self) -> DataFrame:
        """Return one row per key and ``period``, with the tracked values and the LSN range in which they are valid."""
        empty_df = empty_dataframe(self._log.location.spark, self._logged)
        runs = (
            self._runs.read()
            if self._runs.exists()
            else collapse_value_runs(empty_df, self._keys)
        )
        return runs.where(isnotnull("_value")).select(
            *self._keys,
            col("_version").alias("period"),
            *struct_field_paths("_value", self._columns),
            col("_place.order.lsn").alias("valid_from_lsn"),
            col("_until.order.lsn").alias("valid_to_lsn"),
            isnull("_until").alias("is_current"),
        )

    def write(self, events: DataFrame, batch: BatchId) -> None:
        """Merge the valid changes of one batch into the history."""
        if self._runs.has(batch):
            return
        values = tracked_values(events.where(is_valid()), self._keys, self._columns)
        if not self._runs.exists():
            self._log.write(values, batch)
            self._store(collapse_value_runs(self._log.read(), self._keys), batch)
            return
        values = materialize(values)
        if not values.isEmpty():
            self._log.write(values, batch)
            self._store(self._corrected_runs(values), batch)

    def _corrected_runs(self, values: DataFrame) -> DataFrame:
        lower_bounds = materialize(
            values.groupBy(*self._keys).agg(F.min("_place").alias("_since"))
        )
        key_ranges = KeyRanges(
            lower_bounds,
            self._keys[0],
            when(col("_since.order.is_streamed"), col("_since.order.lsn")),
        )
        logged_values = self._log.read_uncombined().where(
            key_ranges.may_hold(col("_place.order.lsn"))
        )
        runs = self._runs.read_uncombined().where(
            key_ranges.may_hold(col("_until.order.lsn"))
        )
        log_tail = (
            lookup_join(logged_values, lower_bounds, self._keys, "inner")
            .where("_place >= _since")
            .drop("_since")
        )
        stored_runs = self._newest(lookup_join(runs, lower_bounds, self._keys, "inner"))
        return collapse_value_runs(
            log_tail,
            self._keys,
            keep_latest(stored_runs.where("_place < _since"), self._keys, "_run"),
        )

    def _newest(self, runs: DataFrame) -> DataFrame:
        return keep_latest(runs, [*self._keys, "_run"], "_write")

    def _store(self, runs: DataFrame, batch: BatchId) -> None:
        self._runs.write(
            runs.withColumn("_write", lit(self._runs.version() + 1).cast("long")), batch
        )
