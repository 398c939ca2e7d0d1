"""Enrich change events with the state of other tables as of each event's arrival time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from rowtide.concurrency import run_concurrently
from rowtide.functions.changes import change_order, is_delete, is_valid
from rowtide.functions.columns import struct_field_paths
from rowtide.operators.joins import as_of_join
from rowtide.operators.merging import changed_row_columns
from rowtide.operators.sequences import max_before
from rowtide.operators.stacking import union_tables
from rowtide.sinks.append_log import AppendLog
from rowtide.sinks.batches import BatchId
from rowtide.sinks.state import MERGED_EVENT_COLUMNS, StateTable
from rowtide.storage import Location, materialize_by
from rowtide.tables import Table

_CHANGE_COLUMNS = {
    "partition": "int",
    "offset": "bigint",
    "kafka_ts": "timestamp",
    "cdc_op": "string",
    "src_lsn": "bigint",
}


@dataclass(frozen=True)
class Lookup:
    """A lookup into ``state`` with ``column`` as the join key; ``fields`` maps output names to state columns."""

    column: str
    state: StateTable
    fields: Mapping[str, str]

    @property
    def types(self) -> dict[str, str]:
        return {
            name: self.state.table.columns[source]
            for name, source in self.fields.items()
        }

    def attach(
        self, changes: DataFrame, keys_df: DataFrame, lookup_events: DataFrame
    ) -> DataFrame:
        """Add the lookup fields as of each change's ``kafka_ts``. ``keys_df`` is a cheap source of the same join keys.

        A lookup row's versions come from the stored state and this batch's ``lookup_events``. Among the
        versions that have arrived by a given time, the latest in change order is used.
        """
        table, (key,) = self.state.table, self.state.table.keys
        stored_df = self.state.read_stored(
            matching=keys_df.select(col(self.column).alias(key)).distinct()
        )
        incoming_df = lookup_events.select(
            *changed_row_columns(table),
            change_order().alias("_cdc_order"),
            is_delete().alias("_cdc_deleted"),
            col("kafka_ts").alias("_cdc_arrival"),
        )
        lookup_row = struct(
            *(col(source).alias(name) for name, source in self.fields.items())
        )
        versions_df = union_tables([stored_df, incoming_df]).select(
            col(key).alias(self.column),
            col("_cdc_arrival").alias("kafka_ts"),
            struct(
                "_cdc_order", when(~col("_cdc_deleted"), lookup_row).alias("row")
            ).alias("_version"),
        )
        joined_df = as_of_join(
            changes, versions_df, [self.column], "kafka_ts", "_version", pick=max_before
        )
        return joined_df.select(
            *changes.columns, *struct_field_paths("_version.row", self.fields)
        )


class EnrichedChanges(AppendLog):
    """A log of one table's valid changes, enriched with lookup fields that are null if no active row matches.

    The state tables are re-read for every batch, filtered to the keys that the batch references. If the
    stream also includes the lookup tables, each change sees exactly the lookup changes that arrived at or
    before it, even within the same batch. Otherwise, a separate ingestion job can keep them up to date.
    """

    def __init__(
        self, location: Location, table: Table, lookups: Sequence[Lookup]
    ) -> None:
        lookup_types = {
            name: dtype for lookup in lookups for name, dtype in lookup.types.items()
        }
        super().__init__(
            location,
            {**_CHANGE_COLUMNS, **table.columns, **lookup_types},
            identity=["partition", "offset"],
        )
        self._table = table
        self._lookups = lookups
        self._states = {lookup.state.table.name: lookup.state for lookup in lookups}

    def write(self, events: DataFrame, batch_id: BatchId) -> None:
        """Enrich and append the valid changes of one batch. State tables are updated last to keep replays safe."""
        valid_df = events.where(is_valid()).select(
            "table_name", *dict.fromkeys([*_CHANGE_COLUMNS, *MERGED_EVENT_COLUMNS])
        )
        by_table = materialize_by(
            valid_df, "table_name", [self._table.name, *self._states]
        )
        enriched_df = changes = by_table[self._table.name].select(
            *_CHANGE_COLUMNS, *struct_field_paths("image", self._table.columns)
        )
        for lookup in self._lookups:
            enriched_df = lookup.attach(
                enriched_df, changes, by_table[lookup.state.table.name]
            )
        self.append(enriched_df, batch_id)
        merge_tasks = (
            partial(state.merge, by_table[name], batch_id)
            for name, state in self._states.items()
        )
        run_concurrently(events.sparkSession, *merge_tasks)
