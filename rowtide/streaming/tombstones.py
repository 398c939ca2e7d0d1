"""Match tombstones to their delete events. An unmatched tombstone indicates a row that was never deleted."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, struct, when

from rowtide.functions.changes import DELETE, is_delete, is_valid, has_null_key
from rowtide.functions.columns import struct_field_paths
from rowtide.functions.json_text import may_contain_code, parse_json_strict
from rowtide.operators.joins import lookup_join, recent_as_of_join
from rowtide.operators.merging import keep_latest
from rowtide.operators.parsing import parse_values
from rowtide.operators.positions import POSITION_COLUMNS
from rowtide.operators.routing import filter_subscribed_messages
from rowtide.sinks.batches import BatchId
from rowtide.sinks.keyed_table import KeyedTable
from rowtide.storage import Location, empty_dataframe, materialize
from rowtide.tables import Table, schema_ddl, get_common_keys, struct_ddl

_NON_KEY_COLUMNS = {
    "topic": "string",
    "partition": "int",
    "offset": "bigint",
    "is_tombstone": "boolean",
    "micros": "bigint",
    "src_lsn": "bigint",
}


class TombstoneMatches:
    """Matches each tombstone to the latest preceding delete with the same key and partition, within ``max_delay``.

    Either message may arrive in a later batch than the other, so both kinds are logged. Each batch
    recomputes matches only for its own keys and time range. Additional deletes can only improve a match,
    so the table keeps the match with the highest delete offset.
    """

    def __init__(
        self,
        location: Location,
        tables: Sequence[Table],
        max_delay: timedelta = timedelta(hours=1),
    ) -> None:
        self._tables = tables
        self._keys = get_common_keys(tables)
        self._key_columns = tables[0].key_columns
        self._same_row = [*self._keys, "topic", "partition"]
        self._max_delay = max_delay // timedelta(microseconds=1)
        self._log = KeyedTable(
            location / "removals", lambda df: df.distinct(), order=["micros"]
        )
        self._matches = KeyedTable(
            location / "matches",
            lambda df: keep_latest(df, POSITION_COLUMNS, struct("removal.offset")),
        )

    def read(self) -> DataFrame:
        """Return one row per tombstone, with its position and key, and the offset and LSN of any matching delete."""
        empty_df = empty_dataframe(
            self._log.location.spark,
            schema_ddl({**_NON_KEY_COLUMNS, **self._key_columns}),
        )
        matches = (
            self._matches.read() if self._matches.exists() else self._match(empty_df)
        )
        return matches.select(
            *POSITION_COLUMNS,
            *self._keys,
            isnotnull("removal").alias("matched"),
            col("removal.offset").alias("delete_offset"),
            col("removal.src_lsn").alias("delete_lsn"),
        )

    def write(self, messages: DataFrame, batch: BatchId) -> None:
        """Update the matches from one batch of raw messages."""
        if self._matches.has(batch):
            return
        removals = self._removals(messages)
        if not self._matches.exists():
            self._log.write(removals, batch)
            self._matches.write(self._match(self._log.read()), batch)
            return
        removals = materialize(removals)
        min_micros, max_micros = removals.select(
            F.min("micros"), F.max("micros")
        ).first()
        if min_micros is not None:
            self._log.write(removals, batch)
            in_time_range = col("micros").between(
                min_micros - self._max_delay, max_micros + self._max_delay
            )
            candidates = self._log.read_uncombined().where(in_time_range)
            batch_keys = removals.select(*self._same_row).distinct()
            affected_df = lookup_join(
                candidates, batch_keys, self._same_row, "left_semi"
            )
            null_key_df = removals.where(
                has_null_key(struct(*self._keys), self._keys)
            ).distinct()
            self._matches.write(
                self._match(affected_df.unionByName(null_key_df)), batch
            )

    def _removals(self, messages: DataFrame) -> DataFrame:
        """Extract tombstones and delete events, parsing only the values that may contain a delete."""
        raw_df = filter_subscribed_messages(messages, self._tables).selectExpr(
            *POSITION_COLUMNS,
            "unix_micros(timestamp) AS micros",
            "STRING(key) AS raw_key",
            "STRING(value) AS raw_value",
        )
        raw_value = col("raw_value")
        is_tombstone = col("is_tombstone")
        events = parse_values(
            raw_df.where(raw_value.isNull() | may_contain_code(raw_value, [DELETE])),
            self._tables,
        )
        message_key = parse_json_strict(
            col("raw_key"), struct_ddl({"payload": struct_ddl(self._key_columns)})
        )["payload"]
        row_key = when(is_tombstone, message_key).otherwise(
            struct(*struct_field_paths("before", self._keys))
        )
        removals = events.where(is_tombstone | (is_valid() & is_delete())).withColumn(
            "row_key", row_key
        )
        return removals.select(
            *_NON_KEY_COLUMNS, *struct_field_paths("row_key", self._keys)
        )

    def _match(self, removals: DataFrame) -> DataFrame:
        tombstones = removals.where("is_tombstone").drop("is_tombstone", "src_lsn")
        delete_position = struct("offset", "src_lsn").alias("removal")
        deletes = removals.where("NOT is_tombstone").select(
            *tombstones.columns, delete_position
        )
        return recent_as_of_join(
            tombstones,
            deletes,
            self._same_row,
            "offset",
            "removal",
            "micros",
            self._max_delay,
        )
