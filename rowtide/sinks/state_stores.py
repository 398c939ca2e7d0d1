"""Storage backends for state tables: plain Parquet folders, or a table format that supports ``MERGE INTO``.

Both deduplicate by key, keeping the row with the highest ``_cdc_order``.
"""

from __future__ import annotations

import json
import operator
from collections.abc import Sequence
from functools import partial, reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, unix_micros
from pyspark.sql.types import StructType

from rowtide.operators.key_ranges import KeyRanges
from rowtide.operators.merging import (
    keep_latest,
    remove_keys,
    widen_schema,
    filter_by_keys,
)
from rowtide.operators.skew import can_broadcast
from rowtide.sinks.batches import CHUNK_COLUMN, BatchId, CommitCallback
from rowtide.sinks.catalog import create_table, qualified_name, quoted
from rowtide.sinks.keyed_table import KeyedTable, TablePart
from rowtide.storage import Location, ManagedFolder, writer_with_success_marker

_KEYS_FILE = "_keys.json"


class StateStore(Protocol):
    def exists(self) -> bool:
        """Return whether anything has been written."""

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Return all rows, or only those whose keys are in ``matching``."""

    def write(
        self, rows: DataFrame, batch_id: BatchId | None = None, unique: bool = False
    ) -> None:
        """Upsert rows in one commit, adding any new columns. Set ``unique`` if they are already deduplicated by key."""

    def rewrite(self, predicate: str = "true") -> None:
        """Keep only the rows that satisfy a SQL predicate."""

    def as_sql(self) -> str:
        """Return a SQL query equivalent to :meth:`read`."""

    def export(self, rows: DataFrame) -> None:
        """Export rows derived from the table as plain files, unless other engines can read the store directly."""

    def exported(self) -> Location | None:
        """Return the export folder, or None if there is none or a later write has made it stale."""

    def remove_replaced(self) -> None:
        """Immediately delete the folders written and superseded by this run."""

    def stale_folders(self) -> list[str]:
        """List the folders that are no longer read and are left for the table owner to clean up."""


def merge_precedence() -> Column:
    """Rank rows by change order. Ties go to the earliest processed duplicate, so replays are idempotent."""
    return struct("_cdc_order", -unix_micros("_cdc_processed_at"))


def latest_rows(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return keep_latest(rows, keys, merge_precedence())


class ParquetStore(KeyedTable):
    """A state store backed by plain Parquet, with no dependencies beyond Spark.

    As long as the keys in the delta folders are small enough to broadcast, a read shuffles only the
    rows for those keys. The remaining base rows bypass the shuffle.
    """

    def __init__(self, location: Location, keys: Sequence[str]) -> None:
        super().__init__(location, partial(latest_rows, keys=keys), order=keys)
        self._keys = keys
        self._own_exports: list[Location] = []

    @classmethod
    def at(cls, location: Location) -> ParquetStore:
        """Open an existing table by location, reading its key columns from the metadata file."""
        return cls(location, json.loads((location / _KEYS_FILE).read_text()))

    def write(
        self, rows: DataFrame, batch_id: BatchId | None = None, unique: bool = False
    ) -> None:
        self._note_keys()
        super().write(rows, batch_id, unique)

    def draft(self, rows: DataFrame) -> CommitCallback:
        self._note_keys()
        return super().draft(latest_rows(rows, [CHUNK_COLUMN, *self._keys]))

    def export(self, rows: DataFrame) -> None:
        self._retire(self._own_exports)
        self._own_exports = [ManagedFolder(self.location, f"live{self.version()}")]
        writer_with_success_marker(rows).parquet(self._own_exports[0].path)

    def exported(self) -> Location | None:
        folders = (
            self.location / name
            for name in self.location.names(f"live{self.version()}-*")
        )
        return next((folder for folder in folders if folder.is_complete()), None)

    def remove_replaced(self) -> None:
        self._retire([] if self.exported() else self._own_exports, at_once=True)

    def stale_folders(self) -> list[str]:
        current = self.exported()
        export_paths = (
            (self.location / name).path for name in self.location.names("live*")
        )
        return [
            *super().stale_folders(),
            *(path for path in export_paths if not current or path != current.path),
        ]

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the latest row per key. Key lookups skip non-matching Parquet pages and filter before any shuffle."""
        parts = self._existing_parts()
        if matching is not None:
            df = self._scan(parts, parts[-1].schema)
            if any(map(self._is_large, parts)):
                df = df.where(KeyRanges(matching, self._keys[0]).may_hold())
            return (
                filter_by_keys(df, matching)
                if len(parts) == 1
                else self._combine(filter_by_keys(df, matching))
            )
        changed_keys = self._few_changed_keys(parts)
        if changed_keys is None:
            return super().read()
        base_df = self._scan(parts[:1], parts[-1].schema)
        full_df = self._scan(parts, parts[-1].schema)
        return remove_keys(base_df, changed_keys).unionByName(
            self._combine(filter_by_keys(full_df, changed_keys))
        )

    def as_sql(self) -> str:
        parts = self.parts()
        columns = parts[-1].schema.names
        keys = ", ".join(map(quoted, self._keys))

        def select_from(part: TablePart) -> str:
            exprs = (
                quoted(name) if name in part.schema.names else f"NULL AS {quoted(name)}"
                for name in columns
            )
            return (
                f"SELECT {', '.join(exprs)} FROM parquet.{quoted(part.location.path)}"
            )

        base_sql = select_from(parts[0])
        delta_sql = " UNION ALL ".join(map(select_from, parts[1:]))

        def merge_deltas(query: str) -> str:
            row_number = f"row_number() OVER (PARTITION BY {keys} ORDER BY _cdc_order DESC, _cdc_processed_at)"
            ranked_sql = f"SELECT *, {row_number} AS _cdc_age FROM ({query} UNION ALL {delta_sql})"
            return f"SELECT * EXCEPT (_cdc_age) FROM ({ranked_sql}) WHERE _cdc_age = 1"

        def filter_base(how: str) -> str:
            return f"SELECT {', '.join(map(quoted, columns))} FROM ({base_sql}) {how} JOIN ({delta_sql}) USING ({keys})"

        if not delta_sql:
            return base_sql
        if self._few_changed_keys(parts) is None:
            return merge_deltas(base_sql)
        return f"{filter_base('LEFT ANTI')} UNION ALL {merge_deltas(filter_base('LEFT SEMI'))}"

    def _note_keys(self) -> None:
        if not (self.location / _KEYS_FILE).exists():
            (self.location / _KEYS_FILE).create_text(json.dumps(list(self._keys)))

    def _few_changed_keys(self, parts: list[TablePart]) -> DataFrame | None:
        """Return the keys in the delta folders, or None if there are no deltas or the keys cannot be broadcast."""
        if len(parts) < 2:
            return None
        changed_keys = self._scan(parts[1:], parts[-1].schema).select(*self._keys)
        return changed_keys if can_broadcast(changed_keys) else None


class MergeStore:
    """A state store backed by the catalog table ``<database>.<name>``, in a format such as Delta Lake or Iceberg.

    The session must be configured for the format and use a persistent catalog. Batch IDs are not
    tracked, since no row of a replayed batch is newer than the stored one.
    """

    def __init__(
        self,
        location: Location,
        keys: Sequence[str],
        table_format: str,
        database: str,
        name: str,
    ) -> None:
        self._location = location
        self._spark = location.spark
        self._keys = keys
        self._format = table_format
        self._database = database
        self._table = name
        self._name = qualified_name(database, name)

    def exists(self) -> bool:
        return self._spark.catalog.tableExists(self._name)

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        df = self._spark.table(self._name)
        return df if matching is None else filter_by_keys(df, matching)

    def write(
        self, rows: DataFrame, batch_id: BatchId | None = None, unique: bool = False
    ) -> None:
        def get_column_pair(column: str) -> tuple[Column, Column]:
            return col(f"incoming.{column}"), col(f"{quoted(self._table)}.{column}")

        latest_df = rows if unique else latest_rows(rows, self._keys)
        source_df = latest_df.to(self._make_room_for(rows.schema)).alias("incoming")
        keys_match = reduce(
            operator.and_, (operator.eq(*get_column_pair(key)) for key in self._keys)
        )
        is_newer = operator.gt(*get_column_pair("_cdc_order"))
        source_df.mergeInto(self._name, keys_match).whenMatched(
            is_newer
        ).updateAll().whenNotMatched().insertAll().merge()

    def rewrite(self, predicate: str = "true") -> None:
        self._spark.sql(f"DELETE FROM {self._name} WHERE NOT ({predicate})")

    def as_sql(self) -> str:
        return f"SELECT * FROM {self._name}"

    def export(self, rows: DataFrame) -> None:
        """No-op: other engines can read the table format directly."""

    def exported(self) -> Location | None:
        return None

    def remove_replaced(self) -> None:
        """No-op: cleanup is left to the table format's own maintenance."""

    def stale_folders(self) -> list[str]:
        return []

    def _make_room_for(self, source_schema: StructType) -> StructType:
        """Create the table or evolve its schema to fit the incoming rows, and return the resulting schema."""
        if not self.exists():
            create_table(
                self._location,
                self._database,
                self._table,
                source_schema.toNullable().toDDL(),
                self._format,
            )
        target_schema = self.read().schema
        merged_schema = widen_schema(target_schema, source_schema)
        for field in merged_schema:
            column = quoted(field.name)
            dtype = field.dataType.simpleString()
            if field.name not in target_schema.names:
                self._spark.sql(f"ALTER TABLE {self._name} ADD COLUMN {column} {dtype}")
            elif dtype != target_schema[field.name].dataType.simpleString():
                self._spark.sql(
                    f"ALTER TABLE {self._name} ALTER COLUMN {column} TYPE {dtype}"
                )
        return merged_schema
