"""Deduplicate changes by key and merge them into a target table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, max_by, struct, when
from pyspark.sql.types import (
    ByteType,
    IntegerType,
    LongType,
    ShortType,
    StructField,
    StructType,
)

from rowtide.functions.changes import change_order, is_delete, is_valid, log_order
from rowtide.functions.columns import struct_field_paths
from rowtide.tables import Table

# Maps each audit column of a current-state table to its source event column.
AUDIT_COLUMNS = {
    "_cdc_event_time": "event_time",
    "_cdc_op": "cdc_op",
    "_cdc_lsn": "src_lsn",
    "_cdc_processed_at": "processed_at",
}

_INTEGER_TYPES = [ByteType(), ShortType(), IntegerType(), LongType()]


class SchemaChangeError(ValueError):
    """Raised when an incoming column type is incompatible with the stored type."""


def keep_latest(df: DataFrame, keys: Sequence[str], order: Column | str) -> DataFrame:
    """Return the row with the greatest ``order`` for each key.

    Partial aggregation reduces each task's rows before the shuffle, so a hot key
    costs only one shuffled row per task.
    """
    value_struct = struct(*(name for name in df.columns if name not in keys))
    latest = df.groupBy(*keys).agg(max_by(value_struct, order).alias("_latest"))
    return latest.select(
        *(name if name in keys else f"_latest.{name}" for name in df.columns)
    )


def get_latest_changes(
    changes: DataFrame, keys: Sequence[str], *columns: Column | str
) -> DataFrame:
    """Return the latest valid change per table and key, including deletes.

    The result has ``table_name``, the key columns, ``cdc_op``, ``src_lsn`` and any additional
    ``columns``. Unused columns are pruned before the shuffle.
    """
    projected = changes.select(
        "table_name",
        *struct_field_paths("image", keys),
        "cdc_op",
        "src_lsn",
        "offset",
        "partition",
        *columns,
    )
    return keep_latest(projected, [*keys, "table_name"], change_order()).drop(
        "offset", "partition"
    )


def get_live_rows(
    changes: DataFrame, keys: Sequence[str], *columns: Column | str
) -> DataFrame:
    """Like :func:`get_latest_changes`, but exclude keys whose latest change is a delete."""
    return get_latest_changes(changes, keys, *columns).where(~is_delete())


def changed_row_columns(table: Table) -> list[Column]:
    """Return a select list for a valid change's resulting row: its after image, or only its key for a delete.

    The casts restore the declared types, since columns whose types conflict across tables parsed together are strings.
    """
    image, is_upsert = col("image"), ~is_delete()
    values = {
        name: image[name].cast(data_type) for name, data_type in table.columns.items()
    }
    return [
        (value if name in table.keys else when(is_upsert, value)).alias(name)
        for name, value in values.items()
    ]


def audit_columns() -> list[Column]:
    """Return a select list that maps event columns to audit columns."""
    return [col(source).alias(name) for name, source in AUDIT_COLUMNS.items()]


def get_upsert_rows(events: DataFrame, table: Table) -> DataFrame:
    """Return the upsert row with the highest log position for each key, with audit columns."""
    upserts = events.where(is_valid() & ~is_delete()).select(
        *struct_field_paths("after", table.columns),
        *audit_columns(),
        log_order().alias("_cdc_order"),
    )
    return keep_latest(upserts, table.keys, "_cdc_order").drop("_cdc_order")


def get_deleted_keys(events: DataFrame, table: Table) -> DataFrame:
    """Return the distinct keys of valid delete events."""
    return (
        events.where(is_valid() & is_delete())
        .select(*struct_field_paths("before", table.keys))
        .distinct()
    )


def filter_by_keys(target: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the target rows whose key is in ``keys``."""
    return target.join(keys, keys.columns, "left_semi").select(*target.columns)


def remove_keys(target: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the target rows whose key is not in ``keys``. The anti join scales to any number of keys."""
    return target.join(keys, keys.columns, "left_anti").select(*target.columns)


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace matched rows in full and insert unmatched rows, without comparing log positions.

    ``source`` must be unique by key. Columns missing from either side are filled with nulls.
    """
    schema = widen_schema(target.schema, source.schema)
    return (
        remove_keys(target, source.select(*keys))
        .unionByName(source, allowMissingColumns=True)
        .to(schema)
    )


def widen_schema(stored: StructType, incoming: StructType) -> StructType:
    """Merge two schemas, appending new columns to the stored ones. Integer widening is the only allowed type change."""
    types = {field.name: field.dataType for field in stored.toNullable()}
    for field in incoming.toNullable():
        old = types.setdefault(field.name, field.dataType)
        new = field.dataType
        if old in _INTEGER_TYPES and new in _INTEGER_TYPES:
            types[field.name] = max(old, new, key=_INTEGER_TYPES.index)
        elif old.simpleString() != new.simpleString():
            raise SchemaChangeError(
                f"{field.name} is stored as {old.simpleString()}, not as {new.simpleString()}"
            )
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )
