"""CDC publishing: convert table snapshots and decoded log records to keyed JSON messages.

A *captured change* has ``change_id`` (capture order), ``op``, ``ts_ms``, the ``before`` and ``after``
row images in database types, and the envelope's ``source`` and ``transaction`` blocks.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    current_timestamp,
    explode,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    shiftright,
    struct,
    substring_index,
    when,
)
from pyspark.sql.types import StructType

from rowtide.functions.changes import (
    DELETE,
    SNAPSHOT_READ,
    is_valid,
    has_null_key,
    rejection_reason,
    row_image,
)
from rowtide.functions.columns import struct_field_paths, first_match
from rowtide.functions.json_text import serialize_json
from rowtide.functions.wire_types import to_wire
from rowtide.operators.parsing import (
    FLATTENED_FIELDS,
    SOURCE_FIELDS,
    TRANSACTION_FIELDS,
    validate_parsed,
)
from rowtide.operators.wire_columns import encode_columns
from rowtide.tables import ENVELOPE, Table, struct_ddl

DEFAULT_PARTITIONS = 6
PUBLISHED = "published"
NOT_INCLUDED = "not_included"

# Maps Spark type names to the type names used in embedded schemas.
_SCHEMA_TYPES = {
    "tinyint": "int8",
    "smallint": "int16",
    "int": "int32",
    "bigint": "int64",
    "binary": "bytes",
}
_PAYLOAD_MEMBER = ',"payload":'


@dataclass(frozen=True)
class Snapshot:
    """Metadata for a full database snapshot: its time in epoch milliseconds and its log position."""

    database: str
    taken_at_ms: int
    lsn: int


def publish_changes(
    changes: DataFrame, tables: Sequence[Table], n_partitions: int = DEFAULT_PARTITIONS
) -> DataFrame:
    """Serialize each valid change to ``tables`` in its table's wire format, adding a tombstone after each delete.

    Messages are hash-partitioned by key. Each ``change_id`` reserves two offsets, the second for a
    tombstone. Offsets therefore have gaps, but they preserve capture order without a shuffle, and
    a republished change gets the same position.
    """
    image_schema = changes.schema["after"].dataType
    seq = col("seq")
    encoded = changes.where(capture_outcome(tables) == PUBLISHED).select(
        "change_id",
        _lookup_by_source_table(tables, lambda table: table.topic).alias("topic"),
        _lookup_by_source_table(
            tables, lambda table: _serialize_key(table, image_schema)
        ).alias("key"),
        _lookup_by_source_table(
            tables, lambda table: _serialize_value(table, image_schema)
        ).alias("value"),
        when(col("op") == DELETE, lit([0, 1])).otherwise(lit([0])).alias("seq"),
    )
    return encoded.withColumn("seq", explode(seq)).select(
        "topic",
        pmod(F.hash("key"), lit(n_partitions)).alias("partition"),
        (col("change_id") * 2 + seq).alias("offset"),
        current_timestamp().alias("timestamp"),
        col("key").cast("binary"),
        when(seq == 0, col("value").cast("binary")).alias("value"),
    )


def capture_outcome(tables: Sequence[Table]) -> Column:
    """Return the outcome of a captured change: ``published``, ``not_included``, or its rejection reason."""
    image = _changed_image()
    is_key_null = _lookup_by_source_table(
        tables, lambda table: has_null_key(image, table.keys)
    )
    reason = rejection_reason(col("op"), image, is_key_null)
    return when(is_key_null.isNull(), NOT_INCLUDED).otherwise(
        coalesce(reason, lit(PUBLISHED))
    )


def capture_errors(changes: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Return the changes to ``tables`` that :func:`publish_changes` rejects, each with its ``failure_reason``."""
    classified = changes.withColumn("failure_reason", capture_outcome(tables))
    return classified.where(~col("failure_reason").isin(PUBLISHED, NOT_INCLUDED))


def capture_snapshot(df: DataFrame, table: Table, snapshot: Snapshot) -> DataFrame:
    """Convert each source row to a captured snapshot read. ``df`` may come from any reader, including JDBC."""
    metadata = {
        "name": table.server,
        "ts_ms": snapshot.taken_at_ms,
        "snapshot": "true",
        "db": snapshot.database,
        "schema": table.namespace,
        "table": table.name,
        "lsn": snapshot.lsn,
    }
    source = struct(
        *(
            lit(metadata.get(name)).cast(dtype).alias(name)
            for name, dtype in SOURCE_FIELDS.items()
        )
    )
    row = struct(*table.columns)
    return df.select(
        monotonically_increasing_id().alias("change_id"),
        lit(SNAPSHOT_READ).alias("op"),
        lit(snapshot.taken_at_ms).cast("long").alias("ts_ms"),
        when(lit(False), row).alias("before"),
        row.alias("after"),
        source.alias("source"),
        lit(None).cast(struct_ddl(TRANSACTION_FIELDS)).alias("transaction"),
    )


def snapshot_events(df: DataFrame, table: Table, snapshot: Snapshot) -> DataFrame:
    """Convert a source table to events that seed a state table directly, skipping the JSON round trip."""
    snapshot_reads = capture_snapshot(encode_columns(df), table, snapshot).selectExpr(
        "INT(NULL) AS partition",
        "BIGINT(NULL) AS offset",
        "op AS cdc_op",
        "ts_ms AS cdc_ts_ms",
        "source.lsn AS src_lsn",
        "before",
        "after",
    )
    return validate_parsed(snapshot_reads, table)


def flatten_events(events: DataFrame, table: Table) -> DataFrame:
    """Flatten valid changes into rows. Deletes are kept and flagged, and tombstones become empty rows."""
    return events.where(is_valid() | col("is_tombstone")).select(
        "partition",
        "offset",
        "is_tombstone",
        *struct_field_paths("image", table.columns),
        *_change_fields("cdc_op", "src_table", "src_lsn", "src_ts_ms"),
    )


def origin_columns(offset: Column) -> list[Column]:
    """Decode an offset assigned by :func:`publish_changes` into ``change_id`` and ``seq`` (1 for a tombstone)."""
    return [
        shiftright(offset, 1).alias("change_id"),
        offset.bitwiseAND(1).cast("int").alias("seq"),
    ]


def extract_payload_json(document: Column) -> Column:
    """Extract the payload JSON verbatim from a key or value written by :func:`publish_changes`."""
    text = document.cast("string")
    start = (
        octet_length(substring_index(text, _PAYLOAD_MEMBER, 1))
        + len(_PAYLOAD_MEMBER)
        + 1
    )
    return document.substr(start, octet_length(document) - start).cast("string")


def _lookup_by_source_table(
    tables: Sequence[Table], value_fn: Callable[[Table], Column | str]
) -> Column:
    """Return ``value_fn(table)`` for each change's source table, or null if that table is not in ``tables``."""
    namespace = col("source.schema")
    name = col("source.table")
    return first_match(
        ((namespace == table.namespace) & (name == table.name), value_fn(table))
        for table in tables
    )


def _changed_image() -> Column:
    return row_image(col("op"), col("before"), col("after"))


def _change_fields(
    op_col: str, table_col: str, lsn_col: str, commit_ms_col: str
) -> list[Column]:
    values = [
        *map(col, (op_col, table_col, lsn_col, commit_ms_col)),
        (col(op_col) == DELETE).cast("string"),
    ]
    return [
        value.alias(name) for name, value in zip(FLATTENED_FIELDS, values, strict=True)
    ]


def _wire_fields(
    image: Column, names: Iterable[str], image_schema: StructType
) -> list[Column]:
    return [
        to_wire(image[name], image_schema[name].dataType).alias(name) for name in names
    ]


def _serialize_key(table: Table, image_schema: StructType) -> Column:
    key_cols = _wire_fields(_changed_image(), table.keys, image_schema)
    return _serialize_with_schema(
        f"{table.topic}.Key", _schema_fields(table.key_columns, table.keys), key_cols
    )


def _serialize_value(table: Table, image_schema: StructType) -> Column:
    row_fields = _schema_fields(table.columns, table.keys)
    if table.wire != ENVELOPE:
        row_cols = _wire_fields(_changed_image(), table.columns, image_schema)
        cdc_cols = _change_fields("op", "source.table", "source.lsn", "source.ts_ms")
        return _serialize_with_schema(
            f"{table.topic}.Value",
            row_fields + _schema_fields(FLATTENED_FIELDS),
            row_cols + cdc_cols,
        )

    def encode_image(name: str) -> Column:
        return when(
            isnotnull(name),
            struct(*_wire_fields(col(name), table.columns, image_schema)),
        ).alias(name)

    fields = [
        _schema_struct("before", row_fields),
        _schema_struct("after", row_fields),
        _schema_struct("source", _schema_fields(SOURCE_FIELDS)),
        *_schema_fields({"op": "string", "ts_ms": "bigint"}),
        _schema_struct("transaction", _schema_fields(TRANSACTION_FIELDS)),
    ]
    payload = [
        encode_image("before"),
        encode_image("after"),
        "source",
        "op",
        "ts_ms",
        "transaction",
    ]
    return _serialize_with_schema(f"{table.topic}.Envelope", fields, payload)


def _schema_fields(
    columns: Mapping[str, str], required: Sequence[str] = ()
) -> list[dict]:
    return [
        {
            "type": _SCHEMA_TYPES.get(dtype, dtype),
            "optional": name not in required,
            "field": name,
        }
        for name, dtype in columns.items()
    ]


def _schema_struct(name: str, fields: list[dict]) -> dict:
    return {"type": "struct", "fields": fields, "optional": True, "field": name}


def _serialize_with_schema(
    name: str, fields: list[dict], payload: Sequence[Column | str]
) -> Column:
    """Build JSON with a schema and a payload. The schema is constant, so it is serialized once on the driver."""
    schema = json.dumps(
        {"type": "struct", "fields": fields, "optional": False, "name": name},
        separators=(",", ":"),
    )
    return concat(
        lit('{"schema":' + schema + _PAYLOAD_MEMBER),
        serialize_json(struct(*payload)),
        lit("}"),
    )
