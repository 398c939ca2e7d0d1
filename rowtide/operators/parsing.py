"""Parse raw messages into typed change events.

An *event* is a message with these additional columns, regardless of its wire format:

================================== =============================================================
``table_name``                     the table declared for the message's topic
``is_tombstone``, ``is_malformed`` the value is null; it does not match the declared schema
``cdc_op``, ``cdc_ts_ms``          the operation code and capture time
``event_time``                     the capture time as a timestamp
``src_db``, ``src_table``          the source database and table
``src_lsn``, ``src_ts_ms``         the log sequence number (LSN) and commit time
``src_tx_id``, ``tx_id``           the database and connector transaction IDs
``tx_table_order``                 the sequence number within the transaction and table
``before``, ``after``, ``image``   the row images; ``image`` is the one that identifies the row
``failure_reason``                 why it cannot be applied; null for a *valid change*
``processed_at``                   when it was parsed
================================== =============================================================
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    current_timestamp,
    expr,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from rowtide.functions.changes import (
    DELETE,
    is_valid,
    has_null_key,
    rejection_reason,
    row_image,
)
from rowtide.functions.columns import compute_once
from rowtide.functions.json_text import (
    may_contain_code,
    quote_numbers,
    parse_json_strict,
)
from rowtide.functions.times import timestamp_from_millis
from rowtide.operators.routing import (
    dispatch_by_topic,
    filter_subscribed_messages,
    table_name_from_topic,
)
from rowtide.tables import ENVELOPE, Table, struct_ddl

DECODED_COLUMNS = {
    "topic": "string",
    "partition": "int",
    "offset": "bigint",
    "kafka_ts": "timestamp",
    "raw_value": "string",
}

# The fields of an envelope's source and transaction blocks.
SOURCE_FIELDS = {
    "version": "string",
    "connector": "string",
    "name": "string",
    "ts_ms": "bigint",
    "snapshot": "string",
    "db": "string",
    "schema": "string",
    "table": "string",
    "txId": "bigint",
    "lsn": "bigint",
}
TRANSACTION_FIELDS = {
    "id": "string",
    "total_order": "bigint",
    "data_collection_order": "bigint",
}

# The metadata fields that follow the table's columns in a flattened message.
FLATTENED_FIELDS = {
    "__op": "string",
    "__table": "string",
    "__lsn": "bigint",
    "__source_ts_ms": "bigint",
    "__deleted": "string",
}

# The source fields included in events. The rest are strings, and any JSON value parses as a string,
# so skipping them saves time without masking malformed values.
_PARSED_SOURCE_FIELDS = {
    name: SOURCE_FIELDS[name] for name in ("ts_ms", "db", "table", "txId", "lsn")
}

# Maps event columns to their field paths in the envelope.
_ENVELOPE_PATHS = {
    "cdc_op": "op",
    "cdc_ts_ms": "ts_ms",
    "src_db": "source.db",
    "src_table": "source.table",
    "src_lsn": "source.lsn",
    "src_ts_ms": "source.ts_ms",
    "src_tx_id": "source.txId",
    "tx_id": "transaction.id",
    "tx_table_order": "transaction.data_collection_order",
    "before": "before",
    "after": "after",
}


def decode_messages(messages: DataFrame) -> DataFrame:
    """Select each message's Kafka position, arrival time (``kafka_ts``) and value as a string (``raw_value``)."""
    return messages.selectExpr(
        "topic",
        "partition",
        "offset",
        "timestamp AS kafka_ts",
        "STRING(value) AS raw_value",
    )


def parse_messages(messages: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Parse every message on the tables' topics into an event, including invalid messages."""
    return parse_values(
        decode_messages(filter_subscribed_messages(messages, tables)), tables
    )


def parse_valid_changes(
    messages: DataFrame, tables: Sequence[Table], operations: Sequence[str] = ()
) -> DataFrame:
    """Parse messages on the tables' topics and return only valid changes.

    If ``operations`` is given, only those are kept, and most other messages are filtered out before parsing.
    """
    if not operations:
        return parse_messages(messages, tables).where(is_valid())
    candidates = filter_subscribed_messages(messages, tables).where(
        may_contain_code(col("value").cast("string"), operations)
    )
    return parse_valid_changes(candidates, tables).where(
        col("cdc_op").isin(*operations)
    )


def parse_values(df: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Add the event columns to rows that have a ``topic`` and a ``raw_value``.

    Each value is parsed once, against its own table's schema, so multiple tables need only one
    scan. Their row images share a struct type with the union of their columns. A malformed value
    yields null for every parsed field, never a partially parsed row.
    """
    image_columns = _merge_image_columns(tables)
    message = dispatch_by_topic(
        tables, lambda table: _parse_message(table, image_columns)
    )
    validated = compute_once(message, lambda parsed: _validate_message(parsed, tables))
    # Use a generator: with a projection, Catalyst would duplicate the parse expression in every filter on its result.
    events = df.select("*", inline(array(validated))).selectExpr(
        "* EXCEPT (_envelope)",
        "raw_value IS NULL AS is_tombstone",
        "failure_reason <=> 'parse_error' AS is_malformed",
        *(f"_envelope.{path} AS {name}" for name, path in _ENVELOPE_PATHS.items()),
    )
    return events.withColumns(
        {"table_name": table_name_from_topic(tables), **_derived_columns()}
    )


def validate_parsed(changes: DataFrame, table: Table) -> DataFrame:
    """Convert already parsed changes to mergeable events. Requires ``cdc_op``, ``cdc_ts_ms`` and both row images."""
    image = col("image")
    reason = rejection_reason(col("cdc_op"), image, has_null_key(image, table.keys))
    return changes.withColumns(_derived_columns()).withColumn("failure_reason", reason)


def _derived_columns() -> dict[str, Column]:
    return {
        "image": row_image(col("cdc_op"), col("before"), col("after")),
        "event_time": timestamp_from_millis(col("cdc_ts_ms")),
        "processed_at": current_timestamp(),
    }


def _validate_message(message: Column, tables: Sequence[Table]) -> Column:
    """Return a struct of a parsed message's envelope and its failure reason, which is null if it is valid."""
    envelope = message["payload"]
    op = envelope["op"]
    image = row_image(op, envelope["before"], envelope["after"])
    reason = (
        when(isnull("raw_value"), "tombstone")
        .when(message.isNull(), "parse_error")
        .otherwise(
            rejection_reason(
                op,
                image,
                dispatch_by_topic(
                    tables, lambda table: has_null_key(image, table.keys)
                ),
            )
        )
    )
    return struct(envelope.alias("_envelope"), reason.alias("failure_reason"))


def _parse_message(table: Table, image_columns: Mapping[str, str]) -> Column:
    """Parse ``raw_value`` into a struct whose ``payload`` is an envelope, or null if it is malformed."""
    parser = _parse_envelope if table.wire == ENVELOPE else _parse_flattened
    return parser(
        quote_numbers(col("raw_value"), _string_field_names(table)),
        table,
        image_columns,
    )


def _string_field_names(table: Table) -> set[str]:
    """Return a message's string field names. An integer column may share a name, as it rejects fractions either way."""
    metadata_fields = (
        FLATTENED_FIELDS
        if table.wire != ENVELOPE
        else {**_PARSED_SOURCE_FIELDS, **TRANSACTION_FIELDS, "op": "string"}
    )
    table_fields = {
        name: data_type
        for name, data_type in table.columns.items()
        if data_type not in ("int", "bigint")
    }
    return {
        name
        for name, data_type in (metadata_fields | table_fields).items()
        if data_type == "string"
    }


def _parse_envelope(
    text: Column, table: Table, image_columns: Mapping[str, str]
) -> Column:
    fields = {
        "before": struct_ddl(table.columns),
        "after": struct_ddl(table.columns),
        "source": struct_ddl(_PARSED_SOURCE_FIELDS),
        "op": "string",
        "ts_ms": "bigint",
        "transaction": struct_ddl(TRANSACTION_FIELDS),
    }

    def with_shared_images(message: Column) -> Column:
        payload = message["payload"]
        images = {
            name: _to_shared_image(payload[name], table, image_columns)
            for name in ("before", "after")
        }
        return _with_envelope(
            message, {name: payload[name] for name in fields} | images
        )

    message = parse_json_strict(text, struct_ddl({"payload": struct_ddl(fields)}))
    matches_shared_schema = list(table.columns.items()) == list(image_columns.items())
    return (
        message if matches_shared_schema else compute_once(message, with_shared_images)
    )


def _parse_flattened(
    text: Column, table: Table, image_columns: Mapping[str, str]
) -> Column:
    """Parse a flattened message. It has no database or transaction, and commit time substitutes for capture time."""

    def to_envelope(message: Column) -> Column:
        payload = message["payload"]
        op = payload["__op"]
        commit_ms = payload["__source_ts_ms"]
        row = _to_shared_image(payload, table, image_columns)
        source = {
            "ts_ms": commit_ms,
            "table": payload["__table"],
            "lsn": payload["__lsn"],
        }
        envelope = {
            "before": when(op == DELETE, row),
            "after": when(~op.eqNullSafe(DELETE), row),
            "source": _padded_struct(source, _PARSED_SOURCE_FIELDS),
            "op": op,
            "ts_ms": commit_ms,
            "transaction": lit(None).cast(struct_ddl(TRANSACTION_FIELDS)),
        }
        return _with_envelope(message, envelope)

    fields = {**table.columns, **FLATTENED_FIELDS}
    return compute_once(
        parse_json_strict(text, struct_ddl({"payload": struct_ddl(fields)})),
        to_envelope,
    )


def _with_envelope(message: Column, fields: Mapping[str, Column]) -> Column:
    """Replace a parsed message's payload with a struct of ``fields``. Malformed messages stay null."""
    envelope = struct(*(value.alias(name) for name, value in fields.items()))
    return when(message.isNotNull(), struct(envelope.alias("payload")))


def _merge_image_columns(tables: Sequence[Table]) -> dict[str, str]:
    """Return the union of the tables' columns, falling back to string where their types conflict."""
    columns: dict[str, str] = {}
    for table in tables:
        for name, data_type in table.columns.items():
            columns[name] = (
                data_type if columns.get(name, data_type) == data_type else "string"
            )
    return columns


def _to_shared_image(
    row: Column, table: Table, image_columns: Mapping[str, str]
) -> Column:
    values = {
        name: (
            row[name]
            if data_type == image_columns[name]
            else row[name].cast(image_columns[name])
        )
        for name, data_type in table.columns.items()
    }
    return when(row.isNotNull(), _padded_struct(values, image_columns))


def _padded_struct(values: Mapping[str, Column], fields: Mapping[str, str]) -> Column:
    """Build a struct with all ``fields``, using typed nulls for those missing from ``values``."""
    return struct(
        *(
            (
                values[name].alias(name)
                if name in values
                else expr(f"CAST(NULL AS {data_type}) AS `{name}`")
            )
            for name, data_type in fields.items()
        )
    )
