"""Extract embedded message schemas and detect drift from the declared table schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    explode,
    from_json,
    is_variant_null,
    isnotnull,
    lit,
    schema_of_variant,
    transform,
    variant_get,
    when,
)

from rowtide.functions.columns import first_match, with_barrier_column
from rowtide.functions.json_text import parse_json_strict
from rowtide.operators.positions import POSITION_COLUMNS, count_messages
from rowtide.operators.routing import (
    dispatch_by_topic,
    filter_subscribed_messages,
    table_name_from_topic,
)
from rowtide.tables import ENVELOPE, Table

_INTEGER_TYPES = ("tinyint", "smallint", "int", "bigint")


def extract_embedded_schemas(messages: DataFrame) -> DataFrame:
    """Return the row schemas embedded in flattened messages as ``field:type`` lists, per topic with their time range.

    Nearly all messages share one of a few schemas, so messages are counted by their raw field list
    JSON and only the distinct lists are parsed.
    """
    value = col("value").cast("string")
    fields_json = col("member")
    # A JSON array and a string containing one extract to the same text, but quotes inside a string must be escaped.
    cannot_be_string = fields_json.contains('"') & ~value.contains("\\")
    is_array = (
        cannot_be_string
        | parse_json_strict(
            value, "struct<schema: struct<fields: array<string>>>"
        ).isNotNull()
    )
    field_lists = _extract_json_member(
        messages, "struct<schema: struct<fields: string>>", "schema.fields"
    )
    schema_counts = count_messages(
        field_lists.where(fields_json.startswith("[") & is_array), ["topic", "member"]
    )
    return schema_counts.groupBy(
        "topic", _extract_row_schema(fields_json).alias("row_schema")
    ).agg(
        F.sum("n_messages").alias("n_messages"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def detect_schema_drift(messages: DataFrame, tables: Sequence[Table]) -> DataFrame:
    """Report after-image fields that are ``undeclared`` or have the ``wrong_type``, with their time range."""
    if any(table.wire != ENVELOPE for table in tables):
        raise ValueError(
            "only envelopes have an after image; see embedded_schemas for flattened messages"
        )
    envelope_schema = "struct<payload: struct<after: map<string, variant>>>"
    findings = (
        _extract_json_member(
            filter_subscribed_messages(messages, tables),
            envelope_schema,
            "payload.after",
        )
        .select(
            *POSITION_COLUMNS,
            "timestamp",
            explode("member").alias("column_name", "content"),
        )
        .withColumns(
            {
                "table_name": table_name_from_topic(tables),
                "finding": dispatch_by_topic(tables, _classify_drift),
            }
        )
        .where(isnotnull("finding"))
    )
    return count_messages(findings, ["table_name", "column_name", "finding"])


def _extract_json_member(messages: DataFrame, schema_ddl: str, path: str) -> DataFrame:
    """Keep messages that are JSON objects with a non-null value at ``path``, and add that value as ``member``."""
    parsed = with_barrier_column(
        messages, "document", parse_json_strict(col("value").cast("string"), schema_ddl)
    )
    return parsed.withColumn("member", col(f"document.{path}")).where(
        isnotnull("member")
    )


def _extract_row_schema(fields_json: Column) -> Column:
    """Format a JSON field list as comma-separated ``field:type`` pairs, excluding ``__`` metadata fields."""

    def get_string(entry: Column, member: str) -> Column:
        value = variant_get(entry, f"$.{member}", "variant")
        return when(schema_of_variant(value) == "STRING", value.cast("string"))

    def format_field(entry: Column) -> Column:
        return concat(get_string(entry, "field"), lit(":"), get_string(entry, "type"))

    formatted = transform(from_json(fields_json, "array<variant>"), format_field)
    return array_join(F.filter(formatted, lambda column: ~column.startswith("__")), ",")


def _classify_drift(table: Table) -> Column:
    name = col("column_name")
    value = col("content")
    actual_type = schema_of_variant(value)
    type_mismatches = {
        dtype: (actual_type != "BIGINT") | value.try_cast(dtype).isNull()
        for dtype in _INTEGER_TYPES
    }
    type_mismatches["boolean"] = actual_type != "BOOLEAN"
    cases = [(~name.isin(*table.columns), "undeclared")]
    for dtype, is_mismatch in type_mismatches.items():
        if declared_cols := [
            column for column in table.columns if table.columns[column] == dtype
        ]:
            cases.append(
                (
                    name.isin(declared_cols) & is_mismatch & ~is_variant_null(value),
                    "wrong_type",
                )
            )
    return first_match(cases)
