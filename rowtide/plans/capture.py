"""Change capture jobs and conversions between CDC message formats."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    get_json_object,
    isnotnull,
    struct,
    when,
)
from pyspark.sql.types import StructType

from rowtide.concurrency import run_concurrently
from rowtide.functions.changes import DELETE, operation_label
from rowtide.functions.columns import struct_field_paths
from rowtide.functions.json_text import serialize_json
from rowtide.operators import publishing
from rowtide.operators.parsing import parse_messages
from rowtide.operators.routing import dispatch_by_topic
from rowtide.operators.skew import rebalance_scan
from rowtide.operators.stacking import union_tables
from rowtide.operators.wire_columns import decode_columns, encode_columns
from rowtide.plans.running import build_backlog_ingest, resolve_work_dir
from rowtide.plans.shop import (
    CUSTOMERS,
    ORDERS_WITH_DELIVERY_DATE,
    ORDERS,
    PRODUCTS,
    SNAPSHOT,
    TABLES,
    envelope_source,
    flattened_source,
    get_database_column_types,
    read_table,
    union_states,
)
from rowtide.sinks.catalog import DEFAULT_DATABASE, qualified_name
from rowtide.sinks.log_stores import FileStore
from rowtide.sinks.messages import TopicLog
from rowtide.storage import Location
from rowtide.tables import FLATTENED, Table, schema_ddl

_TOPICS, _CHANGES = "topics", "changes"


def initial_snapshot(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish each source row once as a snapshot read event and return the parsed events.

    A new replica needs the rows that predate the change log. They are published like any other change,
    and a retry in the same work directory appends only the missing rows.
    """

    def build_snapshot_messages(table: Table) -> DataFrame:
        source_df = rebalance_scan(read_table(spark, data_dir, f"source_{table.name}"))
        return publishing.publish_changes(
            publishing.capture_snapshot(source_df, table, SNAPSHOT), [table]
        )

    topic_log = TopicLog(resolve_work_dir(spark, work_dir) / _TOPICS)
    series = f"snapshot{SNAPSHOT.lsn}"
    topic_log.publish(
        union_tables(map(build_snapshot_messages, TABLES)),
        series,
        identity=["topic", "key"],
    )
    after_json = dispatch_by_topic(
        TABLES,
        lambda table: serialize_json(
            struct(*struct_field_paths("after", table.columns))
        ),
    )
    return parse_messages(topic_log.read(series), TABLES).select(
        "topic",
        "after.id",
        "cdc_op",
        "cdc_ts_ms",
        "src_table",
        "src_lsn",
        after_json.alias("after_json"),
    )


def publish_envelopes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the captured changes as keyed envelopes with tombstones, and return each message's key and payload.

    Only the declared tables are published, each to its own topic. Invalid changes are quarantined in ``errors``.
    """
    return _publish_changes(data_dir, TABLES, resolve_work_dir(spark, work_dir))


def publish_flattened_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish the captured changes as keyed flat rows with tombstones, and return each message's key and payload.

    This format suits consumers that expect plain rows. A delete is emitted as its before image,
    flagged with ``__deleted``.
    """
    return _publish_changes(
        data_dir,
        [table.sent_as(FLATTENED) for table in TABLES],
        resolve_work_dir(spark, work_dir),
    )


def replicate_captured_changes(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    archive_format: str = "parquet",
) -> DataFrame:
    """Publish the captured changes as flat rows, ingest them, and read the replica tables from the catalog.

    Runs capture and ingestion end to end from a single table list. A rerun publishes and
    appends only the changes captured since the previous run.
    """
    work_root = resolve_work_dir(spark, work_dir)
    tables = [table.sent_as(FLATTENED) for table in TABLES]
    ingest = build_backlog_ingest(
        TopicLog(work_root / _TOPICS).source,
        tables,
        work_root,
        archive_format=archive_format,
    )
    _publish_changes(data_dir, tables, work_root)
    return union_states(
        {
            name: (
                spark.table(qualified_name(DEFAULT_DATABASE, name))
                if state.exists()
                else state.read()
            )
            for name, state in ingest.run().states.items()
        }
    )


def capture_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count captured changes by source table and outcome: published, not on the include list, or invalid.

    ``n_messages`` is the expected message count for the table's topic, including tombstones.
    """
    outcome = publishing.capture_outcome(TABLES)
    n_tombstones = count_if(col("op") == DELETE)
    n_messages = when(
        col("outcome") == publishing.PUBLISHED, count("*") + n_tombstones
    ).otherwise(0)
    return (
        read_table(spark, data_dir, "captured_changes")
        .withColumns(
            {
                "src_schema": col("source.schema"),
                "src_table": col("source.table"),
                "outcome": outcome,
            }
        )
        .groupBy("src_schema", "src_table", "outcome")
        .agg(count("*").alias("n_changes"), n_messages.alias("n_messages"))
    )


def parse_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse customer envelopes into typed events with before and after images.

    Every message produces one row, with tombstones and malformed values flagged, so the output
    can be used to inspect a topic's full contents.
    """
    events = parse_messages(envelope_source(data_dir).read(spark), [CUSTOMERS])
    labelled_events = events.withColumn("op_label", operation_label(col("cdc_op")))
    return _select_with_images(
        labelled_events,
        CUSTOMERS,
        "cdc_op",
        "op_label",
        "src_lsn",
        "src_tx_id",
        "event_time",
    )


def parse_flattened(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse flattened product messages into the same event schema as envelopes.

    This keeps downstream steps independent of the wire format. A delete's row becomes its before image.
    """
    events = parse_messages(
        flattened_source(data_dir).read(spark), [PRODUCTS.sent_as(FLATTENED)]
    )
    return _select_with_images(
        events, PRODUCTS, "cdc_op", "src_table", "src_lsn", "event_time"
    )


def unwrap_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten order envelopes into a change table, keeping deletes as flagged rows.

    Consumers get plain columns without parsing JSON. Tombstones are kept as empty rows; invalid messages are dropped.
    """
    return publishing.flatten_events(
        parse_messages(envelope_source(data_dir).read(spark), [ORDERS]), ORDERS
    )


def encode_wire_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode the decimal, timestamp and date columns of the source orders as wire types.

    JSON lacks these types, so decimals become exact strings, timestamps epoch milliseconds and dates epoch days.
    """
    return encode_columns(read_table(spark, data_dir, "source_orders"))


def decode_wire_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the after images of pending changes to database types and count conversion failures.

    Invalid values, such as a ``NaN`` price or an out-of-range timestamp, become null instead of failing the job.
    """
    changes = read_table(spark, data_dir, "order_changes").where(isnotnull("after"))
    target_schema = StructType.fromDDL(
        schema_ddl(get_database_column_types(ORDERS_WITH_DELIVERY_DATE))
    )
    return decode_columns(
        changes.select("partition", "offset", "after.*"), target_schema
    )


def _publish_changes(
    data_dir: str, tables: Sequence[Table], work_root: Location
) -> DataFrame:
    """Write messages to ``topics`` and invalid changes to ``errors``, then read the messages back."""
    changes = read_table(work_root.spark, data_dir, "captured_changes")
    topic_log = TopicLog(work_root / _TOPICS)
    messages = publishing.publish_changes(rebalance_scan(changes), tables)
    run_concurrently(
        work_root.spark,
        lambda: topic_log.publish(messages, _CHANGES),
        lambda: _quarantine_changes(
            publishing.capture_errors(changes, tables), work_root / "errors"
        ),
    )
    return topic_log.read(_CHANGES).select(
        *publishing.origin_columns(col("number")),
        "topic",
        get_json_object(publishing.extract_payload_json(col("key")), "$.id")
        .cast("long")
        .alias("id"),
        publishing.extract_payload_json(col("value")).alias("payload"),
    )


def _quarantine_changes(errors: DataFrame, quarantine_dir: Location) -> None:
    store = FileStore(quarantine_dir, dict(errors.dtypes), "parquet", ())
    store.add(
        (
            errors.join(store.read(), "change_id", "left_anti")
            if store.exists()
            else errors
        ),
        "errors",
    )


def _select_with_images(events: DataFrame, table: Table, *columns: str) -> DataFrame:
    image_columns = (
        col(image)[name].alias(f"{image}_{name}")
        for image in ("before", "after")
        for name in table.columns
    )
    return events.select(
        "partition", "offset", "is_tombstone", "is_malformed", *columns, *image_columns
    )
