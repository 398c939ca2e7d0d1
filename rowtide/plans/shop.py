"""Table declarations, input schemas and readers for the shop jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DecimalType

from rowtide.operators.parsing import (
    SOURCE_FIELDS,
    TRANSACTION_FIELDS,
    parse_valid_changes,
    validate_parsed,
)
from rowtide.operators.publishing import Snapshot
from rowtide.operators.stacking import union_with_label
from rowtide.sinks.dead_letters import DEAD_LETTER_COLUMNS
from rowtide.sinks.state import AUDIT_TYPES
from rowtide.sources.messages import FolderSource
from rowtide.sources.offsets import StartOffsets
from rowtide.tables import DEFAULT_SERVER, Table, schema_ddl, struct_ddl

# Replicated tables, with columns declared as wire types.
ORDERS = Table(
    "orders",
    {
        "id": "bigint",
        "customer_id": "bigint",
        "product_id": "bigint",
        "quantity": "int",
        "total_price": "string",
        "status": "string",
        "created_at": "bigint",
        "updated_at": "bigint",
    },
)
CUSTOMERS = Table(
    "customers",
    {
        "id": "bigint",
        "name": "string",
        "email": "string",
        "phone": "string",
        "created_at": "bigint",
    },
)
PRODUCTS = Table(
    "products",
    {
        "id": "bigint",
        "name": "string",
        "category": "string",
        "price": "string",
        "in_stock": "boolean",
        "updated_at": "bigint",
    },
)
STOCK_LEVELS = Table(
    "stock_levels",
    {
        "warehouse": "string",
        "product_id": "bigint",
        "on_hand": "int",
        "updated_at": "bigint",
    },
    keys=("warehouse", "product_id"),
    namespace="inventory",
)
TABLES = (ORDERS, CUSTOMERS, PRODUCTS)

HEARTBEAT_TOPIC = f"__debezium-heartbeat.{DEFAULT_SERVER}"

PRICE_TYPE = DecimalType(18, 2)

# Source database types for columns that have a different wire type.
DATABASE_TYPES = {
    "total_price": PRICE_TYPE.simpleString(),
    "price": PRICE_TYPE.simpleString(),
    "created_at": "timestamp",
    "updated_at": "timestamp",
    "delivery_date": "date",
}

# The snapshot of the source_<table> tables was taken at 2025-01-01 00:00 UTC.
SNAPSHOT = Snapshot(
    database="shop", taken_at_ms=1_735_689_600_000, lsn=10_000_000_000_000
)

# Default reference time for computing the age of stored data.
RETENTION_REFERENCE_TIME = datetime(2025, 1, 8, tzinfo=UTC)

ORDERS_WITH_DELIVERY_DATE = ORDERS.widened(delivery_date="int")


def get_database_column_types(*tables: Table) -> dict[str, str]:
    """Map each column of the given tables to its source database type."""
    return {
        name: DATABASE_TYPES.get(name, wire_type)
        for table in tables
        for name, wire_type in table.columns.items()
    }


# Schemas of all input tables except the broker record tables, cdc_messages and flat_messages.
INPUT_TABLES = {
    "source_orders": get_database_column_types(ORDERS_WITH_DELIVERY_DATE),
    "source_customers": get_database_column_types(CUSTOMERS),
    "source_products": get_database_column_types(PRODUCTS),
    "captured_changes": {
        "change_id": "bigint",
        "op": "string",
        "ts_ms": "bigint",
        "before": struct_ddl(get_database_column_types(*TABLES)),
        "after": struct_ddl(get_database_column_types(*TABLES)),
        "source": struct_ddl(SOURCE_FIELDS),
        "transaction": struct_ddl(TRANSACTION_FIELDS),
    },
    "stored_orders": {**ORDERS.columns, **AUDIT_TYPES},
    "order_changes": {
        "batch_id": "bigint",
        "partition": "int",
        "offset": "bigint",
        "kafka_ts": "timestamp",
        "cdc_op": "string",
        "cdc_ts_ms": "bigint",
        "src_lsn": "bigint",
        "src_tx_id": "bigint",
        "before": struct_ddl(ORDERS_WITH_DELIVERY_DATE.columns),
        "after": struct_ddl(ORDERS_WITH_DELIVERY_DATE.columns),
    },
    "stored_dead_letters": DEAD_LETTER_COLUMNS,
    "topic_settings": {
        "topic": "string",
        "partitions": "int",
        "replication_factor": "int",
        "retention_ms": "bigint",
    },
    "start_offsets": {"topic": "string", "partition": "int", "start_offset": "bigint"},
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(schema_ddl(INPUT_TABLES[name])).parquet(
        f"{data_dir}/{name}.parquet"
    )


def envelope_source(data_dir: str) -> FolderSource:
    """Return the source of broker records in envelope format."""
    return FolderSource(f"{data_dir}/cdc_messages.parquet")


def flattened_source(data_dir: str) -> FolderSource:
    """Return the source of broker records in flattened format."""
    return FolderSource(f"{data_dir}/flat_messages.parquet")


def read_raw_messages(
    spark: SparkSession, data_dir: str, topics: list[str] | None = None
) -> DataFrame:
    """Read envelope messages for jobs that do not parse the payload."""
    return replace(envelope_source(data_dir), spread=False).read(spark, topics)


def read_valid_changes(
    spark: SparkSession, data_dir: str, *tables: Table, operations: Sequence[str] = ()
) -> DataFrame:
    """Parse the envelope messages and return the valid changes for the given tables."""
    return parse_valid_changes(
        envelope_source(data_dir).read(spark), tables, operations
    )


def read_pending_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and validate the parsed order changes to be merged into the stored orders."""
    return validate_parsed(read_table(spark, data_dir, "order_changes"), ORDERS)


def read_start_offsets(spark: SparkSession, data_dir: str) -> StartOffsets:
    """Read the configured starting offsets for a new consumer of the envelope messages."""
    return StartOffsets.from_table(read_table(spark, data_dir, "start_offsets"))


def union_states(live_rows_by_table: Mapping[str, DataFrame]) -> DataFrame:
    """Union the live rows of all tables, with ``table_name`` first, then data columns, then audit columns."""
    combined_df = union_with_label(live_rows_by_table, "table_name")
    return combined_df.select(
        *(name for name in combined_df.columns if name not in AUDIT_TYPES), *AUDIT_TYPES
    )
