"""Jobs that monitor the change stream and validate the replica."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowtide.operators import (
    audits,
    forecasting,
    metrics,
    positions,
    retention,
    schemas,
)
from rowtide.operators.routing import get_table_topics
from rowtide.plans.shop import (
    HEARTBEAT_TOPIC,
    ORDERS,
    RETENTION_REFERENCE_TIME,
    SNAPSHOT,
    TABLES,
    read_valid_changes,
    read_start_offsets,
    envelope_source,
    flattened_source,
    read_raw_messages,
    read_table,
    read_pending_order_events,
)
from rowtide.tables import get_common_keys

# Primary key and join key columns of each table.
KEY_COLUMNS = {
    "orders": ["id", "customer_id", "product_id"],
    "customers": ["id"],
    "products": ["id"],
}


def topic_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize messages, tombstones, duplicates, bytes and offsets per topic and partition.

    Helps detect partition skew, oversized values and idle topics. A duplicated row is counted once.
    """
    return metrics.partition_traffic(read_raw_messages(spark, data_dir))


def offset_gaps(
    spark: SparkSession, data_dir: str, fail_on_data_loss: bool = False
) -> DataFrame:
    """Find missing offset ranges in the stream, so that data loss is visible even when tolerated."""
    return positions.find_missing_offsets(
        read_raw_messages(spark, data_dir), fail_on_data_loss
    )


def heartbeat_silences(
    spark: SparkSession, data_dir: str, longer_than: timedelta = timedelta(minutes=1)
) -> DataFrame:
    """Find gaps between heartbeats, which distinguish a stalled connector from an idle database.

    Heartbeats are expected every ten seconds, so the default threshold tolerates five missed heartbeats.
    """
    return positions.find_arrival_gaps(
        read_raw_messages(spark, data_dir, [HEARTBEAT_TOPIC]), longer_than
    )


def reader_backlog(
    spark: SparkSession, data_dir: str, now: datetime = RETENTION_REFERENCE_TIME
) -> DataFrame:
    """Report consumer lag per partition from ``start_offsets``, and how much of the backlog is about to expire."""
    unread_messages = read_raw_messages(
        spark, data_dir, get_table_topics(TABLES)
    ).where(read_start_offsets(spark, data_dir).reached())
    return metrics.partition_backlog(
        retention.with_expiry(
            unread_messages, read_table(spark, data_dir, "topic_settings"), now
        )
    )


def batch_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events, distinct upserted keys and distinct deleted keys per micro-batch of order changes.

    The difference between event and key counts shows how much deduplication reduces the merge input.
    """
    return metrics.merge_counts(
        read_pending_order_events(spark, data_dir), ORDERS.keys, by=["batch_id"]
    )


def transaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize changes by source transaction, including how many are missing from each.

    A transaction can span tables, so missing changes leave their state tables inconsistent with each other.
    """
    return metrics.summarize_transactions(
        read_valid_changes(spark, data_dir, *TABLES), get_common_keys(TABLES)
    )


def approx_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """About how many distinct rows of each table change per day and overall, to size merges and state."""
    return metrics.estimate_changed_keys(
        read_valid_changes(spark, data_dir, *TABLES), get_common_keys(TABLES)
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary and join keys with roughly 1% or more of a table's changes, which can skew merges and joins."""
    return metrics.frequent_values(
        read_valid_changes(spark, data_dir, *TABLES), KEY_COLUMNS
    )


def replication_lag_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute median and tail latency from database commit to broker arrival, per table and day.

    This is a lower bound on replica lag. The quantiles are approximate; the count and the maximum are exact.
    """
    return metrics.lag_quantiles(read_valid_changes(spark, data_dir, *TABLES))


def traffic_forecast(
    spark: SparkSession,
    data_dir: str,
    train_from: datetime = datetime(2024, 12, 26, tzinfo=UTC),
    cutoff: datetime = datetime(2025, 1, 6, tzinfo=UTC),
    horizon: timedelta = timedelta(hours=48),
) -> DataFrame:
    """Return forecast and actual hourly message counts per table after a cutoff, for sizing batches and clusters."""
    volume = forecasting.hourly_volume(
        read_raw_messages(spark, data_dir), TABLES, train_from, cutoff + horizon
    )
    return forecasting.forecast_volume(volume, cutoff)


def embedded_schema_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the schemas embedded in flattened messages, per topic over time, for declaring or evolving tables."""
    return schemas.extract_embedded_schemas(flattened_source(data_dir).read(spark))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect undeclared source columns and type mismatches against the declared schemas.

    Undeclared columns are silently dropped, and messages with type mismatches are dead-lettered.
    Both require updating the table declaration.
    """
    return schemas.detect_schema_drift(envelope_source(data_dir).read(spark), TABLES)


def redelivered_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes delivered at more than one broker position and flag conflicting duplicates.

    Identical duplicates are normal after a connector restart. Conflicting ones make the row depend on arrival order.
    """
    return audits.find_redeliveries(
        read_valid_changes(spark, data_dir, *TABLES), get_common_keys(TABLES)
    )


def out_of_order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that arrived after a newer change to the same key and would corrupt a merge in arrival order."""
    return audits.find_out_of_order_changes(
        read_valid_changes(spark, data_dir, *TABLES), get_common_keys(TABLES)
    )


def keys_across_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys whose changes span multiple partitions and therefore have no ordering guarantee."""
    return audits.find_multi_partition_keys(
        read_valid_changes(spark, data_dir, *TABLES), get_common_keys(TABLES)
    )


def reconcile_with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the replica with the source snapshot and return missing, extra and mismatched rows.

    Detects lost messages and writes that bypassed the log. Only changes committed before the snapshot are included.
    """
    pre_snapshot_changes = read_valid_changes(spark, data_dir, *TABLES).where(
        col("src_ts_ms") < SNAPSHOT.taken_at_ms
    )
    source_dfs = {
        table.name: read_table(spark, data_dir, f"source_{table.name}")
        for table in TABLES
    }
    return audits.reconcile(pre_snapshot_changes, TABLES, source_dfs)
