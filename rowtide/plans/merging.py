"""Jobs that apply changes to a stored table."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowtide.concurrency import run_concurrently
from rowtide.functions.changes import is_delete, is_streamed, log_order
from rowtide.operators.merging import (
    get_deleted_keys,
    keep_latest,
    remove_keys,
    upsert,
    get_upsert_rows,
)
from rowtide.operators.metrics import merge_counts
from rowtide.operators.parsing import validate_parsed
from rowtide.operators.publishing import snapshot_events
from rowtide.plans.running import CHECKPOINT_DIR, drain_events, resolve_work_dir
from rowtide.plans.shop import (
    CUSTOMERS,
    ORDERS_WITH_DELIVERY_DATE,
    INPUT_TABLES,
    ORDERS,
    SNAPSHOT,
    TABLES,
    read_valid_changes,
    envelope_source,
    flattened_source,
    read_table,
    read_pending_order_events,
)
from rowtide.sinks.batches import BatchId
from rowtide.sinks.catalog import DEFAULT_DATABASE
from rowtide.sinks.lake import STATE
from rowtide.sinks.state import StateTable
from rowtide.sources.folders import DEFAULT_MAX_BYTES_PER_TRIGGER, stream_folder
from rowtide.storage import Location, materialize, write_table
from rowtide.streaming.merge_log import MergeLog
from rowtide.streaming.pieces import chunk_by_column, chunk_by_row_limit
from rowtide.streaming.runner import CAPPED_DRAIN, DRAIN, Pace, await_all, start_stream
from rowtide.streaming.soft_deletes import SoftDeleteTable
from rowtide.tables import FLATTENED, Table, schema_ddl

logger = logging.getLogger(__name__)


def latest_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the upsert with the highest LSN for each table and key.

    This is the deduplication step before an unconditional merge. Deletes are ignored, and ties go to the later message.
    """
    upserts = read_valid_changes(spark, data_dir, *TABLES).where(~is_delete())
    projected_df = upserts.select(
        "table_name",
        "after.id",
        "cdc_op",
        "src_lsn",
        "cdc_ts_ms",
        "partition",
        "offset",
    )
    return keep_latest(projected_df, ["id", "table_name"], log_order())


def apply_change_batch(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply pending inserts, updates and deletes to a copy of the stored orders, ignoring stale changes.

    The latest change per key is applied only if it is newer than the stored row, so the merge
    is idempotent. Logs the batch's event and key counts.
    """
    events = read_pending_order_events(spark, data_dir)
    state = _open_orders_state(data_dir, resolve_work_dir(spark, work_dir))
    counts, _ = run_concurrently(
        spark, merge_counts(events, ORDERS.keys).first, lambda: state.merge(events)
    )
    logger.info("applied %d events: %d upserted keys, %d deleted keys", *counts)
    return state.read()


def evolve_schema(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge pending changes using a schema that adds ``delivery_date``, which is null for unchanged rows.

    The new column persists for all later reads and merges. Column type changes are rejected.
    """
    state = _open_orders_state(
        data_dir, resolve_work_dir(spark, work_dir), ORDERS_WITH_DELIVERY_DATE
    )
    state.merge(read_pending_order_events(spark, data_dir))
    return state.read()


def register_and_query_state(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    query: str = f"SELECT * FROM {DEFAULT_DATABASE}.orders ORDER BY id LIMIT 100",
) -> DataFrame:
    """Register the stored orders in the catalog, merge pending changes, and run a SQL query.

    The catalog table always exposes the latest live rows. The default query previews the 100 lowest ids.
    """
    state = _open_orders_state(
        data_dir, resolve_work_dir(spark, work_dir), database=DEFAULT_DATABASE
    )
    state.merge(read_pending_order_events(spark, data_dir))
    return spark.sql(query)


def catch_up_stored_state(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pace: Pace = CAPPED_DRAIN,
) -> DataFrame:
    """Merge pending changes into the stored orders in size-limited micro-batches.

    The result is equivalent to a single merge. By default the backlog is processed 10,000 changes at a time until
    it is drained. With ``Pace()`` the job polls every 30 seconds until the stream is stopped.
    """
    work_root = resolve_work_dir(spark, work_dir)
    state = _open_orders_state(data_dir, work_root)
    merge_batch = chunk_by_row_limit(
        state.merge, work_root / CHECKPOINT_DIR, pace.batch_cap, ["offset", "partition"]
    )
    await_all(
        [
            start_stream(
                _stream_pending_changes(spark, data_dir),
                merge_batch,
                work_root / CHECKPOINT_DIR,
                pace,
            )
        ]
    )
    return state.read()


def stream_merge_log(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge pending changes into the stored orders, logging input and affected row counts per batch.

    Upserts and deletes that affected no row were stale or duplicates. Batches are defined by ``batch_id``,
    so all files are read in one trigger to avoid splitting a batch across triggers.
    """
    work_root = resolve_work_dir(spark, work_dir)
    merge_log = MergeLog(work_root / "merges", _open_orders_state(data_dir, work_root))
    merge_batch = chunk_by_column(
        merge_log.merge, work_root / CHECKPOINT_DIR, "batch_id"
    )
    await_all(
        [
            start_stream(
                _stream_pending_changes(spark, data_dir, intake_bytes=None),
                merge_batch,
                work_root / CHECKPOINT_DIR,
                DRAIN,
            )
        ]
    )
    return merge_log.read().drop("batch_id").withColumnRenamed("piece", "batch_id")


def merge_upsert(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply the latest upsert per key to the stored orders and write the result.

    LSNs are not compared against the stored row, so use this for changes that are known to be
    newer. See :func:`apply_change_batch` for a merge that skips stale changes.
    """
    upserts = get_upsert_rows(read_pending_order_events(spark, data_dir), ORDERS)
    merged_df = upsert(
        read_table(spark, data_dir, "stored_orders"), upserts, ORDERS.keys
    )
    return write_table(merged_df, resolve_work_dir(spark, work_dir) / ORDERS.name)


def hard_delete(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Remove stored orders whose key has a pending delete and write the result.

    Keys are joined rather than collected to the driver, so this scales to any number of keys. Logs the key count.
    """
    deleted_keys = get_deleted_keys(read_pending_order_events(spark, data_dir), ORDERS)
    work_root = resolve_work_dir(spark, work_dir)
    remaining_df = remove_keys(
        read_table(spark, data_dir, "stored_orders"), deleted_keys
    )
    result_df, n_keys = run_concurrently(
        spark,
        lambda: write_table(remaining_df, work_root / ORDERS.name),
        deleted_keys.count,
    )
    logger.info("deleted by %d distinct keys", n_keys)
    return result_df


def soft_delete_state(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain a customers table with soft deletes: deleted rows are flagged and keep their last known values.

    This lets reports on historical orders look up customers who have since been deleted.
    """
    work_root = resolve_work_dir(spark, work_dir)
    table = CUSTOMERS.sent_as(FLATTENED)
    customers = SoftDeleteTable(work_root / table.name, table)
    drain_events(flattened_source(data_dir), [table], customers.write, work_root)
    return customers.read()


def snapshot_handover(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Bootstrap the orders from a source snapshot, then apply subsequent changes from the stream.

    Changes are filtered by commit time rather than LSN, because a transaction that was
    open during the snapshot has lower LSNs but commits later.
    """
    work_root = resolve_work_dir(spark, work_dir)
    state = StateTable(work_root / f"{STATE}/{ORDERS.name}", ORDERS)

    def merge_post_snapshot_events(events: DataFrame, batch_id: BatchId) -> None:
        # Much of a batch may predate the snapshot. Materialize it so the emptiness check does not parse it again.
        post_snapshot_events = events.where(
            is_streamed() & (col("src_ts_ms") >= SNAPSHOT.taken_at_ms)
        )
        state.merge_prepared(materialize(state.prepare(post_snapshot_events)), batch_id)

    if not state.exists():
        state.merge(
            snapshot_events(
                read_table(spark, data_dir, "source_orders"), ORDERS, SNAPSHOT
            )
        )
    drain_events(
        envelope_source(data_dir), [ORDERS], merge_post_snapshot_events, work_root
    )
    return state.read().drop("_cdc_event_time", "_cdc_processed_at")


def _open_orders_state(
    data_dir: str,
    work_root: Location,
    table: Table = ORDERS,
    database: str | None = None,
) -> StateTable:
    """Open the orders state table, initializing it from ``stored_orders`` on first use."""
    state = StateTable(work_root / f"{STATE}/{table.name}", table, database)
    if not state.exists():
        state.adopt(read_table(work_root.spark, data_dir, "stored_orders"))
    return state


def _stream_pending_changes(
    spark: SparkSession,
    data_dir: str,
    intake_bytes: int | None = DEFAULT_MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    path = f"{data_dir}/order_changes.parquet"
    schema = schema_ddl(INPUT_TABLES["order_changes"])
    return validate_parsed(
        stream_folder(spark, path, schema, intake_bytes), ORDERS
    ).drop("before", "after")
