"""Jobs that keep derived tables up to date from the change stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rowtide.functions.wire_types import from_wire
from rowtide.operators.parsing import parse_messages
from rowtide.operators.routing import get_table_topics
from rowtide.plans.running import (
    CHECKPOINT_DIR,
    drain_events,
    drain_messages,
    resolve_work_dir,
)
from rowtide.plans.shop import (
    CUSTOMERS,
    ORDERS,
    PRICE_TYPE,
    PRODUCTS,
    TABLES,
    envelope_source,
)
from rowtide.sinks.lake import Lake
from rowtide.sources.offsets import StartOffsets
from rowtide.streaming.enrichment import EnrichedChanges, Lookup
from rowtide.streaming.feed import DeduplicatedFeed
from rowtide.streaming.history import ColumnHistory
from rowtide.streaming.runner import DRAIN, await_all
from rowtide.streaming.tombstones import TombstoneMatches
from rowtide.streaming.totals import ChangeRates, LiveTotals


def stream_change_rates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain running counts of inserts, updates, deletes and rejects per table in five-minute windows.

    Windows use broker arrival time. A late message is counted in the window it belongs to and is never dropped.
    """
    work_root = resolve_work_dir(spark, work_dir)
    rates = ChangeRates(work_root / "rates")
    drain_events(envelope_source(data_dir), TABLES, rates.write, work_root)
    return rates.read()


def stream_dedup_changes(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate order changes so each appears exactly once, however often or late it is delivered.

    Intended for non-idempotent consumers, such as counters and notifications.
    """
    work_root = resolve_work_dir(spark, work_dir)
    feed = DeduplicatedFeed(work_root / "feed", ORDERS)
    messages = envelope_source(data_dir).stream(
        work_root / CHECKPOINT_DIR, [ORDERS.topic], StartOffsets(), DRAIN.batch_cap
    )
    await_all(
        [
            feed.start(
                parse_messages(messages, [ORDERS]), work_root / CHECKPOINT_DIR, DRAIN
            )
        ]
    )
    return feed.read()


def stream_customer_totals(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    database: str | None = None,
    state_format: str = "parquet",
) -> DataFrame:
    """Maintain the count, total quantity and total value of each customer's live orders.

    Each batch retracts the previous values of updated and deleted rows, which avoids a full recomputation.
    """
    work_root = resolve_work_dir(spark, work_dir)
    measures = {
        "total_quantity": col("quantity").cast("long"),
        "total_value": from_wire(col("total_price"), PRICE_TYPE).cast("decimal(38, 2)"),
    }
    totals = LiveTotals(
        work_root, ORDERS, ["customer_id"], measures, database, state_format
    )
    drain_events(envelope_source(data_dir), [ORDERS], totals.write, work_root)
    return totals.read().withColumnRenamed("n_rows", "n_orders")


def stream_price_history(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain the validity intervals of each product's prices, correcting them for late-arriving changes.

    Updates that leave the price unchanged do not open a new interval. A delete closes the current one.
    """
    work_root = resolve_work_dir(spark, work_dir)
    price_history = ColumnHistory(work_root, PRODUCTS, ["price"])
    drain_events(envelope_source(data_dir), [PRODUCTS], price_history.write, work_root)
    return price_history.read()


def stream_tombstone_matching(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Match each tombstone to its delete event, if one arrived within the preceding hour.

    An unmatched tombstone means that the delete was lost and the row still exists in the replica.
    """
    work_root = resolve_work_dir(spark, work_dir)
    matches = TombstoneMatches(work_root, TABLES)
    drain_messages(
        envelope_source(data_dir), get_table_topics(TABLES), matches.write, work_root
    )
    return matches.read()


def stream_enrich_with_live_state(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    database: str | None = None,
    state_format: str = "parquet",
) -> DataFrame:
    """Enrich order changes with customer and product state as of each change's arrival time.

    An order that reaches the broker before a price change gets the old price, even if both are in the same batch.
    """
    work_root = resolve_work_dir(spark, work_dir)
    states = Lake(work_root, [CUSTOMERS, PRODUCTS], database, state_format).states
    customer_columns = {"customer_name": "name", "customer_email": "email"}
    product_columns = {
        "product_name": "name",
        "category": "category",
        "current_price": "price",
    }
    lookups = [
        Lookup("customer_id", states[CUSTOMERS.name], customer_columns),
        Lookup("product_id", states[PRODUCTS.name], product_columns),
    ]
    enriched_changes = EnrichedChanges(work_root / "enriched", ORDERS, lookups)
    drain_events(envelope_source(data_dir), TABLES, enriched_changes.write, work_root)
    return enriched_changes.read()
