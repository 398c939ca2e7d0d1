"""Reporting jobs built on the shop's change log."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, struct, when

from rowtide.functions.changes import (
    DELETE,
    INSERT,
    change_order,
    is_delete,
    is_streamed,
    max_change_order_at,
    log_order,
)
from rowtide.functions.columns import struct_field_paths
from rowtide.functions.times import epoch_millis
from rowtide.functions.wire_types import from_wire
from rowtide.operators import history
from rowtide.operators.joins import as_of_join, lookup_join
from rowtide.operators.key_changes import resolve_key_chains, find_key_changes
from rowtide.operators.merging import keep_latest, get_latest_changes, get_live_rows
from rowtide.operators.stacking import union_with_label
from rowtide.plans.shop import (
    CUSTOMERS,
    ORDERS,
    PRICE_TYPE,
    PRODUCTS,
    TABLES,
    read_valid_changes,
)
from rowtide.storage import materialize_by


def live_orders_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count live orders by status and sum the value of those with a valid price.

    Computed from raw messages in a single query, with no stored state. The sums are exact decimals.
    """
    orders = get_live_rows(
        read_valid_changes(spark, data_dir, ORDERS),
        ORDERS.keys,
        "after.status",
        "after.total_price",
    )
    orders_with_price = orders.withColumn(
        "price", from_wire(col("total_price"), PRICE_TYPE).cast("decimal(38, 2)")
    )
    return orders_with_price.groupBy("status").agg(
        count("*").alias("n_orders"),
        count("price").alias("n_priced"),
        F.sum("price").alias("total_value"),
    )


def enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich live orders with the current customer name and email, and product name, category and price.

    Orders with a missing customer or product are kept with nulls, so totals over this table remain complete.
    """
    order_columns = ["customer_id", "product_id", "quantity", "total_price", "status"]
    required_fields = struct_field_paths(
        "after", [*order_columns, "name", "email", "category", "price"]
    )
    orders, customers, products = _split_by_table(
        get_live_rows(
            read_valid_changes(spark, data_dir, *TABLES), ["id"], *required_fields
        )
    )
    orders = orders.selectExpr("id AS order_id", *order_columns)
    customers = customers.selectExpr(
        "id AS customer_id", "name AS customer_name", "email AS customer_email"
    )
    products = products.selectExpr(
        "id AS product_id", "name AS product_name", "category", "price AS current_price"
    )
    joined_df = lookup_join(
        lookup_join(orders, customers, ["customer_id"]),
        products,
        ["product_id"],
        like=orders,
    )
    return joined_df.select(
        *orders.columns, *customers.columns[1:], *products.columns[1:]
    )


def orphan_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find live orders that reference a deleted or unknown customer or product.

    Tables are replicated independently, so nothing else checks their referential integrity.
    """
    latest_changes = get_latest_changes(
        read_valid_changes(spark, data_dir, *TABLES),
        ["id"],
        "after.customer_id",
        "after.product_id",
    )
    orders, customers, products = _split_by_table(latest_changes)

    def join_parent_table(foreign_key: str, parent_df: DataFrame) -> DataFrame:
        references = (
            orders.where(~is_delete() & isnotnull(foreign_key))
            .select("id", foreign_key)
            .toDF("order_id", "ref_id")
        )
        return lookup_join(
            references, parent_df.selectExpr("id AS ref_id", "cdc_op"), ["ref_id"]
        )

    joined_by_table = {
        CUSTOMERS.name: join_parent_table("customer_id", customers),
        PRODUCTS.name: join_parent_table("product_id", products),
    }
    reason = when(isnull("cdc_op"), "never_seen").when(is_delete(), "deleted")
    references = union_with_label(joined_by_table, "ref_table").select(
        "order_id", "ref_table", "ref_id", reason.alias("reason")
    )
    return references.where(isnotnull("reason"))


def orders_as_of(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = datetime(2025, 1, 3, tzinfo=UTC),
) -> DataFrame:
    """Reconstruct the source orders table as of a point in time.

    Uses commit time rather than arrival time, so reports are reproducible even with late-arriving changes.
    """
    return history.state_as_of(
        read_valid_changes(spark, data_dir, ORDERS), ORDERS, epoch_millis(moment)
    )


def net_changes(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 1, 2, tzinfo=UTC),
    end: datetime = datetime(2025, 1, 5, tzinfo=UTC),
) -> DataFrame:
    """Compute the net insert, update or delete for each order between ``start`` and ``end``.

    An incremental load applies these instead of every change. Changes that cancel out produce no row.
    """
    return history.compute_net_changes(
        read_valid_changes(spark, data_dir, ORDERS),
        ORDERS,
        epoch_millis(start),
        epoch_millis(end),
    )


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every version of each customer with its validity interval.

    This is a type 2 slowly changing dimension (SCD2). A deleted customer has no current version.
    """
    return history.build_scd2_history(
        read_valid_changes(spark, data_dir, CUSTOMERS), CUSTOMERS
    )


def column_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns changed by each order update, with their old and new values.

    Updates rarely include a before image, so each is compared with the order's previous change.
    """
    return history.column_changes(read_valid_changes(spark, data_dir, ORDERS), ORDERS)


def order_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences and distinct orders for each status transition.

    Transitions show the actual order lifecycle, which a current-state table does not retain.
    """
    transitions = history.value_transitions(
        read_valid_changes(spark, data_dir, ORDERS), ORDERS, "status"
    )
    return transitions.toDF("from_status", "to_status", "n_transitions", "n_orders")


def order_price_at_creation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each inserted order to its product's price and stock flag as of the order's LSN.

    Joining to the current product would give today's price for an old order.
    """
    inserts = read_valid_changes(spark, data_dir, ORDERS, operations=[INSERT]).where(
        isnotnull("src_lsn")
    )
    projected_inserts = inserts.selectExpr(
        "after.id AS order_id", "src_lsn", "after.product_id", "offset", "partition"
    )
    orders = keep_latest(
        projected_inserts, ["order_id", "src_lsn"], log_order()
    ).select(
        "order_id",
        col("src_lsn").alias("order_lsn"),
        "product_id",
        max_change_order_at(col("src_lsn")).alias("place"),
    )

    product_changes = read_valid_changes(spark, data_dir, PRODUCTS).where(
        ~is_streamed() | isnotnull("src_lsn")
    )
    live_attributes = when(
        ~is_delete(),
        struct(col("src_lsn").alias("product_lsn"), "after.price", "after.in_stock"),
    )
    product_versions = product_changes.select(
        col("image.id").alias("product_id"),
        change_order().alias("place"),
        struct(live_attributes.alias("live")).alias("version"),
    )
    joined_df = as_of_join(
        orders, product_versions, on=["product_id"], order="place", value="version"
    )
    return joined_df.select("order_id", "order_lsn", "product_id", "version.live.*")


def key_change_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each customer primary key change with the customer's final id.

    Use this to resolve references to an old id, however many times it has changed since.
    """
    return resolve_key_chains(
        find_key_changes(
            read_valid_changes(spark, data_dir, CUSTOMERS, operations=[INSERT, DELETE]),
            "id",
        )
    )


def _split_by_table(df: DataFrame) -> list[DataFrame]:
    """Split rows into orders, customers and products, materializing them so messages are parsed only once."""
    return list(
        materialize_by(df, "table_name", [table.name for table in TABLES]).values()
    )
