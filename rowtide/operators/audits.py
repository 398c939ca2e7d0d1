"""Audits of message delivery and replica consistency. All functions expect validated change events."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_distinct,
    isnotnull,
    min_by,
    struct,
    when,
)

from rowtide.functions.changes import is_delete, is_streamed
from rowtide.functions.columns import (
    struct_field_paths,
    first_match,
    with_barrier_column,
)
from rowtide.operators.merging import get_live_rows
from rowtide.operators.sequences import SkewAwareWindow, max_before
from rowtide.operators.stacking import union_with_label
from rowtide.operators.wire_columns import encode_columns
from rowtide.tables import Table, get_common_keys

MISSING_IN_REPLICA = "missing_in_replica"
MISSING_IN_SOURCE = "missing_in_source"
DIFFERENT = "different"


def find_redeliveries(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find changes (same key, operation and LSN) at multiple Kafka positions, and flag conflicting after images."""
    deliveries = changes.where(isnotnull("src_lsn")).select(
        "table_name",
        *struct_field_paths("image", keys),
        "cdc_op",
        "src_lsn",
        "partition",
        "offset",
        "kafka_ts",
        when(~is_delete(), col("after")).alias("after"),
    )
    delivery_stats = (
        deliveries.distinct()
        .groupBy("src_lsn", *keys, "cdc_op", "table_name")
        .agg(
            count("*").alias("n_deliveries"),
            F.min("kafka_ts").alias("first_seen"),
            F.max("kafka_ts").alias("last_seen"),
            (~F.min("after").eqNullSafe(F.max("after"))).alias("conflicting"),
        )
    )
    return delivery_stats.where(col("n_deliveries") > 1).select(
        "table_name",
        *keys,
        "cdc_op",
        "src_lsn",
        "n_deliveries",
        "first_seen",
        "last_seen",
        "conflicting",
    )


def find_out_of_order_changes(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find streamed changes that arrived after a higher LSN (``newer_lsn``) for the same key and partition."""
    streamed = changes.where(is_streamed() & isnotnull("src_lsn")).select(
        "topic",
        "partition",
        "offset",
        *struct_field_paths("image", keys),
        "cdc_op",
        "src_lsn",
    )
    offset_window = SkewAwareWindow.of(
        streamed, [*keys, "topic", "partition"], ["offset"]
    )
    # Duplicates cannot change the ordering result, so deduplicate last, when few rows remain.
    return (
        offset_window.with_columns(newer_lsn=max_before("src_lsn"))
        .rows.where("src_lsn < newer_lsn")
        .distinct()
    )


def find_multi_partition_keys(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Find keys whose changes span multiple Kafka partitions and therefore have no ordering guarantee.

    ``home_partition`` is the partition with the most distinct messages for the key (the lowest on a tie),
    and ``n_strays`` counts the messages in other partitions.
    """
    positions = changes.select(
        "table_name", *struct_field_paths("image", keys), "partition", "offset"
    )
    per_partition = positions.groupBy("table_name", *keys, "partition").agg(
        count_distinct("offset").alias("n")
    )
    per_key = per_partition.groupBy("table_name", *keys).agg(
        count("*").alias("n_partitions"),
        min_by("partition", struct(-col("n"), "partition")).alias("home_partition"),
        F.sum("n").alias("n_messages"),
        (F.sum("n") - F.max("n")).alias("n_strays"),
    )
    return per_key.where(col("n_partitions") > 1)


def reconcile(
    changes: DataFrame, tables: Sequence[Table], sources: Mapping[str, DataFrame]
) -> DataFrame:
    """Find keys where the replica derived from ``changes`` differs from ``sources``, keyed by table name.

    Rows are compared in wire format on the declared columns. All tables share one aggregation and one
    join, which reuses the aggregation's partitioning.
    """
    keys = get_common_keys(tables)
    replica = col("_replica")
    source = col("_source")

    def encode_source_rows(table: Table) -> DataFrame:
        encoded = encode_columns(sources[table.name].select(*table.columns))
        return encoded.select(*keys, struct("*").alias("_source"))

    def list_differing_columns(table: Table) -> Column:
        names = (
            when(~replica[name].eqNullSafe(source[name]), name)
            for name in table.value_columns
        )
        return concat_ws(",", *names)

    all_sources = union_with_label(
        {table.name: encode_source_rows(table) for table in tables}, "table_name"
    )
    joined = get_live_rows(changes, keys, col("after").alias("_replica")).join(
        all_sources, [*keys, "table_name"], "full"
    )
    missing_status = when(replica.isNull(), MISSING_IN_REPLICA).when(
        source.isNull(), MISSING_IN_SOURCE
    )
    differing_columns = first_match(
        (col("table_name") == table.name, list_differing_columns(table))
        for table in tables
    )
    return (
        with_barrier_column(
            joined,
            "differing_columns",
            when(missing_status.isNull(), differing_columns),
        )
        .where(~col("differing_columns").eqNullSafe(""))
        .select(
            "table_name",
            *keys,
            missing_status.otherwise(DIFFERENT).alias("finding"),
            "differing_columns",
        )
    )
