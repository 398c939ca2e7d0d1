"""Traffic metrics for a change stream. All use partial aggregation to reduce rows before any shuffle."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    isnull,
    lit,
    octet_length,
    percentile_approx,
    struct,
    unix_millis,
    when,
    window,
    xxhash64,
    zeroifnull,
)

from rowtide.functions.changes import (
    DELETE,
    INSERT,
    SNAPSHOT_READ,
    UPDATE,
    is_delete,
    is_streamed,
    is_valid,
)
from rowtide.functions.columns import struct_field_paths
from rowtide.functions.times import FIRST_MILLI, LAST_MILLI, utc_date
from rowtide.operators.positions import POSITION_COLUMNS
from rowtide.operators.skew import salt_column

# 2**14 sketch buckets give a standard error of 0.8%.
_SKETCH_BITS = 14

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000
_LAG_QUANTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# Tracking this many items per potential frequent value limits the count error to a few percent of the threshold.
_TRACKED_PER_FREQUENT_VALUE = 50
_SKETCH_MERGE_GROUPS = 256

_OPERATION_COUNT_COLUMNS = {
    INSERT: "n_inserts",
    UPDATE: "n_updates",
    DELETE: "n_deletes",
}


def partition_traffic(messages: DataFrame) -> DataFrame:
    """Summarize messages, tombstones, duplicates, bytes and offsets per topic partition without shuffling payloads."""
    value_bytes = zeroifnull("bytes")
    return (
        _deduplicate_messages(messages)
        .groupBy("topic", "partition")
        .agg(
            count("*").alias("n_messages"),
            count_if(isnull("bytes")).alias("n_tombstones"),
            F.sum(col("copies") - 1).alias("n_repeats"),
            F.sum(value_bytes).alias("value_bytes"),
            F.max(value_bytes).alias("max_value_bytes"),
            F.min("offset").alias("min_offset"),
            F.max("offset").alias("max_offset"),
            F.max("timestamp").alias("last_timestamp"),
        )
    )


def partition_backlog(unread_messages: DataFrame) -> DataFrame:
    """Summarize a consumer's backlog size and age per topic partition. The input needs an ``is_expired`` column."""
    return (
        _deduplicate_messages(unread_messages, "is_expired")
        .groupBy("topic", "partition")
        .agg(
            F.min("offset").alias("next_offset"),
            count("*").alias("n_waiting"),
            F.sum(zeroifnull("bytes")).alias("waiting_bytes"),
            F.min("timestamp").alias("oldest_waiting"),
            count_if("is_expired").alias("n_past_retention"),
        )
    )


def merge_counts(
    events: DataFrame, keys: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count all events, distinct upserted keys and distinct deleted keys, per group or overall."""
    per_key = events.groupBy(*by, *struct_field_paths("image", keys)).agg(
        count("*").alias("_events"),
        bool_or(is_valid() & ~is_delete()).alias("_upserted"),
        bool_or(is_valid() & is_delete()).alias("_deleted"),
    )
    return per_key.groupBy(*by).agg(
        zeroifnull(F.sum("_events")).alias("n_events"),
        count_if("_upserted").alias("n_upserts"),
        count_if("_deleted").alias("n_delete_keys"),
    )


def change_rates(events: DataFrame, window_duration: str) -> DataFrame:
    """Count valid changes by operation, tombstones and rejects, per table and tumbling window of arrival time."""
    valid_op = when(is_valid(), col("cdc_op"))
    count_columns = {**_OPERATION_COUNT_COLUMNS, SNAPSHOT_READ: "n_snapshots"}
    counts = events.groupBy("table_name", window("kafka_ts", window_duration)).agg(
        *(count_if(valid_op == op).alias(name) for op, name in count_columns.items()),
        count_if("is_tombstone").alias("n_tombstones"),
        count_if(~is_valid() & ~col("is_tombstone")).alias("n_rejected"),
    )
    return counts.selectExpr(
        "table_name", "window.start AS window_start", "* EXCEPT (table_name, window)"
    )


def estimate_changed_keys(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count changes and estimate distinct keys per table, for each arrival date and for the period 'all'.

    The overall estimate merges the daily HyperLogLog sketches, so the changes are scanned once.
    """
    daily = changes.groupBy("table_name", utc_date("kafka_ts").alias("day")).agg(
        count("*").alias("n_changes"),
        hll_sketch_agg(
            xxhash64(*struct_field_paths("image", keys)), _SKETCH_BITS
        ).alias("sketch"),
    )
    return (
        daily.withColumn(
            "period", explode(array(col("day").cast("string"), lit("all")))
        )
        .groupBy("table_name", "period")
        .agg(
            F.sum("n_changes").alias("n_changes"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_keys"),
        )
    )


def lag_quantiles(changes: DataFrame) -> DataFrame:
    """Compute approximate quantiles and exact max of commit-to-arrival lag for streamed changes, per table and day."""
    commit_ms = col("src_ts_ms")
    lags = changes.where(
        is_streamed() & commit_ms.between(FIRST_MILLI, LAST_MILLI)
    ).select(
        "table_name",
        "partition",
        "offset",
        utc_date("kafka_ts").alias("arrival_date"),
        (unix_millis("kafka_ts") - commit_ms).alias("lag"),
    )
    quantiles = percentile_approx(
        "lag", list(_LAG_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    return (
        lags.distinct()
        .groupBy("table_name", "arrival_date")
        .agg(
            count("*").alias("n_changes"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(_LAG_QUANTILES)
            ),
            F.max("lag").alias("max_lag_ms"),
        )
    )


def frequent_values(
    changes: DataFrame,
    columns_by_table: Mapping[str, Sequence[str]],
    support: float = 0.01,
) -> DataFrame:
    """Find values with a relative frequency of roughly ``support`` or more in the given image columns.

    Each task builds a fixed-size frequent-items sketch per column. Sketches are merged in two stages, so
    no single task receives them all. Every value reaching ``support`` is found, and none below half of it is reported.
    """
    candidates = (
        struct(
            lit(f"{table}.{column}").alias("key_name"),
            when(col("table_name") == table, col("image")[column]).alias("key_value"),
        )
        for table in columns_by_table
        for column in columns_by_table[table]
    )
    top_k = ceil(2 / support)
    max_items_tracked = top_k * _TRACKED_PER_FREQUENT_VALUE
    sketches = (
        changes.select(inline(array(*candidates)))
        .where(isnotnull("key_value"))
        .withColumn("merger", salt_column([], _SKETCH_MERGE_GROUPS))
        .groupBy("key_name", "merger")
        .agg(
            count("*").alias("n"),
            expr(f"approx_top_k_accumulate(key_value, {max_items_tracked})").alias(
                "sketch"
            ),
        )
        .groupBy("key_name")
        .agg(
            F.sum("n").alias("n_total"),
            expr(
                f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_items_tracked}), {top_k})"
            ).alias("top"),
        )
    )
    top_values = sketches.select(
        "key_name", inline("top").alias("key_value", "approx_count"), "n_total"
    )
    return top_values.where(col("approx_count") >= col("n_total") * (0.75 * support))


def summarize_transactions(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per source transaction, across tables, including a count of its missing changes.

    A transaction numbers its changes to each table from 1, so a gap below the highest sequence number
    indicates a missing change. Changes and sequence numbers are deduplicated in a single shuffle
    on those values, which distributes even a very large transaction across all tasks.
    """
    sequence_number = col("tx_table_order")
    tx_changes = changes.where(is_streamed() & isnotnull("src_tx_id")).select(
        "src_tx_id",
        "table_name",
        *struct_field_paths("image", keys),
        "cdc_op",
        "src_lsn",
        "src_ts_ms",
        when(sequence_number > 0, sequence_number).alias("_number"),
    )
    group_keys = ["src_tx_id", "table_name"]
    change_keys = [*keys, "cdc_op", "src_lsn"]
    deduplicated = tx_changes.groupingSets(
        [[*group_keys, *change_keys], [*group_keys, "_number"]],
        *group_keys,
        *change_keys,
        "_number",
    ).agg(F.max("src_ts_ms").alias("commit_ms"))
    per_table = deduplicated.groupBy(*group_keys).agg(
        *(
            count_if(col("cdc_op") == op).alias(name)
            for op, name in _OPERATION_COUNT_COLUMNS.items()
        ),
        F.min("src_lsn").alias("first_lsn"),
        F.max("src_lsn").alias("last_lsn"),
        F.max("commit_ms").alias("commit_ms"),
        (zeroifnull(F.max("_number")) - count("_number")).alias("n_missing"),
    )
    return per_table.groupBy("src_tx_id").agg(
        *(F.sum(name).alias(name) for name in _OPERATION_COUNT_COLUMNS.values()),
        count("*").alias("n_tables"),
        F.min("first_lsn").alias("first_lsn"),
        F.max("last_lsn").alias("last_lsn"),
        F.max("commit_ms").alias("commit_ms"),
        F.sum("n_missing").alias("n_missing"),
    )


def _deduplicate_messages(messages: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per Kafka position, with its ``timestamp``, number of ``copies`` and value size in ``bytes``."""
    value_bytes = octet_length("value").cast("long").alias("bytes")
    return messages.groupBy(
        *POSITION_COLUMNS, "timestamp", value_bytes, *extra_columns
    ).agg(count("*").alias("copies"))
