"""Detect and mitigate data skew from hot keys and unbalanced input partitions.

Sampling here only affects how work is distributed, never which rows are returned.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_list,
    from_json,
    lit,
    monotonically_increasing_id,
    pmod,
    size,
    sort_array,
    spark_partition_id,
    struct,
    to_json,
)

# A key with fewer rows than this is never worth splitting across tasks.
MIN_HOT_ROWS_SETTING = "spark.rowtide.minHotKeyRows"
_DEFAULT_MIN_HOT_ROWS = 50_000

# A join key is hot if it has at least this fraction of the rows, so there are at most about 500 hot keys.
_HOT_KEY_FRACTION = 0.002
_SAMPLES_PER_HOT_KEY = 100

# Spark's scan splits are 4 to 128 MiB by default, but JSON processing justifies a task for far less compressed input.
_LEAST_SCAN_TASK_BYTES = 4 << 20
_FULL_SCAN_TASK_BYTES = 128 << 20
_JSON_TASK_BYTES = 256 << 10
_MIN_SPEEDUP = 3

# Maximum file bytes per task in a micro-batch. Messages are about ten times larger once read into memory.
BATCH_TASK_BYTES_SETTING = "spark.rowtide.batchTaskBytes"
_DEFAULT_BATCH_TASK_BYTES = 8 << 20

# Catalyst estimates exbibytes for sources without size statistics, such as a message broker.
_UNKNOWN_BYTES = 1 << 50


def get_min_hot_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(MIN_HOT_ROWS_SETTING, str(_DEFAULT_MIN_HOT_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Catalyst's size estimate, which for a scan is the total file size."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within the session's auto broadcast join threshold."""
    return (
        estimate_size_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def salt_column(columns: Sequence[str], n_salts: int) -> Column:
    """Return a salt in ``[0, n_salts)`` for each row.

    Salts are stable across task retries, and identical rows in different partitions are salted independently.
    """
    return pmod(F.hash(*columns, spark_partition_id()), lit(n_salts))


def rebalance_scan(df: DataFrame, files: DataFrame | None = None) -> DataFrame:
    """Repartition a Parquet scan across the cores if its partitions are heavily skewed.

    Skew comes from a few small files, a few huge row groups, or many highly compressible
    duplicates. Parsing or serializing a row as JSON costs several times more than shuffling it. An input
    with a full split per core is never repartitioned. If ``df`` is filtered, pass the unfiltered scan as ``files``.
    """
    files = df if files is None else files
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimate_size_bytes(files)
    n_tasks = min(n_cores, size_bytes // _JSON_TASK_BYTES)
    if n_tasks < _MIN_SPEEDUP or size_bytes >= n_cores * _FULL_SCAN_TASK_BYTES:
        return df
    has_few_splits = n_tasks >= _MIN_SPEEDUP * ceil(size_bytes / _LEAST_SCAN_TASK_BYTES)
    if has_few_splits or n_tasks * _max_partition_fraction(files) >= _MIN_SPEEDUP:
        return df.repartition(n_tasks, "_metadata.row_index")
    return df


def repartition_by_size(df: DataFrame, position_cols: Sequence[str] = ()) -> DataFrame:
    """Repartition a micro-batch before caching, so larger batches get more partitions rather than larger ones.

    A scan gives each core an equal share of the compressed files, up to 128 MiB, and never splits a row group.
    Once cached, such a partition is a single block of a gigabyte or more.

    Rows are distributed by scan position, which also spreads duplicates of the same message. Row order after a
    shuffle can change on task retry, so previously shuffled input needs ``position_cols`` to distinguish its rows.
    """
    spark = df.sparkSession
    size_bytes = estimate_size_bytes(df)
    task_bytes = int(
        spark.conf.get(BATCH_TASK_BYTES_SETTING, str(_DEFAULT_BATCH_TASK_BYTES))
    )
    if not task_bytes < size_bytes < _UNKNOWN_BYTES:
        return df
    min_partitions = min(
        spark.sparkContext.defaultParallelism, size_bytes // _JSON_TASK_BYTES
    )
    partition_cols = (
        [*position_cols, spark_partition_id()]
        if position_cols
        else [monotonically_increasing_id()]
    )
    return df.repartition(
        max(ceil(size_bytes / task_bytes), min_partitions), *partition_cols
    )


def collect_as_array_literal(small_df: DataFrame, column: str) -> tuple[Column, int]:
    """Collect a column into a sorted array literal and return it with its length. The row count must be bounded."""
    array_df = small_df.select(sort_array(collect_list(column)).alias("found"))
    array_json, n_values = array_df.select(to_json("found"), size("found")).first()
    return from_json(lit(array_json), array_df.schema["found"].dataType), n_values


def build_hot_key_predicate(df: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a predicate matching the hot keys found by sampling, or None if there are none."""
    n_rows = df.count()
    hot_threshold = max(get_min_hot_rows(df.sparkSession), n_rows * _HOT_KEY_FRACTION)
    if n_rows <= hot_threshold:
        return None
    key = struct(*keys)
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / hot_threshold)
    sample_counts = (
        df.select(key.alias("key")).sample(fraction, seed=0).groupBy("key").count()
    )
    hot_keys, n_hot = collect_as_array_literal(
        sample_counts.where(col("count") >= hot_threshold * fraction), "key"
    )
    return array_contains(hot_keys, key) if n_hot else None


def _max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition. Counting rows in a Parquet scan reads no columns."""
    partition_counts = (
        df.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    return partition_counts.select(F.max("count") / F.sum("count")).first()[0] or 0.0
