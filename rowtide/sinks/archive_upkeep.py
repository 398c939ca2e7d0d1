"""Archive compaction and redaction.

Each operation writes a new archive and leaves the old one untouched, so an interrupted rewrite loses no data.
The archive's owner is responsible for switching readers over and removing the old folder.
"""

from __future__ import annotations

from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    octet_length,
    struct,
    unix_micros,
    when,
)

from rowtide.concurrency import run_concurrently
from rowtide.functions.changes import change_order, is_delete, is_valid
from rowtide.functions.columns import struct_field_paths
from rowtide.operators.joins import lookup_join
from rowtide.operators.merging import keep_latest
from rowtide.operators.positions import POSITION_COLUMNS
from rowtide.operators.skew import build_hot_key_predicate
from rowtide.operators.stacking import union_tables
from rowtide.sinks.archive import DATE_PARTITIONS, Archive, event_date
from rowtide.sinks.lake import Lake
from rowtide.storage import materialize
from rowtide.tables import Table

TARGET_FILE_BYTES = 128 << 20


def compact(
    old: Archive, new: Archive, target_file_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Compact an archive into a few files per day, keeping the earliest archived row for each position.

    A single range shuffle both co-locates duplicates and splits the rows into even partitions of
    the target size, so a high-volume day gets many files and a low-volume day gets one. A small
    archive still uses one partition per core, which adds at most that many files.
    """
    df = old.read()
    range_columns = [*DATE_PARTITIONS, *POSITION_COLUMNS]
    if build_hot_key_predicate(df, POSITION_COLUMNS) is not None:
        # Range partitioning cannot split a hot key, so deduplicate first to avoid skew.
        df = keep_latest(df, POSITION_COLUMNS, -unix_micros("processed_at"))
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism,
        ceil(old.size() / target_file_bytes),
    )
    row_number = F.row_number().over(
        Window.partitionBy(*range_columns).orderBy("processed_at")
    )
    new.create(
        df.repartitionByRange(num_partitions, *range_columns)
        .withColumn("copy", row_number)
        .where("copy = 1")
    )


def compact_all(old: Lake, new: Lake) -> DataFrame:
    """Compact each table's archive and report retained rows, removed rows and payload bytes per table and day."""
    tasks = (
        partial(compact, archive, new.archives[name])
        for name, archive in old.archives.items()
    )
    run_concurrently(old.location.spark, *tasks)

    def read_archive_rows(lake: Lake, *columns: Column) -> DataFrame:
        return lake.read_archives().select(
            "table_name", event_date().alias("event_date"), *columns
        )

    before_df = read_archive_rows(old, lit(True).alias("was_there"))
    after_df = read_archive_rows(
        new, lit(True).alias("is_kept"), octet_length("raw_value").alias("bytes")
    )
    return (
        union_tables([before_df, after_df])
        .groupBy("table_name", "event_date")
        .agg(
            count("is_kept").alias("n_rows"),
            (count("was_there") - count("is_kept")).alias("n_removed"),
            F.sum("bytes").alias("raw_bytes"),
        )
    )


def redact_deleted_rows(old: Archive, new: Archive, table: Table) -> None:
    """Copy a table's archive, nulling ``raw_value`` in messages that reference a row whose latest change is a delete.

    A message references a row if its before or after image has the row's key. The archive holds no tombstones,
    so a null ``raw_value`` marks a redacted message. Its position, operation and LSN are preserved.
    """

    def extract_key(image_column: str) -> Column:
        return when(
            isnotnull(image_column),
            struct(*struct_field_paths(image_column, table.keys)),
        )

    position_keys = ["partition", "offset"]
    keyed_events = materialize(
        old.events(table).select(
            *position_keys,
            "cdc_op",
            "src_lsn",
            when(is_valid(), extract_key("image")).alias("row_key"),
            array_compact(array(extract_key("before"), extract_key("after"))).alias(
                "row_keys"
            ),
        )
    )
    changes = keyed_events.where(isnotnull("row_key")).drop("row_keys")
    deleted_keys = materialize(
        keep_latest(changes, ["row_key"], change_order())
        .where(is_delete())
        .select("row_key")
    )
    key_references = keyed_events.select(
        *position_keys, explode("row_keys").alias("row_key")
    )
    positions_to_redact = materialize(
        lookup_join(key_references, deleted_keys, ["row_key"], "left_semi")
        .select(*position_keys)
        .distinct()
    )
    flagged_df = lookup_join(
        old.read(), positions_to_redact.withColumn("erased", lit(True)), position_keys
    )
    new.create(
        flagged_df.withColumn("raw_value", when(isnull("erased"), col("raw_value")))
    )
