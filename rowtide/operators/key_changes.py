"""Primary key changes, which appear in the log as a delete and an insert at the same LSN."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    isnotnull,
    lit,
    when,
    zeroifnull,
)

from rowtide.functions.changes import DELETE, INSERT
from rowtide.operators.joins import as_of_join, lookup_join
from rowtide.storage import materialize


def find_key_changes(changes: DataFrame, key: str) -> DataFrame:
    """Find LSNs where a table's valid changes delete exactly one ``old_id`` and insert one different ``new_id``."""
    op = col("cdc_op")
    key_value = col("image")[key]
    deleted_key = when(op == DELETE, key_value)
    inserted_key = when(op == INSERT, key_value)
    per_lsn = (
        changes.where(isnotnull("src_lsn") & op.isin(DELETE, INSERT))
        .groupBy("src_lsn")
        .agg(
            when(F.min(deleted_key) == F.max(deleted_key), F.min(deleted_key)).alias(
                "old_id"
            ),
            when(F.min(inserted_key) == F.max(inserted_key), F.min(inserted_key)).alias(
                "new_id"
            ),
        )
    )
    return per_lsn.where("old_id <> new_id")


def resolve_key_chains(key_changes: DataFrame) -> DataFrame:
    """Add the ``final_id`` and the number of ``hops`` to reach it to each row of :func:`find_key_changes`.

    Uses pointer jumping: each key change starts with a pointer to the next change of its new ID. Each
    iteration replaces it with its successor's pointer, so a chain of n changes takes log2(n) iterations.
    """
    key_changes = materialize(key_changes)
    successors = key_changes.select(
        col("old_id").alias("new_id"), "src_lsn", col("src_lsn").alias("next_lsn")
    )
    lsn_descending = bitwise_not("src_lsn")
    with_next_lsn = as_of_join(
        key_changes, successors, ["new_id"], lsn_descending, "next_lsn", strict=True
    )
    chains = materialize(
        with_next_lsn.withColumns(
            {"final_id": col("new_id"), "hops": lit(1).cast("long")}
        )
    )
    while not chains.where(isnotnull("next_lsn")).isEmpty():
        successor_lookup = chains.selectExpr(
            "src_lsn AS next_lsn", "struct(next_lsn, final_id, hops) AS ahead"
        )
        chains = materialize(
            lookup_join(chains, successor_lookup, ["next_lsn"]).select(
                *key_changes.columns,
                "ahead.next_lsn",
                coalesce("ahead.final_id", "final_id").alias("final_id"),
                (col("hops") + zeroifnull("ahead.hops")).alias("hops"),
            )
        )
    return chains.drop("next_lsn")
