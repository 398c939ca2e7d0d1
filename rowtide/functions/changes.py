"""Column expressions for change events: operation type, row image, validation and ordering."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import col, isnull, lit, struct, when

from rowtide.functions.columns import first_match

# CDC operation codes and their labels in the archive.
INSERT = "c"
UPDATE = "u"
DELETE = "d"
SNAPSHOT_READ = "r"
OPERATION_LABELS = {
    INSERT: "INSERT",
    UPDATE: "UPDATE",
    DELETE: "DELETE",
    SNAPSHOT_READ: "SNAPSHOT",
}

CHANGE_ORDER_TYPE = (
    "struct<is_streamed: boolean, lsn: bigint, offset: bigint, partition: int>"
)

_LAST_OFFSET = 2**63 - 1
_LAST_PARTITION = 2**31 - 1


def operation_label(op: Column) -> Column:
    """Map an operation code to its label, or UNKNOWN."""
    return first_match(
        (op == code, label) for code, label in OPERATION_LABELS.items()
    ).otherwise("UNKNOWN")


def row_image(op: Column, before: Column, after: Column) -> Column:
    """Return the after image, or the before image for deletes, which have no after image."""
    return when(op == DELETE, before).otherwise(after)


def has_null_key(image: Column, keys: Sequence[str]) -> Column:
    """Return whether any key column of a row image is null."""
    return reduce(operator.or_, (image[key].isNull() for key in keys))


def rejection_reason(op: Column, image: Column, is_key_null: Column) -> Column:
    """Return the reason a change cannot be applied, or null if it is valid."""
    reason = when(image.isNull(), "missing_image").when(is_key_null, "null_key")
    return when(op.isin(*OPERATION_LABELS), reason).otherwise("unknown_op")


def is_valid() -> Column:
    """Return whether an event is a change that can be applied."""
    return isnull("failure_reason")


def is_delete() -> Column:
    return col("cdc_op") == DELETE


def is_streamed() -> Column:
    """Return whether a change comes from the transaction log rather than a snapshot."""
    return col("cdc_op") != SNAPSHOT_READ


def change_order() -> Column:
    """Return a struct sort key that orders a row's changes from oldest to newest, nulls first.

    Snapshot reads sort before all other changes, because a transaction that was open during the
    snapshot later emits changes with an LSN lower than the snapshot's.
    """
    return struct(
        is_streamed().alias("is_streamed"),
        col("src_lsn").alias("lsn"),
        "offset",
        "partition",
    )


def log_order() -> Column:
    """Return a sort key that orders changes by log position, without special handling of snapshot reads."""
    return struct("src_lsn", "offset", "partition")


def max_change_order_at(lsn: Column, streamed: Column | bool = True) -> Column:
    """Return the :func:`change_order` key that sorts after every message with this LSN."""
    return struct(
        lit(streamed).alias("is_streamed"),
        lsn.alias("lsn"),
        lit(_LAST_OFFSET).alias("offset"),
        lit(_LAST_PARTITION).alias("partition"),
    )
