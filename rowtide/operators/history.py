"""Historical queries over the change log: point-in-time state, row versions and column-level changes.

Every function operates on the valid changes of a single table.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    equal_null,
    inline,
    isnotnull,
    isnull,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from rowtide.functions.changes import CHANGE_ORDER_TYPE, UPDATE, change_order, is_delete
from rowtide.functions.columns import struct_field_paths
from rowtide.operators.merging import get_live_rows
from rowtide.operators.sequences import (
    SkewAwareWindow,
    lead_value,
    lag_value,
    preceding_sum,
)
from rowtide.tables import Table

SORT_KEY_TYPE = f"struct<order: {CHANGE_ORDER_TYPE}, commit_ms: bigint>"


def state_as_of(changes: DataFrame, table: Table, commit_ms: int) -> DataFrame:
    """Return the table state from changes committed at or before ``commit_ms``, regardless of arrival time."""
    live_rows = get_live_rows(
        changes.where(col("src_ts_ms") <= commit_ms), table.keys, "after", "src_ts_ms"
    )
    return live_rows.select(
        *struct_field_paths("after", table.columns),
        col("cdc_op").alias("_cdc_op"),
        col("src_lsn").alias("_cdc_lsn"),
        col("src_ts_ms").alias("commit_ms"),
    )


def compute_net_changes(
    changes: DataFrame, table: Table, from_ms: int, to_ms: int
) -> DataFrame:
    """Return the net ``action`` per key between the table states at two commit times.

    Both states are computed in one aggregation to avoid a join. Keys with no net change are omitted.
    """
    commit_ms = col("src_ts_ms")
    from_row = col("_earlier")
    to_row = col("_later")

    def row_as_of(as_of_ms: int) -> Column:
        return max_by(
            when(~is_delete(), col("after")),
            when(commit_ms <= as_of_ms, change_order()),
        )

    states = (
        changes.where(commit_ms <= max(from_ms, to_ms))
        .groupBy(*struct_field_paths("image", table.keys))
        .agg(row_as_of(from_ms).alias("_earlier"), row_as_of(to_ms).alias("_later"))
    )
    action = (
        when(from_row.isNull(), "INSERT")
        .when(to_row.isNull(), "DELETE")
        .otherwise("UPDATE")
    )
    return (
        states.where(~from_row.eqNullSafe(to_row))
        .select(action.alias("action"), coalesce(to_row, from_row).alias("row"))
        .select("action", *struct_field_paths("row", table.columns))
    )


def tracked_values(
    changes: DataFrame, keys: Sequence[str], columns: Iterable[str]
) -> DataFrame:
    """Select each change's key, sort key (``_place``, whose last field is the commit time) and ``_value``.

    The value is a struct of the tracked columns, or null for a delete.
    """
    sort_key = struct(
        change_order().alias("order"), col("src_ts_ms").alias("commit_ms")
    )
    return changes.select(
        *struct_field_paths("image", keys),
        sort_key.alias("_place"),
        _value_after(columns).alias("_value"),
    )


def collapse_value_runs(
    values: DataFrame, keys: Sequence[str], resume_from: DataFrame | None = None
) -> DataFrame:
    """Reduce :func:`tracked_values` to the first row of each run of consecutive equal values.

    ``_run`` numbers each key's runs from 1, ``_version`` is the running count of non-delete runs, and
    ``_until`` is the sort key of the next run. ``resume_from`` may contain one earlier run per key,
    which summarizes that key's prior history. Numbering continues from that run.
    """
    increments = values.withColumns(
        {"_run": lit(1).cast("long"), "_version": isnotnull("_value").cast("long")}
    )
    if resume_from is not None:
        increments = increments.unionByName(resume_from.select(*increments.columns))
    runs = (
        SkewAwareWindow.of(increments, keys, ["_place"])
        .with_columns(_previous=lag_value(struct("_value")))
        .where(~struct("_value").eqNullSafe(col("_previous")))
        .with_columns(
            _runs=preceding_sum("_run"),
            _versions=preceding_sum("_version"),
            _until=lead_value("_place"),
        )
    )
    return runs.rows.select(
        *values.columns,
        (zeroifnull("_runs") + col("_run")).alias("_run"),
        (zeroifnull("_versions") + col("_version")).alias("_version"),
        "_until",
    )


def build_scd2_history(changes: DataFrame, table: Table) -> DataFrame:
    """Build an SCD Type 2 history: one row per key and version, with its validity interval in LSNs and commit times."""
    runs = collapse_value_runs(
        tracked_values(changes, table.keys, table.value_columns or table.keys),
        table.keys,
    )
    return runs.where(isnotnull("_value")).select(
        *table.keys,
        col("_version").alias("version"),
        *struct_field_paths("_value", table.value_columns),
        col("_place.order.lsn").alias("valid_from_lsn"),
        col("_place.commit_ms").alias("valid_from_ms"),
        col("_until.order.lsn").alias("valid_to_lsn"),
        col("_until.commit_ms").alias("valid_to_ms"),
        isnull("_until").alias("is_current"),
    )


def column_changes(changes: DataFrame, table: Table) -> DataFrame:
    """Return one row per update and changed column, with the old and new values as strings.

    Updates rarely include a before image, so the old values come from the key's preceding change.
    A duplicate message sorts next to the original and has the same values, so the change is reported once.
    """
    old, new = col("_old"), col("_value")
    comparisons = (
        struct(
            lit(name).alias("column_name"),
            old[name].cast("string").alias("old_value"),
            new[name].cast("string").alias("new_value"),
        )
        for name in table.columns
    )
    updates = _find_value_changes(changes, table.keys, table.columns).where(
        col("cdc_op") == UPDATE
    )
    compared = updates.select(
        "partition", "offset", *table.keys, "src_lsn", inline(array(*comparisons))
    )
    return compared.where(~equal_null("old_value", "new_value"))


def value_transitions(changes: DataFrame, table: Table, column: str) -> DataFrame:
    """How often, and in how many distinct rows, a column went from one value to another. A delete breaks the chain."""
    transition = col("_old")[column].alias("from_value"), col("_value")[column].alias(
        "to_value"
    )
    per_key = (
        _find_value_changes(changes, table.keys, [column])
        .groupBy(*transition, *table.keys)
        .agg(count("*").alias("_moves"))
    )
    return per_key.groupBy("from_value", "to_value").agg(
        F.sum("_moves").alias("n_transitions"), count("*").alias("n_rows")
    )


def _value_after(columns: Iterable[str]) -> Column:
    return when(~is_delete(), struct(*struct_field_paths("after", columns)))


def _find_value_changes(
    changes: DataFrame, keys: Sequence[str], columns: Iterable[str]
) -> DataFrame:
    """Return the changes that modify ``columns`` of a live row, with previous (``_old``) and new (``_value``) values."""
    values = changes.select(
        *struct_field_paths("image", keys),
        "cdc_op",
        "src_lsn",
        "offset",
        "partition",
        _value_after(columns).alias("_value"),
    )
    with_previous = (
        SkewAwareWindow.of(values, keys, [change_order()])
        .with_columns(_previous=lag_value(struct("_value")))
        .rows
    )
    return with_previous.withColumn("_old", col("_previous._value")).where(
        col("_old") != col("_value")
    )
