"""Running sums stored in a table instead of streaming state, so late rows are never dropped by a watermark."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from rowtide.operators.metrics import change_rates
from rowtide.sinks.batches import BatchId
from rowtide.sinks.keyed_table import KeyedTable
from rowtide.sinks.state import StateTable
from rowtide.storage import Location, empty_dataframe, materialize
from rowtide.tables import Table


def open_sums_table(location: Location, keys: Sequence[str]) -> KeyedTable:
    """Open a table that accumulates per-key sums across batches. Keys whose sums are all zero are dropped."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        measure_columns = [name for name in df.columns if name not in keys]
        sums_df = df.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in measure_columns)
        )
        return sums_df.where(
            reduce(operator.or_, (col(name) != 0 for name in measure_columns))
        )

    return KeyedTable(location, sum_by_key)


class ChangeRates:
    """Counts of inserts, updates, deletes and rejected events per table and arrival-time window."""

    def __init__(self, location: Location, window: str = "5 minutes") -> None:
        self._window = window
        self._sums = open_sums_table(location, ["table_name", "window_start"])

    def read(self) -> DataFrame:
        if self._sums.exists():
            return self._sums.read()
        schema = "table_name string, kafka_ts timestamp, cdc_op string, is_tombstone boolean, failure_reason string"
        return change_rates(
            empty_dataframe(self._sums.location.spark, schema), self._window
        )

    def write(self, events: DataFrame, batch_id: BatchId) -> None:
        """Add one batch of events to the running counts."""
        self._sums.write(change_rates(events, self._window), batch_id)


class LiveTotals:
    """Incrementally maintained row count and sums per group over a table's live rows.

    For each key in a batch, the stored row is retracted from its group and the new row is added
    to its own group, so the cost scales with the batch and large groups are never re-aggregated.
    Deltas are committed before the state they were derived from is updated, so a replay
    either skips them or recomputes the same deltas.
    """

    def __init__(
        self,
        location: Location,
        table: Table,
        by: Sequence[str],
        sums: Mapping[str, Column],
        database: str | None = None,
        state_format: str = "parquet",
    ) -> None:
        """``sums`` maps output names to row-level expressions, each a BIGINT or a DECIMAL of precision 38.

        ``database`` and ``state_format`` are passed to the :class:`StateTable` that stores the rows.
        """
        self._by = list(by)
        self._amounts = sums
        self._state = StateTable(location / "rows", table, database, state_format)
        self._sums = open_sums_table(location / "totals", by)

    def read(self) -> DataFrame:
        """Return ``n_rows`` and the sums for each group with live rows. A sum is null if all its inputs are null."""
        sums_df = (
            self._sums.read()
            if self._sums.exists()
            else self._contributions(self._state.read(), lit(1))
        )
        total_exprs = (
            when(col(f"_n_{name}") > 0, col(name)).alias(name) for name in self._amounts
        )
        return sums_df.select(*self._by, "n_rows", *total_exprs)

    def write(self, events: DataFrame, batch_id: BatchId) -> None:
        """Apply the valid changes in one batch."""
        changes = materialize(self._state.prepare(events))
        if not changes.isEmpty():
            self._sums.write(
                self._contributions(self._state.effect_of(changes), col("_cdc_sign")),
                batch_id,
            )
            self._state.merge_prepared(changes, batch_id)

    def _contributions(self, df: DataFrame, sign: Column) -> DataFrame:
        sign = sign.cast("long")
        delta_exprs = [sign.alias("n_rows")]
        for name, value in self._amounts.items():
            delta_exprs.append(when(sign > 0, value).otherwise(-value).alias(name))
            delta_exprs.append(
                when(value.isNotNull(), sign).otherwise(0).alias(f"_n_{name}")
            )
        return df.select(*self._by, *delta_exprs)
