"""Per-key window functions that stay parallel under key skew.

A standard window sends all rows for a key to one task. Here each hot key is split into slices of
consecutive rows, and the window runs per slice. Each slice is also aggregated to one summary row,
and the same window over those summaries gives the contribution from the other slices. The result
is identical to a standard window, and the plan falls back to one when there are no hot keys.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    get,
    greatest,
    isnotnull,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    struct,
    when,
)

from rowtide.functions.columns import with_barrier_column
from rowtide.operators.skew import (
    collect_as_array_literal,
    get_min_hot_rows,
    get_shuffle_partitions,
)
from rowtide.storage import materialize

# Caps the number of slice boundaries, sampled rows and broadcast summaries, regardless of input size.
_MAX_SLICES = 20_000
_SLICES_PER_TASK = 4
_SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class WindowFeature:
    """A per-key window computation over ``value`` that can be evaluated in slices.

    ``over`` applies the window function. ``summarize`` takes a slice's values and sort key and
    aggregates them to the single value used by other slices. ``combine`` merges a row's
    within-slice and cross-slice results.
    """

    value: Column | str
    over: Callable[[Column | str, WindowSpec], Column]
    summarize: Callable[[Column | str, Column], Column]
    combine: Callable[[Column, Column], Column] = coalesce


def lag_value(value: Column | str) -> WindowFeature:
    """Get ``value`` from the previous row. It must never be null; wrap nullable values in a struct."""
    return WindowFeature(value, lambda values, window: lag(values).over(window), max_by)


def lead_value(value: Column | str) -> WindowFeature:
    """Get ``value`` from the next row. It must never be null; wrap nullable values in a struct."""
    return WindowFeature(
        value, lambda values, window: lead(values).over(window), min_by
    )


def last_before(value: Column | str) -> WindowFeature:
    """Get the last non-null ``value`` from the preceding rows."""
    return WindowFeature(
        value,
        lambda values, window: last(values, ignorenulls=True).over(
            _preceding_rows_window(window)
        ),
        lambda values, sort_key: max_by(values, when(isnotnull(values), sort_key)),
    )


def max_before(value: Column | str) -> WindowFeature:
    """Compute the maximum of ``value`` over the preceding rows."""
    return _running_aggregate(value, F.max, greatest)


def preceding_min(value: Column | str) -> WindowFeature:
    """Compute the minimum of ``value`` over the preceding rows."""
    return _running_aggregate(value, F.min, least)


def preceding_sum(value: Column | str) -> WindowFeature:
    """Compute the sum of ``value`` over the preceding rows."""
    return _running_aggregate(
        value, F.sum, lambda local, carry: coalesce(local + carry, local, carry)
    )


@dataclass(frozen=True)
class SkewAwareWindow:
    """Rows partitioned by key and ordered for window functions. Chained operations share one shuffle."""

    _rows: DataFrame
    _keys: list[str]
    _order: list[Column | str]
    _is_sliced: bool

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
    ) -> SkewAwareWindow:
        """Partition by the ``keys`` columns and sort by the ``order_by`` expressions, ascending with nulls first.

        Rows are materialized with a unique tiebreaker ID, so even large runs of duplicates can be split.
        """
        staged = materialize(df.withColumn("_tie", monotonically_increasing_id()))
        keys, order_by = list(keys), [*order_by, "_tie"]
        sliced = _slice_hot_keys(staged, keys, order_by)
        return (
            cls(staged, keys, order_by, False)
            if sliced is None
            else cls(sliced, keys, order_by, True)
        )

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop("_tie", "_slice")

    def where(self, condition: Column) -> SkewAwareWindow:
        """Filter the rows. Subsequent window functions see only the remaining rows."""
        return replace(self, _rows=self._rows.where(condition))

    def with_columns(self, **columns: WindowFeature) -> SkewAwareWindow:
        """Add one window column per keyword argument."""
        if not self._is_sliced:
            return replace(self, _rows=self._windowed(self._rows, self._keys, columns))
        # Set the partition count explicitly: near-duplicate rows compress so well that AQE would coalesce the slices.
        slice_keys = [*self._keys, "_slice"]
        repartitioned = self._rows.repartition(
            get_shuffle_partitions(self._rows.sparkSession), *slice_keys
        )
        join_condition = (col("_slice") == col("_far_slice")) & (
            struct(*self._keys) == col("_far_key")
        )
        joined = self._windowed(repartitioned, slice_keys, columns).join(
            broadcast(self._beyond(columns)), join_condition, "left"
        )
        combined = (
            feature.combine(col(name), col(f"_far_{name}")).alias(name)
            for name, feature in columns.items()
        )
        return replace(self, _rows=joined.select(*self._rows.columns, *combined))

    def _windowed(
        self,
        df: DataFrame,
        partition_cols: list[str],
        columns: dict[str, WindowFeature],
    ) -> DataFrame:
        window = Window.partitionBy(*partition_cols).orderBy(*self._order)
        return df.withColumns(
            {
                name: feature.over(feature.value, window)
                for name, feature in columns.items()
            }
        )

    def _beyond(self, columns: dict[str, WindowFeature]) -> DataFrame:
        """Return one row per hot key slice, with the contribution of the key's other slices to each column."""
        sort_key = struct(*self._order)
        summaries = (
            self._rows.where(isnotnull("_slice"))
            .groupBy(*self._keys, "_slice")
            .agg(
                *(
                    feature.summarize(feature.value, sort_key).alias(name)
                    for name, feature in columns.items()
                )
            )
        )
        window = Window.partitionBy(*self._keys).orderBy("_slice")
        return summaries.select(
            struct(*self._keys).alias("_far_key"),
            col("_slice").alias("_far_slice"),
            *(
                feature.over(name, window).alias(f"_far_{name}")
                for name, feature in columns.items()
            ),
        )


def _preceding_rows_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _running_aggregate(
    value: Column | str,
    aggregate: Callable[[Column | str], Column],
    combine: Callable[[Column, Column], Column],
) -> WindowFeature:
    return WindowFeature(
        value,
        lambda values, window: aggregate(values).over(_preceding_rows_window(window)),
        lambda values, _: aggregate(values),
        combine,
    )


def _slice_hot_keys(
    df: DataFrame, keys: list[str], order_by: list[Column | str]
) -> DataFrame | None:
    """Add a ``_slice`` ID, ascending in sort order for hot keys and null for others. Return None if no key is hot."""
    spark, n_rows = df.sparkSession, df.count()
    slice_size = max(
        get_min_hot_rows(spark),
        n_rows // min(_MAX_SLICES, _SLICES_PER_TASK * get_shuffle_partitions(spark)),
    )
    if n_rows <= 2 * slice_size:
        return None

    keyed = df.withColumn(
        "_spot", struct(struct(*keys).alias("key"), struct(*order_by).alias("order"))
    )
    stride = min(slice_size, _SAMPLES_PER_SLICE)
    sample = keyed.select("_spot").sample(stride / slice_size, seed=0)
    ranked = sample.withColumn(
        "rank", row_number().over(Window.partitionBy("_spot.key").orderBy("_spot"))
    )
    boundaries, n_boundaries = collect_as_array_literal(
        ranked.where(col("rank") % stride == 0), "_spot"
    )
    if not n_boundaries:
        return None

    # Binary search counts the boundaries at or before each row. Its key is hot if either adjacent boundary shares it.
    sort_key = col("_spot")
    slice_id = col("_passed")
    boundary_type = keyed.schema.toNullable()["_spot"].dataType
    indexed = keyed.withColumns(
        {"_spot": sort_key.cast(boundary_type), "_passed": lit(0)}
    )
    for bit in reversed(range(n_boundaries.bit_length())):
        candidate = slice_id + (1 << bit)
        indexed = indexed.withColumn(
            "_passed",
            when(get(boundaries, candidate - 1) <= sort_key, candidate).otherwise(
                slice_id
            ),
        )
    is_hot = (get(boundaries, slice_id - 1)["key"] == sort_key["key"]) | (
        get(boundaries, slice_id)["key"] == sort_key["key"]
    )
    return with_barrier_column(indexed, "_slice", when(is_hot, slice_id)).drop(
        "_spot", "_passed"
    )
