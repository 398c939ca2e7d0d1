"""Global running totals that avoid the single-task bottleneck of an unpartitioned window."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    expr,
    get,
    least,
    lit,
    spark_partition_id,
    struct,
    when,
)

from rowtide.functions.columns import compute_once, spare_name
from rowtide.operators.skew import collect_as_array_literal, get_shuffle_partitions
from rowtide.storage import materialize


def with_prefix_sums(
    df: DataFrame, order_by: Sequence[str | Column], weights: Mapping[str, Column]
) -> DataFrame:
    """Add a column for each entry in ``weights`` holding its exclusive prefix sum, ordered by ``order_by``.

    Rows are range-partitioned and summed within each partition, then offset by the totals of the
    preceding partitions. There is one row of totals per shuffle partition, which bounds the
    broadcast size. Tied rows are ordered arbitrarily and may span several partitions.
    """
    n_partitions = get_shuffle_partitions(df.sparkSession)
    range_col = spare_name("range")
    source_partition_col = spare_name("origin")
    # Break ties by source partition ID. Unlike row order within a partition, it is stable across task retries.
    tagged = df.withColumn(source_partition_col, spark_partition_id())
    # Range boundaries are sampled, so materialize the partitioning before it is read twice.
    partitioned = materialize(
        tagged.repartitionByRange(
            n_partitions, *order_by, source_partition_col
        ).withColumn(range_col, spark_partition_id())
    )

    def sum_preceding(weight: Column, window) -> Column:
        return (
            F.sum(weight).over(
                window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
            )
            - weight
        )

    base_cols = {name: spare_name("base") for name in weights}
    totals = partitioned.groupBy(range_col).agg(
        *(F.sum(weights[name]).alias(base) for name, base in base_cols.items())
    )
    base_sums = totals.withColumns(
        {
            base: sum_preceding(col(base), Window.orderBy(range_col))
            for base in base_cols.values()
        }
    )
    range_window = Window.partitionBy(range_col).orderBy(
        *order_by, source_partition_col
    )
    return (
        partitioned.repartitionById(n_partitions, range_col)
        .join(broadcast(base_sums), range_col)
        .withColumns(
            {
                name: col(base) + sum_preceding(weights[name], range_window)
                for name, base in base_cols.items()
            }
        )
        .drop(range_col, source_partition_col, *base_cols.values())
    )


def with_chunk_id(
    df: DataFrame, sort_keys_df: DataFrame, chunk_size: int, output_col: str
) -> DataFrame:
    """Assign rows, in sort order, to chunks of ``chunk_size`` and add the chunk ID as ``output_col``.

    ``sort_keys_df`` is a cheap projection of the same rows with only the sort columns, which must be integers or
    strings. Only this projection is sorted, giving the first sort key of each chunk. Rows then look up their chunk
    among these boundaries without a shuffle. Only rows whose sort key spans a boundary are ranked individually.
    """
    order_by = sort_keys_df.columns
    rank_col = spare_name("rank")
    ranked = with_prefix_sums(sort_keys_df, order_by, {rank_col: lit(1)})
    rank_ranges = ranked.groupBy(*order_by).agg(
        F.min(rank_col).alias("_first"), F.max(rank_col).alias("_last")
    )
    spans_chunks = expr(f"_first div {chunk_size} < _last div {chunk_size}")
    boundary_df = materialize(
        rank_ranges.where(spans_chunks | (col("_first") % chunk_size == 0))
    )
    n_spanning = when(spans_chunks, col("_last") - col("_first") + 1).otherwise(0)
    boundary_struct = struct(
        struct(*order_by).alias("place"),
        expr(f"_last div {chunk_size}").alias("piece"),
        when(
            spans_chunks,
            col("_last") + 1 - F.sum(n_spanning).over(Window.orderBy("_first")),
        ).alias("unsplit_before"),
    )
    boundaries, n_boundaries = collect_as_array_literal(
        boundary_df.select(boundary_struct.alias("start")), "start"
    )
    sort_key = struct(*order_by)
    boundary = _find_chunk_index(boundaries, n_boundaries, sort_key)
    rank_offset = compute_once(
        boundary,
        lambda entry: when(entry["place"] == sort_key, entry["unsplit_before"]),
    )
    chunked = df.withColumn(output_col, boundary["piece"])
    if boundary_df.where(spans_chunks).isEmpty():
        return chunked
    spanning_df = with_prefix_sums(
        materialize(df.where(rank_offset.isNotNull())), order_by, {rank_col: lit(1)}
    )
    spanning_df = spanning_df.withColumn(
        rank_col, col(rank_col) + rank_offset
    ).withColumn(output_col, expr(f"{rank_col} div {chunk_size}"))
    return chunked.where(rank_offset.isNull()).unionByName(spanning_df.drop(rank_col))


def _find_chunk_index(
    boundaries: Column, n_boundaries: int, sort_key: Column
) -> Column:
    """Binary search the sorted ``boundaries`` and return the last entry at or before ``sort_key``."""

    def advance(index: Column, step: Column) -> Column:
        candidate = least(index + step, lit(n_boundaries - 1))
        return when(
            get(boundaries, candidate)["place"] <= sort_key, candidate
        ).otherwise(index)

    steps = lit(
        [1 << bit for bit in reversed(range(max(1, n_boundaries.bit_length())))]
    )
    return get(boundaries, aggregate(steps, lit(0), advance))
