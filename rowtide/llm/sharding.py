"""Hilbert curve sharding, which lets a filter on any of several columns skip most files.

Sorting by (a, b, c) clusters a well and c not at all. Instead, each column is quantised into equi-depth
cells, and rows are range-partitioned along a Hilbert curve through the resulting grid. Consecutive
cells on the curve are always adjacent, so each shard has a compact bounding box and a narrow min/max
range in every column. The implementation uses only DataFrame expressions.
"""

from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    explode,
    greatest,
    lit,
    shiftleft,
    shiftright,
    struct,
    when,
)

from rowtide.functions.columns import spare_name
from rowtide.operators.running_totals import with_prefix_sums
from rowtide.storage import materialize

MAX_BITS = 10
MAX_SHARDS = 1 << 20


def assign_hilbert_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    n_shards: int,
    law: Literal["rows", "bytes"] = "rows",
    size: str | Column = "size",
    tie_breakers: Sequence[str] = ("doc_id",),
    bits: int = 6,
) -> DataFrame:
    """Add ``curve_index``, a zero-based ``shard``, and ``slot``, the zero-based row number within the shard.

    ``law`` selects the balancing strategy. With ``rows``, shard row counts differ by at most one. With
    ``bytes``, each shard's total ``size`` is within one row's size of the mean; a size that is null or
    below 1 counts as 1. A dimension may be any sortable column, and nulls sort first. Rows in the same
    cell are ordered by ``tie_breakers``, and a skewed cell is split across shards like any other range
    of the curve. Duplicate rows get consecutive positions. With fewer rows than shards, some shards are empty.
    """
    if law not in ("rows", "bytes") or not 1 <= n_shards <= MAX_SHARDS:
        raise ValueError(
            f"the law must be 'rows' or 'bytes', and the shards must number 1 to {MAX_SHARDS}"
        )
    if not 1 <= bits <= MAX_BITS or not 1 <= len(dimensions) * bits <= 63:
        raise ValueError(
            f"a dimension takes 1 to {MAX_BITS} bits, and all of them together 1 to 63"
        )
    curve_col, rank_col, cum_weight_col, shard_col, first_rank_col = map(
        spare_name, ("curve", "rank", "filled", "shard", "first")
    )
    one = lit(1).cast("long")
    weight = one if law == "rows" else greatest(size, one).cast("long")
    n_rows, total_weight = df.select(count("*"), coalesce(F.sum(weight), one)).first()

    indexed = with_hilbert_index(
        df, curve_col, _quantize_dimensions(df, dimensions, n_rows, bits), bits
    )
    ranked = with_prefix_sums(
        indexed, [curve_col, *tie_breakers], {rank_col: one, cum_weight_col: weight}
    )
    ranked = ranked.withColumn(
        shard_col,
        _multiply_divide(col(cum_weight_col), n_shards, total_weight).cast("int"),
    )
    if law == "rows":
        ranked = ranked.withColumn(
            first_rank_col,
            total_weight
            - _multiply_divide(n_shards - col(shard_col), total_weight, n_shards),
        )
    else:
        ranked = materialize(ranked)
        ranked = ranked.join(
            broadcast(
                ranked.groupBy(shard_col).agg(F.min(rank_col).alias(first_rank_col))
            ),
            shard_col,
        )
    output_columns = {
        "curve_index": col(curve_col),
        "shard": col(shard_col),
        "slot": col(rank_col) - col(first_rank_col),
    }
    return ranked.withColumns(output_columns).drop(
        curve_col, rank_col, cum_weight_col, shard_col, first_rank_col
    )


def write_shards(sharded: DataFrame, path: str, n_shards: int) -> None:
    """Write the output of :func:`assign_hilbert_shards` to a new directory, one Parquet file per shard, sorted by slot."""
    sorted_df = sharded.repartitionById(n_shards, "shard").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def shard_bounds(sharded: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return each shard's ``n_rows`` and per-dimension min (``low``) and max (``high``), for data skipping."""
    low, high = (
        struct(*(agg_func(name).alias(name) for name in dimensions))
        for agg_func in (F.min, F.max)
    )
    return sharded.groupBy("shard").agg(
        count("*").alias("n_rows"), low.alias("low"), high.alias("high")
    )


def with_hilbert_index(
    df: DataFrame, output_col: str, coordinates: Sequence[Column], bits: int
) -> DataFrame:
    """Add the Hilbert curve index of a point whose coordinates are all below ``2 ** bits``.

    This follows Skilling, "Programming the Hilbert curve" (2004). Each step is a separate projection,
    because a single nested expression would grow exponentially.
    """
    axes = [spare_name("axis") for _ in coordinates]
    df = df.withColumns(
        {axis: coordinate.cast("long") for axis, coordinate in zip(axes, coordinates)}
    )
    first_axis = col(axes[0])
    for level in range(bits - 1, 0, -1):
        low_bits_mask = (1 << level) - 1
        for axis in axes:
            should_invert = _get_bit(col(axis), level) == 1
            swap_mask = when(should_invert, 0).otherwise(
                first_axis.bitwiseXOR(col(axis)).bitwiseAND(low_bits_mask)
            )
            new_first_axis = first_axis.bitwiseXOR(
                when(should_invert, low_bits_mask).otherwise(swap_mask)
            )
            df = df.withColumns(
                {axis: col(axis).bitwiseXOR(swap_mask)} | {axes[0]: new_first_axis}
            )

    interleaved_bits = [
        _get_bit(col(axis), level) for level in range(bits) for axis in reversed(axes)
    ]
    gray_code = reduce(
        lambda acc, bit: acc.bitwiseOR(bit),
        map(shiftleft, interleaved_bits, range(len(interleaved_bits))),
    )
    df = df.withColumn(output_col, gray_code).drop(*axes)
    for step in range((len(interleaved_bits) - 1).bit_length()):
        df = df.withColumn(
            output_col, col(output_col).bitwiseXOR(shiftright(output_col, 1 << step))
        )
    return df


def _quantize_dimensions(
    df: DataFrame, dimensions: Sequence[str], n_rows: int, bits: int
) -> list[Column]:
    """Return one expression per dimension that maps a value to one of ``2 ** bits`` exact quantile cells by its midrank.

    All dimensions are ranked in a single table, ordered by dimension and then by value. Only the lower
    bound of each cell is collected to the driver.
    """
    value_cols = [f"value_{axis}" for axis in range(len(dimensions))]
    axis = col("axis")
    exploded = (
        df.select(
            *(
                col(dimension).alias(value_col)
                for dimension, value_col in zip(dimensions, value_cols)
            )
        )
        .withColumn("axis", explode(lit(list(range(len(value_cols))))))
        .withColumns(
            {
                value_col: when(axis == i, col(value_col))
                for i, value_col in enumerate(value_cols)
            }
        )
    )
    counts = exploded.groupBy(axis, *value_cols).count()
    ranked = with_prefix_sums(counts, [axis, *value_cols], {"below": col("count")})
    cell = _multiply_divide(
        2 * (col("below") - axis.cast("long") * n_rows) + col("count"),
        1 << bits,
        2 * max(n_rows, 1),
    )
    min_values = (F.min(value_col).alias(value_col) for value_col in value_cols)
    boundaries = sorted(
        ranked.groupBy(axis, cell.alias("cell")).agg(*min_values).collect()
    )
    return [
        _search(
            col(dimension),
            [
                (0, None),
                *(
                    (row.cell, row[value_col])
                    for row in boundaries
                    if row[value_col] is not None
                ),
            ],
        )
        for dimension, value_col in zip(dimensions, value_cols)
    ]


def _search(value: Column, boundaries: list[tuple[int, object]]) -> Column:
    """Build a binary search over (cell, lower bound) pairs for the last cell whose bound is at most ``value``.

    Nulls map to the first cell.
    """
    if len(boundaries) == 1:
        return lit(boundaries[0][0])
    middle = len(boundaries) // 2
    upper = _search(value, boundaries[middle:])
    lower = _search(value, boundaries[:middle])
    return when(value >= lit(boundaries[middle][1]), upper).otherwise(lower)


def _multiply_divide(value: Column, numerator: int, denominator: int) -> Column:
    """Compute ``value * numerator // denominator`` exactly, even if the product exceeds 64 bits."""
    return call_function(
        "div", value.cast("decimal(19,0)") * numerator, lit(denominator)
    )


def _get_bit(value: Column, position: int) -> Column:
    return shiftright(value, position).bitwiseAND(1)
