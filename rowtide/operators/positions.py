"""Message counts and gap detection that avoid shuffling one row per message.

Offsets are mostly contiguous, so they are packed into 64-bit bitmaps before the shuffle. Duplicate
rows set the same bit, which also deduplicates them.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    bit_or,
    bitwise_not,
    call_function,
    col,
    floor,
    inline,
    lit,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    struct,
    unix_millis,
    zip_with,
)

from rowtide.functions.times import MILLISECOND
from rowtide.operators.sequences import SkewAwareWindow, lag_value

POSITION_COLUMNS = ("topic", "partition", "offset")

_WORD_SHIFT = 6
_LAST_BIT = 2**_WORD_SHIFT - 1


class DataLossError(RuntimeError):
    """Raised when offsets are missing and ``fail_on_data_loss`` is set."""


def count_messages(df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return ``n_messages`` (distinct positions) and the ``first_seen`` and ``last_seen`` timestamps per group."""
    bitmaps = _build_offset_bitmaps(
        df,
        group_cols,
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )
    return bitmaps.groupBy(*group_cols).agg(
        F.sum(bit_count("bits")).alias("n_messages"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )


def find_missing_offsets(
    messages: DataFrame, fail_on_data_loss: bool = False
) -> DataFrame:
    """Return one row per range of missing offsets, of any size, between two messages in a topic partition."""
    range_window = SkewAwareWindow.of(
        _find_contiguous_ranges(messages), ["topic", "partition"], ["first"]
    )
    prev_end = col("below")
    next_start = col("first")
    gaps = (
        range_window.with_columns(below=lag_value("last"))
        .rows.where(prev_end + 1 < next_start)
        .select(
            "topic",
            "partition",
            (prev_end + 1).alias("first_missing"),
            (next_start - 1).alias("last_missing"),
            (next_start - prev_end - 1).alias("n_missing"),
        )
    )
    if fail_on_data_loss and (gap := gaps.first()):
        raise DataLossError(
            f"{gap.topic}-{gap.partition} lacks offsets {gap.first_missing} to {gap.last_missing}"
        )
    return gaps


def find_arrival_gaps(messages: DataFrame, threshold: timedelta) -> DataFrame:
    """Return the gaps between consecutive arrivals on a topic that exceed ``threshold``, in whole milliseconds.

    Such a gap cannot fit inside a tumbling window of length ``threshold``, so only the first and
    last arrival of each window are shuffled.
    """
    threshold_ms = threshold // MILLISECOND
    windows = messages.groupBy(
        "topic", floor(unix_millis("timestamp") / threshold_ms).alias("window")
    ).agg(F.min("timestamp").alias("silent_until"), F.max("timestamp").alias("last"))
    gaps = (
        SkewAwareWindow.of(windows, ["topic"], ["window"])
        .with_columns(silent_from=lag_value("last"))
        .rows
    )
    gap_ms = unix_millis("silent_until") - unix_millis("silent_from")
    return gaps.where(gap_ms > threshold_ms).select(
        "topic", "silent_from", "silent_until", gap_ms.alias("silent_ms")
    )


def _build_offset_bitmaps(
    df: DataFrame, group_cols: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return a bitmap (``bits``) of the offsets present per group, topic partition and 64-offset block (``word``)."""
    bit_index = col("offset").bitwiseAND(_LAST_BIT).cast("int")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    group_keys = dict.fromkeys([*group_cols, "topic", "partition"])
    word_index = shiftright("offset", _WORD_SHIFT).alias("word")
    return df.groupBy(*group_keys, word_index).agg(
        bit_or(bit_mask).alias("bits"), *aggregates
    )


def _find_contiguous_ranges(messages: DataFrame) -> DataFrame:
    """Return the ``first`` and ``last`` offset of each contiguous range within a bitmap word."""
    bits = col("bits")
    base_offset = shiftleft("word", _WORD_SHIFT)

    def find_boundaries(neighbour_bits: Column) -> Column:
        boundary_bits = bits.bitwiseAND(bitwise_not(neighbour_bits))
        return F.filter(
            sequence(lit(0), lit(_LAST_BIT)),
            lambda index: bit_get(boundary_bits, index) == 1,
        )

    def build_range(start: Column, end: Column) -> Column:
        return struct(
            (base_offset + start).alias("first"), (base_offset + end).alias("last")
        )

    ranges = zip_with(
        find_boundaries(shiftleft(bits, 1)),
        find_boundaries(shiftrightunsigned(bits, 1)),
        build_range,
    )
    return _build_offset_bitmaps(messages, []).select(
        "topic", "partition", inline(ranges)
    )
