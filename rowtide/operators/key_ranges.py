"""Range predicates built from a small batch's keys, for data skipping in sorted Parquet files."""

from __future__ import annotations

from heapq import nlargest
from itertools import pairwise
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnotnull, lit
from pyspark.sql.types import IntegralType, StringType

# A batch with more keys than this touches most Parquet pages of any table, so filtering has no benefit.
_MAX_KEYS = 20_000
_MAX_RANGES = 64


class _Range(NamedTuple):
    low: Any
    high: Any
    floor: int | None


class KeyRanges:
    """A small set of ranges covering all keys in a batch. False positives are possible, so a join is still required."""

    def __init__(
        self, df: DataFrame, key: str, lower_bound: Column | None = None
    ) -> None:
        """``lower_bound`` is each row's inclusive lower bound on a secondary column, or null if unbounded."""
        self._key = key
        self._ranges: list[_Range] | None = None
        if isinstance(df.schema[key].dataType, IntegralType | StringType):
            key_bounds = df.where(isnotnull(key)).select(
                key, lit(None) if lower_bound is None else lower_bound
            )
            key_rows = key_bounds.limit(_MAX_KEYS + 1).collect()
            if 0 < len(key_rows) <= _MAX_KEYS:
                self._ranges = _group_into_ranges(
                    sorted(key_rows, key=lambda row: row[0])
                )

    def may_hold(self, bounded_col: Column | None = None) -> Column:
        """Return a predicate: the key is in a range, and ``bounded_col`` is null or meets that range's lower bound."""
        return (
            lit(True)
            if self._ranges is None
            else self._search(self._ranges, bounded_col)
        )

    def _search(self, ranges: list[_Range], bounded_col: Column | None) -> Column:
        if len(ranges) > 1:
            middle = len(ranges) // 2
            return self._search(ranges[:middle], bounded_col) | self._search(
                ranges[middle:], bounded_col
            )
        ((min_key, max_key, lower_bound),) = ranges
        in_range = col(self._key).between(min_key, max_key)
        return (
            in_range
            if bounded_col is None or lower_bound is None
            else in_range & (bounded_col.isNull() | (bounded_col >= lower_bound))
        )


def _group_into_ranges(keys: list[tuple]) -> list[_Range]:
    """Group sorted keys into ranges. Integers split at the largest gaps, so a dense run of new keys uses one range."""
    indices = range(1, len(keys))
    if isinstance(keys[0][0], int):
        split_points = sorted(
            nlargest(
                _MAX_RANGES - 1, indices, key=lambda i: keys[i][0] - keys[i - 1][0]
            )
        )
    else:
        split_points = indices[:: len(keys) // _MAX_RANGES + 1]
    ranges = []
    for start, end in pairwise([0, *split_points, len(keys)]):
        lower_bounds = [lower_bound for _, lower_bound in keys[start:end]]
        ranges.append(
            _Range(
                keys[start][0],
                keys[end - 1][0],
                None if None in lower_bounds else min(lower_bounds),
            )
        )
    return ranges
