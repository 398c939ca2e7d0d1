"""Helpers for unioning multiple tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit


def union_tables(tables: Iterable[DataFrame]) -> DataFrame:
    """Union the tables by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tables)


def union_with_label(tables: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Like :func:`union_tables`, but prepend a ``label_col`` column with each row's source table name."""
    return union_tables(
        df.select(lit(name).alias(label_col), "*") for name, df in tables.items()
    )
