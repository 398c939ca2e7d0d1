"""General helpers for building column expressions."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array, explode, when


def first_match(cases: Iterable[tuple[Column, Column | str]]) -> Column:
    """Build a CASE WHEN expression from (condition, value) pairs. The result can be chained with ``otherwise``."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, when(*first))


def struct_field_paths(struct_name: str, field_names: Iterable[str]) -> list[str]:
    """Return the dotted paths that select the given fields from a struct column."""
    return [f"{struct_name}.{name}" for name in field_names]


def spare_name(purpose: str) -> str:
    """Generate a temporary column name that will not collide with input columns."""
    return f"_{purpose}_{uuid.uuid4().hex[:8]}"


def compute_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once per row no matter how often ``func`` references it.

    Aggregating an empty array passes the initial value to the finish function without copying it.
    """
    return aggregate(array(), value, lambda acc, _: acc, lambda acc: func(acc))


def with_barrier_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column behind an optimization barrier so that it is evaluated once per row.

    Catalyst inlines a projected expression into every filter that references it. It does not inline
    through a generator, so the column is produced by exploding a single-element array.
    """
    return df.withColumn(name, explode(array(value)))
