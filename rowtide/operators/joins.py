"""Skew-aware lookup and as-of joins that match each left row to at most one right row."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    call_function,
    col,
    explode,
    lit,
    max_by,
    sequence,
    struct,
    when,
)

from rowtide.operators.sequences import (
    WindowFeature,
    SkewAwareWindow,
    last_before,
    max_before,
    preceding_min,
)
from rowtide.operators.skew import (
    can_broadcast,
    build_hot_key_predicate,
    salt_column,
    get_shuffle_partitions,
)
from rowtide.storage import materialize

_SALTS_PER_TASK = 4


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str = "left",
    like: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension that is unique by the ``on`` columns.

    Spark broadcasts a dimension that is within the broadcast threshold. For a larger one, hot keys
    (including null) are salted, and only the dimension rows for those keys are replicated.
    Detecting hot keys scans the facts' join keys. If the facts are expensive to compute, pass a
    staged table with the same keys as ``like``, such as the facts before an earlier lookup.
    """
    is_hot = (
        None
        if can_broadcast(dimension)
        else build_hot_key_predicate(facts if like is None else like, on)
    )
    if is_hot is None:
        return facts.join(dimension, list(on), how)
    num_salts = _SALTS_PER_TASK * get_shuffle_partitions(facts.sparkSession)
    all_salts = sequence(lit(0), when(is_hot, num_salts - 1).otherwise(0))
    salted_facts = facts.withColumn(
        "_salt", when(is_hot, salt_column(facts.columns, num_salts)).otherwise(0)
    )
    return salted_facts.join(
        dimension.withColumn("_salt", explode(all_salts)), [*on, "_salt"], how
    ).drop("_salt")


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    order: Column | str,
    value: str,
    strict: bool = False,
    pick: Callable[[str], WindowFeature] = last_before,
) -> DataFrame:
    """Add to each left row the ``value`` of the last right row at or before it in ``order``.

    ``strict`` excludes right rows with an equal ``order``. Both sides must have the ``on`` columns and
    those used by ``order``. Only the right side has ``value``, which must be non-null. The join uses a
    window over the union of both sides, so no row pairs are generated. Pass ``max_before`` as
    ``pick`` to get the maximum value among the eligible rows instead of the last.
    """
    merged = _interleave(left, right, on, order, strict).with_columns(
        _partner=pick(value)
    )
    return merged.rows.where("_is_left").select(
        *left.columns, col("_partner").alias(value)
    )


def recent_as_of_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    order: str,
    value: str,
    time: str,
    max_age: int,
) -> DataFrame:
    """Run a strict :func:`as_of_join` against right rows whose ``time`` is 0 to ``max_age`` before the left row's.

    ``order`` and ``time`` are integer columns on both sides. Time need not increase with order. Where
    it does, checking the nearest preceding row is enough. Only left rows unresolved by that check
    fall back to a search of their full time range, which also deduplicates identical left rows.
    """
    row_time = col(time)
    right_time = when(~col("_is_left"), row_time)
    merged = _interleave(left, right, on, order, strict=True).with_columns(
        _partner=last_before(value),
        _nearest=last_before(right_time),
        _oldest=preceding_min(right_time),
        _newest=max_before(right_time),
    )
    nearest_in_range = col("_nearest").between(row_time - max_age, row_time)
    ranges_overlap = (col("_newest") >= row_time - max_age) & (
        col("_oldest") <= row_time
    )
    first_pass = materialize(
        merged.rows.where("_is_left").select(
            *left.columns,
            when(nearest_in_range, col("_partner")).alias(value),
            (~nearest_in_range & ranges_overlap).eqNullSafe(True).alias("_in_doubt"),
        )
    )
    resolved = first_pass.where("NOT _in_doubt").drop("_in_doubt")
    unresolved = first_pass.where("_in_doubt").drop("_in_doubt", value)
    if unresolved.isEmpty():
        return resolved
    return resolved.unionByName(
        _range_as_of_join(unresolved, right, on, order, value, time, max_age)
    )


def _interleave(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    order: Column | str,
    strict: bool,
) -> SkewAwareWindow:
    combined = left.withColumn("_is_left", lit(True)).unionByName(
        right.withColumn("_is_left", lit(False)), allowMissingColumns=True
    )
    return SkewAwareWindow.of(
        combined, on, [order, ~col("_is_left") if strict else "_is_left"]
    )


def _range_as_of_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    order: str,
    value: str,
    time: str,
    max_age: int,
) -> DataFrame:
    """Handle the general case of :func:`recent_as_of_join`, expanding each row into O(log(max_age)) rows.

    Time is split into aligned buckets of 1, 2, 4 ... units (dyadic intervals). A right row falls in one
    bucket of each size. A left row's range is covered by the first and last fully contained bucket of
    each size. No time filter is needed within a bucket, so a plain as-of join finds its best match.
    """

    def to_bucket(time_col: Column) -> Column:
        return call_function("shiftright", time_col, col("_size"))

    row_time = col(time)
    bucket_levels = explode(sequence(lit(0), lit(max_age.bit_length())))
    first_bucket = to_bucket(row_time - max_age - 1) + 1
    last_bucket = to_bucket(row_time + 1) - 1
    bucketed_left = (
        left.withColumn("_size", bucket_levels)
        .where(first_bucket <= last_bucket)
        .withColumn("_span", explode(array_distinct(array(first_bucket, last_bucket))))
    )
    bucketed_right = (
        lookup_join(right, left.select(*on).distinct(), on, "left_semi")
        .select(
            *on,
            order,
            time,
            struct(order, value).alias("_offer"),
            bucket_levels.alias("_size"),
        )
        .withColumn("_span", to_bucket(row_time))
    )
    bucket_matches = as_of_join(
        bucketed_left,
        bucketed_right,
        [*on, "_size", "_span"],
        order,
        "_offer",
        strict=True,
    )
    return bucket_matches.groupBy(*left.columns).agg(
        max_by(f"_offer.{value}", f"_offer.{order}").alias(value)
    )
