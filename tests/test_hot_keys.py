"""Compare the skew-aware operators against native Spark windows and brute-force implementations."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lag, last, lead, struct

from rowtide.operators import sequences
from rowtide.operators.joins import as_of_join, lookup_join, recent_as_of_join
from rowtide.operators.key_changes import resolve_key_chains
from rowtide.operators.sequences import SkewAwareWindow
from tests.support.spark import multiset, configured, make_df, collect_multiset

pytestmark = pytest.mark.usefixtures("as_if_large")

KEYS = [1] * 8 + [None] * 4 + [2, 3, 4, 5]
FIXED_PARTITIONS = {"spark.sql.adaptive.enabled": "false"}


def max_partition_fraction(df):
    partition_sizes = collect_multiset(df, "spark_partition_id()").values()
    return max(partition_sizes) / sum(partition_sizes)


def test_skew_aware_window_matches_native_window(spark):
    rng = Random(0)
    rows = [
        (rng.choice(KEYS), position, rng.choice([None] * 30 + list(range(-5, 5))))
        for position in range(600)
    ]
    df = make_df(spark, "key int, at int, value int", [*rows, (1, None, 3)])
    window = Window.partitionBy("key").orderBy("at")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expr_pairs = {
        "before": (
            sequences.lag_value(struct("value")),
            lag(struct("value")).over(window),
        ),
        "after": (
            sequences.lead_value(struct("value")),
            lead(struct("value")).over(window),
        ),
        "last": (
            sequences.last_before("value"),
            last("value", ignorenulls=True).over(preceding_window),
        ),
        "most": (sequences.max_before("value"), F.max("value").over(preceding_window)),
        "least": (
            sequences.preceding_min("value"),
            F.min("value").over(preceding_window),
        ),
        "total": (
            sequences.preceding_sum("value"),
            F.sum("value").over(preceding_window),
        ),
    }
    skew_aware = SkewAwareWindow.of(df, ["key"], ["at"]).with_columns(
        **{name: pair[0] for name, pair in expr_pairs.items()}
    )
    assert collect_multiset(skew_aware.rows) == collect_multiset(
        df.withColumns({name: pair[1] for name, pair in expr_pairs.items()})
    )


@pytest.mark.parametrize("order", ["id", "0"], ids=["distinct rows", "identical rows"])
def test_window_distributes_single_key_across_partitions(spark, order):
    df = spark.range(20_000).selectExpr("1 AS key", f"{order} AS at", "1L AS one")
    with configured(spark, FIXED_PARTITIONS):
        ranked_df = (
            SkewAwareWindow.of(df, ["key"], ["at"])
            .with_columns(rank=sequences.preceding_sum("one"))
            .rows
        )
        assert max_partition_fraction(ranked_df.where("rank IS NOT NULL")) < 0.35
        assert collect_multiset(
            ranked_df, "count(DISTINCT rank)", "max(rank)"
        ) == multiset((19_999, 19_999))


@pytest.mark.parametrize("how", ["left", "inner", "left_semi"])
def test_salted_join_matches_native_join(spark, how):
    fact_df = make_df(
        spark, "key int, n int", [(key, n % 50) for n, key in enumerate(KEYS * 20)]
    )
    dim_df = make_df(
        spark,
        "key int, name string",
        [(1, "hot"), (2, "cold"), (9, "unused"), (None, "never")],
    )
    assert collect_multiset(
        lookup_join(fact_df, dim_df, ["key"], how)
    ) == collect_multiset(fact_df.join(dim_df, ["key"], how))


@pytest.mark.parametrize("filler", ["id", "0"], ids=["distinct rows", "identical rows"])
def test_join_distributes_single_key_across_partitions(spark, filler):
    fact_df = spark.range(20_000, numPartitions=64).selectExpr(
        "id DIV 20000 AS key", f"{filler} AS filler"
    )
    with configured(spark, FIXED_PARTITIONS):
        assert (
            max_partition_fraction(
                lookup_join(fact_df, spark.range(5).toDF("key"), ["key"], "inner")
            )
            < 0.35
        )


@pytest.mark.parametrize("strict", [False, True])
def test_as_of_join_matches_brute_force(spark, strict):
    rng = Random(1)
    left_rows = [(rng.choice(KEYS), rng.randrange(200)) for _ in range(300)]
    right_rows = [
        (rng.choice(KEYS) or 1, position, f"v{position}")
        for position in rng.sample(range(200), 60)
    ]

    def find_match(key, position):
        candidates = [
            row
            for row in right_rows
            if row[0] == key and (row[1] < position if strict else row[1] <= position)
        ]
        return max(candidates)[2] if candidates else None

    input_dfs = make_df(spark, "key int, at int", left_rows), make_df(
        spark, "key int, at int, v string", right_rows
    )
    joined_df = as_of_join(*input_dfs, ["key"], "at", "v", strict)
    assert collect_multiset(joined_df) == multiset(
        *((*row, find_match(*row)) for row in left_rows)
    )


@pytest.mark.parametrize("max_age", [0, 7, 16])
def test_recent_as_of_join_matches_brute_force_with_out_of_order_timestamps(
    spark, max_age
):
    rng = Random(max_age)
    rows = [
        (rng.choice(KEYS) or 1, position, rng.randrange(-60, 60))
        for position in range(400)
    ]
    left_rows = rows[::2]
    right_rows = [(*row, row[1]) for row in rows[1::2]]

    def find_match(key, position, time):
        return max(
            (
                r[1]
                for r in right_rows
                if r[0] == key and r[1] < position and 0 <= time - r[2] <= max_age
            ),
            default=None,
        )

    schema = "key int, at bigint, time bigint"
    joined_df = recent_as_of_join(
        make_df(spark, schema, left_rows),
        make_df(spark, f"{schema}, v bigint", right_rows),
        ["key"],
        "at",
        "v",
        "time",
        max_age,
    )
    assert collect_multiset(joined_df) == multiset(
        *((*row, find_match(*row)) for row in left_rows)
    )


def test_long_key_chain_with_reused_ids_resolves_to_final_id(spark):
    key_changes = [(lsn, lsn % 3, (lsn + 1) % 3) for lsn in range(40)] + [
        (-lsn, 100 + lsn, 0) for lsn in range(1, 30)
    ]
    chains_df = resolve_key_chains(
        make_df(spark, "src_lsn bigint, old_id bigint, new_id bigint", key_changes)
    )
    assert collect_multiset(chains_df, "src_lsn", "final_id", "hops") == multiset(
        *((lsn, 1, 40 - max(lsn, -1)) for lsn, _, _ in key_changes)
    )
