import random
from collections import defaultdict
from itertools import pairwise, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from rowtide.llm.sharding import (
    assign_hilbert_shards,
    shard_bounds,
    with_hilbert_index,
    write_shards,
)
from tests.support.spark import multiset, list_data_files, make_df, collect_multiset

DOCS_SCHEMA = "doc_id long, lang string, source string, size long"


def make_skewed_rows(n_rows: int) -> list[tuple]:
    """Generate rows with one hot source, nulls in every column and one heavily duplicated row."""
    rng = random.Random(n_rows)
    rows = [
        (
            rng.choice([doc_id] * 9 + [None]),
            rng.choice(["en", "en", "fr", None]),
            rng.choice(["hot", f"s{rng.randrange(30)}"]),
            rng.choice([rng.randrange(1, 500)] * 9 + [None]),
        )
        for doc_id in range(n_rows - n_rows // 3)
    ]
    return rows + [(7, "en", "hot", 100)] * (n_rows // 3)


def collect_shards(sharded_df) -> list[list]:
    """Return each shard's rows in slot order, asserting that slots are contiguous and in Hilbert order."""
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    shards = defaultdict(list)
    for row in rows:
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    assert all(
        row.curve_index <= next_row.curve_index for row, next_row in pairwise(rows)
    )
    return list(shards.values())


@pytest.mark.parametrize(("n_axes", "bits"), [(1, 4), (2, 1), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(spark, n_axes, bits):
    axes = [f"x{i}" for i in range(n_axes)]
    grid_df = make_df(
        spark,
        ", ".join(f"{axis} int" for axis in axes),
        product(range(1 << bits), repeat=n_axes),
    )
    cells = sorted(
        with_hilbert_index(grid_df, "place", list(map(col, axes)), bits)
        .select("place", *axes)
        .collect()
    )
    assert [cell.place for cell in cells] == list(range(1 << bits * n_axes))
    assert all(
        sum(abs(cell[axis] - next_cell[axis]) for axis in axes) == 1
        for cell, next_cell in pairwise(cells)
    )


@pytest.mark.parametrize("n_rows", [5, 1003])
def test_shard_row_counts_differ_by_at_most_one(spark, n_rows):
    rows = make_skewed_rows(n_rows)
    shards = collect_shards(
        assign_hilbert_shards(
            make_df(spark, DOCS_SCHEMA, rows), ["lang", "source", "size"], 40
        )
    )
    assert (
        len(shards) == min(40, n_rows)
        and max(map(len, shards)) - min(map(len, shards)) <= 1
    )
    assert multiset(*(row[:4] for shard in shards for row in shard)) == multiset(*rows)


def test_shard_bytes_are_within_one_row_of_mean(spark):
    shards = collect_shards(
        assign_hilbert_shards(
            make_df(spark, DOCS_SCHEMA, make_skewed_rows(900)),
            ["source", "size"],
            7,
            law="bytes",
        )
    )
    sizes = [sum(row.size or 1 for row in shard) for shard in shards]
    assert len(sizes) == 7 and all(abs(size - sum(sizes) / 7) < 500 for size in sizes)


def test_shards_allow_file_skipping_on_either_dimension(spark, tmp_path):
    points = [
        (doc_id, x**3, f"{y:02}")
        for doc_id, (x, y) in enumerate(product(range(32), repeat=2))
    ]
    sharded_df = assign_hilbert_shards(
        make_df(spark, "doc_id long, x long, y string", points), ["x", "y"], 16
    )
    bounds_df = shard_bounds(sharded_df, ["x", "y"])
    shard_counts = collect_multiset(
        bounds_df,
        "count_if(1000 BETWEEN low.x AND high.x)",
        "count_if('20' BETWEEN low.y AND high.y)",
    )
    assert shard_counts == multiset((4, 4))

    write_shards(sharded_df, str(tmp_path / "shards"), 16)
    slots = [
        pq.ParquetFile(file).read()["slot"].to_pylist()
        for file in list_data_files(tmp_path / "shards")
    ]
    assert slots == [list(range(64))] * 16
