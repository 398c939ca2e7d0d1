import random
from itertools import combinations, pairwise

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm.components import find_component_roots
from rowtide.llm.simhash import (
    find_near_duplicate_pairs,
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents_df,
    make_near_duplicate,
    random_text,
)
from tests.llm.plain import (
    UINT64_MASK,
    bit_by_bit,
    hamming_distance,
    reference_connected_components,
)
from tests.support.spark import multiset, configured, make_df, collect_multiset


@settings(deadline=None)
@given(st.text() | st.text("aAbÉ \n\x0b\x1c\xa0"))
def test_simhash_matches_bitwise_majority_of_shingle_hashes(text):
    assert simhash(text, 3) & UINT64_MASK == bit_by_bit(text)


@pytest.mark.parametrize(
    ("max_distance", "tile_side"), [(3, 2048), (3, 7), (1, 7), (2, 50), (6, 50)]
)
def test_finds_exactly_the_pairs_within_max_distance(spark, max_distance, tile_side):
    rng, unsigned = random.Random(max_distance), set()
    for centre in [0, UINT64_MASK, rng.getrandbits(64)] * 120:
        unsigned.add(
            centre ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(5)))
        )
    signed = [value - (value >> 63 << 64) for value in unsigned]
    pairs = find_near_duplicate_pairs(
        make_df(spark, "fingerprint long", zip(signed)), max_distance, tile_side
    ).collect()
    expected = {
        frozenset(pair)
        for pair in combinations(signed, 2)
        if hamming_distance(*pair) <= max_distance
    }
    assert set(map(frozenset, pairs)) == expected


def test_finds_connected_components_across_partitions(spark):
    rng = random.Random(2)
    edges = [*pairwise(range(400)), *((-1, -leaf) for leaf in range(2, 300)), (5, 5)]
    edges += [
        (rng.randrange(1000, 1600), rng.randrange(1000, 1600)) for _ in range(350)
    ]
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        rows = find_component_roots(
            make_df(spark, "node long, parent long", edges)
        ).collect()
    nodes = {node for edge in edges for node in edge}
    roots = dict(rows)
    assert len(roots) == len(rows) and not set(roots) & set(roots.values())
    assert reference_connected_components(
        nodes, rows
    ) == reference_connected_components(nodes, edges)


def test_near_duplicate_groups_match_brute_force(spark):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(rng, 20_000),
        *["one and the same text"] * 40,
        random_text(rng, 400),
    ]
    for _ in range(40):
        texts.append(make_near_duplicate(rng, texts[-1], 1))
    rng.shuffle(texts)
    hashes = list(map(bit_by_bit, texts))
    edges = [
        (a, b)
        for a, b in combinations(range(len(texts)), 2)
        if hamming_distance(hashes[a], hashes[b]) <= 3
    ]
    assert any(hashes[a] != hashes[b] for a, b in edges)

    rows = collect_sorted(find_near_duplicate_groups(make_documents_df(spark, texts)))
    assert [row.fingerprint & UINT64_MASK for row in rows] == hashes
    assert {
        row.doc_id: row.component_id for row in rows
    } == reference_connected_components(range(len(texts)), edges)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    rows = [
        (None, "a b c", 1),
        (5, "A b  c", 2),
        (5, "A b  c", 2),
        (9, "a b c", 3),
        (5, "other", 4),
    ]
    rows += [(None, "nameless", 5), (None, "nameless", 5), (7, None, 6), (8, "", 7)]
    deduplicated_df = drop_near_duplicates(
        make_df(spark, "doc_id long, text string, leader int", rows)
    )
    assert collect_multiset(deduplicated_df) == multiset(
        (5, "A b  c", 2), (5, "other", 4), (None, "nameless", 5), (7, None, 6)
    )
