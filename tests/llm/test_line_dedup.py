import random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowtide.llm.lines import dedup_lines
from rowtide.llm.lines.search import SearchPlan
from rowtide.llm.lines.tokens import TextBlock
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents_df,
    make_near_duplicate,
    random_text,
)
from tests.llm.plain import brute_force_similar_lines
from tests.support.spark import multiset, make_df, collect_multiset

# Forces a few hundred lines through the large-corpus code paths: shared slots and tasks, salting, tiling, all passes.
CONSTRAINED_SEARCH_PLAN = SearchPlan(
    slot_bits=8,
    bucket_postings=500,
    most_tasks=5,
    salt_from_bits=6,
    reach=2,
    tile_side=16,
    second_pass_candidates=1,
)
SHARED_PREFIX_TEXTS = st.text("aA\0 \n", max_size=9).map(
    lambda suffix: f"{'x' * 7}{suffix} {'x' * 31}{suffix}"
)


def make_near_duplicate_corpus(seed: int) -> list[str | None]:
    """Build near-duplicate groups of varied line lengths, many near the threshold, and short low-vocabulary lines."""
    rng, lines = random.Random(seed), ["", "  ", *["All rights reserved"] * 60]
    for n_words, n_copies in (
        (5, 20),
        (10, 40),
        (30, 150),
        (70, 40),
        (200, 30),
        (900, 12),
    ):
        original = random_text(rng, n_words)
        lines += [
            make_near_duplicate(rng, original, rng.randint(0, n_words // 3 + 1))
            for _ in range(n_copies)
        ]
    lines += [random_text(rng, rng.randint(1, 14), 16) for _ in range(200)]
    rng.shuffle(lines)
    return [
        *EDGE_CASE_TEXTS,
        *("\n".join(lines[start : start + 5]) for start in range(0, len(lines), 5)),
    ]


@settings(deadline=None)
@given(st.lists(st.text() | SHARED_PREFIX_TEXTS, min_size=1))
def test_token_hashes_are_equal_iff_tokens_are_equal(texts):
    tokens = [token for text in texts for token in text.encode().lower().split()]
    hashes = TextBlock(pa.array(texts)).token_hashes().tolist()
    assert (
        len(set(zip(tokens, hashes, strict=True)))
        == len(set(tokens))
        == len(set(hashes))
    )


@pytest.mark.parametrize(
    ("similarity", "plan"),
    [
        (0.8, SearchPlan()),
        (0.8, CONSTRAINED_SEARCH_PLAN),
        (0.65, SearchPlan(reach=8)),
        (1, SearchPlan()),
    ],
)
def test_removes_exactly_the_near_duplicates_of_earlier_lines(spark, similarity, plan):
    texts = make_near_duplicate_corpus(plan.reach)
    rows = collect_sorted(
        dedup_lines(make_documents_df(spark, texts), similarity=similarity, plan=plan)
    )
    assert [row.removed_lines for row in rows] == brute_force_similar_lines(
        texts, similarity
    )
    for row, text in zip(rows, texts, strict=True):
        lines = [] if text is None else text.split("\n")
        retained_lines = [
            line
            for line_index, line in enumerate(lines)
            if line_index not in row.removed_lines
        ]
        assert (row.n_lines, row.text) == (
            len(lines),
            None if text is None else "\n".join(retained_lines),
        )


def test_handles_threshold_boundaries_chained_matches_and_edge_case_ids(spark):
    long_line = random_text(random.Random(9), 60_000, 10**6)
    rows = [
        (None, "a b c d\nnameless"),
        (1, "a b c d\n\nx y z"),
        (1, "a b c d\n\nx y z"),
        (2, "D c b a e\nx y z w"),
        (3, "a b c d e f"),
        (-4, long_line),
        (5, f"{long_line} and more\n" + "again\n" * 20_000),
    ]
    assert collect_multiset(
        dedup_lines(make_df(spark, "doc_id long, text string", rows)), "doc_id", "text"
    ) == multiset(
        (None, "nameless"),
        *rows[1:3],
        (2, "x y z w"),
        (3, ""),
        (-4, long_line),
        (5, "again\n"),
    )
