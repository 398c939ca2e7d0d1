import random
import re

import pytest

from rowtide.llm.decontamination import find_contamination
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents_df,
    random_text,
)
from tests.support.spark import multiset, make_df, collect_multiset

ITEMS_SCHEMA = "item_id long, text string"


def split_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def reference_contamination(
    text: str | None, items: list[tuple], ngram_size: int
) -> tuple:
    words = split_words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, split_words(item_text)) for item_id, item_text in items
    ):
        length = min(ngram_size, len(item_words))
        ngrams = {
            tuple(item_words[start : start + length])
            for start in range(len(item_words) - length + 1)
        } - {()}
        for start in range(len(words)):
            if tuple(words[start : start + length]) in ngrams:
                hit_positions.update(range(start, start + length))
                matched_ids.add(item_id)
    return (
        len(words),
        len(hit_positions),
        sorted(map(str, matched_ids - {None})),
        bool(hit_positions) and 20 * len(hit_positions) >= len(words),
    )


@pytest.mark.parametrize("max_states", [10**6, 700, 200])
def test_single_and_multi_pass_results_match_brute_force(spark, max_states):
    rng = random.Random(4)
    items = [(item_id, random_text(rng, rng.randint(3, 9), 4)) for item_id in range(12)]
    items += [
        (2, "straße ǅ"),
        (20, None),
        (21, "?!"),
        (None, "12345"),
        (100, items[0][1]),
        items[1],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            random_text(rng, rng.randrange(60), rng.choice([4, 7])).title()
            for _ in range(60)
        ),
    ]
    result = find_contamination(
        make_documents_df(spark, texts),
        make_df(spark, ITEMS_SCHEMA, items),
        window=4,
        max_states=max_states,
    )
    expected = [reference_contamination(text, items, 4) for text in texts]
    assert [
        (row.n_words, row.n_hit, row.item_ids, row.contaminated)
        for row in collect_sorted(result)
    ] == expected


def test_multi_pass_search_does_not_materialize_corpus_text(spark, as_if_large):
    items = make_df(
        spark, ITEMS_SCHEMA, [(1, "red fox"), (2, "fox den"), (3, "blue jay")]
    )
    rows = [
        *[(1, "A red fox den", "own")] * 3,
        (1, "blue jay, red fox", "own"),
        (None, None, "own"),
    ]
    result = find_contamination(
        make_df(spark, "doc_id long, text string, digest string", rows),
        items,
        max_states=10,
    )
    expected = [*[(3, "1,2", 1, "own")] * 3, (4, "1,3", 1, "own"), (0, "", 0, "own")]
    assert collect_multiset(
        result, "n_hit", "array_join(item_ids, ',')", "size(passages)", "digest"
    ) == multiset(*expected)
    assert result.columns[:3] == ["doc_id", "text", "digest"]
    assert (
        result.inputFiles()
        and "text" not in spark.read.parquet(*result.inputFiles()).columns
    )


def test_short_items_count_as_one_ngram_towards_max_states(spark):
    items = make_df(
        spark, ITEMS_SCHEMA, [(item_id, f"answer {item_id}") for item_id in range(50)]
    )
    assert not find_contamination(
        make_documents_df(spark, ["answer 7"]), items, max_states=1000
    ).inputFiles()


def test_passage_offsets_refer_to_original_text(spark):
    items = make_df(
        spark,
        "item_id string, question string, answer string",
        [("q1", "What is 2 + 2?", "It is four.")],
    )
    text = (
        "🙂é " * 50_000
        + "WHAT  is\n2+2 ... somewhat is 2 2; it -- is FOUR! it is fourteen"
    )
    (row,) = find_contamination(
        make_documents_df(spark, [text]), items, item_texts=["question", "answer"]
    ).collect()
    assert [text[passage.start : passage.end] for passage in row.passages] == [
        "WHAT  is\n2+2",
        "it -- is FOUR",
    ]
    assert (row.n_hit, row.item_ids, row.contaminated) == (7, ["q1"], False)


def test_contamination_threshold_is_five_percent_inclusive(spark):
    docs = make_documents_df(spark, ["hit" + " x" * 19, "hit" + " x" * 20])
    rows = collect_sorted(
        find_contamination(docs, make_df(spark, ITEMS_SCHEMA, [(1, "Hit")]))
    )
    assert [row.contaminated for row in rows] == [True, False]


def test_empty_benchmark_produces_no_matches(spark):
    rows = find_contamination(
        make_documents_df(spark, EDGE_CASE_TEXTS), make_df(spark, ITEMS_SCHEMA, [])
    ).collect()
    assert len(rows) == len(EDGE_CASE_TEXTS) and not any(
        row.n_hit or row.contaminated for row in rows
    )
