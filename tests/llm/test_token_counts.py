import random

import pytest
from tokenizers import Tokenizer

from rowtide.llm.bpe import Bpe
from rowtide.llm.token_counts import count_tokens, concat_fields, split_sections
from rowtide.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents_df,
    random_text,
)
from tests.support.spark import make_df

SECTIONED_DOCS_SCHEMA = "doc_id long, text string, sections array<struct<name: string, start: int, end: int>>"


@pytest.fixture(scope="module")
def bpe(spark) -> Bpe:
    return Bpe(spark, resolve_tokenizer_path("byte_bpe_50k.json"))


def reference_token_counts(
    offsets: list[tuple[int, int]], spans: list[tuple[int, int]], rule: str
) -> list[list[int]]:
    counts = [[0, 0] for _ in spans]
    for token_start, token_end in offsets:
        overlaps = {
            i: min(token_end, end) - max(token_start, start)
            for i, (start, end) in enumerate(spans)
        }
        if candidates := [i for i in overlaps if overlaps[i] > 0]:
            span_index = {
                "first": candidates[0],
                "last": candidates[-1],
                "most": max(candidates, key=overlaps.get),
            }[rule]
            counts[span_index][0] += 1
            counts[span_index][1] += overlaps[span_index] < token_end - token_start
    return counts


@pytest.mark.parametrize("rule", ["most", "first", "last"])
def test_counts_match_reference_tokenizer_offsets(spark, bpe, rule):
    rng = random.Random(rule)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    texts = [*EDGE_CASE_TEXTS * 5, random_text(rng, 20_000)]
    spans = []
    for text in texts:
        boundaries = sorted(rng.randint(0, len(text or "")) for _ in range(12))
        spans.append(
            [span for span in zip(boundaries, boundaries[1:]) if rng.random() < 0.8]
        )
    rows = [
        (doc_id, text, [("s", *span) for span in spans[doc_id]])
        for doc_id, text in enumerate(texts)
    ]
    for row in count_tokens(
        make_df(spark, SECTIONED_DOCS_SCHEMA, rows).coalesce(2),
        bpe,
        "sections",
        rule=rule,
    ).collect():
        offsets = tokenizer.encode(row.text or "", add_special_tokens=False).offsets
        assert [
            [s.n_tokens, s.n_crossing] for s in row.sections
        ] == reference_token_counts(offsets, spans[row.doc_id], rule)
        assert (
            row.n_tokens
            == len(offsets)
            == row.n_outside + sum(section.n_tokens for section in row.sections)
        )


def test_malformed_sections_are_sorted_and_clamped(spark, bpe):
    sections = [
        ("late", 8, 99),
        None,
        ("open", None, 3),
        ("early", -5, 7),
        (None, 3, 9),
        ("backward", 12, 2),
    ]
    df = make_df(
        spark, SECTIONED_DOCS_SCHEMA, [(0, "one two three", sections), (1, "one", None)]
    ).coalesce(1)
    first, second = collect_sorted(count_tokens(df, bpe, "sections"))
    expected = [
        ("early", 0, 7, 2, 0),
        (None, 7, 9, 0, 0),
        ("late", 9, 13, 1, 1),
        ("backward", 13, 13, 0, 0),
    ]
    assert list(map(tuple, first.sections)) == expected
    assert (second.sections, second.n_outside) == ([], 1)


def test_counts_tokens_per_field_in_concatenated_text(spark, bpe):
    df = make_df(
        spark,
        "doc_id long, title string, body string",
        [(0, "Hello", "big world"), (1, None, None)],
    )
    text, sections = concat_fields(["title", "body"], separator=": ")
    populated_row, null_row = collect_sorted(
        count_tokens(df.coalesce(1), bpe, sections, text)
    )
    assert list(map(tuple, populated_row.sections)) == [
        ("title", 0, 5, 1, 0),
        ("body", 7, 16, 2, 1),
    ]
    assert (
        populated_row.n_outside,
        [section.n_tokens for section in null_row.sections],
    ) == (1, [0, 0])


def test_paragraph_sections_cover_entire_text(spark, bpe):
    for row in count_tokens(
        make_documents_df(spark, EDGE_CASE_TEXTS), bpe, split_sections("text")
    ).collect():
        assert "".join(
            row.text[section.start : section.end] for section in row.sections
        ) == (row.text or "")
        assert row.n_outside == 0
