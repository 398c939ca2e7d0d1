"""Contract tests for every operator and pipeline stage: nulls, duplicates, empty input and passthrough columns."""

import random

import pytest
from pyspark.sql.functions import lit

from corpus_pipeline import STAGES
from rowtide.llm.bpe import Bpe, encode_documents
from rowtide.llm.decontamination import find_contamination
from rowtide.llm.lines import dedup_lines
from rowtide.llm.quality import apply_quality_rules
from rowtide.llm.queries import COUNTING_TOKENIZER, SITE_RULES
from rowtide.llm.secret_scan import scan_secrets
from rowtide.llm.sharding import assign_hilbert_shards
from rowtide.llm.simhash import find_near_duplicate_groups
from rowtide.llm.token_counts import count_tokens, split_sections
from rowtide.llm.url_filters import filter_urls
from rowtide.llm.vocabulary import resolve_tokenizer_path
from tests.llm.corpus import EDGE_CASE_TEXTS, random_text
from tests.support.spark import multiset, make_df, collect_multiset, sample_data_dir

DOCS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
VALID_ROW = (1, random_text(random.Random(0), 40), "en", "web", 200)
ROWS = [
    VALID_ROW,
    VALID_ROW,
    (None,) * 5,
    *(
        (index // 2, text, None, "web", None)
        for index, text in enumerate(EDGE_CASE_TEXTS)
    ),
]

# Intermediate and output column names used by the operators.
INTERNAL_COLUMNS = [
    "doc",
    "doc_hash",
    "numbers",
    "lines",
    "row",
    "root",
    "leader",
    "value",
    "axis",
    "count",
    "others",
    "a.b`c",
]
OUTPUT_COLUMNS = [
    "ids",
    "n_tokens",
    "secrets",
    "shard",
    "slot",
    "n_words",
    "contaminated",
    "kept",
    "removed_lines",
    "host",
]


def load_bpe(docs) -> Bpe:
    return Bpe(docs.sparkSession, resolve_tokenizer_path(COUNTING_TOKENIZER))


OPERATORS = {
    "encode": lambda docs: encode_documents(docs, load_bpe(docs)),
    "secrets": scan_secrets,
    "shards": lambda docs: assign_hilbert_shards(
        docs, ["lang", "n_chars"], 4, "bytes", size="n_chars"
    ),
    "contamination": lambda docs: find_contamination(docs, docs, item_id="doc_id"),
    "urls": lambda docs: filter_urls(docs, SITE_RULES, url="text"),
    "token counts": lambda docs: count_tokens(
        docs, load_bpe(docs), split_sections("text")
    ),
    "lines": dedup_lines,
    "quality": apply_quality_rules,
}


def make_df_with_name_collisions(spark, rows):
    return (
        make_df(spark, DOCS_SCHEMA, rows)
        .coalesce(2)
        .withColumns({name: lit("own") for name in INTERNAL_COLUMNS + OUTPUT_COLUMNS})
    )


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("name", OPERATORS)
def test_operator_preserves_rows_and_passthrough_columns(spark, name, rows):
    result = OPERATORS[name](make_df_with_name_collisions(spark, rows))
    actual = result.collect()
    assert len(set(result.columns)) == len(result.columns) and not any(
        c.startswith("_") for c in result.columns
    )
    assert multiset(*((row.doc_id, row.source) for row in actual)) == multiset(
        *((row[0], row[3]) for row in rows)
    )
    assert all(row[column] == "own" for row in actual for column in INTERNAL_COLUMNS)


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
def test_near_duplicate_grouping_includes_every_row(spark, rows):
    assert collect_multiset(
        find_near_duplicate_groups(make_df_with_name_collisions(spark, rows)), "doc_id"
    ) == multiset(*(row[:1] for row in rows))


@pytest.mark.parametrize("rows", [ROWS, []], ids=["odd", "empty"])
@pytest.mark.parametrize("name", dict(STAGES))
def test_stage_leaves_valid_documents_unchanged(spark, name, rows):
    docs = make_df_with_name_collisions(spark, rows)
    result = dict(STAGES)[name](spark, docs, str(sample_data_dir("sf0.001")))
    actual = result.collect()
    if name == STAGES[-1][0]:
        assert len(actual) == len(rows)
    else:
        assert result.dtypes == docs.dtypes
        assert (VALID_ROW in [row[:5] for row in actual]) == bool(rows)
        assert all(set(row[5:]) == {"own"} for row in actual)


def test_invalid_utf8_decodes_to_replacement_characters(spark):
    docs = spark.range(1).select(lit(b"a \xff b").cast("string").alias("text"))
    assert collect_multiset(
        apply_quality_rules(docs, measures=["word_chars"]), "word_chars"
    ) == multiset((3,))
