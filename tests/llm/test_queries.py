"""Test the reports and the pipeline on sample tables against SQL or Python reference implementations."""

import random
import struct
import textwrap
import zlib
from collections import Counter
from hashlib import sha256
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from rowtide.llm import queries, sql
from rowtide.llm.vocabulary import resolve_tokenizer_path
from rowtide.plans.sql import Statement
from tests.llm.corpus import collect_sorted, make_near_duplicate, random_text
from tests.llm.plain import (
    bit_by_bit,
    hamming_distance,
    brute_force_similar_lines,
    reference_connected_components,
)
from tests.support.duck import assert_matches_sql
from tests.support.spark import make_arrow_table, sample_data_dir


@pytest.fixture(scope="module")
def data_dir() -> str:
    return str(sample_data_dir("sf0.001"))


@pytest.fixture(scope="module")
def texts(data_dir) -> dict[int, str]:
    documents = (
        pq.read_table(f"{data_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
    return {document["doc_id"]: document["text"] or "" for document in documents}


def write_tables(
    output_dir, documents: list[str | None], benchmark: list[str] = ()
) -> str:
    rows = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(documents)
    ]
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    pq.write_table(make_arrow_table(schema, rows), output_dir / "documents.parquet")
    pq.write_table(
        make_arrow_table("item_id long, text string", enumerate(benchmark)),
        output_dir / "benchmark.parquet",
    )
    return str(output_dir)


@pytest.mark.parametrize(
    ("report", "statement"),
    [
        (queries.url_filter, sql.URL_VERDICTS_SQL),
        (queries.quality_rules, sql.QUALITY_MEASURES_SQL),
        (queries.decontamination, sql.BENCHMARK_OVERLAP_SQL),
    ],
    ids=["urls", "quality", "decontamination"],
)
def test_report_matches_reference_sql(spark, report, statement):
    tables_dir = sample_data_dir("sf0.01")
    assert_matches_sql(
        report(spark, str(tables_dir)).drop("spans"),
        Statement(statement, None),
        tables_dir,
    )


def test_round_trip_digests_match_reference_tokenizer(spark, data_dir, texts):
    reference = Tokenizer.from_file(resolve_tokenizer_path(queries.TRAINING_TOKENIZER))
    expected = []
    for doc_id, text in texts.items():
        ids = reference.encode(text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            reference.decode(ids, skip_special_tokens=False).encode(),
        )
        expected.append(
            (doc_id, len(ids), *(sha256(data).hexdigest() for data in payloads))
        )
    assert collect_sorted(queries.bpe_round_trip(spark, data_dir)) == expected


def test_paragraph_token_counts_sum_to_document_total(spark, data_dir, texts):
    reference = Tokenizer.from_file(resolve_tokenizer_path(queries.COUNTING_TOKENIZER))
    totals = (
        queries.token_counts(spark, data_dir)
        .groupBy("doc_id", "doc_tokens")
        .sum("n_tokens")
    )
    assert collect_sorted(totals) == [
        (doc_id, *[len(reference.encode(text).ids)] * 2)
        for doc_id, text in texts.items()
    ]


def test_shards_are_balanced_and_cover_every_document(spark, data_dir, texts):
    rows = collect_sorted(queries.hilbert_sharding(spark, data_dir))
    utf8 = {doc_id: text.encode() for doc_id, text in texts.items()}
    assert [row[:3] for row in rows] == [
        (doc_id, len(data) + 16, zlib.crc32(data)) for doc_id, data in utf8.items()
    ]
    sizes = Counter(row.shard for row in rows)
    assert (
        sorted(sizes) == list(range(40))
        and max(sizes.values()) - min(sizes.values()) <= 1
    )


def test_simhash_dedup_matches_brute_force(spark, data_dir, texts):
    fingerprints = {doc_id: bit_by_bit(text) for doc_id, text in texts.items()}
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if hamming_distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    groups = reference_connected_components(fingerprints, edges)
    assert collect_sorted(queries.simhash_dedup(spark, data_dir)) == [
        (doc_id, f"{fingerprints[doc_id]:016x}", groups[doc_id]) for doc_id in texts
    ]


def test_line_dedup_matches_brute_force(spark, data_dir, texts):
    expected = [
        ",".join(map(str, indices))
        for indices in brute_force_similar_lines(list(texts.values()), 0.8)
    ]
    assert [
        row.removed_lines for row in collect_sorted(queries.line_dedup(spark, data_dir))
    ] == expected


def test_secret_scan_reports_counts_and_ordered_spans(spark, tmp_path):
    # Fake credentials for this test; they grant no access.
    fake_secrets = f"é AKIA{'0' * 24} Token: '{'ab' * 12}'"
    flagged_row, clean_row = collect_sorted(
        queries.secret_scan(spark, write_tables(tmp_path, [fake_secrets, None]))
    )
    spans = "access:2:30,hex:6:30,assign:31:63,hex:39:63"
    assert flagged_row == (0, 1, 1, 2, sha256(spans.encode()).hexdigest(), spans, 0)
    assert clean_row == (1, 0, 0, 0, sha256().hexdigest(), "", 0)


def test_pipeline_removes_low_quality_duplicate_and_contaminated_text(spark, tmp_path):
    rng = random.Random(11)
    clean_text, footer, unique_text, question = (
        random_text(rng, n_words) for n_words in (2000, 12, 40, 30)
    )
    documents = [
        f"{clean_text}\n{footer}",
        "too short",
        f"{unique_text}\n{make_near_duplicate(rng, footer, 1)}",
        f"{clean_text}\n{footer}",
        textwrap.fill(f"{clean_text} {footer}", 3000),
        f"{random_text(rng, 100)} {question}",
        None,
    ]
    reference = Tokenizer.from_file(resolve_tokenizer_path(queries.TRAINING_TOKENIZER))
    encoded = corpus_pipeline.run(spark, write_tables(tmp_path, documents, [question]))
    ids = [
        (row.doc_id, np.frombuffer(row.packed_ids, "<u4").tolist())
        for row in collect_sorted(encoded)
    ]
    assert ids == [
        (0, reference.encode(documents[0]).ids),
        (2, reference.encode(unique_text).ids),
    ]
