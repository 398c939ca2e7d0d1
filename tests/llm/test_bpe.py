import json
import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rowtide.llm import bpe as bpe_module
from rowtide.llm.bpe import Bpe, Decoder, Encoder, encode_documents
from rowtide.llm.pair_index import MergeTable, PairIndex
from rowtide.llm.vocabulary import Vocabulary, resolve_tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted,
    make_documents_df,
    random_text,
)
from tests.support.spark import make_df

TEXT_FRAGMENTS = [
    *"aab ,.'s\n\t1é\u0301\u00a0\u2003Σ🙂",
    "  ",
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "<|",
    "'ll",
    "the",
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def path(request) -> str:
    return resolve_tokenizer_path(request.param)


@pytest.fixture(scope="module")
def assert_as_library(path):
    vocabulary = Vocabulary.read(path)
    reference = Tokenizer.from_file(path)
    encoder = Encoder(vocabulary)
    decoder = Decoder(vocabulary)

    def check(texts: list[str]) -> None:
        expected = [
            reference.encode(text, add_special_tokens=False).ids for text in texts
        ]
        ids = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert ids.to_pylist() == expected
        assert decoder.decode(ids).to_pylist() == [
            reference.decode(seq, skip_special_tokens=False) for seq in expected
        ]

    return check


def test_overlapping_pairs_merge_left_to_right_within_word_boundaries():
    a, aa, aaaa = 0, 1, 2
    table = MergeTable(np.array([[a, a, aa], [aa, aa, aaaa]]))
    ids, offsets = PairIndex(
        table, np.zeros(11, np.int32), np.array([0, 1, 4, 11])
    ).merge_all()
    assert (ids.tolist(), offsets.tolist()) == ([a, aa, a, aaaa, aa, a], [0, 1, 3, 6])


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
        min_size=1,
    )
)
def test_encode_and_decode_match_reference_tokenizer(assert_as_library, texts):
    assert_as_library(texts)


def test_long_words_and_character_runs_match_reference_tokenizer(assert_as_library):
    assert_as_library(
        ["a" * 20_001, "ab" * 5_000, " " * 3_000 + "x", "!" * 4_097, "日本" * 2_000]
    )


def test_multi_block_encoding_matches_reference_tokenizer(spark, path, monkeypatch):
    monkeypatch.setattr(bpe_module, "BLOCK_BYTES", 100)
    texts = [
        *EDGE_CASE_TEXTS,
        "a <|endoftext|> b",
        random_text(random.Random(1), 50_000),
    ]
    reference = Tokenizer.from_file(path)
    bpe = Bpe(spark, path)
    rows = collect_sorted(
        encode_documents(make_documents_df(spark, texts), bpe).withColumn(
            "decoded", bpe.decode("ids")
        )
    )
    for row, text in zip(rows, texts, strict=True):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        assert (row.ids, row.n_tokens, row.text) == (ids, len(ids), text)
        assert row.decoded == reference.decode(ids, skip_special_tokens=False)
        assert not bpe.vocabulary.is_lossless or row.decoded == (text or "")


def test_decoding_skips_null_and_unknown_ids(spark):
    bpe = Bpe(spark, resolve_tokenizer_path("byte_bpe_50k.json"))
    df = make_df(
        spark,
        "ids array<int>",
        [(None,), ([],), ([64, None, -1, 10**6, 65],), ([172],)],
    ).coalesce(1)
    assert [text for (text,) in df.select(bpe.decode("ids")).collect()] == [
        "",
        "",
        "ab",
        "\ufffd",
    ]


@pytest.mark.parametrize(
    "change", [{"dropout": 0.1}, {"merges": [["Ġt", "he"], ["Ġ", "t"], ["h", "e"]]}]
)
def test_rejects_unsupported_tokenizer_config(tmp_path, change):
    config = json.loads(Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_text())
    config["model"] |= change
    (tmp_path / "changed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError):
        Vocabulary.read(str(tmp_path / "changed.json"))
