"""Token counts per field or section, computed by tokenizing the whole document once.

Tokens can cross section boundaries, so encoding sections separately would produce different tokens
from those a model sees. Instead, the document is encoded once, each token's character span is joined
to the sections it overlaps, and a configurable rule assigns each boundary-crossing token to one section.
A document's tokens and sections are in the same row, so this interval join needs no shuffle.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    concat_ws,
    length,
    lit,
    sort_array,
    struct,
    transform,
)

from rowtide.llm.arrays import (
    is_run_start,
    lengths_to_offsets,
    to_list_array,
    text_slices,
)
from rowtide.llm.bpe import BLOCK_BYTES, Bpe, Encoder
from rowtide.llm.columns import make_text_udf, whole_text, with_struct_fields
from rowtide.llm.vocabulary import Vocabulary

CrossingRule = Literal["most", "first", "last"]
Spans = tuple[np.ndarray, np.ndarray]

_SECTIONS_TYPE = "array<struct<name: string, start: long, end: long>>"
_COUNTS_TYPE = """struct<n_tokens: long, n_outside: long,
    sections: array<struct<name: string, start: long, end: long, n_tokens: long, n_crossing: long>>>"""
_JOIN_BLOCK_BYTES = 2 << 20


def count_tokens(
    docs: DataFrame,
    bpe: Bpe,
    sections: str | Column,
    text: str | Column = "text",
    rule: CrossingRule = "most",
) -> DataFrame:
    """Add ``n_tokens``, ``n_outside`` and a ``sections`` column with per-section token counts.

    ``sections`` is an array of structs with ``name``, ``start`` and ``end`` (code point offsets, end
    exclusive). A token that overlaps several sections is assigned by ``rule`` to the one containing
    ``most`` of its characters (the first on a tie), or to the ``first`` or ``last`` it overlaps.
    ``n_crossing`` counts a section's tokens that extend beyond its bounds. ``n_outside`` counts tokens
    that overlap no section, so the counts always sum to ``n_tokens``.

    Sections are returned sorted by start, then end, clipped to the text and trimmed so they do not
    overlap earlier sections. Sections with a null start or end are dropped. Null texts and null arrays
    are treated as empty. The tokenizer must be lossless, because offsets are derived from token IDs.
    """
    if rule not in get_args(CrossingRule):
        raise ValueError(f"the rule must be one of {get_args(CrossingRule)}")
    if not bpe.vocabulary.is_lossless:
        raise ValueError(
            "token offsets need a tokenizer that neither normalises nor drops text"
        )
    broadcast_vocabulary = bpe.shared

    def count_batch_tokens(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(**broadcast_vocabulary.value)
        encoder = Encoder(vocabulary)
        widths = _TokenWidths(vocabulary)
        for batch_texts, batch_sections in batches:
            for block in text_slices(batch_texts, BLOCK_BYTES):
                texts = batch_texts[block]
                section_lists = batch_sections[block]
                token_ids = encoder.encode(texts)
                for join_block in text_slices(texts, _JOIN_BLOCK_BYTES):
                    yield _counts(
                        texts[join_block],
                        token_ids[join_block],
                        section_lists[join_block],
                        widths,
                        rule,
                    )

    count_udf = arrow_udf(count_batch_tokens, _COUNTS_TYPE).asNondeterministic()
    return with_struct_fields(
        docs, count_udf(whole_text(text), _sort_sections(sections))
    )


def split_sections(
    text: str | Column, separator: str = r"\n+", name: str = "paragraph"
) -> Column:
    """Split the full text into contiguous sections after each match of ``separator``, a Python regex."""
    pattern = re.compile(separator)

    def find_sections(document: str) -> list[tuple[str, int, int]]:
        boundaries = [
            0,
            *(match.end() for match in pattern.finditer(document)),
            len(document),
        ]
        return [
            (name, start, end) for start, end in pairwise(boundaries) if start < end
        ]

    return make_text_udf(lambda: find_sections, _SECTIONS_TYPE)(text)


def concat_fields(
    fields: Sequence[str], separator: str = "\n"
) -> tuple[Column, Column]:
    """Concatenate columns and return the text with one section per column. Sections exclude the separators."""
    texts = [whole_text(field) for field in fields]
    sections = []
    start = lit(0)
    for field, text in zip(fields, texts):
        end = start + length(text)
        sections.append(
            struct(lit(field).alias("name"), start.alias("start"), end.alias("end"))
        )
        start = end + len(separator)
    return concat_ws(separator, *texts), array(*sections)


class _TokenWidths:
    """Lookup of how many characters start in each token, and whether the token starts mid-character."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        continuation_flags = [
            [byte & 0xC0 == 0x80 for byte in token]
            for token in vocabulary.token_bytes()
        ]
        self._begun = np.array([flags.count(False) for flags in continuation_flags])
        self._touched = self._begun + [flags[0] for flags in continuation_flags]

    def spans(self, token_ids: np.ndarray) -> Spans:
        """Return the character spans of consecutive tokens. A character split across tokens is in each span."""
        ends = np.cumsum(self._begun[token_ids])
        return ends - self._touched[token_ids], ends


def _sort_sections(sections: str | Column) -> Column:
    def to_sortable_struct(section: Column) -> Column:
        bounds = (
            section[bound].cast("long").alias(bound) for bound in ("start", "end")
        )
        return struct(*bounds, section["name"].cast("string").alias("name"))

    valid_sections = F.filter(
        sections,
        lambda section: section["start"].isNotNull() & section["end"].isNotNull(),
    )
    return coalesce(sort_array(transform(valid_sections, to_sortable_struct)), array())


def _counts(
    texts: pa.Array,
    token_ids: pa.ListArray,
    section_lists: pa.ListArray,
    widths: _TokenWidths,
    rule: CrossingRule,
) -> pa.StructArray:
    """Count tokens per document and section, treating the texts as concatenated to use a single interval join."""
    lengths = pc.utf8_length(texts).to_numpy()
    sections_per_doc = pc.list_value_length(section_lists).to_numpy()
    doc_offsets = np.repeat(lengths_to_offsets(lengths)[:-1], sections_per_doc)
    doc_lengths = np.repeat(lengths, sections_per_doc)
    sections = section_lists.flatten()
    starts, ends = (
        np.clip(sections.field(bound).to_numpy(), 0, doc_lengths) + doc_offsets
        for bound in ("start", "end")
    )
    ends = np.maximum.accumulate(np.maximum(starts, ends))
    starts[1:] = np.maximum(starts[1:], ends[:-1])

    n_assigned, n_crossing = _allocate_tokens(
        widths.spans(token_ids.flatten().to_numpy()), (starts, ends), rule
    )
    section_counts = pa.StructArray.from_arrays(
        [
            sections.field("name"),
            starts - doc_offsets,
            ends - doc_offsets,
            n_assigned,
            n_crossing,
        ],
        ["name", "start", "end", "n_tokens", "n_crossing"],
    )
    n_tokens = pc.list_value_length(token_ids).to_numpy().astype(np.int64)
    list_offsets = lengths_to_offsets(sections_per_doc)
    return pa.StructArray.from_arrays(
        [
            n_tokens,
            n_tokens - np.diff(lengths_to_offsets(n_assigned)[list_offsets]),
            to_list_array(list_offsets, section_counts),
        ],
        ["n_tokens", "n_outside", "sections"],
    )


def _allocate_tokens(
    token_spans: Spans, section_spans: Spans, rule: CrossingRule
) -> tuple[np.ndarray, np.ndarray]:
    """Return the number of tokens assigned to each section, and how many of those cross its bounds.

    Both inputs are sorted, so a section overlaps a contiguous token range. Only the first and last can cross.
    """
    (token_starts, token_ends), (starts, ends) = token_spans, section_spans
    first_token = np.searchsorted(token_ends, starts, side="right")
    n_overlapping = np.where(
        starts < ends, np.searchsorted(token_starts, ends) - first_token, 0
    )
    nonempty_sections = np.flatnonzero(n_overlapping >= 1)
    multi_token_sections = np.flatnonzero(n_overlapping >= 2)
    section_idx = np.concatenate([nonempty_sections, multi_token_sections])
    token_idx = np.concatenate(
        [
            first_token[nonempty_sections],
            (first_token + n_overlapping - 1)[multi_token_sections],
        ]
    )

    overlap = np.minimum(token_ends[token_idx], ends[section_idx]) - np.maximum(
        token_starts[token_idx], starts[section_idx]
    )
    priority = {"most": -overlap, "first": section_idx, "last": -section_idx}[rule]
    sort_order = np.lexsort((section_idx, priority, token_idx))
    is_assigned = np.zeros(len(token_idx), bool)
    is_assigned[sort_order] = is_run_start(token_idx[sort_order])
    is_crossing = overlap < token_ends[token_idx] - token_starts[token_idx]
    n_assigned_elsewhere = np.bincount(section_idx[~is_assigned], minlength=len(starts))
    return n_overlapping - n_assigned_elsewhere, np.bincount(
        section_idx[is_assigned & is_crossing], minlength=len(starts)
    )
