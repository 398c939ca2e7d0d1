"""Compact numeric line summaries for the candidate filters, so that the search does not shuffle text."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame

from rowtide.llm.arrays import (
    is_run_start,
    lengths_to_offsets,
    to_list_array,
    concat_ranges,
    text_slices,
)
from rowtide.llm.lines.filters import JaccardBounds, parity_bits
from rowtide.llm.lines.rarity import hashes_to_slots
from rowtide.llm.lines.tokens import BLOCK_BYTES, TextBlock

# Composite key of a line. Sorting by these columns, in this order, determines which line is earlier.
LINE_KEY = ("doc", "line_no", "doc_hash")

_SUMMARY_SCHEMA = "doc long, line_no int, doc_hash long, digest binary, size int, low long, high long, prefix array<int>"
_HASH_BITS = np.uint64(56)


def summarise_lines(
    texts: DataFrame, levels: Broadcast, jaccard: JaccardBounds
) -> DataFrame:
    """Return one summary row for each line that has at least one token.

    The input must have ``doc``, ``doc_hash`` and ``text`` columns. The output has the ``LINE_KEY``
    columns, a 128-bit ``digest`` of the line, its distinct token count (``size``), the token parity
    bitmap (``low`` and ``high``), and 32-bit hashes of its ``prefix`` tokens, rarest first.
    """

    def summarise_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_slices(batch["text"], BLOCK_BYTES):
                yield _summarise_block(batch[block], levels.value, jaccard)

    return texts.mapInArrow(summarise_batches, _SUMMARY_SCHEMA)


def _summarise_block(
    texts: pa.RecordBatch, levels: np.ndarray, jaccard: JaccardBounds
) -> pa.RecordBatch:
    block = TextBlock(texts["text"])
    byte_offsets, token_offsets = block.lines()
    line_indices = np.flatnonzero(np.diff(token_offsets))
    tokens, offsets = _sort_tokens_by_rarity(
        block.token_hashes(), np.unique(token_offsets), levels
    )
    starts, sizes = offsets[:-1], np.diff(offsets)

    prefix_lengths = jaccard.prefix_length(sizes)
    text_indices = (
        np.searchsorted(block.text_starts, byte_offsets[line_indices], side="right") - 1
    )
    spans = zip(
        byte_offsets[line_indices].tolist(), byte_offsets[line_indices + 1].tolist()
    )
    return pa.record_batch(
        {
            "doc": texts["doc"].take(text_indices),
            "line_no": (
                line_indices
                - np.searchsorted(byte_offsets, block.text_starts)[text_indices]
            ).astype(np.int32),
            "doc_hash": texts["doc_hash"].take(text_indices),
            "digest": pa.array(
                [xxhash.xxh3_128_digest(block.data[start:end]) for start, end in spans],
                pa.binary(),
            ),
            "size": sizes.astype(np.int32),
            **{
                half: np.bitwise_xor.reduceat(bits, starts)
                for half, bits in parity_bits(tokens).items()
            },
            "prefix": to_list_array(
                lengths_to_offsets(prefix_lengths),
                tokens[concat_ranges(starts, prefix_lengths)].astype(np.int32),
            ),
        }
    )


def _sort_tokens_by_rarity(
    hashes: np.ndarray, offsets: np.ndarray, levels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort each line's tokens by frequency level, stored in the top byte of the hash, and deduplicate them."""
    tokens = (
        levels[hashes_to_slots(hashes, len(levels))].astype(np.uint64) << _HASH_BITS
    )
    tokens |= hashes & (np.uint64(1) << _HASH_BITS) - np.uint64(1)
    for start, end in pairwise(offsets.tolist()):
        tokens[start:end].sort()
    is_first_occurrence = is_run_start(tokens)
    is_first_occurrence[offsets[:-1]] = True
    return tokens[is_first_occurrence], lengths_to_offsets(is_first_occurrence)[offsets]
