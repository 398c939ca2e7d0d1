"""Approximate corpus-wide token frequencies in a fixed-size hash table.

Joining every token to an exact count would shuffle the corpus several times over. Instead, tokens
are hashed into a fixed number of counter slots, which fit in each task's memory. Hash collisions
overestimate frequencies, but that can only add candidates: the prefix filter is exact under any
token order that is consistent across lines.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rowtide.llm.arrays import is_run_start, to_list_array, text_slices
from rowtide.llm.lines.tokens import BLOCK_BYTES, TextBlock

LEVELS_PER_DOUBLING = 5
_N_PAGES = 256


def compute_frequency_levels(texts_df: DataFrame, slot_bits: int) -> np.ndarray:
    """Return log-scaled token counts for the ``text`` column, one byte for each of ``2 ** slot_bits`` slots."""
    if not 8 <= slot_bits <= 28:
        raise ValueError("the table of counts takes 8 to 28 bits")
    n_slots = 1 << slot_bits
    sparse_page_schema = "page long, slots array<int>, counts array<long>"
    partial_counts_df = texts_df.select("text").mapInArrow(
        partial(_count, n_slots), sparse_page_schema
    )
    levels_df = partial_counts_df.repartition("page").mapInArrow(
        partial(_sum_slot_counts, n_slots), "page long, levels binary"
    )
    levels = np.zeros((_N_PAGES, n_slots // _N_PAGES), np.uint8)
    for page, page_levels in levels_df.collect():
        levels[page] = np.frombuffer(page_levels, np.uint8)
    return levels.ravel()


def hashes_to_slots(hashes: np.ndarray, n_slots: int) -> np.ndarray:
    return hashes.view(np.int64) & (n_slots - 1)


def _count(n_slots: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(n_slots, np.int64)
    for batch in batches:
        for block in text_slices(batch["text"], BLOCK_BYTES):
            np.add.at(
                counts,
                hashes_to_slots(
                    TextBlock(batch["text"][block]).token_hashes(), n_slots
                ),
                1,
            )
    slots = np.flatnonzero(counts)
    pages = slots // (n_slots // _N_PAGES)
    page_offsets = np.append(np.flatnonzero(is_run_start(pages)), len(slots))
    yield pa.record_batch(
        [
            pages[page_offsets[:-1]],
            to_list_array(page_offsets, slots.astype(np.int32)),
            to_list_array(page_offsets, counts[slots]),
        ],
        names=["page", "slots", "counts"],
    )


def _sum_slot_counts(
    n_slots: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    counts, pages = np.zeros(n_slots, np.int64), set()
    for batch in batches:
        np.add.at(
            counts,
            batch["slots"].flatten().to_numpy(),
            batch["counts"].flatten().to_numpy(),
        )
        pages.update(batch["page"].to_pylist())
    for page in pages:
        levels = np.ceil(
            LEVELS_PER_DOUBLING * np.log2(counts.reshape(_N_PAGES, -1)[page].clip(1))
        ).clip(max=255)
        yield pa.record_batch(
            {"page": [page], "levels": [levels.astype(np.uint8).tobytes()]}
        )
