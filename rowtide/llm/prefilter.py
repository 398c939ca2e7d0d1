"""Bitmap prefilter that drops most non-matching rows before they are shuffled for a join."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    lit,
    pmod,
)

_BITS_PER_KEY = 32
_PAGE_BYTES = 4096
_MAX_PAGES = (64 << 20) // _PAGE_BYTES


def build_bitmap_filter(keys: DataFrame, hash_column: str) -> Column:
    """Build a predicate that tests whether the 64-bit hash in ``hash_column`` may be in ``keys``.

    It has no false negatives and a false positive rate of about 3%. The broadcast bitmap is capped at
    64 MiB, and the rate rises for key sets too large for it, so always follow the filter with the join.
    """
    n_pages = min(_MAX_PAGES, keys.count() * _BITS_PER_KEY // (8 * _PAGE_BYTES) + 1)
    n_bits = n_pages * 8 * _PAGE_BYTES
    bit_number = pmod(hash_column, lit(n_bits)) + 1
    pages = keys.groupBy(bitmap_bucket_number(bit_number) - 1).agg(
        bitmap_construct_agg(bitmap_bit_position(bit_number))
    )
    bitmap = np.zeros((n_pages, _PAGE_BYTES), np.uint8)
    for page_index, page in pages.collect():
        bitmap[page_index] = np.frombuffer(page, np.uint8)
    broadcast_bitmap = keys.sparkSession.sparkContext.broadcast(bitmap.ravel())

    @arrow_udf("boolean")
    def might_contain(hashes: pa.Array) -> pa.Array:
        bit_indices = hashes.to_numpy() % n_bits
        return pa.array(
            broadcast_bitmap.value[bit_indices >> 3] >> (bit_indices & 7) & 1 == 1
        )

    return might_contain.asNondeterministic()(hash_column)
