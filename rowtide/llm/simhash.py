"""Near-duplicate document detection using SimHash and multi-index hashing.

If two fingerprints differ in at most r bits, at least one of their m segments differs in at most r / m
(Norouzi, Punjani and Fleet, "Fast search in Hamming space with multi-index hashing", 2012). Each
fingerprint enumerates a small Hamming ball around each segment, a join on those values generates
candidate pairs, and the full Hamming distance filters them. There are no false negatives.
"""

from collections.abc import Iterable
from functools import partial
from itertools import combinations, pairwise, repeat

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    inline,
    isnull,
    lit,
    row_number,
    struct,
    xxhash64,
)

from rowtide.functions.columns import spare_name
from rowtide.llm.columns import make_text_udf
from rowtide.llm.components import find_component_roots
from rowtide.llm.phases import run_phase
from rowtide.llm.tiling import assign_tiles
from rowtide.storage import materialize

SEED = 42
_FINGERPRINT_BITS = 64
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.float64)


def find_near_duplicate_groups(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Return only ``doc_id``, ``fingerprint`` (a 64-bit long) and ``component_id`` for each input row.

    Documents whose fingerprints differ in at most ``max_distance`` bits are linked, and ``component_id``
    is the smallest ID in the connected component. Null texts and texts without words have fingerprint
    zero and are linked as usual. Rows with a null ID are also linked, but never supply the component ID.
    Rows with duplicate IDs are fingerprinted independently.
    """
    fingerprinted = _compute_fingerprints(docs, doc_id, text, shingle_words)

    def build_representative_lookup() -> DataFrame:
        components = materialize(_with_component_roots(fingerprinted, max_distance))
        # Materialize both sides so AQE can handle join skew caused by a giant component.
        return components.join(
            materialize(_select_representatives(components)), "root"
        ).select("fingerprint", "leader")

    return fingerprinted.join(
        run_phase(docs.sparkSession, build_representative_lookup), "fingerprint"
    ).select(
        col("row.id").alias("doc_id"),
        "fingerprint",
        col("leader.id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = 3,
    max_distance: int = 3,
) -> DataFrame:
    """Keep exactly one row, with all its columns, per component of :func:`find_near_duplicate_groups`.

    The row with the smallest ID is kept. Null IDs sort last, and a hash of the text breaks ties.
    """
    representatives = run_phase(
        docs.sparkSession,
        lambda: _select_representatives(
            _with_component_roots(
                _compute_fingerprints(docs, doc_id, text, shingle_words), max_distance
            )
        ),
    )
    identity_col = spare_name("row")
    row_number_col = spare_name("copy")
    numbered = docs.withColumn(identity_col, _row_identity(doc_id, text)).withColumn(
        row_number_col,
        row_number().over(Window.partitionBy(identity_col).orderBy(col(doc_id))),
    )
    return (
        numbered.where(col(row_number_col) == 1)
        .join(
            representatives, col(identity_col) == representatives["leader"], "left_semi"
        )
        .drop(identity_col, row_number_col)
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int, tile_size: int = 2048
) -> DataFrame:
    """Return (``node``, ``parent``) pairs of distinct ``fingerprint`` values within ``max_distance`` bits.

    A pair may appear more than once, in either direction. Segments are as long as a Hamming radius of 1
    allows, e.g. two 32-bit segments for a distance of 3. Segment values shared by more than ``tile_size``
    fingerprints are salted and joined in tiles of that size.
    """
    if not 0 <= max_distance < _FINGERPRINT_BITS:
        raise ValueError(f"the distance must be from 0 to {_FINGERPRINT_BITS - 1}")
    n_segments = max_distance // 2 + 1
    boundaries = [_FINGERPRINT_BITS * i // n_segments for i in range(n_segments + 1)]
    entry_variants, probe_variants = [], []
    for segment, (low, high) in enumerate(pairwise(boundaries)):
        mask = _bitmask(range(low, high))
        entry_variants.append((segment, mask, 0))
        radius = (max_distance - segment) // n_segments
        flips = (
            bits
            for size in range(radius + 1)
            for bits in combinations(range(low, high), size)
        )
        probe_variants += [(segment, mask, _bitmask(bits)) for bits in flips]

    join_keys = ["segment", "value"]
    entries = _explode_segments(fingerprints, entry_variants)
    probes = _explode_segments(fingerprints, probe_variants)
    n_buckets = ceil(count("*") / tile_size)
    bucket_counts = entries.groupBy(*join_keys).agg(
        n_buckets.alias("probe_parts"), n_buckets.alias("entry_parts")
    )
    probes, entries = assign_tiles(
        probes,
        entries,
        materialize(bucket_counts.where(col("entry_parts") > 1)),
        join_keys,
        ["fingerprint"],
    )
    candidates = probes.withColumnRenamed("fingerprint", "node").join(
        entries.withColumnRenamed("fingerprint", "parent"), [*join_keys, "tile"]
    )
    node, parent = col("node"), col("parent")
    return candidates.where(
        (node != parent) & (bit_count(node.bitwiseXOR(parent)) <= max_distance)
    ).select(node, parent)


def simhash(text: str, shingle_words: int) -> int:
    """Compute the signed 64-bit SimHash: the bits set in more than half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle counts,
    and a text with fewer than ``shingle_words`` words is treated as a single shingle.
    """
    words = text.encode().lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), "<u8")
    byte_counts = np.bincount(
        (hashes.view(np.uint8).reshape(-1, 8) + np.arange(0, 2048, 256)).ravel(),
        minlength=2048,
    )
    bit_counts = byte_counts.reshape(8, 256) @ _BYTE_TO_BITS
    return int(
        np.packbits(2 * bit_counts.ravel() > len(hashes), bitorder="little").view(
            "<i8"
        )[0]
    )


def _row_identity(doc_id: str, text: str) -> Column:
    return struct(
        isnull(doc_id).alias("is_nameless"),
        col(doc_id).alias("id"),
        xxhash64(text).alias("hash"),
    )


def _compute_fingerprints(
    docs: DataFrame, doc_id: str, text: str, shingle_words: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    simhash_udf = make_text_udf(
        lambda: partial(simhash, shingle_words=shingle_words), "long"
    )
    return materialize(
        docs.select(
            _row_identity(doc_id, text).alias("row"),
            simhash_udf(text).alias("fingerprint"),
        )
    )


def _with_component_roots(fingerprinted: DataFrame, max_distance: int) -> DataFrame:
    """Deduplicate by ``fingerprint``, keeping the smallest ``row``, and add the connected component's ``root``."""
    distinct = materialize(
        fingerprinted.groupBy("fingerprint").agg(F.min("row").alias("row"))
    )
    roots = find_component_roots(
        find_near_duplicate_pairs(distinct, max_distance)
    ).withColumnRenamed("node", "fingerprint")
    return distinct.join(roots, "fingerprint", "left").withColumn(
        "root", coalesce("root", "fingerprint")
    )


def _select_representatives(components: DataFrame) -> DataFrame:
    return components.groupBy("root").agg(F.min("row").alias("leader"))


def _explode_segments(
    fingerprints: DataFrame, variants: list[tuple[int, int, int]]
) -> DataFrame:
    """Emit a row per (segment, mask, flip) variant, holding the masked fingerprint XORed with the flip.

    When two values differ by one bit, one of them has it set. Flipping only set bits therefore
    finds every pair with half the rows.
    """
    field_names = ("segment", "mask", "flip")
    variant_array = array(
        *(
            struct(
                *(lit(v).cast("long").alias(n) for v, n in zip(variant, field_names))
            )
            for variant in variants
        )
    )
    fingerprint = col("fingerprint")
    flip = col("flip")
    return (
        fingerprints.select(fingerprint, inline(variant_array))
        .where(fingerprint.bitwiseAND(flip) == flip)
        .select(
            "segment",
            fingerprint.bitwiseAND(col("mask")).bitwiseXOR(flip).alias("value"),
            fingerprint,
        )
    )


def _bitmask(bits: Iterable[int]) -> int:
    """Return a signed 64-bit mask with the given bit positions set."""
    return sum(
        -(1 << bit) if bit == _FINGERPRINT_BITS - 1 else 1 << bit for bit in bits
    )
