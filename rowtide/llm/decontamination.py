"""Detect benchmark contamination: corpus passages that overlap a benchmark's questions or answers.

All word n-grams of the benchmark go into one Aho-Corasick automaton. Each task normalises a text,
scans it with the automaton in a single pass, and maps the matches back to character offsets in the
original. The scan needs no shuffle.
"""

import re
from collections.abc import Iterable, Iterator, Sequence

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    least,
    lit,
    octet_length,
    regexp_count,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from rowtide.functions.columns import spare_name
from rowtide.llm.arrays import text_slices
from rowtide.llm.columns import whole_text, with_struct_fields
from rowtide.operators.running_totals import with_prefix_sums
from rowtide.operators.stacking import union_tables
from rowtide.storage import materialize

# A word is a run of ASCII letters, digits and non-ASCII characters. Only A to Z are lower-cased.
_WORD_PATTERN = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD_PATTERN.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()

_OVERLAP_TYPE = """struct<n_words: long, n_hit: long, item_ids: array<string>,
    passages: array<struct<first_word: long, end_word: long, start: long, end: long>>>"""
_SCAN_BYTES = 2 << 20


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    text_col: str = "text",
    item_id: str = "item_id",
    item_texts: Sequence[str] = ("text",),
    window: int = 13,
    min_percent: int = 5,
    max_states: int = 4_000_000,
) -> DataFrame:
    """Add the overlap columns ``n_words``, ``n_hit``, ``item_ids``, ``passages`` and ``contaminated``.

    Each of an item's ``item_texts``, such as its question and answer, is split into n-grams of ``window``
    words, or used whole if shorter. A document word is a hit if it falls within a matching n-gram.
    ``passages`` lists the contiguous hits as half-open ranges of word indices and of code points in
    the original text. ``item_ids`` lists the distinct matched ids, sorted as strings. A document is
    contaminated if it has hits and they make up at least ``min_percent`` of its words.

    A null or empty text has no words, in either input. An item with a null id matches but is not listed.

    The benchmark is broadcast whole only if its automaton has at most ``max_states`` states, of about 60
    bytes each. A larger one is split into shards of that size, with the same result. Each extra shard
    rescans the texts and materialises only its hits, which are attached to the documents in a single join.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    item_text = explode(array(*map(whole_text, item_texts)))
    items_df = benchmark_df.select(
        col(item_id).cast("string").alias("id"), item_text.alias("text")
    )
    overlap_col = spare_name("overlap")
    digest_col = spare_name("digest")
    clean_text = whole_text(text_col)
    *earlier_shards, last_shard = _split_benchmark(items_df, window, max_states)
    if earlier_shards:
        hits_df = _hits_by_text(docs_df, clean_text, earlier_shards, window).toDF(
            digest_col, overlap_col
        )
        docs_df = (
            docs_df.withColumn(digest_col, _text_digest(clean_text))
            .join(hits_df, digest_col, "left")
            .drop(digest_col)
        )
    else:
        docs_df = docs_df.withColumn(overlap_col, _null_overlap())
    docs_df = docs_df.withColumn(
        overlap_col, _scan(last_shard, window, clean_text, col(overlap_col))
    )
    n_hit = col("n_hit")
    is_contaminated = (n_hit > 0) & (100 * n_hit >= min_percent * col("n_words"))
    return (
        with_struct_fields(docs_df, col(overlap_col))
        .drop(overlap_col)
        .withColumn("contaminated", is_contaminated)
    )


def _split_benchmark(
    items_df: DataFrame, window: int, max_states: int
) -> Iterator[DataFrame]:
    """Split the benchmark into shards of an estimated ``max_states`` automaton states each.

    Each byte of an item adds at most one state per n-gram that contains it.
    """
    n_windows = greatest(
        regexp_count("text", lit(_WORD_PATTERN.pattern)) - window + 1, lit(1)
    )
    states_per_byte = least(n_windows, lit(window))
    id_bytes = coalesce(octet_length("id"), lit(0))
    estimated_states = (
        octet_length("text").cast("long") + 2
    ) * states_per_byte + id_bytes
    total_states = items_df.select(F.sum(estimated_states)).first()[0] or 0
    if total_states <= max_states:
        yield items_df
        return
    offsets_df = materialize(
        with_prefix_sums(items_df, ["id"], {"before": estimated_states})
    )
    for start in range(0, total_states, max_states):
        shard_df = offsets_df.where(
            col("before").between(start, start + max_states - 1)
        ).select("id", "text")
        if not shard_df.isEmpty():
            yield shard_df


def _hits_by_text(
    docs_df: DataFrame, text: Column, shards: Sequence[DataFrame], window: int
) -> DataFrame:
    """Return the digest of each distinct matching text and a struct of its hits across all shards."""
    fields = ("item_ids", "passages")

    def scan_shard(shard_df: DataFrame) -> DataFrame:
        scanned_df = docs_df.select(
            text.alias("text"),
            _scan(shard_df, window, text, _null_overlap()).alias("found"),
        )
        hits_df = scanned_df.select(
            _text_digest(col("text")).alias("digest"), "found.*"
        ).where(col("n_hit") > 0)
        return materialize(hits_df.select("digest", *fields).distinct())

    merged_hits = struct(*(flatten(collect_list(name)).alias(name) for name in fields))
    return materialize(
        union_tables(map(scan_shard, shards))
        .groupBy("digest")
        .agg(merged_hits.alias("found"))
    )


def _text_digest(text: Column) -> Column:
    return unhex(sha2(text, 256))


def _null_overlap() -> Column:
    return lit(None).cast(_OVERLAP_TYPE)


def _scan(
    items_df: DataFrame, window: int, text: Column, prior_overlap: Column
) -> Column:
    broadcast_items = items_df.sparkSession.sparkContext.broadcast(
        [tuple(item) for item in items_df.collect()]
    )
    result_type = to_arrow_type(DataType.fromDDL(_OVERLAP_TYPE))

    def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        scanner = _OverlapScanner(broadcast_items.value, window)
        for texts, prior_overlaps in batches:
            for chunk in text_slices(texts, _SCAN_BYTES):
                yield pa.array(
                    map(
                        scanner.overlap,
                        texts[chunk].to_pylist(),
                        prior_overlaps[chunk].to_pylist(),
                    ),
                    result_type,
                )

    return arrow_udf(scan, _OVERLAP_TYPE).asNondeterministic()(text, prior_overlap)


class _OverlapScanner:
    def __init__(self, items: Iterable[tuple[str | None, str]], window: int) -> None:
        ids_by_pattern: dict[str, set[str | None]] = {}
        for item_id, text in items:
            words = _normalize_words(text)
            for start in range(max(1, len(words) - window + 1) if words else 0):
                ids_by_pattern.setdefault(
                    _to_search_string(words[start : start + window]), set()
                ).add(item_id)
        self._owners = [ids - {None} for ids in ids_by_pattern.values()]
        self._lengths = [pattern.count(" ") - 1 for pattern in ids_by_pattern]
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for pattern_id, pattern in enumerate(ids_by_pattern):
            self._automaton.add_word(pattern, pattern_id)
        self._automaton.make_automaton()

    def overlap(self, text: str, prior_overlap: dict | None) -> tuple:
        words = _normalize_words(text)
        hits, pattern_ids = self._occurrences(_to_search_string(words))
        item_ids = set().union(
            *(self._owners[pattern_id] for pattern_id in pattern_ids)
        )
        if prior_overlap:
            hits += [
                (passage["first_word"], passage["end_word"])
                for passage in prior_overlap["passages"]
            ]
            item_ids.update(prior_overlap["item_ids"])
        word_ranges = _merge_ranges(hits)
        char_spans = (
            [word.span() for word in _WORD_PATTERN.finditer(text)]
            if word_ranges
            else []
        )
        passages = [
            (start, end, char_spans[start][0], char_spans[end - 1][1])
            for start, end in word_ranges
        ]
        return (
            len(words),
            sum(end - start for start, end in word_ranges),
            sorted(item_ids),
            passages,
        )

    def _occurrences(
        self, search_string: str
    ) -> tuple[list[tuple[int, int]], set[int]]:
        """Return the matched word ranges and pattern ids. A match ends at the space after its last word."""
        hits = []
        pattern_ids = set()
        offset = 1
        n_words = 0
        for match_end, pattern_id in (
            self._automaton.iter(search_string) if self._owners else ()
        ):
            n_words = n_words + search_string.count(" ", offset, match_end + 1)
            offset = match_end + 1
            hits.append((n_words - self._lengths[pattern_id], n_words))
            pattern_ids.add(pattern_id)
        return hits, pattern_ids


def _normalize_words(text: str) -> list[bytes]:
    return text.encode().translate(_NORMALIZATION_TABLE).split()


def _to_search_string(words: list[bytes]) -> str:
    """Join and pad words with spaces so that only whole words match, decoding one character per byte."""
    return f" {b' '.join(words).decode('latin-1')} "


def _merge_ranges(word_ranges: list[tuple[int, int]]) -> list[list[int]]:
    merged: list[list[int]] = []
    for start, end in sorted(word_ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
