"""Distributed similarity search for lines that are near duplicates of an earlier line.

A single earlier match marks a line as a duplicate, so there is no need to enumerate every pair in a
cluster of near duplicates. Instead, the search runs in passes. The first compares each posting with its
neighbours and emits only the closest candidate, which resolves almost every line in linear time.
Unmatched lines that may have more candidates are then searched against their full posting lists.
The final pass has no candidate limit.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    explode,
    lit,
    pmod,
    size,
    struct,
)

from rowtide.llm.arrays import is_run_start, to_list_array, index_in_run, mix64
from rowtide.llm.lines.filters import JaccardBounds, parity_bits
from rowtide.llm.lines.postings import POSTING_COLUMNS, SEARCH_RESULT_SCHEMA, Postings
from rowtide.llm.lines.rarity import LEVELS_PER_DOUBLING, hashes_to_slots
from rowtide.llm.lines.summaries import LINE_KEY
from rowtide.llm.tiling import assign_tiles
from rowtide.operators.skew import get_shuffle_partitions
from rowtide.storage import materialize

_MIN_TILE_SIDE = 64


@dataclass(frozen=True)
class SearchPlan:
    """Partitioning and tuning settings for the search. None of them affects the result.

    Token frequencies are counted in ``2 ** slot_bits`` hash slots; increase this for a larger corpus.
    A task searches one bucket of about ``bucket_postings`` postings at a time. ``most_tasks`` caps the
    number of shuffle partitions; beyond that, each task processes several buckets sequentially.
    The first pass salts each posting list into groups of at most ``2 ** salt_from_bits`` postings and
    compares each posting with ``reach`` neighbours. Later passes compare tiles of up to ``tile_side``
    by ``tile_side`` postings.
    """

    slot_bits: int = 22
    bucket_postings: int = 250_000
    most_tasks: int = 1 << 16
    salt_from_bits: int = 16
    reach: int = 256
    tile_side: int = 1024
    second_pass_candidates: int = 8


def find_near_duplicate_lines(
    lines: DataFrame,
    fetch_text: Callable[[DataFrame], DataFrame],
    levels: Broadcast,
    jaccard: JaccardBounds,
    plan: SearchPlan,
) -> DataFrame:
    """Return the ``LINE_KEY`` columns of the summarised lines that match an earlier line.

    ``fetch_text`` adds the ``text`` column to a DataFrame of line keys.
    """
    search_results = first_pass_results = materialize(
        _run_first_pass(lines, levels, jaccard, plan)
    )
    texts = materialize(fetch_text(first_pass_results.select(*LINE_KEY).distinct()))
    outcomes = [materialize(_verify_candidates(search_results, texts, jaccard))]
    for max_candidates in (plan.second_pass_candidates, None):
        unresolved = outcomes[-1].where(~col("is_matched"))
        if unresolved.isEmpty():
            break
        search_results = materialize(
            _run_exhaustive_pass(
                first_pass_results, unresolved, jaccard, plan, max_candidates
            )
        )
        outcomes.append(materialize(_verify_candidates(search_results, texts, jaccard)))
    return (
        reduce(lambda acc, df: acc.union(df), outcomes)
        .where("is_matched")
        .select(*LINE_KEY)
    )


def _run_first_pass(
    lines: DataFrame, levels: Broadcast, jaccard: JaccardBounds, plan: SearchPlan
) -> DataFrame:
    """Find the closest candidate for each posting among its neighbours.

    Postings dominate the join's data volume, so they are shuffled as arrays, one row per batch and bucket.
    A token's frequency is an upper bound on its number of postings. Once it reaches
    ``2 ** salt_from_bits``, the posting list is salted into groups of that size.
    """
    n_buckets = _bucket_count(
        lines, lines.select(F.sum(size("prefix"))).first()[0], plan
    )

    def get_salt_counts(tokens: np.ndarray) -> np.ndarray:
        level = levels.value[
            hashes_to_slots(tokens.astype(np.int64), len(levels.value))
        ].astype(np.int64)
        return 1 << (-(-level // LEVELS_PER_DOUBLING) - plan.salt_from_bits).clip(0, 30)

    def build_bucketed_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            line_indices = pc.list_parent_indices(batch["prefix"]).to_numpy()
            columns = {
                name: batch[name].to_numpy()[line_indices]
                for name in batch.schema.names
                if name != "prefix"
            }
            tokens = batch["prefix"].flatten().to_numpy()
            salts = (columns["doc_hash"] + columns["line_no"]) & (
                get_salt_counts(tokens) - 1
            )
            columns |= {
                "token": tokens,
                "position": index_in_run(is_run_start(line_indices)).astype(np.int32),
            }
            columns["tile"] = salts.astype(np.int32)
            line_start = np.arange(len(line_indices)) - columns["position"]
            for half, bits in parity_bits(tokens).items():
                cumulative_xor = np.bitwise_xor.accumulate(bits)
                columns[half] ^= cumulative_xor ^ (cumulative_xor ^ bits)[line_start]
            buckets = (mix64((salts << 32) + tokens) % np.uint64(n_buckets)).astype(
                np.min_scalar_type(n_buckets)
            )
            order = np.argsort(buckets, kind="stable")
            offsets = np.append(
                np.flatnonzero(is_run_start(buckets[order])), len(order)
            )
            packed = {
                name: to_list_array(offsets, columns[name][order])
                for name in (*POSTING_COLUMNS, "tile")
            }
            yield pa.record_batch(
                {"bucket": buckets[order[offsets[:-1]]].astype(np.int32)} | packed
            )

    def search_bucket(bucket: pa.Table) -> pa.Table:
        postings = Postings(
            {
                name: pc.list_flatten(bucket[name]).to_numpy()
                for name in (*POSTING_COLUMNS, "tile")
            },
            jaccard,
        )
        return postings.search(1, plan.reach, get_salt_counts(postings["token"]) > 1)

    array_fields = ", ".join(
        f"{name} array<{data_type}>"
        for name, data_type in (POSTING_COLUMNS | {"tile": "int"}).items()
    )
    bucketed = lines.mapInArrow(build_bucketed_postings, f"bucket int, {array_fields}")
    return _search_buckets(bucketed, min(n_buckets, plan.most_tasks), search_bucket)


def _run_exhaustive_pass(
    first_pass_results: DataFrame,
    unresolved: DataFrame,
    jaccard: JaccardBounds,
    plan: SearchPlan,
    max_candidates: int | None,
) -> DataFrame:
    """Search the postings of unresolved lines against their full posting lists.

    Tile size is capped to balance the load across tasks. A posting's ``max_candidates`` limit is
    divided among the tiles it is replicated to.
    """
    probe_flags = unresolved.select(*LINE_KEY, lit(True).alias("is_probe"))
    postings = materialize(
        first_pass_results.select(*POSTING_COLUMNS).join(
            probe_flags, list(LINE_KEY), "left"
        )
    )
    tile_side = min(
        plan.tile_side,
        max(
            _MIN_TILE_SIDE,
            postings.count() // (2 * get_shuffle_partitions(postings.sparkSession)),
        ),
    )
    tile_counts = postings.groupBy("token").agg(
        F.ceil(count("is_probe") / tile_side).alias("probe_parts"),
        F.ceil(count("*") / tile_side).alias("entry_parts"),
        count("*").alias("n"),
    )
    tile_counts = materialize(tile_counts.where(col("probe_parts") > 0))
    entries = postings.withColumn("is_probe", lit(False)).join(
        tile_counts, "token", "left_semi"
    )
    probes, entries = assign_tiles(
        postings.where("is_probe"), entries, tile_counts, ["token"], LINE_KEY
    )
    # Without a limit, a posting can emit up to tile_side candidates, so shrink the buckets proportionally.
    weight = 1 if max_candidates else ceil(tile_side / plan.second_pass_candidates)
    n_tiled = tile_counts.select(
        F.sum(2 * col("n") * col("probe_parts") * weight)
    ).first()[0]
    n_buckets = _bucket_count(tile_counts, n_tiled, plan)

    def search_bucket(bucket: pa.Table) -> pa.Table:
        columns = {
            name: bucket[name].to_numpy()
            for name in (*POSTING_COLUMNS, "tile", "entry_parts", "is_probe")
        }
        tiled = Postings(columns, jaccard)
        return tiled.search(
            None
            if max_candidates is None
            else -(-max_candidates // tiled["entry_parts"])
        )

    bucketed = probes.unionByName(entries).withColumn(
        "bucket", pmod(F.hash("token", "tile"), lit(n_buckets))
    )
    return _search_buckets(
        bucketed, min(n_buckets, plan.most_tasks), search_bucket
    ).where(size("candidates") > 0)


def _verify_candidates(
    search_results: DataFrame, texts: DataFrame, jaccard: JaccardBounds
) -> DataFrame:
    """Verify candidate pairs by computing their Jaccard similarity.

    Return matched lines with ``is_matched`` true, and unmatched lines that have more candidates with it false.
    """

    @arrow_udf("boolean")
    def is_similar(later: pa.Array, earlier: pa.Array) -> pa.Array:
        return pa.array(
            map(jaccard.holds, later.to_pylist(), earlier.to_pylist()), pa.bool_()
        )

    pair_counts = (
        search_results.select(*LINE_KEY, explode("candidates").alias("earlier"))
        .groupBy(*LINE_KEY, "earlier")
        .count()
    )
    pairs = pair_counts.where(col("count") >= col("earlier.votes_needed"))
    earlier_texts = texts.select(
        struct(*LINE_KEY).alias("earlier"), col("text").alias("earlier_text")
    )
    verified = (
        pairs.withColumn("earlier", col("earlier").dropFields("votes_needed"))
        .join(earlier_texts, "earlier")
        .join(texts, list(LINE_KEY))
        .select(*LINE_KEY, is_similar("text", "earlier_text").alias("is_matched"))
    )
    truncated = search_results.where("has_more").select(
        *LINE_KEY, lit(False).alias("is_matched")
    )
    outcomes = verified.withColumn("has_more", lit(False)).union(
        truncated.withColumn("has_more", lit(True))
    )
    by_line = outcomes.groupBy(*LINE_KEY).agg(
        F.max("is_matched").alias("is_matched"), F.max("has_more").alias("has_more")
    )
    return by_line.where(col("is_matched") | col("has_more")).drop("has_more")


def _search_buckets(
    bucketed: DataFrame, n_tasks: int, search_bucket: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    """Search the buckets round-robin across tasks. Each task loads one bucket at a time, regardless of corpus size."""
    return (
        bucketed.repartitionById(n_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(search_bucket, SEARCH_RESULT_SCHEMA)
    )


def _bucket_count(df: DataFrame, n_postings: int | None, plan: SearchPlan) -> int:
    return max(
        get_shuffle_partitions(df.sparkSession),
        ceil((n_postings or 0) / plan.bucket_postings),
    )
