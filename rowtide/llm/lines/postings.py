"""Generate candidate pairs from the postings of one prefix token bucket, within a single task.

A posting is one prefix token of one line, with its position and the parity bitmap of the tokens after it.
Postings with the same ``token`` and ``tile`` form a posting list.
"""

import numpy as np
import pyarrow as pa

from rowtide.llm.arrays import (
    is_run_start,
    lengths_to_offsets,
    balanced_slices,
    to_list_array,
    index_in_run,
    concat_ranges,
)
from rowtide.llm.lines.filters import JaccardBounds
from rowtide.llm.lines.summaries import LINE_KEY

POSTING_COLUMNS = {
    "token": "int",
    "doc": "long",
    "line_no": "int",
    "doc_hash": "long",
    "size": "int",
    "position": "int",
    "low": "long",
    "high": "long",
}
SEARCH_RESULT_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in POSTING_COLUMNS.items()
) + (
    ", has_more boolean, candidates array<struct<doc: long, line_no: int, doc_hash: long, votes_needed: long>>"
)

_PAIR_BATCH_SIZE = 1 << 18

# A single limit for all postings, an array of per-posting limits, or None for no limit.
Limit = int | np.ndarray | None


class Postings:
    """Postings in columnar form, sorted by posting list and then by line size.

    If an ``is_probe`` column is present, only probes get candidates, and only non-probes can be candidates.
    """

    def __init__(self, columns: dict[str, np.ndarray], jaccard: JaccardBounds) -> None:
        order = np.argsort(columns["token"].astype(np.int64) << 32 | columns["size"])
        order = order[np.argsort(columns["tile"][order], kind="stable")]
        self._columns = {name: values[order] for name, values in columns.items()}
        self._jaccard = jaccard
        self._list = np.cumsum(is_run_start(self["token"]) | is_run_start(self["tile"]))
        self._largest_partner = jaccard.largest_partner(
            self["size"], self["position"]
        ).clip(0, (1 << 32) - 1)

    def __getitem__(self, name: str) -> np.ndarray:
        return self._columns[name]

    def search(
        self,
        max_candidates: Limit,
        max_comparisons: int | None = None,
        is_partial: np.ndarray | bool = False,
    ) -> pa.Table:
        """Return postings that may be in a similar pair, each with up to ``max_candidates`` earlier lines as ``candidates``.

        Each posting is compared with at most ``max_comparisons`` subsequent postings in its list. ``has_more`` means
        that a limit was exceeded or the list ``is_partial``, so the posting may have further candidates.
        """
        indices = np.arange(len(self._list))
        ends = np.searchsorted(
            self._list << 32 | self["size"],
            self._list << 32 | self._largest_partner,
            side="right",
        )
        n_following = np.maximum(ends - indices - 1, 0)
        n_compared = (
            n_following
            if max_comparisons is None
            else np.minimum(n_following, max_comparisons)
        )
        has_more = (
            np.isin(self._list, self._list[n_compared < n_following]) | is_partial
        )
        output_mask = has_more.copy()

        pair_batches = [np.empty((3, 0), np.int64)]
        for batch in balanced_slices(n_compared, _PAIR_BATCH_SIZE):
            batch_indices = indices[batch]
            pair_counts = n_compared[batch]
            pairs = self._filtered(
                np.repeat(batch_indices, pair_counts),
                concat_ranges(batch_indices + 1, pair_counts),
            )
            output_mask[pairs[:2]] = True
            pair_batches.append(_keep_closest_pairs(pairs, max_candidates, has_more))
        later, earlier, _ = _keep_closest_pairs(
            np.hstack(pair_batches), max_candidates, has_more
        )

        min_prefix_overlap = self._jaccard.votes(
            np.minimum(self["size"][later], self["size"][earlier])
        )
        candidate_structs = pa.StructArray.from_arrays(
            [*(self[name][earlier] for name in LINE_KEY), min_prefix_overlap],
            [*LINE_KEY, "votes_needed"],
        )
        candidates = to_list_array(
            lengths_to_offsets(np.bincount(later, minlength=len(indices))[output_mask]),
            candidate_structs,
        )
        postings = {name: self[name][output_mask] for name in POSTING_COLUMNS}
        return pa.table(
            postings | {"has_more": has_more[output_mask], "candidates": candidates}
        )

    def _filtered(self, small_idx: np.ndarray, large_idx: np.ndarray) -> np.ndarray:
        """Apply the remaining filters to pairs within the smaller line's bounds; return (later, earlier, distance)."""
        bitmap_diffs = (
            self[half][small_idx] ^ self[half][large_idx] for half in ("low", "high")
        )
        positions = self["position"][small_idx], self["position"][large_idx]
        distance = sum(positions) + sum(
            np.bitwise_count(bits.view(np.uint64)) for bits in bitmap_diffs
        )
        sizes = self["size"][small_idx], self["size"][large_idx]
        valid_idx = np.flatnonzero(
            self._jaccard.may_differ_by(distance, np.minimum(*positions), *sizes)
        )
        valid_idx = valid_idx[
            self["size"][small_idx[valid_idx]]
            <= self._largest_partner[large_idx[valid_idx]]
        ]
        small_idx, large_idx, distance = (
            small_idx[valid_idx],
            large_idx[valid_idx],
            distance[valid_idx],
        )

        small_is_later = np.zeros(len(small_idx), bool)
        is_same_line = np.ones(len(small_idx), bool)
        for name in LINE_KEY:
            small_is_later |= is_same_line & (
                self[name][small_idx] > self[name][large_idx]
            )
            is_same_line &= self[name][small_idx] == self[name][large_idx]
        later = np.where(small_is_later, small_idx, large_idx)
        earlier = np.where(small_is_later, large_idx, small_idx)
        is_candidate = ~is_same_line
        if "is_probe" in self._columns:
            is_candidate &= self["is_probe"][later] & ~self["is_probe"][earlier]
        return np.stack([later, earlier, distance])[:, is_candidate]


def _keep_closest_pairs(
    pairs: np.ndarray, max_candidates: Limit, has_more: np.ndarray
) -> np.ndarray:
    """Sort pairs by later posting, keep the ``max_candidates`` closest for each, and flag truncation in ``has_more``."""
    later, _, distance = pairs
    pairs = pairs[:, np.argsort(later << 32 | distance, kind="stable")]
    if max_candidates is None:
        return pairs
    exceeds_limit = (
        index_in_run(is_run_start(pairs[0]))
        >= np.broadcast_to(max_candidates, len(has_more))[pairs[0]]
    )
    has_more[pairs[0, exceeds_limit]] = True
    return pairs[:, ~exceeds_limit]
