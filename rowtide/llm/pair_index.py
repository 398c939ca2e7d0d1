"""Vectorised byte-pair encoding (BPE) merges, using an inverted index from each pair to its positions."""

import heapq
from itertools import pairwise

import numpy as np
import pandas as pd

from rowtide.llm.arrays import is_run_start, lengths_to_offsets, index_in_run

_NONE = -1


class MergeTable:
    """A vocabulary's merge rules: rows of (left id, right id, merged id), ordered by rank."""

    def __init__(self, merges: np.ndarray) -> None:
        self.merged = merges[:, 2]
        self._pairs = pd.Index(self._pair_keys(merges[:, 0], merges[:, 1]))

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the rank of each pair, or -1 if it has no merge rule."""
        return self._pairs.get_indexer(self._pair_keys(left, right)).astype(np.int32)

    @staticmethod
    def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return left.astype(np.int64) << 32 | right


class PairIndex:
    """Words stored as linked lists of symbols, with the positions of mergeable pairs indexed by rank.

    Active ranks are processed in ascending order, and each merge is applied to all its positions in one
    step. Only the pairs adjacent to a merge change, so only those are reindexed. Stale entries remain
    in the index and are skipped, because the rank at that position no longer matches.
    """

    def __init__(
        self, table: MergeTable, symbols: np.ndarray, word_offsets: np.ndarray
    ) -> None:
        self._table = table
        self._symbols = symbols.copy()
        self._word_bounds = word_offsets
        positions = np.arange(len(symbols), dtype=np.int32)
        self._before = positions - 1
        self._after = positions + 1
        self._before[word_offsets[:-1]] = _NONE
        self._after[word_offsets[1:] - 1] = _NONE
        self._rank_at = np.full(len(symbols), _NONE, np.int32)
        self._positions: dict[int, list[np.ndarray]] = {}
        self._active_ranks: list[int] = []
        self._file(positions[self._after != _NONE])

    def merge_all(self) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges and return the concatenated token ids and the word offsets into them."""
        while self._active_ranks:
            rank = heapq.heappop(self._active_ranks)
            indexed_positions = np.concatenate(self._positions.pop(rank))
            valid_positions = indexed_positions[
                self._rank_at[indexed_positions] == rank
            ]
            if len(valid_positions):
                self._merge(
                    self._without_overlaps(np.sort(valid_positions)),
                    self._table.merged[rank],
                )
        has_symbol = self._symbols != _NONE
        return (
            self._symbols[has_symbol],
            lengths_to_offsets(has_symbol)[self._word_bounds],
        )

    def _without_overlaps(self, left_positions: np.ndarray) -> np.ndarray:
        """Drop overlapping pairs. In a run such as ``aaaa``, keep every other pair, starting from the left."""
        overlaps = self._after[left_positions[:-1]] == left_positions[1:]
        return (
            left_positions[index_in_run(np.append(True, ~overlaps)) % 2 == 0]
            if overlaps.any()
            else left_positions
        )

    def _merge(self, left_positions: np.ndarray, merged_id: int) -> None:
        right_positions = self._after[left_positions]
        next_positions = self._after[right_positions]
        self._symbols[left_positions], self._symbols[right_positions] = merged_id, _NONE
        self._rank_at[left_positions] = self._rank_at[right_positions] = _NONE
        self._after[left_positions] = next_positions
        has_next = next_positions != _NONE
        self._before[next_positions[has_next]] = left_positions[has_next]
        prev_positions = self._before[left_positions]
        prev_positions = prev_positions[prev_positions != _NONE]
        self._file(
            np.concatenate(
                [
                    prev_positions[self._symbols[prev_positions] != merged_id],
                    left_positions[has_next],
                ]
            )
        )

    def _file(self, left_positions: np.ndarray) -> None:
        ranks = self._table.ranks(
            self._symbols[left_positions], self._symbols[self._after[left_positions]]
        )
        self._rank_at[left_positions] = ranks
        entries = np.sort(
            (ranks.astype(np.int64) << 32 | left_positions)[ranks != _NONE]
        )
        ranks = entries >> 32
        left_positions = entries.astype(np.int32)
        starts = np.flatnonzero(is_run_start(ranks))
        for rank, (start, end) in zip(
            ranks[starts].tolist(), pairwise([*starts.tolist(), len(left_positions)])
        ):
            if rank not in self._positions:
                self._positions[rank] = []
                heapq.heappush(self._active_ranks, rank)
            self._positions[rank].append(left_positions[start:end])
