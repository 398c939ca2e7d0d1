"""Candidate filters for the set-similarity join. Each prunes only pairs that cannot reach the threshold.

The length, prefix and positional filters are from Xiao et al., "Efficient similarity joins for near
duplicate detection" (2008). Longer lines get a longer prefix and must share several of its tokens
(Wang, Li and Feng, "Can we beat the prefix filtering?", 2012). The parity bitmap is from Sandes et
al., "Bitmap filter: speeding up exact set similarity joins with bitwise operations" (2017).
"""

from fractions import Fraction

import numpy as np

from rowtide.llm.lines.tokens import token_set

# The 128-bit bitmap stays selective up to about this many tokens, so one shared prefix token is enough.
_SHARED_TOKENS_PER_VOTE = 120


class JaccardBounds:
    """Filter bounds for a Jaccard threshold, in integer arithmetic so that pairs exactly at the threshold are kept."""

    def __init__(self, threshold: float) -> None:
        if not 0.001 <= threshold <= 1:
            raise ValueError("the similarity must be from 0.001 to 1")
        self._part, self._whole = map(
            np.int64, Fraction(threshold).limit_denominator(10**6).as_integer_ratio()
        )

    def holds(self, line: str, other_line: str) -> bool:
        tokens = token_set(line)
        other_tokens = token_set(other_line)
        overlap = len(tokens & other_tokens)
        return bool(
            overlap * self._whole
            >= (len(tokens) + len(other_tokens) - overlap) * self._part
        )

    def votes(self, size: np.ndarray) -> np.ndarray:
        """Return the number of prefix tokens a line must share with a similar line of equal or greater size."""
        return 1 + size * self._part // (self._whole * _SHARED_TOKENS_PER_VOTE)

    def prefix_length(self, size: np.ndarray) -> np.ndarray:
        """Return the length of the rarest-first prefix holding the first ``votes`` tokens shared with any similar line."""
        return size + -size * self._part // self._whole + self.votes(size)

    def largest_partner(self, size: np.ndarray, position: np.ndarray) -> np.ndarray:
        """Return the maximum candidate size allowed by the length and positional filters.

        A shared token at a later position leaves less possible overlap, which lowers the bound.
        """
        max_overlap = np.minimum(size, size - position + self.votes(size) - 1)
        return max_overlap * (self._whole + self._part) // self._part - size

    def may_differ_by(
        self,
        distance: np.ndarray,
        position: np.ndarray,
        size: np.ndarray,
        larger_size: np.ndarray,
    ) -> np.ndarray:
        """Apply the positional and bitmap filters at a shared token, given the lower of its two positions.

        ``distance`` counts the preceding tokens in both lines, plus the Hamming distance between their suffix
        parity bitmaps. For the first ``votes`` shared tokens, which are all that a pair needs, it includes at
        most ``votes - 1`` shared tokens, each counted twice. At later tokens the pair is quickly pruned.
        """
        max_distance = (
            (size + larger_size)
            * (self._whole - self._part)
            // (self._whole + self._part)
        )
        return distance - 2 * np.minimum(position, self.votes(size) - 1) <= max_distance


def parity_bits(tokens: np.ndarray) -> dict[str, np.ndarray]:
    """Return the bit each token flips in a line's 128-bit parity bitmap, as 64-bit ``low`` and ``high`` masks."""
    bit_index = tokens.astype(np.uint32) >> 25
    mask = np.int64(1) << (bit_index & 63)
    high = mask * (bit_index >> 6)
    return {"low": mask ^ high, "high": high}
