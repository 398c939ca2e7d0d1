"""Vectorised line splitting and tokenisation for a block of texts.

Lines are split on line feeds. Tokens are split on ASCII whitespace, and only A to Z are lowercased.
"""

import numpy as np
import pyarrow as pa
import xxhash

from rowtide.llm.arrays import mix64

WHITESPACE = " \t\n\v\f\r"
BLOCK_BYTES = 1 << 20

_WORD_BYTES = 8
_PREFIX_BYTE_MASKS = np.array(
    [(1 << 8 * n_bytes) - 1 for n_bytes in range(_WORD_BYTES + 1)], np.uint64
)
_LONG_TOKEN_BYTES = 4 * _WORD_BYTES


def token_set(line: str) -> set[bytes]:
    return set(line.encode().lower().split())


class TextBlock:
    """Non-null texts concatenated into one buffer, with a line feed before each text and after the last."""

    def __init__(self, texts: pa.Array) -> None:
        encoded = texts.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        self.text_starts = np.cumsum([1, *(len(text) + 1 for text in encoded[:-1])])
        self.data = b"\n".join([b"", *encoded, b" " * _WORD_BYTES]).lower()
        self._bytes = np.frombuffer(self.data, np.uint8)
        is_space = (self._bytes == ord(" ")) | (
            self._bytes - np.uint8(ord("\t")) <= ord("\r") - ord("\t")
        )
        boundaries = np.flatnonzero(is_space[1:] != is_space[:-1]) + 1
        self._starts = boundaries[0::2].copy()
        self._lengths = boundaries[1::2] - boundaries[0::2]

    def lines(self) -> tuple[np.ndarray, np.ndarray]:
        """Return line boundaries as byte offsets into ``data`` and as token offsets. Lines include their line feed."""
        byte_offsets = np.flatnonzero(self._bytes == ord("\n")) + 1
        return byte_offsets, np.searchsorted(self._starts, byte_offsets)

    def token_hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each token.

        Hashing is vectorised, eight bytes at a time. The few long tokens are hashed individually.
        """
        words = np.ndarray(
            len(self.data) - _WORD_BYTES + 1, "<u8", self.data, strides=(1,)
        )

        def read_words(offset: int, token_indices: np.ndarray | slice) -> np.ndarray:
            remaining = np.minimum(self._lengths[token_indices] - offset, _WORD_BYTES)
            return (
                words[self._starts[token_indices] + offset]
                & _PREFIX_BYTE_MASKS[remaining]
            )

        hashes = mix64(read_words(0, slice(None))) + self._lengths.view(np.uint64)
        pending = np.flatnonzero(self._lengths > _WORD_BYTES)
        for offset in range(_WORD_BYTES, _LONG_TOKEN_BYTES, _WORD_BYTES):
            hashes[pending] = mix64(hashes[pending] ^ read_words(offset, pending))
            pending = pending[self._lengths[pending] > offset + _WORD_BYTES]
        spans = zip(self._starts[pending].tolist(), self._lengths[pending].tolist())
        hashes[pending] = np.fromiter(
            (
                xxhash.xxh3_64_intdigest(self.data[start : start + n])
                for start, n in spans
            ),
            np.uint64,
        )
        return hashes
