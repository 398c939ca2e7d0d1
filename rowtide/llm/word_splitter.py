"""BPE pre-tokenization: splitting text into words with the tokenizer's own normalizer and pre-tokenizer.

Both steps are slow, and text is repetitive. Texts are therefore first split into chunks at guaranteed
word boundaries using fast vectorized byte operations, and the slow steps run once per distinct chunk.
"""

import re
import string

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from rowtide.llm.arrays import text_bytes
from rowtide.llm.vocabulary import Vocabulary

# In UTF-8, every whitespace character starts with one of these bytes.
_WHITESPACE_LEAD_BYTES = bytes([*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])
_CLAUSE_DELIMITERS = b",.;:!?"
_CHUNK_BATCH_SIZE = 50_000
_PROBE_TEXT = "It's a b,c  d. \n 12 e!? (f)"


def added_word(token: str) -> bytes:
    """Return the sentinel word for an added token, prefixed with a byte that never occurs in valid UTF-8."""
    return b"\xff" + token.encode()


class WordSplitter:
    def __init__(self, vocabulary: Vocabulary) -> None:
        tokenizer = Tokenizer.from_str(vocabulary.splitter)
        self._normalise = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        added_tokens = sorted(vocabulary.added, key=len, reverse=True)
        self._added = re.compile(
            f"({'|'.join(map(re.escape, added_tokens)) or '(?!)'})"
        )
        self._opens_word = ~_build_byte_mask(
            _WHITESPACE_LEAD_BYTES + bytes(token.encode()[0] for token in added_tokens)
        )
        self._is_letter = _build_byte_mask(string.ascii_letters.encode())
        self._ends_clause = _build_byte_mask(_CLAUSE_DELIMITERS)

        probe_text = " ".join([_PROBE_TEXT, *added_tokens])
        if (
            self.words(self.chunks(pa.array([probe_text]))[0]).flatten()
            != self.words(pa.array([probe_text])).flatten()
        ):
            raise ValueError(
                "tokenizers whose words reach across spaces or punctuation are not supported"
            )

    def chunks(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into chunks, returning a flat chunk array and each text's offsets into it.

        Splits occur before a space that starts a word, and between a letter and a clause delimiter.
        """
        data, text_offsets = text_bytes(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = self._is_letter[data[:-1]] & self._ends_clause[data[1:]]
        is_boundary[:-2] |= (data[:-1] == ord(" ")) & self._opens_word[data[1:]]
        is_boundary[text_offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = pa.LargeStringArray.from_buffers(
            len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
        )
        return chunks, np.searchsorted(chunk_offsets, text_offsets)

    def words(self, chunks: pa.Array) -> pa.ListArray:
        """Return the normalized words of each chunk as UTF-8 bytes."""
        word_list_type = pa.list_(pa.binary())
        batches = (
            chunks[start : start + _CHUNK_BATCH_SIZE]
            for start in range(0, len(chunks), _CHUNK_BATCH_SIZE)
        )
        words = [
            pa.array(
                map(self._chunk_words, batch.to_numpy(zero_copy_only=False)),
                word_list_type,
            )
            for batch in batches
        ]
        return pa.chunked_array(words, word_list_type).combine_chunks()

    def _chunk_words(self, chunk: str) -> list[str | bytes]:
        words = []
        for i, part in enumerate(self._added.split(chunk)):
            if i % 2:
                words.append(added_word(part))
            else:
                words += [
                    word for word, _ in self._split(self._normalise(part)) if word
                ]
        return words


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the given bytes."""
    return np.isin(np.arange(256), list(byte_values))
