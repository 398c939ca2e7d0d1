"""BPE encoding and decoding of full texts, producing the same ids as the tokenizers library.

Each task deduplicates the words in its partition, applies BPE merges to all of them through a single
:class:`~rowtide.llm.pair_index.PairIndex`, and gathers each text's ids from the result.
Large partitions are processed in blocks to bound memory usage. No shuffle is required.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, size

from rowtide.llm.arrays import (
    lengths_to_offsets,
    balanced_slices,
    to_list_array,
    text_bytes,
    text_slices,
)
from rowtide.llm.columns import whole_text
from rowtide.llm.pair_index import MergeTable, PairIndex
from rowtide.llm.vocabulary import CHAR_TO_BYTE, Vocabulary
from rowtide.llm.word_splitter import WordSplitter, added_word

BLOCK_BYTES = 8 << 20
_DECODE_BLOCK_IDS = 1 << 19


class Bpe:
    """Broadcasts a tokenizer once and exposes encoding and decoding as column functions."""

    def __init__(self, spark: SparkSession, tokenizer_path: str) -> None:
        self.vocabulary = Vocabulary.read(tokenizer_path)
        self.shared: Broadcast = spark.sparkContext.broadcast(vars(self.vocabulary))

    def encode(self, text: str | Column) -> Column:
        """Encode the full text as token ids. Null is treated as empty and produces no ids.

        Special tokens are not added, but any that appear literally in the text are mapped to their ids.
        """
        broadcast_vocab = self.shared

        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from Encoder(Vocabulary(**broadcast_vocab.value)).encode_blocks(
                batches
            )

        return arrow_udf(encode_texts, "array<int>").asNondeterministic()(
            whole_text(text)
        )

    def decode(self, ids: str | Column) -> Column:
        """Decode token ids, including special tokens. A null array is treated as empty; null or unknown ids are skipped.

        If the tokenizer file defines no decoder, the raw tokens are joined with spaces.
        """
        broadcast_vocab = self.shared

        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            decoder = Decoder(Vocabulary(**broadcast_vocab.value))
            for batch in batches:
                for block in balanced_slices(
                    _get_list_lengths(batch), _DECODE_BLOCK_IDS
                ):
                    yield decoder.decode(batch[block])

        return arrow_udf(decode_ids, "string")(ids)

    def round_trip(self, text: str | Column) -> Column:
        """Run :meth:`encode` and :meth:`decode` in one Python worker, returning a ``packed_ids``, ``decoded`` struct.

        The ids are packed as little-endian 32-bit integers to match the training file format.
        """
        broadcast_vocab = self.shared

        def encode_and_decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            vocabulary = Vocabulary(**broadcast_vocab.value)
            decoder = Decoder(vocabulary)
            for id_lists in Encoder(vocabulary).encode_blocks(batches):
                for block in balanced_slices(
                    _get_list_lengths(id_lists), _DECODE_BLOCK_IDS
                ):
                    fields = [
                        _pack_ids(id_lists[block]),
                        decoder.decode(id_lists[block]),
                    ]
                    yield pa.StructArray.from_arrays(fields, ["packed_ids", "decoded"])

        round_trip_udf = arrow_udf(
            encode_and_decode, "struct<packed_ids: binary, decoded: string>"
        )
        return round_trip_udf.asNondeterministic()(whole_text(text))


def encode_documents(docs: DataFrame, bpe: Bpe, text: str = "text") -> DataFrame:
    """Add ``ids`` and ``n_tokens`` columns. Null or empty texts produce no tokens, and texts are never truncated."""
    return docs.withColumn("ids", bpe.encode(text)).withColumn(
        "n_tokens", size("ids").cast("long")
    )


class Encoder:
    """Encodes blocks of texts inside a task."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._splitter = WordSplitter(vocabulary)
        self._table = MergeTable(vocabulary.merges)
        token_to_id = {
            token: token_id for token_id, token in enumerate(vocabulary.tokens)
        }
        byte_chars = sorted(CHAR_TO_BYTE, key=CHAR_TO_BYTE.get)
        self._inner_id = np.array([token_to_id[char] for char in byte_chars], np.int32)
        self._final_id = np.array(
            [token_to_id[char + vocabulary.word_end] for char in byte_chars], np.int32
        )
        self._added_words = pa.array(map(added_word, vocabulary.added), pa.binary())
        self._added_ids = pa.array(
            [[token_id] for token_id in vocabulary.added.values()], pa.list_(pa.int32())
        )

    def encode_blocks(self, batches: Iterator[pa.Array]) -> Iterator[pa.ListArray]:
        for batch in batches:
            for block in text_slices(batch, BLOCK_BYTES):
                yield self.encode(batch[block])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        chunks, text_offsets = self._splitter.chunks(texts)
        chunks = chunks.dictionary_encode()
        words_by_chunk = self._splitter.words(chunks.dictionary)
        words = words_by_chunk.flatten().dictionary_encode()
        ids_by_chunk = _concat_id_lists(
            self._word_ids(words.dictionary), words.indices, words_by_chunk.offsets
        )
        return _concat_id_lists(ids_by_chunk, chunks.indices, text_offsets)

    def _word_ids(self, words: pa.Array) -> pa.ListArray:
        data, offsets = text_bytes(words)
        symbols = self._inner_id[data]
        symbols[offsets[1:] - 1] = self._final_id[data[offsets[1:] - 1]]
        ids, id_offsets = PairIndex(self._table, symbols, offsets).merge_all()
        return pc.coalesce(
            self._added_ids.take(pc.index_in(words, self._added_words)),
            to_list_array(id_offsets, ids),
        )


class Decoder:
    """Decodes blocks of id lists inside a task."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._decodes_bytes = vocabulary.decodes_bytes
        self._pieces = pa.array(
            vocabulary.token_bytes() if self._decodes_bytes else vocabulary.tokens
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        in_vocab = (ids >= 0) & (ids < len(self._pieces))
        pieces = to_list_array(
            lengths_to_offsets(in_vocab)[
                lengths_to_offsets(_get_list_lengths(id_lists))
            ],
            self._pieces.take(ids[in_vocab]),
        )
        if not self._decodes_bytes:
            return pc.binary_join(pieces, " ")
        return pa.array(
            [
                text.decode(errors="replace")
                for text in pc.binary_join(pieces, b"").to_pylist()
            ]
        )


def _get_list_lengths(id_lists: pa.ListArray) -> np.ndarray:
    return pc.list_value_length(id_lists).fill_null(0).to_numpy()


def _pack_ids(id_lists: pa.ListArray) -> pa.Array:
    ids = id_lists.flatten().to_numpy().astype("<u4")
    return pa.array(
        [
            ids[start:end].tobytes()
            for start, end in pairwise(lengths_to_offsets(_get_list_lengths(id_lists)))
        ]
    )


def _concat_id_lists(
    id_lists: pa.ListArray, indices: pa.Array, offsets: np.ndarray | pa.Array
) -> pa.ListArray:
    """Gather the lists at ``indices`` and concatenate them into one list per pair of consecutive ``offsets``."""
    gathered = id_lists.take(indices)
    return pa.ListArray.from_arrays(gathered.offsets.take(offsets), gathered.values)
