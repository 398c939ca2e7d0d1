"""Small NumPy and Arrow helpers for code that runs on executors."""

from itertools import pairwise
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def balanced_slices(weights: np.ndarray, limit: int) -> list[slice]:
    """Split all items into contiguous slices of similar weight. No slice exceeds the limit by more than one item."""
    if not len(weights):
        return []
    cum_weights = np.cumsum(weights, dtype=np.int64)
    num_slices = max(1, ceil(cum_weights[-1] / limit))
    split_points = (
        np.searchsorted(
            cum_weights, np.arange(1, num_slices) * (cum_weights[-1] / num_slices)
        )
        + 1
    )
    return [
        slice(*bounds)
        for bounds in pairwise(np.unique([0, *split_points, len(weights)]).tolist())
    ]


def text_slices(texts: pa.Array, limit_bytes: int) -> list[slice]:
    """Slice a batch of texts by byte size to bound memory usage, regardless of Spark's batch size."""
    return balanced_slices(pc.binary_length(texts).to_numpy(), limit_bytes)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the texts' concatenated UTF-8 bytes, and their offsets. Texts must be non-null."""
    _, offset_buffer, data_buffer = texts.buffers()
    dtype = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    offsets = np.frombuffer(offset_buffer, dtype, len(texts) + texts.offset + 1)[
        texts.offset :
    ].astype(np.int64)
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert run lengths to start offsets, followed by the end offset of the last run."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    start_mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=start_mask[1:])
    return start_mask


def index_in_run(start_mask: np.ndarray) -> np.ndarray:
    """Return each element's index within its run, given a mask of run starts."""
    indices = np.arange(len(start_mask))
    return indices - np.maximum.accumulate(np.where(start_mask, indices, 0))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flat values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values.astype(np.uint64)
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> np.uint64(31)
    return mixed
