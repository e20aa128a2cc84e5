"""Helpers for processing the texts of an Arrow batch as flat arrays."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

# Fibonacci hashing multiplier (2^64 / golden ratio), which mixes all bits into the high bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def flatten_text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets, treating nulls as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of the first row and each row that differs from the previous in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def chunk_slices(sizes: np.ndarray | list[int], limit: int) -> Iterator[slice]:
    """Split items into slices whose total size, excluding the last item, is below `limit`."""
    starts = np.flatnonzero(
        run_start_mask(lengths_to_offsets(sizes)[:-1] // limit)
    ).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(sizes)]))


def split_batches(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries so that each has at most roughly `max_bytes` of `text`."""
    for batch in batches:
        for row_slice in chunk_slices(
            np.diff(flatten_text_bytes(batch["text"])[1]), max_bytes
        ):
            yield batch[row_slice]
