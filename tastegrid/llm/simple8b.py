"""Simple-8b codec (Anh and Moffat, 2010) for unsigned 32-bit ids, with escapes and block offsets.

Frame layout (little-endian):

    header    the magic 'S8b1', then three uint32: id count, word count, and bytes per escaped id
    offsets   two uint32 per block of 1,024 ids (word and escape offsets), then the two totals
    words     uint64: a selector in the top 4 bits, with fields packed from the lowest bit upwards
    escapes   the escaped ids in order, as uint16 if all of them fit and as uint32 otherwise

Each field stores id + 1. A field of 0 refers to the next escaped id, so a rare large id does not
widen adjacent fields. Words never span blocks, so each block can be decoded independently.
"""

import struct

import numpy as np

from tastegrid.llm.arrays import lengths_to_offsets

# Field count and bit width for each selector. Zero-width fields encode runs of id 0.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
BITS = 60 // COUNTS

BLOCK_IDS = 1024

_HEADER_FORMAT = "<4sIII"
_MAGIC = b"S8b1"


def encode(ids: np.ndarray, escape_bits: int = 15) -> bytes:
    """Encode ids as a frame, escaping any whose field would need more than `escape_bits` bits."""
    ids = np.asarray(ids, np.uint32)
    is_escaped = ids >= (1 << escape_bits) - 1
    fields = (ids + 1) * ~is_escaped
    selector_by_pos = _densest_selectors(fields)
    starts = _word_starts(selector_by_pos)
    selectors = selector_by_pos[starts]

    words = selectors.astype(np.uint64) << 60
    for selector in np.flatnonzero(np.bincount(selectors, minlength=len(BITS)) * BITS):
        word_indices = np.flatnonzero(selectors == selector)
        word_starts = starts[word_indices]
        packed = words[word_indices]
        for i in range(COUNTS[selector]):
            packed |= fields[i:].take(word_starts).astype(np.uint64) << int(
                i * BITS[selector]
            )
        words[word_indices] = packed

    escape_pos = np.flatnonzero(is_escaped)
    escapes = ids[escape_pos].astype("<u2" if ids.max(initial=0) < 1 << 16 else "<u4")
    bounds = np.append(np.arange(0, len(ids), BLOCK_IDS), len(ids))
    offsets = np.stack(
        [starts.searchsorted(bounds), escape_pos.searchsorted(bounds)], axis=1
    )
    header = struct.pack(_HEADER_FORMAT, _MAGIC, len(ids), len(words), escapes.itemsize)
    return b"".join([header, offsets.astype("<u4"), words.astype("<u8"), escapes])


def decode(frame: bytes, start: int = 0, stop: int | None = None) -> np.ndarray:
    """Decode ids `[start:stop]` from a frame, unpacking only the blocks that contain them."""
    magic, n_ids, n_words, escape_bytes = struct.unpack_from(_HEADER_FORMAT, frame)
    if magic != _MAGIC:
        raise ValueError("this is not a Simple-8b frame")
    header_size = struct.calcsize(_HEADER_FORMAT)
    offsets = np.frombuffer(
        frame, "<u4", 2 * (-(-n_ids // BLOCK_IDS) + 1), header_size
    ).reshape(-1, 2)
    words = np.frombuffer(frame, "<u8", n_words, header_size + offsets.nbytes)
    escapes = np.frombuffer(
        frame, f"<u{escape_bytes}", -1, header_size + offsets.nbytes + words.nbytes
    )

    start, stop, _ = slice(start, stop).indices(n_ids)
    word_range, escape_range = offsets[[start // BLOCK_IDS, -(-stop // BLOCK_IDS)]].T
    fields = _unpack(words[slice(*word_range)])
    ids = fields - 1
    ids[fields == 0] = escapes[slice(*escape_range)]
    return ids[start % BLOCK_IDS :][: max(stop - start, 0)]


def _densest_selectors(fields: np.ndarray) -> np.ndarray:
    """Return the selector that packs the most fields from each position, within its block."""
    # Flipping the lowest bit preserves bit widths, except that a field of 1 becomes zero-width.
    window_max = fields ^ 1
    remaining = np.resize(np.arange(BLOCK_IDS, 0, -1, dtype=np.int16), len(fields))
    selectors = np.full(len(fields), len(COUNTS) - 1, np.uint8)
    for selector in reversed(range(len(COUNTS) - 1)):
        count = int(COUNTS[selector])
        n_extra = COUNTS[selector] - COUNTS[selector + 1]
        window_max = np.maximum(window_max[:-n_extra], window_max[n_extra:])
        fits = (window_max < 1 << int(BITS[selector])) & (
            remaining[: len(window_max)] >= count
        )
        if not fits.any():
            break
        selectors[: len(fits)] -= fits
    return selectors


def _word_starts(selector_by_pos: np.ndarray) -> np.ndarray:
    """Return the start position of each word, using a scan vectorised across blocks."""
    is_start = np.zeros(len(selector_by_pos) + 1, bool)
    is_start[-1] = True
    positions = np.arange(0, len(selector_by_pos), BLOCK_IDS)
    while len(positions):
        is_start[positions] = True
        positions = positions + COUNTS.take(selector_by_pos.take(positions))
        positions = positions[~is_start.take(positions)]
    return np.flatnonzero(is_start[:-1])


def _unpack(words: np.ndarray) -> np.ndarray:
    selectors = (words >> 60).astype(np.uint8)
    starts = lengths_to_offsets(COUNTS.take(selectors))
    fields = np.ones(starts[-1], np.uint32)
    for selector in np.flatnonzero(np.bincount(selectors, minlength=len(BITS)) * BITS):
        word_indices = np.flatnonzero(selectors == selector)
        bits = int(BITS[selector])
        word_starts = starts[word_indices]
        packed = words[word_indices]
        for i in range(COUNTS[selector]):
            fields[i:][word_starts] = (packed >> i * bits & (1 << bits) - 1).astype(
                np.uint32
            )
    return fields
