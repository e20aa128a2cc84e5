"""Task-local routines to build, merge and scan the sorted runs of a suffix index.

A window is a substring of `min_length` bytes. The index is sparse: of the suffixes that start in
the first half of a window, it stores only the minimizer, whose leading bytes have the lowest hash.
The minimizer depends only on the window's content, so identical windows select suffixes that share
a half-window prefix and are adjacent in the index. A dense suffix array over these candidate
windows then identifies the exact duplicates.

Runs are shuffled and stored as blocks: rows of `bucket`, `role` and compressed `suffixes`.
"""

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from tastegrid.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    run_start_mask,
    flatten_text_bytes,
    chunk_slices,
    concat_ranges,
    split_batches,
)

# The sort key is a suffix's first 16 bytes followed by a 4-byte hash of its first half window.
# A record covers `n_windows` consecutive windows, starting `lead` bytes before the suffix.
_HEAD_BYTES = 16
_KEY_BYTES = 20
SUFFIX_DTYPE = np.dtype(
    [
        ("key", f"S{_KEY_BYTES}"),
        ("text_id", "<i8"),
        ("offset", "<u4"),
        ("lead", "<u2"),
        ("n_windows", "<u2"),
    ]
)
MIN_LENGTH_RANGE = range(2 * _HEAD_BYTES, 4097)

# Block roles in a scan: compare only, compare and merge into the new level, or pass through.
SCANNED = "scanned"
MERGED = "merged"
MATCHED = "matched"
BLOCKS_SCHEMA = "bucket int, suffixes binary, role string"
MATCHES_SCHEMA = "seed bigint, text_id bigint, start bigint, n_windows bigint"

_BLOCKS_ARROW_SCHEMA = pa.schema(
    {"bucket": pa.int32(), "suffixes": pa.binary(), "role": pa.string()}
)
_SUFFIXES_PER_BLOCK = 1 << 15
_BYTES_AT_ONCE = 8 << 20
_WINDOWS_AT_ONCE = 1 << 16


def new_runs(
    min_length: int, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build a sorted suffix run per batch of texts, marking one suffix per key for merging."""
    for batch in split_batches(batches, _BYTES_AT_ONCE):
        suffixes = _sample_suffixes(
            batch["text"], batch["text_id"].to_numpy(), min_length
        )
        first_idx, duplicate_idx = _scan(suffixes["key"])
        yield _blocks(suffixes.take(first_idx), MERGED, n_buckets)
        yield _blocks(suffixes.take(duplicate_idx), MATCHED, n_buckets)


def merge_scan(n_buckets: int, bucket: pa.Table) -> pa.Table:
    """Merge the runs of one bucket and report the suffixes with duplicate keys.

    The merged run is deduplicated by key and excludes keys already present in a scan-only run.
    """
    scanned, merged, matched = (
        bucket.filter(pc.equal(bucket["role"], role))
        for role in (SCANNED, MERGED, MATCHED)
    )
    existing = _unpack(scanned["suffixes"])
    suffixes = np.concatenate([existing, _unpack(merged["suffixes"])])
    first_idx, duplicate_idx = _scan(suffixes["key"])
    blocks = [
        _blocks(
            suffixes.take(first_idx[first_idx >= len(existing)]), MERGED, n_buckets
        ),
        _blocks(suffixes.take(duplicate_idx), MATCHED, 1),
    ]
    return pa.concat_tables(
        [pa.Table.from_batches(blocks), matched.cast(_BLOCKS_ARROW_SCHEMA)]
    )


def scan_for_matches(bucket: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan a bucket that has no runs to merge and return its matches."""
    return list_matches(merge_scan(1, pa.Table.from_batches(bucket)).to_batches())


def rebucket(
    role: str, n_buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            yield _blocks(_unpack(batch["suffixes"][row : row + 1]), role, n_buckets)


def list_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unpack blocks into one row per suffix, with its window range and its key hash as `seed`."""
    for batch in batches:
        for rows in chunk_slices(
            np.diff(flatten_text_bytes(batch["suffixes"])[1]), 1 << 20
        ):
            suffixes = _unpack(batch["suffixes"][rows])
            seeds = np.zeros(len(suffixes), np.uint64)
            for word in _key_words(suffixes).T:
                seeds = (seeds + word) * HASH_MULTIPLIER
            yield pa.record_batch(
                {
                    "seed": seeds.view(np.int64),
                    "text_id": suffixes["text_id"].copy(),
                    "start": suffixes["offset"].astype(np.int64) - suffixes["lead"],
                    "n_windows": suffixes["n_windows"].astype(np.int64),
                }
            )


def find_duplicate_windows(
    min_length: int, n_buckets: int, excerpts: pa.Table
) -> pa.Table:
    """Sort the windows of the given excerpts and report runs of consecutive duplicate windows.

    If a seed is salted across several tasks, also emit a digest of each of its distinct windows,
    so that a later scan can find duplicates across tasks.
    """
    encoded = excerpts["excerpt"].combine_chunks().dictionary_encode()
    variant_ids, (data, bounds) = encoded.indices.to_numpy(), flatten_text_bytes(
        encoded.dictionary
    )
    _, first_rows, n_copies = np.unique(
        variant_ids, return_index=True, return_counts=True
    )
    n_windows = np.diff(bounds) - min_length + 1
    first_window = lengths_to_offsets(n_windows)
    is_duplicate = np.repeat(n_copies > 1, n_windows)

    # An excerpt that is its seed's only variant has no other variants to be compared with.
    seeds = excerpts["seed"].to_numpy()[first_rows]
    _, seed_idx, n_variants = np.unique(seeds, return_inverse=True, return_counts=True)
    is_salted = excerpts["is_spread"].to_numpy()[first_rows]
    n_to_compare = n_windows * (
        (n_variants[seed_idx] > 1) | (n_copies == 1) | is_salted
    )
    window_variants = np.repeat(np.arange(len(first_rows)), n_to_compare)
    offsets = concat_ranges(0, n_to_compare)
    windows = sliding_window_view(data, min_length)[bounds[window_variants] + offsets]
    first_idx, duplicate_idx = _scan(windows.view(f"S{min_length}").ravel())
    is_duplicate[
        first_window[window_variants[duplicate_idx]] + offsets[duplicate_idx]
    ] = True

    text_ids = excerpts["text_id"].to_numpy()
    starts = excerpts["start"].to_numpy()
    salted_idx = first_idx[is_salted[window_variants[first_idx]]]
    rows = first_rows[window_variants[salted_idx]]
    keys = [
        hashlib.sha256(window).digest()[:_KEY_BYTES] for window in windows[salted_idx]
    ]
    digests = _build_suffix_records(
        keys, text_ids[rows], starts[rows] + offsets[salted_idx], 0, 1
    )

    match_mask = is_duplicate[
        concat_ranges(first_window[variant_ids], n_windows[variant_ids])
    ]
    rows = np.repeat(np.arange(len(variant_ids)), n_windows[variant_ids])[match_mask]
    positions = concat_ranges(starts, n_windows[variant_ids])[match_mask]
    runs = np.flatnonzero(run_start_mask(rows, positions - np.arange(len(positions))))
    matches = _build_suffix_records(
        b"", text_ids[rows[runs]], positions[runs], 0, np.diff(runs, append=len(rows))
    )
    blocks = _blocks(digests, SCANNED, n_buckets), _blocks(matches, MATCHED, n_buckets)
    return pa.Table.from_batches(blocks)


def _scan(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each key and all indices of duplicate keys, both in key order.

    The stable sort merges any presorted runs in its input.
    """
    order = np.argsort(keys, kind="stable")
    is_first = run_start_mask(keys.take(order))
    return order[is_first], order[~(is_first & np.roll(is_first, -1))]


def _sample_suffixes(
    texts: pa.Array, text_ids: np.ndarray, min_length: int
) -> np.ndarray:
    data, bounds = flatten_text_bytes(texts)
    prefix_length = min_length // 2
    breaks = np.union1d(bounds, bounds - min_length + 1)
    sampled = [np.empty(0, SUFFIX_DTYPE)]
    for base in range(0, len(data) - min_length + 1, _WINDOWS_AT_ONCE):
        chunk = data[base : base + _WINDOWS_AT_ONCE + min_length - 1]
        words = np.ndarray(len(chunk) - 7, "<u8", chunk, strides=1)
        minimizers = _find_minimizers(
            words[: len(chunk) - prefix_length + 1], min_length - prefix_length + 1
        )

        is_start = run_start_mask(minimizers)
        is_start[
            breaks[slice(*np.searchsorted(breaks, [base, base + len(minimizers)]))]
            - base
        ] = True
        starts = np.flatnonzero(is_start)
        n_windows = np.diff(starts, append=len(minimizers))
        text_idx = np.searchsorted(bounds, base + starts, "right") - 1
        in_bounds = base + starts + min_length <= bounds[text_idx + 1]
        starts = starts[in_bounds]
        n_windows = n_windows[in_bounds]
        text_idx = text_idx[in_bounds]
        positions = minimizers[starts].astype(np.int64)
        keys = _build_suffix_keys(words, positions, prefix_length)

        # In periodic text, every period selects the same key. Collapse such a run into one
        # record, and emit it twice so that it is still detected as a duplicate.
        run_starts = np.flatnonzero(
            run_start_mask(keys, text_idx, starts // min_length)
        )
        fields = (
            keys,
            text_ids[text_idx],
            base + positions - bounds[text_idx],
            positions - starts,
        )
        suffixes = _build_suffix_records(
            *(field[run_starts] for field in fields),
            np.add.reduceat(n_windows, run_starts),
        )
        sampled += suffixes, suffixes[np.diff(run_starts, append=len(keys)) > 1]
    return np.concatenate(sampled)


def _find_minimizers(words: np.ndarray, window_size: int) -> np.ndarray:
    """Return the position of the leftmost minimum hash in each window of `window_size` words."""
    minima = words * HASH_MULTIPLIER >> 32 << 32 | np.arange(
        len(words), dtype=np.uint64
    )
    covered = 1
    while covered < window_size:
        step = min(covered, window_size - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered += step
    return minima.astype(np.uint32)


def _build_suffix_keys(
    words: np.ndarray, positions: np.ndarray, prefix_length: int
) -> np.ndarray:
    hashes = np.zeros(len(positions), np.uint64)
    for offset in (*range(0, prefix_length - 8, 8), prefix_length - 8):
        hashes = ((hashes ^ hashes >> 29) + words[positions + offset]) * HASH_MULTIPLIER
    parts = np.stack([words[positions], words[positions + 8], hashes >> 32], axis=1)
    return parts.view("S24").ravel().astype(SUFFIX_DTYPE["key"])


def _key_words(suffixes: np.ndarray) -> np.ndarray:
    return suffixes["key"].copy().view("<u4").reshape(-1, _KEY_BYTES // 4)


def _build_suffix_records(keys, text_ids: np.ndarray, *position_fields) -> np.ndarray:
    suffixes = np.empty(len(text_ids), SUFFIX_DTYPE)
    for name, column in zip(
        SUFFIX_DTYPE.names, (keys, text_ids, *position_fields), strict=True
    ):
        suffixes[name] = column
    return suffixes


def _blocks(suffixes: np.ndarray, role: str, n_buckets: int) -> pa.RecordBatch:
    """Split a run into blocks by bucket, preserving order. Matches need no co-location by key."""
    if role == MATCHED:
        buckets = (
            suffixes["text_id"][np.arange(len(suffixes)) & -_SUFFIXES_PER_BLOCK]
            % n_buckets
        )
    else:
        buckets = _key_words(suffixes)[:, -1] % n_buckets
    order = np.argsort(buckets.astype(np.min_scalar_type(n_buckets)), kind="stable")
    suffixes, buckets = suffixes.take(order), buckets[order]
    starts = np.flatnonzero(
        run_start_mask(buckets, np.arange(len(order)) // _SUFFIXES_PER_BLOCK)
    )
    packed = [
        _pack(suffixes[start:end]) for start, end in pairwise([*starts, len(order)])
    ]
    return pa.record_batch(
        [buckets[starts].tolist(), packed, [role] * len(packed)], _BLOCKS_ARROW_SCHEMA
    )


def _pack(suffixes: np.ndarray) -> bytes:
    """Serialize suffixes as a record count followed by byte planes, which compress well."""
    planes = suffixes.view(np.uint8).reshape(len(suffixes), -1).T.tobytes()
    return len(suffixes).to_bytes(4) + pa.compress(planes, "zstd", asbytes=True)


def _unpack(blocks: pa.Array | pa.ChunkedArray) -> np.ndarray:
    rows = [np.empty((0, SUFFIX_DTYPE.itemsize), np.uint8)]
    for block in blocks.to_pylist():
        planes = pa.decompress(
            block[4:], int.from_bytes(block[:4]) * SUFFIX_DTYPE.itemsize, "zstd"
        )
        rows.append(
            np.frombuffer(planes, np.uint8).reshape(SUFFIX_DTYPE.itemsize, -1).T.copy()
        )
    return np.concatenate(rows).view(SUFFIX_DTYPE).ravel()
