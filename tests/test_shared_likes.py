"""Tests for counting shared likes (co-occurrences) within a tile."""

import tracemalloc
from collections import Counter
from itertools import product

import pyarrow as pa

from tastegrid.operators.shared_likes import _count_tile


def test_count_tile_memory_does_not_grow_with_user_count():
    def measure_peak_bytes(n_batches: int) -> int:
        likes = [([20 - n % 7, 3], [40 + n % 5, 30]) for n in range(n_batches)]
        tile = [{"a_block": 0, "b_block": 1}] * 2000
        batches = [
            pa.record_batch({"tile": tile, "a": [a] * 2000, "b": [b] * 2000})
            for a, b in likes
        ]
        tracemalloc.start()
        try:
            (pair_counts,) = _count_tile(iter(batches))
            _, peak_bytes = tracemalloc.get_traced_memory()
        finally:
            tracemalloc.stop()
        expected = Counter(pair for a, b in likes for pair in product(a, b))
        actual = {
            (row["a"], row["b"]): row["shared"] for row in pair_counts.to_pylist()
        }
        assert actual == {pair: 2000 * n for pair, n in expected.items()}
        return peak_bytes

    baseline_bytes = measure_peak_bytes(5)
    assert measure_peak_bytes(50) < 2 * baseline_bytes
