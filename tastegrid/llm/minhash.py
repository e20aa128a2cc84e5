"""Task-local word shingling, MinHash LSH banding and exact Jaccard similarity."""

import math
from dataclasses import dataclass
from itertools import chain
from string import punctuation

import numpy as np
from xxhash import xxh3_64_intdigest

from tastegrid.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    run_start_mask,
    concat_ranges,
)

_COLUMNS_PER_CHUNK = 4096
_PUNCTUATION_TO_SPACE = bytes.maketrans(punctuation.encode(), b" " * len(punctuation))


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches texts whose `n`-word shingle sets have a Jaccard similarity of at least `threshold`.

    Texts are lowercased and split on ASCII whitespace and punctuation, or on whitespace alone if
    that leaves no words. A text with fewer than n words, including an empty one, is one shingle.
    A pair at or above the threshold shares a band with a probability of at least `recall`.
    """

    n: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    seed: int = 0

    def __post_init__(self):
        if not (self.n >= 1 and 0 < self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError("expected n >= 1, 0 < threshold <= 1 and 0 < recall < 1")
        self.banding()

    def banding(self) -> tuple[int, int]:
        """Return (bands, rows per band), maximising the rows to minimise false positives."""
        for rows in range(self.max_hashes, 0, -1):
            miss_prob = 1 - self.threshold**rows
            if miss_prob ** (self.max_hashes // rows) <= 1 - self.recall:
                return (
                    math.ceil(math.log(1 - self.recall, miss_prob)) if miss_prob else 1
                ), rows
        raise ValueError(
            f"{self.max_hashes} hashes cannot reach a recall of {self.recall}"
        )

    def shingles(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated 64-bit shingle hashes and the shingle count of each text."""
        lowered = (text.lower().encode() for text in texts)
        words = [
            text.translate(_PUNCTUATION_TO_SPACE).split() or text.split()
            for text in lowered
        ]
        for text_words in words:
            text_words += [b""] * (self.n - len(text_words))
        offsets = lengths_to_offsets([len(text_words) for text_words in words])
        word_hashes = np.fromiter(
            map(xxh3_64_intdigest, chain(*words)), np.uint64, offsets[-1]
        )
        hashes = np.zeros(len(word_hashes) - self.n + 1, np.uint64)
        for i in range(self.n):
            hashes = (
                (hashes ^ hashes >> 29) + word_hashes[i : i + len(hashes)]
            ) * HASH_MULTIPLIER
        counts = np.diff(offsets) - self.n + 1
        return hashes[concat_ranges(offsets[:-1], counts)], counts

    def bands(self, texts: list[str]) -> np.ndarray:
        """Return one hash per text and band, combining the band index and its MinHash values."""
        n_bands, rows = self.banding()
        shingles, counts = self.shingles(texts)
        values = (shingles >> 32).astype(np.uint32)
        starts = lengths_to_offsets(counts)[:-1]
        factors = np.random.default_rng(self.seed).integers(
            0, 1 << 32, (rows, n_bands), np.uint32
        )
        hashes = np.arange(1, n_bands + 1, dtype=np.uint64)[:, None] * HASH_MULTIPLIER
        for row in factors | 1:
            minhashes = np.stack(
                [np.minimum.reduceat(values * factor, starts) for factor in row]
            )
            hashes = ((hashes ^ hashes >> 29) + minhashes) * HASH_MULTIPLIER
        return hashes.T.view(np.int64)

    def jaccard(
        self, texts: list[str], left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the exact Jaccard similarity matrix of the texts indexed by `left` and `right`.

        Intersection sizes are products of incidence matrices that only include shingles shared by
        multiple texts, so the entry comparing a text with itself is not meaningful.
        """
        shingles, text_ids = self._sets(texts)
        is_first = run_start_mask(shingles)
        sizes = np.bincount(text_ids)

        is_shared = ~(is_first & np.append(is_first[1:], True))
        columns = np.cumsum(is_first[is_shared]) - 1
        text_ids = text_ids[is_shared]
        n_columns = columns.max(initial=-1) + 1
        intersections = np.zeros((len(left), len(right)))
        for start in range(0, n_columns, _COLUMNS_PER_CHUNK):
            chunk = slice(
                *np.searchsorted(columns, [start, start + _COLUMNS_PER_CHUNK])
            )
            matrix = np.zeros(
                (len(texts), min(n_columns - start, _COLUMNS_PER_CHUNK)), np.float32
            )
            matrix[text_ids[chunk], columns[chunk] - start] = 1
            intersections += matrix[left] @ matrix[right].T
        return intersections / (sizes[left, None] + sizes[right] - intersections)

    def centre(self, texts: list[str]) -> np.ndarray:
        """Return the shingles that occur in more than half of the texts."""
        shingles, doc_freq = np.unique(self._sets(texts)[0], return_counts=True)
        return shingles[2 * doc_freq > len(texts)]

    def in_core(self, texts: list[str], centre: np.ndarray) -> np.ndarray:
        """Return a mask of the texts close enough to `centre` that any two of them must match.

        If two texts lack m and n of its c shingles and have e and f extra ones, their similarity
        is at least (c - m - n) / (c + e + f). That lies between (c - 2m) / (c + 2e) and
        (c - 2n) / (c + 2f), so each text can be checked against the threshold independently.
        """
        shingles, text_ids = self._sets(texts)
        n_shared = np.bincount(text_ids, np.isin(shingles, centre))
        n_missing = len(centre) - n_shared
        n_extra = np.bincount(text_ids) - n_shared
        return (len(centre) - 2 * n_missing) / (
            len(centre) + 2 * n_extra
        ) >= self.threshold

    def _sets(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return distinct (shingle, text index) pairs as parallel arrays, sorted by shingle."""
        shingles, counts = self.shingles(texts)
        order = np.argsort(shingles, kind="stable")
        shingles = shingles[order]
        text_ids = np.repeat(np.arange(len(texts)), counts)[order]
        is_first = run_start_mask(shingles, text_ids)
        return shingles[is_first], text_ids[is_first]
