"""Task-local fuzzy matching of benchmark passages against texts, within an edit budget.

By the q-gram lemma, a passage of n characters that matches with k edits keeps n + 1 - q (k + 1)
of its q-grams, on at most k + 1 adjacent diagonals. Counting shared q-grams in overlapping bands
of diagonals therefore has no false negatives (Rasmussen, Stoye and Myers, 2006). Each band with
enough hits gets one ends-free alignment to find the item offsets where a match can start. Only
those offsets are then aligned individually.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from tastegrid.llm.arrays import (
    HASH_MULTIPLIER,
    lengths_to_offsets,
    run_start_mask,
    chunk_slices,
    concat_ranges,
)

_SPACE = ord(" ")
_GAP = 0
_CHARS_PER_BATCH = 1 << 17
_HITS_PER_BATCH = 1 << 20
_ALIGNMENTS_PER_BATCH = 1 << 12

# Dense q-gram runs that start in the same block of this many item characters are aligned together.
_BLOCK = 16

# Edit penalty in the ends-free alignment. Each character scores 1, so unrelated text nets a loss.
_EDIT_COST = 3


@dataclass(frozen=True)
class MatchRule:
    """Matching criteria for benchmark contamination.

    Texts are lowercased, and each run of non-alphanumeric characters is collapsed to one space.
    A passage is any substring of an item with at least `length` characters. A shorter item is a
    single passage, and items under `min_length` are ignored because they would match by chance.
    A passage of n characters may match with up to `error_rate` * n edits, but always fewer than
    n / q, so that at least one q-gram stays intact.

    By default, a passage starts at every character. With `stride` > 1, passages start only at that
    interval and at `length` before the item's end, so matches starting in between can be missed.
    """

    length: int = 48
    stride: int = 1
    min_length: int = 24
    error_rate: float = 0.1
    q: int = 7

    def __post_init__(self):
        if not (
            1 <= self.q <= self.min_length <= self.length
            and 1 <= self.stride <= self.length
        ):
            raise ValueError(
                "expected 1 <= q <= min_length <= length and 1 <= stride <= length"
            )
        if not 0 <= self.error_rate < 1 / self.q:
            raise ValueError("the error rate must be below 1 / q")

    def edit_budget(self, n: np.ndarray | int) -> np.ndarray:
        return np.minimum(
            np.floor(self.error_rate * n + 1e-9).astype(np.int64), n // self.q - 1
        )

    @property
    def longest(self) -> int:
        """The maximum passage length that needs to be aligned.

        Any match of twice `length` has one half within the error rate, and a passage with the
        same edit budget as a shorter one can only match if the shorter one does.
        """
        budgets = self.edit_budget(np.arange(self.length, 2 * self.length))
        return self.length + int(budgets.argmax())

    def least_gain(self, item_lengths: np.ndarray, edit_cost: int) -> np.ndarray:
        """Return each item's minimum match score: match length minus `edit_cost` per edit."""
        sizes = np.arange(self.longest + 1)
        scores = sizes - edit_cost * self.edit_budget(sizes)
        scores[self.length :] = np.minimum.accumulate(scores[self.length :])
        return scores.take(item_lengths, mode="clip")


class Matches(NamedTuple):
    """The item, minimum edit distance and text end offset of each matching (text, passage) pair.

    If several matching passages start at the same offset, only the shortest is included.
    """

    text: np.ndarray
    item: np.ndarray
    edits: np.ndarray
    end: np.ndarray


class PassageIndex:
    """An inverted index of q-gram hashes over benchmark items and their passages."""

    def __init__(self, items: list[str], rule: MatchRule):
        self._rule = rule
        # Bands are two steps wide and one step apart, so any k + 1 adjacent diagonals share a band.
        self._step = max(int(rule.edit_budget(rule.longest)), 1)
        self._cost_type = np.min_scalar_type(-_EDIT_COST * (2 * rule.longest + _BLOCK))
        self._folding = np.array(
            [
                ord(c.lower()[0]) if c.isalnum() else _SPACE
                for c in map(chr, range(1 << 16))
            ],
            np.uint32,
        )
        self._chars, _, starts = self._normalise(items)
        padded_lengths = np.diff(starts, append=len(self._chars))
        lengths = padded_lengths - 3 * self._step
        lengths[lengths < rule.min_length] = 0

        sizes = np.minimum(lengths, rule.length)
        self.n_passages = np.where(
            sizes > 0, -(-(lengths - sizes) // rule.stride) + 1, 0
        )
        self._item = np.repeat(np.arange(len(items)), self.n_passages)
        self._size = sizes[self._item]
        offsets = concat_ranges(0, self.n_passages) * rule.stride
        self._first = starts[self._item] + np.minimum(
            offsets, lengths[self._item] - self._size
        )
        self._room = (starts + lengths)[self._item] - self._first
        self._most_cost = np.full(
            len(self._chars), np.iinfo(self._cost_type).min, self._cost_type
        )
        self._most_cost[self._first] = -rule.least_gain(lengths, _EDIT_COST)[self._item]

        n_qgrams = np.maximum(lengths - rule.q + 1, 0)
        positions = concat_ranges(starts, n_qgrams)
        min_hits = rule.least_gain(lengths, rule.q) + 1 - rule.q
        self._needed = np.zeros(len(self._chars), np.int32)
        self._needed[positions] = np.repeat(min_hits, n_qgrams)
        self._hash_bits = min(len(positions).bit_length() + 4, 23)
        hashes = self._hashes(self._chars)[positions]
        self._places = positions[np.argsort(hashes)].astype(np.int32)
        self._directory = lengths_to_offsets(
            np.bincount(hashes, minlength=1 << self._hash_bits)
        )
        self._directory = self._directory.astype(np.int32)

    def search(self, texts: list[str]) -> Matches:
        """Return all passage matches within the edit budget, sorted by text and item."""
        chars, keep_mask, starts = self._normalise(texts)
        matches = [np.empty((3, 0), np.int64)]
        for regions in self._dense_batches(chars):
            for candidates in _batch_alignments(
                self._possible_starts(chars, *_unpack_alignments(regions))
            ):
                matches.append(self._align(chars, *_unpack_alignments(candidates)))
        passage_ids, edits, last_pos = np.hstack(matches)
        text_ids = np.searchsorted(starts, last_pos, "right") - 1
        order = np.lexsort((last_pos, edits, passage_ids, text_ids))
        best = order[run_start_mask(text_ids[order], passage_ids[order])]
        raw_pos = np.flatnonzero(keep_mask)
        ends = raw_pos[last_pos[best]] + 1 - self._raw_starts(texts)[text_ids[best]]
        return Matches(text_ids[best], self._item[passage_ids[best]], edits[best], ends)

    def _raw_starts(self, texts: list[str]) -> np.ndarray:
        gap = 3 * self._step
        return lengths_to_offsets([len(text) + gap for text in texts]) + gap

    def _normalise(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return normalised characters, a mask of retained raw characters, and text start offsets.

        Each text is surrounded by padding that matches no text and is wider than a band.
        """
        gap = 3 * self._step
        raw = np.frombuffer(
            (" " * gap).join(["", *texts, ""]).encode("utf-32-le"), np.uint32
        )
        chars = np.where(
            raw < len(self._folding), self._folding.take(raw, mode="clip"), raw
        )
        keep_mask = chars != _SPACE
        keep_mask[1:] |= chars[:-1] != _SPACE
        gap_pos = concat_ranges(
            self._raw_starts(texts) - gap, np.full(len(texts) + 1, gap)
        )
        chars[gap_pos], keep_mask[gap_pos] = _GAP, True
        chars = chars[keep_mask]
        trailing_spaces = np.flatnonzero((chars[:-1] == _SPACE) & (chars[1:] == _GAP))
        keep_mask[np.flatnonzero(keep_mask)[trailing_spaces]] = False
        chars = np.delete(chars, trailing_spaces)
        return chars, keep_mask, np.flatnonzero(chars == _GAP)[gap - 1 : -1 : gap] + 1

    def _hashes(self, chars: np.ndarray) -> np.ndarray:
        n = max(len(chars) - self._rule.q + 1, 0)
        hashes = np.zeros(n, np.uint32)
        multiplier = np.uint32(HASH_MULTIPLIER >> 32)
        for offset in range(self._rule.q):
            hashes += chars[offset : offset + n]
            hashes *= multiplier
        return (hashes >> (32 - self._hash_bits)).astype(np.intp)

    def _shared_qgrams(
        self, chars: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield text and item positions of q-gram hits, in chunks overlapping by a match length."""
        overlap = self._rule.longest + self._step
        for start in range(0, len(chars), _CHARS_PER_BATCH):
            hashes = self._hashes(chars[start : start + _CHARS_PER_BATCH + overlap])
            bucket_starts = self._directory.take(hashes)
            counts = self._directory[1:].take(hashes) - bucket_starts
            hit_pos = np.flatnonzero(counts > 0)
            for chunk in chunk_slices(counts[hit_pos], _HITS_PER_BATCH):
                stop = np.searchsorted(hit_pos, hit_pos[chunk.stop - 1] + overlap)
                text_pos = hit_pos[chunk.start : stop]
                item_pos = self._places.take(
                    concat_ranges(bucket_starts[text_pos], counts[text_pos])
                )
                yield np.repeat(text_pos + start, counts[text_pos]), item_pos

    def _dense_batches(self, chars: np.ndarray) -> Iterator[np.ndarray]:
        """Yield batches of dense regions, buffering across chunks to avoid small batches."""
        pending = np.empty(0, np.int64)
        for text_pos, item_pos in self._shared_qgrams(chars):
            pending = np.concatenate(
                [pending, *self._dense_regions(text_pos, item_pos)]
            )
            ready, pending = np.split(
                pending, [len(pending) - len(pending) % _ALIGNMENTS_PER_BATCH]
            )
            yield from _batch_alignments(ready)
        yield from _batch_alignments(pending)

    def _dense_regions(
        self, text_pos: np.ndarray, item_pos: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield packed (band, block) pairs where a run with enough q-gram hits starts."""
        width = 2 * self._step
        diagonal = text_pos - item_pos
        for phase in (0, self._step):
            band = (diagonal - phase) // width * width + phase
            hits = np.sort(band << 32 | item_pos)
            run_ends = np.arange(len(hits)) + self._needed.take(hits & 0xFFFFFFFF) - 1
            spans = hits.take(run_ends, mode="clip") - hits + self._rule.q
            is_dense = (spans <= self._rule.longest) & (run_ends < len(hits))
            yield np.unique(hits[is_dense] & -_BLOCK)

    def _possible_starts(
        self, chars: np.ndarray, block: np.ndarray, band: np.ndarray
    ) -> np.ndarray:
        """Return packed (band, passage) pairs for the candidate passages around each block.

        The alignment runs backwards and can start at any character, so the cost at each offset
        is a lower bound on the cost of any passage that starts there.
        """
        width = 2 * self._step
        last_pos = block + _BLOCK + self._rule.longest - 1
        offsets = np.arange(_BLOCK + 2 * self._rule.longest + width)[:, None]
        text = chars.take(last_pos + band + width - 1 - offsets, mode="clip")
        item_pos = last_pos - offsets[:-width]
        costs = np.zeros((width, len(block)), self._cost_type)
        min_costs = np.empty(item_pos.shape, self._cost_type)
        restart_costs = costs.copy()
        for row, item_chars in enumerate(self._chars.take(item_pos, mode="clip")):
            costs = _next_edit_distance_row(
                costs, text[row : row + width] != item_chars, _EDIT_COST
            )
            np.minimum(costs - 1, restart_costs, out=costs)
            min_costs[row] = costs.min(axis=0)
        rows, regions = np.nonzero(
            min_costs <= self._most_cost.take(item_pos, mode="clip")
        )
        return np.unique(
            band[regions] << 32 | np.searchsorted(self._first, item_pos[rows, regions])
        )

    def _align(
        self, chars: np.ndarray, passage: np.ndarray, band: np.ndarray
    ) -> np.ndarray:
        """Extend banded alignments until they match. Return (passage, edits, last position)."""
        start = self._first[passage]
        min_len = self._size[passage]
        max_len = self._room[passage]
        width = 2 * self._step
        longest = self._rule.longest
        text = chars.take(
            start + band + np.arange(longest + width)[:, None], mode="clip"
        )
        costs = np.zeros((width, len(passage)), self._cost_type)
        matches = []
        unmatched = np.ones(len(passage), bool)
        for row, budget in enumerate(
            self._rule.edit_budget(np.arange(longest) + 1).tolist()
        ):
            item_chars = self._chars.take(start + row, mode="clip")
            costs = _next_edit_distance_row(
                costs, text[row : row + width] != item_chars, 1
            )
            edits = costs.min(axis=0)
            matched = np.flatnonzero(
                unmatched & (edits <= budget) & (min_len <= row + 1) & (row < max_len)
            )
            last_pos = (
                start[matched] + band[matched] + row + costs[:, matched].argmin(axis=0)
            )
            matches.append(np.stack([passage[matched], edits[matched], last_pos]))
            unmatched[matched] = False
        return np.hstack(matches)


def _next_edit_distance_row(
    costs: np.ndarray, mismatch: np.ndarray, edit_cost: int
) -> np.ndarray:
    """Advance the banded edit distance costs by one item character, at `edit_cost` per edit."""
    next_costs = costs + mismatch * costs.dtype.type(edit_cost)
    np.minimum(next_costs[:-1], costs[1:] + edit_cost, out=next_costs[:-1])
    # Doubling covers every run of insertions up to half the band width, the maximum for a match.
    for power in range((len(costs) // 2).bit_length()):
        run = 1 << power
        np.minimum(
            next_costs[run:], next_costs[:-run] + run * edit_cost, out=next_costs[run:]
        )
    return next_costs


def _batch_alignments(packed: np.ndarray) -> Iterator[np.ndarray]:
    for start in range(0, len(packed), _ALIGNMENTS_PER_BATCH):
        yield packed[start : start + _ALIGNMENTS_PER_BATCH]


def _unpack_alignments(packed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the block or passage (low 32 bits) and its band's lowest diagonal (high 32 bits)."""
    return packed & 0xFFFFFFFF, packed >> 32
