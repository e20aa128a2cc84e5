"""Test the suffix index against brute-force sliding window counts on synthetic text."""

import random
import re
from collections import Counter, defaultdict
from itertools import compress

import pytest

from tastegrid.llm import suffix_arrays, suffix_index
from tastegrid.llm.suffix_dedup import remove_duplicate_substrings
from tastegrid.llm.suffix_index import SuffixIndex
from tastegrid.runtime.staging import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

PASSAGE = generate_text("passage", 300)


def duplicate_span_masks(texts: list[bytes], length: int) -> list[bytearray]:
    window_counts = Counter(
        t[i : i + length] for t in texts for i in range(len(t) - length + 1)
    )
    masks = [bytearray(len(text)) for text in texts]
    for text, mask in zip(texts, masks):
        for i in range(len(text) - length + 1):
            if window_counts[text[i : i + length]] > 1:
                mask[i : i + length] = b"\x01" * length
    return masks


def make_rows_with_duplicates(length: int) -> list[tuple]:
    rng, texts = random.Random(length), []
    for extra in (-1, 0, 1, length):
        duplicate = generate_text(extra, 200)[: length + extra]
        texts += [f"<{duplicate}>", f"[{duplicate}]"]
    for n in range(40):
        start = rng.randrange(900)
        excerpt = PASSAGE[start : start + rng.randrange(length // 2, 2 * length)]
        texts.append(
            generate_text(n, n, "de") + excerpt + generate_text(-n, n % 5, "ru")
        )
    # Periodic texts with overlapping repeats, sized just below, at and well above the threshold.
    for period in (1, 2, 7, 50, 130):
        for extra in (period - 1, period, 900):
            pattern = "".join(rng.choices("ABCDEFGHIJKLMNOPQRSTUVWXYZ\x00", k=period))
            texts.append((pattern * 1200)[: length + extra])
    full_text = generate_text("halves", 99)[: length + 20]
    texts += [
        full_text[: length // 2],
        full_text[length // 2 :],
        full_text,
        "short",
        "short",
    ]
    texts += [
        f"{generate_text('twice', 99, 'ru')}|{generate_text('between', 50)}|{generate_text('twice', 99, 'ru')}"
    ]
    texts += [
        f"{n}{generate_text('boilerplate', 70)}{n % 7}{generate_text(n % 20, 9)}"
        for n in range(60)
    ]
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "length, n_batches, as_large", [(200, 4, False), (33, 1, True)]
)
def test_removes_exactly_the_duplicate_bytes(
    spark, request, monkeypatch, length, n_batches, as_large
):
    if as_large:
        request.getfixturevalue("as_if_large")
        monkeypatch.setattr(suffix_index, "SORT_BYTES", 10_000)
        monkeypatch.setattr(suffix_arrays, "_WINDOWS_AT_ONCE", 500)
    rows = EDGE_CASE_ROWS + make_rows_with_duplicates(length)
    texts = [(row[1] or "").encode() for row in rows]
    expected = Counter()
    for row, text, mask in zip(rows, texts, duplicate_span_masks(texts, length)):
        spans = tuple(run.span() for run in re.finditer(b"\x01+", mask))
        expected[row[0], spans, bytes(compress(text, (not byte for byte in mask)))] += 1

    actual = remove_duplicate_substrings(
        with_conflicting_columns(documents(spark, rows)), length, n_batches
    ).collect()
    assert (
        Counter((r.doc_id, tuple(map(tuple, r.spans)), bytes(r.kept)) for r in actual)
        == expected
    )


def test_levels_merge_like_binary_counter_and_index_reopens_with_larger_size(
    spark, tmp_path
):
    rows, ranks = make_rows_with_duplicates(64), []
    texts = create_small_df(spark, rows, "text_id bigint, text string")
    for batch in range(5):
        index = SuffixIndex(spark, str(tmp_path), batch * suffix_index.BUCKET_BYTES, 64)
        index.add(texts.filter(f"text_id % 5 = {batch}"))
        ranks.append(index.ranks)
    assert ranks == [[0], [1], [0, 1], [2], [0, 2]]

    actual = defaultdict(set)
    for text_id, start, end in index.repeats(texts).collect():
        actual[text_id].update(range(start, end))
    masks = duplicate_span_masks([text.encode() for _, text in rows], 64)
    assert [actual[n] for n, _ in rows] == [
        set(compress(range(len(m)), m)) for m in masks
    ]
    with pytest.raises(ValueError, match="own"):
        SuffixIndex(spark, str(tmp_path), 0, 200)
