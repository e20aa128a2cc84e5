"""Test winnowing against a reference implementation and its match guarantee on synthetic text."""

import pytest
from pyspark.sql import functions as F

from tastegrid.llm import winnowing
from tastegrid.llm.winnowing import (
    Winnowing,
    fingerprint_similarity,
    fingerprint_matches,
    with_fingerprints,
)
from tastegrid.runtime.staging import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)


def reference_positions(digits: list[int], method: Winnowing) -> list[int]:
    hashes = []
    for start in range(max(len(digits) - method.k + 1, min(len(digits), 1))):
        terms = enumerate(reversed(digits[start : start + method.k]))
        hashes.append(
            sum(digit * winnowing.BASE**n for n, digit in terms) % winnowing.PRIME
        )
    positions = range(len(hashes))
    windows = (
        positions[start:][: method.window]
        for start in positions[: 1 - method.window or None]
    )
    windows = list(windows) or [positions] * bool(positions)
    return sorted({min(reversed(window), key=hashes.__getitem__) for window in windows})


@pytest.mark.parametrize(
    "method", [Winnowing(), Winnowing(5, 8), Winnowing(1, 1), Winnowing(20, 3)]
)
def test_rolling_hash_positions_match_reference(spark, method):
    rows = [
        *EDGE_CASE_ROWS,
        *((n, generate_text(n, n)) for n in range(60)),
        (99, "la " * 40 + "di da " * 20),
    ]
    tokens = F.regexp_extract_all(F.lower("text"), F.lit(winnowing.TOKEN_PATTERN), 0)
    docs = with_conflicting_columns(documents(spark, rows)).withColumn(
        "fingerprint", F.lit(1)
    )
    fingerprinted = with_fingerprints(docs, method)
    actual = fingerprinted.select(
        F.transform(tokens, winnowing.token_digit), "fingerprint"
    ).collect()
    assert fingerprinted.columns == docs.columns and len(actual) == len(rows)
    for digits, fingerprint in actual:
        assert [entry.position for entry in fingerprint] == reference_positions(
            digits or [], method
        )


def test_ties_select_rightmost_hash(spark):
    hashes = F.lit([7, 3, 3, 9, 9, 9, 9, 2]).cast("array<bigint>")
    positions = (
        spark.range(1).select(Winnowing(window=3).chosen_positions(hashes)).first()[0]
    )
    assert positions == [2, 5, 6, 7]


def compare_fingerprints(spark, pairs: list[tuple]) -> list:
    fingerprint_cols = [
        Winnowing().fingerprint(F.col(name)).alias(name) for name in "ab"
    ]
    df = create_small_df(spark, pairs, "a string, b string").select(fingerprint_cols)
    return df.select(
        fingerprint_similarity(df.a, df.b), fingerprint_matches(df.a, df.b)
    ).collect()


def test_locates_shared_spans_at_guarantee_threshold(spark):
    def make_words(prefix: str, count: int) -> list[str]:
        return [f"{prefix}x{n}" for n in range(count)]

    pairs = [
        (
            " ".join(make_words("a", n) + shared),
            " ".join(make_words("b", 9) + shared + make_words("c", 30)),
        )
        for n in range(100)
        for shared in [make_words(f"s{n}", 5 + 8 - 1)]
    ]
    for n, (_, matches) in enumerate(compare_fingerprints(spark, pairs)):
        assert {match.left_position - match.right_position for match in matches} == {
            n - 9
        }


def test_short_texts_with_half_overlap_have_partial_similarity(spark):
    def make_text(prefix: str, count: int) -> str:
        return " ".join(f"{prefix}x{n}" for n in range(count))

    pairs = [
        tuple(
            f"{make_text(f's{n}', half_len)} {make_text(f'{side}{n}', half_len)}"
            for side in "ab"
        )
        for half_len in range(4, 12)
        for n in range(20)
    ]
    assert all(
        0 < similarity < 1 for similarity, _ in compare_fingerprints(spark, pairs)
    )


def test_similarity_reflects_overlap_ratio(spark):
    first, second, third = (generate_text(seed, 1500) for seed in range(3))
    pairs = [
        (first, first.upper().replace(" ", ",\n")),
        (None, ""),
        (first, second),
        (first, None),
    ]
    pairs += [(f"{first} {second}", f"{first} {third}")]
    similarities = [row[0] for row in compare_fingerprints(spark, pairs)]
    assert similarities == [1, 1, 0, 0, pytest.approx(1 / 3, abs=0.03)]
