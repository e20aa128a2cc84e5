"""Test the license scanner's filtered join against brute-force matching on synthetic text."""

import random
from collections import Counter

import pytest

from tastegrid.llm.license_notices import TEMPLATES
from tastegrid.llm.licenses import LicenseScanner, split_words
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    bag,
    documents,
    generate_text,
    with_conflicting_columns,
)

MIT = dict(TEMPLATES)["mit"]


def reference_matches(rows: list[tuple], threshold: float) -> Counter:
    stride = max(len(split_words(text)) for _, text in TEMPLATES)
    templates = [(label, set(split_words(text))) for label, text in TEMPLATES]
    matches = Counter()
    for doc_id, text, *_ in rows:
        words = split_words(text or "")
        for start in range(0, len(words), stride):
            block = set(words[start : start + 2 * stride])
            for label, template in templates:
                containment = len(template & block) / len(template)
                matches[doc_id, start, label, containment] += containment >= threshold
    return +matches


@pytest.mark.parametrize("threshold", [0.5, 0.9, 1.0])
def test_filtered_join_matches_brute_force(spark, threshold):
    rng, rows = random.Random(1), list(EDGE_CASE_ROWS)
    for n in range(200):
        words = rng.choice(TEMPLATES)[1].split()
        notice = " ".join(word for word in words if rng.random() > n % 5 / 10)
        rows.append(
            (n, f"{generate_text(n, n % 70)} {notice}\n{generate_text(-n, n % 7)}")
        )
    expected = reference_matches(rows, threshold)
    assert (
        bag(LicenseScanner(documents(spark, rows), threshold=threshold).matches())
        == expected
    )
    assert len(expected) > 50


def test_assigns_labels_from_phrases_and_best_matching_templates(spark):
    cases = {
        "Under the\nMIT-license, under THE mit license": (
            [("mit", 0), ("mit", 4)],
            ["mit"],
            1,
        ),
        "under the mit licensé; thunder the mit license": ([], [], 0),
        "cc cc by nc_cc by nc": ([("cc-by-nc", 1), ("cc-by-nc", 4)], ["cc-by-nc"], 1),
        "Licensed under CC BY-SA 4.0": ([], ["cc-by-sa"], 1),
        "GNU Lesser General Public License, version 3": ([], ["lgpl-3"], 1),
        "Apache License Version 2. All rights reserved.": (
            [("apache-2", 0)],
            ["all-rights-reserved", "apache-2"],
            1,
        ),
        generate_text(1, 50_000)
        + " "
        + MIT.replace(" ", "\n * ").replace("person", "one"): (
            [],
            ["mit"],
            pytest.approx(0.96, abs=0.01),
        ),
    }
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(cases), *EDGE_CASE_ROWS])
    )
    report = LicenseScanner(docs).report().collect()
    actual = {row.doc_id: row[2:] for row in report}
    assert [actual[n] for n in range(len(cases))] == list(cases.values())
    assert all(actual[row[0]] == ([], [], 0) for row in EDGE_CASE_ROWS)
    word_counts = Counter(
        (row.doc_id, len(split_words(row.text or ""))) for row in docs.collect()
    )
    assert Counter(row[:2] for row in report) == word_counts


@pytest.mark.parametrize(
    "wrong", [{"threshold": 0}, {"templates": [("x", "?")]}, {"phrases": []}]
)
def test_rejects_invalid_settings(spark, wrong):
    with pytest.raises(ValueError):
        LicenseScanner(documents(spark, []), **wrong)
