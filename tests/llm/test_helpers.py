"""Tests for array helpers, range partitioning, the key Bloom filter and exact deduplication."""

from bisect import bisect_left
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tastegrid.llm import sparse_joins
from tastegrid.llm.arrays import chunk_slices, concat_ranges
from tastegrid.llm.copies import deduplicate_texts
from tastegrid.llm.ordering import KeyRangePartitioner
from tastegrid.llm.sparse_joins import KeyBloomFilter
from tests.llm.corpus import EDGE_CASE_ROWS, bag, documents


def test_concat_ranges_and_chunk_slices():
    assert concat_ranges(np.array([5, 0, 9]), np.array([2, 0, 3])).tolist() == [
        5,
        6,
        9,
        10,
        11,
    ]
    assert list(chunk_slices([3, 3, 50, 0, 1], 5)) == [
        slice(0, 2),
        slice(2, 3),
        slice(3, 5),
    ]
    assert list(chunk_slices([], 5)) == []


def test_range_partitions_are_balanced_and_ordered(spark):
    keys = spark.range(3000).selectExpr("if(id = 7, NULL, id * id * id - 500) AS key")
    partitioner = KeyRangePartitioner(keys, "key", 11)
    rows = keys.select("key", partitioner.of(F.col("key"))).collect()
    assert all(
        idx == (0 if key is None else bisect_left(partitioner.bounds, key))
        for key, idx in rows
    )
    sizes = Counter(idx for _, idx in rows)
    assert len(sizes) == 11 and max(sizes.values()) - min(sizes.values()) < 5


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    spark, monkeypatch
):
    df = spark.range(20_000).selectExpr("nullif(id, 10) AS key")
    keys = df.filter("key % 10 = 0 OR key IS NULL")
    for n_words, max_candidates in ((1 << 20, 2010), (4, 20_000)):
        monkeypatch.setattr(sparse_joins, "_FILTER_WORDS", n_words)
        candidates, rejected = map(bag, KeyBloomFilter(keys).split(df, "key"))
        assert candidates + rejected == bag(df)
        assert bag(keys) <= candidates and candidates.total() <= max_candidates


def test_deduplication_assigns_one_id_per_distinct_text(spark, tmp_path):
    texts, members = deduplicate_texts(documents(spark, EDGE_CASE_ROWS), str(tmp_path))
    texts_by_id = {row.text_id: row for row in texts.collect()}
    assert {row.text: row.copies for row in texts_by_id.values()} == Counter(
        r[1] or "" for r in EDGE_CASE_ROWS
    )
    actual = Counter(
        (row.doc_id, texts_by_id[row.text_id].text) for row in members.collect()
    )
    assert actual == Counter((row[0], row[1] or "") for row in EDGE_CASE_ROWS)
