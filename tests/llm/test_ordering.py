"""Test that hot keys are split across partitions without changing shards or token files."""

from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tastegrid.llm.ordering import partition_by_key_range
from tastegrid.llm.sharding import assign_shards
from tastegrid.llm.token_files import token_checksums, write_token_files
from tests.llm.corpus import bag, documents

UNIQUE_ROWS = [(n, f"text {n}") for n in range(100)]
NULL_ID_ROWS = [(None, f"text {n}") for n in range(100)]
DUPLICATE_ROWS = [(50, "the same row")] * 100
SMALL_TASK_CONF = {
    "spark.sql.shuffle.partitions": 12,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.tastegrid.hotKeyRows": 10,
}


@pytest.mark.parametrize(
    "rows", [UNIQUE_ROWS + NULL_ID_ROWS + DUPLICATE_ROWS, NULL_ID_ROWS, DUPLICATE_ROWS]
)
def test_partitions_are_ordered_and_at_most_twice_target_size(spark, configure, rows):
    configure(SMALL_TASK_CONF)
    partitioned, offsets = partition_by_key_range(
        documents(spark, rows), F.col("doc_id"), F.col("text")
    )
    actual = partitioned.selectExpr(
        "spark_partition_id()", "nvl(doc_id, -1)", "text"
    ).collect()
    expected = sorted((-1 if doc_id is None else doc_id, text) for doc_id, text in rows)
    assert [row[1:] for row in sorted(actual)] == expected
    sizes = Counter(row[0] for row in actual)
    assert sizes == Counter(
        dict(enumerate(end - start for start, end in pairwise(offsets)))
    )
    assert max(sizes.values()) <= 2 * len(rows) / 12


def test_splitting_hot_keys_preserves_results(spark, configure, tmp_path):
    docs = documents(spark, UNIQUE_ROWS + NULL_ID_ROWS + DUPLICATE_ROWS)

    def compute_results(path: str) -> tuple[Counter, Counter]:
        write_token_files(docs, path)
        return bag(assign_shards(docs, 8)), bag(token_checksums(spark, path))

    baseline = compute_results(f"{tmp_path}/uncut")
    configure(SMALL_TASK_CONF)
    assert compute_results(f"{tmp_path}/cut") == baseline
