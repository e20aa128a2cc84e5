"""Test that the Feistel shuffle is a permutation and that shards contain each row exactly once."""

from collections import Counter
from functools import reduce

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.llm.sharding import assign_shards, permute_index, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, bag, documents, with_conflicting_columns

ROWS = EDGE_CASE_ROWS + [(n * n, f"text {n % 3}") for n in range(1, 190)]


def test_permute_index_is_bijective_for_any_row_count(spark):
    counts = [1, 2, 3, 5, 16, 17, 101, 1000, 4097]
    permuted = [
        spark.range(0, n, 1, 1).select(F.lit(n), permute_index(F.col("id"), n, 1))
        for n in counts
    ]
    assert bag(reduce(DataFrame.union, permuted)) == Counter(
        (n, i) for n in counts for i in range(n)
    )


def test_permutation_is_uncorrelated_and_depends_on_seed(spark):
    permutations = spark.range(5000).select(
        "id", *(permute_index(F.col("id"), 5000, s) for s in (0, 1))
    )
    columns = np.array(permutations.collect()).T
    with_lag = np.vstack([columns, np.roll(columns[1], 1)])
    assert np.abs(np.corrcoef(with_lag) - np.eye(4)).max() < 0.05


@pytest.mark.parametrize("n_shards", [1, 8, 500])
def test_shards_are_balanced_and_gapless_regardless_of_partitioning(
    spark, configure, n_shards
):
    docs = with_conflicting_columns(documents(spark, ROWS))
    with_stale_shard = docs.withColumn("shard", F.lit("old"))
    assigned = assign_shards(with_stale_shard, n_shards)
    assert assigned.columns == [*docs.columns, "shard", "slot"]
    rows = bag(assigned)
    assert Counter(row[:-2] for row in rows) == bag(docs)
    assert sorted(slot * n_shards + shard for *_, shard, slot in rows) == list(
        range(len(ROWS))
    )

    configure(
        {"spark.sql.shuffle.partitions": 7, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    assert bag(assign_shards(with_stale_shard.repartition(3), n_shards)) == rows


@pytest.mark.parametrize("consecutive", [False, True])
def test_shard_files_are_sorted_by_slot(spark, tmp_path, consecutive):
    assigned = assign_shards(documents(spark, ROWS), 3)
    assert bag(
        write_shards(assigned, f"{tmp_path}/out", consecutive=consecutive)
    ) == bag(assigned)
    for shard in range(3):
        files = sorted(tmp_path.glob(f"out/shard={shard}/*.parquet"))
        runs = [pq.read_table(file)["slot"].to_pylist() for file in files]
        runs = [sum(runs, [])] if consecutive else runs
        assert runs and all(run == sorted(run) for run in runs)
