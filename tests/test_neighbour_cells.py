"""Tests for routing queries to partitions in approximate nearest neighbour search."""

import numpy as np

from tastegrid.functions.selection import RankingConfig
from tastegrid.operators.vector_search import VectorSearch
from tastegrid.runtime import limits
from tastegrid.runtime.staging import create_small_df
from tests import brute_force


def test_query_probes_exactly_its_listed_partitions(spark, configure):
    configure({limits.TILE_ROWS.key: 25})
    rng = np.random.default_rng(0)
    vectors = dict(enumerate(rng.integers(-2, 3, (90, 3)).astype(float)))
    probed_partitions = {
        key: rng.choice(8, 3, replace=False).tolist() for key in vectors
    }
    rows = [
        (key, x.tolist(), 0, key % 6, probed_partitions[key])
        for key, x in vectors.items()
    ]
    schema = "id bigint, features array<float>, cell bigint, part bigint, parts array<bigint>"
    vectors_df = create_small_df(spark, rows, schema)
    search = VectorSearch(vectors_df.drop("parts"), RankingConfig(4), broadcast=False)
    results = search.top_k(vectors_df.drop("part")).collect()
    assert {row.id: [tuple(match) for match in row.matches] for row in results} == {
        key: brute_force.top_k(
            x, vectors, 4, {n for n in vectors if n % 6 not in probed_partitions[key]}
        )
        for key, x in vectors.items()
    }
