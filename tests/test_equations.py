"""Tests for normal equation aggregation, checked against NumPy matrix products."""

import numpy as np
import pytest

from tastegrid.operators.equations import sum_equations, normal_equations, total_gram
from tastegrid.operators.sweeps import als_sweep, pinned
from tastegrid.runtime.staging import materialize, create_small_df

RANK = 4
SCHEMA = "user_id bigint, rating double, features array<float>"
HOT_USER = (1 << 62) + 1

random = np.random.default_rng(0)
USERS = random.permutation(np.repeat([*range(-3, 30), HOT_USER], [*range(1, 34), 300]))
RATINGS = random.integers(1, 6, len(USERS)).astype(float)
FIXED_FACTORS = random.random((len(USERS), RANK), np.float32).astype(float)
ROWS = list(zip(USERS.tolist(), RATINGS.tolist(), FIXED_FACTORS.tolist()))


@pytest.fixture(autouse=True)
def keys_reach_across_batches(configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 17})


def assert_normal_equations(equations_df, alpha=None):
    rows = equations_df.collect()
    assert sorted(row.user_id for row in rows) == sorted(set(USERS.tolist()))
    for row in rows:
        ratings = RATINGS[USERS == row.user_id]
        factors = FIXED_FACTORS[USERS == row.user_id]
        weight, target = (
            (1, ratings) if alpha is None else (alpha * ratings, 1 + alpha * ratings)
        )
        assert (row.n_ratings, row.rating_squares) == (len(ratings), ratings @ ratings)
        assert row.gram == pytest.approx(
            (weight * factors.T @ factors)[np.triu_indices(RANK)]
        )
        assert row.moment == pytest.approx(target @ factors)


@pytest.mark.parametrize(
    ("alpha", "partitions"), [(None, None), (10.0, None), (0.0, 3)]
)
def test_equations_aggregate_all_ratings_for_rare_and_hot_keys(
    spark, alpha, partitions
):
    ratings_df = create_small_df(spark, ROWS, SCHEMA)
    assert_normal_equations(
        normal_equations(
            ratings_df, "user_id", RANK, alpha=alpha, partitions=partitions
        ),
        alpha,
    )


def test_summed_batch_equations_match_full_input(spark):
    first_df, second_df = (
        normal_equations(create_small_df(spark, rows, SCHEMA), "user_id", RANK)
        for rows in (ROWS[:100], ROWS[100:])
    )
    assert_normal_equations(sum_equations(first_df.union(second_df), "user_id", RANK))


def test_total_gram_includes_all_vectors(spark):
    expected = (FIXED_FACTORS.T @ FIXED_FACTORS)[np.triu_indices(RANK)]
    assert total_gram(create_small_df(spark, ROWS, SCHEMA), RANK) == pytest.approx(
        expected
    )


def test_empty_input_returns_no_equations(spark):
    assert not normal_equations(
        create_small_df(spark, [], SCHEMA), "user_id", RANK
    ).collect()


def test_als_sweep_solves_users_without_shuffling_cached_ratings(spark, configure):
    configure({"spark.sql.adaptive.enabled": False})
    rows = [(user, movie, 3.0) for user in range(2000) for movie in range(3)]
    ratings_df = create_small_df(
        spark, rows, "user_id bigint, movie_id bigint, rating double"
    )
    users_df = ratings_df.selectExpr("user_id", "array(1F, 2F) AS features").distinct()
    plans = {}

    def capture_plan_and_materialize(key, factors_df):
        plans[key] = factors_df._jdf.queryExecution().executedPlan().toString()
        return materialize(factors_df)

    with pinned(ratings_df) as cached_ratings:
        als_sweep(cached_ratings, users_df, 2, capture_plan_and_materialize)
    post_cache_plan, _ = plans["user_id"].split("InMemoryTableScan")
    assert "Exchange" not in post_cache_plan


def test_plan_has_no_sort_before_shuffle(spark):
    equations_df = normal_equations(
        create_small_df(spark, ROWS, SCHEMA), "user_id", RANK
    )
    _, pre_shuffle_plan = (
        equations_df._jdf.queryExecution().executedPlan().toString().split("Exchange")
    )
    assert "MapInArrow" in pre_shuffle_plan and "Sort" not in pre_shuffle_plan
