"""Tests that ALS with far more users than movies matches MLlib without shuffling the factors."""

import tracemalloc
from contextlib import closing
from dataclasses import replace

import numpy as np
import pytest
from pyspark.ml.recommendation import ALS

from tastegrid.functions.nnls import solve_nonnegative_dual, solve_nonnegative
from tastegrid.operators import least_squares, user_blocks
from tastegrid.operators.als import AlsSettings, als_trainer
from tastegrid.operators.user_blocks import UserBlocks
from tastegrid.sources.tables import read_valid_ratings
from tests import brute_force
from tests.support import (
    LARGE_AUDIENCE,
    LARGE_ID,
    append_table_files,
    collect_sorted,
    fail_at_call,
)

SETTINGS = AlsSettings(max_iter=3, rank=4, user_blocks=3)


@pytest.fixture
def ratings(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(user_blocks, "_RATINGS_AT_ONCE", 700)
    return read_valid_ratings(
        spark, append_table_files(tmp_path, ratings=LARGE_AUDIENCE)
    )


def assert_equals_mllib(trainer, model, settings, predicate, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(UserBlocks, "suit", lambda *_: False)
        baseline = trainer.fit(settings, predicate)
    for actual_df, expected_df in (
        (model.users, baseline.users),
        (model.movies, baseline.movies),
    ):
        assert collect_sorted(actual_df) == [
            (key, pytest.approx(x, abs=1e-4)) for key, x in collect_sorted(expected_df)
        ]


def test_user_block_sweeps_match_mllib_factors(ratings, monkeypatch):
    fit_calls = fail_at_call(monkeypatch, ALS, "fit", None)
    predicate = "movie_id != 5 AND ts < 8"
    with als_trainer(ratings) as trainer:
        for overrides in ({}, {"nonnegative": False}, {"implicit": True, "alpha": 2.5}):
            settings = replace(SETTINGS, **overrides)
            fit_calls.clear()
            model = trainer.fit(settings, predicate)
            assert not any(estimator.getMaxIter() for estimator, _ in fit_calls)
            assert_equals_mllib(trainer, model, settings, predicate, monkeypatch)


def test_movie_shards_are_merged_without_shuffling_ratings(ratings, monkeypatch):
    settings = replace(SETTINGS, shard_ratings=300)
    solve_side_calls = fail_at_call(monkeypatch, least_squares, "solve_side", None)
    with als_trainer(ratings, settings) as trainer:
        model = trainer.fit(settings)
        assert (
            trainer.ratings.filter("movie_id != movie_shard").count()
            and not solve_side_calls
        )
        assert_equals_mllib(trainer, model, settings, "true", monkeypatch)


def test_hot_user_shards_are_merged(spark, tmp_path, monkeypatch):
    hot_user_rows = [(LARGE_ID, n % 7 + 1, 1.0 + n % 4, n) for n in range(900)]
    ratings_df = read_valid_ratings(
        spark, append_table_files(tmp_path, ratings=LARGE_AUDIENCE + hot_user_rows)
    )
    settings = replace(SETTINGS, shard_ratings=600)
    with als_trainer(ratings_df, settings) as trainer:
        assert_equals_mllib(
            trainer, trainer.fit(settings), settings, "true", monkeypatch
        )


@pytest.mark.parametrize("n_rows", [1, 2, 3])
def test_dual_and_sparse_nnls_match_brute_force(n_rows):
    rng = np.random.default_rng(n_rows)
    rows = rng.integers(-2, 4, (100, n_rows, 4)).astype(float)
    values = rng.integers(-1, 6, (100, n_rows))
    ridges = rng.uniform(0.001, 2, 100)
    matrices = rows.mT @ rows + ridges[:, None, None] * np.eye(4)
    targets = np.einsum("nij,ni->nj", rows, values)
    expected = list(map(brute_force.nnls_by_enumeration, matrices, targets))
    for solutions in (
        solve_nonnegative_dual(rows, values, ridges),
        solve_nonnegative(matrices, targets, sparse=True),
    ):
        np.testing.assert_allclose(solutions, expected, atol=1e-6)


@pytest.mark.parametrize("alpha", [None, 2.5], ids=["explicit", "implicit"])
def test_sweep_memory_is_bounded_for_hot_keys(alpha):
    rng = np.random.default_rng(0)
    rank = 20
    n = 200_000
    user_ids = np.append(np.zeros(n, int), rng.integers(1, 50, n))
    movie_ids = np.append(rng.integers(1, 30, n), np.zeros(n, int))
    rating_values = rng.uniform(1, 5, 2 * n)
    movie_factors = rng.random((30, rank))
    block = user_blocks._build_block(user_ids, movie_ids, rating_values)

    tracemalloc.start()
    x = user_blocks._solve_users(
        block, movie_factors, user_blocks.Loss(0.1, False, alpha)
    )
    sums = user_blocks._build_movie_equations(
        [(block, x)], np.arange(30), rank, alpha
    ).to_pylist()[0]
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < 8 * n * rank / 2

    def compute_expected_sums(factors, rated_ids, r):
        y = factors[rated_ids]
        if alpha is None:
            return y.T @ y, r @ y
        return factors.T @ factors + (y.T * alpha * r) @ y, (1 + alpha * r) @ y

    user_factors = x[np.argsort(block.users)]
    gram, moment = compute_expected_sums(
        movie_factors, movie_ids[:n], rating_values[:n]
    )
    np.testing.assert_allclose(
        user_factors[0], np.linalg.solve(gram + 0.1 * n * np.eye(rank), moment)
    )
    gram, moment = compute_expected_sums(user_factors, user_ids[n:], rating_values[n:])
    np.testing.assert_allclose(sums["gram"], gram[np.triu_indices(rank)])
    np.testing.assert_allclose(sums["moment"], moment)


def test_factors_are_batched_per_block_and_aggregated_per_task(spark, ratings):
    users_df = spark.range(LARGE_ID + 10, LARGE_ID + 500, 1, 2).selectExpr(
        "id user_id", "array(2F) features"
    )
    with closing(UserBlocks(ratings, len(LARGE_AUDIENCE))) as blocks:
        partial_sums = (
            blocks.equations_from(users_df, 1).filter("movie_id = 0").collect()
        )
        assert len(partial_sums) == 2 < blocks._n_blocks
        assert blocks._bundled(users_df).count() == 2 * blocks._n_blocks
    movie_ratings = [
        row[2] for row in LARGE_AUDIENCE if row[0] >= LARGE_ID + 10 and row[1] == 0
    ]
    totals = np.sum(
        [(row.n_ratings, *row.gram, *row.moment) for row in partial_sums], axis=0
    )
    assert totals == pytest.approx(
        [len(movie_ratings), 4 * len(movie_ratings), 2 * sum(movie_ratings)]
    )
