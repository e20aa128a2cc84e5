"""Tests for model fitting, fold-in, continued training and promotion."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.errors import SparkRuntimeException

from tastegrid.operators import continuation, sweeps
from tastegrid.operators.als import AlsSettings, fit_als
from tastegrid.operators.evaluation import prediction_error
from tastegrid.operators.prediction import predict
from tastegrid.operators.preparation import split
from tastegrid.plans import training
from tastegrid.runtime.staging import materialize
from tastegrid.sources.models import ModelRegistry
from tastegrid.sources.tables import read_table, read_valid_ratings
from tests import brute_force
from tests.support import (
    LARGE_INPUT_CONF,
    LARGE_AUDIENCE,
    LOW_RANK_RATINGS,
    LARGE_ID,
    Stop,
    append_table_files,
    collect_sorted,
    load_saved_vectors,
    fail_at_call,
)


def fitted_vectors(entries: list) -> list[brute_force.Vectors]:
    return [
        brute_force.vectors_from_entries(
            (row for row in entries if row.side == side), "id"
        )
        for side in ("user", "movie")
    ]


def counts_by_side(rows: list[tuple]) -> Counter:
    return Counter(
        [("user", row[0]) for row in rows] + [("movie", row[1]) for row in rows]
    )


def assert_converged(
    entries: list, feedback: list[tuple], alpha: float | None = None
) -> None:
    """Assert each ID has a non-negative vector and re-solving either side reduces loss by under 5%."""
    assert {(row.side, row.id): row[-1] for row in entries} == counts_by_side(feedback)
    assert len(entries) == 10 * len(counts_by_side(feedback))
    assert all(0 <= row.weight < np.inf for row in entries)
    users, movies = fitted_vectors(entries)
    loss_threshold = 0.95 * brute_force.loss(feedback, users, movies, alpha)
    refit_users = brute_force.solve_side(feedback, 0, movies, alpha)
    refit_movies = brute_force.solve_side(feedback, 1, users, alpha)
    assert brute_force.loss(feedback, refit_users, movies, alpha) > loss_threshold
    assert brute_force.loss(feedback, users, refit_movies, alpha) > loss_threshold


def test_explicit_als_converges_with_low_training_rmse(spark, small_dir):
    entries = training.fit_als(spark, small_dir).collect()
    ratings = brute_force.usable(small_dir)
    assert_converged(entries, ratings)
    users, movies = fitted_vectors(entries)
    rmse = brute_force.rmse(
        users[u] @ movies[m] - rating for u, m, rating, _ in ratings
    )
    assert rmse < 0.7 * np.std([row[2] for row in ratings])


def test_implicit_als_converges_and_outperforms_zero_vectors(spark, small_dir):
    entries = training.fit_als_implicit(spark, small_dir).collect()
    counts = brute_force.access_counts(small_dir)
    assert_converged(entries, counts, alpha=1.0)
    zero_vector_loss = sum(1 + count for *_, count in counts)
    assert (
        brute_force.loss(counts, *fitted_vectors(entries), alpha=1.0)
        < 0.8 * zero_vector_loss
    )


@pytest.mark.parametrize("alpha", [None, 2.5], ids=["explicit", "implicit"])
def test_sharded_ids_get_one_exact_vector(spark, odd_dir, alpha):
    if alpha is None:
        shard_ratings, feedback = 150, brute_force.usable(odd_dir)
        entries = training.fit_als(spark, odd_dir, shard_ratings=150).collect()
    else:
        shard_ratings, feedback = 30, brute_force.access_counts(odd_dir)
        entries = training.fit_als_implicit(
            spark, odd_dir, alpha=alpha, shard_ratings=30
        ).collect()
    assert_converged(entries, feedback, alpha)

    sharded_ids = {
        key for key, n in counts_by_side(feedback).items() if n > shard_ratings
    }
    affected_users = {
        u for u, m, *_ in feedback if {("user", u), ("movie", m)} & sharded_ids
    }
    users, movies = fitted_vectors(entries)
    expected = brute_force.solve_side(feedback, 0, movies, alpha)
    assert affected_users
    for user in affected_users:
        np.testing.assert_allclose(users[user], expected[user], atol=1e-5)


def test_sharded_fit_is_independent_of_file_layout_and_size_limits(
    spark, configure, tmp_path
):
    hot_key_rows = [(LARGE_ID + n % 120, 7, 4.0 + n % 2, 1) for n in range(1500)] + [
        (LARGE_ID, 3, 2.0, 1)
    ] * 1500
    ratings = LOW_RANK_RATINGS + hot_key_rows
    settings = AlsSettings(5, 4, shard_ratings=500)
    first_model = fit_als(
        read_valid_ratings(
            spark, append_table_files(tmp_path / "one", ratings=ratings)
        ),
        settings,
    )

    configure(LARGE_INPUT_CONF | {"spark.sql.shuffle.partitions": 3})
    for part in range(5):
        data_dir = append_table_files(tmp_path / "many", ratings=ratings[::-1][part::5])
    second_model = fit_als(read_valid_ratings(spark, data_dir), settings)
    for side, count in (("users", 120), ("movies", 80)):
        expected = collect_sorted(getattr(first_model, side))
        assert len(expected) == count
        expected_approx = [
            (key, pytest.approx(vector, abs=1e-4)) for key, vector in expected
        ]
        assert collect_sorted(getattr(second_model, side)) == expected_approx


def test_fit_rejects_rating_outside_float32_range(spark, tmp_path):
    data_dir = append_table_files(
        tmp_path, ratings=[*LOW_RANK_RATINGS[:25], (1, 1, 1e39, 1)]
    )
    with pytest.raises(SparkRuntimeException, match="1.0E39 is beyond the range"):
        training.fit_als(spark, data_dir)


@pytest.mark.parametrize(
    "wrong", [{"max_iter": 0}, {"rank": 0}, {"reg_param": 0}, {"alpha": -1}]
)
def test_invalid_als_settings_are_rejected(wrong):
    with pytest.raises(ValueError, match="must be positive"):
        AlsSettings(**wrong)


@pytest.mark.parametrize("nonnegative", [True, False])
def test_als_recovers_low_rank_matrix_regardless_of_partitioning(
    spark, tmp_path, nonnegative
):
    train, test = split(
        read_valid_ratings(
            spark, append_table_files(tmp_path, ratings=LOW_RANK_RATINGS)
        )
    )
    settings = AlsSettings(rank=4, reg_param=0.01, nonnegative=nonnegative)
    model = fit_als(train, settings)
    renamed_df = train.repartition(7).toDF("who", "what", "n", "ts")
    refit_model = fit_als(
        renamed_df, settings, user_col="who", movie_col="what", rating_col="n"
    )
    assert prediction_error(predict(model, test)).first().rmse < 0.1
    factors, refit_factors = (
        np.array([row[1] for row in collect_sorted(fit.users)])
        for fit in (model, refit_model)
    )
    assert factors.shape == (120, 4) and (factors.min() >= 0) == nonnegative
    np.testing.assert_allclose(factors, refit_factors, atol=1e-4)


def test_bias_baseline_matches_ten_reference_iterations(spark, odd_dir, as_if_large):
    ratings = brute_force.usable(odd_dir)
    mean = np.mean([row[2] for row in ratings])
    counts = counts_by_side(ratings)
    biases = defaultdict(float)
    for side in ("movie", "user") * 10:
        residuals = defaultdict(float)
        for user, movie, rating, _ in ratings:
            key, other_key = (("user", user), ("movie", movie))[
                :: 1 if side == "user" else -1
            ]
            residuals[key] += rating - mean - biases[other_key]
        biases |= {key: total / (counts[key] + 10) for key, total in residuals.items()}
    rows = collect_sorted(training.fit_bias_baseline(spark, odd_dir))
    assert [row[:3] for row in rows] == sorted((*key, n) for key, n in counts.items())
    expected = [mean + biases[row[:2]] for row in rows]
    assert [row[3] for row in rows] == pytest.approx(expected, rel=1e-12)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    "side, job", [(0, training.fold_in_users), (1, training.fold_in_movies)]
)
def test_fold_in_matches_least_squares_solution(spark, odd_dir, side, job):
    stored_factors = brute_force.load_vectors(odd_dir)
    known = stored_factors[side]
    fixed = stored_factors[1 - side]
    ratings = [
        r
        for r in brute_force.usable(odd_dir)
        if r[side] not in known and r[1 - side] in fixed
    ]
    expected = []
    for key, vector in sorted(brute_force.solve_side(ratings, side, fixed).items()):
        residuals = [
            r[2] - vector @ fixed[r[1 - side]] for r in ratings if r[side] == key
        ]
        loss = np.square(residuals).sum() + 0.1 * len(residuals) * vector @ vector
        expected += [
            (key, dim, x, len(residuals), loss) for dim, x in enumerate(vector, start=1)
        ]
    assert expected
    assert collect_sorted(job(spark, odd_dir)) == [
        pytest.approx(row, abs=1e-7) for row in expected
    ]


@pytest.mark.usefixtures("as_if_large")
def test_continued_training_matches_reference_after_restart(
    spark, odd_dir, tmp_path, monkeypatch
):
    users, movies = brute_force.load_vectors(odd_dir)
    ratings = [
        row
        for row in brute_force.usable(odd_dir)
        if row[0] in users and row[1] in movies
    ]
    expected = []
    for iteration in range(6):
        if iteration:
            movies |= brute_force.solve_side(ratings, 1, users)
            users |= brute_force.solve_side(ratings, 0, movies)
        rmse = brute_force.rmse(
            users[u] @ movies[m] - rating for u, m, rating, _ in ratings
        )
        expected.append(
            (iteration, len(ratings), brute_force.loss(ratings, users, movies), rmse)
        )

    # Fail after the third iteration writes its vectors but before it records its loss.
    loss_calls = fail_at_call(monkeypatch, continuation, "_total_loss", 4)
    with pytest.raises(Stop):
        training.continue_training(spark, odd_dir, tmp_path)
    progress = training.continue_training(spark, odd_dir, tmp_path)
    assert len(loss_calls) == 7
    assert collect_sorted(progress) == [pytest.approx(row) for row in expected]

    final_model = ModelRegistry(spark, f"{tmp_path}/model").load()
    for factors_df, vectors in (
        (final_model.users, users),
        (final_model.movies, movies),
    ):
        keys, features = zip(*collect_sorted(factors_df))
        assert list(keys) == sorted(vectors)
        np.testing.assert_allclose(features, [vectors[key] for key in keys], atol=1e-5)


def test_saved_model_scores_test_set(spark, medium_dir, tmp_path):
    train, test = brute_force.split(brute_force.usable(medium_dir))
    rows = collect_sorted(training.score_with_saved_model(spark, medium_dir, tmp_path))
    assert Counter(row[:4] for row in rows) == Counter(
        brute_force.filter_scorable(train, test)
    )

    users, movies = load_saved_vectors(spark, tmp_path)
    assert (set(users), set(movies)) == (
        {row[0] for row in train},
        {row[1] for row in train},
    )
    np.testing.assert_allclose(
        [row[4] for row in rows], [users[r[0]] @ movies[r[1]] for r in rows]
    )
    rmse = brute_force.rmse(row[4] - row[2] for row in rows)
    assert rmse < 0.85 * brute_force.baseline_rmse(train, test)


@pytest.mark.parametrize("stored_score, promoted", [(3.0, False), (1.0, True)])
def test_retrained_model_is_promoted_only_if_better(
    spark, tmp_path, monkeypatch, stored_score, promoted
):
    lines = [
        "1::1::3::9",
        "1::1::3::9",
        "2::2::3::9",
        "1::2::5::9",
        "50::1::3::9",
        "bad",
    ]
    data_dir = append_table_files(
        tmp_path / "data",
        ratings=[
            (user, movie, 3.0, 1)
            for user in range(8)
            for movie in range(8)
            if user != movie
        ],
        rating_lines=[(1, line_number, text) for line_number, text in enumerate(lines)],
        user_factors=[(user, [stored_score, 0.0]) for user in (1, 2, 50)],
        movie_factors=[(movie, [1.0, 0.0]) for movie in (1, 2)],
    )
    registry = ModelRegistry(spark, f"{tmp_path}/model")
    fail_at_call(monkeypatch, training, "compare_models", 1)
    with pytest.raises(Stop):
        training.retrain_and_promote(spark, data_dir, tmp_path)
    assert (registry.versions(), registry.current_version()) == ([0, 1], 0)

    result = training.retrain_and_promote(spark, data_dir, tmp_path).first()
    assert result == pytest.approx((3, 3 - stored_score, 0.1, promoted), abs=0.08)
    assert registry.current_version() == (2 if promoted else 0)


@pytest.mark.parametrize(
    "job, expected",
    [
        (training.fit_als, []),
        (training.fit_als_implicit, []),
        (training.fit_bias_baseline, []),
        (training.fold_in_users, []),
        (training.score_with_saved_model, []),
        (training.retrain_and_promote, [(0, None, None, False)]),
        (
            training.continue_training,
            [(iteration, 0, 0.0, None) for iteration in range(6)],
        ),
    ],
)
def test_training_jobs_handle_empty_tables(spark, empty_dir, job, expected):
    assert collect_sorted(job(spark, empty_dir)) == expected


@pytest.mark.usefixtures("as_if_large")
def test_als_sweep_with_many_users_avoids_joining_factors_to_each_rating(
    spark, tmp_path, monkeypatch
):
    rows = (
        LARGE_AUDIENCE
        + [(LARGE_ID, n % 7, 4.1, 1) for n in range(60)]
        + [(-1, 99, 2.0, 1)]
    )
    users = {LARGE_ID + n: np.array([1.0, n % 3, n % 5]) for n in range(390)}
    data_dir = append_table_files(
        tmp_path, ratings=rows, user_factors=[(u, [*x]) for u, x in users.items()]
    )
    movies = brute_force.solve_side([row for row in rows if row[0] in users], 1, users)
    matched_ratings = [row for row in rows if row[1] in movies]
    users = brute_force.solve_side(matched_ratings, 0, movies)

    fail_at_call(monkeypatch, sweeps.PartitionedRatings, "aggregate", 1)
    with sweeps.pinned(read_valid_ratings(spark, data_dir)) as partitioned_ratings:
        initial_factors = read_table(spark, data_dir, "user_factors")
        result = sweeps.als_sweep(
            partitioned_ratings, initial_factors, 3, lambda _, df: materialize(df)
        )
    for factors_df, vectors in ((result.users, users), (result.movies, movies)):
        expected = [
            (key, pytest.approx(x, abs=1e-8)) for key, x in sorted(vectors.items())
        ]
        assert [row[:2] for row in collect_sorted(factors_df)] == expected
    loss = brute_force.loss(matched_ratings, users, movies)
    assert continuation._total_loss(result.users)["loss"] == pytest.approx(loss)
