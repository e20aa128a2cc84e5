"""Tests for incremental model updates against reference merge and least-squares results."""

from collections import Counter

import numpy as np
import pytest

from tastegrid.plans import loading_sql
from tastegrid.plans.updating import ModelDeployment, update_between_trainings
from tastegrid.sources.models import ModelRegistry
from tastegrid.streaming.results_sql import INCOMING_RATINGS
from tests import brute_force
from tests.support import (
    Stop,
    connect_duckdb,
    collect_sorted,
    load_saved_vectors,
    fail_at_call,
    read_output,
)


def test_update_refits_affected_ids_and_deploys_atomically(
    spark, odd_dir, tmp_path, monkeypatch
):
    merged_ratings = [
        row[:4]
        for row in connect_duckdb(odd_dir).sql(loading_sql.MERGED_RATINGS).fetchall()
    ]
    affected_users = {
        row[2] for row in connect_duckdb(odd_dir).sql(INCOMING_RATINGS).fetchall()
    }
    users, old_movies = brute_force.load_vectors(odd_dir)
    new_movie_ratings = [
        row for row in merged_ratings if row[1] not in old_movies and row[0] in users
    ]
    movies = old_movies | brute_force.solve_side(new_movie_ratings, 1, users)
    user_ratings = [
        row for row in merged_ratings if row[0] in affected_users and row[1] in movies
    ]
    refit_users = brute_force.solve_side(user_ratings, 0, movies)
    counts = Counter(row[0] for row in user_ratings)

    # Fail at promotion, after all new vectors and recommendations have been written.
    fail_at_call(monkeypatch, ModelRegistry, "promote", 2)
    with pytest.raises(Stop):
        update_between_trainings(spark, odd_dir, tmp_path)
    deployment = ModelDeployment(spark, str(tmp_path))
    previous_rows = collect_sorted(deployment.lists())
    assert previous_rows == [
        (u, brute_force.top_k(users[u], old_movies, 20), None) for u in sorted(users)
    ]

    rows = collect_sorted(update_between_trainings(spark, odd_dir, tmp_path))
    assert [(user, position, score, n) for user, position, _, score, n in rows] == [
        (user, position, pytest.approx(score, abs=1e-4), counts[user])
        for user in sorted(refit_users)
        for position, (_, score) in enumerate(
            brute_force.top_k(refit_users[user], movies, 20), 1
        )
    ]
    assert all(
        abs(score - refit_users[u] @ movies[m]) < 1e-4 for u, _, m, score, _ in rows
    )
    for saved, expected in zip(
        load_saved_vectors(spark, tmp_path), (users | refit_users, movies)
    ):
        assert set(saved) == set(expected)
        np.testing.assert_allclose(
            list(saved.values()), [expected[k] for k in saved], atol=1e-5
        )
    unaffected_rows = [
        row for row in collect_sorted(deployment.lists()) if row[0] not in refit_users
    ]
    assert unaffected_rows == [
        row for row in previous_rows if row[0] not in refit_users
    ]
    assert Counter(collect_sorted(read_output(spark, tmp_path, "ratings"))) == Counter(
        merged_ratings
    )

    assert collect_sorted(update_between_trainings(spark, odd_dir, tmp_path)) == rows
    assert deployment.registry.versions() == [0, 1]


def test_empty_input_updates_no_users(spark, empty_dir):
    assert collect_sorted(update_between_trainings(spark, empty_dir)) == []
