"""Tests that the approximate jobs stay within their error bounds of the exact results."""

from collections import defaultdict

import numpy as np
import pytest
from tastegrid.operators import segments
from tastegrid.operators.evaluation import error_quantiles
from tastegrid.plans import evaluation, preparation, serving
from tastegrid.runtime.staging import create_small_df
from tastegrid.sources.tables import SCHEMAS, read_table
from tests import brute_force
from tests.support import collect_sorted

parametrize_data_dirs = pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])


def make_vector_df(spark, table_name: str, vectors: brute_force.Vectors):
    return create_small_df(
        spark, [(key, x.tolist()) for key, x in vectors.items()], SCHEMAS[table_name]
    )


def random_vectors(count: int, seed: int) -> brute_force.Vectors:
    """Generate unclustered random vectors, the hard case for approximate search."""
    matrix = np.random.default_rng(seed).random((count, 10), dtype=np.float32) ** 2
    return dict(enumerate(matrix.astype(float)))


def check_and_compute_recall(
    result_df, queries, candidates, k: int, *, among_others: bool = False
) -> float:
    """Check that every top-k list is complete, sorted and correctly scored; return mean recall."""
    matches_by_query = defaultdict(list)
    for key, *entry in zip(
        *result_df.toArrow().sort_by("position").to_pydict().values()
    ):
        matches_by_query[key].append(entry)
    assert set(matches_by_query) == set(queries)
    index_by_id = {key: index for index, key in enumerate(candidates)}
    matrix = np.array(list(candidates.values()))
    recalls = []
    for key, entries in matches_by_query.items():
        scores = matrix @ queries[key]
        if among_others:
            scores[index_by_id[key]] = -np.inf
        positions, ids, actual_scores = zip(*entries)
        assert positions == tuple(range(1, k + 1)) and len(set(ids)) == k
        assert entries == sorted(entries, key=lambda entry: (-entry[2], entry[1]))
        assert (
            np.abs(
                scores[[index_by_id[match_id] for match_id in ids]] - actual_scores
            ).max()
            < 1e-9
        )
        recalls.append(
            np.mean(np.array(actual_scores) >= np.partition(scores, -k)[-k] - 1e-9)
        )
    return float(np.mean(recalls))


def neighbour_recall(result_df, vectors: brute_force.Vectors) -> float:
    unit_vectors = {key: x / np.linalg.norm(x) for key, x in vectors.items() if x.any()}
    return check_and_compute_recall(
        result_df, unit_vectors, unit_vectors, 10, among_others=True
    )


@parametrize_data_dirs
def test_similar_users_are_exact_for_small_inputs(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    users, _ = brute_force.load_vectors(data_dir)
    assert neighbour_recall(serving.similar_users_approx(spark, data_dir), users) == 1


def test_similar_users_have_high_recall_when_probing_a_subset_of_cells(
    spark, medium_dir
):
    users, _ = brute_force.load_vectors(medium_dir)
    assert (
        0.95
        < neighbour_recall(serving.similar_users_approx(spark, medium_dir), users)
        < 1
    )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_approximate_recommendations_have_high_recall(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    recommendations_df = serving.recommend_all_users_approx(spark, data_dir)
    assert (
        check_and_compute_recall(
            recommendations_df, *brute_force.load_vectors(data_dir), 20
        )
        > 0.95
    )


def check_segments(result_df, users: brute_force.Vectors, n_segments: int) -> float:
    """Validate a segmentation and return the ratio of within-cluster to total sum of squares."""
    ids, labels, distances = map(np.array, zip(*collect_sorted(result_df)))
    assert ids.tolist() == sorted(users) and set(labels) == set(range(n_segments))
    points = np.array([users[key] for key in ids])
    assert len(set(zip(map(tuple, points), labels))) == len(set(map(tuple, points)))
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in range(n_segments)]
    )
    centroid_distances = np.linalg.norm(points[:, None] - centroids, axis=2)
    np.testing.assert_allclose(
        distances, centroid_distances[np.arange(len(ids)), labels], atol=1e-9
    )
    assert np.mean(distances <= centroid_distances.min(axis=1) + 1e-9) >= 0.9
    return np.square(distances).sum() / np.square(points - points.mean(axis=0)).sum()


def test_segments_are_compact_and_independent_of_partitioning(spark, medium_dir):
    result_df = serving.user_segments(spark, medium_dir)
    assert check_segments(result_df, brute_force.load_vectors(medium_dir)[0], 8) < 0.6
    repartitioned_df = read_table(spark, medium_dir, "user_factors").repartition(5)
    rerun_df = segments.segment_users(repartitioned_df)
    assert collect_sorted(rerun_df.drop("distance")) == collect_sorted(
        result_df.drop("distance")
    )


@pytest.mark.parametrize("distinct", [3, 8])
def test_no_segment_is_empty_given_enough_distinct_vectors(
    spark, monkeypatch, distinct
):
    monkeypatch.setattr(segments, "_k_means", lambda *_: [[99.0, 99.0], [0.0, 0.0]])
    users = {key: np.array([max(key, 0), 0.0]) for key in range(-50, distinct)}
    result_df = segments.segment_users(make_vector_df(spark, "user_factors", users))
    assert check_segments(result_df, users, distinct) == 0


@parametrize_data_dirs
def test_movie_reach_is_exact_at_low_cardinality(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    audiences = defaultdict(set)
    for _, user, movie, timestamp in brute_force.read_table_rows(
        data_dir, "movie_accesses"
    ):
        if None not in (user, movie):
            for period in ["all", f"{timestamp:%Y-%m}"] if timestamp else ["all"]:
                audiences[movie, period].add(user)
    expected = sorted((*key, len(users)) for key, users in audiences.items())
    assert collect_sorted(preparation.movie_reach_approx(spark, data_dir)) == expected


def check_quantiles(result_df, errors: dict[int, list[float]]) -> None:
    rows = collect_sorted(result_df)
    assert [row[:2] for row in rows] == sorted(
        (movie, len(errors[movie])) for movie in errors
    )
    for movie, n, *estimates in rows:
        assert estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = 1 + np.flatnonzero(np.sort(errors[movie]) == estimate)
            assert np.abs(ranks - quantile * n).min() <= 0.005 * n + 1


@parametrize_data_dirs
def test_error_quantiles_are_observed_values_within_rank_tolerance(
    spark, request, tables
):
    data_dir = request.getfixturevalue(tables)
    errors = defaultdict(list)
    users, movies = brute_force.load_vectors(data_dir)
    for user, movie, rating, _ in brute_force.usable(data_dir):
        if user in users and movie in movies:
            errors[movie].append(abs(users[user] @ movies[movie] - rating))
    check_quantiles(evaluation.error_quantiles_approx(spark, data_dir), errors)


def test_error_quantiles_are_accurate_across_group_sizes_and_partitions(spark):
    rng = np.random.default_rng(6)
    errors = {
        n: rng.exponential(size=n).tolist() for n in [*range(1, 400), 1500, 60_000]
    }
    rows = [
        (movie, error, 0.0)
        for movie, movie_errors in errors.items()
        for error in movie_errors
    ]
    predictions_df = create_small_df(
        spark, rows, "movie_id bigint, prediction double, rating double"
    )
    check_quantiles(error_quantiles(predictions_df.repartition(24)), errors)


@pytest.mark.parametrize(
    "job",
    [
        serving.recommend_all_users_approx,
        serving.similar_users_approx,
        serving.user_segments,
        preparation.movie_reach_approx,
        evaluation.error_quantiles_approx,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, job):
    assert collect_sorted(job(spark, empty_dir)) == []
