"""Tests for serving job ordering, reruns and output tables."""

import math

import pytest

from tastegrid.operators.evaluation import prediction_error
from tastegrid.operators.prediction import predict
from tastegrid.plans import loading, serving
from tastegrid.sources.models import load_model
from tastegrid.sources.tables import read_table
from tests.support import append_table_files, collect_sorted, read_output


@pytest.fixture
def tiny_dir(tmp_path):
    """Create a dataset small enough to check by hand.

    User 3 and movie 40 have no factors (cold start); movie 30 is missing from the catalog.
    """
    return append_table_files(
        tmp_path / "data",
        user_factors=[(1, [1, 0]), (2, [0.5, 2])],
        movie_factors=[(10, [4, 1]), (20, [2, 2]), (30, [4, 0])],
        movies=[(10, "Ten", "Farce"), (20, "Twenty", None)],
        ratings=[
            (1, 10, 5),
            (1, 20, 2),
            (2, 20, 3),
            (2, 30, 4),
            (3, 10, 1),
            (1, 40, 1),
        ],
        user_requests=[
            (request_id, user, None) for request_id, user in enumerate([1, 1, 2, 3])
        ],
    )


@pytest.mark.parametrize(
    "cold_start, n_ratings", [("drop", 4), ("null", 6), ("nan", 6)]
)
def test_rmse_excludes_cold_start_rows(spark, tiny_dir, cold_start, n_ratings):
    ratings_df = read_table(spark, tiny_dir, "ratings")
    predictions_df = predict(
        load_model(spark, tiny_dir), ratings_df, cold_start=cold_start
    )
    assert prediction_error(predictions_df).first() == (
        n_ratings,
        4,
        math.sqrt((1 + 0 + 4 + 4) / 4),
    )


def test_report_is_sorted_by_score_and_preserves_rank_gaps(spark, tiny_dir):
    assert serving.recommendation_report(spark, tiny_dir).collect() == [
        (2, 1, 20, 5.0, "Twenty", None),
        (1, 1, 10, 4.0, "Ten", "Farce"),
        (2, 2, 10, 4.0, "Ten", "Farce"),
        (1, 3, 20, 2.0, "Twenty", None),
    ]


def test_rerun_overwrites_serving_table(spark, tiny_dir, tmp_path):
    serving.recommend_all_users(spark, tiny_dir, tmp_path)
    serving.recommend_all_users(spark, tiny_dir, tmp_path, k=2)
    assert collect_sorted(read_output(spark, tmp_path, "recommendations")) == [
        (1, [(10, 4.0), (30, 4.0)]),
        (2, [(20, 5.0), (10, 4.0)]),
    ]


def test_refresh_writes_only_affected_users(spark, tiny_dir, tmp_path):
    lines = [(1, 1, "3::20::1::1"), (1, 2, "1::30::1::1")]
    append_table_files(tiny_dir, user_factors=[(3, [0, 1])], rating_lines=lines)
    for _ in range(2):
        refreshed_df = serving.refresh_unseen_lists(spark, tiny_dir, tmp_path)
        assert collect_sorted(refreshed_df) == [(3, 1, 30, 0.0, 2)]
        output_df = read_output(spark, tmp_path, "unseen_lists")
        assert collect_sorted(output_df) == [
            (1, None),
            (2, [(10, 4.0)]),
            (3, [(30, 0.0)]),
        ]
    changes_df = spark.read.parquet(f"{tmp_path}/unseen_lists/*-changes-*")
    assert {row.user_id for row in changes_df.collect()} == {1, 3}


@pytest.mark.parametrize(
    "job, table, quarantine, parser",
    [
        (
            loading.upsert_ratings,
            "ratings",
            "bad_rating_lines",
            loading.parse_rating_lines,
        ),
        (loading.upsert_movies, "movies", "bad_movie_lines", loading.parse_movie_lines),
    ],
)
def test_upsert_is_idempotent(spark, odd_dir, tmp_path, job, table, quarantine, parser):
    merged = collect_sorted(job(spark, odd_dir, tmp_path).drop("outcome"))
    assert collect_sorted(read_output(spark, tmp_path, table)) == merged
    rerun_df = job(spark, odd_dir, tmp_path)
    assert rerun_df.filter("outcome = 'inserted'").count() == 0
    assert spark.read.parquet(f"{tmp_path}/{table}/0000000002-changes-*").count() == 0
    assert (
        collect_sorted(read_output(spark, tmp_path, table))
        == collect_sorted(rerun_df.drop("outcome"))
        == merged
    )
    malformed_df = (
        parser(spark, odd_dir).filter("NOT is_good").select("file_id", "line_no")
    )
    assert collect_sorted(
        read_output(spark, tmp_path, quarantine).drop("line_text")
    ) == collect_sorted(malformed_df)
