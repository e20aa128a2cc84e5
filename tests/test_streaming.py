"""Tests that streaming output is independent of micro-batch boundaries and restarts."""

from collections import Counter

import pytest
from pyspark import Broadcast
from pyspark.errors import StreamingQueryException

from tastegrid.operators.als import AlsSettings
from tastegrid.runtime import limits
from tastegrid.sources.versioned import VersionedTable
from tastegrid.streaming import (
    aggregates,
    ingest,
    results_sql,
    retraining,
    runner,
    serving,
)
from tests import brute_force
from tests.odd_tables import EDGE_CASE_TABLES
from tests.support import (
    LOW_RANK_RATINGS,
    LARGE_ID,
    Stop,
    assert_matches_sql,
    backdate_last_file,
    append_table_files,
    collect_sorted,
    load_saved_vectors,
    fail_at_call,
    read_output,
)


@pytest.fixture
def run_with_stops(spark, tmp_path, configure, monkeypatch):
    """Run a job over four input files with late and duplicate data, injecting two failures.

    The second batch fails after its first write and the third after its last write, both before
    Spark commits the batch. The fourth file arrives backdated by a year.
    """
    configure({limits.BATCH_BYTES_PER_CORE.key: 1})
    original_write = VersionedTable._write
    original_start_stream = runner.start_stream

    def fail_during_second_batch(table, kind, version, *args):
        result = original_write(table, kind, version, *args)
        if version == 1:
            raise Stop
        return result

    def fail_after_third_batch(stream_df, write_batch, *args):
        def write_then_fail(batch_df, batch_id):
            write_batch(batch_df, batch_id)
            if batch_id == 2:
                raise Stop

        return original_start_stream(stream_df, write_then_fail, *args)

    def run(job, table: str):
        other_tables = {
            name: rows for name, rows in EDGE_CASE_TABLES.items() if name != table
        }
        data_dir = append_table_files(tmp_path / "data", **other_tables)
        for part in range(3):
            append_table_files(data_dir, **{table: EDGE_CASE_TABLES[table][part::4]})
        for fault in (
            (VersionedTable, "_write", fail_during_second_batch),
            (runner, "start_stream", fail_after_third_batch),
        ):
            with monkeypatch.context() as patch:
                patch.setattr(*fault)
                with pytest.raises(StreamingQueryException, match="Stop"):
                    job(spark, data_dir, tmp_path)
        append_table_files(data_dir, **{table: EDGE_CASE_TABLES[table][3::4]})
        backdate_last_file(data_dir, table)
        job(spark, data_dir, tmp_path)
        return job(spark, data_dir, tmp_path)

    return run


@pytest.mark.parametrize(
    "job, table, sql",
    [
        (aggregates.stream_latest_ratings, "ratings", results_sql.LATEST_RATINGS),
        (aggregates.stream_daily_rmse, "ratings", results_sql.DAILY_ERRORS),
        (aggregates.stream_access_counts, "movie_accesses", results_sql.ACCESS_COUNTS),
        (
            aggregates.stream_trending_movies,
            "movie_accesses",
            results_sql.WEEKLY_CHARTS,
        ),
        (serving.stream_serve_requests, "user_requests", results_sql.SERVED_REQUESTS),
    ],
    ids=["latest", "daily", "counts", "trending", "requests"],
)
def test_streaming_output_matches_batch_result(
    run_with_stops, odd_dir, job, table, sql
):
    assert_matches_sql(run_with_stops(job, table), sql, odd_dir)


def test_each_line_is_written_to_exactly_one_table(
    spark, run_with_stops, odd_dir, tmp_path
):
    valid_df = run_with_stops(ingest.stream_ingest_rating_lines, "rating_lines")
    assert_matches_sql(valid_df, results_sql.INCOMING_RATINGS, odd_dir)
    rejected_df = read_output(spark, tmp_path, "bad_rating_lines")
    line_keys = [
        row[:2] for row in collect_sorted(valid_df) + collect_sorted(rejected_df)
    ]
    assert sorted(line_keys) == sorted(
        row[:2] for row in EDGE_CASE_TABLES["rating_lines"]
    )


def test_each_archive_is_ingested_exactly_once(
    spark, run_with_stops, odd_dir, tmp_path
):
    ingest_log = run_with_stops(ingest.stream_ingest_archives, "dataset_archives")
    assert collect_sorted(ingest_log) == collect_sorted(
        ingest.stream_ingest_archives(spark, odd_dir)
    )
    for column, tables in {
        "n_ratings": ["ratings"],
        "n_movies": ["movies"],
        "n_bad_lines": ["bad_rating_lines", "bad_movie_lines"],
        "is_damaged": ["damaged_archives"],
    }.items():
        rows = [
            row
            for name in tables
            for row in read_output(spark, tmp_path, name).collect()
        ]
        loaded_counts = Counter(row.archive_id for row in rows)
        assert loaded_counts == Counter(
            {row.archive_id: row[column] for row in ingest_log.collect()}
        )


def test_new_user_recommendations_use_full_rating_history(run_with_stops, odd_dir):
    rows = collect_sorted(
        run_with_stops(serving.stream_new_user_recommendations, "ratings")
    )
    known_users, movies = brute_force.load_vectors(odd_dir)
    ratings = [
        row
        for row in brute_force.usable(odd_dir)
        if row[0] not in known_users and row[1] in movies
    ]
    vectors = brute_force.solve_side(ratings, 0, movies)
    counts = Counter(row[0] for row in ratings)
    assert [(user, position, score, n) for user, position, _, score, n in rows] == [
        (user, position, pytest.approx(score), counts[user])
        for user in sorted(vectors)
        for position, (_, score) in enumerate(
            brute_force.top_k(vectors[user], movies, 20), 1
        )
    ]
    assert len({(row[0], row[2]) for row in rows}) == len(rows)
    assert [row[3] for row in rows] == pytest.approx(
        [vectors[r[0]] @ movies[r[2]] for r in rows]
    )


@pytest.fixture
def live_dir(tmp_path):
    """Create a data directory with ratings from the first half of the users."""
    movies = [(movie, f"Movie {movie}", "Farce") for movie in range(80)]
    ratings = LOW_RANK_RATINGS[:4800]
    return append_table_files(
        tmp_path / "data", ratings=ratings, movies=movies, user_requests=[]
    )


EARLY_USER = LARGE_ID + 14
LATE_USER = LARGE_ID + 119


def test_serving_continues_during_retraining(spark, live_dir, tmp_path, monkeypatch):
    recommender = retraining.LiveRecommender(
        spark, live_dir, str(tmp_path), AlsSettings(3, 4), k=3
    )
    with pytest.raises(RuntimeError, match="first model"):
        recommender.start_serving()
    recommender.retrain()
    original_fit = retraining.fit_and_save
    destroy_calls = fail_at_call(monkeypatch, Broadcast, "destroy", None)

    def serve_requests_then_fit(*args, **kwargs):
        requests = [(1, EARLY_USER, None), (2, LATE_USER, None), (4, None, None)]
        append_table_files(live_dir, user_requests=requests)
        serving_query.processAllAvailable()
        return original_fit(*args, **kwargs)

    monkeypatch.setattr(retraining, "fit_and_save", serve_requests_then_fit)
    serving_query = recommender.start_serving("100 milliseconds")
    try:
        append_table_files(live_dir, ratings=LOW_RANK_RATINGS[4800:])
        recommender.retrain()
        append_table_files(
            live_dir, user_requests=[(1, EARLY_USER, None), (3, LATE_USER, None)]
        )
        serving_query.processAllAvailable()
    finally:
        serving_query.stop()
    assert len(destroy_calls) == 1
    assert collect_sorted(recommender.unserved.read()) == [
        (2, LATE_USER, 0),
        (4, None, 0),
    ]

    expected = []
    for request_id, user, version in ((1, EARLY_USER, 0), (3, LATE_USER, 1)):
        users, movies = load_saved_vectors(spark, tmp_path, version)
        expected += [
            (
                request_id,
                position,
                user,
                movie,
                pytest.approx(score),
                f"Movie {movie}",
                version,
            )
            for position, (movie, score) in enumerate(
                brute_force.top_k(users[user], movies, 3), 1
            )
        ]
    assert collect_sorted(recommender.answers.read()) == expected


def test_live_job_resumes_and_retrains_once_per_backlog(
    spark, live_dir, tmp_path, configure
):
    configure({limits.BATCH_BYTES_PER_CORE.key: 1})
    append_table_files(live_dir, user_requests=[(1, EARLY_USER, None)])
    retraining.stream_retrain_and_serve(spark, live_dir, tmp_path, k=1)
    for part in range(3):
        append_table_files(live_dir, ratings=LOW_RANK_RATINGS[4800 + part :: 3])
    backdate_last_file(live_dir, "ratings")
    retraining.stream_retrain_and_serve(spark, live_dir, tmp_path, k=1)
    append_table_files(
        live_dir, user_requests=[(1, EARLY_USER, None), (2, LATE_USER, None)]
    )
    backdate_last_file(live_dir, "user_requests")
    responses = retraining.stream_retrain_and_serve(spark, live_dir, tmp_path, k=1)
    assert collect_sorted(responses.select("request_id", "model_version")) == [
        (1, 0),
        (2, 1),
    ]
    assert collect_sorted(read_output(spark, tmp_path, "history")) == LOW_RANK_RATINGS


def test_requests_stay_pending_without_training_data(spark, tmp_path):
    invalid_ratings = [(None, 1, 3.0, 1)]
    requests = [(1, 5, None)]
    data_dir = append_table_files(
        tmp_path / "data", ratings=invalid_ratings, movies=[], user_requests=requests
    )
    assert (
        collect_sorted(retraining.stream_retrain_and_serve(spark, data_dir, tmp_path))
        == []
    )
    assert (
        not (tmp_path / "model").exists()
        and not (tmp_path / "serving_checkpoint").exists()
    )
