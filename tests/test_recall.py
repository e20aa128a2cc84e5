"""Tests for the recall metric used to compare implicit feedback models."""

from tastegrid.operators.evaluation import RecallEvaluator
from tastegrid.runtime.staging import create_small_df
from tastegrid.sources.models import load_model
from tests.support import append_table_files, fail_at_call


def test_hits_are_counted_without_exploding_recommendations(
    spark, tmp_path, monkeypatch
):
    data_dir = append_table_files(
        tmp_path,
        user_factors=[(user, [1.0]) for user in (1, 2)],
        movie_factors=[(movie, [float(movie)]) for movie in range(1, 6)],
    )
    train_df, holdout_df = (
        create_small_df(spark, pairs, "user_id bigint, movie_id bigint")
        for pairs in (
            [(1, 5), (2, 1), (2, 2), (2, 3), (2, 4)],
            [(1, 3), (1, 2), (2, 5), (9, 5)],
        )
    )
    evaluator = RecallEvaluator(train_df, holdout_df, k=2)
    count_calls = fail_at_call(monkeypatch, type(train_df), "count", None)
    assert evaluator.of(load_model(spark, data_dir)) == (3, 2 / 3)
    assert (
        "Generate"
        not in count_calls[-1][0]._jdf.queryExecution().optimizedPlan().toString()
    )
