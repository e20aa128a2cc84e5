"""Tests for hyperparameter tuning and model selection."""

import calendar
import itertools
import threading
from collections import defaultdict

import pytest

from tastegrid.operators import user_blocks
from tastegrid.operators.als import AlsTrainer
from tastegrid.plans import training
from tests import brute_force
from tests.support import (
    collect_sorted,
    load_saved_vectors,
    fail_at_call,
    read_output,
)


def test_training_job_tunes_refits_and_evaluates(
    spark, medium_dir, tmp_path, monkeypatch
):
    train, test = brute_force.split(brute_force.usable(medium_dir))
    scorable = brute_force.filter_scorable(train, test)
    summary = training.train_and_evaluate(spark, medium_dir, tmp_path).first()
    users, movies = load_saved_vectors(spark, tmp_path)
    rmse = brute_force.rmse(
        users[u] @ movies[m] - rating for u, m, rating, _ in scorable
    )
    baseline_rmse = brute_force.baseline_rmse(train, test)
    assert summary[4:] == pytest.approx(
        (len(train), len(test), len(scorable), rmse, baseline_rmse)
    )
    assert rmse < 0.85 * baseline_rmse

    # All 45 trials are already recorded, so the report job must not fit any models.
    fail_at_call(monkeypatch, AlsTrainer, "fit", 1)
    report = training.tuning_report(spark, medium_dir, tmp_path).collect()
    assert report == collect_sorted(read_output(spark, tmp_path, "tuning_report"))
    param_grid = itertools.product(
        (5, 10, 15), (10, 15, 20), (0.01, 0.05, 0.1, 0.5, 1.0)
    )
    assert [row[:4] for row in report] == [
        (n, *params) for n, params in enumerate(param_grid, start=1)
    ]
    assert len({row.n_scored for row in report}) == 1
    assert 0.15 < report[0].n_scored / len(train) < 0.2
    (best,) = [row for row in report if row.is_best]
    assert best == min(report, key=lambda row: row.rmse)
    assert summary[:4] == (best.max_iter, best.rank, best.reg_param, best.rmse)
    assert all(
        high_reg.rmse > low_reg.rmse
        for low_reg, high_reg in zip(report[2::5], report[4::5])
    )


def assert_holdout(
    row, train: list[tuple], test: list[tuple], max_rmse_ratio: float
) -> None:
    assert (row.n_test, row.n_scored) == (
        len(test),
        len(brute_force.filter_scorable(train, test)),
    )
    assert row.baseline_rmse == pytest.approx(brute_force.baseline_rmse(train, test))
    # The lower bound detects data leakage: training on the test rows would give an RMSE near 0.45.
    assert 0.6 < row.rmse < max_rmse_ratio * row.baseline_rmse


def test_cross_validation_holds_out_each_fold(spark, medium_dir):
    folds = [
        (brute_force.pair_hash(*row[:2]) % 5, row)
        for row in brute_force.usable(medium_dir)
    ]
    report = training.cross_validate_als(spark, medium_dir).collect()
    assert [row.fold for row in report] == [0, 1, 2, 3, 4]
    for row in report:
        train = [rating for fold, rating in folds if fold != row.fold]
        assert_holdout(
            row, train, [rating for fold, rating in folds if fold == row.fold], 0.85
        )


def test_backtest_trains_only_on_ratings_before_each_quarter(spark, medium_dir):
    ratings = [row for row in brute_force.usable(medium_dir) if row[3] is not None]
    report = training.backtest_by_quarter(spark, medium_dir).collect()
    assert [str(row.quarter_start) for row in report] == [
        f"2023-{m:02}-01" for m in (1, 4, 7, 10)
    ]
    quarter_starts = [calendar.timegm(row.quarter_start.timetuple()) for row in report]
    for row, start, end in zip(
        report, quarter_starts, [*quarter_starts[1:], 1_704_067_200]
    ):
        train = [rating for rating in ratings if rating[3] < start]
        assert row.n_train == len(train)
        assert_holdout(
            row, train, [rating for rating in ratings if start <= rating[3] < end], 0.95
        )


def reference_recall(
    train: list[tuple], held_out: list[tuple], users: dict, movies: dict
) -> tuple:
    relevant = brute_force.filter_scorable(train, held_out)
    seen = defaultdict(set)
    for user, movie, _ in train:
        seen[user].add(movie)
    eval_users = {row[0] for row in relevant}
    recommendations = {
        user: dict(brute_force.top_k(users[user], movies, 20, seen[user]))
        for user in eval_users
    }
    return len(relevant), pytest.approx(
        sum(m in recommendations[u] for u, m, _ in relevant) / len(relevant)
    )


def test_alpha_is_chosen_by_recall_on_held_out_accesses(spark, medium_dir, monkeypatch):
    factors_by_alpha = {}
    original_fit = AlsTrainer.fit

    def fit_and_record(trainer, settings, where):
        model = original_fit(trainer, settings, where)
        model_with_ids = trainer.with_ids(model)
        factor_tables = model_with_ids.users.collect(), model_with_ids.movies.collect()
        factors_by_alpha[settings.alpha] = [
            brute_force.to_vectors(rows) for rows in factor_tables
        ]
        return model

    monkeypatch.setattr(AlsTrainer, "fit", fit_and_record)
    report = training.tune_implicit_alpha(spark, medium_dir).collect()

    (best,) = [row for row in report if row.is_best]
    splits = brute_force.split(brute_force.access_counts(medium_dir))
    n_pairs, recall = reference_recall(*splits, *factors_by_alpha[best.alpha])
    assert [(row.alpha, row.n_pairs) for row in report] == [
        (a, n_pairs) for a in (1, 10, 100)
    ]
    assert recall == best.recall == max(row.recall for row in report) > 0.15


def test_metrics_are_null_for_empty_input(spark, empty_dir):
    folds = collect_sorted(training.cross_validate_als(spark, empty_dir))
    assert folds == [(fold, 0, 0, None, None) for fold in range(5)]
    alphas = collect_sorted(training.tune_implicit_alpha(spark, empty_dir))
    assert alphas == [(1, 0, None, True), (10, 0, None, False), (100, 0, None, False)]
    summary = collect_sorted(training.train_and_evaluate(spark, empty_dir))
    assert summary == [(5, 10, 0.01, None, 0, 0, 0, None, None)]
