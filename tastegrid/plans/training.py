"""Jobs for model training, hyperparameter tuning, fold-in and promotion."""

from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.model import FactorModel
from tastegrid.operators import als, least_squares, tuning
from tastegrid.operators.als import AlsSettings
from tastegrid.operators.continuation import resume_training
from tastegrid.operators.evaluation import (
    HOLDOUT_SCHEMA,
    RecallEvaluator,
    compare_models,
    holdout_error,
)
from tastegrid.operators.indexing import ids_by_side
from tastegrid.operators.prediction import predict
from tastegrid.operators.preparation import access_counts, is_training, split
from tastegrid.operators.sweeps import fit_biases
from tastegrid.operators.tuning import SearchOptions
from tastegrid.runtime.staging import materialize, create_small_df
from tastegrid.runtime.storage import resolve_output_dir, scratch_folder
from tastegrid.sources.models import ModelRegistry, load_model
from tastegrid.sources.tables import (
    read_incoming_ratings,
    read_table,
    read_valid_ratings,
)
from tastegrid.sources.versioned import overwrite_table


def fit_bias_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a baseline model of user and movie biases."""
    return fit_biases(read_valid_ratings(spark, data_dir))


def fit_als(
    spark: SparkSession,
    data_dir: str,
    *,
    rank: int = AlsSettings.rank,
    max_iter: int = AlsSettings.max_iter,
    reg_param: float = AlsSettings.reg_param,
    nonnegative: bool = AlsSettings.nonnegative,
    shard_ratings: int = AlsSettings.shard_ratings,
) -> DataFrame:
    """Fit ALS on all valid ratings and return user and movie factors, one row per element."""
    ratings = read_valid_ratings(spark, data_dir)
    settings = AlsSettings(
        max_iter, rank, reg_param, nonnegative, shard_ratings=shard_ratings
    )
    return _explode_model_factors(als.fit_als(ratings, settings), ratings, "n_ratings")


def fit_als_implicit(
    spark: SparkSession,
    data_dir: str,
    *,
    alpha: float = AlsSettings.alpha,
    shard_ratings: int = AlsSettings.shard_ratings,
) -> DataFrame:
    """Fit implicit-feedback ALS on access counts and return the factors, one row per element."""
    feedback = _load_implicit_feedback(spark, data_dir)
    settings = AlsSettings(implicit=True, alpha=alpha, shard_ratings=shard_ratings)
    return _explode_model_factors(als.fit_als(feedback, settings), feedback, "n_pairs")


def tuning_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    search: SearchOptions = SearchOptions(),
    keep_models: bool = False,
) -> DataFrame:
    """Run a grid search on the training set and report each candidate's validation error.

    Writes `tuning_report`. Progress is checkpointed in `search`, so a rerun skips completed fits.
    """
    output = resolve_output_dir(spark, output_dir)
    train, _ = search.train_and_test(read_valid_ratings(spark, data_dir))
    search_args = f"{output}/search", search.grid(), search.is_fit()
    result = tuning.search(train, *search_args, keep_models=keep_models, refit=False)
    return overwrite_table(result.report, f"{output}/tuning_report", ["candidate"])


def tune_als(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    search: SearchOptions = SearchOptions(train_share=1.0),
) -> DataFrame:
    """Run a grid search on all valid ratings and refit the best model for serving.

    By default no test set is held out. Writes `tuning_report` and the `model` registry, and
    returns one row per element of the refitted factor vectors.
    """
    train, _ = search.train_and_test(read_valid_ratings(spark, data_dir))
    model, _ = _tune_and_promote(train, resolve_output_dir(spark, output_dir), search)
    return _explode_model_factors(model, train, "n_ratings")


def _tune_and_promote(
    train: DataFrame, output: str, search: SearchOptions, *, implicit: bool = False
) -> tuple[FactorModel, tuning.SearchResult]:
    """Run a grid search, write its report, and return the promoted model and search result."""
    grid = search.grid(implicit=implicit)
    result = tuning.search(train, f"{output}/search", grid, search.is_fit())
    overwrite_table(result.report, f"{output}/tuning_report", ["candidate"])
    registry = ModelRegistry(train.sparkSession, f"{output}/model")
    return registry.release(result.model, asdict(result.best.settings)), result


def train_and_evaluate(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    search: SearchOptions = SearchOptions(),
) -> DataFrame:
    """Run a grid search, refit the best model and evaluate it on a held-out test set.

    Writes `tuning_report`, the refitted model to the `model` registry, and a one-row `summary`.
    """
    ratings = read_valid_ratings(spark, data_dir)
    return tune_and_test(ratings, resolve_output_dir(spark, output_dir), search)[1]


def tune_and_test(
    ratings: DataFrame, output: str, search: SearchOptions = SearchOptions()
) -> tuple[FactorModel, DataFrame]:
    """Run the `train_and_evaluate` steps on any valid ratings; return the model and summary."""
    train, test = search.train_and_test(ratings)
    model, result = _tune_and_promote(train, output, search)
    best = result.best
    best_row = (
        best.settings.max_iter,
        best.settings.rank,
        best.settings.reg_param,
        best.measure,
    )
    summary = create_small_df(
        ratings.sparkSession,
        [(*best_row, *holdout_error(model, train, test))],
        f"max_iter int, rank int, reg_param double, validation_rmse double, {HOLDOUT_SCHEMA}",
    )
    return model, overwrite_table(
        summary.withColumnRenamed("rmse", "test_rmse"), f"{output}/summary"
    )


def tune_implicit_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    search: SearchOptions = SearchOptions(),
) -> DataFrame:
    """Run a grid search on access counts, then refit and evaluate the model with the best recall.

    Including the confidence weights, the default grid has 135 combinations. Recall is the fraction
    of held-out pairs ranked in the user's top 20 unseen movies. Writes `tuning_report` and the
    `model` registry, and returns the report with the best model's `n_test_pairs` and `test_recall`.
    """
    train, test = search.train_and_test(_load_implicit_feedback(spark, data_dir))
    model, result = _tune_and_promote(
        train, resolve_output_dir(spark, output_dir), search, implicit=True
    )
    with scratch_folder(spark) as scratch_dir:
        n_pairs, recall = RecallEvaluator(train, test, scratch_dir).of(model)
    return result.report.drop("candidate").withColumns(
        {
            "n_test_pairs": F.lit(n_pairs).cast("bigint"),
            "test_recall": F.lit(recall).cast("double"),
        }
    )


def tune_implicit_alpha(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the implicit model's confidence weight from 1, 10 and 100 by held-out recall."""
    feedback = _load_implicit_feedback(spark, data_dir)
    grid = tuning.settings_grid(AlsSettings(implicit=True), alpha=SearchOptions.alphas)
    with scratch_folder(spark) as checkpoint_dir:
        report = tuning.search(
            feedback, checkpoint_dir, grid, is_training(), refit=False
        ).report
    return report.select(F.col("alpha").cast("int"), "n_pairs", "recall", "is_best")


def _load_implicit_feedback(spark: SparkSession, data_dir: str) -> DataFrame:
    accesses = read_table(spark, data_dir, "movie_accesses")
    return als.as_implicit_ratings(materialize(access_counts(accesses)))


def cross_validate_als(
    spark: SparkSession, data_dir: str, *, folds: int = 5
) -> DataFrame:
    """Estimate the model's error and its variability with k-fold cross-validation."""
    return tuning.cross_validate(read_valid_ratings(spark, data_dir), folds=folds)


def backtest_by_quarter(
    spark: SparkSession, data_dir: str, *, year: int = 2023
) -> DataFrame:
    """Backtest each quarter of a year with a model retrained on the preceding ratings."""
    boundaries = [date(year, month, 1) for month in (1, 4, 7, 10)] + [
        date(year + 1, 1, 1)
    ]
    report = tuning.backtest(read_valid_ratings(spark, data_dir), boundaries)
    return report.withColumnRenamed("period_start", "quarter_start")


def score_with_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a model, save it to the `model` registry, then reload it and score the test set.

    Writes `predictions` for the test rows whose user and movie were both seen in training.
    """
    output = resolve_output_dir(spark, output_dir)
    registry = ModelRegistry(spark, f"{output}/model")
    train, test = split(read_valid_ratings(spark, data_dir))
    registry.promote(als.fit_and_save(train, registry))
    return overwrite_table(predict(registry.load(), test), f"{output}/predictions")


def retrain_and_promote(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retrain on the rating history and promote the model if it lowers RMSE on incoming ratings.

    The `model` registry is initialized with the stored model as its current version. Both models
    are evaluated on the same incoming ratings: those that both can score and whose user-movie pair
    is not in the history. The new version is saved even if it is not promoted. Writes `comparison`.
    """
    output = resolve_output_dir(spark, output_dir)
    registry = ModelRegistry(spark, f"{output}/model")
    if registry.current_version() is None:
        registry.release(load_model(spark, data_dir), {"imported_from": data_dir})
    ratings = read_valid_ratings(spark, data_dir)
    version = als.fit_and_save(ratings, registry)

    incoming_ratings = read_incoming_ratings(spark, data_dir)
    n_compared, stored_rmse, new_rmse = compare_models(
        registry.load(), registry.load(version), incoming_ratings, history=ratings
    )
    promoted = n_compared > 0 and new_rmse < stored_rmse
    if promoted:
        registry.promote(version)
    schema = "n_compared bigint, stored_rmse double, new_rmse double, promoted boolean"
    comparison = create_small_df(
        spark, [(n_compared, stored_rmse, new_rmse, promoted)], schema
    )
    return overwrite_table(comparison, f"{output}/comparison")


def continue_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    sweeps: int = 5,
) -> DataFrame:
    """Warm-start training from the stored model and report the loss after each ALS sweep.

    Each sweep is checkpointed in `sweeps`, so a rerun resumes from the last completed one. Writes
    the report to `progress` and the final factors to the `model` registry.
    """
    output = resolve_output_dir(spark, output_dir)
    model = load_model(spark, data_dir, model_dir)
    ratings = read_valid_ratings(spark, data_dir)
    final_model, progress = resume_training(
        model, ratings, f"{output}/sweeps", sweeps=sweeps
    )
    details = {"continued_from": str(model_dir or data_dir), "sweeps": sweeps}
    ModelRegistry(spark, f"{output}/model").release(final_model, details)
    return overwrite_table(progress, f"{output}/progress").orderBy("sweep")


def fold_in_users(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compute factors for users missing from the stored model, without retraining."""
    return _fold_in(spark, data_dir, model_dir, "user_id")


def fold_in_movies(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compute factors for new movies from known users' ratings, without retraining."""
    return _fold_in(spark, data_dir, model_dir, "movie_id")


def _fold_in(
    spark: SparkSession, data_dir: str, model_dir: str | None, key: str
) -> DataFrame:
    model = load_model(spark, data_dir, model_dir)
    ratings = read_valid_ratings(spark, data_dir)
    return _explode_features(
        least_squares.fold_in(model, ratings, key), [key], ["n_ratings", "loss"]
    )


def _explode_model_factors(
    model: FactorModel, train: DataFrame, count_col: str
) -> DataFrame:
    """Explode a model's factors to one row per element, with each id's training row count."""
    users = model.users.selectExpr("'user' AS side", "user_id AS id", "features")
    movies = model.movies.selectExpr("'movie' AS side", "movie_id AS id", "features")
    counts = ids_by_side(train).groupBy("side", "id").agg(F.count("*").alias(count_col))
    return _explode_features(
        users.union(movies).join(counts, ["side", "id"]), ["side", "id"], [count_col]
    )


def _explode_features(
    vectors: DataFrame, key_cols: list[str], details: list[str]
) -> DataFrame:
    """Explode `features` into a 1-based `dim` and `weight`, keeping the key and detail columns."""
    exploded = vectors.select(
        *key_cols, *details, F.posexplode("features").alias("place", "entry")
    )
    dim = F.col("place") + 1
    weight = F.col("entry").cast("double")
    return exploded.select(
        *key_cols, dim.alias("dim"), weight.alias("weight"), *details
    )
