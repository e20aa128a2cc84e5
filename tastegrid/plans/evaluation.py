"""Jobs that score ratings with the stored model and evaluate its predictions and recommendations.

If `model_dir` is set, they evaluate the current version in that model registry instead.
"""

from pyspark.sql import DataFrame, SparkSession

from tastegrid.operators import evaluation, list_reports
from tastegrid.operators.prediction import predict
from tastegrid.operators.preparation import split
from tastegrid.operators.recommend import DEFAULT_TOP_K, flatten, recommend
from tastegrid.sources.models import load_model
from tastegrid.sources.tables import (
    read_table,
    read_requested_users,
    read_valid_ratings,
)


def predict_ratings(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Add the stored model's predictions to the ratings, dropping cold-start rows."""
    return predict(
        load_model(spark, data_dir, model_dir), read_table(spark, data_dir, "ratings")
    )


def predict_ratings_keep_cold(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Add the stored model's predictions to the ratings, using NaN for cold-start rows."""
    ratings = read_table(spark, data_dir, "ratings")
    return predict(load_model(spark, data_dir, model_dir), ratings, cold_start="nan")


def _predictions(
    spark: SparkSession, data_dir: str, model_dir: str | None, cold_start: str
) -> DataFrame:
    ratings = read_valid_ratings(spark, data_dir)
    return predict(
        load_model(spark, data_dir, model_dir), ratings, cold_start=cold_start
    )


def evaluate_rmse(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compute the stored model's RMSE and the number of ratings it can score."""
    return evaluation.prediction_error(_predictions(spark, data_dir, model_dir, "null"))


def rmse_by_genre(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compute the stored model's RMSE for each genre."""
    movies = read_table(spark, data_dir, "movies")
    return evaluation.error_by_genre(
        _predictions(spark, data_dir, model_dir, "drop"), movies
    )


def rmse_by_user_activity(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compute the stored model's coverage and RMSE for each user activity bucket."""
    return evaluation.error_by_activity(
        _predictions(spark, data_dir, model_dir, "null")
    )


def error_quantiles_approx(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None
) -> DataFrame:
    """Compute approximate quantiles of the stored model's prediction error for each movie."""
    return evaluation.error_quantiles(_predictions(spark, data_dir, model_dir, "drop"))


def baseline_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the test RMSE of the global, user and movie mean baselines."""
    return evaluation.mean_baselines(*split(read_valid_ratings(spark, data_dir)))


def ranking_metrics(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Evaluate each user's top-k recommendations against the movies they liked in the test set.

    Movies the user rated in the training set are excluded from the recommendations.
    """
    train, test = split(read_valid_ratings(spark, data_dir))
    return evaluation.compute_ranking_metrics(
        load_model(spark, data_dir, model_dir), train, test, k
    )


def history_vs_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Count each requested user's recommendations that are already rated or match a liked genre."""
    model = load_model(spark, data_dir, model_dir).for_users(
        read_requested_users(spark, data_dir)
    )
    ratings = read_table(spark, data_dir, "ratings")
    movies = read_table(spark, data_dir, "movies")
    return list_reports.compare_with_history(
        flatten(recommend(model, k)), ratings, movies
    )


def movie_exposure(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Count the recommendations and distinct raters of each movie to show popularity bias."""
    model = load_model(spark, data_dir, model_dir)
    ratings = read_table(spark, data_dir, "ratings")
    return list_reports.compute_movie_exposure(
        flatten(recommend(model, k)), model, ratings
    )
