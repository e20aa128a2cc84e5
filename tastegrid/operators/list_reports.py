"""Reports comparing flattened recommendations (`user_id`, `position`, `movie_id`) with ratings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.columns import (
    LIKE_THRESHOLD,
    USER_MOVIE_KEY,
    is_liked,
    is_valid_rating,
)
from tastegrid.functions.vectors import truncated_score_key, dot, is_nonzero, norm
from tastegrid.model import FactorModel
from tastegrid.operators.catalog import movie_labels
from tastegrid.operators.neighbours import SIMILARITY_DECIMALS
from tastegrid.operators.preparation import filter_ratings_by_users
from tastegrid.operators.skew import skew_join
from tastegrid.runtime.staging import materialize


def compare_with_history(
    recs: DataFrame, ratings: DataFrame, movies: DataFrame
) -> DataFrame:
    """Report how many of each user's recommendations they rated and how many have a liked genre."""
    recs = materialize(recs.select(USER_MOVIE_KEY))
    rating_stats = materialize(
        filter_ratings_by_users(ratings.filter(is_valid_rating()), recs)
        .groupBy(USER_MOVIE_KEY)
        .agg(
            F.count("*").alias("n"),
            F.sum("rating").alias("stars"),
            F.max("rating").alias("best"),
        )
    )
    labels = movie_labels(movies)
    liked_labels = skew_join(
        rating_stats.filter(F.col("best") >= LIKE_THRESHOLD), labels, "movie_id"
    )
    genre_matches = (
        skew_join(recs, labels, "movie_id")
        .join(liked_labels.select("user_id", "label").distinct(), ["user_id", "label"])
        .groupBy("user_id")
        .agg(F.count_distinct("movie_id").alias("n_genre_matches"))
    )
    recs_with_ratings = recs.join(rating_stats, USER_MOVIE_KEY, "left")
    overlap = recs_with_ratings.groupBy("user_id").agg(
        F.count("n").alias("n_listed_rated"),
        (F.sum("stars") / F.sum("n")).alias("mean_listed_rating"),
    )
    rated_counts = rating_stats.groupBy("user_id").agg(F.count("*").alias("n_rated"))
    return (
        overlap.join(rated_counts, "user_id", "left")
        .join(genre_matches, "user_id", "left")
        .fillna(0, ["n_rated", "n_genre_matches"])
        .select(
            "user_id",
            "n_rated",
            "n_listed_rated",
            "mean_listed_rating",
            "n_genre_matches",
        )
    )


def compute_movie_exposure(
    recs: DataFrame, model: FactorModel, ratings: DataFrame
) -> DataFrame:
    """Compute recommendation counts, mean position and rater count for each movie in the model."""
    exposure = recs.groupBy("movie_id").agg(
        F.count("*").alias("n_lists"),
        F.count_if(F.col("position") == 1).alias("n_first"),
        F.avg("position").alias("mean_position"),
    )
    ratings_by_movie = ratings.filter(is_valid_rating()).groupBy("movie_id")
    return (
        model.movies.select("movie_id")
        .join(exposure, "movie_id", "left")
        .join(
            ratings_by_movie.agg(F.count_distinct("user_id").alias("n_raters")),
            "movie_id",
            "left",
        )
        .fillna(0, ["n_lists", "n_first", "n_raters"])
    )


def with_explanations(
    recs: DataFrame, model: FactorModel, ratings: DataFrame
) -> DataFrame:
    """Annotate each recommendation with the most similar other movie the user liked, if any.

    Each liked movie joins only to that user's few recommendations, and the best match is
    pre-aggregated before the shuffle, so the cost is linear in the ratings for any history length.
    """
    recs = materialize(recs.select("user_id", "position", "movie_id"))
    vectors = model.movies.filter(is_nonzero("features")).select(
        "movie_id", "features", norm("features", model.rank).alias("length")
    )
    likes = (
        filter_ratings_by_users(ratings.filter(is_liked()), recs)
        .select(USER_MOVIE_KEY)
        .distinct()
    )
    liked_vectors = skew_join(
        likes, vectors, "movie_id", skewed_like=ratings
    ).withColumnsRenamed(
        {
            "movie_id": "because_movie_id",
            "features": "reason",
            "length": "reason_length",
        }
    )
    similarity = dot("features", "reason", model.rank) / (
        F.col("length") * F.col("reason_length")
    )
    candidates = (
        skew_join(
            liked_vectors,
            skew_join(recs, vectors, "movie_id"),
            "user_id",
            skewed_like=ratings,
        )
        .filter(F.col("because_movie_id") != F.col("movie_id"))
        .select(
            "user_id", "position", "because_movie_id", similarity.alias("similarity")
        )
    )
    sort_key = (-truncated_score_key(F.col("similarity"), SIMILARITY_DECIMALS)).alias(
        "order"
    )
    best_matches = candidates.groupBy("user_id", "position").agg(
        F.min(F.struct(sort_key, "because_movie_id", "similarity")).alias("best")
    )
    explained = recs.join(best_matches, ["user_id", "position"], "left")
    return explained.select(*recs.columns, "best.because_movie_id", "best.similarity")
