"""Jobs that generate ranked lists of movies and users from the stored model.

The model is loaded from the factor tables in the data directory or, if `model_dir` is set, from
the current version in the model registry that a training job has written there.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.functions.columns import USER_MOVIE_KEY
from tastegrid.model import FactorModel
from tastegrid.operators import list_reports, neighbours
from tastegrid.operators import recommend as lists
from tastegrid.operators.catalog import with_titles
from tastegrid.operators.prediction import predict
from tastegrid.operators.preparation import access_counts, filter_ratings_by_users
from tastegrid.operators.profiles import rating_history
from tastegrid.operators.recommend import (
    DEFAULT_TOP_K,
    SERVING_SCHEMA,
    flatten,
    recommend,
)
from tastegrid.operators.segments import segment_users
from tastegrid.runtime.staging import materialize
from tastegrid.runtime.storage import resolve_output_dir
from tastegrid.sources.models import load_model
from tastegrid.sources.tables import (
    read_incoming_ratings,
    read_table,
    read_requested_users,
    read_valid_ratings,
)
from tastegrid.sources.versioned import VersionedTable, overwrite_table

REPORT_ORDER = ("user_id", "section", "position")


def _load_model_for_requested_users(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> FactorModel:
    return load_model(spark, data_dir, model_dir).for_users(
        read_requested_users(spark, data_dir)
    )


def recommend_for_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Build the same serving table as `recommend_all_users`, for the requested users only."""
    model = _load_model_for_requested_users(spark, data_dir, model_dir)
    return _publish_recommendations(model, k, resolve_output_dir(spark, output_dir))


def flatten_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return each requested user's top-k movies as ranked rows, including uncatalogued movies."""
    return flatten(
        recommend(_load_model_for_requested_users(spark, data_dir, model_dir), k)
    )


def recommendation_report(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    user: int | None = None,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return top-k movies with titles for the requested users, or one user, by descending score."""
    model = load_model(spark, data_dir, model_dir)
    movies = read_table(spark, data_dir, "movies")
    users = read_requested_users(spark, data_dir, user)
    return lists.sort_by_score(lists.recommend_with_titles(model, users, movies, k))


def user_report(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    user: int | None = None,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the rating history and recommendations for the requested users, or one user.

    The 'history' `section` holds their valid ratings, highest first, with a `score` where both ids
    are in the model. The 'recommended' section holds their top-k recommendations.
    """
    model = load_model(spark, data_dir, model_dir)
    movies = read_table(spark, data_dir, "movies")
    users = read_requested_users(spark, data_dir, user)
    history = rating_history(read_valid_ratings(spark, data_dir), users, movies)
    scored = predict(model, history, cold_start="null").withColumnRenamed(
        "prediction", "score"
    )
    recommendations = lists.recommend_with_titles(model, users, movies, k)
    sections = scored.withColumn("section", F.lit("history")).unionByName(
        recommendations.withColumn("section", F.lit("recommended")),
        allowMissingColumns=True,
    )
    return sections.select(
        *REPORT_ORDER, "movie_id", "rating", "score", "title", "genre"
    )


def recommend_all_users(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Build the serving table, with an array of top-k movies for every user in the model.

    Writes `recommendations`, which a rerun overwrites. Returns each user's movie ids as a
    comma-separated string, along with the first and last scores.
    """
    model = load_model(spark, data_dir, model_dir)
    return _publish_recommendations(model, k, resolve_output_dir(spark, output_dir))


def _publish_recommendations(model: FactorModel, k: int, output: str) -> DataFrame:
    table = overwrite_table(recommend(model, k), f"{output}/recommendations")
    ids = F.col("recommendations.movie_id")
    scores = F.col("recommendations.score")
    return table.select(
        "user_id",
        F.array_join(ids.cast("array<string>"), ",").alias("movie_ids"),
        F.element_at(scores, 1).alias("best_score"),
        F.element_at(scores, -1).alias("last_score"),
    )


def recommend_all_users_approx(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return approximate top-k movies for every user by scoring only a candidate set."""
    return neighbours.approximate_recommendations(
        load_model(spark, data_dir, model_dir), k
    )


def recommend_unseen(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return each requested user's top-k catalog movies that are not in their rating history."""
    movies = read_table(spark, data_dir, "movies")
    requests = read_table(spark, data_dir, "user_requests")
    seen = filter_ratings_by_users(read_table(spark, data_dir, "ratings"), requests)
    model = _load_model_for_requested_users(spark, data_dir, model_dir).for_movies(
        movies
    )
    return with_titles(flatten(recommend(model, k, seen=seen)), movies).drop("genre")


def recommend_with_fallback(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Recommend movies to all requested users, with a popularity fallback for cold-start users."""
    ratings = read_table(spark, data_dir, "ratings")
    movies = read_table(spark, data_dir, "movies")
    return lists.recommend_or_fall_back(
        load_model(spark, data_dir, model_dir).for_movies(movies),
        read_table(spark, data_dir, "user_requests"),
        lists.get_most_liked_movie_ids(ratings, movies, k),
        k,
    )


def recommend_by_genre(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    k: int = lists.DEFAULT_GENRE_TOP_K,
) -> DataFrame:
    """Return each requested user's top-k movies per genre."""
    movies = read_table(spark, data_dir, "movies")
    return lists.top_movies_per_genre(
        _load_model_for_requested_users(spark, data_dir, model_dir), movies, k
    )


def rank_accessed_movies(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the top-k movies that each user accessed but never rated."""
    accessed = materialize(access_counts(read_table(spark, data_dir, "movie_accesses")))
    ratings = read_table(spark, data_dir, "ratings")
    ranked = lists.rank_unrated(
        load_model(spark, data_dir, model_dir), accessed, ratings, k
    )
    return ranked.select("user_id", "position", "movie_id", "score", "n_accesses")


def refresh_unseen_lists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Incrementally refresh unseen-movie recommendations for users with incoming ratings.

    The first run builds the serving table `unseen_lists` for all users from the rating history.
    Returns the refreshed recommendations, where `old_position` is each movie's rank based on the
    history alone.
    """
    model = load_model(spark, data_dir, model_dir)
    ratings = read_table(spark, data_dir, "ratings")
    path = f"{resolve_output_dir(spark, output_dir)}/unseen_lists"
    table = VersionedTable(spark, path, SERVING_SCHEMA, key=["user_id"])
    if not table.exists():
        table.replace(recommend(model, k, seen=ratings))

    incoming = materialize(
        read_incoming_ratings(spark, data_dir).select(USER_MOVIE_KEY)
    )
    affected_model = model.for_users(incoming)
    rated = materialize(
        filter_ratings_by_users(ratings.select(USER_MOVIE_KEY), incoming)
    )
    old_recs, new_recs = (
        recommend(affected_model, k, seen=seen)
        for seen in (rated, rated.union(incoming))
    )
    # The left join keeps users who have now seen every movie, so null overwrites their stale list.
    refreshed = table.upsert(
        affected_model.users.select("user_id").join(new_recs, "user_id", "left")
    )
    return lists.with_previous_positions(refreshed, old_recs)


def explain_recommendations(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Explain each recommendation with the most similar other movie that the user liked."""
    model = _load_model_for_requested_users(spark, data_dir, model_dir)
    ratings = read_table(spark, data_dir, "ratings")
    return list_reports.with_explanations(flatten(recommend(model, k)), model, ratings)


def audience_for_movies(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Return the top-k users for each movie by predicted score."""
    return lists.top_users_per_movie(load_model(spark, data_dir, model_dir), k)


def similar_movies(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Find each movie's k nearest neighbours by cosine similarity of their factor vectors."""
    movie_factors = load_model(spark, data_dir, model_dir).movies
    return neighbours.exact_neighbours(movie_factors, "movie_id", k)


def similar_users_approx(
    spark: SparkSession, data_dir: str, *, model_dir: str | None = None, k: int = 10
) -> DataFrame:
    """Find each user's approximate k nearest neighbours, for lookalike audiences."""
    user_factors = load_model(spark, data_dir, model_dir).users
    return neighbours.approximate_neighbours(user_factors, "user_id", k)


def user_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    segments: int = 8,
) -> DataFrame:
    """Cluster the stored model's users into segments by their factor vectors."""
    return segment_users(load_model(spark, data_dir, model_dir).users, segments)
