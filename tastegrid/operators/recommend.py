"""Top-k recommendations from a factor model, ranked by descending score, then ascending id."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.columns import USER_MOVIE_KEY, is_liked
from tastegrid.functions.selection import RankingConfig
from tastegrid.model import FactorModel
from tastegrid.operators.catalog import movie_labels, with_titles
from tastegrid.operators.prediction import predict
from tastegrid.operators.preparation import distinct_users
from tastegrid.operators.skew import top_per_group
from tastegrid.operators.vector_search import (
    VectorSearch,
    flatten_matches,
    search_with_broadcast_queries,
)
from tastegrid.runtime.staging import materialize
from tastegrid.sources.versioned import sort_by_columns

DEFAULT_TOP_K = 20
DEFAULT_GENRE_TOP_K = 5
SCORE_DESC_ORDER = ("-score", "user_id", "position")

# Serving table schema: one row per user, with movies ordered by descending score.
SERVING_SCHEMA = (
    "user_id bigint, recommendations array<struct<movie_id: bigint, score: double>>"
)


def build_movie_search(model: FactorModel, k: int = DEFAULT_TOP_K) -> VectorSearch:
    """Build a vector search over the model's movies, reusable across batches of users."""
    return VectorSearch(
        model.movies.select(F.col("movie_id").alias("id"), "features"), RankingConfig(k)
    )


def top_movies(
    model: FactorModel, k: int = DEFAULT_TOP_K, *, seen: DataFrame | None = None
) -> DataFrame:
    """Return `matches` for every user in the model, excluding the user-movie pairs in `seen`."""
    excluded = (
        None if seen is None else seen.select("user_id", F.col("movie_id").alias("id"))
    )
    return build_movie_search(model, k).top_k(
        model.users.select("user_id", "features"), excluded
    )


def as_recommendations(matches: DataFrame) -> DataFrame:
    """Convert movie search `matches` to the `recommendations` column of a serving table."""
    recs_col = F.col("matches").cast("array<struct<movie_id: bigint, score: double>>")
    return matches.withColumn("recommendations", recs_col).drop("matches")


def recommend(
    model: FactorModel, k: int = DEFAULT_TOP_K, *, seen: DataFrame | None = None
) -> DataFrame:
    """Return the top k movies for every user in the model, as one `SERVING_SCHEMA` row per user.

    Movies that a user has rated stay eligible, unless those ratings are passed as `seen`.
    """
    return as_recommendations(top_movies(model, k, seen=seen))


def flatten(recs: DataFrame) -> DataFrame:
    """Explode `recommendations` into rows of `position` (1-based), `movie_id` and `score`."""
    matches_col = F.col("recommendations").cast(
        "array<struct<id: bigint, score: double>>"
    )
    return flatten_matches(
        recs.withColumn("matches", matches_col).drop("recommendations"), "movie_id"
    )


def recommend_with_titles(
    model: FactorModel, users: DataFrame, movies: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return flattened recommendations for the given users, with title and genre.

    Movies missing from the catalog are dropped, leaving gaps in `position`.
    """
    return with_titles(flatten(recommend(model.for_users(users), k)), movies)


def sort_by_score(recs: DataFrame) -> DataFrame:
    """Sort flattened recommendations by score across all users."""
    # A sort reads its input twice (once to sample it), so materialize to run the search only once.
    return sort_by_columns(materialize(recs), SCORE_DESC_ORDER)


def with_previous_positions(new_recs: DataFrame, old_recs: DataFrame) -> DataFrame:
    """Flatten refreshed serving rows and add each movie's previous position as `old_position`."""
    old_ids = old_recs.select(
        "user_id", F.col("recommendations.movie_id").alias("old_ids")
    )
    old_position = F.nullif(
        F.array_position("old_ids", F.col("movie_id")), F.lit(0)
    ).cast("int")
    flattened = flatten(new_recs.join(old_ids, "user_id", "left"))
    return flattened.withColumn("old_position", old_position).drop("old_ids")


def top_movies_per_genre(
    model: FactorModel, movies: DataFrame, k: int = DEFAULT_GENRE_TOP_K
) -> DataFrame:
    """Return the top k movies for each user and genre `label`."""
    genre_vectors = model.movies.join(movie_labels(movies), "movie_id").select(
        F.col("movie_id").alias("id"), "features", F.col("label").alias("shelf")
    )
    matches = VectorSearch(genre_vectors, RankingConfig(k)).top_k(model.users)
    return flatten_matches(matches.withColumnRenamed("shelf", "label"), "movie_id")


def top_users_per_movie(model: FactorModel, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return the top k users for each movie."""
    users = model.users.select(F.col("user_id").alias("id"), "features")
    movies = model.movies.select(F.col("movie_id").alias("id"), "features")
    matches = search_with_broadcast_queries(movies, users, k)
    return flatten_matches(matches.withColumnRenamed("id", "movie_id"), "user_id")


def get_most_liked_movie_ids(
    ratings: DataFrame, movies: DataFrame, k: int = DEFAULT_TOP_K
) -> list[int]:
    """Return the ids of the k catalog movies liked by the most users."""
    like_counts = (
        ratings.filter(is_liked())
        .groupBy("movie_id")
        .agg(F.count_distinct("user_id").alias("n"))
    )
    popularity = movies.select("movie_id").join(like_counts, "movie_id", "left")
    return [
        row.movie_id
        for row in popularity.orderBy(F.desc_nulls_last("n"), "movie_id").take(k)
    ]


def recommend_or_fall_back(
    model: FactorModel,
    users: DataFrame,
    fallback_ids: list[int],
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Recommend from the model, or from `fallback_ids` for unknown users, labelled by `source`."""
    model_recs = flatten(recommend(model.for_users(users), k)).withColumn(
        "source", F.lit("model")
    )
    cold_users = distinct_users(users).join(model.users, "user_id", "left_anti")
    exploded_ids = F.posexplode(F.lit(fallback_ids).cast("array<bigint>")).alias(
        "place", "movie_id"
    )
    fallback_recs = cold_users.select("user_id", exploded_ids).select(
        "user_id",
        (F.col("place") + 1).alias("position"),
        "movie_id",
        F.lit("popular").alias("source"),
    )
    return model_recs.unionByName(fallback_recs, allowMissingColumns=True)


def rank_unrated(
    model: FactorModel, pairs: DataFrame, ratings: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each user's top k `pairs` that have no row in `ratings`. Pairs must be distinct."""
    scored = predict(model, pairs).withColumnRenamed("prediction", "score")
    unrated = scored.join(
        ratings.select(USER_MOVIE_KEY).distinct(), USER_MOVIE_KEY, "left_anti"
    )
    return top_per_group(unrated, ["user_id"], [F.desc("score"), "movie_id"], k)
