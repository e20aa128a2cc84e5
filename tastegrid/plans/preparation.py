"""Jobs that validate, profile and prepare feedback data before model training."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.operators import components, evaluation, indexing, preparation, profiles
from tastegrid.runtime import staging
from tastegrid.runtime.storage import resolve_output_dir
from tastegrid.sources.tables import (
    read_table,
    read_requested_users,
    read_valid_ratings,
)
from tastegrid.sources.versioned import Destination, VersionedTable, write_by_condition


def validate_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings that would break or distort training or reports, by data quality issue."""
    ratings = read_table(spark, data_dir, "ratings")
    movies = read_table(spark, data_dir, "movies")
    return profiles.rating_flaws(ratings, movies)


def stage_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repartition all ratings evenly and cache them for reuse within the session."""
    ratings = read_table(spark, data_dir, "ratings")
    return staging.stage_table(ratings, staging.scan_partitions(ratings))


def distinct_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct users in the ratings table."""
    return preparation.distinct_users(read_table(spark, data_dir, "ratings"))


def select_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requested users who appear in the ratings table."""
    requests = read_table(spark, data_dir, "user_requests")
    return preparation.select_users(read_table(spark, data_dir, "ratings"), requests)


def ratings_for_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the ratings to the requested users, leaving the rows unchanged."""
    requests = read_table(spark, data_dir, "user_requests")
    return preparation.filter_ratings_by_users(
        read_table(spark, data_dir, "ratings"), requests
    )


def user_history(
    spark: SparkSession, data_dir: str, *, user: int | None = None
) -> DataFrame:
    """Return the requested users' ratings, or one user's, with titles and highest rated first."""
    return profiles.rating_history(
        read_table(spark, data_dir, "ratings"),
        read_requested_users(spark, data_dir, user),
        read_table(spark, data_dir, "movies"),
    )


def split_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split the valid ratings 60/40 into train and test sets, deterministically on any cluster.

    Writes `train` and `test`, and returns their union with a `subset` column naming the split.
    """
    output = resolve_output_dir(spark, output_dir)
    ratings = read_valid_ratings(spark, data_dir)
    names = "train", "test"
    destinations = (
        Destination(VersionedTable(spark, f"{output}/{n}"), ratings.columns)
        for n in names
    )
    subsets = write_by_condition(ratings, preparation.is_training(), *destinations)
    train, test = (
        df.withColumn("subset", F.lit(name)) for name, df in zip(names, subsets)
    )
    return train.union(test)


def dense_id_maps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map 64-bit user and movie ids to dense, order-preserving 32-bit indexes."""
    ids = indexing.ids_by_side(read_table(spark, data_dir, "ratings"))
    return indexing.with_dense_ids(ids.distinct())


def cold_start_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count test ratings that cannot be scored because the training set lacks the user or movie."""
    return evaluation.count_cold_starts(
        *preparation.split(read_valid_ratings(spark, data_dir))
    )


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating statistics for every movie, including unrated and uncatalogued ones."""
    ratings = read_table(spark, data_dir, "ratings")
    movies = read_table(spark, data_dir, "movies")
    return profiles.movie_statistics(ratings, movies)


def user_genre_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's rating count, share of ratings and mean rating per genre."""
    ratings = read_table(spark, data_dir, "ratings")
    movies = read_table(spark, data_dir, "movies")
    return profiles.genre_profiles(ratings, movies)


def rating_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the bipartite user-movie rating graph.

    A model has no training signal for a user and a movie from different components.
    """
    return components.rating_components(read_valid_ratings(spark, data_dir))


def movie_reach_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct users who accessed each movie, per month and overall."""
    return profiles.movie_reach(read_table(spark, data_dir, "movie_accesses"))
