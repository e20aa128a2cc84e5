"""Training data preparation from raw feedback: splits, target users and access counts."""

from collections.abc import Sequence
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.columns import (
    USER_MOVIE_KEY,
    has_user_and_movie_ids,
    pair_hash,
)
from tastegrid.operators.skew import skew_join

# Default hold-out split: 60% of user-movie pairs for training and 40% for testing.
SPLIT_SEED = 12345
TRAIN_SHARE = 0.6
_SPLIT_BUCKETS = 10_000


def is_training(train_share: float = TRAIN_SHARE, seed: int = SPLIT_SEED) -> Column:
    """Return a predicate for the training split. All rows of a user-movie pair share a split."""
    return pair_hash(seed) % _SPLIT_BUCKETS < round(train_share * _SPLIT_BUCKETS)


def split(
    ratings: DataFrame,
    weights: Sequence[float] = (TRAIN_SHARE, 1 - TRAIN_SHARE),
    *,
    seed: int = SPLIT_SEED,
    method: str = "hash",
) -> list[DataFrame]:
    """Split ratings into disjoint sets with sizes roughly proportional to `weights`.

    'hash' assigns rows by user and movie only. It is deterministic across clusters, and a pair
    that was rated twice cannot leak between splits. 'random' samples each row independently, and
    its result depends on the partitioning.
    """
    if min(weights) < 0 or sum(weights) <= 0:
        raise ValueError(f"weights must be non-negative and not all zero: {weights}")
    if method == "random":
        return ratings.randomSplit([float(weight) for weight in weights], seed)
    if method != "hash":
        raise ValueError(f"method must be 'hash' or 'random', not {method!r}")
    bounds = [
        round(_SPLIT_BUCKETS * cum_weight / sum(weights))
        for cum_weight in accumulate(weights, initial=0)
    ]
    return [
        ratings.filter(
            F.pmod(pair_hash(seed) - low, F.lit(_SPLIT_BUCKETS)) < high - low
        )
        for low, high in pairwise(bounds)
    ]


def distinct_users(df: DataFrame) -> DataFrame:
    """Return the distinct non-null `user_id` values."""
    return df.select("user_id").filter(F.col("user_id").isNotNull()).distinct()


def select_users(
    ratings: DataFrame, target_users: DataFrame | Sequence[int]
) -> DataFrame:
    """Return the target users that have ratings. Accepts ids or a DataFrame with `user_id`."""
    if isinstance(target_users, DataFrame):
        return distinct_users(ratings).join(
            distinct_users(target_users), "user_id", "left_semi"
        )
    return distinct_users(ratings.filter(F.col("user_id").isin(list(target_users))))


def filter_ratings_by_users(ratings: DataFrame, users: DataFrame) -> DataFrame:
    """Return all ratings by the given users. `users` may contain duplicates."""
    return skew_join(ratings, distinct_users(users), "user_id", "left_semi")


def access_counts(accesses: DataFrame) -> DataFrame:
    """Count accesses per user and movie as `n_accesses`, deduplicated by `access_id`."""
    n_accesses = F.count_distinct("access_id").alias("n_accesses")
    return (
        accesses.filter(has_user_and_movie_ids())
        .groupBy(USER_MOVIE_KEY)
        .agg(n_accesses)
    )
