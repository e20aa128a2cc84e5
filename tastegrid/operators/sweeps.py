"""Alternating optimisation over ratings: a single ALS sweep, and user and movie bias fitting."""

import math
from collections.abc import Callable, Iterator
from contextlib import ExitStack, closing, contextmanager
from dataclasses import dataclass
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.columns import USER_MOVIE_KEY
from tastegrid.model import FactorModel
from tastegrid.operators.equations import sum_equations, normal_equations, total_gram
from tastegrid.operators.least_squares import REG_PARAM, solver
from tastegrid.operators.skew import find_hot_keys, skew_join
from tastegrid.operators.user_blocks import UserBlocks
from tastegrid.runtime import limits, storage
from tastegrid.runtime.staging import cached, materialize

Summary = Callable[[DataFrame, str], DataFrame]


@dataclass(frozen=True)
class PartitionedRatings:
    """Ratings partitioned once, so that a sweep shuffles per-user values but never the ratings.

    `ordinary` holds the non-skewed users' ratings, cached and partitioned by user. `hot` holds the
    ratings of any `hot_users` in their source partitioning; those users' values are broadcast.
    `blocks` returns the ordinary ratings as `UserBlocks`, or None if unsuitable for the given rank.
    """

    ordinary: DataFrame
    partitions: int
    blocks: Callable[[int], UserBlocks | None]
    hot: DataFrame | None = None
    hot_users: DataFrame | None = None

    def with_users(self, user_values: DataFrame) -> DataFrame:
        """Join the ratings to per-user values on `user_id`."""
        joined = self.ordinary.join(user_values, "user_id")
        return (
            joined
            if self.hot is None
            else joined.union(self.hot_with_users(user_values))
        )

    def hot_with_users(self, user_values: DataFrame) -> DataFrame:
        hot_user_values = user_values.join(
            F.broadcast(self.hot_users), "user_id", "left_semi"
        )
        return self.hot.join(F.broadcast(hot_user_values), "user_id")

    def aggregate(
        self,
        key: str,
        fixed: DataFrame,
        agg_fn: Summary,
        local_agg_fn: Summary | None = None,
    ) -> DataFrame:
        """Join the ratings to the other side's `fixed` values and aggregate by user or movie.

        `local_agg_fn` replaces `agg_fn` where the ratings are already partitioned by the key.
        """
        if key == "movie_id":
            return agg_fn(self.with_users(fixed), key)
        aggregated = (local_agg_fn or agg_fn)(
            skew_join(self.ordinary, fixed, "movie_id"), key
        )
        if self.hot is None:
            return aggregated
        return aggregated.union(agg_fn(skew_join(self.hot, fixed, "movie_id"), key))


@contextmanager
def pinned(ratings: DataFrame) -> Iterator[PartitionedRatings]:
    """Partition and cache materialized ratings for sweeps until the context exits."""
    df = ratings.select(*USER_MOVIE_KEY, "rating")
    ordinary, hot, hot_users = df, None, find_hot_keys(df, "user_id")
    if hot_users is not None:
        ordinary = df.join(F.broadcast(hot_users), "user_id", "left_anti")
        hot = df.join(F.broadcast(hot_users), "user_id", "left_semi")
    spark, n_ratings = df.sparkSession, df.count()
    n_tasks = math.ceil(n_ratings / limits.BLOCK_RATINGS.get(spark))
    n_partitions = max(n_tasks, spark.sparkContext.defaultParallelism)
    by_user = ordinary.repartition(n_partitions, "user_id").sortWithinPartitions(
        "user_id"
    )
    with cached(by_user), ExitStack() as stack:

        @cache
        def get_blocks(rank: int) -> UserBlocks | None:
            if not UserBlocks.suit(
                *df.agg(*map(F.approx_count_distinct, USER_MOVIE_KEY)).first(), rank
            ):
                return None
            return stack.enter_context(closing(UserBlocks(ordinary, n_ratings)))

        yield PartitionedRatings(by_user, n_partitions, get_blocks, hot, hot_users)


def als_sweep(
    ratings: PartitionedRatings,
    users: DataFrame,
    rank: int,
    save_factors: Callable[[str, DataFrame], DataFrame],
    *,
    reg_param: float = REG_PARAM,
    nonnegative: bool = True,
    alpha: float | None = None,
) -> FactorModel:
    """Run one ALS iteration: solve the movie factors with `users` fixed, then the user factors.

    `save_factors` writes one side's factors, identified by key column, and returns the saved copy.
    Setting `alpha` enables implicit feedback. Both result tables also include the loss terms.
    """
    if alpha is None and ratings.blocks(rank):
        return _sweep_blocks(ratings, users, rank, save_factors, reg_param, nonnegative)

    def solve_side(key: str, fixed: DataFrame, fixed_key: str) -> DataFrame:
        shared_gram = None if alpha is None else total_gram(fixed, rank)
        solve_fn = solver(
            key, reg_param=reg_param, nonnegative=nonnegative, shared_gram=shared_gram
        )
        agg_fn = partial(normal_equations, rank=rank, alpha=alpha, then=solve_fn)
        local_agg_fn = partial(agg_fn, partitions=ratings.partitions)
        vectors = fixed.select(fixed_key, "features")
        return save_factors(key, ratings.aggregate(key, vectors, agg_fn, local_agg_fn))

    movies = solve_side("movie_id", users, "user_id")
    return FactorModel(solve_side("user_id", movies, "movie_id"), movies, rank)


def _sweep_blocks(
    ratings: PartitionedRatings,
    users: DataFrame,
    rank: int,
    save_factors: Callable[[str, DataFrame], DataFrame],
    reg_param: float,
    nonnegative: bool,
) -> FactorModel:
    """Run `als_sweep` on user blocks, joining factors to individual ratings only for hot users."""
    blocks = ratings.blocks(rank)
    users = users.select("user_id", "features")
    make_solver = partial(solver, reg_param=reg_param, nonnegative=nonnegative)
    sums = blocks.equations_from(users, rank).filter("n_ratings > 0")
    if ratings.hot is not None:
        sums = sums.union(
            normal_equations(ratings.hot_with_users(users), "movie_id", rank)
        )
    movies = save_factors(
        "movie_id", sum_equations(sums, "movie_id", rank, then=make_solver("movie_id"))
    )

    solved = blocks.users_with_loss(movies, reg_param, nonnegative)
    if ratings.hot is not None:
        joined = skew_join(
            ratings.hot, movies.select("movie_id", "features"), "movie_id"
        )
        solved = solved.union(
            normal_equations(joined, "user_id", rank, then=make_solver("user_id"))
        )
    return FactorModel(save_factors("user_id", solved), movies, rank)


def fit_biases(
    ratings: DataFrame, *, sweeps: int = 10, damping: float = 10.0
) -> DataFrame:
    """Fit rating = mean + movie bias + user bias by alternating movie and user updates.

    `damping` acts as that many extra zero-bias ratings, shrinking ids with few ratings towards
    the mean. Returns `side`, `id`, `n_ratings` and `expected_rating` (the mean plus the bias).
    """
    if sweeps < 1:
        raise ValueError(f"at least one sweep is needed, not {sweeps}")
    mean = ratings.agg(F.avg("rating")).first()[0] or 0.0

    def compute_biases(df: DataFrame, key: str) -> DataFrame:
        residual = F.sum(F.col("rating") - mean - F.col("offset"))
        bias = residual / (F.count("*") + damping)
        return df.groupBy(key).agg(
            F.count("*").alias("n_ratings"), bias.alias("offset")
        )

    def format_output(side: str, biases: DataFrame) -> DataFrame:
        expected = (F.col("offset") + mean).alias("expected_rating")
        id_cols = F.lit(side).alias("side"), F.col(f"{side}_id").alias("id")
        return biases.select(*id_cols, "n_ratings", expected)

    with pinned(ratings) as partitioned, storage.scratch_folder(
        ratings.sparkSession
    ) as folder:
        ratings_with_bias = ratings.withColumn("offset", F.lit(0.0))
        for _ in range(sweeps):
            movies = materialize(compute_biases(ratings_with_bias, "movie_id"), folder)
            users = partitioned.aggregate("user_id", movies, compute_biases)
            ratings_with_bias = partitioned.with_users(users)
        return materialize(
            format_output("user", users).union(format_output("movie", movies))
        )
