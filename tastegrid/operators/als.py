"""ALS matrix factorization with support for 64-bit ids and skewed keys.

An ALS iteration requires 32-bit ids and processes all ratings for an id in one task. Each id is
therefore mapped to dense shard indexes, one per `shard_ratings` ratings. After training, an id's
shard vectors are replaced by the single vector that best fits all of its ratings.

MLlib handles random initialization and runs the iterations, each of which shuffles every user
vector several times. When those vectors are larger than the normal equations of all movies, the
same iterations run on `UserBlocks` instead. Both paths produce the same vectors, up to rounding.
"""

import itertools
import math
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, closing, contextmanager
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.ml.recommendation import ALS
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.vectors import from_matrix
from tastegrid.model import FactorModel, upsert_vectors
from tastegrid.operators import evaluation, least_squares
from tastegrid.operators.equations import sum_equations
from tastegrid.operators.indexing import SIDES, ShardedIndex
from tastegrid.operators.skew import skew_join
from tastegrid.operators.user_blocks import MAX_PARTS, Loss, UserBlocks, solve_movies
from tastegrid.runtime import limits, storage
from tastegrid.runtime.staging import fingerprint, materialize, create_small_df
from tastegrid.sources.models import ModelRegistry

# Inputs smaller than a few full blocks are split into smaller blocks to increase parallelism.
_MIN_BLOCK_RATINGS = 75_000
_BLOCKS_FOR_SMALL_INPUTS = 8

_MAX_SWEEPS_PER_CHECKPOINT = 14

# SQL predicates that select the training ratings and the test ratings.
Split = tuple[str, str]


@dataclass(frozen=True)
class AlsSettings:
    """ALS hyperparameters. Together with the ratings, they fully determine the factors.

    Attributes:
        max_iter: Number of ALS iterations (sweeps).
        rank: Number of latent factors.
        reg_param: L2 regularization on each vector, applied once per rating.
        nonnegative: Constrain all factors to be non-negative.
        implicit: Treat `rating` as a positive implicit feedback count.
        alpha: Confidence added per unit of implicit feedback.
        user_blocks: Number of user factor partitions. The default is based on the rating count
            rather than the cluster size, because it affects the random initialization.
        movie_blocks: Like `user_blocks`, for the movie factors.
        seed: Seed for the random initialization.
        shard_ratings: Approximate maximum number of ratings per id in one task, and the default
            block size. An id with more ratings is randomly split into shards, each trained with
            its own vector, and is solved as a single id at the end.
    """

    max_iter: int = 10
    rank: int = 10
    reg_param: float = least_squares.REG_PARAM
    nonnegative: bool = True
    implicit: bool = False
    alpha: float = 1.0
    user_blocks: int | None = None
    movie_blocks: int | None = None
    seed: int = 12345
    shard_ratings: int = 4_000_000

    def __post_init__(self):
        if (
            min(self.max_iter, self.rank, self.reg_param, self.shard_ratings) <= 0
            or self.alpha < 0
        ):
            raise ValueError(
                f"sizes and the penalty must be positive, alpha at least 0: {self}"
            )

    def blocks(self, n_ratings: int) -> tuple[int, int]:
        """Return the number of user and movie blocks to use for `n_ratings` ratings."""
        min_blocks = min(
            math.ceil(n_ratings / _MIN_BLOCK_RATINGS), _BLOCKS_FOR_SMALL_INPUTS
        )
        default = max(min_blocks, math.ceil(n_ratings / self.shard_ratings), 1)
        return self.user_blocks or default, self.movie_blocks or default


@dataclass(frozen=True)
class _LazyFactorModel(FactorModel):
    """A model whose user factors are computed lazily from the movie factors using `loss`.

    `held` contains the fixed movie factors, one row for each of the sorted `movie_ids`.
    """

    movie_ids: np.ndarray
    held: np.ndarray
    loss: Loss


class AlsTrainer:
    """Indexes and materializes ratings once, for fitting many models on them or on subsets.

    In `ratings` and in fitted models, ids are replaced by order-preserving dense indexes. Models
    can be evaluated directly, so `with_ids` is only needed for those that are kept. Create a
    trainer with `als_trainer`. Multiple threads may fit concurrently.
    """

    def __init__(
        self,
        ratings: DataFrame,
        shard_ratings: int,
        folder: str,
        splits: Sequence[Split] = (),
    ):
        self.spark = ratings.sparkSession
        self.folder = folder
        self._shard_ratings = shard_ratings
        self._index = ShardedIndex(ratings, shard_ratings, folder)
        indexed = self._index.indexed_ratings()
        self.ratings = materialize(
            indexed.withColumn("rating", _checked_rating()), folder
        )
        self._shared_parts = list(
            itertools.batched(itertools.chain(*splits), MAX_PARTS)
        )
        self._locks: dict[tuple, threading.Lock] = {}
        self._prepared: dict[tuple, object] = {}
        self._swept: dict[tuple, tuple[int, np.ndarray]] = {}
        self._sweeping: set[int] = set()
        self._cached = ExitStack()

    def close(self) -> None:
        self._cached.close()

    def fit(self, settings: AlsSettings, where: str = "true") -> FactorModel:
        """Fit the ratings matching a SQL predicate. The model is valid until the trainer closes."""
        if settings.shard_ratings != self._shard_ratings:
            raise ValueError(
                f"this trainer's shards hold {self._shard_ratings} ratings"
            )
        if not self._count(where):
            schemas = (f"{side}_id bigint, features array<float>" for side in SIDES)
            return FactorModel(
                *(create_small_df(self.spark, [], s) for s in schemas), settings.rank
            )

        if self._stays_in_place(settings):
            with self._sharing_cores():
                return self._fit_in_place(settings, where)
        train_df = self.ratings.filter(where)
        als_model = self._estimator(settings, where).fit(train_df)
        users = als_model.userFactors.selectExpr("bigint(id) AS user_id", "features")
        movies = als_model.itemFactors.selectExpr("bigint(id) AS movie_id", "features")
        return self._reunited(
            FactorModel(users, movies, settings.rank), train_df, settings
        )

    def holdout_error(
        self, model: FactorModel, train: str, test: str
    ) -> evaluation.HoldoutError:
        """Evaluate a model fitted with the SQL predicate `train` on the ratings matching `test`."""
        train_df = self.ratings.filter(train)
        train_stats = self._once(
            ("totals", train), lambda: evaluation.count_and_mean(train_df)
        )
        if not isinstance(model, _LazyFactorModel):
            test_df = self._once(("rows", test), lambda: self.ratings.filter(test))
            return evaluation.error_with_mean_baseline(model, test_df, *train_stats)
        blocks, parts = self._layout(train, test)
        ids = self._movie_ids(blocks)
        factors = model.held.take(
            np.searchsorted(model.movie_ids, ids), axis=0, mode="clip"
        )
        factors[~np.isin(ids, model.movie_ids)] = np.nan
        n_train, mean = train_stats
        with self._sharing_cores():
            errors = blocks.errors(*parts, factors, model.loss, mean)
        return evaluation.HoldoutError(n_train, self._count(test), *errors)

    def with_ids(self, model: FactorModel) -> FactorModel:
        """Map a fitted model's dense indexes back to the original ids."""
        users = self._index.with_ids(model.users, "user")
        return FactorModel(
            users, self._index.with_ids(model.movies, "movie"), model.rank
        )

    def fits_at_once(self, *grid: AlsSettings) -> int:
        """Return the number of concurrent fits needed to use all cores, at one task per block.

        In-place fits share the cores, and shuffle less as their concurrency increases.
        """
        max_fits = limits.CONCURRENT_FITS.get(self.spark)
        if all(map(self._stays_in_place, grid)):
            return max_fits
        target_tasks = 4 * self.spark.sparkContext.defaultParallelism
        return min(
            math.ceil(target_tasks / min(grid[0].blocks(self._count("true")))), max_fits
        )

    def fingerprint(self, settings: object) -> str:
        return fingerprint(self.ratings, (self._index.fingerprint(), settings))

    def _once(self, key: tuple, compute: Callable):
        """Return a cached value shared across fits, computing it on first access."""
        with self._locks.setdefault(key, threading.Lock()):
            if key not in self._prepared:
                self._prepared[key] = compute()
            return self._prepared[key]

    def _count(self, where: str) -> int:
        return self._once(("count", where), self.ratings.filter(where).count)

    def _stays_in_place(self, settings: AlsSettings) -> bool:
        return UserBlocks.suit(
            *(self._index.n_shards[side] for side in SIDES), settings.rank
        )

    @contextmanager
    def _sharing_cores(self) -> Iterator[None]:
        self._sweeping.add(threading.get_ident())
        try:
            yield
        finally:
            self._sweeping.remove(threading.get_ident())

    def _sweep(
        self, blocks: UserBlocks, factors: np.ndarray, loss: Loss, keys: np.ndarray
    ) -> np.ndarray:
        equations = blocks.equations_after(factors, loss, keys, len(self._sweeping))
        return solve_movies(equations, factors.shape[1], loss)

    def _estimator(self, settings: AlsSettings, where: str) -> ALS:
        user_blocks, movie_blocks = settings.blocks(self._count(where))
        return ALS(
            userCol="user_shard",
            itemCol="movie_shard",
            ratingCol="rating",
            maxIter=settings.max_iter,
            rank=settings.rank,
            regParam=settings.reg_param,
            nonnegative=settings.nonnegative,
            implicitPrefs=settings.implicit,
            alpha=settings.alpha,
            numUserBlocks=user_blocks,
            numItemBlocks=movie_blocks,
            # Checkpointing frees earlier shuffle files, so even short fits checkpoint at the end.
            checkpointInterval=min(
                max(settings.max_iter - 1, 1), _MAX_SWEEPS_PER_CHECKPOINT
            ),
            seed=settings.seed,
        )

    def _layout(self, *requested: str) -> tuple[UserBlocks, list[int]]:
        """Return user blocks covering the given predicates, and the part index of each one."""
        predicates = next(
            (c for c in self._shared_parts if set(requested) <= set(c)), requested
        )

        def build_blocks() -> UserBlocks:
            parts = {f"part_{n}": F.expr(where) for n, where in enumerate(predicates)}
            flags = (flag.alias(name) for name, flag in parts.items())
            ids = (F.col(f"{side}_shard").alias(f"{side}_id") for side in SIDES)
            df = self.ratings.select(*ids, "rating", *flags).filter(" OR ".join(parts))
            return self._cached.enter_context(
                closing(UserBlocks(df, df.count(), list(parts)))
            )

        return self._once(("layout", predicates), build_blocks), list(
            map(predicates.index, requested)
        )

    def _movie_owners(self) -> dict[int, int]:
        if not self._index.n_split_ids:
            return {}
        return self._once(("owners",), lambda: self._index.owners("movie"))

    def _movie_ids(self, blocks: UserBlocks) -> np.ndarray:
        """Return the movie index for each shard in `blocks.movies`."""
        owners = self._movie_owners()
        return np.array(
            [owners.get(shard, shard) for shard in blocks.movies.tolist()], np.int64
        )

    def _fit_in_place(self, settings: AlsSettings, where: str) -> FactorModel:
        rank = settings.rank
        alpha = settings.alpha if settings.implicit else None
        loss = Loss(settings.reg_param, settings.nonnegative, alpha)
        layout, (part,) = self._layout(where)
        blocks = self._once(
            ("blocks", where), lambda: layout.for_fitting(part, self.folder)
        )
        factors = self._swept_movies(blocks, settings, where, loss)
        ids = blocks.movies
        has_split_users = (
            self._index.n_split_ids and not self._index.split_ids("user").isEmpty()
        )
        if self._index.n_split_ids and not has_split_users:
            # Normal equations are additive across a movie's shards, so no ratings are shuffled.
            ids = self._movie_ids(blocks)
            merged = self._sweep(blocks, factors, loss, ids)
            is_split = np.isin(blocks.movies, list(self._movie_owners()))[:, None]
            factors = np.where(
                is_split, merged[np.unique(ids, return_inverse=True)[1]], factors
            )

        ids, first_indexes = np.unique(ids, return_index=True)
        vectors = {
            "movie_id": ids,
            "features": from_matrix(factors[first_indexes].astype(np.float32)),
        }
        tables = blocks.users(factors, loss), self.spark.createDataFrame(
            pa.table(vectors)
        )
        if has_split_users:
            return self._reunited(
                FactorModel(*tables, rank), self.ratings.filter(where), settings
            )
        return _LazyFactorModel(*tables, rank, ids, factors[first_indexes], loss)

    def _swept_movies(
        self, blocks: UserBlocks, settings: AlsSettings, where: str, loss: Loss
    ) -> np.ndarray:
        """Return the final movie factors, resuming from a shorter cached fit when possible."""
        rank = settings.rank
        run_key = (where, replace(settings, max_iter=1))
        completed_iters, factors = self._swept.get(run_key, (math.inf, None))
        if completed_iters > settings.max_iter:
            key = "start", where, rank, loss.alpha, settings.seed, settings.user_blocks
            equations = self._once(
                key, lambda: self._first_sums(blocks, settings, where, loss.alpha)
            )
            completed_iters = 1
            factors = solve_movies(equations, rank, loss)
        for _ in range(completed_iters, settings.max_iter):
            factors = self._sweep(blocks, factors, loss, blocks.movies)
        self._swept[run_key] = settings.max_iter, factors
        return factors

    def _first_sums(
        self, blocks: UserBlocks, settings: AlsSettings, where: str, alpha: float | None
    ) -> DataFrame:
        """Build the movies' normal equations from MLlib's random initialization.

        The initialization depends only on the user ids, so dummy movies and ratings are enough.
        """
        estimator = (
            self._estimator(settings, where).setMaxIter(0).setFinalStorageLevel("NONE")
        )
        user = F.col("user_id").cast("int")
        dummy_cols = {"user_shard": user, "movie_shard": user, "rating": F.lit(1.0)}
        initial_factors = estimator.fit(
            blocks.user_ids().withColumns(dummy_cols)
        ).userFactors
        partials = blocks.equations_from(
            initial_factors.toDF("user_id", "features"), settings.rank, alpha
        )
        return materialize(
            sum_equations(partials, "movie_id", settings.rank), self.folder
        )

    def _reunited(
        self, shards: FactorModel, train_df: DataFrame, settings: AlsSettings
    ) -> FactorModel:
        """Solve a single vector for each sharded id, and re-solve the ids this affects."""
        if not self._index.n_split_ids:
            return shards

        def filter_ratings(ids: DataFrame) -> DataFrame:
            return skew_join(
                train_df,
                materialize(ids.distinct(), self.folder),
                *ids.columns,
                "left_semi",
            )

        def solve_and_upsert(
            key: str, ratings: DataFrame, fixed: DataFrame, previous: DataFrame
        ) -> DataFrame:
            updates = least_squares.solve_side(
                ratings,
                key,
                fixed,
                settings.rank,
                reg_param=settings.reg_param,
                nonnegative=settings.nonnegative,
                alpha=settings.alpha if settings.implicit else None,
            )
            existing = previous.join(train_df.select(key).distinct(), key, "left_semi")
            return materialize(
                upsert_vectors(existing, materialize(updates, self.folder), key),
                self.folder,
            )

        split_users, split_movies = map(self._index.split_ids, SIDES)
        affected = filter_ratings(split_users)
        by_shard = affected.withColumn("movie_id", F.col("movie_shard").cast("bigint"))
        users = solve_and_upsert("user_id", by_shard, shards.movies, shards.users)
        affected = filter_ratings(split_movies.union(affected.select("movie_id")))
        movies = solve_and_upsert("movie_id", affected, users, shards.movies)
        affected = filter_ratings(split_users.union(affected.select("user_id")))
        return FactorModel(
            solve_and_upsert("user_id", affected, movies, users), movies, settings.rank
        )


def _checked_rating() -> Column:
    """Return the `rating` column, raising an error on values outside the float32 range.

    MLlib trains in 32-bit floats, where a single infinite rating would corrupt many vectors.
    """
    message = F.format_string(
        "the rating %s is beyond the range of 32-bit floats", "rating"
    )
    is_too_large = F.abs("rating") > float(np.finfo(np.float32).max)
    return F.when(is_too_large, F.raise_error(message)).otherwise(F.col("rating"))


@contextmanager
def als_trainer(
    ratings: DataFrame,
    settings: AlsSettings = AlsSettings(),
    splits: Sequence[Split] = (),
) -> Iterator[AlsTrainer]:
    """Yield a trainer for valid ratings, sharded according to `settings`, and close it on exit.

    Extra columns are preserved in `trainer.ratings` so that `fit` can filter on them. Any `splits`
    declared up front share a single shuffle of the ratings, which only affects performance.
    """
    with storage.scratch_folder(ratings.sparkSession) as folder:
        with closing(
            AlsTrainer(ratings, settings.shard_ratings, folder, splits)
        ) as trainer:
            yield trainer


def fit_als(
    ratings: DataFrame,
    settings: AlsSettings = AlsSettings(),
    *,
    user_col: str = "user_id",
    movie_col: str = "movie_id",
    rating_col: str = "rating",
) -> FactorModel:
    """Fit a model on rows with non-null ids and a finite rating. Rows are not deduplicated."""
    train_df = ratings.select(
        F.col(user_col).cast("bigint").alias("user_id"),
        F.col(movie_col).cast("bigint").alias("movie_id"),
        F.col(rating_col).cast("double").alias("rating"),
    )
    with als_trainer(train_df, settings) as trainer:
        return trainer.with_ids(trainer.fit(settings)).materialized()


def fit_and_save(
    ratings: DataFrame,
    registry: ModelRegistry,
    settings: AlsSettings = AlsSettings(),
    **details,
) -> int:
    """Fit a model, save it to the registry with its settings, and return its version."""
    with als_trainer(
        ratings.select("user_id", "movie_id", "rating"), settings
    ) as trainer:
        return registry.save(
            trainer.with_ids(trainer.fit(settings)), asdict(settings) | details
        )


def as_implicit_ratings(counts: DataFrame) -> DataFrame:
    """Convert `n_accesses` to the `rating` column used to train an implicit feedback model."""
    return counts.withColumn("rating", F.col("n_accesses").cast("double")).drop(
        "n_accesses"
    )
