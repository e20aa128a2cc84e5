"""ALS sweeps that avoid shuffling user factors, for ratings with far more users than movies.

The ratings are partitioned by user once. In a sweep, each task solves its user factors with the
movie factors fixed and accumulates them directly into the movies' normal equations. Only those
partial sums are shuffled, and their size scales with the number of movies rather than users.
Held-out ratings are co-located in their user's block, so evaluation needs no shuffle.
"""

import copy
import io
import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import chain, pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.columns import USER_MOVIE_KEY
from tastegrid.functions.nnls import solve_nonnegative_dual, solve_nonnegative
from tastegrid.functions.vectors import from_matrix, to_matrix
from tastegrid.operators.equations import (
    EQUATIONS_SCHEMA,
    Batches,
    sum_equations,
    sorted_runs,
)
from tastegrid.operators.least_squares import SOLUTION_SCHEMA, solver
from tastegrid.runtime import limits
from tastegrid.runtime.staging import materialize, create_small_df

# Approximate max ratings per block. Each task emits sums for all movies, so none gets far fewer.
_RATINGS_AT_ONCE = 1_000_000

# Shared across all concurrent fits. The extra tasks keep cores busy while a fit solves its movies.
_TASKS_PER_CORE = 1.3

# A rating's membership in data splits (parts) is stored as a single integer bitmask.
MAX_PARTS = 62

# Per-task memory limit for the movies' normal equations.
_MAX_CATALOG_SUM_BYTES = 128 << 20

# Array elements per solve chunk and per gather chunk, sized to fit in the CPU cache.
_ENTRIES_PER_CHUNK = 1 << 19
_GATHER_CHUNK_SIZE = 1 << 16

_BLOCKS_SCHEMA = "block int, content binary"


class Loss(NamedTuple):
    """Parameters of the loss function. Setting `alpha` enables implicit feedback."""

    reg_param: float
    nonnegative: bool
    alpha: float | None


class _Block(NamedTuple):
    """A block of `users` sorted by rating `counts`, with per-rating arrays in the same order."""

    users: np.ndarray
    counts: np.ndarray
    movies: np.ndarray
    ratings: np.ndarray
    parts: np.ndarray | None = None

    def user_sums(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.counts.cumsum() - self.counts)

    def is_in(self, part: int) -> np.ndarray:
        return self.parts & (1 << part) != 0

    def only(self, kept: np.ndarray) -> Self:
        """Filter ratings by the `kept` mask, dropping `parts` and users with no ratings left."""
        if kept.all():
            return self._replace(parts=None)
        kept_counts = self.user_sums(kept.astype(np.int64))
        order = np.argsort(kept_counts, kind="stable")[
            np.count_nonzero(kept_counts == 0) :
        ]
        counts = kept_counts[order]
        shifts = (kept_counts.cumsum()[order] - counts.cumsum()).repeat(counts)
        indices = np.flatnonzero(kept)[shifts + np.arange(len(shifts))]
        return _Block(
            self.users[order], counts, self.movies[indices], self.ratings[indices]
        )

    def for_fitting(self, part: int) -> Self:
        """Return one split, with ratings rounded to float32 to match MLlib's training precision."""
        block = self.only(self.is_in(part))
        return block._replace(
            ratings=block.ratings.astype(np.float32).astype(np.float64)
        )


class UserBlocks:
    """Valid ratings, partitioned by user into compact blocks and cached until `close`.

    Movie factors are passed as a matrix with one row for each of the sorted ids in `movies`.
    `parts` names the boolean columns that define training or test splits. Methods refer to a split
    by its index in `parts`.
    """

    def __init__(self, ratings: DataFrame, n_ratings: int, parts: Sequence[str] = ()):
        spark = self._spark = ratings.sparkSession
        cores = spark.sparkContext.defaultParallelism
        n_waves = math.ceil(n_ratings / (cores * limits.BLOCK_RATINGS.get(spark)))
        single_wave_tasks = min(math.ceil(n_ratings / _RATINGS_AT_ONCE), cores)
        self._tasks = single_wave_tasks if n_waves == 1 else n_waves * cores
        self._n_blocks = self._tasks * math.ceil(
            n_ratings / (self._tasks * _RATINGS_AT_ONCE)
        )
        movies = self.movies = np.sort(
            ratings.select("movie_id").distinct().toArrow()[0]
        )

        def pack_block(payloads: pa.Table) -> pa.Table:
            table = _deserialize_arrow(payloads)
            user, movie, rating = (
                table[name].to_numpy() for name in (*USER_MOVIE_KEY, "rating")
            )
            bitmasks = table["parts"].to_numpy() if parts else None
            content = _encode_block(
                _build_block(user, np.searchsorted(movies, movie), rating, bitmasks)
            )
            return pa.table({"block": payloads["block"][:1], "content": [content]})

        split_flags = [
            F.when(F.col(name), 1 << n).otherwise(0) for n, name in enumerate(parts)
        ]
        bitmask_cols = [sum(split_flags).alias("parts")] if parts else []
        payloads = self._bundled(
            ratings.select(*USER_MOVIE_KEY, "rating", *bitmask_cols)
        )
        grouped = payloads.repartitionById(self._tasks, "block").groupBy("block")
        packed = self._with_task(grouped.applyInArrow(pack_block, _BLOCKS_SCHEMA))
        self._blocks = self._blocks_by_task = packed.repartitionById(
            self._tasks, "task"
        ).persist()
        self._blocks.count()

    @staticmethod
    def suit(n_users: int, n_movies: int, rank: int) -> bool:
        """Return whether the movie equations fit in a task and are smaller than the user factors."""
        fits_in_memory = 8 * n_movies * rank * rank <= _MAX_CATALOG_SUM_BYTES
        return fits_in_memory and n_movies * (rank + 3) / 2 < n_users

    def close(self) -> None:
        self._blocks.unpersist()

    def for_fitting(self, part: int, folder: str) -> Self:
        """Return the blocks of one non-empty split, materialized to `folder` without a shuffle."""
        all_movies = self.movies

        def list_movies(batches: Batches) -> Batches:
            is_rated = np.zeros(len(all_movies), bool)
            for block in _decode_blocks(batches):
                is_rated[block.movies[block.is_in(part)]] = True
            yield pa.record_batch({"movie_id": all_movies[is_rated].astype(np.int64)})

        rated_movies = self._blocks.mapInArrow(
            list_movies, "movie_id bigint"
        ).distinct()
        movies = np.sort(rated_movies.toArrow()[0])
        movie_indices = np.searchsorted(movies, all_movies)

        def filter_blocks(batches: Batches) -> Batches:
            for batch in batches:
                for row, full_block in enumerate(_decode_blocks([batch])):
                    block = full_block.for_fitting(part)
                    if len(block.users):
                        block_id = batch["block"].slice(row, 1)
                        content = _encode_block(
                            block._replace(movies=movie_indices[block.movies])
                        )
                        yield pa.record_batch({"block": block_id, "content": [content]})

        subset = copy.copy(self)
        subset.movies = movies
        subset._blocks = materialize(
            self._blocks.mapInArrow(filter_blocks, _BLOCKS_SCHEMA), folder
        )
        by_task = self._with_task(subset._blocks).repartitionById(self._tasks, "task")
        subset._blocks_by_task = by_task
        return subset

    def errors(
        self,
        train_part: int,
        test_part: int,
        movie_factors: np.ndarray,
        loss: Loss,
        baseline: float,
    ) -> tuple[int, float | None, float | None]:
        """Solve the user factors on `train_part` and evaluate on `test_part` in the same task.

        Movies without factors have NaN rows in `movie_factors`. Returns the number of scored
        ratings, their RMSE using float32 factors, and the RMSE of always predicting `baseline`.
        """

        def score_blocks(batches: Batches) -> Batches:
            is_known = ~np.isnan(movie_factors[:, 0])
            y = movie_factors.astype(np.float32)
            step = _GATHER_CHUNK_SIZE // movie_factors.shape[1] + 1
            n_scored, model_sse, baseline_sse = 0, 0.0, 0.0
            for full_block in _decode_blocks(batches):
                block = full_block.for_fitting(train_part)
                x = _solve_users(block, movie_factors, loss).astype(np.float32)
                indices = pc.index_in(
                    full_block.users, pa.array(block.users)
                ).fill_null(-1)
                user_indices = indices.to_numpy().repeat(full_block.counts)
                rows = np.flatnonzero(
                    full_block.is_in(test_part)
                    & is_known[full_block.movies]
                    & (user_indices >= 0)
                )
                n_scored += len(rows)
                for chunk in np.split(rows, range(step, len(rows), step)):
                    vectors = x.take(user_indices[chunk], axis=0), y.take(
                        full_block.movies[chunk], axis=0
                    )
                    scores = np.einsum("nk,nk->n", *vectors, dtype=np.float64)
                    model_sse += np.square(scores - full_block.ratings[chunk]).sum()
                    baseline_sse += np.square(
                        baseline - full_block.ratings[chunk]
                    ).sum()
            yield pa.record_batch(
                {"n": [n_scored], "model": [model_sse], "base": [baseline_sse]}
            )

        sums = self._blocks.mapInArrow(
            score_blocks, "n bigint, model double, base double"
        )
        rmse_cols = (
            F.sqrt(F.try_divide(F.sum(name), F.sum("n"))) for name in ("model", "base")
        )
        return tuple(sums.agg(F.sum("n"), *rmse_cols).first())

    def user_ids(self) -> DataFrame:
        def list_users(batches: Batches) -> Batches:
            return (
                pa.record_batch({"user_id": block.users})
                for block in _decode_blocks(batches)
            )

        return self._blocks.mapInArrow(list_users, "user_id bigint")

    def equations_from(
        self, users: DataFrame, rank: int, alpha: float | None = None
    ) -> DataFrame:
        """Compute every movie's partial normal equations from the users' `features`."""
        movies = self.movies

        def join_factors(packed: pa.Table, payloads: pa.Table) -> Iterator[tuple]:
            vectors = _deserialize_arrow(payloads)
            ids = vectors["user_id"].combine_chunks().cast(pa.int64())
            for block in _decode_blocks(packed.to_batches()):
                matched = block.only(
                    np.asarray(pc.is_in(block.users, ids)).repeat(block.counts)
                )
                if len(matched.users):
                    yield matched, to_matrix(vectors["features"])[
                        pc.index_in(matched.users, ids)
                    ]

        def sum_blocks(packed: pa.Table, payloads: pa.Table) -> pa.Table:
            filters = (
                pc.field("block") == block_id for block_id in payloads["block"].unique()
            )
            joined = (
                join_factors(packed.filter(expr), payloads.filter(expr))
                for expr in filters
            )
            return pa.table(
                _build_movie_equations(chain.from_iterable(joined), movies, rank, alpha)
            )

        payloads = self._bundled(users).repartitionById(self._tasks, "task")
        cogrouped = self._blocks_by_task.groupBy("task").cogroup(
            payloads.groupBy("task")
        )
        return cogrouped.applyInArrow(
            sum_blocks, f"movie_id bigint, {EQUATIONS_SCHEMA}"
        )

    def equations_after(
        self,
        movie_factors: np.ndarray,
        loss: Loss,
        keys: np.ndarray,
        concurrent_fits: int = 1,
    ) -> DataFrame:
        """Solve the user factors and return each task's partial movie equations, keyed by `keys`.

        Each task emits sums for all movies and processes its blocks one at a time, so this uses
        only as many tasks as are needed to fill this fit's share of the cores.
        """
        cores = self._spark.sparkContext.defaultParallelism
        n_tasks = min(math.ceil(_TASKS_PER_CORE * cores / concurrent_fits), cores)

        def sum_blocks(batches: Batches) -> Batches:
            solved = (
                (block, _solve_users(block, movie_factors, loss))
                for block in _decode_blocks(batches)
            )
            yield _build_movie_equations(
                solved, keys, movie_factors.shape[1], loss.alpha
            )

        coalesced = self._blocks.coalesce(max(n_tasks, 2))
        return coalesced.mapInArrow(sum_blocks, f"movie_id bigint, {EQUATIONS_SCHEMA}")

    def users(self, movie_factors: np.ndarray, loss: Loss) -> DataFrame:
        """Return each user's `features` as float32, solved with `movie_factors` fixed."""

        def solve_blocks(batches: Batches) -> Batches:
            for block in _decode_blocks(batches):
                x = _solve_users(block, movie_factors, loss).astype(np.float32)
                yield pa.record_batch(
                    {"user_id": block.users, "features": from_matrix(x)}
                )

        solved = self._blocks.mapInArrow(
            solve_blocks, "user_id bigint, features array<float>"
        )
        # The planner would estimate the factors to be smaller than the blocks and broadcast them.
        # A union with an empty RDD makes the size unknown, so it waits for runtime statistics.
        empty_df = self._spark.createDataFrame(
            self._spark.sparkContext.emptyRDD(), solved.schema
        )
        return solved.union(empty_df)

    def users_with_loss(
        self, movies: DataFrame, reg_param: float, nonnegative: bool
    ) -> DataFrame:
        """Return user factors and loss terms, as `solver` does, from explicit ratings of `movies`."""
        vectors = movies.select("movie_id", "features").toArrow().sort_by("movie_id")
        is_known = np.isin(self.movies, vectors["movie_id"])
        if not is_known.any():
            return create_small_df(
                self._spark, [], f"user_id bigint, {SOLUTION_SCHEMA}"
            )
        movie_indices = np.searchsorted(vectors["movie_id"], self.movies)
        movie_factors = to_matrix(vectors["features"]).take(
            movie_indices, axis=0, mode="clip"
        )

        def solve_blocks(batches: Batches) -> Batches:
            for full_block in _decode_blocks(batches):
                block = full_block.only(is_known[full_block.movies])
                x = _solve_users(
                    block, movie_factors, Loss(reg_param, nonnegative, None)
                )
                scores = sum(
                    u.repeat(block.counts) * m[block.movies]
                    for u, m in zip(x.T, movie_factors.T)
                )
                movie_squared_norms = np.square(movie_factors).sum(axis=1)[block.movies]
                yield pa.record_batch(
                    {
                        "user_id": block.users,
                        "features": from_matrix(x),
                        "n_ratings": block.counts,
                        "squared_error": block.user_sums(
                            np.square(scores - block.ratings)
                        ),
                        "penalty": reg_param * block.counts * np.square(x).sum(axis=1),
                        "held_penalty": reg_param
                        * block.user_sums(movie_squared_norms),
                    }
                )

        return self._blocks.mapInArrow(
            solve_blocks, f"user_id bigint, {SOLUTION_SCHEMA}"
        )

    def _bundled(self, df: DataFrame) -> DataFrame:
        """Serialize rows into compressed payloads per user block, leaving fewer rows to sort."""

        def serialize_by_block(batches: Batches) -> Batches:
            for run in sorted_runs(batches, "block"):
                block_ids, offsets = np.unique(run["block"], return_index=True)
                content, spans = run.drop_columns("block"), pairwise(
                    [*offsets, len(run)]
                )
                payloads = pa.array(
                    [_serialize_arrow(content[a:b]) for a, b in spans], pa.binary()
                )
                yield pa.record_batch({"block": block_ids, "content": payloads})

        block = F.pmod(F.hash(F.col("user_id").cast("bigint")), F.lit(self._n_blocks))
        return self._with_task(
            df.withColumn("block", block).mapInArrow(serialize_by_block, _BLOCKS_SCHEMA)
        )

    def _with_task(self, blocks: DataFrame) -> DataFrame:
        return blocks.withColumn("task", F.col("block") % self._tasks)


def solve_movies(equations: DataFrame, rank: int, loss: Loss) -> np.ndarray:
    """Sum and solve partial normal equations, returning a factor matrix sorted by `movie_id`."""
    solve_fn = solver(
        "movie_id", reg_param=loss.reg_param, nonnegative=loss.nonnegative
    )
    solved = sum_equations(equations, "movie_id", rank, then=solve_fn)
    return to_matrix(
        solved.select("movie_id", "features").toArrow().sort_by("movie_id")[1]
    )


def _serialize_arrow(batch: pa.RecordBatch) -> bytes:
    buffer = io.BytesIO()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(buffer, batch.schema, options=options) as stream:
        stream.write(batch)
    return buffer.getvalue()


def _deserialize_arrow(payloads: pa.Table) -> pa.Table:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    streams = (
        pa.ipc.open_stream(blob.as_py(), options=options)
        for blob in payloads["content"]
    )
    return pa.concat_tables(stream.read_all() for stream in streams)


def _build_block(
    user: np.ndarray,
    movie: np.ndarray,
    rating: np.ndarray,
    parts: np.ndarray | None = None,
) -> _Block:
    users, inverse, counts = np.unique(user, return_inverse=True, return_counts=True)
    order = np.argsort(counts, kind="stable")
    rating_order = np.argsort(np.argsort(order)[inverse] << 32 | movie)
    columns = (
        values[rating_order] for values in (movie, rating, parts) if values is not None
    )
    return _Block(users[order].astype(np.int64), counts[order], *columns)


def _encode_block(block: _Block) -> bytes:
    """Serialize a block's arrays using lossless downcasting and dictionary encoding."""
    arrays = [block.users, _downcast(block.counts), _downcast(block.movies)]
    for values in (block.ratings, block.parts):
        if values is not None:
            encoded = pc.dictionary_encode(values)
            arrays += [
                encoded.dictionary.to_numpy(),
                _downcast(encoded.indices.to_numpy()),
            ]
    buffer = io.BytesIO()
    for array in arrays:
        np.save(buffer, array)
    return buffer.getvalue()


def _decode_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[_Block]:
    for batch in batches:
        for blob in batch["content"]:
            buffer = io.BytesIO(encoded := blob.as_py())
            users, counts, movies, rating_values, rating_codes = (
                np.load(buffer) for _ in range(5)
            )
            has_parts = buffer.tell() < len(encoded)
            parts = np.load(buffer).take(np.load(buffer)) if has_parts else None
            ratings = rating_values.astype(np.float64).take(rating_codes)
            yield _Block(users, counts.astype(np.int64), movies, ratings, parts)


def _downcast(values: np.ndarray) -> np.ndarray:
    return values.astype(np.min_scalar_type(values.max()))


def _solve_users(block: _Block, movie_factors: np.ndarray, loss: Loss) -> np.ndarray:
    """Solve user factors, using the dual form where supported for users with few ratings."""
    rank = movie_factors.shape[1]
    counts = block.counts
    x = np.empty((len(counts), rank))
    offsets = counts.cumsum() - counts
    supports_dual = loss.nonnegative and loss.alpha is None
    n_dual = np.searchsorted(counts, 0.7 * rank) if supports_dual else 0
    for chunk in _chunk_by_band(
        counts[:n_dual], counts.clip(min=4) * rank, _ENTRIES_PER_CHUNK // 2
    ):
        indices = offsets[chunk, None] + np.arange(counts[chunk.start])
        y = movie_factors.take(block.movies[indices], axis=0)
        r = block.ratings[indices]
        x[chunk] = solve_nonnegative_dual(y, r, loss.reg_param * counts[chunk])

    padded = _pad_vectors(movie_factors)
    shared_gram = movie_factors.T @ movie_factors
    step = max(_ENTRIES_PER_CHUNK // (rank * rank), 1)
    for chunk in (
        slice(start, start + step) for start in range(n_dual, len(counts), step)
    ):
        sums = _build_normal_equations(
            offsets[chunk],
            counts[chunk],
            block.movies,
            block.ratings,
            padded,
            loss.alpha,
        )
        system = sums[:, :, :rank]
        moment = sums[:, :, rank]
        np.einsum("nii->ni", system)[:] += loss.reg_param * counts[chunk, None]
        if loss.alpha is not None:
            system += shared_gram
        if loss.nonnegative:
            x[chunk] = solve_nonnegative(system, moment, sparse=loss.alpha is not None)
        else:
            x[chunk] = np.linalg.solve(system, moment[:, :, None])[:, :, 0]
    return x


def _chunk_by_band(
    bands: np.ndarray, sizes: np.ndarray, max_size: int
) -> Iterator[slice]:
    """Split keys with ascending `sizes` into single-band slices of up to `max_size`, or one key."""
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(bands, prepend=-1)), len(bands)]
    ):
        step = max(max_size // sizes[end - 1], 1)
        yield from (
            slice(offset, min(offset + step, end)) for offset in range(start, end, step)
        )


def _pad_vectors(vectors: np.ndarray) -> np.ndarray:
    """Append a zero row to use for missing ratings, and a column to hold the rating value."""
    return np.pad(vectors, (0, 1))


def _build_normal_equations(
    offsets: np.ndarray,
    counts: np.ndarray,
    factor_indices: np.ndarray,
    ratings: np.ndarray,
    padded: np.ndarray,
    alpha: float | None,
) -> np.ndarray:
    """Return each key's full `gram` matrix, augmented with its `moment` as the last column.

    A key's `ratings` and `factor_indices` (rows of `padded`) are contiguous, starting at its entry
    in `offsets`. `counts` must be ascending, so that similarly sized keys share a batched matmul.
    """
    rank = padded.shape[1] - 1
    sums = np.empty((len(counts), rank, rank + 1))
    chunk_size = _GATHER_CHUNK_SIZE // rank + 1
    for chunk in _chunk_by_band(np.floor(4 * np.log2(counts)), counts, chunk_size):
        max_count = counts[chunk.stop - 1]
        for start in range(0, max_count, chunk_size):
            positions = np.arange(start, min(start + chunk_size, max_count))
            indices = offsets[chunk, None] + positions
            factor_rows = factor_indices.take(indices, mode="clip").astype(np.intp)
            factor_rows[positions >= counts[chunk, None]] = len(padded) - 1
            y = padded.take(factor_rows, axis=0)
            r = ratings.take(indices, mode="clip")
            weighted = y if alpha is None else y * (alpha * r[:, :, None])
            weighted[:, :, rank] = r if alpha is None else 1 + alpha * r
            if start:
                sums[chunk] += y[:, :, :rank].mT @ weighted
            else:
                np.matmul(y[:, :, :rank].mT, weighted, out=sums[chunk])
    return sums


def _build_movie_equations(
    solved: Iterable[tuple[_Block, np.ndarray]],
    keys: np.ndarray,
    rank: int,
    alpha: float | None,
) -> pa.RecordBatch:
    """Accumulate every movie's normal equations from (block, user factors) pairs."""
    counts = np.zeros(len(keys), np.int64)
    squares = np.zeros(len(keys))
    sums = np.zeros((len(keys), rank, rank + 1))
    for block, x in solved:
        order = np.argsort(block.movies, kind="stable")
        user_indices = (
            np.arange(len(x), dtype=np.int32).repeat(block.counts).take(order)
        )
        ratings = block.ratings.take(order)
        lengths = np.bincount(block.movies, None, len(keys))
        offsets = lengths.cumsum() - lengths
        rated = np.flatnonzero(lengths)
        counts += lengths
        squares[rated] += np.add.reduceat(np.square(ratings), offsets[rated])
        rated = rated[np.argsort(lengths[rated])]
        sums[rated] += _build_normal_equations(
            offsets[rated],
            lengths[rated],
            user_indices,
            ratings,
            _pad_vectors(x),
            alpha,
        )
        if alpha is not None:
            sums[:, :, :rank] += x.T @ x
    scalars = {
        "movie_id": keys.astype(np.int64),
        "n_ratings": counts,
        "rating_squares": squares,
    }
    upper_triangles = sums[:, *np.triu_indices(rank)]
    moments = sums[:, :, rank]
    arrays = {"gram": from_matrix(upper_triangles), "moment": from_matrix(moments)}
    return pa.record_batch(scalars | arrays)
