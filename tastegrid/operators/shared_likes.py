"""Item-based collaborative filtering from co-occurring likes, without a trained model."""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.columns import is_liked
from tastegrid.functions.vectors import truncated_score_key
from tastegrid.operators.neighbours import SIMILARITY_DECIMALS
from tastegrid.operators.recommend import DEFAULT_TOP_K
from tastegrid.operators.skew import join_partitioned_by_user, top_per_group
from tastegrid.runtime import limits
from tastegrid.runtime.staging import (
    materialize,
    shuffle_partitions,
    partitions_for_row_count,
)

_PAIRS_PER_CHUNK = 1 << 21

# Likes scored per task. Each explodes to one row per neighbour, which the planner cannot estimate.
_SCORED_LIKES = 100_000


def get_distinct_likes(ratings: DataFrame) -> DataFrame:
    """Return the distinct user-movie pairs with at least one rating that counts as a like.

    Each user's rows are contiguous, so later shuffles by user can combine and compress them.
    """
    likes_by_user = ratings.filter(is_liked()).groupBy("user_id")
    return likes_by_user.agg(F.explode(F.collect_set("movie_id")).alias("movie_id"))


def movie_neighbours(likes: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Return each movie's k nearest neighbours as `neighbour_id` and `similarity`.

    Uses cosine similarity: the number of users who like both movies, divided by the square root
    of the product of their like counts. `likes` should be materialized.
    """
    like_counts = materialize(
        likes.groupBy("movie_id").agg(F.count("*").alias("likers"))
    )
    pairs = _count_cooccurrences(likes, like_counts.count())
    for side in ("a", "b"):
        # A movie has at most one pair for each other movie, so these join keys are not hot.
        pairs = pairs.join(like_counts.toDF(side, f"{side}_likers"), side)
    similarity = F.col("shared") / F.sqrt(
        F.col("a_likers").cast("double") * F.col("b_likers")
    )
    symmetric_pairs = F.stack(F.lit(2), "a", "b", "b", "a").alias(
        "movie_id", "neighbour_id"
    )
    order_cols = [
        truncated_score_key(F.col("similarity"), SIMILARITY_DECIMALS).desc(),
        "neighbour_id",
    ]
    similarities = pairs.select(symmetric_pairs, similarity.alias("similarity"))
    return top_per_group(similarities, ["movie_id"], order_cols, k)


def recommend_by_neighbours(
    likes: DataFrame, neighbours: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each user's top k movies by `score`, the total similarity to `n_sources` liked movies.

    Neighbours are joined to each like as one array, and each user is scored and ranked in a single
    task. Likes and scores per user are bounded by the movie count. `likes` should be materialized.
    """
    neighbours_col = F.collect_list(F.struct("neighbour_id", "similarity")).alias(
        "nearest"
    )
    # Materialize because Spark does not split a skewed join that directly follows an aggregation.
    neighbour_lists = materialize(neighbours.groupBy("movie_id").agg(neighbours_col))
    joined = join_partitioned_by_user(
        likes,
        neighbour_lists,
        "movie_id",
        tasks=partitions_for_row_count(likes, _SCORED_LIKES),
    )
    candidates = joined.select("user_id", F.inline("nearest"))
    scored = candidates.groupBy("user_id", F.col("neighbour_id").alias("movie_id")).agg(
        F.sum("similarity").alias("score"), F.count("*").alias("n_sources")
    )
    order_cols = [
        truncated_score_key(F.col("score"), SIMILARITY_DECIMALS).desc(),
        "movie_id",
    ]
    top_k = top_per_group(scored, ["user_id"], order_cols, k)
    return top_k.select("user_id", "position", "movie_id", "score", "n_sources")


def _count_cooccurrences(likes: DataFrame, n_movies: int) -> DataFrame:
    """Count the users who like both movies `a` and `b` as `shared`, omitting zero counts.

    This is a blocked product of the sparse likes matrix with its transpose. Each tile covers two
    movie blocks and one user bucket, and its pairs are aggregated before the next shuffle. This
    spreads a very active user's likes across blocks, and a hot movie's likes across buckets.
    """
    spark = likes.sparkSession
    n_blocks = math.ceil(max(n_movies, 1) / limits.BLOCK_MOVIES.get(spark))
    n_user_buckets = likes.count() // (n_blocks * limits.BLOCK_RATINGS.get(spark)) + 1
    tile = F.struct(
        "a_block", "b_block", F.pmod(F.xxhash64("user_id"), F.lit(n_user_buckets))
    )
    block_pairs = _block_pairs(likes, n_blocks)
    tiles = block_pairs.select(tile.alias("tile"), "a", "b").repartition(
        shuffle_partitions(likes), "tile"
    )
    tile_counts = tiles.groupBy("tile").applyInArrow(
        _count_tile, "a bigint, b bigint, shared bigint"
    )
    return tile_counts.groupBy("a", "b").agg(F.sum("shared").alias("shared"))


def _block_pairs(likes: DataFrame, n_blocks: int) -> DataFrame:
    """Return each user's liked movies `a` in `a_block` and `b` in `b_block` that form any pairs."""

    def get_block_id(movie_id: Column) -> Column:
        return F.pmod(F.xxhash64(movie_id), F.lit(n_blocks))

    def build_block(block_id: Column) -> Column:
        return F.struct(
            block_id,
            F.filter("movies", lambda movie_id: get_block_id(movie_id) == block_id),
        )

    user_movies = likes.groupBy("user_id").agg(
        F.collect_list("movie_id").alias("movies")
    )
    blocks = F.transform(
        F.array_distinct(F.transform("movies", get_block_id)), build_block
    )
    pairs = user_movies.filter(F.size("movies") > 1).select(
        "user_id", blocks.alias("blocks")
    )
    for side in ("a", "b"):
        pairs = pairs.select("*", F.inline("blocks").alias(f"{side}_block", side))
    return pairs.filter(
        "a_block < b_block OR (a_block = b_block AND size(a) > 1)"
    ).drop("blocks")


def _count_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a tile's pairs batch by batch, so memory scales with its movies rather than users."""
    a_ids = b_ids = np.empty(0, np.int64)
    counts = np.zeros((0, 0), np.int64)
    for batch in filter(len, batches):
        tile = batch["tile"][0].as_py()
        prev_ids = (a_ids, b_ids)
        a, b = (pc.list_flatten(batch[side]).dictionary_encode() for side in ("a", "b"))
        a_ids = np.union1d(a_ids, a.dictionary)
        b_ids = np.union1d(b_ids, b.dictionary)
        if counts.shape != (len(a_ids), len(b_ids)):
            prev_counts = counts
            counts = np.zeros((len(a_ids), len(b_ids)), np.int64)
            counts[np.ix_(*map(np.searchsorted, (a_ids, b_ids), prev_ids))] = (
                prev_counts
            )
        rows = np.searchsorted(a_ids, a.dictionary)[a.indices.to_numpy()]
        _add_pairs(
            counts,
            batch,
            rows,
            np.searchsorted(b_ids, b.dictionary)[b.indices.to_numpy()],
        )

    if tile["a_block"] == tile["b_block"]:
        counts = np.triu(counts, 1)
    rows, columns = np.nonzero(counts)
    yield pa.record_batch(
        {"a": a_ids[rows], "b": b_ids[columns], "shared": counts[rows, columns]}
    )


def _add_pairs(
    counts: np.ndarray, batch: pa.RecordBatch, a: np.ndarray, b: np.ndarray
) -> None:
    """Add each user's pairs to `counts`, given the likes' row (`a`) and column (`b`) indexes."""
    b_lengths = pc.list_value_length(batch["b"]).to_numpy().astype(np.int64)
    user_indexes = pc.list_parent_indices(batch["a"]).to_numpy()
    pairs_per_like = b_lengths[user_indexes]
    b_ends = np.cumsum(b_lengths)[user_indexes]
    _, chunk_starts = np.unique(
        np.cumsum(pairs_per_like) // _PAIRS_PER_CHUNK, return_index=True
    )
    for start, end in pairwise([*chunk_starts, len(a)]):
        n = pairs_per_like[start:end]
        column_indexes = b[
            np.repeat(b_ends[start:end] - np.cumsum(n), n) + np.arange(n.sum())
        ]
        np.add.at(
            counts.ravel(),
            np.repeat(a[start:end] * counts.shape[1], n) + column_indexes,
            1,
        )
