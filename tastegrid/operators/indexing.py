"""Dense 32-bit indexes for 64-bit user and movie ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.operators.skew import hash_join, skew_join, number_rows
from tastegrid.runtime.staging import (
    cached,
    fingerprint,
    materialize,
    shuffle_partitions,
)

SIDES = ("user", "movie")

_DUPLICATES_PER_RUN = 10_000


def ids_by_side(df: DataFrame) -> DataFrame:
    """Unpivot user and movie ids into `side` ('user' or 'movie') and `id`, dropping null ids."""
    stacked_ids = F.stack(
        F.lit(2), F.lit("user"), "user_id", F.lit("movie"), "movie_id"
    )
    return df.select(stacked_ids.alias("side", "id")).filter(F.col("id").isNotNull())


def with_dense_ids(ids: DataFrame) -> DataFrame:
    """Add `dense_id`, a 0-based index over the distinct rows of each `side` in ascending order.

    The job fails if a side's index overflows a 32-bit integer.
    """
    numbered = number_rows(
        ids, "side", [name for name in ids.columns if name != "side"]
    )
    overflow_error = F.raise_error(F.lit("there are more ids than 32-bit indexes"))
    dense_id = F.coalesce((F.col("position") - 1).try_cast("int"), overflow_error)
    return numbered.select(*ids.columns, dense_id.alias("dense_id"))


class ShardedIndex:
    """Dense indexes for user and movie ids and their shards of up to about `shard_ratings` ratings.

    Indexes preserve id order. An id's first shard uses the id's index, and additional shards are
    numbered after all ids. Ratings are assigned to shards using exact counts and a row hash, with
    duplicates distributed round-robin, so the result is independent of the input partitioning.
    """

    def __init__(self, ratings: DataFrame, shard_ratings: int, folder: str):
        self._ratings = ratings
        n_shards = F.ceil(F.count("*") / shard_ratings).alias("n_shards")
        ids = ids_by_side(ratings).groupBy("side", "id").agg(n_shards)
        shard = F.explode(F.sequence(F.lit(0), F.col("n_shards") - 1)).alias("shard")
        with cached(ids.select("side", shard, "id", "n_shards")) as shards:
            self._table = materialize(with_dense_ids(shards), folder)
        self._split = materialize(
            self._table.filter("shard = 0 AND n_shards > 1"), folder
        )
        self.n_split_ids = self._split.count()
        # Materialize movies separately so the planner can tell when they fit in a broadcast.
        movies = materialize(_filter_by_side(self._table, "movie"), folder)
        self._shards = {"user": _filter_by_side(self._table, "user"), "movie": movies}
        self.n_shards = {side: shards.count() for side, shards in self._shards.items()}

    def indexed_ratings(self) -> DataFrame:
        """Return the ratings with ids replaced by indexes, plus `user_shard` and `movie_shard`."""
        columns, df = self._ratings.columns, self._ratings
        if not self.n_split_ids:
            for side in SIDES:
                shards = self._shards[side].select("id", "dense_id")
                shards = shards.toDF(f"{side}_id", f"{side}_shard")
                df = hash_join(df, shards, self.n_shards[side], [f"{side}_id"])
            indexes = {
                f"{side}_id": F.col(f"{side}_shard").cast("bigint") for side in SIDES
            }
            return df.withColumns(indexes).select(*columns, "user_shard", "movie_shard")

        for side in SIDES:
            split_ids = _filter_by_side(self._split, side).select(
                "id", F.struct("n_shards", "dense_id")
            )
            df = skew_join(
                df, split_ids.toDF(f"{side}_id", f"_{side}"), f"{side}_id", "left"
            )
        is_unsplit = F.isnull("_user") & F.isnull("_movie")
        numbered = _number_duplicates(df.filter(~is_unsplit))
        df = df.filter(is_unsplit).withColumn("_copy", F.lit(0)).union(numbered)

        indexes = {}
        for side in SIDES:
            shard_hash = F.shiftrightunsigned(
                F.xxhash64(F.lit(side), *columns), 2
            ) + F.col("_copy")
            shard = F.coalesce(shard_hash % F.col(f"_{side}.n_shards"), F.lit(0))
            join_keys = [f"{side}_id", f"_{side}_turn"]
            shards = self._shards[side].select("id", "shard", "dense_id")
            shards = shards.toDF(*join_keys, f"{side}_shard")
            df = hash_join(
                df.withColumn(join_keys[1], shard),
                shards,
                self.n_shards[side],
                join_keys,
            )
            indexes[f"{side}_id"] = F.coalesce(
                f"_{side}.dense_id", f"{side}_shard"
            ).cast("bigint")
        return df.withColumns(indexes).select(*columns, "user_shard", "movie_shard")

    def split_ids(self, side: str) -> DataFrame:
        """Return the indexes of the ids on `side` that have multiple shards."""
        return _filter_by_side(self._split, side).select(
            F.col("dense_id").cast("bigint").alias(f"{side}_id")
        )

    def owners(self, side: str) -> dict[int, int]:
        """Collect a mapping from shard index to id index for the few split ids on `side`."""
        first_shards = _filter_by_side(self._split, side).select(
            "id", F.col("dense_id").alias("owner")
        )
        return dict(
            self._shards[side]
            .join(first_shards, "id")
            .select("dense_id", "owner")
            .collect()
        )

    def with_ids(self, vectors: DataFrame, side: str) -> DataFrame:
        """Map the (index, `features`) rows of `side` back to their original ids."""
        ids = self._shards[side].select("id", F.col("dense_id").cast("bigint"))
        indexed = vectors.toDF("dense_id", "features")
        joined = hash_join(indexed, ids, self.n_shards[side], ["dense_id"])
        return joined.select(F.col("id").alias(f"{side}_id"), "features")

    def fingerprint(self) -> str:
        return fingerprint(self._table)


def _filter_by_side(df: DataFrame, side: str) -> DataFrame:
    return df.filter(F.col("side") == side)


def _number_duplicates(df: DataFrame) -> DataFrame:
    """Number each row's duplicates from 0 in `_copy`, spreading large groups across tasks."""
    last_index = F.col("_n_copies") - 1
    duplicate_counts = df.groupBy(df.columns).agg(F.count("*").alias("_n_copies"))
    runs = duplicate_counts.withColumn(
        "_run", F.explode(F.sequence(F.lit(0), last_index, F.lit(_DUPLICATES_PER_RUN)))
    )
    copy_indexes = F.sequence(
        "_run", F.least(F.col("_run") + _DUPLICATES_PER_RUN - 1, last_index)
    )
    repartitioned_runs = runs.repartition(shuffle_partitions(df), *runs.columns)
    return repartitioned_runs.select(
        *df.columns, F.explode(copy_indexes).alias("_copy")
    )
