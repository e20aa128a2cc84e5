"""Joins and rankings that preserve parallelism when keys are heavily skewed."""

import math
from collections.abc import Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.runtime import limits
from tastegrid.runtime.staging import is_broadcastable, materialize, shuffle_partitions

# Expected number of sampled rows for a key that is exactly at the hot-key limit.
_SAMPLED_ROWS_AT_LIMIT = 100

# The hot-key list is broadcast, so its size is capped. A key beyond the cap accounts for less than
# 1 / _MAX_HOT_KEYS of the rows and is joined without salting.
_MAX_HOT_KEYS = 100_000

# Build-side rows that each `hash_join` task keeps in memory.
_HASHED_ROWS = 500_000

# Avoids resampling a DataFrame that is joined repeatedly, such as a validation set during tuning.
_HOT_KEYS_CACHE: WeakKeyDictionary[DataFrame, dict] = WeakKeyDictionary()


def find_hot_keys(df: DataFrame, key: str) -> DataFrame | None:
    """Return the keys over the hot-key row limit and the number of `shards` each needs, or None.

    The result is small enough to broadcast. It is estimated from a sample, so use it only to
    partition rows, never to decide which rows contribute to a result.
    """
    if is_broadcastable(df):
        return None
    cache_key = key, limits.HOT_KEY_ROWS.get(df.sparkSession)
    cache = _HOT_KEYS_CACHE.setdefault(df, {})
    if cache_key not in cache:
        cache[cache_key] = _sample_hot_keys(df, *cache_key)
    return cache[cache_key]


def _sample_hot_keys(df: DataFrame, key: str, max_rows: int) -> DataFrame | None:
    fraction = min(_SAMPLED_ROWS_AT_LIMIT / max_rows, 1.0)
    hot_keys = materialize(
        df.select(key)
        .sample(fraction, seed=0)
        .groupBy(key)
        .agg(F.ceil(F.count("*") / (fraction * max_rows)).cast("int").alias("shards"))
        .filter(F.col("shards") > 1)
        .orderBy(F.desc("shards"), key)
        .limit(_MAX_HOT_KEYS)
    )
    return None if hot_keys.isEmpty() else hot_keys


def split_by_hot_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame | None]:
    """Split `df` into regular rows and hot-key rows (or None). Null keys count as regular."""
    hot_keys = find_hot_keys(df, key)
    if hot_keys is None:
        return df, None
    broadcast_keys = F.broadcast(hot_keys)
    return df.join(broadcast_keys, key, "left_anti"), df.join(
        broadcast_keys, key, "left_semi"
    )


class KeySalter:
    """Salts hot keys to split them into shards. Salting is a no-op if there are no hot keys."""

    def __init__(self, df: DataFrame, key: str):
        self.key = key
        self._salt = f"_{key}_salt"
        self._hot = find_hot_keys(df, key)

    @property
    def is_needed(self) -> bool:
        return self._hot is not None

    @property
    def columns(self) -> list[str]:
        """The columns that identify a shard."""
        return [self.key, self._salt] if self.is_needed else [self.key]

    def scatter(self, df: DataFrame) -> DataFrame:
        """Add a salt that assigns each row to one shard of its key.

        The salt is derived from the input partition id, which separates even identical rows and,
        unlike a random salt, is deterministic across task retries.
        """
        if not self.is_needed:
            return df
        return self._with_salt(
            df, (F.spark_partition_id() % F.col("_shards")).cast("int")
        )

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per shard of its key."""
        if not self.is_needed:
            return df
        return self._with_salt(
            df, F.explode(F.sequence(F.lit(0), F.col("_shards") - 1))
        )

    def _with_salt(self, df: DataFrame, salt: Column) -> DataFrame:
        is_hot = F.col(self.key).eqNullSafe(F.col("_hot_key"))
        shard_counts = F.broadcast(self._hot.toDF("_hot_key", "_shards"))
        with_shard_counts = df.join(shard_counts, is_hot, "left").fillna({"_shards": 1})
        return with_shard_counts.select(*df.columns, salt.alias(self._salt))


def prefilter_for_join(
    right: DataFrame, left: DataFrame, key: str | list[str]
) -> DataFrame:
    """Filter `right` to the join keys in `left` when only `left` is small enough to broadcast.

    A left outer or anti join cannot broadcast its left side, so without this filter, joining a
    small batch would shuffle the entire large table.
    """
    if is_broadcastable(left) and not is_broadcastable(right):
        return right.join(left.select(key).distinct(), key, "left_semi")
    return right


def skew_join(
    facts: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "inner",
    *,
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Join a possibly skewed fact table to a dimension table with few rows per key.

    A dimension under the broadcast threshold is left for the planner to broadcast. Otherwise the
    hot keys are salted. `skewed_like` is a cheaper DataFrame to sample for hot keys.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a lookup cannot keep unmatched rows of the dimension, as {how!r} would"
        )
    if is_broadcastable(dimension) or is_broadcastable(facts):
        prefiltered = (
            dimension if how == "inner" else prefilter_for_join(dimension, facts, key)
        )
        return facts.join(prefiltered, key, how)
    salter = KeySalter(facts if skewed_like is None else skewed_like, key)
    joined = salter.scatter(facts).join(
        salter.replicate(dimension), salter.columns, how
    )
    return joined.drop(*salter.columns[1:])


def join_partitioned_by_user(
    facts: DataFrame, dimension: DataFrame, key: str, how: str = "inner", *, tasks: int
) -> DataFrame:
    """Run a `skew_join` with output partitioned by user, so grouping by user needs no shuffle.

    If the dimension is broadcastable, the facts are shuffled before the join widens their rows.
    """
    if is_broadcastable(dimension):
        return skew_join(
            facts.repartition(tasks, "user_id"), F.broadcast(dimension), key, how
        )
    return skew_join(facts, dimension, key, how).repartition(tasks, "user_id")


def hash_join(
    facts: DataFrame,
    dimension: DataFrame,
    n_rows: int,
    key: list[str],
    how: str = "inner",
) -> DataFrame:
    """Hash join facts without hot keys to a narrow dimension of `n_rows` rows, avoiding a sort.

    The facts are the streamed side, so they never spill. The partition count is derived from
    `n_rows`, which keeps each hash table small regardless of the session's shuffle partitions.
    """
    if is_broadcastable(dimension):
        return facts.join(dimension, key, how)
    n_cores = facts.sparkSession.sparkContext.defaultParallelism
    n_partitions = n_cores * max(math.ceil(n_rows / (n_cores * _HASHED_ROWS)), 1)
    build_side = dimension.repartition(n_partitions, *key).hint("shuffle_hash")
    return facts.repartition(n_partitions, *key).join(build_side, key, how)


def top_per_group(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top k rows of each group, with a 1-based `position`.

    Spark also applies the row-number limit before the shuffle, so a group of any size shuffles
    at most k rows per input partition.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_cols))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def number_rows(
    df: DataFrame, group_col: str, order_cols: Sequence[Column | str]
) -> DataFrame:
    """Add a 1-based `position` within each group, without sending a whole group to one task.

    Rows are range-partitioned and numbered within each partition, then offset by the group's row
    count in preceding partitions. Partition order is preserved, so the result is also sorted.
    """
    # Fix the count, or Spark would coalesce partitions of duplicates, which compress very well.
    n_partitions = shuffle_partitions(df)
    partitioned = materialize(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(n_partitions, group_col, *order_cols, "_origin")
        .select(*df.columns, F.spark_partition_id().alias("_slice"))
    )
    join_key = F.struct(group_col, "_slice")
    running_total = F.sum("count").over(Window.partitionBy(group_col).orderBy("_slice"))
    # Only a partition's first group can start in an earlier one, so each has at most one offset.
    offsets = (
        partitioned.groupBy(group_col, "_slice")
        .count()
        .select(
            join_key.alias("_part"), (running_total - F.col("count")).alias("_earlier")
        )
        .filter(F.col("_earlier") > 0)
    )
    local_position = F.row_number().over(
        Window.partitionBy(group_col, "_slice").orderBy(*order_cols)
    )
    position = F.coalesce("_earlier", F.lit(0)) + local_position
    with_offsets = partitioned.join(
        F.broadcast(offsets), join_key == F.col("_part"), "left"
    )
    repartitioned = with_offsets.repartitionById(n_partitions, "_slice")
    return repartitioned.select(*df.columns, position.alias("position"))
