"""Deduplication and upserts for ratings and movies that are delivered more than once.

Deduplication uses aggregation rather than window ranking, so each key shuffles at most one row
per partition, regardless of how many rows it has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.columns import USER_MOVIE_KEY
from tastegrid.operators.skew import prefilter_for_join

# Aggregates that select a pair's latest rating. Null `ts` sorts lowest; ties take the max rating.
LATEST_RATING_EXPRS = ("max(struct(ts, rating)).rating AS rating", "max(ts) AS ts")


def get_latest_records(
    df: DataFrame, key_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_cols` values for each key. Nulls sort lowest."""
    other_cols = [name for name in df.columns if name not in (*key_cols, *order_cols)]
    latest = df.groupBy(*key_cols).agg(
        F.max(F.struct(*order_cols, *other_cols)).alias("_winner")
    )
    return latest.select(*key_cols, "_winner.*").select(df.columns)


def get_latest_ratings(ratings: DataFrame) -> DataFrame:
    """Return each user-movie pair's latest rating by `ts`, breaking ties by highest rating."""
    return ratings.groupBy(USER_MOVIE_KEY).agg(*map(F.expr, LATEST_RATING_EXPRS))


def rating_changes(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return the delivered ratings to upsert, with their `outcome`.

    `stored` must have one row per user-movie pair. The latest `ts` takes precedence. Ties prefer
    delivered rows to stored rows, and later lines to earlier ones. `is_new` is false if the
    selected row is identical to the stored one.
    """
    latest = get_latest_records(delivered, USER_MOVIE_KEY, ["ts", "file_id", "line_no"])
    payload = F.struct("rating", "ts")
    outcome = (
        F.when(F.col("before").isNull(), "inserted")
        .otherwise("updated")
        .alias("outcome")
    )
    is_new = (~payload.eqNullSafe(F.col("before"))).alias("is_new")
    existing = prefilter_for_join(
        stored.select(*USER_MOVIE_KEY, payload.alias("before")),
        delivered,
        USER_MOVIE_KEY,
    )
    return (
        latest.join(existing, USER_MOVIE_KEY, "left")
        .filter(F.col("before.ts").isNull() | (F.col("ts") >= F.col("before.ts")))
        .select(*USER_MOVIE_KEY, "rating", "ts", outcome, is_new)
    )


def catalog_changes(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Return each movie's latest delivered record, if new or changed, with its `outcome`."""
    latest = get_latest_records(delivered, ["movie_id"], ["file_id", "line_no"])
    payload = F.struct("title", "genre")
    outcome = F.when(F.col("before").isNull(), "inserted").otherwise("updated")
    return (
        latest.join(
            stored.select("movie_id", payload.alias("before")), "movie_id", "left"
        )
        .filter(~payload.eqNullSafe(F.col("before")))
        .select(
            "movie_id",
            "title",
            "genre",
            outcome.alias("outcome"),
            F.lit(True).alias("is_new"),
        )
    )


def apply_upserts(
    stored: DataFrame, changes: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Upsert `changes` into `stored`. Rows without a matching change get the `outcome` 'kept'."""
    unchanged = stored.join(changes, list(key_cols), "left_anti").withColumn(
        "outcome", F.lit("kept")
    )
    return changes.unionByName(unchanged)
