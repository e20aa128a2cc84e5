"""Streaming jobs that incrementally aggregate ratings and access events."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastegrid.functions import columns
from tastegrid.functions.columns import (
    USER_MOVIE_KEY,
    has_user_and_movie_ids,
    is_valid_rating,
)
from tastegrid.operators.merge import LATEST_RATING_EXPRS
from tastegrid.operators.prediction import predict
from tastegrid.operators.recommend import DEFAULT_TOP_K
from tastegrid.operators.skew import skew_join, top_per_group
from tastegrid.runtime.staging import prune_by_keys
from tastegrid.runtime.storage import resolve_output_dir
from tastegrid.sources.models import load_model
from tastegrid.sources.tables import SCHEMAS, read_table, stream_table
from tastegrid.sources.versioned import VersionedTable
from tastegrid.streaming.runner import (
    with_single_evaluation,
    deduplicate_stream,
    run_stream,
)

_DAILY_ERRORS_SCHEMA = (
    "rating_day date, n_ratings bigint, n_scored bigint, squared_error double"
)
_WEEKLY_USERS_SCHEMA = "week_start date, movie_id bigint, n_users bigint"
_WEEKLY_CHARTS_SCHEMA = (
    "week_start date, position int, movie_id bigint, n_users bigint, title string"
)


def stream_latest_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Upsert the latest rating for each user-movie pair into `latest_ratings`.

    Ratings are compared by event time, so a late-arriving row never replaces a newer one.
    """
    output = resolve_output_dir(spark, output_dir)
    path = f"{output}/latest_ratings"
    table = VersionedTable(
        spark, path, SCHEMAS["ratings"], USER_MOVIE_KEY, LATEST_RATING_EXPRS
    )
    ratings = stream_table(spark, data_dir, "ratings").filter(is_valid_rating())
    run_stream(ratings, table.upsert, f"{output}/checkpoint", interval)
    return table.read()


def stream_access_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Maintain each user-movie pair's access count and first and last date in `access_counts`.

    Redelivered events are deduplicated regardless of how late they arrive.
    """
    output = resolve_output_dir(spark, output_dir)
    table = VersionedTable(
        spark,
        f"{output}/access_counts",
        "user_id bigint, movie_id bigint, n_accesses bigint, first_day date, last_day date",
        key=USER_MOVIE_KEY,
        combine=[
            "sum(n_accesses) AS n_accesses",
            "min(first_day) AS first_day",
            "max(last_day) AS last_day",
        ],
    )
    accesses = stream_table(spark, data_dir, "movie_accesses").filter(
        has_user_and_movie_ids()
    )
    deduped = deduplicate_stream(
        accesses.select(
            "access_id", *USER_MOVIE_KEY, F.to_date("accessed_at").alias("day")
        )
    )
    counts = deduped.selectExpr(
        *USER_MOVIE_KEY, "1 AS n_accesses", "day AS first_day", "day AS last_day"
    )
    run_stream(
        counts, with_single_evaluation(table.upsert), f"{output}/checkpoint", interval
    )
    return table.read()


def stream_daily_rmse(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_dir: str | None = None,
    interval: str | None = None,
) -> DataFrame:
    """Monitor the stored model for drift by tracking RMSE and cold-start rate per UTC day.

    `daily_errors` stores running totals, so a late rating updates the metrics for its event date.
    """
    output = resolve_output_dir(spark, output_dir)
    model = load_model(spark, data_dir, model_dir)
    table = _running_totals_table(
        spark, f"{output}/daily_errors", _DAILY_ERRORS_SCHEMA, ["rating_day"]
    )

    def write_batch(ratings: DataFrame, batch_id: int) -> None:
        errors = predict(model, ratings, cold_start="null").select(
            columns.rating_day().alias("rating_day"),
            F.lit(1).alias("n_ratings"),
            F.col("prediction").isNotNull().cast("int").alias("n_scored"),
            columns.squared_error().alias("squared_error"),
        )
        table.upsert(errors, batch_id)

    timestamped_ratings = stream_table(spark, data_dir, "ratings").filter(
        columns.has_valid_timestamp()
    )
    run_stream(
        timestamped_ratings.filter(is_valid_rating()),
        write_batch,
        f"{output}/checkpoint",
        interval,
    )
    n_ratings = F.col("n_ratings")
    n_scored = F.col("n_scored")
    return table.read().select(
        "rating_day",
        n_ratings,
        n_scored,
        ((n_ratings - n_scored) / n_ratings).alias("cold_share"),
        F.sqrt(F.try_divide("squared_error", n_scored)).alias("rmse"),
    )


def stream_trending_movies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    interval: str | None = None,
    k: int = DEFAULT_TOP_K,
) -> DataFrame:
    """Maintain each week's top-k catalog movies by distinct user count in `weekly_charts`.

    `weekly_users` stores the counts for all movies. Each batch re-ranks only the affected weeks.
    """
    output = resolve_output_dir(spark, output_dir)
    movies = read_table(spark, data_dir, "movies")
    week_col = "week_start"
    counts = _running_totals_table(
        spark, f"{output}/weekly_users", _WEEKLY_USERS_SCHEMA, [week_col, "movie_id"]
    )
    charts = VersionedTable(
        spark, f"{output}/weekly_charts", _WEEKLY_CHARTS_SCHEMA, [week_col, "position"]
    )

    def write_batch(accesses: DataFrame, batch_id: int) -> None:
        increments = counts.upsert(
            accesses.select(week_col, "movie_id", F.lit(1).alias("n_users")), batch_id
        )
        catalog_counts = prune_by_keys(counts.read(), increments, week_col).join(
            movies.drop("genre"), "movie_id"
        )
        affected_counts = skew_join(
            catalog_counts,
            increments.select(week_col).distinct(),
            week_col,
            "left_semi",
        )
        top_movies = top_per_group(
            affected_counts, [week_col], [F.desc("n_users"), "movie_id"], k
        )
        charts.upsert(
            top_movies.select(week_col, "position", "movie_id", "n_users", "title"),
            batch_id,
        )

    week_start = F.trunc(F.to_date("accessed_at"), "week").alias(week_col)
    accesses = (
        stream_table(spark, data_dir, "movie_accesses")
        .select(week_start, *USER_MOVIE_KEY)
        .dropna()
    )
    run_stream(
        deduplicate_stream(accesses),
        with_single_evaluation(write_batch),
        f"{output}/checkpoint",
        interval,
    )
    return charts.read()


def _running_totals_table(
    spark: SparkSession, path: str, schema: str, key: list[str]
) -> VersionedTable:
    """Return a table that merges upserts by summing the non-key columns for each key."""
    sum_cols = [name for name in StructType.fromDDL(schema).names if name not in key]
    return VersionedTable(
        spark, path, schema, key, [f"sum({name}) AS {name}" for name in sum_cols]
    )
