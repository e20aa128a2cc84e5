"""Prediction error and ranking metrics, with baselines for comparison.

All functions expect valid ratings: rows with non-null ids and a finite rating.
"""

import math
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.columns import USER_MOVIE_KEY, is_liked, rmse, squared_error
from tastegrid.model import FactorModel
from tastegrid.operators.catalog import movie_labels
from tastegrid.operators.prediction import predict
from tastegrid.operators.preparation import distinct_users, filter_ratings_by_users
from tastegrid.operators.recommend import DEFAULT_TOP_K, build_movie_search, top_movies
from tastegrid.operators.skew import KeySalter, hash_join, skew_join
from tastegrid.runtime.staging import materialize, create_small_df, temporary


def _prediction_or_null() -> Column:
    """Return the `prediction` column with NaN normalized to null."""
    return F.nanvl("prediction", F.lit(None))


def prediction_error(predictions: DataFrame) -> DataFrame:
    """Return a single row with `n_ratings`, `n_scored` and the `rmse` of the scored rows."""
    return predictions.agg(
        F.count("*").alias("n_ratings"),
        F.count(_prediction_or_null()).alias("n_scored"),
        rmse(_prediction_or_null()).alias("rmse"),
    )


class HoldoutError(NamedTuple):
    """A model's test `rmse`, and the `baseline_rmse` from predicting the training mean.

    Both are computed on the `n_scored` out of `n_test` rows whose user and movie are in the model.
    """

    n_train: int
    n_test: int
    n_scored: int
    rmse: float | None
    baseline_rmse: float | None


HOLDOUT_SCHEMA = (
    "n_train bigint, n_test bigint, n_scored bigint, rmse double, baseline_rmse double"
)


def holdout_error(
    model: FactorModel, train: DataFrame, test: DataFrame
) -> HoldoutError:
    return error_with_mean_baseline(model, test, *count_and_mean(train))


def count_and_mean(ratings: DataFrame) -> tuple[int, float | None]:
    return tuple(ratings.agg(F.count("*"), F.avg("rating")).first())


def error_with_mean_baseline(
    model: FactorModel, test: DataFrame, n_train: int, mean: float | None
) -> HoldoutError:
    baseline = F.when(F.col("prediction").isNotNull(), F.lit(mean).cast("double"))
    predictions = predict(model, test, cold_start="null")
    errors = predictions.agg(
        F.count("*"), F.count("prediction"), rmse(), rmse(baseline)
    )
    return HoldoutError(n_train, *errors.first())


def compare_models(
    current: FactorModel,
    challenger: FactorModel,
    ratings: DataFrame,
    *,
    history: DataFrame
) -> tuple[int, float | None, float | None]:
    """Return the number of ratings both models can score, and each model's RMSE on them.

    User-movie pairs in `history` are excluded, because a model may have been trained on them.
    """
    with temporary(ratings.groupBy(*USER_MOVIE_KEY, "rating").count()) as rating_counts:
        unseen = materialize(_anti_join_history(history, rating_counts))
    scored = predict(current, unseen).withColumnRenamed("prediction", "current")
    weight, n = F.col("count"), F.sum("count")
    errors = [
        F.sqrt(F.sum(weight * squared_error(name)) / n)
        for name in ("current", "prediction")
    ]
    return tuple(
        predict(challenger, scored).agg(F.coalesce(n, F.lit(0)), *errors).first()
    )


def _anti_join_history(history: DataFrame, df: DataFrame) -> DataFrame:
    """Return the rows of the materialized `df` whose user-movie pair is not in `history`.

    `history` is much larger, so it stays on the streamed side of the hash join.
    """
    history = history.select(USER_MOVIE_KEY)
    n_rows = df.count()
    salter = KeySalter(history, "user_id")
    pairs = salter.replicate(df.select(USER_MOVIE_KEY).distinct())
    join_keys = [*salter.columns, "movie_id"]
    seen = hash_join(salter.scatter(history), pairs, n_rows, join_keys, "left_semi")
    return df.join(seen.select(USER_MOVIE_KEY).distinct(), USER_MOVIE_KEY, "left_anti")


def error_by_genre(predictions: DataFrame, movies: DataFrame) -> DataFrame:
    """Compute the error per genre label. Movies with no genre are grouped under an empty label."""
    per_movie = predictions.groupBy("movie_id").agg(
        F.count("*").alias("n"),
        F.sum("rating").alias("ratings"),
        F.sum("prediction").alias("scores"),
        F.sum(squared_error()).alias("squares"),
    )
    labelled = per_movie.join(movie_labels(movies), "movie_id", "left").fillna(
        {"label": ""}
    )
    return labelled.groupBy("label").agg(
        F.sum("n").alias("n_scored"),
        (F.sum("ratings") / F.sum("n")).alias("mean_rating"),
        (F.sum("scores") / F.sum("n")).alias("mean_score"),
        F.sqrt(F.sum("squares") / F.sum("n")).alias("rmse"),
    )


def error_by_activity(predictions: DataFrame) -> DataFrame:
    """Compute coverage and RMSE by `band`, a user's rating count rounded down to a power of two."""
    per_user = predictions.groupBy("user_id").agg(
        F.count("*").alias("n_ratings"),
        F.count(_prediction_or_null()).alias("n_scored"),
        F.sum(squared_error(_prediction_or_null())).alias("squares"),
    )
    band = F.expr("shiftleft(1L, length(bin(n_ratings)) - 1)")
    return per_user.groupBy(band.alias("band")).agg(
        F.count("*").alias("n_users"),
        F.sum("n_ratings").alias("n_ratings"),
        F.sum("n_scored").alias("n_scored"),
        F.sqrt(F.try_divide(F.sum("squares"), F.sum("n_scored"))).alias("rmse"),
    )


def error_quantiles(predictions: DataFrame, *, accuracy: int = 1000) -> DataFrame:
    """Estimate each movie's `p50`, `p90` and `p99` absolute error using mergeable sketches.

    The rank error of each quantile is at most 1 / `accuracy` of the movie's row count.
    """
    error = F.abs(F.col("prediction") - F.col("rating"))
    quantiles = F.percentile_approx(error, [0.5, 0.9, 0.99], accuracy)
    return predictions.groupBy("movie_id").agg(
        F.count("*").alias("n_scored"),
        *(quantiles[i].alias(name) for i, name in enumerate(("p50", "p90", "p99"))),
    )


def _with_training_means(train: DataFrame, test: DataFrame) -> DataFrame:
    """Add `global_mean`, `user_mean` and `movie_mean` to test rows (null without training data)."""
    groupings = train.groupingSets([["user_id"], ["movie_id"], []], *USER_MOVIE_KEY)
    means = materialize(groupings.agg(F.avg("rating").alias("mean")))
    with_means = test
    for key, name in zip(USER_MOVIE_KEY, ("user_mean", "movie_mean")):
        key_means = means.filter(F.col(key).isNotNull()).select(
            key, F.col("mean").alias(name)
        )
        with_means = skew_join(with_means, key_means, key, "left", skewed_like=test)
    global_mean = means.filter(F.coalesce(*USER_MOVIE_KEY).isNull()).select("mean")
    return with_means.withColumn("global_mean", global_mean.scalar())


def mean_baselines(train: DataFrame, test: DataFrame) -> DataFrame:
    """Compute the test RMSE of predicting the global, per-user and per-movie training means."""
    scored = _with_training_means(train, test).dropna(
        subset=["user_mean", "movie_mean"]
    )
    names = ["global_mean", "user_mean", "movie_mean"]
    errors = scored.agg(
        F.count("*").alias("n_scored"), *(rmse(name).alias(name) for name in names)
    )
    report = errors.unpivot("n_scored", names, "baseline", "rmse")
    return report.select("baseline", "n_scored", "rmse")


def count_cold_starts(train: DataFrame, test: DataFrame) -> DataFrame:
    """Count test rows, users and movies as 'warm', 'cold_user', 'cold_movie' or 'cold_both'."""
    with_means = _with_training_means(train, test)
    has_user = F.col("user_mean").isNotNull()
    has_movie = F.col("movie_mean").isNotNull()
    status = (
        F.when(has_user & has_movie, "warm")
        .when(has_movie, "cold_user")
        .when(has_user, "cold_movie")
        .otherwise("cold_both")
    )
    grouped = with_means.groupBy(status).agg(
        F.count("*"), *(F.count_distinct(key) for key in USER_MOVIE_KEY)
    )
    counts = dict.fromkeys(("warm", "cold_user", "cold_movie", "cold_both"), (0, 0, 0))
    counts |= {name: values for name, *values in grouped.collect()}
    total = sum(values[0] for values in counts.values())
    return create_small_df(
        test.sparkSession,
        [
            (name, *values, values[0] / total if total else None)
            for name, values in counts.items()
        ],
        "status string, n_rows bigint, n_users bigint, n_movies bigint, share double",
    )


def get_recommendation_positions(
    model: FactorModel, seen: DataFrame, target_pairs: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Return each target pair's `position` in the user's top-k unseen movies, or null if absent.

    Pairs whose user is not in the model are dropped.
    """
    target_model = model.for_users(target_pairs)
    recs = top_movies(target_model, k, seen=seen).select(
        "user_id", F.col("matches.id").alias("listed")
    )
    user_recs = target_model.users.select("user_id").join(recs, "user_id", "left")
    position = F.nullif(F.array_position("listed", F.col("movie_id")), F.lit(0))
    return skew_join(target_pairs, user_recs, "user_id").select(
        *USER_MOVIE_KEY, position.alias("position")
    )


class RecallEvaluator:
    """Evaluates recall@k on held-out pairs that are prepared once and reused across models.

    Only the `n_pairs` pairs whose user and movie both appear in the training data are evaluated. A
    pair is a hit if its movie is in the user's top k, excluding that user's training pairs.
    """

    def __init__(
        self,
        train: DataFrame,
        held_out: DataFrame,
        folder: str | None = None,
        k: int = DEFAULT_TOP_K,
    ):
        target_pairs = held_out.select(USER_MOVIE_KEY)
        for key in USER_MOVIE_KEY:
            train_ids = train.select(key).distinct()
            target_pairs = skew_join(
                target_pairs, train_ids, key, "left_semi", skewed_like=held_out
            )
        self._wanted = materialize(target_pairs, folder)
        self._users = materialize(distinct_users(self._wanted), folder)
        seen = filter_ratings_by_users(train, self._users).select(
            "user_id", F.col("movie_id").alias("id")
        )
        self._seen = materialize(seen, folder)
        self._k = k
        self.n_pairs = self._wanted.count()

    def of(self, model: FactorModel) -> tuple[int, float | None]:
        """Return `n_pairs` and the recall@k of a model fitted on the training pairs."""
        if not self.n_pairs:
            return 0, None
        with build_movie_search(model, self._k) as search:
            recs = search.top_k(
                model.users.join(self._users, "user_id", "left_semi"), self._seen
            )
            recs = recs.select("user_id", F.col("matches.id").alias("listed"))
            is_hit = F.array_contains("listed", F.col("movie_id"))
            n_hits = skew_join(self._wanted, recs, "user_id").filter(is_hit).count()
        return self.n_pairs, n_hits / self.n_pairs


def compute_ranking_metrics(
    model: FactorModel, train: DataFrame, test: DataFrame, k: int = DEFAULT_TOP_K
) -> DataFrame:
    """Compute precision, recall and NDCG at k for each known user with a liked movie in `test`."""
    liked = materialize(test.filter(is_liked()).select(USER_MOVIE_KEY).distinct())
    positions = get_recommendation_positions(model, train, liked, k)
    per_user = positions.groupBy("user_id").agg(
        F.count("*").alias("n_liked"),
        F.count("position").alias("n_hits"),
        F.sum(1 / F.log2(F.col("position") + 1)).alias("gain"),
    )
    ideal_gains = F.lit(list(accumulate(1 / math.log2(i + 2) for i in range(k))))
    ideal_dcg = F.element_at(ideal_gains, F.least("n_liked", F.lit(k)).cast("int"))
    return per_user.select(
        "user_id",
        "n_liked",
        "n_hits",
        (F.col("n_hits") / k).alias("precision"),
        (F.col("n_hits") / F.col("n_liked")).alias("recall"),
        (F.coalesce("gain", F.lit(0.0)) / ideal_dcg).alias("ndcg"),
    )
