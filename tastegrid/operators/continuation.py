"""Warm-start training for an existing model. MLlib only supports training from scratch."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.columns import USER_MOVIE_KEY, squared_error
from tastegrid.functions.vectors import dot
from tastegrid.model import FactorModel
from tastegrid.operators.least_squares import REG_PARAM
from tastegrid.operators.skew import skew_join
from tastegrid.operators.sweeps import PartitionedRatings, als_sweep, pinned
from tastegrid.runtime import storage
from tastegrid.runtime.staging import fingerprint, create_small_df, temporary
from tastegrid.sources.versioned import VersionedTable


def resume_training(
    model: FactorModel,
    ratings: DataFrame,
    state_dir: str,
    *,
    sweeps: int = 5,
    reg_param: float = REG_PARAM,
) -> tuple[FactorModel, DataFrame]:
    """Warm-start non-negative ALS from a model's factors, using the valid ratings it can score.

    Each completed sweep is checkpointed in `state_dir`, so a rerun with the same input resumes from
    the last one. Returns the final model, in which vectors with no scorable ratings are unchanged,
    and per-sweep metrics: `sweep` (0 for the initial model), `n_ratings`, the regularized `loss`
    and `rmse`.
    """
    if sweeps < 1:
        raise ValueError(f"at least one sweep is needed, not {sweeps}")
    spark = ratings.sparkSession
    run_key = fingerprint(model.users), fingerprint(model.movies), sweeps, reg_param
    run_dir = f"{state_dir}/{fingerprint(ratings, run_key)}"
    tables = {key: VersionedTable(spark, f"{run_dir}/{key}") for key in USER_MOVIE_KEY}
    loss_paths = [f"{run_dir}/loss/{sweep}.json" for sweep in range(sweeps + 1)]

    def run_sweep(sweep: int, partitioned: PartitionedRatings) -> dict:
        if sweep == 0:
            return _compute_initial_loss(partitioned, model, reg_param)
        result = als_sweep(
            partitioned,
            model.users if sweep == 1 else tables["user_id"].read(),
            model.rank,
            lambda key, factors: tables[key].replace(factors, sweep),
            reg_param=reg_param,
        )
        return _total_loss(result.users)

    pending = [
        sweep
        for sweep, path in enumerate(loss_paths)
        if not storage.is_file(spark, path)
    ]
    if pending:
        with temporary(_filter_scorable_ratings(model, ratings)) as scorable, pinned(
            scorable
        ) as partitioned:
            for sweep in pending:
                storage.write_json_record(
                    spark, loss_paths[sweep], run_sweep(sweep, partitioned)
                )

    latest = FactorModel(
        *(tables[key].read() for key in USER_MOVIE_KEY), model.rank
    ).in_single_precision()
    final_model = FactorModel(
        latest.users.union(model.users.join(latest.users, "user_id", "left_anti")),
        latest.movies.union(model.movies.join(latest.movies, "movie_id", "left_anti")),
        model.rank,
    )
    metrics = [storage.read_json_record(spark, path) for path in loss_paths]
    progress = [
        (sweep, m["n_ratings"], m["loss"], m["rmse"]) for sweep, m in enumerate(metrics)
    ]
    schema = "sweep int, n_ratings bigint, loss double, rmse double"
    return final_model, create_small_df(spark, progress, schema)


def _filter_scorable_ratings(model: FactorModel, ratings: DataFrame) -> DataFrame:
    known_user_ratings = skew_join(
        ratings, model.users.select("user_id"), "user_id", "left_semi"
    )
    movies = model.movies.select("movie_id")
    return skew_join(
        known_user_ratings, movies, "movie_id", "left_semi", skewed_like=ratings
    )


def _compute_initial_loss(
    ratings: PartitionedRatings, model: FactorModel, reg_param: float
) -> dict:
    with_users = ratings.with_users(model.users.withColumnRenamed("features", "_user"))
    movies = model.movies.withColumnRenamed("features", "_movie")
    loss_terms = skew_join(with_users, movies, "movie_id").select(
        F.lit(1).alias("n_ratings"),
        squared_error(dot("_user", "_movie", model.rank)).alias("squared_error"),
        (reg_param * dot("_user", "_user", model.rank)).alias("penalty"),
        (reg_param * dot("_movie", "_movie", model.rank)).alias("held_penalty"),
    )
    return _total_loss(loss_terms)


def _total_loss(parts: DataFrame) -> dict:
    penalties = F.col("penalty") + F.col("held_penalty")
    totals = parts.agg(F.sum("n_ratings"), F.sum("squared_error"), F.sum(penalties))
    n, error, penalty = totals.first()
    if not n:
        return {"n_ratings": 0, "loss": 0.0, "rmse": None}
    return {"n_ratings": n, "loss": error + penalty, "rmse": math.sqrt(error / n)}
