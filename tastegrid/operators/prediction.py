"""Model predictions for user-movie pairs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.vectors import dot
from tastegrid.model import FactorModel
from tastegrid.operators.skew import skew_join


def predict(
    model: FactorModel, pairs: DataFrame, *, cold_start: str = "drop"
) -> DataFrame:
    """Add the model's unclipped score for each user-movie pair as `prediction`.

    `cold_start` controls how rows with an id missing from the model are handled: 'drop' removes
    them, 'null' predicts null, and 'nan' predicts NaN and adds `cold_user` and `cold_movie`
    columns to flag which id is missing.
    """
    if cold_start not in ("drop", "null", "nan"):
        raise ValueError(
            f"cold_start must be 'drop', 'null' or 'nan', not {cold_start!r}"
        )
    how = "inner" if cold_start == "drop" else "left"
    users = model.users.select("user_id", F.col("features").alias("_user"))
    movies = model.movies.select("movie_id", F.col("features").alias("_movie"))
    with_users = skew_join(pairs, users, "user_id", how)
    joined = skew_join(with_users, movies, "movie_id", how, skewed_like=pairs)
    score = dot("_user", "_movie", model.rank)
    if cold_start != "nan":
        return joined.select(*pairs.columns, score.alias("prediction"))
    return joined.select(
        *pairs.columns,
        F.coalesce(score, F.lit(float("nan"))).alias("prediction"),
        F.col("_user").isNull().alias("cold_user"),
        F.col("_movie").isNull().alias("cold_movie"),
    )
