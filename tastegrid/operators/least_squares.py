"""Exact least-squares factors for one side of the model with the other side fixed.

A factor vector depends on its ratings only through a few sums. These are pre-aggregated before the
shuffle for hot keys, so no task receives all of a hot key's ratings, and sums from different
batches can be merged later.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.columns import USER_MOVIE_KEY
from tastegrid.functions.nnls import solve_nonnegative
from tastegrid.functions.vectors import from_matrix, to_matrix
from tastegrid.model import FactorModel
from tastegrid.operators.equations import (
    Batches,
    EquationTransform,
    normal_equations,
    total_gram,
)
from tastegrid.operators.skew import skew_join

REG_PARAM = 0.1

SOLUTION_SCHEMA = (
    "features array<double>, n_ratings bigint, "
    "squared_error double, penalty double, held_penalty double"
)


def solver(
    key: str,
    *,
    reg_param: float = REG_PARAM,
    nonnegative: bool = True,
    shared_gram: list[float] | None = None,
) -> EquationTransform:
    """Build a transform that solves the regularised least-squares problem for each key.

    The solution x minimises the sum of (rating - x.y)^2 + reg_param |x|^2, where y is the fixed
    vector for each rating. The output has the key, `features`, `n_ratings` and the loss terms for
    explicit ratings: `squared_error`, the L2 `penalty` on x, and `held_penalty`, the same penalty
    on the fixed vectors.
    """
    if reg_param <= 0:
        raise ValueError("reg_param must be positive for the solution to be unique")

    def solve_batches(batches: Batches) -> Batches:
        for batch in filter(len, batches):
            moment = to_matrix(batch["moment"])
            rank = moment.shape[1]
            gram = _unpack_symmetric(
                to_matrix(batch["gram"]) + np.asarray(shared_gram or 0.0), rank
            )
            ridge = reg_param * batch["n_ratings"].to_numpy()
            regularised_gram = gram + ridge[:, None, None] * np.eye(rank)
            if nonnegative:
                x = solve_nonnegative(regularised_gram, moment)
            else:
                x = np.linalg.solve(regularised_gram, moment[:, :, None])[:, :, 0]
            explained = np.einsum(
                "ni,ni->n", x, 2 * moment - np.einsum("nij,nj->ni", gram, x)
            )
            yield pa.record_batch(
                {
                    key: batch[key],
                    "features": from_matrix(x),
                    "n_ratings": batch["n_ratings"],
                    "squared_error": (
                        batch["rating_squares"].to_numpy() - explained
                    ).clip(min=0),
                    "penalty": ridge * np.einsum("ni,ni->n", x, x),
                    "held_penalty": reg_param * np.einsum("nii->n", gram),
                }
            )

    return EquationTransform(solve_batches, SOLUTION_SCHEMA)


def solve(equations: DataFrame, key: str) -> DataFrame:
    """Apply the default `solver` to stored normal equations (see `EQUATIONS_SCHEMA`)."""
    solve_batches, schema = solver(key)
    return equations.mapInArrow(solve_batches, f"{key} bigint, {schema}")


def _unpack_symmetric(upper_triangles: np.ndarray, rank: int) -> np.ndarray:
    rows, columns = np.triu_indices(rank)
    packed_index = np.empty((rank, rank), dtype=np.intp)
    packed_index[rows, columns] = packed_index[columns, rows] = np.arange(len(rows))
    return upper_triangles.take(packed_index, axis=1)


def solve_side(
    ratings: DataFrame,
    key: str,
    fixed_factors: DataFrame,
    rank: int,
    *,
    reg_param: float = REG_PARAM,
    nonnegative: bool = True,
    alpha: float | None = None,
) -> DataFrame:
    """Solve for user or movie factors, chosen by `key`, from ratings that match `fixed_factors`."""
    (fixed_key,) = set(USER_MOVIE_KEY) - {key}
    joined = skew_join(ratings, fixed_factors.select(fixed_key, "features"), fixed_key)
    shared_gram = None if alpha is None else total_gram(fixed_factors, rank)
    transform = solver(
        key, reg_param=reg_param, nonnegative=nonnegative, shared_gram=shared_gram
    )
    return normal_equations(joined, key, rank, alpha=alpha, then=transform)


def get_cold_start_ratings(
    model: FactorModel, ratings: DataFrame, key: str
) -> DataFrame:
    """Return ratings whose `key` is not in the model, joined to the other side's `features`."""
    factors_by_key = {"user_id": model.users, "movie_id": model.movies}
    known_ids = factors_by_key.pop(key).select(key)
    fixed_key, fixed_factors = factors_by_key.popitem()
    cold_ratings = skew_join(ratings, known_ids, key, "left_anti")
    return skew_join(cold_ratings, fixed_factors, fixed_key, skewed_like=ratings)


def fold_in(
    model: FactorModel, ratings: DataFrame, key: str, *, reg_param: float = REG_PARAM
) -> DataFrame:
    """Fit non-negative `features` for new users or movies, with `n_ratings` and minimum `loss`."""
    cold_ratings = get_cold_start_ratings(model, ratings, key)
    solutions = normal_equations(
        cold_ratings, key, model.rank, then=solver(key, reg_param=reg_param)
    )
    loss = F.col("squared_error") + F.col("penalty")
    return solutions.select(key, "features", "n_ratings", loss.alias("loss"))
