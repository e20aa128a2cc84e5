"""Non-negative least squares (NNLS) for a batch of small systems.

Internally the batch dimension is the last axis, so each step is vectorized across all systems.
This is several times faster than one LAPACK call per system.
"""

from collections.abc import Callable

import numpy as np

# Number of steps that exchange all infeasible variables at once. This converges for nearly every
# system but can cycle. Later steps exchange one variable, which is slower but always terminates.
_MAX_BLOCK_PIVOT_STEPS = 10
_MAX_STEPS = 10_000
_TOLERANCE = 1e-11
_DESCENT_PASSES = 6


def solve_nonnegative(
    matrices: np.ndarray, rhs: np.ndarray, *, sparse: bool = False
) -> np.ndarray:
    """For each positive definite A and vector b, find the x >= 0 that minimises x'Ax - 2b'x.

    `sparse` hints that most entries of x are zero. It affects only performance.
    """

    def solve_subproblem(
        passive_set: np.ndarray, a: np.ndarray, b: np.ndarray
    ) -> tuple:
        x = _solve_ldl(lambda j: a[j:, j], b, passive_set)
        return x, b - np.einsum("ijn,jn->in", a, x)

    a = _move_batch_axis_last(matrices)
    b = _move_batch_axis_last(rhs)
    return _block_principal_pivoting(
        solve_subproblem, b, (_coordinate_descent(a, b) if sparse else b) > 0, a, b
    )


def solve_nonnegative_dual(
    features: np.ndarray, targets: np.ndarray, ridges: np.ndarray
) -> np.ndarray:
    """For each Y, r and positive ridge, find the x >= 0 that minimises |r - Yx|^2 + ridge |x|^2.

    The dual form has one unknown per row of Y, so it is faster when Y has fewer rows than columns.
    """
    if features.shape[1] == 1:
        # Closed form: only features with the target's sign contribute, so no pivoting is needed.
        clipped_rhs = np.maximum(features[:, 0] * targets, 0.0)
        y_passive = features[:, 0] * (clipped_rhs > 0)
        return (
            clipped_rhs
            / (np.einsum("nk,nk->n", y_passive, y_passive) + ridges)[:, None]
        )

    def solve_subproblem(
        passive_set: np.ndarray, y: np.ndarray, r: np.ndarray, ridge: np.ndarray
    ) -> tuple:
        def get_gram_column(j: int) -> np.ndarray:
            products = np.einsum("ikn,kn->in", y[j:], y[j] * passive_set)
            products[0] += ridge
            return products

        x = np.einsum("ikn,in->kn", y, _solve_ldl(get_gram_column, r, np.ones(len(r))))
        return x * passive_set, x * ridge

    y = _move_batch_axis_last(features)
    r = _move_batch_axis_last(targets)
    rhs = np.einsum("ikn,in->kn", y, r)
    return _block_principal_pivoting(solve_subproblem, rhs, rhs > 0, y, r, ridges)


def _coordinate_descent(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Approximate the solutions by coordinate descent. A pass is far cheaper than a pivot step."""
    x = np.zeros_like(b)
    for j in [*range(len(b))] * _DESCENT_PASSES:
        x[j] = np.maximum(x[j] + (b[j] - np.einsum("in,in->n", a[j], x)) / a[j, j], 0)
    return x


def _block_principal_pivoting(
    solve_subproblem: Callable,
    rhs: np.ndarray,
    passive_set: np.ndarray,
    *systems: np.ndarray,
) -> np.ndarray:
    """Solve NNLS by block principal pivoting (Judice and Pires, 1994).

    Solve for the variables in `passive_set`, which are assumed positive, then exchange those that
    violate the KKT conditions between the passive and active sets. `solve_subproblem` returns the
    solution for a passive set and the negative gradient of the loss for the remaining variables.
    """
    solutions = np.zeros(rhs.shape[::-1])
    batch_indices = np.arange(len(solutions))
    tolerance = _TOLERANCE * np.abs(rhs).max(axis=0)
    for step in range(_MAX_STEPS):
        x, neg_gradient = solve_subproblem(passive_set.astype(np.float64), *systems)
        solutions[batch_indices] = x.T
        infeasible = (x < 0) | (~passive_set & (neg_gradient > tolerance))
        if step >= _MAX_BLOCK_PIVOT_STEPS:
            infeasible &= infeasible.cumsum(axis=0) == 1
        unconverged = np.flatnonzero(infeasible.any(axis=0))
        if not len(unconverged):
            return np.where(solutions > 0, solutions, 0.0)
        batch_indices, passive_set, tolerance, *systems = (
            array.take(unconverged, axis=-1)
            for array in (batch_indices, passive_set ^ infeasible, tolerance, *systems)
        )
    raise ArithmeticError("non-negative least squares did not converge")


def _solve_ldl(
    get_column: Callable, b: np.ndarray, free_mask: np.ndarray
) -> np.ndarray:
    """Solve Ax = b by LDL' decomposition, with x fixed at 0 where `free_mask` is 0.

    `get_column(j)` returns column j of A from the diagonal down.
    """
    size = len(b)
    lower = np.empty((size, *b.shape))
    diagonal = np.empty_like(b)
    x = b.copy()
    inv_diagonal = np.zeros_like(b)
    for j in range(size):
        column = get_column(j)
        if j:
            column = column - np.einsum(
                "kin,kn->in", lower[:j, j:], lower[:j, j] * diagonal[:j]
            )
            x[j] -= np.einsum("kn,kn->n", lower[:j, j], x[:j])
        diagonal[j] = column[0]
        np.divide(free_mask[j], column[0], out=inv_diagonal[j], where=column[0] != 0)
        np.multiply(column[1:], inv_diagonal[j], out=lower[j, j + 1 :])
    x *= inv_diagonal
    for j in reversed(range(size - 1)):
        x[j] -= np.einsum("in,in->n", lower[j, j + 1 :], x[j + 1 :])
    return x


def _move_batch_axis_last(batch: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(np.moveaxis(batch, 0, -1), np.float64)
