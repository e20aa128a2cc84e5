import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from tastegrid.functions.nnls import solve_nonnegative
from tastegrid.functions.selection import RankingConfig, top_k_matches
from tests import brute_force

deterministic = settings(deadline=None, derandomize=True, database=None)


def small_matrices(max_rows: int):
    """Return a matrix strategy with few distinct values.

    This makes ties, zero rows and linearly dependent rows common.
    """
    shapes = st.tuples(st.integers(1, max_rows), st.just(4))
    return arrays(np.float64, shapes, elements=st.integers(-2, 3).map(float))


def as_lists(n_queries: int, matches: tuple) -> list[list[tuple]]:
    matches_by_query = [[] for _ in range(n_queries)]
    for row, column, score in zip(*matches):
        matches_by_query[row].append((column, score))
    return matches_by_query


@deterministic
@given(small_matrices(8), st.floats(0.001, 10), st.randoms())
def test_nnls_matches_brute_force(fixed_factors, ridge, rng):
    matrix = fixed_factors.T @ fixed_factors + ridge * np.eye(4)
    target = fixed_factors.T @ np.array([rng.randint(-1, 5) for _ in fixed_factors])
    solution = solve_nonnegative(matrix[None], target[None])[0]
    np.testing.assert_allclose(
        solution, brute_force.nnls_by_enumeration(matrix, target), atol=1e-6
    )


def test_batched_nnls_satisfies_kkt_conditions():
    rng = np.random.default_rng(1)
    fixed_factors = rng.random((3000, 6, 20)) ** 3
    matrices = np.einsum("nki,nkj->nij", fixed_factors, fixed_factors) + 0.001 * np.eye(
        20
    )
    targets = np.einsum("nki,nk->ni", fixed_factors, rng.integers(-1, 6, (3000, 6)))
    x = solve_nonnegative(matrices, targets)
    gradient = np.einsum("nij,nj->ni", matrices, x) - targets
    assert x.min() >= 0 and gradient.min() > -1e-8 and np.abs(x * gradient).max() < 1e-8


@deterministic
@given(small_matrices(6), small_matrices(40), st.integers(1, 45), st.randoms())
def test_top_k_matches_full_sort(queries, candidates, k, rng):
    excluded = np.array([[rng.random() < 0.3 for _ in candidates] for _ in queries])
    matches = top_k_matches(queries, candidates, RankingConfig(k), np.nonzero(excluded))
    assert as_lists(len(queries), matches) == [
        brute_force.top_k(
            query, dict(enumerate(candidates)), k, set(np.flatnonzero(row))
        )
        for query, row in zip(queries, excluded)
    ]


def test_top_k_resolves_differences_below_float32_precision():
    rng = np.random.default_rng(2)
    candidates = rng.random((5, 10)).repeat(700, axis=0) + 1e-10 * rng.random(
        (3500, 10)
    )
    queries = rng.random((400, 10))
    _, columns, _ = top_k_matches(queries, candidates, RankingConfig(20))
    expected = np.argsort(-(queries @ candidates.T), axis=1, kind="stable")[:, :20]
    assert (np.sort(columns.reshape(-1, 20)) == np.sort(expected)).all()


def test_top_k_handles_float32_overflow():
    candidates = np.array([[1e-30, 0], [3e38, 0], [0, 3e38], [2e-30, 0]])
    _, columns, _ = top_k_matches(np.array([[3e38, 0]]), candidates, RankingConfig(3))
    assert columns.tolist() == [1, 3, 0]


def test_cosine_similarities_tie_when_equal_after_rounding():
    query = np.array([[1.0, 0]])
    candidates = np.array([[1, 1e-6], [5.0, 0], [0, 1.0]])
    assert top_k_matches(query, candidates, RankingConfig(1, cosine=True))[
        1
    ].tolist() == [1]
    assert top_k_matches(query, candidates, RankingConfig(1, True, decimals=9))[
        1
    ].tolist() == [0]
