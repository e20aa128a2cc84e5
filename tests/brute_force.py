"""Slow and plain single-machine versions of what the jobs compute, to compare the jobs with."""

import hashlib
import itertools
import math
from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow.parquet as pq

Vectors = dict[int, np.ndarray]


def read_table_rows(data_dir: str, name: str) -> list[tuple]:
    return [
        tuple(row.values())
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    ]


def usable(data_dir: str) -> list[tuple]:
    rows = read_table_rows(data_dir, "ratings")
    return [row for row in rows if None not in row[:3] and math.isfinite(row[2])]


def access_counts(data_dir: str) -> list[tuple]:
    pairs = [row[1:3] for row in set(read_table_rows(data_dir, "movie_accesses"))]
    return [
        (*pair, count) for pair, count in Counter(pairs).items() if None not in pair
    ]


def to_vectors(rows: Iterable[tuple]) -> Vectors:
    return {row[0]: np.array(row[1], dtype=float) for row in rows}


def load_vectors(data_dir: str) -> tuple[Vectors, Vectors]:
    return tuple(
        to_vectors(read_table_rows(data_dir, f"{side}_factors"))
        for side in ("user", "movie")
    )


def vectors_from_entries(rows: Iterable, key: str) -> Vectors:
    """Reassemble rows of `dim` and `weight`."""
    entries = defaultdict(dict)
    for row in rows:
        entries[row[key]][row.dim] = row.weight
    return {
        owner: np.array([weights[dim + 1] for dim in range(len(weights))])
        for owner, weights in entries.items()
    }


def pair_hash(user: int, movie: int, seed: int = 12345) -> int:
    return int(hashlib.md5(f"{seed}:{user}:{movie}".encode()).hexdigest()[:8], 16)


def is_training(row: tuple) -> bool:
    return pair_hash(row[0], row[1]) % 10_000 < 6_000


def split(rows: list[tuple]) -> tuple[list[tuple], list[tuple]]:
    return list(filter(is_training, rows)), list(
        itertools.filterfalse(is_training, rows)
    )


def filter_scorable(train: list[tuple], test: list[tuple]) -> list[tuple]:
    users = {row[0] for row in train}
    movies = {row[1] for row in train}
    return [row for row in test if row[0] in users and row[1] in movies]


def rmse(errors: Iterable[float]) -> float:
    return math.sqrt(np.mean(np.square(list(errors))))


def baseline_rmse(train: list[tuple], test: list[tuple]) -> float:
    mean = np.mean([row[2] for row in train])
    return rmse(row[2] - mean for row in filter_scorable(train, test))


def top_k(
    query: np.ndarray, candidates: Vectors, k: int, banned=()
) -> list[tuple[int, float]]:
    scored = [
        (key, float(query @ x)) for key, x in candidates.items() if key not in banned
    ]
    return sorted(scored, key=lambda match: (-match[1], match[0]))[:k]


def nnls_by_enumeration(matrix: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Try every set of positive entries, and keep the feasible solution with the lowest value."""
    best = np.zeros(len(target))
    for chosen in map(list, itertools.product([False, True], repeat=len(target))):
        x = np.zeros(len(target))
        x[chosen] = np.linalg.solve(matrix[np.ix_(chosen, chosen)], target[chosen])
        if (x >= 0).all() and target @ x > target @ best:
            best = x
    return best


def nnls_coordinate_descent(matrices: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Improve one entry of each system at a time until nothing moves."""
    x = np.zeros_like(targets)
    before = np.ones_like(targets)
    while np.abs(x - before).max() > 1e-11:
        before = x.copy()
        for i in range(x.shape[1]):
            slope = (matrices[:, i] * x).sum(axis=1) - targets[:, i]
            x[:, i] = np.maximum(x[:, i] - slope / matrices[:, i, i], 0)
    return x


def solve_side(
    ratings: list[tuple], side: int, held: Vectors, alpha: float | None = None
) -> Vectors:
    """The best non-negative vectors of users (side 0) or movies (side 1), with penalty 0.1."""
    by_owner = defaultdict(list)
    for row in ratings:
        by_owner[row[side]].append(row)
    everyone = np.array(list(held.values()))
    matrices, targets = [], []
    for rows in by_owner.values():
        partners = np.array([held[row[1 - side]] for row in rows])
        values = np.array([row[2] for row in rows])
        ridge = 0.1 * len(rows) * np.eye(partners.shape[1])
        if alpha is None:
            matrices.append(partners.T @ partners + ridge)
            targets.append(partners.T @ values)
        else:
            matrices.append(
                everyone.T @ everyone + partners.T * alpha * values @ partners + ridge
            )
            targets.append(partners.T @ (1 + alpha * values))
    return dict(
        zip(by_owner, nnls_coordinate_descent(np.array(matrices), np.array(targets)))
    )


def loss(
    ratings: list[tuple], users: Vectors, movies: Vectors, alpha: float | None = None
) -> float:
    """The training loss with penalty 0.1: explicit, or with `alpha` implicit over all pairs."""
    u = np.array([users[row[0]] for row in ratings])
    m = np.array([movies[row[1]] for row in ratings])
    values = np.array([row[2] for row in ratings])
    scores = (u * m).sum(axis=1)
    penalty = 0.1 * (np.square(u).sum() + np.square(m).sum())
    if alpha is None:
        return np.square(values - scores).sum() + penalty
    all_scores = np.array(list(users.values())) @ np.array(list(movies.values())).T
    observed = (1 + alpha * values) * np.square(1 - scores) - np.square(scores)
    return np.square(all_scores).sum() + observed.sum() + penalty
