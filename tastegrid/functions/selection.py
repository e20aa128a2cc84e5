"""Exact top-k similarity search between two matrices that fit in a single task's memory."""

from typing import NamedTuple

import numpy as np

# Scores computed per block, sized to fit in the CPU cache.
_SCORES_PER_STEP = 1 << 19
_MIN_QUERIES_PER_STEP = 16


class RankingConfig(NamedTuple):
    """Options for ranking candidates by descending score, with ties broken by lowest id.

    The score is the dot product, or cosine similarity if `cosine` is set. With `decimals`, scores
    are rounded for comparison but returned at full precision.
    """

    k: int
    cosine: bool = False
    decimals: int | None = None


def top_k_matches(
    queries: np.ndarray,
    candidates: np.ndarray,
    config: RankingConfig,
    excluded: tuple[np.ndarray, np.ndarray] | None = None,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return (query row, candidate row, score) for each query's top k candidates, best first.

    `excluded` holds the query rows (sorted ascending) and candidate rows of the pairs to skip.
    A single-precision matrix product prunes candidates that cannot reach the top k. The rest are
    rescored in double precision, so the result does not depend on how rows were batched.
    """
    query_norms = _safe_row_norms(queries)
    candidate_norms = _safe_row_norms(candidates)
    scale = candidate_norms if config.cosine else candidate_norms.max()
    candidates_f32 = np.ascontiguousarray(candidates.T / scale, np.float32)
    queries_f32 = (queries / query_norms[:, None]).astype(np.float32)
    margin = 2 * (queries.shape[1] + 2) * float(np.finfo(np.float32).eps)
    if config.decimals is not None:
        margin += 10.0**-config.decimals / (
            1 if config.cosine else query_norms.min() * scale
        )

    matches = []
    block_size = max(_SCORES_PER_STEP // len(candidates), _MIN_QUERIES_PER_STEP)
    for start in range(0, len(queries), block_size):
        block = queries_f32[start : start + block_size]
        approx_scores = block @ candidates_f32
        # All candidates tie for an all-zero query, so only the first ones need rescoring.
        approx_scores[~block.any(axis=1)] = -np.arange(
            len(candidates), dtype=np.float32
        )
        if excluded is not None:
            span = slice(*np.searchsorted(excluded[0], [start, start + block_size]))
            approx_scores[excluded[0][span] - start, excluded[1][span]] = -np.inf
        rows, columns = _prefilter_top_k(approx_scores, config.k, margin)
        rows += start

        scores = np.einsum(
            "ij,ij->i", queries.take(rows, 0), candidates.take(columns, 0)
        )
        if config.cosine:
            scores /= query_norms[rows] * candidate_norms[columns]
        sort_keys = scores if config.decimals is None else scores.round(config.decimals)
        order = np.lexsort((-sort_keys, rows))
        top_indices = order[
            np.arange(len(rows)) - np.searchsorted(rows, rows) < config.k
        ]
        matches.append((rows[top_indices], columns[top_indices], scores[top_indices]))
    return tuple(np.concatenate(arrays) for arrays in zip(*matches))


def _safe_row_norms(matrix: np.ndarray) -> np.ndarray:
    """Return each row's L2 norm, using 1 for all-zero rows to avoid division by zero."""
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    return np.where(norms > 0, norms, 1.0)


def _prefilter_top_k(
    scores: np.ndarray, k: int, margin: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return indices covering every finite score within `margin` of its row's top k.

    The k-th highest of the maxima over disjoint column groups is a cheap, tight lower bound on
    the k-th highest score.
    """
    n_rows, n_cols = scores.shape
    n_groups = min(max(12 * k, 256), n_cols)
    maxima = (
        scores[:, : n_cols - n_cols % n_groups]
        .reshape(n_rows, -1, n_groups)
        .max(axis=1)
    )
    kth = max(n_groups - k, 0)
    threshold = np.partition(maxima, kth, axis=1)[:, [kth]] - np.float32(margin)
    return np.divmod(np.flatnonzero(scores > threshold), n_cols)
