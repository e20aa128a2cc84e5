"""Vector arithmetic on array columns, and conversions to and from NumPy matrices."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


def dot(left: str, right: str, rank: int) -> Column:
    """Return the dot product of two array columns in double precision.

    The sum is unrolled because `aggregate` and `zip_with` are interpreted, which would disable
    whole-stage code generation.
    """
    return F.expr(
        " + ".join(f"double({left}[{i}]) * {right}[{i}]" for i in range(rank))
    )


def norm(vector: str, rank: int) -> Column:
    return F.sqrt(dot(vector, vector, rank))


def is_nonzero(vector: str) -> Column:
    return (F.array_max(vector) != 0) | (F.array_min(vector) != 0)


def truncated_score_key(score: Column, decimals: int) -> Column:
    """Return a sort key for scores rounded to `decimals` places, avoiding decimal arithmetic."""
    return F.rint(score * 10.0**decimals)


def to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack a non-empty Arrow column of equal-length lists as the rows of a float64 matrix."""
    values = pc.list_flatten(vectors).to_numpy()
    return values.astype(np.float64, copy=False).reshape(len(vectors), -1)


def to_lists(values: pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """Split a flat Arrow array into consecutive lists of the given lengths."""
    offsets = np.concatenate(([0], np.cumsum(lengths)))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_matrix(matrix: np.ndarray) -> pa.ListArray:
    return to_lists(pa.array(matrix.ravel()), np.full(len(matrix), matrix.shape[1]))
