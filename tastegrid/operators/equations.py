"""Aggregate ratings into the normal equations used to solve for least-squares factors.

The number of terms is quadratic in the rank. As SQL aggregates they would exceed Spark's codegen
limits, so they are summed in Arrow batches.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.vectors import from_matrix, to_matrix

# Normal equations for one user or movie. `gram` is the upper triangle of the symmetric Gram
# matrix, in row-major order.
EQUATIONS_SCHEMA = (
    "n_ratings bigint, rating_squares double, gram array<double>, moment array<double>"
)

_TERMS_PER_CHUNK = 1 << 18

# Buffer size for sorting ratings before the shuffle. Once joined with their vectors, ratings are
# many times larger than their input file split, so the size of a whole partition is unbounded.
_SORT_BUFFER_BYTES = 32 << 20

Batches = Iterator[pa.RecordBatch]

# Sorted keys, each with a row of flattened `EQUATIONS_SCHEMA` values.
Terms = tuple[np.ndarray, np.ndarray]


class EquationTransform(NamedTuple):
    """A function over batches of keyed `EQUATIONS_SCHEMA` rows, and its non-key output schema."""

    work: Callable[[Batches], Batches]
    columns: str


def normal_equations(
    rated: DataFrame,
    key: str,
    rank: int,
    *,
    alpha: float | None = None,
    partitions: int | None = None,
    then: EquationTransform = EquationTransform(iter, EQUATIONS_SCHEMA),
) -> DataFrame:
    """Aggregate `rating` and the fixed side's `features` into `EQUATIONS_SCHEMA` per non-null key.

    If `alpha` is set, ratings are implicit feedback counts. Each represents a preference of 1 with
    a confidence of 1 + alpha * count.

    Ratings are pre-aggregated by key within each sorted run before the shuffle, unless a key has so
    few that its partial sums would be larger. If there are no hot keys, set `partitions` to
    repartition the raw rows instead, which avoids a shuffle if they are already partitioned that
    way. `then` is applied to the final sums in the same worker to avoid a JVM round trip.
    """

    def pre_aggregate(batches: Batches) -> Batches:
        for batch in _chunk_batches(sorted_runs(batches, key), rank):
            keys = batch[key].to_numpy()
            run_lengths = np.diff(_run_starts(keys), append=len(keys))
            is_frequent = np.repeat(run_lengths > rank, run_lengths)
            yield batch.filter(~is_frequent)
            if is_frequent.any():
                terms = _compute_equation_terms(batch.filter(is_frequent), alpha)
                keys, sums = _run_sums(keys[is_frequent], terms)
                placeholders = np.zeros(len(keys)), from_matrix(
                    np.empty((len(keys), 0))
                )
                yield pa.record_batch(
                    [keys, *placeholders, from_matrix(sums)], schema=batch.schema
                )

    def to_terms(batch: pa.RecordBatch) -> Terms:
        is_rating = batch["sums"].value_lengths().to_numpy() == 0
        if is_rating.all():
            return batch[key].to_numpy(), _compute_equation_terms(batch, alpha)
        terms = np.empty((len(batch), _equation_width(rank)))
        terms[~is_rating] = to_matrix(batch["sums"].filter(~is_rating))
        if is_rating.any():
            terms[is_rating] = _compute_equation_terms(batch.filter(is_rating), alpha)
        return batch[key].to_numpy(), terms

    def aggregate_partition(batches: Batches) -> Batches:
        return then.work(
            _sum_terms_by_key(map(to_terms, _chunk_batches(batches, rank)), key, rank)
        )

    # Each row has either `features` or `sums`. The other is an empty array, because Spark is slow
    # to transfer null arrays.
    df = rated.select(
        key, "rating", "features", F.array().cast("array<double>").alias("sums")
    )
    if partitions is None:
        df = df.mapInArrow(pre_aggregate, df.schema.toNullable())
    partitioned = (
        df.repartition(key) if partitions is None else df.repartition(partitions, key)
    )
    return partitioned.sortWithinPartitions(key).mapInArrow(
        aggregate_partition, f"{key} bigint, {then.columns}"
    )


def sum_equations(
    equations: DataFrame,
    key: str,
    rank: int,
    *,
    then: EquationTransform = EquationTransform(iter, EQUATIONS_SCHEMA),
) -> DataFrame:
    """Sum the partial `EQUATIONS_SCHEMA` rows from multiple batches of ratings by key."""

    def to_terms(batch: pa.RecordBatch) -> Terms:
        scalars = (batch[name].to_numpy() for name in ("n_ratings", "rating_squares"))
        arrays = (to_matrix(batch[name]) for name in ("gram", "moment"))
        return batch[key].to_numpy(), np.column_stack([*scalars, *arrays])

    def aggregate_partition(batches: Batches) -> Batches:
        return then.work(
            _sum_terms_by_key(map(to_terms, _chunk_batches(batches, rank)), key, rank)
        )

    sorted_df = equations.repartition(key).sortWithinPartitions(key)
    return sorted_df.mapInArrow(aggregate_partition, f"{key} bigint, {then.columns}")


def total_gram(vectors: DataFrame, rank: int) -> list[float]:
    """Return the `gram` of all vectors, which accounts for unobserved pairs in implicit ALS."""

    def compute_partial_gram(batches: Batches) -> Batches:
        matrices = (to_matrix(batch["features"]) for batch in filter(len, batches))
        gram = sum((x.T @ x for x in matrices), np.zeros((rank, rank)))[
            np.triu_indices(rank)
        ]
        yield pa.record_batch({"entry": np.arange(len(gram)), "value": gram})

    entries = vectors.select("features").mapInArrow(
        compute_partial_gram, "entry bigint, value double"
    )
    return [
        value for _, value in sorted(entries.groupBy("entry").sum("value").collect())
    ]


def _equation_width(rank: int) -> int:
    return 2 + rank * (rank + 1) // 2 + rank


def sorted_runs(batches: Batches, key: str) -> Batches:
    """Regroup rows into bounded-size batches, each sorted by `key`."""
    batches = iter(batches)
    for first in batches:
        buffer, n_bytes = [first], first.nbytes
        while (
            n_bytes < _SORT_BUFFER_BYTES and (batch := next(batches, None)) is not None
        ):
            buffer.append(batch)
            n_bytes += batch.nbytes
        yield from pa.Table.from_batches(buffer).combine_chunks().sort_by(
            key
        ).to_batches()


def _chunk_batches(batches: Batches, rank: int) -> Batches:
    size = max(_TERMS_PER_CHUNK // _equation_width(rank), 4 * rank)
    return (
        batch.slice(offset, size)
        for batch in batches
        for offset in range(0, len(batch), size)
    )


def _compute_equation_terms(ratings: pa.RecordBatch, alpha: float | None) -> np.ndarray:
    """Compute each rating's contribution to its key's normal equations."""
    rating = ratings["rating"].to_numpy()
    factors = to_matrix(ratings["features"]).T.copy()
    weighted = factors if alpha is None else factors * (alpha * rating)
    terms = np.empty((_equation_width(len(factors)), len(rating)))
    terms[0], terms[1], offset = 1, rating * rating, 2
    for row, entry in enumerate(weighted):
        np.multiply(
            entry, factors[row:], out=terms[offset : offset + len(factors) - row]
        )
        offset += len(factors) - row
    terms[offset:] = factors * (rating if alpha is None else 1 + alpha * rating)
    return terms.T


def _run_starts(keys: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))


def _run_sums(keys: np.ndarray, terms: np.ndarray) -> Terms:
    starts = _run_starts(keys)
    return keys[starts], np.add.reduceat(terms, starts)


def _sum_terms_by_key(chunks: Iterable[Terms], key: str, rank: int) -> Batches:
    """Sum terms into one `EQUATIONS_SCHEMA` row per key. A key may span any number of chunks."""

    def to_record_batch(keys: np.ndarray, sums: np.ndarray) -> pa.RecordBatch:
        scalars = {
            "n_ratings": sums[:, 0].astype(np.int64),
            "rating_squares": sums[:, 1],
        }
        arrays = {
            "gram": from_matrix(sums[:, 2:-rank]),
            "moment": from_matrix(sums[:, -rank:]),
        }
        return pa.record_batch({key: keys.astype(np.int64)} | scalars | arrays)

    pending_keys = pending_sums = None
    for chunk in chunks:
        keys, sums = _run_sums(*chunk)
        if pending_keys is not None:
            is_complete = pending_keys != keys[0]
            sums[0] += pending_sums[~is_complete].sum(axis=0)
            yield to_record_batch(pending_keys[is_complete], pending_sums[is_complete])
        pending_keys, pending_sums = keys, sums
    if pending_keys is not None:
        yield to_record_batch(pending_keys, pending_sums)
