"""Range partitioning that gives a global order from per-partition sorts, without a global sort."""

from itertools import accumulate, chain, pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.llm.columns import array_literal
from tastegrid.operators.skew import number_rows
from tastegrid.runtime import limits
from tastegrid.runtime.staging import shuffle_partitions


class KeyRangePartitioner:
    """Splits an integer key into balanced ascending ranges, by default one per shuffle partition.

    Computing the bounds reads only the key, whereas `repartitionByRange` would read whole rows.
    Upper bounds are inclusive. Equal keys share a partition, and null keys go to the first one.
    """

    def __init__(self, df: DataFrame, key: str, count: int | None = None):
        count = count or shuffle_partitions(df)
        probs = F.expr(
            f"array({', '.join(f'{i / count}D' for i in range(1, count + 1))})"
        )
        quantiles = F.percentile_approx(
            F.col(key).cast("bigint"), probs, max(10_000, 10 * count)
        )
        self.bounds = sorted(set(df.agg(quantiles).first()[0] or []))[:-1]
        self.count = len(self.bounds) + 1

    def of(self, key: Column) -> Column:
        """Return the partition id for a key, using binary search over the bounds."""
        bounds = array_literal(self.bounds, "array<bigint>")
        steps = [1 << bit for bit in reversed(range(len(self.bounds).bit_length()))]

        def advance(index: Column, step: Column) -> Column:
            return F.when(
                F.get(bounds, index + step - 1) < key, index + step
            ).otherwise(index)

        return F.aggregate(array_literal(steps, "array<int>"), F.lit(0), advance)


class RangePartitions(NamedTuple):
    """`rows` partitioned by `slice`, with row `offsets` as in `compute_partition_offsets`."""

    rows: DataFrame
    offsets: list[int]


def partition_by_key_range(
    df: DataFrame, key: Column, tiebreaker: Column
) -> RangePartitions:
    """Range-partition rows by an integer key (ascending, nulls first), then by `tiebreaker`.

    Ranges skewed by a hot key are split further, so even duplicates of a single row cannot
    overload a task. Rows are not sorted within partitions.
    """
    partitioner = KeyRangePartitioner(df.withColumn("key", key), "key")
    assigned = df.withColumn("slice", partitioner.of(key))
    offsets = compute_partition_offsets(
        assigned.groupBy("slice").count(), partitioner.count
    )
    avg_rows = offsets[-1] // shuffle_partitions(df)
    max_rows = max(2 * avg_rows, limits.HOT_KEY_ROWS.get(df.sparkSession))
    starts = [
        range(start, end, max_rows) or [start] for start, end in pairwise(offsets)
    ]

    if skewed_ids := [
        i for i, split_starts in enumerate(starts) if len(split_starts) > 1
    ]:
        base_ids = array_literal(
            list(accumulate(map(len, starts), initial=0)), "array<int>"
        )
        base_id = base_ids[F.col("slice")]
        is_skewed = F.col("slice").isin(skewed_ids)
        skewed = number_rows(assigned.filter(is_skewed), "slice", [key, tiebreaker])
        skewed = skewed.withColumn(
            "slice", base_id + F.expr(f"int((position - 1) DIV {max_rows})")
        )
        assigned = (
            assigned.filter(~is_skewed)
            .withColumn("slice", base_id)
            .union(skewed.drop("position"))
        )
    offsets = [*chain.from_iterable(starts), offsets[-1]]
    return RangePartitions(assigned.repartitionById(len(offsets) - 1, "slice"), offsets)


def compute_partition_offsets(totals: DataFrame, n_partitions: int) -> list[int]:
    """Return each partition's start offset, then the grand total, from (partition, size) rows."""
    sizes = dict(totals.collect())
    return list(accumulate((sizes.get(i, 0) for i in range(n_partitions)), initial=0))
