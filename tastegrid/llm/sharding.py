"""Deterministically shuffles rows into shards using a Feistel permutation of global row numbers."""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastegrid.llm.columns import array_literal, evaluate_once, pack_row, unpack_rows
from tastegrid.llm.ordering import partition_by_key_range

_FEISTEL_ROUNDS = 8


def assign_shards(
    df: DataFrame, n_shards: int, *, key: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add or replace the `shard` and `slot` (position within the shard) columns.

    Rows are numbered by an integer key, permuted and assigned to shards round-robin. Shard sizes
    differ by at most one row, slots are contiguous from 0, and the result is independent of input
    partitioning and cluster configuration. Null keys sort first, ties are broken by row hash, and
    each duplicate row gets its own slot.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    sort_keys = F.col("row")[key], F.xxhash64(F.col("row").cast("string"))
    partitioned, offsets = partition_by_key_range(df.select(pack_row()), *sort_keys)
    local_row_number = F.row_number().over(
        Window.partitionBy("slice").orderBy(*sort_keys)
    )
    global_index = (
        array_literal(offsets, "array<bigint>")[F.col("slice")] + local_row_number - 1
    )
    numbered = partitioned.select("row", global_index.alias("number"))
    permuted = numbered.select(
        "row", permute_index(F.col("number"), offsets[-1], seed).alias("place")
    )
    index = F.col("place")
    return unpack_rows(
        permuted, shard=(index % n_shards).cast("int"), slot=_int_div(index, n_shards)
    )


def write_shards(df: DataFrame, path: str, *, consecutive: bool = False) -> DataFrame:
    """Write rows to a new Parquet directory partitioned by `shard`, and read them back.

    Each file is sorted by slot, so a loader must merge the files of its shard. With `consecutive`,
    an extra shuffle gives each file a contiguous slot range, so files can be read sequentially.
    This also avoids small files when there are many shards.
    """
    if consecutive:
        df = df.repartitionByRange("shard", "slot")
    sorted_df = df.sortWithinPartitions("shard", "slot")
    sorted_df.write.partitionBy("shard").parquet(path, compression="zstd")
    schema = df.schema.toNullable()
    return df.sparkSession.read.schema(schema).parquet(path).to(schema)


def permute_index(index: Column, n: int, seed: int) -> Column:
    """Map an index through a seeded permutation of 0 to n - 1.

    A Feistel network permutes a near-square domain of at least n values (Black and Rogaway, 2002).
    Out-of-range results are re-encrypted until they are in range (cycle walking). No out-of-range
    value is visited twice, so the number of steps is bounded by their count, which is < sqrt(n).
    """
    height = math.isqrt(max(n, 1) - 1) + 1
    width = max(-(-n // height), 1)

    def apply_round(value: Column, round_number: Column) -> Column:
        left = _int_div(value, width)
        right = value % width
        shift = F.pmod(F.xxhash64(F.lit(seed), round_number, right), F.lit(height))
        return right * height + (left + shift) % height

    def encrypt(value: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(1), F.lit(_FEISTEL_ROUNDS)), value, apply_round
        )

    def cycle_walk(start: Column) -> Column:
        steps = F.array_repeat(start, height * width - n)
        end = F.aggregate(
            steps, start, lambda acc, _: F.when(acc < n, acc).otherwise(encrypt(acc))
        )
        return F.when(start < n, start).otherwise(end)

    return evaluate_once(encrypt(index.cast("bigint")), cycle_walk)


def _int_div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))
