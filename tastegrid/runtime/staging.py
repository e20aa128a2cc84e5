"""Helpers for materializing, caching, partitioning and sizing intermediate DataFrames."""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastegrid.runtime import storage

_MAX_PRUNING_KEYS = 2000


def materialize(rows: DataFrame, parent_dir: str | None = None) -> DataFrame:
    """Write a DataFrame to shared storage as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss. It also gives the planner
    accurate size statistics for deciding whether the DataFrame is safe to broadcast.
    """
    spark = rows.sparkSession
    path = (
        f"{parent_dir}/{storage.unique_name()}"
        if parent_dir
        else storage.scratch_path(spark)
    )
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def temporary(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame in a scratch directory that is deleted on exit."""
    with storage.scratch_folder(rows.sparkSession) as scratch_dir:
        yield materialize(rows, scratch_dir)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame with its current partitioning and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def stage_table(rows: DataFrame, partitions: int, *key_cols: str) -> DataFrame:
    """Repartition a DataFrame, round-robin or by key, and cache it until `unpersist` is called."""
    return rows.repartition(partitions, *key_cols).persist()


def _estimated_bytes(rows: DataFrame) -> int:
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _sql_conf(rows: DataFrame):
    return rows.sparkSession._jsparkSession.sessionState().conf()


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether the planner's size estimate is within the auto-broadcast join threshold."""
    return _estimated_bytes(rows) <= _sql_conf(rows).autoBroadcastJoinThreshold()


def scan_partitions(rows: DataFrame) -> int:
    """Return a partition count for stored data: one per file split, and at least one per core."""
    n_splits = -(-_estimated_bytes(rows) // _sql_conf(rows).filesMaxPartitionBytes())
    return max(n_splits, rows.sparkSession.sparkContext.defaultParallelism)


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, capped at one per core for small inputs."""
    spark = rows.sparkSession
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        min(n_partitions, spark.sparkContext.defaultParallelism)
        if is_broadcastable(rows)
        else n_partitions
    )


def partitions_for_row_count(rows: DataFrame, rows_per_task: int) -> int:
    """Return the shuffle partition count for stored data, raised to stay within `rows_per_task`."""
    return max(shuffle_partitions(rows), -(-rows.count() // rows_per_task))


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition small inputs across all cores before expensive work; leave large ones as is."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(n_cores) if scan_partitions(rows) == n_cores else rows


def cluster_by_key(rows: DataFrame, key_cols: list[str]) -> DataFrame:
    """Range-partition and sort large inputs by key so Parquet statistics enable data skipping."""
    return (
        rows
        if is_broadcastable(rows)
        else rows.repartitionByRange(*key_cols).sortWithinPartitions(key_cols)
    )


def prune_by_keys(table: DataFrame, rows: DataFrame, key_col: str) -> DataFrame:
    """Prune a table written with `cluster_by_key`, keeping at least the keys found in `rows`.

    A small key set is pushed down to the scan as a filter. A large one would touch most pages
    anyway, so the table is returned unfiltered.
    """
    if is_broadcastable(table):
        return table
    keys = [
        row[0] for row in rows.select(key_col).distinct().take(_MAX_PRUNING_KEYS + 1)
    ]
    return (
        table.where(F.col(key_col).isin(keys))
        if len(keys) <= _MAX_PRUNING_KEYS
        else table
    )


def fingerprint(rows: DataFrame, settings: object = None) -> str:
    """Return a short hash of a DataFrame's content and a job's settings, ignoring row order.

    Keying checkpoints by this hash prevents a job from resuming from another input's progress.
    """
    stats = rows.agg(
        F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(20)"))
    ).first()
    return hashlib.sha256(repr((*stats, settings)).encode()).hexdigest()[:16]


def create_small_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few summary rows without starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def map_concurrently(
    spark: SparkSession, func: Callable, items: Iterable, max_workers: int
) -> list:
    """Run independent Spark jobs concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)
