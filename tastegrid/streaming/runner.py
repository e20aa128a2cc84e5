"""Helpers for running streaming queries with common checkpoint, state store and trigger config."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tastegrid.runtime.staging import cached

# Writes one micro-batch. After a restart it may be called again with the same rows and batch ID.
BatchWriter = Callable[[DataFrame, int], object]

# State grows with the number of keys, so store it in RocksDB rather than on the executor heap.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def deduplicate_stream(rows: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    `dropDuplicates` would shuffle all duplicates of a row to one task, whereas partial aggregation
    merges them before the shuffle. A row is new if its first and last batch timestamps are equal.
    """
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    flagged_df = (
        rows.withColumn("_batch_time", F.current_timestamp())
        .groupBy(rows.columns)
        .agg(is_new)
    )
    return flagged_df.filter("_is_new").drop("_is_new")


def with_single_evaluation(write: BatchWriter) -> BatchWriter:
    """Wrap a batch writer so that each micro-batch is evaluated exactly once.

    Stateful streams, such as `deduplicate_stream`, update state only when a batch is evaluated.
    The writer itself may read the batch several times, or skip it if committed before a restart.
    """

    def materialize_and_write(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            batch_df.count()
            write(batch_df, batch_id)

    return materialize_and_write


def start_stream(
    rows: DataFrame, write: BatchWriter, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Start a streaming query that passes new or updated rows to `write`.

    With an `interval` such as '10 seconds', the query runs until stopped. Otherwise it processes
    the currently available files and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        rows.writeStream.outputMode("update").foreachBatch(write).trigger(**trigger)
    )
    with _with_default_conf(rows.sparkSession, _STATE_STORE_CONF):
        return writer.option("checkpointLocation", checkpoint).start()


def await_queries(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def run_stream(
    rows: DataFrame, write: BatchWriter, checkpoint: str, interval: str | None
) -> None:
    """Start a streaming query and wait for it to terminate."""
    await_queries(start_stream(rows, write, checkpoint, interval))


@contextmanager
def _with_default_conf(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply defaults for unset session configs. Queries retain their startup config."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
