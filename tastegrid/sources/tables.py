"""Schemas and readers for the input tables, stored as `<name>.parquet` in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tastegrid.functions.columns import is_valid_rating
from tastegrid.runtime import limits, storage
from tastegrid.runtime.staging import create_small_df
from tastegrid.sources.delimited import select_valid_rows, parse_lines

SCHEMAS = {
    "ratings": "user_id bigint, movie_id bigint, rating double, ts bigint",
    "movies": "movie_id bigint, title string, genre string",
    "rating_lines": "file_id bigint, line_no bigint, line_text string",
    "movie_lines": "file_id bigint, line_no bigint, line_text string",
    "dataset_archives": "archive_id bigint, file_name string, zip_bytes binary",
    "movie_accesses": (
        "access_id bigint, user_id bigint, movie_id bigint, accessed_at timestamp_ntz"
    ),
    "user_requests": "request_id bigint, user_id bigint, requested_at timestamp_ntz",
    "user_factors": "user_id bigint, features array<float>",
    "movie_factors": "movie_id bigint, features array<float>",
}

# By default, the file stream source silently skips files over a week older than the latest one.
_UNLIMITED_FILE_AGE = "10000000d"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read rating history rows with non-null ids and a finite rating, without deduplicating."""
    return read_table(spark, data_dir, "ratings").filter(is_valid_rating())


def read_requested_users(
    spark: SparkSession, data_dir: str, user_id: int | None = None
) -> DataFrame:
    """Return the `user_id` of every request, or a single row if `user_id` is given."""
    if user_id is None:
        return read_table(spark, data_dir, "user_requests").select("user_id")
    return create_small_df(spark, [(user_id,)], "user_id bigint")


def read_incoming_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the incoming rating lines and return the valid rows."""
    return select_valid_rows(
        parse_lines(read_table(spark, data_dir, "rating_lines"), SCHEMAS["ratings"])
    )


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream a table's files as they arrive, in micro-batches sized by the cluster's core count."""
    path = table_path(data_dir, name)
    if storage.is_file(spark, path):
        # The streaming reader accepts a directory or glob pattern, but not a single file path.
        path = f"{data_dir}/{{{name}.parquet}}"
    batch_bytes = (
        limits.BATCH_BYTES_PER_CORE.get(spark) * spark.sparkContext.defaultParallelism
    )
    reader = spark.readStream.options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_UNLIMITED_FILE_AGE
    )
    return reader.schema(SCHEMAS[name]).parquet(path)
