"""Streaming jobs that ingest raw lines and archives into typed tables, exactly once."""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.runtime.staging import repartition_if_small, temporary
from tastegrid.runtime.storage import resolve_output_dir
from tastegrid.sources import archives
from tastegrid.sources.archives import MOVIES_MEMBER, RATINGS_MEMBER
from tastegrid.sources.delimited import parse_lines, write_valid_and_invalid
from tastegrid.sources.tables import SCHEMAS, stream_table
from tastegrid.sources.versioned import VersionedTable
from tastegrid.streaming.runner import run_stream

_PARSED_RATINGS_SCHEMA = f"file_id bigint, line_no bigint, {SCHEMAS['ratings']}"
_LEDGER_SCHEMA = "archive_id bigint, is_damaged boolean, n_ratings bigint, n_movies bigint, n_bad_lines bigint"


def stream_ingest_rating_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Parse incoming lines into `ratings`, quarantining invalid ones in `bad_rating_lines`."""
    output = resolve_output_dir(spark, output_dir)
    ratings = VersionedTable(spark, f"{output}/ratings", _PARSED_RATINGS_SCHEMA)
    quarantine = VersionedTable(spark, f"{output}/bad_rating_lines")

    def write_batch(lines: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(repartition_if_small(lines), SCHEMAS["ratings"])
        write_valid_and_invalid(
            parsed, SCHEMAS["ratings"], ratings, quarantine, batch_id=batch_id
        )

    lines = stream_table(spark, data_dir, "rating_lines")
    run_stream(lines, write_batch, f"{output}/checkpoint", interval)
    return ratings.read()


def stream_ingest_archives(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    interval: str | None = None,
) -> DataFrame:
    """Ingest incoming ZIP archives and record per-archive row counts in `ledger`.

    Appends to `ratings`, `movies`, `bad_rating_lines`, `bad_movie_lines` and `damaged_archives`.
    The ledger is written last, so any archive it lists has been fully ingested.
    """
    output = resolve_output_dir(spark, output_dir)
    ledger = VersionedTable(spark, f"{output}/ledger", _LEDGER_SCHEMA)

    @cache
    def get_table(name: str) -> VersionedTable:
        return VersionedTable(spark, f"{output}/{name}")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        def ingest_member(
            member: str, target_name: str, quarantine_name: str
        ) -> tuple[DataFrame, DataFrame]:
            parsed = archives.parse_members(unpacked, member)
            tables = (get_table(target_name), get_table(quarantine_name))
            return write_valid_and_invalid(
                parsed, SCHEMAS[target_name], *tables, batch_id=batch_id
            )

        with temporary(
            archives.unpack_archives(batch_df, [RATINGS_MEMBER, MOVIES_MEMBER])
        ) as unpacked:
            get_table("damaged_archives").append(
                archives.damaged_archives(unpacked), batch_id
            )
            ratings, bad_ratings = ingest_member(
                RATINGS_MEMBER, "ratings", "bad_rating_lines"
            )
            movies, bad_movies = ingest_member(
                MOVIES_MEMBER, "movies", "bad_movie_lines"
            )
            bad_lines = bad_ratings.union(bad_movies)
            written_dfs = {
                "n_ratings": ratings,
                "n_movies": movies,
                "n_bad_lines": bad_lines,
            }
            ledger.append(
                _build_ledger_rows(
                    archives.get_integrity_checks(unpacked), written_dfs
                ),
                batch_id,
            )

    archive_stream = stream_table(spark, data_dir, "dataset_archives")
    run_stream(archive_stream, write_batch, f"{output}/checkpoint", interval)
    return ledger.read()


def _build_ledger_rows(
    integrity_checks: DataFrame, written_dfs: dict[str, DataFrame]
) -> DataFrame:
    """Return each checked archive's corruption flag and its row count in each of `written_dfs`."""
    ledger_df = integrity_checks.select(
        "archive_id", F.col("damage").isNotNull().alias("is_damaged")
    )
    for count_col, df in written_dfs.items():
        counts = df.groupBy("archive_id").agg(F.count("*").alias(count_col))
        ledger_df = ledger_df.join(counts, "archive_id", "left")
    return ledger_df.fillna(0, list(written_dfs))
