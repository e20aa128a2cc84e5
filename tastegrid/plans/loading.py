"""Jobs that ingest archives, delimited files and raw lines into typed tables."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.functions.columns import USER_MOVIE_KEY, is_valid_rating
from tastegrid.operators import merge
from tastegrid.operators.skew import number_rows
from tastegrid.runtime import storage
from tastegrid.runtime.staging import materialize, repartition_if_small, temporary
from tastegrid.runtime.storage import resolve_output_dir
from tastegrid.sources import archives
from tastegrid.sources.archives import MOVIES_MEMBER, RATINGS_MEMBER
from tastegrid.sources.delimited import (
    good_and_bad,
    parse_lines,
    scan_delimited,
    write_valid_and_invalid,
)
from tastegrid.sources.tables import SCHEMAS, read_table, table_path
from tastegrid.sources.versioned import VersionedTable, overwrite_table


def parse_rating_lines(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Parse raw rating lines into typed columns and flag malformed lines."""
    lines = read_table(spark, data_dir, "rating_lines")
    return parse_lines(lines, SCHEMAS["ratings"], strict=strict).drop("line_text")


def parse_movie_lines(
    spark: SparkSession, data_dir: str, *, strict: bool = False
) -> DataFrame:
    """Parse raw catalog lines into id, title and genre and flag malformed lines."""
    lines = read_table(spark, data_dir, "movie_lines")
    return parse_lines(lines, SCHEMAS["movies"], strict=strict).drop("line_text")


def scan_ratings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Load a directory of headerless `user::movie::rating::time` files.

    Writes `ratings` and `malformed_lines`. If `strict` is set, a malformed line fails the job.
    """
    parsed = scan_delimited(spark, data_dir, SCHEMAS["ratings"], strict=strict)
    return _write_parsed_lines(parsed, "ratings", resolve_output_dir(spark, output_dir))


def scan_movies(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    encoding: str = "UTF-8",
    strict: bool = False,
) -> DataFrame:
    """Load a directory of headerless `movie::title::genre` files.

    Writes `movies` and `malformed_lines`. If `strict` is set, a malformed line fails the job.
    """
    parsed = scan_delimited(
        spark, data_dir, SCHEMAS["movies"], encoding=encoding, strict=strict
    )
    return _write_parsed_lines(parsed, "movies", resolve_output_dir(spark, output_dir))


def _write_parsed_lines(parsed: DataFrame, table_name: str, output: str) -> DataFrame:
    tables = _output_tables(parsed.sparkSession, output, table_name, "malformed_lines")
    return write_valid_and_invalid(
        parsed, SCHEMAS[table_name], *tables, without=["file"]
    )[0]


def _output_tables(
    spark: SparkSession, output: str, *names: str
) -> list[VersionedTable]:
    return [VersionedTable(spark, f"{output}/{name}") for name in names]


def scan_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract numbered text lines from every member of every valid ZIP archive.

    Writes `lines` and `damaged_archives`.
    """
    output = resolve_output_dir(spark, output_dir)
    with opened_archives(spark, data_dir, None, output) as unpacked:
        return overwrite_table(
            archives.extract_member_lines(unpacked), f"{output}/lines"
        )


def ingest_archive_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the valid lines of all `ratings.dat` members into one typed table.

    Writes `ratings`, `bad_rating_lines` and `damaged_archives`. A rerun overwrites all three.
    Lines are rebalanced before writing, so output files are evenly sized despite archive size skew.
    """
    output = resolve_output_dir(spark, output_dir)
    with opened_archives(spark, data_dir, [RATINGS_MEMBER], output) as unpacked:
        return load_archived_ratings(unpacked, output)


def ingest_archive_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load all `movies.dat` members into one catalog, keeping the latest record for each movie.

    Writes `movies`, `bad_movie_lines` and `damaged_archives`. A rerun overwrites all three.
    """
    output = resolve_output_dir(spark, output_dir)
    with opened_archives(spark, data_dir, [MOVIES_MEMBER], output) as unpacked:
        return load_archived_movies(unpacked, output)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the `dataset_archives` table under `path`, falling back to the ZIP files at that path.

    Archive ids are assigned in path order, so a file that sorts later is treated as newer.
    """
    if storage.exists(spark, table_path(path, "dataset_archives")):
        return read_table(spark, path, "dataset_archives")
    reader = spark.read.options(
        pathGlobFilter="*.[zZ][iI][pP]", recursiveFileLookup=True
    )
    files = reader.load(path, "binaryFile")
    numbered_paths = number_rows(
        files.select("path", F.lit(0).alias("all")), "all", ["path"]
    )
    return files.join(materialize(numbered_paths), "path").selectExpr(
        "position AS archive_id", "path AS file_name", "content AS zip_bytes"
    )


@contextmanager
def opened_archives(
    spark: SparkSession, path: str, members: list[str] | None, output: str
) -> Iterator[DataFrame]:
    """Unpack the archives once for reuse within a `with` block, and write `damaged_archives`."""
    with temporary(
        archives.unpack_archives(read_archives(spark, path), members)
    ) as unpacked:
        overwrite_table(
            archives.damaged_archives(unpacked), f"{output}/damaged_archives"
        )
        yield unpacked


def load_archived_ratings(unpacked: DataFrame, output: str) -> DataFrame:
    """Write `ratings` and `bad_rating_lines` from unpacked archives, and return the ratings."""
    parsed = archives.parse_members(unpacked, RATINGS_MEMBER)
    tables = _output_tables(parsed.sparkSession, output, "ratings", "bad_rating_lines")
    return write_valid_and_invalid(
        parsed, SCHEMAS["ratings"], *tables, without=["member", "line_no"]
    )[0]


def load_archived_movies(unpacked: DataFrame, output: str) -> DataFrame:
    """Write `movies` and `bad_movie_lines` from unpacked archives, and return the catalog."""
    parsed = archives.parse_members(unpacked, MOVIES_MEMBER)
    with good_and_bad(parsed, SCHEMAS["movies"]) as (valid, invalid):
        overwrite_table(invalid, f"{output}/bad_movie_lines")
        latest = merge.get_latest_records(
            valid, ["movie_id"], ["archive_id", "member", "line_no"]
        )
        return overwrite_table(
            latest.select("movie_id", "title", "genre", "archive_id"),
            f"{output}/movies",
        )


def upsert_ratings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming rating lines, keeping the latest rating for each user-movie pair.

    The `ratings` table is initialized from the rating history, and each upsert writes only changed
    rows. Also writes `bad_rating_lines`. Returns the full table with each row's `outcome`:
    'inserted', 'updated' or 'kept'. Replaying the same lines leaves the ratings unchanged.
    """
    output = resolve_output_dir(spark, output_dir)
    table = VersionedTable(
        spark, f"{output}/ratings", SCHEMAS["ratings"], key=USER_MOVIE_KEY
    )
    if not table.exists():
        history = read_table(spark, data_dir, "ratings").filter(is_valid_rating())
        table.replace(merge.get_latest_ratings(history))
    lines = read_table(spark, data_dir, "rating_lines")
    return _merge_lines(
        table, lines, merge.rating_changes, f"{output}/bad_rating_lines"
    )


def upsert_movies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming movie lines (new movies and corrections) into the catalog.

    The `movies` table is initialized from the input catalog, and each upsert writes only changed
    rows. Also writes `bad_movie_lines`. Returns the full table with each row's `outcome`:
    'inserted', 'updated' or 'kept'. Replaying the same lines leaves the catalog unchanged.
    """
    output = resolve_output_dir(spark, output_dir)
    table = VersionedTable(
        spark, f"{output}/movies", SCHEMAS["movies"], key=["movie_id"]
    )
    if not table.exists():
        table.replace(read_table(spark, data_dir, "movies"))
    lines = read_table(spark, data_dir, "movie_lines")
    return _merge_lines(
        table, lines, merge.catalog_changes, f"{output}/bad_movie_lines"
    )


def _merge_lines(
    table: VersionedTable,
    lines: DataFrame,
    find_changes: Callable[[DataFrame, DataFrame], DataFrame],
    quarantine_path: str,
) -> DataFrame:
    existing = table.read()
    line_key = ["file_id", "line_no"]
    quarantine = VersionedTable(
        table.spark, quarantine_path, lines.schema.toDDL(), line_key
    )
    with good_and_bad(
        parse_lines(repartition_if_small(lines), table.schema), table.schema
    ) as (valid, invalid):
        quarantine.upsert(invalid)
        upserts = materialize(find_changes(existing, valid))
    table.upsert(upserts.filter("is_new").select(existing.columns))
    return merge.apply_upserts(existing, upserts.drop("is_new"), table.key)
