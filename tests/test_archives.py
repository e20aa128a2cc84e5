"""Tests for ZIP ingestion. Archives built here are synthetic, and some are deliberately corrupt."""

import io
import re
import zipfile
from collections import Counter

import pytest

from tastegrid.plans import loading
from tastegrid.sources import archives
from tastegrid.sources.tables import read_table
from tastegrid.streaming.ingest import stream_ingest_archives
from tests.brute_force import read_table_rows
from tests.support import (
    append_table_files,
    collect_sorted,
    fail_at_call,
    read_output,
    make_zip,
)

INTEGER = r"( *[+-]?\d+ *)"
DECIMAL = r"( *[+-]?\d+(?:\.\d+)? *)"
RATING_PATTERN = re.compile(
    rf"{INTEGER}::{INTEGER}::{DECIMAL}::{INTEGER}(?:::.*)?", re.ASCII | re.DOTALL
)
MOVIE_PATTERN = re.compile(rf"{INTEGER}::(.*?)::(.*?)(?:::.*)?", re.ASCII | re.DOTALL)


class ArchiveContents:
    """Expected contents of the archives in a data directory, parsed without Spark."""

    def __init__(self, data_dir: str):
        self.data_dir = data_dir
        self.ids, self.damaged, self.lines = [], [], []
        self.ratings = []
        self.movies = []
        self.bad = {"ratings.dat": [], "movies.dat": []}
        for archive_id, _, content in sorted(
            read_table_rows(data_dir, "dataset_archives")
        ):
            self.ids.append(archive_id)
            try:
                archive = zipfile.ZipFile(io.BytesIO(content))
                members = {
                    name: archive.read(name) for name in sorted(archive.namelist())
                }
            except Exception:
                self.damaged.append(archive_id)
                continue
            for name, data in members.items():
                for line_no, raw_line in enumerate(io.BytesIO(data), start=1):
                    text = re.sub(r"\r?\n", "", raw_line.decode("latin-1"))
                    self._add((archive_id, name, line_no, text))

    def _add(self, line: tuple) -> None:
        self.lines.append(line)
        name = line[1].split("/")[-1]
        rating = RATING_PATTERN.fullmatch(line[3])
        movie = MOVIE_PATTERN.fullmatch(line[3])
        if name == "ratings.dat" and rating and all_fit_int64(*rating.group(1, 2, 4)):
            fields = int(rating[1]), int(rating[2]), float(rating[3]), int(rating[4])
            self.ratings.append((line[0], *fields))
        elif name == "movies.dat" and movie and all_fit_int64(movie[1]):
            self.movies.append((int(movie[1]), movie[2], movie[3], line[0]))
        elif name in self.bad:
            self.bad[name].append(line)


def all_fit_int64(*values: str) -> bool:
    return all(-(2**63) <= int(value) < 2**63 for value in values)


@pytest.fixture(scope="module", params=["medium_dir", "odd_dir", "empty_dir"])
def contents(request) -> ArchiveContents:
    return ArchiveContents(request.getfixturevalue(request.param))


def test_scan_returns_all_lines_of_valid_archives(spark, contents, tmp_path):
    assert (
        collect_sorted(loading.scan_archive(spark, contents.data_dir, tmp_path))
        == contents.lines
    )
    corrupt_archives = collect_sorted(read_output(spark, tmp_path, "damaged_archives"))
    assert [row[0] for row in corrupt_archives] == contents.damaged


def test_rating_ingestion_is_idempotent(spark, contents, tmp_path):
    loading.ingest_archive_ratings(spark, contents.data_dir, tmp_path)
    rerun_df = loading.ingest_archive_ratings(spark, contents.data_dir, tmp_path)
    assert collect_sorted(rerun_df) == collect_sorted(
        read_output(spark, tmp_path, "ratings")
    )
    assert collect_sorted(rerun_df) == sorted(contents.ratings)
    assert (
        collect_sorted(read_output(spark, tmp_path, "bad_rating_lines"))
        == contents.bad["ratings.dat"]
    )


def test_movie_deduplication_keeps_last_record(spark, contents, tmp_path):
    catalog_df = loading.ingest_archive_movies(spark, contents.data_dir, tmp_path)
    assert collect_sorted(catalog_df) == sorted(
        {row[0]: row for row in contents.movies}.values()
    )
    assert (
        collect_sorted(read_output(spark, tmp_path, "bad_movie_lines"))
        == contents.bad["movies.dat"]
    )


def test_streaming_ingestion_reports_record_counts_per_archive(spark, contents):
    rating_counts = Counter(row[0] for row in contents.ratings)
    movie_counts = Counter(row[3] for row in contents.movies)
    malformed_counts = Counter(
        line[0] for lines in contents.bad.values() for line in lines
    )
    assert collect_sorted(stream_ingest_archives(spark, contents.data_dir)) == [
        (
            key,
            key in contents.damaged,
            rating_counts[key],
            movie_counts[key],
            malformed_counts[key],
        )
        for key in contents.ids
    ]


@pytest.mark.parametrize("block_bytes", [1, 3, 1000])
def test_lines_split_only_on_line_feeds_for_any_block_size(
    spark, tmp_path, block_bytes
):
    members = {"a": b"\n\r\nx\ry\x0b\x0c\x1c\x85\xe9\r\r\n\nlast\r"}
    members |= {"b": b"\n", "c": b"", "d/": b""}
    data_dir = append_table_files(
        tmp_path, dataset_archives=[(1, "a.zip", make_zip(members))]
    )
    archives_df = read_table(spark, data_dir, "dataset_archives")
    lines_df = archives.extract_member_lines(
        archives.unpack_archives(archives_df, block_bytes=block_bytes)
    )
    texts = ["", "", "x\ry\x0b\x0c\x1c\x85é\r", "", "last\r"]
    expected = [(1, "a", line_no, text) for line_no, text in enumerate(texts, start=1)]
    assert collect_sorted(lines_df) == [*expected, (1, "b", 1, "")]


def test_corrupt_archives_do_not_fail_job_or_alter_lines(spark, tmp_path):
    valid_zip = make_zip({"ratings.dat": b"1::2::3::4\n" * 3})
    bit_flipped = [
        valid_zip[:offset] + bytes([valid_zip[offset] ^ mask]) + valid_zip[offset + 1 :]
        for offset in range(len(valid_zip))
        for mask in (0x01, 0x04, 0x80, 0xFF)
    ]
    truncated = [valid_zip[:length] for length in range(len(valid_zip))]
    rows = [
        (archive_id, "a.zip", content)
        for archive_id, content in enumerate(bit_flipped + truncated)
    ]
    lines = loading.scan_archive(
        spark, append_table_files(tmp_path, dataset_archives=rows)
    ).collect()
    assert {line.line_text for line in lines} == {"1::2::3::4"}
    assert set(Counter(line.archive_id for line in lines).values()) == {3}
    assert max(line.archive_id for line in lines) < len(bit_flipped)


def test_each_member_is_opened_once(monkeypatch):
    content = make_zip({"ratings.dat": b"1::2::3::4\n", "README": b"unwanted"})
    open_calls = fail_at_call(monkeypatch, zipfile.ZipFile, "open", None)
    *blocks, status = archives._read_archive(content, ["ratings.dat"], "latin-1", 100)
    assert [member.filename for _, member in open_calls] == ["ratings.dat", "README"]
    assert [block["text"] for block in blocks] == ["1::2::3::4"] and status == {
        "damage": None
    }


def test_zip_directory_is_read_in_path_order(spark, tmp_path):
    (tmp_path / "b.zip").write_bytes(make_zip({"set/movies.dat": b"1::Later::x\n"}))
    (tmp_path / "A.ZIP").write_bytes(
        make_zip({"movies.dat": b"1::Earlier::x\n2::Only::y\n"})
    )
    (tmp_path / "notes.txt").write_text("not an archive")
    catalog_df = loading.ingest_archive_movies(spark, str(tmp_path))
    assert collect_sorted(catalog_df) == [(1, "Later", "x", 2), (2, "Only", "y", 1)]
    single_archive_df = loading.ingest_archive_movies(spark, str(tmp_path / "b.zip"))
    assert collect_sorted(single_archive_df) == [(1, "Later", "x", 1)]
