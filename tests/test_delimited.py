"""Tests for delimited text parsing. All lines are synthetic, and many deliberately malformed."""

import pytest
from pyspark.errors import SparkRuntimeException

from tastegrid.plans import loading
from tastegrid.sources.delimited import parse_lines
from tastegrid.sources.tables import SCHEMAS
from tests.support import append_table_files, collect_sorted, read_output

RATING_LINES = {
    "1::2::3.5::4": (1, 2, 3.5, 4, True),
    " +1 ::007:: -2 ::-4::extra": (1, 7, -2.0, -4, True),
    f"{2**63 - 1}::{-(2**63)}::1::{'0' * 30}1": (2**63 - 1, -(2**63), 1.0, 1, True),
    f"{2**63}::12.0::3,5::1e3": (None, None, None, None, False),
    "\t1::+ 2::NaN::4\x85": (None, None, None, None, False),
    "١::２::4f::0x1": (None, None, None, None, False),
    '"1"::--2::Infinity::1_0': (None, None, None, None, False),
    "1:::2::3::4": (1, None, 3.0, 4, False),
    f"1::2::{'9' * 400}::4": (1, 2, None, 4, False),
    "1::2": (1, 2, None, None, False),
    "": (None, None, None, None, False),
}

MOVIE_LINES = {
    '1:: "Half, quoted: \\ ::a|B': (1, ' "Half, quoted: \\ ', "a|B", True),
    "2::NA::": (2, "NA", "", True),
    "3::Cut::here::Farce": (3, "Cut", "here", True),
    "4::short": (4, "short", None, False),
    "x::::": (None, "", "", False),
}


@pytest.mark.parametrize(
    "table, cases", [("ratings", RATING_LINES), ("movies", MOVIE_LINES)]
)
def test_fields_are_parsed_independently(spark, table, cases):
    lines_df = spark.createDataFrame([(text,) for text in cases], "line_text string")
    assert {
        row[0]: row[1:] for row in parse_lines(lines_df, SCHEMAS[table]).collect()
    } == cases


def test_separator_is_not_treated_as_regex(spark):
    lines_df = spark.createDataFrame([("1.|a.|b",)], "line_text string")
    assert parse_lines(lines_df, SCHEMAS["movies"], sep=".|").first()[1:] == (
        1,
        "a",
        "b",
        True,
    )


@pytest.mark.parametrize("job", [loading.parse_rating_lines, loading.parse_movie_lines])
def test_strict_parsing_fails_even_when_only_counting(spark, tmp_path, job):
    valid = [(1, 1, "1::2::3::4")]
    malformed = [(1, 2, "header")]
    data_dir = append_table_files(tmp_path, rating_lines=valid, movie_lines=valid)
    assert job(spark, data_dir, strict=True).count() == 1
    with pytest.raises(SparkRuntimeException, match="malformed line: header"):
        job(
            spark,
            append_table_files(tmp_path, rating_lines=malformed, movie_lines=malformed),
            strict=True,
        ).count()


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "in").mkdir()
    return tmp_path / "in"


def test_rating_files_require_exactly_four_fields(spark, folder, tmp_path):
    (folder / "a.dat").write_bytes(
        b"1::2::3::4\r\n\r\n1::2::3::4\n::::::\n1::2::3::4::\n \n"
    )
    (folder / "b.dat").write_bytes(b"5::6::NaN::7\n5::6:: ::7\n5::6::7\n5:::: +2.5 ::7")
    assert collect_sorted(
        loading.scan_ratings(spark, str(folder), tmp_path / "out")
    ) == [
        (None, None, None, None),
        (1, 2, 3.0, 4),
        (1, 2, 3.0, 4),
        (5, None, 2.5, 7),
    ]
    malformed = collect_sorted(read_output(spark, tmp_path / "out", "malformed_lines"))
    assert [(file[-5:], text) for file, text in malformed] == [
        ("a.dat", " "),
        ("a.dat", "1::2::3::4::"),
        ("b.dat", "5::6:: ::7"),
        ("b.dat", "5::6::7"),
        ("b.dat", "5::6::NaN::7"),
    ]
    with pytest.raises(SparkRuntimeException, match="malformed line"):
        loading.scan_ratings(spark, str(folder), strict=True)


def test_catalog_text_is_preserved_verbatim(spark, folder):
    titles = ['"Open, quote', " NA\\", "é\x00 ☃", "#" + "long" * 50_000]
    lines = [f"{movie_id}::{title}::" for movie_id, title in enumerate(titles)]
    (folder / "movies.dat").write_text(
        "\n".join([*lines, "::::x", "9::a::b::c"]), "utf-8"
    )
    expected = [(None, None, "x")] + [
        (movie_id, title, None) for movie_id, title in enumerate(titles)
    ]
    assert collect_sorted(loading.scan_movies(spark, str(folder))) == expected


def test_catalog_files_are_read_in_the_declared_encoding(spark, folder):
    (folder / "movies.dat").write_text("1::Café::a\n2::Plain::b\n", "latin-1")
    latin1_df = loading.scan_movies(spark, str(folder), encoding="ISO-8859-1")
    assert collect_sorted(latin1_df) == [(1, "Café", "a"), (2, "Plain", "b")]
    assert collect_sorted(loading.scan_movies(spark, str(folder))) == [
        (2, "Plain", "b")
    ]
    with pytest.raises(ValueError, match="encoding"):
        loading.scan_movies(spark, str(folder), encoding="UTF-16")
