"""Small synthetic versions of all input tables, with deliberately dirty and skewed test data.

One user, one movie and one duplicated row each account for a large fraction of the ratings. The
data includes negative IDs, IDs wider than 32 bits, tied scores and nulls in every nullable column.
"""

import math
import random
import zipfile
from datetime import datetime, timedelta

from tests.support import NAN, LARGE_ID, make_zip

HOT_USER, HOT_MOVIE, SEEN_ALL_USER = 1, 7, 2
USERS = [*range(1, 41), -3, LARGE_ID + 1, LARGE_ID + 5, 2**63 - 1]
MOVIES = [*range(1, 46), -9, LARGE_ID + 7, -(2**63)]
RANK = 10

_random = random.Random(20240229)
_YEAR = 365 * 86_400
_START_OF_2022 = 1_640_995_200


def _skewed_choice(values: list, hot_key: object) -> object:
    return hot_key if _random.random() < 1 / 3 else _random.choice([*values, None])


def _ratings() -> list[tuple]:
    ratings = [1.0, 2.5, 3.0, 4.0, 4.5, 5.0] * 4 + [
        None,
        NAN,
        math.inf,
        -1.0,
        0.0,
        10.0,
    ]
    edge_timestamps = [
        None,
        0,
        -5,
        4_102_444_800,
        1_700_000_000_000,
        1_672_531_199,
        1_672_531_200,
    ]
    rows = []
    for _ in range(700):
        ts = _START_OF_2022 + _random.randrange(0, 2 * _YEAR, 20 * 86_400)
        ts = _random.choice(edge_timestamps) if _random.random() < 0.1 else ts
        rows.append(
            (
                _skewed_choice(USERS, HOT_USER),
                _skewed_choice(MOVIES, HOT_MOVIE),
                _random.choice(ratings),
                ts,
            )
        )
    rows += [(3, 4, 4.0, _START_OF_2022)] * 200
    rows += [(SEEN_ALL_USER, movie, None, None) for movie in MOVIES]
    rows += [(900, 900, 3.0, 1), (901, 900, 2.0, 1), (902, 1_000, 5.0, 1)]
    _random.shuffle(rows)
    return rows


def _vectors(ids: list[int]) -> list[tuple]:
    vectors = {
        key: [_random.choice([0, 0, 0.5, 1, 1.5]) for _ in range(RANK)] for key in ids
    }
    vectors[5] = [0.0] * RANK
    vectors[9] = vectors[8]
    vectors[10] = [2 * entry for entry in vectors[8]]
    return list(vectors.items())


def _movies() -> list[tuple]:
    genres = [
        None,
        "",
        "|",
        "Farce",
        " farce |FARCE",
        "Heist|Farce",
        "Cinéma|heist| ",
        "CINÉMA",
    ]
    titles = [None, "", "NA", '"Half quoted', " padded ", "Ünïcode ☃", "Plain (1999)"]
    catalog_ids = [movie for movie in MOVIES if movie % 9 != 3] + [500]
    return [
        (movie, _random.choice(titles), _random.choice(genres)) for movie in catalog_ids
    ]


def _with_line_numbers(lines: list[str]) -> list[tuple]:
    _random.shuffle(lines)
    return [(i // 20, i % 20 + 1, line) for i, line in enumerate(lines)]


def _rating_texts() -> list[str]:
    timestamps = [0, _START_OF_2022, _START_OF_2022 + 3 * _YEAR]
    lines = [
        f"{_random.choice(USERS)}::{_random.choice(MOVIES)}::{rating}::{_random.choice(timestamps)}"
        for rating in (1, 2.5, 4, 5) * 20
    ]
    lines += [f"3::4::{rating}::{_START_OF_2022}" for rating in (1, 2, 3) * 10]
    lines += [
        "",
        " ",
        "1::2",
        "1::2::3",
        "1::2::3::",
        "::2::3::4",
        "1:::2::3::4",
        "1::2.0::3::4",
    ]
    lines += [
        "1::2::NaN::4",
        "1::2::3,5::4",
        "1::2::1e1::4",
        f"{2**63}::2::3::4",
        "1,2,3,4",
    ]
    return [*lines, " 6 :: +007 :: -3.50 :: 4 ::extra", f"{SEEN_ALL_USER}::1::1::1"]


def _movie_texts() -> list[str]:
    lines = [f"{_random.choice(MOVIES)}::Cut {n}::Farce" for n in range(30)]
    lines += ["::".join(map(str, row)) for row in _CATALOG[20:] if all(row)]
    lines += [
        "",
        "600",
        "601::short",
        "602::::",
        "603::a::b::c",
        "x::bad::id",
        "::no::id",
    ]
    return [*lines, ' +604 :: "Café\\ ::NA', "605:::colon::Farce"]


def _accesses() -> list[tuple]:
    rows = []
    for access_id in range(500):
        ts = datetime(2022, 12, 20) + timedelta(hours=_random.randrange(24 * 30))
        ts = None if access_id % 17 == 0 else ts
        rows.append(
            (
                access_id,
                _skewed_choice(USERS, HOT_USER),
                _skewed_choice(MOVIES, HOT_MOVIE),
                ts,
            )
        )
    rows += _random.sample(rows, 60) + [(500, 4, 6, datetime(2023, 1, 1, 23, 59))] * 200
    _random.shuffle(rows)
    return rows


def _requests() -> list[tuple]:
    user_ids = [*USERS[:14], *USERS[-5:], None, 777, *[HOT_USER] * 30]
    rows = [(i, user, datetime(2024, 1, 1 + i % 28)) for i, user in enumerate(user_ids)]
    return rows + rows[:10]


def _archives() -> list[tuple]:
    ratings = "\r\n".join(_rating_texts()).encode()
    valid_zip = make_zip(
        {
            "export/": b"",
            "export/ratings.dat": ratings,
            "export/movies.dat": "\n".join(_movie_texts()).encode("latin-1", "replace")
            + b"\n",
            "export/old_ratings.dat": b"1::1::1::1\n",
        }
    )
    uncompressed_zip = make_zip(
        {"ratings.dat": b"1::1::5::1\n", "README": b"intact"}, zipfile.ZIP_STORED
    )
    return [
        (1, "first.zip", valid_zip),
        (2, "cut.zip", valid_zip[:-30]),
        (3, "flipped.zip", uncompressed_zip.replace(b"intact", b"intaxt")),
        (4, "page.zip", b"<html>not found</html>"),
        (5, "again.zip", valid_zip),
        (
            6,
            "retitled.zip",
            make_zip({"b/movies.dat": b"1::B::x\n\n", "a/movies.dat": b"1::A::x"}),
        ),
        (7, "hollow.zip", make_zip({})),
    ]


_CATALOG = _movies()

EDGE_CASE_TABLES = {
    "ratings": _ratings(),
    "movies": _CATALOG,
    "rating_lines": _with_line_numbers(_rating_texts()),
    "movie_lines": _with_line_numbers(_movie_texts()),
    "dataset_archives": _archives(),
    "movie_accesses": _accesses(),
    "user_requests": _requests(),
    "user_factors": _vectors([user for user in USERS if user % 7 != 6] + [800]),
    "movie_factors": _vectors([movie for movie in MOVIES if movie % 11 != 0]),
}
