"""Tests for shuffle counts in rating aggregations and for the handling of dirty rows."""

import re
from itertools import chain, product

import pytest

from tastegrid.operators import shared_likes
from tastegrid.plans import preparation, preparation_sql
from tastegrid.runtime import limits
from tastegrid.runtime.staging import create_small_df
from tastegrid.sources.tables import read_table
from tests.support import (
    LARGE_INPUT_CONF,
    NAN,
    LARGE_ID,
    assert_matches_sql,
    append_table_files,
    collect_sorted,
)

# Synthetic data with null and 64-bit IDs, duplicate rows, re-rated pairs and invalid values.
DIRTY_RATINGS = [
    *[(1, 10, 5.0, 1)] * 40,
    *[(1, 20, 4.0 - ts % 2, ts) for ts in range(40)],
    *[(None, None, None, None)] * 30,
    *[(None, 10, 5.0, 1), (2, None, 5.0, 1), (2, 30, NAN, 1), (2, 30, None, None)] * 2,
    *[(2, 10, 4.0, 1), (2, 10, 4.5, 1), (2, 40, 5.0, 1), (2, LARGE_ID, 9.0, 1)],
    *[(3, 20, 0.0, 1), (3, 20, -0.0, 1), (3, 30, 4.0, 1)],
    *[(LARGE_ID, 20, 5.0, 1), (-4, 10, float("inf"), 1), (5, 50, 5.0, 1)],
]
DIRTY_MOVIES = [
    (10, "A", "Farce| farce |Heist"),
    (20, None, "heist"),
    (30, "C", None),
    (LARGE_ID,),
]


@pytest.fixture(params=[{}, LARGE_INPUT_CONF], ids=["small", "as_if_large"])
def dirty_dir(request, configure, tmp_path) -> str:
    configure(request.param)
    requests = list(enumerate([1, 1, 2, 3, 5, LARGE_ID, None, 777]))
    append_table_files(
        tmp_path,
        ratings=DIRTY_RATINGS[::2],
        movies=DIRTY_MOVIES,
        user_requests=requests,
    )
    return append_table_files(tmp_path, ratings=DIRTY_RATINGS[1::2])


def shuffle_keys(df) -> list[list[str]]:
    """Return the keys of each hash shuffle in the physical plan, last shuffle first."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    shuffles = re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
    return [re.findall(r"(\w+)#", keys) for keys in shuffles]


def count_shuffled_rows(df, keys: list[str]) -> int:
    """Execute the query and count the rows written by hash shuffles on the given keys."""
    plan = df._jdf.queryExecution().executedPlan()
    df.collect()
    nodes, total = [plan.executedPlan()], 0
    while nodes:
        node = nodes.pop()
        if node.nodeName().endswith("QueryStage"):
            nodes.append(node.plan())
        if node.nodeName() == "Exchange":
            if re.findall(r"(\w+)#", node.outputPartitioning().toString()) == keys:
                total += node.metrics().apply("shuffleRecordsWritten").value()
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return total


@pytest.mark.parametrize("broadcast", [True, False], ids=["broadcast", "joined"])
def test_scoring_and_ranking_shuffle_by_user_once(spark, configure, broadcast):
    configure({} if broadcast else LARGE_INPUT_CONF)
    likes = create_small_df(
        spark, [(1, 10), (1, 20), (2, 20), (3, 99)], "user_id long, movie_id long"
    )
    similarities = [(10, 20, 0.5), (10, 30, 0.25), (20, 10, 0.5), (20, 30, 0.5)]
    neighbours = create_small_df(
        spark, similarities, "movie_id long, neighbour_id long, similarity double"
    )
    recommendations = shared_likes.recommend_by_neighbours(likes, neighbours, 2)
    assert [keys for keys in shuffle_keys(recommendations) if "user_id" in keys] == [
        ["user_id"]
    ]
    assert collect_sorted(recommendations) == [
        (1, 1, 30, 0.75, 2),
        (1, 2, 10, 0.5, 1),
        (2, 1, 10, 0.5, 1),
        (2, 2, 30, 0.5, 1),
    ]


def test_scoring_partition_count_scales_with_likes(spark, monkeypatch):
    monkeypatch.setattr(shared_likes, "_SCORED_LIKES", 10)
    likes = spark.range(95).selectExpr("id AS user_id", "0L AS movie_id")
    neighbours = spark.sql(
        "SELECT 0L AS movie_id, 1L AS neighbour_id, 1D AS similarity"
    )
    assert (
        shared_likes.recommend_by_neighbours(likes, neighbours).rdd.getNumPartitions()
        == 10
    )


def test_pairing_shuffles_once_and_skips_users_with_one_like(spark, dirty_dir):
    likes = shared_likes.get_distinct_likes(read_table(spark, dirty_dir, "ratings"))
    single_likes = [(3, 30), (5, 50), (LARGE_ID, 20)]
    assert collect_sorted(likes) == [
        (1, 10),
        (1, 20),
        (2, 10),
        (2, 40),
        (2, LARGE_ID),
        *single_likes,
    ]
    for n_blocks in (1, 2, 1000):
        block_pairs = shared_likes._block_pairs(likes, n_blocks)
        assert shuffle_keys(block_pairs) == [["user_id"]]
        pairs_per_row = [
            {(row.user_id, *sorted((a, b))) for a, b in product(row.a, row.b) if a != b}
            for row in block_pairs.collect()
        ]
        assert all(pairs_per_row)
        assert sorted(chain(*pairs_per_row)) == [
            (1, 10, 20),
            (2, 10, 40),
            (2, 10, LARGE_ID),
            (2, 40, LARGE_ID),
        ]


def test_genre_profiles_shuffle_one_row_per_user_despite_skew(spark, tmp_path):
    ratings = [(n if n < 50 else 1, 10 * (n % 4), 1.0 + n % 5, n) for n in range(5000)]
    data_dir = append_table_files(tmp_path, ratings=ratings, movies=DIRTY_MOVIES)
    profiles = preparation.user_genre_profiles(spark, data_dir)
    assert shuffle_keys(profiles) == [["user_id"]]
    assert count_shuffled_rows(profiles, ["user_id"]) == 50
    assert_matches_sql(profiles, preparation_sql.GENRE_PROFILES, data_dir)


@pytest.mark.parametrize("n_labels", [0, 32, 33, 200])
def test_genre_profiles_keep_all_labels_at_any_cardinality(spark, tmp_path, n_labels):
    movies = [(n, f"`Kind`.'{n}'|`kind`.'{n // 2}'") for n in range(n_labels)]
    ratings = [(n % 3, n, 1.0 + n % 5, n) for n in range(250)]
    data_dir = append_table_files(
        tmp_path, ratings=ratings, movies=[(n, "A", genre) for n, genre in movies]
    )
    profiles = preparation.user_genre_profiles(spark, data_dir)
    assert profiles.select("label").distinct().count() == n_labels
    assert_matches_sql(profiles, preparation_sql.GENRE_PROFILES, data_dir)


def test_genre_profiles_handle_dirty_ratings(spark, dirty_dir):
    assert collect_sorted(preparation.user_genre_profiles(spark, dirty_dir)) == [
        (1, "farce", 40, 5.0, 0.5),
        (1, "heist", 80, 4.25, 1.0),
        (2, "farce", 2, 4.25, 0.5),
        (2, "heist", 2, 4.25, 0.5),
        (3, "heist", 2, 0.0, 2 / 3),
        (LARGE_ID, "heist", 1, 5.0, 1.0),
    ]


@pytest.mark.parametrize("broadcast", [True, False], ids=["broadcast", "joined"])
def test_validation_shuffles_ratings_once(spark, configure, tmp_path, broadcast):
    configure({} if broadcast else LARGE_INPUT_CONF)
    ratings = [(n // 3, 10 * (n % 2), 3.0, n) for n in range(3000)]
    data_dir = append_table_files(tmp_path, ratings=ratings, movies=DIRTY_MOVIES)
    report = preparation.validate_ratings(spark, data_dir)
    assert [keys for keys in shuffle_keys(report) if "user_id" in keys] == [
        ["user_id", "movie_id"]
    ]
    # A non-broadcast join shuffles the catalog plus partial sums for two movies from each of two tasks.
    assert count_shuffled_rows(report, ["movie_id"]) == (
        0 if broadcast else len(DIRTY_MOVIES) + 2 * 2
    )
    assert_matches_sql(report, preparation_sql.RATING_QUALITY_ISSUES, data_dir)


@pytest.mark.parametrize("pair", [(1, 10), (None, None)], ids=["both ids", "null ids"])
def test_hot_key_rows_are_not_shuffled_to_one_task(spark, configure, tmp_path, pair):
    configure(
        {"spark.sql.autoBroadcastJoinThreshold": 4000, limits.HOT_KEY_ROWS.key: 100}
    )
    ratings = [(*pair, 3.0, n if n % 2 else 0) for n in range(5000)]
    ratings += [(user, 20, 4.0, 1) for user in range(50)]
    data_dir = append_table_files(tmp_path, ratings=ratings, movies=DIRTY_MOVIES)
    report = preparation.validate_ratings(spark, data_dir)
    assert 50 < count_shuffled_rows(report, ["user_id", "movie_id"]) < 60
    assert_matches_sql(report, preparation_sql.RATING_QUALITY_ISSUES, data_dir)


def test_validation_counts_quality_issues_in_dirty_ratings(spark, dirty_dir):
    counts = {
        "bad_time": 33,
        "no_rating": 35,
        "null_id": 34,
        "out_of_range": 3,
        "repeated_pair": 83,
        "repeated_row": 73,
        "uncatalogued": 2,
        "wide_id": 2,
    }
    expected = [(issue, n, n / len(DIRTY_RATINGS)) for issue, n in counts.items()]
    assert collect_sorted(preparation.validate_ratings(spark, dirty_dir)) == expected
