from collections import Counter

import pytest

from tastegrid.operators.components import rating_components
from tastegrid.operators.preparation import select_users, split
from tastegrid.plans import preparation
from tastegrid.runtime import limits
from tastegrid.sources.tables import read_table, read_valid_ratings
from tests import brute_force
from tests.support import collect_sorted, read_output


def test_split_job_writes_train_and_test_sets(spark, odd_dir, tmp_path):
    preparation.split_ratings(spark, odd_dir, tmp_path)
    for name, rows in zip(
        ("train", "test"), brute_force.split(brute_force.usable(odd_dir))
    ):
        assert Counter(collect_sorted(read_output(spark, tmp_path, name))) == Counter(
            rows
        )


@pytest.mark.parametrize("method", ["hash", "random"])
def test_split_respects_weights_and_preserves_all_rows(spark, small_dir, method):
    ratings_df = read_valid_ratings(spark, small_dir)
    subsets = [
        collect_sorted(df)
        for df in split(ratings_df, [5, 0, 3, 2], seed=7, method=method)
    ]
    row_counts = Counter(row for subset in subsets for row in subset)
    assert row_counts == Counter(brute_force.usable(small_dir))
    fractions = [len(subset) / row_counts.total() for subset in subsets]
    assert fractions == pytest.approx([0.5, 0, 0.3, 0.2], abs=0.03)


@pytest.mark.parametrize(
    "options", [{"weights": [1, -1]}, {"weights": [0]}, {"method": "time"}]
)
def test_split_rejects_invalid_options(spark, small_dir, options):
    with pytest.raises(ValueError):
        split(read_valid_ratings(spark, small_dir), **options)


def test_users_can_be_selected_by_id(spark, odd_dir):
    ratings_df = read_table(spark, odd_dir, "ratings")
    assert collect_sorted(select_users(ratings_df, [2, 2, -3, 777])) == [(-3,), (2,)]
    assert collect_sorted(select_users(ratings_df, [])) == []


@pytest.mark.usefixtures("as_if_large")
def test_user_history_is_sorted(spark, odd_dir):
    sort_keys = [row[:2] for row in preparation.user_history(spark, odd_dir).collect()]
    assert sort_keys == sorted(sort_keys)


def reference_components(edges: list[tuple]) -> list[tuple]:
    components = {}
    for user, movie, *_ in edges:
        endpoint_components = [
            components.setdefault(node, {node})
            for node in (("user", user), ("movie", movie))
        ]
        smaller, larger = sorted(endpoint_components, key=len)
        if smaller is not larger:
            larger |= smaller
            components |= dict.fromkeys(smaller, larger)
    rows = []
    for component in {
        id(component): component for component in components.values()
    }.values():
        users = [key for node_type, key in component if node_type == "user"]
        rows += [
            (*node, min(users), len(users), len(component) - len(users))
            for node in component
        ]
    return sorted(rows)


@pytest.mark.parametrize("tables", ["small_dir", "empty_dir"])
def test_connected_components_match_reference(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = reference_components(brute_force.usable(data_dir))
    assert collect_sorted(preparation.rating_components(spark, data_dir)) == expected


@pytest.mark.usefixtures("as_if_large")
def test_connected_components_with_hot_keys(spark, odd_dir):
    expected = reference_components(brute_force.usable(odd_dir))
    assert collect_sorted(preparation.rating_components(spark, odd_dir)) == expected


def test_connected_components_converge_on_long_chains(spark, configure):
    configure({limits.BLOCK_EDGES.key: 200})
    edges = [
        (user, user + step) for user in range(1500) for step in (0, 1) if user != 1000
    ]
    components_df = rating_components(
        spark.createDataFrame(edges, "user_id bigint, movie_id bigint")
    )
    assert collect_sorted(components_df) == reference_components(edges)
