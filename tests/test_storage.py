"""Tests for versioned tables, the model registry and intermediate tables."""

import os
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tastegrid.model import FactorModel
from tastegrid.runtime import storage
from tastegrid.runtime.staging import (
    fingerprint,
    materialize,
    create_small_df,
    stage_table,
)
from tastegrid.sources import versioned
from tastegrid.sources.models import ModelRegistry, load_model
from tastegrid.sources.versioned import (
    Destination,
    VersionedTable,
    read_result,
    write_by_condition,
)
from tests.support import collect_sorted, fail_at_call

SCHEMA = "key int, value bigint"


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_small_df(spark, pairs, SCHEMA)


def with_write_failure(df):
    """Return a DataFrame with the same schema whose tasks fail when it is written."""
    return df.repartition(2).filter(
        F.when(F.rand() < 0, True).otherwise(F.raise_error("stop"))
    )


def test_failed_write_leaves_table_unchanged(spark, rows, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["key"])
    assert not table.exists() and collect_sorted(table.read()) == []
    table.replace(rows((1, 10)))
    for write in (table.replace, table.upsert):
        with pytest.raises(SparkRuntimeException, match="stop"):
            write(with_write_failure(rows((1, 11))))
        assert collect_sorted(table.read()) == [(1, 10)]
    table.upsert(rows((2, 20)))
    assert collect_sorted(table.read()) == [(1, 10), (2, 20)]


def test_append_is_idempotent_per_batch_id(spark, rows, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    table.append(rows((1, 10)), 0)
    table.append(rows((1, 10)), 1)
    assert collect_sorted(table.append(rows((9, 99)), 1)) == [(1, 10)]
    assert collect_sorted(table.read()) == [(1, 10), (1, 10)]
    with pytest.raises(ValueError, match="at version 1"):
        table.append(rows((1, 10)), 0)


def test_append_compaction_preserves_all_rows(spark, rows, tmp_path, monkeypatch):
    monkeypatch.setattr(versioned, "_COMPACTED_AT_ONCE", 2)
    for batch_id in (0, 1, 1, 2, 3, 3, 4):
        VersionedTable(spark, str(tmp_path), SCHEMA).append(
            rows((batch_id, 1)), batch_id
        )
    df = read_result(spark, str(tmp_path))
    assert collect_sorted(df) == [(batch_id, 1) for batch_id in range(5)]
    assert len({file.rpartition("/")[0] for file in df.inputFiles()}) == 2
    assert VersionedTable(spark, str(tmp_path)).read(version=2).count() == 3


def test_storage_calls_per_append_do_not_grow_with_version_count(
    spark, rows, tmp_path, monkeypatch
):
    # Only metadata operations matter here, so create empty directories instead of writing data.
    monkeypatch.setattr(versioned, "_writer", lambda df: os.makedirs)
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    batch_df = rows((1, 1))
    call_counts = []
    locate_calls = fail_at_call(monkeypatch, storage, "_locate", None)
    glob_calls = fail_at_call(monkeypatch, storage, "glob_descending", None)
    for batch_id in range(300):
        locate_calls.clear()
        table.append(batch_df, batch_id)
        call_counts.append(len(locate_calls))
    assert len(glob_calls) == 1 and max(call_counts) <= 3
    locate_calls.clear()
    assert (
        VersionedTable(spark, str(tmp_path)).latest_version() == 299
        and len(locate_calls) < 20
    )


def test_write_by_condition_routes_rows_to_two_tables(spark, rows, tmp_path):
    low, high = (
        VersionedTable(spark, f"{tmp_path}/{name}") for name in ("low", "high")
    )
    destinations = Destination(low, ["key", "value"]), Destination(high, ["key"])
    for batch_id, batch_rows in (
        (0, [(1, 1), (2, 20), (3, None)]),
        (0, [(9, 9)]),
        (1, [(4, 40)]),
    ):
        write_by_condition(
            rows(*batch_rows), F.col("value") < 10, *destinations, batch_id
        )
    assert collect_sorted(read_result(spark, low.path)) == [(1, 1)]
    assert collect_sorted(read_result(spark, high.path)) == [(2,), (3,), (4,)]


def test_upserts_replace_by_key_and_trigger_compaction(spark, rows, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA, ["key"])
    expected = {key: 0 for key in range(500)}
    table.replace(rows(*expected.items()))
    snapshot = table.read()
    for step in range(1, 8):
        changes = {0: step, step: -step, 500 + step: None}
        table.upsert(rows(*changes.items()).coalesce(1))
        expected |= changes
        assert dict(table.read().collect()) == expected and table.read().count() == len(
            expected
        )
    assert table.superseded()
    assert snapshot.filter("value = 0").count() == 500


def test_upsert_with_merge_expressions_aggregates_by_key(spark, rows, tmp_path):
    table = VersionedTable(
        spark, str(tmp_path), SCHEMA, ["key"], ["sum(value) AS value"]
    )
    for batch_id in (0, 1, 2, 2, 3, 3):
        table.upsert(rows((1, 1), (1, 2), (10 + batch_id, 5)), batch_id)
    assert collect_sorted(table.read()) == [(1, 12), (10, 5), (11, 5), (12, 5), (13, 5)]
    assert collect_sorted(read_result(spark, str(tmp_path))) == collect_sorted(
        table.read()
    )


def test_model_round_trips_through_registry(spark, odd_dir, tmp_path):
    model = load_model(spark, odd_dir)
    ModelRegistry(spark, str(tmp_path)).release(model, {"rank": 10})
    registry = ModelRegistry(spark, str(tmp_path))
    loaded = registry.load()
    assert collect_sorted(loaded.users) == collect_sorted(model.users)
    assert collect_sorted(loaded.movies) == collect_sorted(model.movies)
    assert (loaded.rank, registry.details(0)) == (10, {"rank": 10})


def test_current_model_changes_only_on_promotion(spark, odd_dir, tmp_path):
    model = load_model(spark, odd_dir)
    registry = ModelRegistry(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        registry.load()
    registry.release(model, {})
    with pytest.raises(SparkRuntimeException, match="stop"):
        registry.release(
            FactorModel(model.users, with_write_failure(model.movies), model.rank), {}
        )
    assert (registry.versions(), registry.current_version()) == ([0], 0)
    with pytest.raises(ValueError, match="no version 1"):
        registry.promote(1)

    assert (registry.save(model, {}), registry.current_version()) == (1, 0)
    for version in (1, 0):
        registry.promote(version)
        assert registry.current_version() == version


def test_scratch_folder_cleanup_deletes_only_its_own_tables(spark, rows):
    retained_df = materialize(rows((1, 10)))
    with storage.scratch_folder(spark) as scratch_dir:
        assert collect_sorted(materialize(rows((2, 20)), scratch_dir)) == [(2, 20)]
    assert not os.path.exists(urlparse(scratch_dir).path)
    assert collect_sorted(retained_df) == [(1, 10)]


def fake_cluster_session(conf: dict):
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_scratch_path_requires_shared_checkpoint_dir_on_cluster():
    session = fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert storage.scratch_path(session).startswith("hdfs:///shared/tastegrid-app/")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.scratch_path(fake_cluster_session({}))


def test_fingerprint_depends_on_content_but_not_row_order(rows):
    digest = fingerprint(rows((1, 10), (2, 20)), "settings")
    assert digest == fingerprint(rows((2, 20), (1, 10)).repartition(3), "settings")
    assert digest != fingerprint(rows((1, 20), (2, 10)), "settings")
    assert digest != fingerprint(rows((1, 10), (2, 20)), "other settings")


def test_stage_table_repartitions_evenly_and_caches(spark):
    staged_df = stage_table(spark.range(0, 100, 1, 1), 10)
    partition_sizes = (
        staged_df.groupBy(F.spark_partition_id().alias("partition")).count().collect()
    )
    assert staged_df.is_cached and [size for _, size in partition_sizes] == [10] * 10
    staged_df.unpersist()
