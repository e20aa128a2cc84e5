"""Helpers for building small data directories and for comparing results."""

import io
import os
import zipfile
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastegrid.runtime import limits
from tastegrid.sources.models import ModelRegistry
from tastegrid.sources.tables import SCHEMAS
from tastegrid.sources.versioned import read_result
from tests import brute_force

NAN = float("nan")
LARGE_ID = 1 << 32

# Forces the large-input code paths on small tables: no broadcasts, salted keys and many blocks.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
    limits.BROADCAST_BYTES.key: 0,
    limits.TILE_ROWS.key: 16,
    limits.HOT_KEY_ROWS.key: 25,
    limits.BLOCK_RATINGS.key: 150,
    limits.BLOCK_MOVIES.key: 12,
    limits.BLOCK_EDGES.key: 20,
}

# A complete rating matrix of rank 3, for 120 users with ids beyond 32 bits and 80 movies.
LOW_RANK_RATINGS = [
    (
        LARGE_ID + user,
        movie,
        1 + (user % 5) * (movie % 5) / 8 + (user % 3) * (movie % 3) / 2,
        1,
    )
    for user in range(120)
    for movie in range(80)
]

# 400 users with 1 to 11 ratings each, across 13 movies. Every user has rated movie 0.
LARGE_AUDIENCE = [
    (LARGE_ID + user, n and (user + 5 * n) % 12 + 1, 1 + (user * (n + 2)) % 13 * 0.3, n)
    for user in range(400)
    for n in range(user % 11 + 1)
]


class Stop(Exception):
    """Simulated failure that interrupts a job before it completes."""


def fail_at_call(
    monkeypatch: pytest.MonkeyPatch, target: object, name: str, call_number: int | None
) -> list:
    """Patch a function to raise `Stop` on the given call (1-based), or never if None.

    Return a list that records the positional arguments of every call.
    """
    original, calls = getattr(target, name), []

    def wrapper(*args, **kwargs):
        calls.append(args)
        if len(calls) == call_number:
            raise Stop
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)
    return calls


def append_table_files(data_dir: Path | str, **tables: list[tuple]) -> str:
    """Append one Parquet file to each named table. Missing trailing columns are null."""
    for name, rows in tables.items():
        schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        table_dir = Path(data_dir, f"{name}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        table = pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in rows], schema
        )
        pq.write_table(table, table_dir / "_draft")
        (table_dir / "_draft").rename(
            table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
        )
    return str(data_dir)


def backdate_last_file(data_dir: Path | str, table: str) -> None:
    """Backdate a table's last file by a year to simulate a move or copy that preserves mtime."""
    last_file = max(Path(data_dir, f"{table}.parquet").iterdir())
    timestamp = last_file.stat().st_mtime - 366 * 86_400
    os.utime(last_file, (timestamp, timestamp))


def make_zip(
    members: dict[str, bytes], compression: int = zipfile.ZIP_DEFLATED
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", compression) as archive:
        for name, content in members.items():
            archive.writestr(name, content)
    return buffer.getvalue()


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each table in a data directory."""
    connection = duckdb.connect(config={"memory_limit": "8GB"})
    for name in SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def read_output(spark: SparkSession, output_dir: Path, name: str) -> DataFrame:
    return read_result(spark, f"{output_dir}/{name}")


def load_saved_vectors(
    spark: SparkSession, output_dir: Path, version: int | None = None
) -> list[brute_force.Vectors]:
    """Load the user and movie vectors of the model saved by a job."""
    model = ModelRegistry(spark, f"{output_dir}/model").load(version)
    return [brute_force.to_vectors(df.collect()) for df in (model.users, model.movies)]


def collect_sorted(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame's rows as tuples, sorted with nulls first."""
    rows = [tuple(row) for row in df.collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_rows(df.toArrow(), connect_duckdb(data_dir).sql(sql).to_arrow_table())


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert equal column names, types and rows, ignoring row order and with a float tolerance."""
    assert actual.column_names == expected.column_names
    actual = _sorted(actual)
    expected = _sorted(expected)
    assert actual.schema.types == expected.schema.types
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for name, left, right in zip(actual.column_names, actual.columns, expected.columns):
        if pa.types.is_floating(left.type):
            assert left.is_null().equals(right.is_null()), f"nulls differ in {name}"
            np.testing.assert_allclose(left, right, tolerance, tolerance, err_msg=name)
        else:
            assert left.equals(right), f"values differ in {name}"


def _sorted(table: pa.Table) -> pa.Table:
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])
