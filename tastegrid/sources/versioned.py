"""Versioned result tables with atomic, idempotent writes.

Every write goes to a new numbered Parquet directory, which is committed by writing its `_SUCCESS`
marker. The marker stores the schema and sort order. Nothing is overwritten or deleted. A table
supports only one writer at a time.
"""

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tastegrid.runtime import storage
from tastegrid.runtime.staging import cluster_by_key, create_small_df

# Versions with the same number are ordered alphabetically by kind, from oldest to newest.
_CHANGES = "changes"
_COMPACTED = "compacted"
_FULL = "full"

_MAX_CHANGE_SETS = 200
_COMPACTED_AT_ONCE = 16
_DEFINITION = "_table.json"
_MARKER = "_SUCCESS"
_WITHOUT_MARKER = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


class _Version(NamedTuple):
    """A directory covering versions `since` through `number`, compacted `tier` times."""

    number: int
    kind: str
    path: str
    tier: int
    since: int

    @classmethod
    def at(cls, path: str) -> "_Version":
        number, label, _ = path.rpartition("/")[2].split("-")
        kind, *tier_and_since = label.split("_")
        return cls(
            int(number),
            kind,
            path,
            *map(int, tier_and_since or (0, 0 if kind == _FULL else number)),
        )


class VersionedTable:
    """A table stored as its latest full snapshot plus subsequent change sets.

    Without a key, changes are appended. With one, they replace existing rows with the same key,
    unless `combine` provides SQL aggregates, such as 'sum(n) AS n', to merge the rows of each key.

    Streams pass their batch ID as `version`, which makes batch retries idempotent. Every write
    returns the stored rows. An instance lists the directory only on its first write, so the cost
    of a write does not grow with the table's history.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        key: Sequence[str] = (),
        combine: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.combine = list(combine)
        self._live_since_writing: list[_Version] | None = None

    def exists(self) -> bool:
        return self.latest_version() is not None

    def latest_version(self) -> int | None:
        return next(
            (version.number for version in reversed(self._live_versions())), None
        )

    def read(self, version: int | None = None) -> DataFrame:
        """Read a snapshot as of `version` (default: latest). Later writes do not affect it."""
        live_versions = (
            self._live_versions() if version is None else self._list_live(version)
        )
        paths = [v.path for v in live_versions]
        if not paths:
            if self.schema is None:
                raise FileNotFoundError(f"no table has been written at {self.path}")
            return create_small_df(self.spark, [], self.schema)
        if self.schema is None:
            return self._scan(
                paths, **storage.read_json_record(self.spark, f"{paths[-1]}/{_MARKER}")
            )
        if not self.key or len(paths) == 1:
            return self._scan(paths, self.schema)
        base = self._scan(paths[:1], self.schema)
        changes = self._scan(paths[1:], self.schema)
        unchanged = base.join(changes, self.key, "left_anti")
        if self.combine:
            changes = self._combined(
                changes.unionByName(base.join(changes, self.key, "left_semi"))
            )
        elif len(paths) > 2:
            latest_row = F.max_by(F.struct(*base.columns), "_metadata.file_path")
            changes = (
                changes.groupBy(self.key).agg(latest_row.alias("row")).select("row.*")
            )
        return changes.select(base.columns).unionByName(unchanged)

    def replace(
        self, df: DataFrame, version: int | None = None, order: Sequence[str] = ()
    ) -> DataFrame:
        """Replace the table's contents. Reads are sorted by `order`; '-name' means descending."""
        return self._write(_FULL, version, df.schema, _writer(df), order)

    def append(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Append rows. Tiered compaction limits reads to a few dozen directories."""
        return self._append(version, df.schema, _writer(df))

    def upsert(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Upsert rows by key, at a cost proportional to the input size rather than the table size.

        Keys must be non-null and, unless `combine` is set, unique within `df`. The table is
        rewritten, clustered by key, only when its change sets exceed the base snapshot in size or
        `_MAX_CHANGE_SETS` in number.
        """
        if not (self.key and self.schema):
            raise ValueError("only a table with a schema and a key can take upserts")
        if not storage.is_file(self.spark, f"{self.path}/{_DEFINITION}"):
            definition = {
                "schema": self.schema,
                "key": self.key,
                "combine": self.combine,
            }
            storage.write_json_record(
                self.spark, f"{self.path}/{_DEFINITION}", definition
            )
        df = self._combined(df) if self.combine else df
        written_df = self._write(_CHANGES, version, df.schema, _writer(df))

        live_versions = self._live_versions()
        base_size, *change_sizes = (
            storage.folder_size_bytes(self.spark, v.path) for v in live_versions
        )
        if len(change_sizes) > _MAX_CHANGE_SETS or (
            len(change_sizes) > 1 and sum(change_sizes) > base_size
        ):
            self.replace(
                cluster_by_key(self.read(), self.key), live_versions[-1].number
            )
        return written_df

    def superseded(self) -> list[str]:
        """Return the paths of superseded committed versions, for a retention job to expire."""
        committed_versions = list(filter(self._is_finished, self._newest_first()))
        live_versions = self._list_live()
        return [
            version.path
            for version in committed_versions
            if version not in live_versions
        ]

    def _combined(self, df: DataFrame) -> DataFrame:
        return df.groupBy(self.key).agg(*map(F.expr, self.combine))

    def _append(
        self, number: int | None, schema: StructType, write_data: Callable[[str], None]
    ) -> DataFrame:
        written_df = self._write(_CHANGES, number, schema, write_data)
        while True:
            candidates = self._live_versions()[-_COMPACTED_AT_ONCE:]
            same_tier = [
                v
                for v in candidates
                if v.tier == candidates[-1].tier and v.kind != _FULL
            ]
            if len(same_tier) < _COMPACTED_AT_ONCE:
                return written_df
            compacted_df = self._scan([v.path for v in candidates], schema).hint(
                "rebalance"
            )
            label = f"{_COMPACTED}_{candidates[-1].tier + 1}_{candidates[0].since}"
            self._write(label, candidates[-1].number, schema, _writer(compacted_df))

    def _write(
        self,
        label: str,
        number: int | None,
        schema: StructType,
        write_data: Callable[[str], None],
        order: Sequence[str] = (),
    ) -> DataFrame:
        """Write a version with `write_data` and commit it, unless it is already committed."""
        live_versions = self._live_since_writing = self._live_versions()
        latest = live_versions[-1].number if live_versions else -1
        if number is None:
            number = latest + 1
        if number < latest:
            raise ValueError(
                f"{self.path} is at version {latest} and cannot take {number}"
            )
        prefix = f"{number:010d}-{label}"
        is_retry = number == latest and label <= live_versions[-1].kind
        attempts = self._newest_first(f"{prefix}-*") if is_retry else ()
        if (version := next(filter(self._is_finished, attempts), None)) is None:
            version = _Version.at(f"{self.path}/{prefix}-{storage.unique_name()}")
            write_data(version.path)
            metadata = {"schema": schema.toNullable().toDDL(), "order": list(order)}
            storage.write_json_record(self.spark, f"{version.path}/{_MARKER}", metadata)
            live_versions[:] = [
                *(v for v in live_versions if v.number < version.since),
                version,
            ]
        return self._scan([version.path], schema, order)

    def _newest_first(self, pattern: str = "[0-9]*-*-*") -> Iterator[_Version]:
        return map(
            _Version.at, storage.glob_descending(self.spark, f"{self.path}/{pattern}")
        )

    def _is_finished(self, version: _Version) -> bool:
        return storage.is_file(self.spark, f"{version.path}/{_MARKER}")

    def _live_versions(self) -> list[_Version]:
        return (
            self._list_live()
            if self._live_since_writing is None
            else self._live_since_writing
        )

    def _list_live(self, max_version: float = float("inf")) -> list[_Version]:
        live_versions = []
        for version in self._newest_first():
            if version.number <= max_version and self._is_finished(version):
                live_versions.append(version)
                if (max_version := version.since - 1) < 0:
                    break
        return live_versions[::-1]

    def _scan(
        self,
        paths: list[str],
        schema: StructType | str | None = None,
        order: Sequence[str] = (),
    ) -> DataFrame:
        df = (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            *paths
        )
        return sort_by_columns(df, order)


def _writer(df: DataFrame) -> Callable[[str], None]:
    return df.write.options(**_WITHOUT_MARKER).parquet


def sort_by_columns(df: DataFrame, order: Sequence[str]) -> DataFrame:
    """Sort by the columns in `order`, if any. A leading '-' means descending."""
    sort_keys = [F.desc(name[1:]) if name.startswith("-") else name for name in order]
    return df.orderBy(sort_keys) if sort_keys else df


class Destination(NamedTuple):
    table: VersionedTable
    columns: Sequence[str]


def write_by_condition(
    df: DataFrame,
    condition: Column,
    matched_dest: Destination,
    unmatched_dest: Destination,
    batch_id: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Write rows matching `condition` to one table and the rest to another, in a single pass.

    Replaces both tables, or appends to them if a streaming `batch_id` is given. Returns the stored
    (matched, unmatched) rows.
    """
    destinations = {True: matched_dest, False: unmatched_dest}
    flagged_df = df.withColumn("meets", F.coalesce(condition, F.lit(False)))
    output_cols = [
        F.when(F.col("meets").isin(flags), F.col(name)).alias(name)
        for name in df.columns
        if (
            flags := [
                flag for flag, dest in destinations.items() if name in dest.columns
            ]
        )
    ]
    with storage.scratch_folder(
        df.sparkSession, within=matched_dest.table.path
    ) as staging_dir:
        flagged_df.select(*output_cols, "meets").write.partitionBy("meets").parquet(
            f"{staging_dir}/rows"
        )

        def commit_partition(flag: bool) -> DataFrame:
            table = destinations[flag].table
            schema = df.select(*destinations[flag].columns).schema
            partition_path = f"{staging_dir}/rows/meets={str(flag).lower()}"
            move_partition = partial(
                storage.move_folder, df.sparkSession, partition_path
            )
            if batch_id is None:
                return table._write(_FULL, None, schema, move_partition)
            return table._append(batch_id, schema, move_partition)

        unmatched_df = commit_partition(False)
        return commit_partition(True), unmatched_df


def overwrite_table(df: DataFrame, path: str, order: Sequence[str] = ()) -> DataFrame:
    """Replace the contents of the table at `path` and return the stored rows."""
    return VersionedTable(df.sparkSession, path).replace(df, order=order)


def read_result(spark: SparkSession, path: str) -> DataFrame:
    """Read any job's output table, merging its change sets and applying its stored sort order."""
    definition = {}
    if storage.is_file(spark, f"{path}/{_DEFINITION}"):
        definition = storage.read_json_record(spark, f"{path}/{_DEFINITION}")
    return VersionedTable(spark, path, **definition).read()
