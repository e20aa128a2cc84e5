"""An incremental suffix index based on the logarithmic method (Bentley and Saxe, 1980)."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from tastegrid.llm import suffix_arrays as runs
from tastegrid.llm.columns import evaluate_once
from tastegrid.llm.memory import map_texts
from tastegrid.llm.sparse_joins import bloom_filter_join
from tastegrid.operators.skew import skew_join
from tastegrid.runtime import storage
from tastegrid.runtime.staging import materialize, shuffle_partitions

# Approximate bytes of source text per merge task.
BUCKET_BYTES = 16 << 20

# Approximate total window bytes per sort task. Seeds larger than a quarter of this are salted.
SORT_BYTES = 16 << 20


class SuffixIndex:
    """Sparse suffix arrays stored in a folder, for finding duplicate `min_length`-byte substrings.

    A level of rank r holds 2^r batches, and no two levels have the same rank. Adding a batch sorts
    its suffixes, scans them against every level, and merges them with the levels of rank 0, 1, 2
    and so on up to the first missing rank. Each suffix is therefore rewritten O(log n) times.

    A batch is committed once its JSON record is written, and the index can be reopened after an
    interruption or in a later job. `capacity_bytes`, the expected text size, only controls how
    levels are partitioned into tasks, and may be increased on reopening. Concurrent writers are
    not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, capacity_bytes: int, min_length: int = 200
    ):
        self._spark = spark
        self._path = path
        self._min_length = min_length
        self._n_buckets = max(
            capacity_bytes // BUCKET_BYTES, spark.sparkContext.defaultParallelism
        )
        self._state = {"min_length": min_length, "batches": [], "levels": []}
        if latest := next(
            storage.glob_descending(spark, f"{path}/records/*.json"), None
        ):
            self._state = storage.read_json_record(spark, latest)
        if (
            min_length != self._state["min_length"]
            or min_length not in runs.MIN_LENGTH_RANGE
        ):
            raise ValueError(
                f"min_length must be the index's own, and in {runs.MIN_LENGTH_RANGE}"
            )

    @property
    def ranks(self) -> list[int]:
        return [level["rank"] for level in self._state["levels"]]

    def add(self, batch: DataFrame) -> None:
        """Index a batch of `text` rows. Each `text_id` must be non-null and not already in use."""
        rank = next(
            rank for rank in range(len(self.ranks) + 1) if rank not in self.ranks
        )
        levels_to_merge = self._state["levels"][:rank]
        levels_to_scan = self._state["levels"][rank:]
        build_runs = partial(runs.new_runs, self._min_length, self._n_buckets)
        blocks = [
            map_texts(
                batch.select(F.col("text_id").cast("bigint"), "text"),
                build_runs,
                runs.BLOCKS_SCHEMA,
            ),
            *(self._level(level, runs.MERGED) for level in levels_to_merge),
            *(self._level(level, runs.SCANNED) for level in levels_to_scan),
        ]
        folder = storage.unique_name()
        n_buckets = self._n_buckets
        buckets = _group_by_bucket(reduce(DataFrame.union, blocks), n_buckets)
        result = buckets.applyInArrow(
            lambda rows: runs.merge_scan(n_buckets, rows), runs.BLOCKS_SCHEMA
        )
        result.write.partitionBy("role").parquet(
            f"{self._path}/{folder}", compression="none"
        )

        level = {"rank": rank, "folder": folder, "n_buckets": n_buckets}
        batches = [*self._state["batches"], folder]
        state = self._state | {"batches": batches, "levels": [level, *levels_to_scan]}
        storage.write_json_record(
            self._spark, f"{self._path}/records/{len(batches):010d}.json", state
        )
        self._state = state

    def repeats(self, texts: DataFrame) -> DataFrame:
        """Return byte ranges (`text_id`, `start`, `end`) covering exactly the duplicate windows.

        `texts` must contain every batch added so far. Ranges within a text may overlap.
        """
        batches = [
            self._read(folder, runs.MATCHED) for folder in self._state["batches"]
        ]
        if not batches:
            raise ValueError(f"no batch has been added to {self._path}")
        with storage.scratch_folder(self._spark) as folder:
            seeds = map_texts(
                reduce(DataFrame.union, batches), runs.list_matches, runs.MATCHES_SCHEMA
            )
            confirmed = self._confirmed(
                materialize(seeds.distinct(), folder), texts, folder
            )
            end = F.col("start") + F.col("n_windows") + self._min_length - 1
            return materialize(confirmed.select("text_id", "start", end.alias("end")))

    def _confirmed(self, seeds: DataFrame, texts: DataFrame, folder: str) -> DataFrame:
        """Verify candidate matches by fetching each seed's windows and comparing their bytes."""
        min_length = self._min_length
        n_partitions = shuffle_partitions(seeds)
        n_bytes = F.sum("n_windows") * min_length
        n_groups = n_partitions * (
            (seeds.agg(n_bytes).first()[0] or 0) // (SORT_BYTES * n_partitions) + 1
        )
        salt_counts = seeds.groupBy("seed").agg(
            F.ceil(4 * n_bytes / SORT_BYTES).alias("shares")
        )
        seeds = skew_join(
            seeds, materialize(salt_counts.filter("shares > 1"), folder), "seed", "left"
        )
        salt = F.pmod(F.xxhash64("text_id", "start"), F.coalesce("shares", F.lit(1)))
        group = (
            F.pmod(F.xxhash64("seed", salt), F.lit(n_groups)).cast("int").alias("group")
        )
        is_salted = F.isnotnull("shares").alias("is_spread")
        candidates = F.collect_list(
            F.struct(group, "seed", is_salted, "start", "n_windows")
        )
        candidates = materialize(
            seeds.groupBy("text_id").agg(candidates.alias("wanted")), folder
        )

        def extract_excerpts(text_bytes: Column) -> Column:
            def add_excerpt(seed: Column) -> Column:
                start = seed["start"].cast("int")
                n_windows = seed["n_windows"].cast("int")
                excerpt = F.substring(text_bytes, start + 1, n_windows + min_length - 1)
                return seed.withField("excerpt", excerpt).dropFields("n_windows")

            return F.transform("wanted", add_excerpt)

        joined = bloom_filter_join(texts, candidates, "text_id", folder)
        excerpts = joined.select(
            "text_id",
            F.inline(evaluate_once(F.col("text").cast("binary"), extract_excerpts)),
        )
        n_buckets = max(n_partitions, n_groups // 4)
        blocks = excerpts.repartitionById(n_partitions, "group").groupBy("group")
        blocks = blocks.applyInArrow(
            lambda rows: runs.find_duplicate_windows(min_length, n_buckets, rows),
            runs.BLOCKS_SCHEMA,
        )
        return _group_by_bucket(blocks, n_buckets).applyInArrow(
            runs.scan_for_matches, runs.MATCHES_SCHEMA
        )

    def _level(self, level: dict, role: str) -> DataFrame:
        blocks = self._read(level["folder"], runs.MERGED).withColumn(
            "role", F.lit(role)
        )
        if level["n_buckets"] == self._n_buckets:
            return blocks
        return map_texts(
            blocks, partial(runs.rebucket, role, self._n_buckets), runs.BLOCKS_SCHEMA
        )

    def _read(self, folder: str, role: str) -> DataFrame:
        blocks = self._spark.read.schema(runs.BLOCKS_SCHEMA).parquet(
            f"{self._path}/{folder}"
        )
        return blocks.filter(F.col("role") == role)


def _group_by_bucket(blocks: DataFrame, n_buckets: int) -> GroupedData:
    n_partitions = min(n_buckets, shuffle_partitions(blocks))
    return blocks.repartitionById(n_partitions, "bucket").groupBy("bucket")
