"""Exact top-k vector search between a query table and a candidate table.

Each task computes scores in cache-sized blocks and emits only the top k per query. A candidate
table within the broadcast limit is broadcast, so the queries are not shuffled. Larger tables are
split into tiles of bounded size, whose partial top-k lists are then merged.
"""

import math
from collections.abc import Iterator, Sequence
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastegrid.functions.selection import RankingConfig, top_k_matches
from tastegrid.functions.vectors import truncated_score_key, to_lists, to_matrix
from tastegrid.operators.skew import skew_join
from tastegrid.runtime import limits
from tastegrid.runtime.staging import materialize, scan_partitions, repartition_if_small

_MATCHES_TYPE = "array<struct<id: bigint, score: double>>"

# Number of partial top-k lists merged per query in one step.
_MERGE_FAN_IN = 256


class VectorSearch:
    """Finds the top-k candidates (`id`, `features`) for any number of queries.

    Candidates may have one additional column:

    * `shelf`: every query gets a separate top-k list per shelf.
    * `cell`: queries have this column too, and only match candidates in the same cell.

    `broadcast=False` skips the size check, for candidates that are known to grow with the data.
    Only in that mode can a query be repeated across several cells to get one merged list, and can
    cells be subpartitioned: candidates have a `part` column, and a query searches only the
    subpartitions listed in its `parts`.

    As a context manager, it destroys its broadcast on exit. Materialize results before then.
    """

    def __init__(
        self, candidates: DataFrame, ranking: RankingConfig, *, broadcast: bool = True
    ):
        if ranking.k < 1:
            raise ValueError(f"a list needs at least one place, not {ranking.k}")
        self._spark = candidates.sparkSession
        self._candidates = candidates
        self._ranking = ranking
        self._shelf = ["shelf"] if "shelf" in candidates.columns else []
        self._cell = ["cell"] if "cell" in candidates.columns else []
        self._shared = None
        if broadcast and _estimate_matrix_bytes(
            candidates
        ) <= limits.BROADCAST_BYTES.get(self._spark):
            self._shared = self._spark.sparkContext.broadcast(
                _build_candidate_matrices(candidates.toArrow())
            )

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        if self._shared is not None:
            self._shared.destroy()

    def top_k(self, queries: DataFrame, excluded: DataFrame | None = None) -> DataFrame:
        """Replace each query's `features` with `matches`, an array of (id, score), best first.

        The other columns form the query key. `excluded` pairs that key with the `id` of each
        candidate to exclude. Queries with no remaining candidates are dropped.
        """
        keys = [
            name
            for name in queries.columns
            if name not in ("features", "parts", *self._cell)
        ]
        fields = [queries.schema[name] for name in keys]
        fields += [self._candidates.schema[name] for name in self._shelf]
        schema = StructType(
            fields + StructType.fromDDL(f"matches {_MATCHES_TYPE}").fields
        )
        search = self._search_tiles if self._shared is None else self._search_broadcast
        return search(queries, excluded, keys, schema.toNullable())

    def with_cells(self, queries: DataFrame) -> DataFrame:
        """Add each query's top candidate id as `cell`, for a cell-partitioned search."""
        routed = self.top_k(queries.withColumn("_vector", F.col("features")))
        cell = F.col("matches")[0]["id"].alias("cell")
        return routed.withColumnRenamed("_vector", "features").select(
            *queries.columns, cell
        )

    def top_k_via(self, router: Self, queries: DataFrame) -> DataFrame:
        """Compute `top_k(router.with_cells(queries))`, in a single pass if both are broadcast."""
        if self._shared is None or router._shared is None:
            return self.top_k(router.with_cells(queries))
        schema = self.top_k(queries).schema
        candidates_bc = self._shared
        ranking = self._ranking
        arrow_schema = to_arrow_schema(schema)
        pivots_bc = router._shared
        top1_ranking = router._ranking._replace(k=1)

        def route_and_search(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                cells, vectors = pivots_bc.value[None]
                _, top_indices, _ = top_k_matches(
                    to_matrix(batch["features"]), vectors, top1_ranking
                )
                routed = pa.table(batch).append_column(
                    "cell", pa.array(cells[top_indices])
                )
                yield from _search_top_k(
                    routed, candidates_bc.value, ranking, arrow_schema
                )

        return repartition_if_small(queries).mapInArrow(route_and_search, schema)

    def _search_broadcast(
        self,
        queries: DataFrame,
        excluded: DataFrame | None,
        keys: list[str],
        schema: StructType,
    ) -> DataFrame:
        candidates_bc = self._shared
        ranking = self._ranking
        arrow_schema = to_arrow_schema(schema)

        def search_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _search_top_k(
                    pa.table(batch), candidates_bc.value, ranking, arrow_schema
                )

        if excluded is not None:
            queries = self._with_exclusions(queries, excluded, keys)
        return repartition_if_small(queries).mapInArrow(search_batches, schema)

    def _search_tiles(
        self,
        queries: DataFrame,
        excluded: DataFrame | None,
        keys: list[str],
        schema: StructType,
    ) -> DataFrame:
        ranking = self._ranking
        arrow_schema = to_arrow_schema(schema)

        def search_tile(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
            if "part" in tile_candidates.column_names:
                batches = _search_parts(
                    tile_queries, tile_candidates, ranking, arrow_schema
                )
            else:
                batches = _search_top_k(
                    tile_queries,
                    _build_candidate_matrices(tile_candidates),
                    ranking,
                    arrow_schema,
                )
            return pa.Table.from_batches(batches, arrow_schema)

        queries, candidates, n_slices = self._with_slice_counts(queries)
        queries = _replicate_to_tiles(queries, keys, "_query_slice", "_candidate_slice")
        candidates = _replicate_to_tiles(
            candidates, ["id"], "_candidate_slice", "_query_slice"
        )
        if excluded is not None:
            if self._cell:
                raise ValueError("a search by cells takes no exclusions")
            excluded = excluded.withColumn(
                "_candidate_slice", _hash_bucket(["id"], F.lit(n_slices))
            )
            queries = self._with_exclusions(
                queries, excluded, [*keys, "_candidate_slice"]
            )
        tile_keys = [*self._cell, "_query_slice", "_candidate_slice"]
        tiles = queries.groupBy(tile_keys).cogroup(candidates.groupBy(tile_keys))
        results = tiles.applyInArrow(search_tile, schema)
        if n_slices == 1 and not self._cell:
            return results
        return _merge_top_k(results, [*keys, *self._shelf], ranking, n_slices)

    def _with_slice_counts(
        self, queries: DataFrame
    ) -> tuple[DataFrame, DataFrame, int]:
        """Add the query and candidate slice counts to both tables, per cell if there are cells.

        Also returns the maximum number of candidate slices.
        """
        candidates = self._candidates
        tile_rows = limits.TILE_ROWS.get(self._spark)
        n_slices = F.greatest(F.ceil(F.count("*") / tile_rows), F.lit(1)).cast("int")
        query_slices = queries.groupBy(self._cell).agg(n_slices.alias("_query_slices"))
        candidate_slices = candidates.groupBy(self._cell).agg(
            n_slices.alias("_candidate_slices")
        )
        if self._cell:
            grid = materialize(query_slices.join(candidate_slices, "cell"))
            max_slices = grid.agg(F.max("_candidate_slices")).first()[0] or 1
            return (
                skew_join(queries, grid, "cell"),
                skew_join(candidates, grid, "cell"),
                max_slices,
            )
        max_slices = candidate_slices.first()[0]
        counts = {
            "_query_slices": F.lit(query_slices.first()[0]),
            "_candidate_slices": F.lit(max_slices),
        }
        return queries.withColumns(counts), candidates.withColumns(counts), max_slices

    def _with_exclusions(
        self, queries: DataFrame, excluded: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        """Add an `_excluded` array, limited to ids in the broadcast or tile to bound its size."""
        relevant = skew_join(excluded, self._candidates.select("id"), "id", "left_semi")
        exclusion_sets = relevant.groupBy(join_keys).agg(
            F.collect_set("id").alias("_excluded")
        )
        return queries.join(exclusion_sets, join_keys, "left")


def search_with_broadcast_queries(
    queries: DataFrame, candidates: DataFrame, k: int
) -> DataFrame:
    """Return the top-k `matches` by dot product per query (`id`, `features`) in a large table.

    If the queries and their results fit the broadcast limit, the queries are broadcast. Each
    candidate partition computes its top k per query, and only those partial lists are shuffled.
    """
    spark = queries.sparkSession
    ranking = RankingConfig(k)
    if k < 1 or _estimate_matrix_bytes(
        queries, extra=3 * k
    ) > limits.BROADCAST_BYTES.get(spark):
        return VectorSearch(candidates, ranking, broadcast=False).top_k(queries)
    queries_bc = spark.sparkContext.broadcast(
        _build_candidate_matrices(queries.toArrow())
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for query_ids, vectors in queries_bc.value.values():
            rows = np.empty(0, np.intp)
            ids = np.empty(0, np.int64)
            scores = np.empty(0)
            for batch in filter(len, batches):
                new_ids, new_vectors = _build_candidate_matrices(pa.table(batch))[None]
                new_rows, top_indices, new_scores = top_k_matches(
                    vectors, new_vectors, ranking
                )
                array_pairs = zip(
                    (rows, ids, scores), (new_rows, new_ids[top_indices], new_scores)
                )
                rows, ids, scores = map(np.concatenate, array_pairs)
                order = np.lexsort((ids, -scores, rows))
                selected = order[
                    np.arange(len(rows)) - np.searchsorted(rows[order], rows[order]) < k
                ]
                rows = rows[selected]
                ids = ids[selected]
                scores = scores[selected]
            if len(rows):
                matches = pa.StructArray.from_arrays([ids, scores], ["id", "score"])
                matches = to_lists(matches, np.bincount(rows))
                yield pa.record_batch({"id": query_ids, "matches": matches})

    results = candidates.mapInArrow(
        search_partition, f"id bigint, matches {_MATCHES_TYPE}"
    )
    return _merge_top_k(
        results, ["id"], ranking, min(scan_partitions(candidates), _MERGE_FAN_IN**3)
    )


def flatten_matches(df: DataFrame, id_col: str, score_col: str = "score") -> DataFrame:
    """Explode `matches` into one row per match, with a 1-based `position`."""
    keys = [name for name in df.columns if name != "matches"]
    return df.select(*keys, F.posexplode("matches").alias("_place", "_match")).select(
        *keys,
        (F.col("_place") + 1).alias("position"),
        F.col("_match.id").alias(id_col),
        F.col("_match.score").alias(score_col),
    )


def _estimate_matrix_bytes(vectors: DataFrame, extra: int = 0) -> int:
    """Estimate the task memory needed for ids and vectors, plus `extra` 8-byte values per row."""
    return vectors.agg(F.sum(8 * (F.size("features") + 1 + extra))).first()[0] or 0


def _hash_bucket(keys: Sequence[str], n_buckets: Column) -> Column:
    return F.pmod(F.xxhash64(*keys), n_buckets).cast("int")


def _replicate_to_tiles(
    df: DataFrame, keys: Sequence[str], slice_col: str, other_slice_col: str
) -> DataFrame:
    """Hash each row to one slice of its own side and replicate it to every slice of the other."""
    # The aliases avoid ambiguous column references when both sides derive from the same table.
    return df.select(
        *(
            F.col(name).alias(name)
            for name in df.columns
            if name not in (f"{slice_col}s", f"{other_slice_col}s")
        ),
        _hash_bucket(keys, F.col(f"{slice_col}s")).alias(slice_col),
        F.explode(F.sequence(F.lit(0), F.col(f"{other_slice_col}s") - 1)).alias(
            other_slice_col
        ),
    )


def _merge_top_k(
    df: DataFrame, keys: list[str], ranking: RankingConfig, n_lists: int
) -> DataFrame:
    """Merge each query's partial top-k lists, using tree aggregation if there are many."""

    def sort_key(match: Column) -> Column:
        score = match["score"]
        sort_score = (
            score
            if ranking.decimals is None
            else truncated_score_key(score, ranking.decimals)
        )
        return F.struct(
            (-sort_score).alias("key"), match["id"].alias("id"), score.alias("score")
        )

    all_matches = F.transform(F.flatten(F.collect_list("matches")), sort_key)
    top_matches = F.slice(F.sort_array(all_matches), 1, ranking.k)
    merged = F.transform(top_matches, lambda match: match.dropFields("key")).alias(
        "matches"
    )
    while n_lists > _MERGE_FAN_IN:
        n_lists = math.ceil(n_lists / _MERGE_FAN_IN)
        salt = _hash_bucket(["matches"], F.lit(n_lists)).alias("_pool")
        df = df.groupBy(*keys, salt).agg(merged).drop("_pool")
    return df.groupBy(keys).agg(merged)


def _row_indices_by_value(table: pa.Table, column: str) -> dict:
    """Map each distinct value of a column to its row indices, in ascending order."""
    indexed = pa.table({"value": table[column], "row": np.arange(len(table))})
    groups = indexed.group_by("value", use_threads=False).aggregate([("row", "list")])
    return dict(
        zip(groups["value"].to_pylist(), (rows.values for rows in groups["row_list"]))
    )


def _build_candidate_matrices(candidates: pa.Table) -> dict:
    """Map each shelf or cell to its sorted ids and vectors. The key is `None` if neither exists."""
    if not len(candidates):
        return {}
    candidates = candidates.sort_by("id")
    groups = {None: candidates}
    for column in {"shelf", "cell"}.intersection(candidates.column_names):
        row_indices = _row_indices_by_value(candidates, column)
        groups = {value: candidates.take(rows) for value, rows in row_indices.items()}
    return {
        value: (group["id"].to_numpy(), to_matrix(group["features"]))
        for value, group in groups.items()
    }


def _search_top_k(
    queries: pa.Table, matrices: dict, ranking: RankingConfig, arrow_schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top-k matches from the candidate matrices."""
    if not len(queries):
        return
    query_groups = dict.fromkeys(matrices, queries)
    if "cell" in queries.column_names and None not in matrices:
        cells = _row_indices_by_value(queries, "cell")
        query_groups = {
            cell: queries.take(rows) for cell, rows in cells.items() if cell in matrices
        }
    for key, group in query_groups.items():
        ids, vectors = matrices[key]
        excluded = _excluded_positions(group, ids)
        rows, top_indices, scores = top_k_matches(
            to_matrix(group["features"]), vectors, ranking, excluded
        )
        lengths = np.bincount(rows, minlength=len(group))
        matches = pa.StructArray.from_arrays(
            [ids[top_indices], scores], ["id", "score"]
        )
        results = group.append_column("matches", to_lists(matches, lengths))
        if "shelf" in arrow_schema.names:
            results = results.append_column("shelf", pa.repeat(key, len(group)))
        yield from results.select(arrow_schema.names).filter(lengths > 0).cast(
            arrow_schema
        ).to_batches()


def _search_parts(
    queries: pa.Table,
    candidates: pa.Table,
    ranking: RankingConfig,
    arrow_schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Yield one top-k list per query, merged across the subpartitions listed in its `parts`."""
    matrices = _build_candidate_matrices(
        candidates.drop_columns("cell").rename_columns({"part": "cell"})
    )
    if not (len(queries) and matrices):
        return
    parts = queries["parts"].combine_chunks()
    vectors = to_matrix(queries["features"])
    query_indices = pc.list_parent_indices(parts).to_numpy()
    k = ranking.k
    # Once a subpartition yields k matches, prune candidates that score below its k-th match.
    thresholds = np.full(len(queries), -np.inf)
    partial_matches = []
    for part, probes in _row_indices_by_value(
        pa.table({"part": pc.list_flatten(parts)}), "part"
    ).items():
        if part in matrices:
            (ids, candidate_vectors), query_rows = (
                matrices[part],
                query_indices[probes.to_numpy()],
            )
            rows, top_indices, scores = top_k_matches(
                vectors[query_rows], candidate_vectors, ranking
            )
            sort_scores = (
                scores if ranking.decimals is None else scores.round(ranking.decimals)
            )
            is_kth, rows = _places(rows) == k - 1, query_rows[rows]
            np.maximum.at(thresholds, rows[is_kth], sort_scores[is_kth])
            selected = sort_scores >= thresholds[rows]
            partial_matches.append(
                [
                    column[selected]
                    for column in (rows, ids[top_indices], scores, sort_scores)
                ]
            )
    if partial_matches:
        rows, ids, scores, sort_scores = map(np.concatenate, zip(*partial_matches))
        selected = np.flatnonzero(sort_scores >= thresholds[rows])
        selected = selected[
            np.lexsort((ids[selected], -sort_scores[selected], rows[selected]))
        ]
        selected = selected[_places(rows[selected]) < k]
        lengths = np.bincount(rows[selected], minlength=len(queries))
        matches = pa.StructArray.from_arrays(
            [ids[selected], scores[selected]], ["id", "score"]
        )
        results = queries.append_column("matches", to_lists(matches, lengths))
        yield from results.select(arrow_schema.names).filter(lengths > 0).cast(
            arrow_schema
        ).to_batches()


def _places(rows: np.ndarray) -> np.ndarray:
    """Return each element's 0-based position among equal values. `rows` must be sorted."""
    return np.arange(len(rows)) - np.searchsorted(rows, rows)


def _excluded_positions(
    queries: pa.Table, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray] | None:
    if "_excluded" not in queries.column_names:
        return None
    exclusion_sets = queries["_excluded"].combine_chunks()
    rows = pc.list_parent_indices(exclusion_sets).to_numpy()
    excluded_ids = pc.list_flatten(exclusion_sets).to_numpy()
    columns = np.searchsorted(ids, excluded_ids).clip(max=len(ids) - 1)
    is_present = ids[columns] == excluded_ids
    return rows[is_present], columns[is_present]
