"""Verification of LSH candidate pairs in tiles of bounded size.

Each text is grouped under the lowest id it shares a band with. Similar texts usually get the same
group, so a text is shuffled to few tiles regardless of how many bands it shares. Large groups are
split into blocks, and a tile is a pair of blocks whose groups share a band. Each pair of texts is
compared in at most one tile.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.llm.minhash import JaccardSimilarity
from tastegrid.llm.sparse_joins import bloom_filter_join
from tastegrid.operators.components import component_roots
from tastegrid.operators.skew import skew_join
from tastegrid.runtime.staging import materialize, shuffle_partitions

_LINKS_SCHEMA = "text_id bigint, root bigint, n_links bigint, jaccard double"
_CENTRES_SCHEMA = "crowd bigint, blocks bigint, centre binary"
_CORES_SCHEMA = "crowd bigint, text_id bigint, copies bigint"


@dataclass(frozen=True)
class TileVerifier:
    """Compares `texts` (`text_id`, `copies`, `text`) in blocks of total weight about `block_texts`.

    Each public method takes `shared_bands`: `text_id`, `weight`, `band` and the bucket's `lowest`
    id. It returns one row per tile and linked text, with a `root` in the same connected component,
    `n_links` and the maximum `jaccard`.
    """

    texts: DataFrame
    similarity: JaccardSimilarity
    block_texts: int
    folder: str

    def measured_links(self, shared_bands: DataFrame) -> DataFrame:
        """Find all links and compute their similarity. The cost is quadratic in cluster size."""
        return self._links_between_groups(shared_bands, self._groups(shared_bands))

    def counted_links(self, shared_bands: DataFrame) -> DataFrame:
        """Count all links, inferring those in a cluster's core in linear time without `jaccard`."""
        groups = self._groups(shared_bands)
        if (large_groups := groups.filter("own.blocks > 1")).isEmpty():
            return self._links_between_groups(shared_bands, groups)

        core_links = self._links_within_cores(large_groups)
        with_roots = groups.join(
            core_links.select("text_id", "root"), "text_id", "left"
        )
        return core_links.union(
            self._remaining_links(shared_bands, with_roots, F.col("root"))
        )

    def connecting_links(self, shared_bands: DataFrame) -> DataFrame:
        """Find enough links to produce the same clusters. Already connected pairs may be skipped."""
        groups = self._groups(shared_bands)
        if (large_groups := groups.filter("own.blocks > 1")).isEmpty():
            return self._links_between_groups(shared_bands, groups)

        # Hashing a large group into blocks with two salts connects all its densely linked texts.
        diagonal_tiles = (
            F.array_repeat(_hashed_block_key(salt), 2) for salt in range(2)
        )
        block_links = self._verified(large_groups, F.array(*diagonal_tiles))
        roots = resolve_link_roots(block_links, self.folder)
        with_roots = materialize(groups.join(roots, "text_id", "left"), self.folder)
        clusters = with_roots.groupBy("target").agg(
            F.sum("weight").alias("crowd_weight")
        )
        clusters = materialize(
            clusters.filter(F.col("crowd_weight") > self.block_texts), self.folder
        )
        with_roots = skew_join(with_roots, clusters, "target", "left")
        root = F.when(F.isnotnull("crowd_weight"), F.col("target"))
        return block_links.union(self._remaining_links(shared_bands, with_roots, root))

    def _groups(self, shared_bands: DataFrame) -> DataFrame:
        label = F.struct(
            F.min("lowest").alias("id"), F.lit(False).alias("is_connected")
        )
        return self._sized(
            shared_bands.groupBy("text_id", "weight").agg(label.alias("label"))
        )

    def _remaining_links(
        self, shared_bands: DataFrame, groups: DataFrame, root: Column
    ) -> DataFrame:
        """Find links for all candidate pairs except those sharing a non-null `root`."""
        connected_label = F.struct(root.alias("id"), F.lit(True).alias("is_connected"))
        label = (
            F.when(F.isnull(root), F.col("own.label"))
            .otherwise(connected_label)
            .alias("label")
        )
        regrouped = self._sized(groups.select("text_id", "weight", label))
        return self._links_between_groups(shared_bands, regrouped)

    def _links_within_cores(self, large_groups: DataFrame) -> DataFrame:
        """Count core links by comparing each text in a large group with the group's centre.

        The centre is estimated from the group's first block. The choice only affects how many
        pairs remain to be verified in tiles.
        """
        similarity = self.similarity
        n_partitions = shuffle_partitions(self.texts)
        group_id = F.col("own.label.id").alias("crowd")
        block_id = _hashed_block_key()["number"].alias("number")
        assignments = large_groups.select("text_id", group_id, block_id, "own.blocks")
        first_blocks = bloom_filter_join(
            self.texts, assignments.filter("number = 0"), "text_id", self.folder
        )
        first_blocks = first_blocks.repartition(n_partitions, "crowd").groupBy("crowd")
        centres = first_blocks.applyInArrow(
            lambda texts: _compute_cluster_centre(similarity, texts), _CENTRES_SCHEMA
        )
        block_ids = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
        centres = materialize(centres, self.folder).withColumn("number", block_ids)

        block_key = "crowd", "number"
        inputs = (
            bloom_filter_join(self.texts, assignments, "text_id", self.folder),
            centres,
        )
        blocks, centres = (
            df.repartition(n_partitions, *block_key).groupBy(*block_key)
            for df in inputs
        )
        core_members = blocks.cogroup(centres).applyInArrow(
            lambda texts, centre: _select_core_members(similarity, texts, centre),
            _CORES_SCHEMA,
        )
        core_members = materialize(core_members, self.folder)
        totals = core_members.groupBy("crowd").agg(
            F.min("text_id").alias("root"), F.sum("copies").alias("total")
        )
        links = skew_join(
            core_members, materialize(totals, self.folder), "crowd"
        ).selectExpr(
            "text_id", "root", "total - copies AS n_links", "double(NULL) AS jaccard"
        )
        return materialize(links.filter("n_links > 0"), self.folder)

    def _sized(self, labelled: DataFrame) -> DataFrame:
        """Replace each text's `label` with an `own` struct of its group label and block count."""
        labelled = materialize(labelled, self.folder)
        n_blocks = F.ceil(F.sum("weight") / self.block_texts).alias("blocks")
        large_groups = materialize(
            labelled.groupBy("label").agg(n_blocks).filter("blocks > 1"), self.folder
        )
        own_group = F.struct(
            "label", F.coalesce("blocks", F.lit(1)).alias("blocks")
        ).alias("own")
        return skew_join(labelled, large_groups, "label", "left").select(
            "text_id", "weight", own_group
        )

    def _links_between_groups(
        self, shared_bands: DataFrame, groups: DataFrame
    ) -> DataFrame:
        band_members = materialize(
            shared_bands.select("text_id", "band").join(groups, "text_id"), self.folder
        )
        groups_by_band = band_members.groupBy("band").agg(
            F.collect_set("own").alias("met")
        )
        band_members = skew_join(
            band_members, materialize(groups_by_band, self.folder), "band"
        )
        candidate_groups = F.filter(
            F.array_distinct(F.flatten(F.collect_list("met"))),
            lambda group: (group != F.col("own")) | ~group["label"]["is_connected"],
        )
        routes = (
            band_members.groupBy("text_id", "own")
            .agg(candidate_groups.alias("met"))
            .filter(F.size("met") > 0)
        )

        def build_tiles(group: Column) -> Column:
            block_ids = F.sequence(F.lit(0), group["blocks"] - 1)
            return F.transform(
                block_ids,
                lambda block_id: F.array(
                    _hashed_block_key(), _block_key(group, block_id)
                ),
            )

        tiles = F.flatten(F.transform("met", build_tiles))
        return self._verified(materialize(routes, self.folder), tiles)

    def _verified(self, routes: DataFrame, tiles: Column) -> DataFrame:
        """Shuffle texts to their `tiles`, given as (own block, other block), and find the links."""
        similarity = self.similarity
        columns = self.texts.columns
        routed = bloom_filter_join(self.texts, routes, "text_id", self.folder)
        own_block = F.col("sides")[0]
        other_block = F.col("sides")[1]
        exploded = routed.select(*columns, F.explode(tiles).alias("sides")).select(
            *columns,
            F.sort_array("sides").alias("tile"),
            (own_block <= other_block).alias("is_left"),
            (own_block >= other_block).alias("is_right"),
        )
        # Tiles for a pair of groups are similar in size, so assign them to partitions round-robin.
        left = F.col("tile")[0]
        right = F.col("tile")[1]
        n_partitions = shuffle_partitions(self.texts)
        tile_index = (
            F.hash("tile.group")
            + left["number"] * right["group"]["blocks"]
            + right["number"]
        )
        assigned = exploded.withColumn(
            "task", F.pmod(tile_index, F.lit(n_partitions)).cast("int")
        )
        by_tile = assigned.repartitionById(n_partitions, "task").groupBy("task", "tile")
        links = by_tile.applyInArrow(
            lambda tile: _find_tile_links(similarity, tile), _LINKS_SCHEMA
        )
        return materialize(links, self.folder)


def resolve_link_roots(links: DataFrame, scratch_dir: str) -> DataFrame:
    """Map each linked `text_id` to `target`, the root of its connected component."""
    edges = materialize(
        links.selectExpr("text_id AS a", "root AS b").distinct(), scratch_dir
    )
    return component_roots(edges, scratch_dir).selectExpr("node AS text_id", "target")


def _block_key(group: Column, block_id: Column) -> Column:
    return F.struct(group.alias("group"), block_id.alias("number"))


def _hashed_block_key(salt: int = 0) -> Column:
    n_blocks = F.col("own.blocks")
    return _block_key(
        F.col("own"),
        F.pmod(F.xxhash64("text_id", F.lit(salt)), n_blocks) + salt * n_blocks,
    )


def _compute_cluster_centre(similarity: JaccardSimilarity, block: pa.Table) -> pa.Table:
    shingles = similarity.centre(block["text"].to_pylist())
    return (
        block[:1]
        .select(["crowd", "blocks"])
        .append_column("centre", [[shingles.tobytes()]])
    )


def _select_core_members(
    similarity: JaccardSimilarity, block: pa.Table, centre: pa.Table
) -> pa.Table:
    members = block.select(["crowd", "text_id", "copies"])
    if not (len(block) and len(centre)):
        return members[:0]
    shingles = np.frombuffer(centre["centre"][0].as_py(), np.uint64)
    return members.filter(similarity.in_core(block["text"].to_pylist(), shingles))


def _find_tile_links(similarity: JaccardSimilarity, tile: pa.Table) -> pa.Table:
    tile = tile.sort_by("text_id")
    ids = tile["text_id"].to_numpy()
    copy_counts = tile["copies"].to_numpy()
    left, right = (
        np.flatnonzero(tile[side].to_numpy()) for side in ("is_left", "is_right")
    )
    jaccard = np.zeros((len(ids), len(ids)))
    jaccard[np.ix_(left, right)] = similarity.jaccard(
        tile["text"].to_pylist(), left, right
    )
    jaccard = np.maximum(jaccard, jaccard.T)
    np.fill_diagonal(jaccard, 0)
    is_link = jaccard >= similarity.threshold

    roots = np.arange(len(ids))
    while (
        (min_roots := np.where(is_link, roots, roots[:, None]).min(axis=1)) < roots
    ).any():
        roots = min_roots[min_roots]
    columns = [ids, ids[roots], is_link @ copy_counts, jaccard.max(axis=1)]
    return pa.table(columns, ["text_id", "root", "n_links", "jaccard"]).filter(
        is_link.any(axis=1)
    )
