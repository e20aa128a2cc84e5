"""Self-join of a corpus on n-gram Jaccard similarity, using MinHash LSH banding.

Candidate pairs are never materialized as rows. Exact duplicates are collapsed first. Texts that
share a band are grouped into tiles of bounded size, and each tile emits one row per linked text.

Scoring every link in a dense cluster of near-duplicates takes time proportional to the number of
links. Assigning clusters does not, nor does counting links among texts close to a common centre.
`count_similarity_links` and `drop_near_duplicates` therefore resolve dense clusters in linear time
first, then compare the remaining pairs in tiles.
"""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.functions.vectors import from_matrix
from tastegrid.llm.arrays import split_batches
from tastegrid.llm.columns import unpack_rows, valid_utf8_text
from tastegrid.llm.copies import deduplicate_texts
from tastegrid.llm.jaccard_tiles import TileVerifier, resolve_link_roots
from tastegrid.llm.memory import map_texts
from tastegrid.llm.minhash import JaccardSimilarity
from tastegrid.llm.sparse_joins import KeyBloomFilter, split_and_join_facts
from tastegrid.operators.skew import skew_join
from tastegrid.runtime import storage
from tastegrid.runtime.staging import materialize

# Approximate maximum number of texts per side of a tile. A long text counts as several.
BLOCK_TEXTS = 256
_BYTES_PER_TEXT = 16_384

_BYTES_AT_ONCE = 1 << 19


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return `doc_id`, `class_id`, `class_size`, `n_links` and `best_jaccard` for each input row.

    A cluster is a connected component of the similarity graph, and `class_id` is its lowest
    `doc_id`. `n_links` counts the other rows linked to a row, including exact duplicates and
    repeated rows. `best_jaccard` is null for rows with no links. Null texts are treated as empty,
    so they are duplicates of each other.
    """
    clusters = _cluster_documents(
        docs, similarity, block_texts, TileVerifier.measured_links
    )
    return clusters.select(
        "doc_id", "class_id", "class_size", "n_links", "best_jaccard"
    )


def count_similarity_links(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Return the same result as `cluster_near_duplicates`, without `best_jaccard`.

    Intended for corpora with large near-duplicate clusters. Texts whose full shingle sets are
    close enough to the cluster centre are all linked to each other, so their links are counted
    without pairwise comparisons.
    """
    clusters = _cluster_documents(
        docs, similarity, block_texts, TileVerifier.counted_links
    )
    return clusters.select("doc_id", "class_id", "class_size", "n_links")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: JaccardSimilarity = JaccardSimilarity(),
    block_texts: int = BLOCK_TEXTS,
) -> DataFrame:
    """Keep the row with the lowest `doc_id` (nulls last) in each cluster, with all its columns."""
    clusters = _cluster_documents(
        docs, similarity, block_texts, TileVerifier.connecting_links
    )
    duplicates = clusters.filter("class_size > 1")
    keep_flags = materialize(
        duplicates.select("doc_id", "digest", "is_first").distinct()
    )
    candidates, unique_docs = split_and_join_facts(docs, keep_flags)
    representatives = candidates.filter("is_first IS NOT FALSE").dropDuplicates(["key"])
    return unpack_rows(unique_docs).union(unpack_rows(representatives))


def _cluster_documents(
    docs: DataFrame,
    similarity: JaccardSimilarity,
    block_texts: int,
    find_links: Callable[[TileVerifier, DataFrame], DataFrame],
) -> DataFrame:
    with storage.scratch_folder(docs.sparkSession) as scratch_dir:
        texts, members = deduplicate_texts(docs, scratch_dir)
        texts = texts.withColumn("text", valid_utf8_text())
        shared_bands = _find_shared_bands(texts, similarity, scratch_dir)
        links = find_links(
            TileVerifier(texts, similarity, block_texts, scratch_dir), shared_bands
        )
        roots = resolve_link_roots(links, scratch_dir)
        link_stats = links.groupBy("text_id").agg(
            F.sum("n_links").alias("n_links"), F.max("jaccard").alias("jaccard")
        )
        link_stats = materialize(link_stats.join(roots, "text_id"), scratch_dir)
        doc_stats = skew_join(members, link_stats, "text_id", "left").select(
            F.struct(F.isnull("doc_id").alias("is_nameless"), "doc_id", "digest").alias(
                "member"
            ),
            F.coalesce("target", "text_id").alias("component"),
            (F.col("copies") - 1 + F.coalesce("n_links", F.lit(0))).alias("n_links"),
            F.when(F.col("copies") > 1, 1.0)
            .otherwise(F.col("jaccard"))
            .alias("best_jaccard"),
        )
        doc_stats = materialize(doc_stats, scratch_dir)
        clusters = doc_stats.filter("n_links > 0").groupBy("component")
        clusters = clusters.agg(
            F.min("member").alias("first"), F.count("*").alias("class_size")
        )
        canonical = F.coalesce("first", "member")
        return materialize(
            skew_join(
                doc_stats, materialize(clusters, scratch_dir), "component", "left"
            ).select(
                "member.doc_id",
                "member.digest",
                F.coalesce(canonical["doc_id"], F.xxhash64(canonical["digest"])).alias(
                    "class_id"
                ),
                F.coalesce("class_size", F.lit(1)).alias("class_size"),
                "n_links",
                "best_jaccard",
                (canonical == F.col("member")).alias("is_first"),
            )
        )


def _find_shared_bands(
    texts: DataFrame, similarity: JaccardSimilarity, scratch_dir: str
) -> DataFrame:
    """Return a row per text and shared `band`, with its `weight` and the bucket's `lowest` id."""

    def compute_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BYTES_AT_ONCE):
            bands = similarity.bands(batch["text"].to_pylist())
            yield batch.drop_columns("text").append_column("bands", from_matrix(bands))

    weight = (1 + F.floor(F.octet_length("text") / _BYTES_PER_TEXT)).alias("weight")
    signatures = texts.select("text_id", weight, "text")
    signatures = map_texts(
        signatures, compute_bands, "text_id bigint, weight bigint, bands array<bigint>"
    )
    bands = materialize(signatures, scratch_dir).selectExpr(
        "text_id", "weight", "explode(bands) AS band"
    )
    buckets = bands.groupBy("band").agg(
        F.min("text_id").alias("lowest"), F.count("*").alias("n")
    )
    buckets = materialize(buckets.filter("n > 1").drop("n"), scratch_dir)
    candidates, _ = KeyBloomFilter(buckets.select("band"), scratch_dir).split(
        bands, "band"
    )
    return materialize(
        skew_join(candidates, buckets, "band", skewed_like=bands), scratch_dir
    )
