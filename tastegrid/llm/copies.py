"""Exact deduplication, so that operators process each distinct text only once."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.llm.columns import doc_id, text_digest, text_or_empty
from tastegrid.llm.memory import use_small_batches
from tastegrid.llm.sparse_joins import KeyBloomFilter
from tastegrid.operators.skew import skew_join
from tastegrid.runtime.staging import materialize


class DistinctTexts(NamedTuple):
    """Deduplicated texts and the mapping from documents to those texts.

    `texts` has one row per distinct text: `text_id`, `copies` and `text`.
    `members` has one row per document: `doc_id`, `digest`, `n_bytes`, `text_id` and `copies`.
    """

    texts: DataFrame
    members: DataFrame


def deduplicate_texts(docs: DataFrame, scratch_dir: str) -> DistinctTexts:
    """Group documents by text, treating nulls as empty. Only duplicated texts are shuffled.

    The `text_id` is the group's lowest `doc_id`. If that is null or shared by different texts, it
    falls back to a hash of the text.
    """
    use_small_batches(docs.sparkSession)
    docs = docs.select(doc_id(), text_or_empty())
    n_bytes = F.octet_length("text").alias("n_bytes")
    digests = materialize(docs.select("doc_id", text_digest(), n_bytes), scratch_dir)

    fallback_id = F.xxhash64("digest")
    groups = digests.groupBy("digest").agg(
        F.coalesce(F.min("doc_id"), fallback_id).alias("name"),
        F.count("*").alias("copies"),
        (F.count("doc_id") == 0).alias("is_nameless"),
    )
    collisions = (
        groups.groupBy("name").agg(F.count("*").alias("owners")).filter("owners > 1")
    )
    text_id = (
        F.when(F.col("owners") > 1, fallback_id)
        .otherwise(F.col("name"))
        .alias("text_id")
    )
    overrides = groups.join(collisions, "name", "left").filter(
        "copies > 1 OR is_nameless OR owners > 1"
    )
    overrides = materialize(overrides.select("digest", text_id, "copies"), scratch_dir)

    default_copies = F.lit(1).cast("bigint")
    resolved_cols = (
        F.coalesce("text_id", "doc_id").alias("text_id"),
        F.coalesce("copies", default_copies).alias("copies"),
    )
    members = skew_join(digests, overrides, "digest", "left").select(
        *digests.columns, *resolved_cols
    )
    members = materialize(members, scratch_dir)

    remapped_ids = members.filter("copies > 1 OR NOT text_id <=> doc_id").select(
        "doc_id"
    )
    candidates, unique = KeyBloomFilter(remapped_ids, scratch_dir).split(docs, "doc_id")
    deduped = candidates.groupBy(text_digest()).agg(
        F.min("doc_id").alias("doc_id"), F.first("text").alias("text")
    )
    deduped = deduped.join(overrides, "digest", "left").select(*resolved_cols, "text")
    unique = unique.select(
        F.col("doc_id").alias("text_id"), default_copies.alias("copies"), "text"
    )
    return DistinctTexts(unique.union(materialize(deduped, scratch_dir)), members)
