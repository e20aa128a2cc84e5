"""Joins a corpus to sparse lookup tables, using Bloom filters to avoid shuffling unmatched rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastegrid.llm.columns import doc_id, pack_row, text_digest
from tastegrid.runtime.staging import materialize

# The filter is broadcast, so it is capped at this many 64-bit words regardless of the key count.
_FILTER_WORDS = 1 << 20


class KeyBloomFilter:
    """A blocked Bloom filter over the values of a single-column DataFrame, including null.

    It only prefilters rows for an exact join. A saturated filter passes every row.
    """

    def __init__(self, keys: DataFrame, folder: str | None = None):
        word_index, mask = _bloom_word_and_mask(keys[0])
        words = keys.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_bits")
        )
        self._words = materialize(words.repartition(1), folder)

    def split(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split rows into those whose key may be in the filter and those where it is absent."""
        word_index, mask = _bloom_word_and_mask(F.col(key))
        may_contain = (F.col("_word") == word_index) & (
            F.col("_bits").bitwiseAND(mask) == mask
        )
        words = F.broadcast(self._words)
        return df.join(words, may_contain, "left_semi"), df.join(
            words, may_contain, "left_anti"
        )


def _bloom_word_and_mask(key: Column) -> tuple[Column, Column]:
    def bit(salt: int) -> Column:
        return F.call_function(
            "shiftleft", F.lit(1).cast("bigint"), F.hash(key, F.lit(salt))
        )

    return F.pmod(F.xxhash64(key), F.lit(_FILTER_WORDS)), bit(0).bitwiseOR(
        bit(1)
    ).bitwiseOR(bit(2))


def bloom_filter_join(
    df: DataFrame, lookup: DataFrame, key: str, folder: str
) -> DataFrame:
    """Prefilter a large or wide DataFrame and inner-join it to a sparse, materialized lookup."""
    candidates, _ = KeyBloomFilter(lookup.select(key), folder).split(df, key)
    return candidates.join(lookup, key)


def split_and_join_facts(
    docs: DataFrame, lookup: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Left-join documents to a materialized lookup table that is unique on (`doc_id`, `digest`).

    Returns the joined Bloom filter candidates and the remaining documents. Both have `doc_id` and
    the original document in `row`. The digest distinguishes texts with null or duplicate ids.
    """
    keyed = docs.select(pack_row(), doc_id(), "text")
    candidates, unmatched = KeyBloomFilter(lookup.select("doc_id")).split(
        keyed, "doc_id"
    )
    join_key = F.struct("doc_id", "digest").alias("key")
    candidates = candidates.select("row", "doc_id", text_digest()).select(
        "row", "doc_id", join_key
    )
    joined = candidates.join(
        lookup.select("*", join_key).drop("doc_id", "digest"), "key", "left"
    )
    return joined, unmatched.drop("text")
