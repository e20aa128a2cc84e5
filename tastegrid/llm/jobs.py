"""Jobs that each apply one text operator to a data directory and return per-document results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.llm.columns import text_or_empty
from tastegrid.llm.decontamination import flag_contamination
from tastegrid.llm.jaccard_join import count_similarity_links
from tastegrid.llm.language_id import (
    TrainingSettings,
    fit_languages,
    identify_languages,
)
from tastegrid.llm.licenses import LicenseScanner
from tastegrid.llm.minhash import JaccardSimilarity
from tastegrid.llm.mixing import MixSettings, SourceMix, assign_round_robin_weights
from tastegrid.llm.qgram_filter import MatchRule
from tastegrid.llm.sharding import assign_shards, write_shards
from tastegrid.llm.suffix_dedup import remove_duplicate_substrings
from tastegrid.llm.token_files import token_checksums, write_token_files
from tastegrid.runtime.storage import resolve_output_dir
from tastegrid.sources.tables import table_path

# Mixing weights, assigned round-robin to sources sorted by name.
SOURCE_WEIGHTS = (3, 1, 2)


def read_corpus(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def benchmark_leaks(
    spark: SparkSession, data_dir: str, *, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Flag whether each document contains a benchmark passage, and report the matching item."""
    benchmark = read_corpus(spark, data_dir, "benchmark")
    return flag_contamination(read_corpus(spark, data_dir), benchmark, rule)


def document_languages(
    spark: SparkSession,
    data_dir: str,
    *,
    settings: TrainingSettings = TrainingSettings(),
) -> DataFrame:
    """Predict each document's language, with a quarter `held_out` from training for evaluation."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    docs = read_corpus(spark, data_dir).withColumn("held_out", held_out)
    predictions = identify_languages(
        docs, fit_languages(docs.filter("NOT held_out"), settings)
    )
    return predictions.select("doc_id", "held_out", "lang_pred", "score")


def source_mix(
    spark: SparkSession,
    data_dir: str,
    *,
    weights: Sequence[float] = SOURCE_WEIGHTS,
    settings: MixSettings = MixSettings(),
) -> DataFrame:
    """Mix sources by weight and report the number of words sampled per document as `taken`.

    Weights are assigned round-robin to sources sorted by name. By default, the mix targets 150%
    of the corpus word count, with at most two epochs per source.
    """
    docs = read_corpus(spark, data_dir)
    counts = SourceMix(
        docs, assign_round_robin_weights(docs, weights), settings
    ).counts()
    sampled_words = (F.col("size") * F.col("copies")).alias("taken")
    return counts.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def near_duplicate_classes(
    spark: SparkSession,
    data_dir: str,
    *,
    similarity: JaccardSimilarity = JaccardSimilarity(),
) -> DataFrame:
    """Return each document's near-duplicate cluster and number of similarity links."""
    return count_similarity_links(read_corpus(spark, data_dir), similarity)


def shuffled_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    n_shards: int = 8,
) -> DataFrame:
    """Write all documents to `shards` in seeded random order and return a manifest of the output."""
    assigned = assign_shards(read_corpus(spark, data_dir), n_shards)
    return write_shards(
        assigned, f"{resolve_output_dir(spark, output_dir)}/shards"
    ).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("bigint") + 1).alias("size"),
        F.crc32(text_or_empty()).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its licenses. The `base` columns cover exact phrase matches only."""

    def format_labels(labels: Column | str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(labels)), ",")

    report = LicenseScanner(read_corpus(spark, data_dir)).report()
    return report.select(
        "doc_id",
        "n_words",
        F.size("phrases").cast("bigint").alias("n_base"),
        F.array_min("phrases.first_word").alias("first_word"),
        F.array_max("phrases.first_word").alias("last_word"),
        format_labels("phrases.label").alias("base_labels"),
        format_labels("labels").alias("labels"),
        "score",
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, *, min_length: int = 200
) -> DataFrame:
    """Remove duplicate substrings of at least `min_length` bytes and summarize each document."""
    deduplicated = remove_duplicate_substrings(read_corpus(spark, data_dir), min_length)
    n_removed = F.expr(
        "aggregate(spans, 0L, (total, span) -> total + span.end - span.start)"
    )
    return deduplicated.select(
        "doc_id",
        (F.length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def packed_tokens(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Write all documents to `tokens` as packed token ids and return checksums of the output."""
    path = f"{resolve_output_dir(spark, output_dir)}/tokens"
    write_token_files(read_corpus(spark, data_dir), path, tokenizer_path=tokenizer_path)
    return token_checksums(spark, path)
