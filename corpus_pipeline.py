"""Corpus pipeline: language filtering, deduplication, decontamination, mixing and tokenization.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` contains `documents.parquet` and
`benchmark.parquet`. Every stage except the last returns rows of `docs` with the input schema
preserved, regardless of column names. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from tastegrid.llm.decontamination import decontaminate
from tastegrid.llm.jaccard_join import drop_near_duplicates
from tastegrid.llm.jobs import SOURCE_WEIGHTS, read_corpus
from tastegrid.llm.language_id import fit_languages, keep_identified
from tastegrid.llm.mixing import SourceMix, assign_round_robin_weights
from tastegrid.llm.token_files import token_checksums, write_token_files
from tastegrid.runtime.staging import materialize
from tastegrid.runtime.storage import resolve_output_dir, scratch_folder


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on labelled rows and drop texts that clearly match no language.

    Null texts and texts with no letters are dropped. Rows with a null `lang` are scored as usual.
    """
    return keep_identified(docs, fit_languages(docs))


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping one row with the lowest `doc_id` per group."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return decontaminate(docs, read_corpus(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document 0 to 2 times to match the source weights. Null counts as a source."""
    return SourceMix(docs, assign_round_robin_weights(docs, SOURCE_WEIGHTS)).documents()


def pack_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write token ids for all rows, including duplicates, to `tokens` and return checksums."""
    path = f"{resolve_output_dir(spark, output_dir)}/tokens"
    write_token_files(docs, path)
    return token_checksums(spark, path)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_files", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages in order, materializing each result as Parquet for the next stage."""
    docs = read_corpus(spark, sf_dir)
    *selection_stages, (_, tokenize_stage) = STAGES
    with scratch_folder(spark) as scratch_dir:
        for _, stage in selection_stages:
            docs = materialize(stage(spark, docs, sf_dir), scratch_dir)
        return materialize(tokenize_stage(spark, docs, sf_dir, output_dir))
