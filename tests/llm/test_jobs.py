"""Tests for the jobs and corpus pipeline on sample tables, synthetic edge cases and empty tables."""

import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest

import corpus_pipeline
from tastegrid.llm import jobs, jobs_sql
from tastegrid.llm.sharding import assign_shards
from tastegrid.llm.winnowing import with_fingerprints
from tastegrid.runtime.staging import materialize, create_small_df
from tests.brute_force import read_table_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    bag,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

BENCHMARK_ITEM = generate_text("item", 30)


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.document_licenses, jobs_sql.PHRASE_POSITIONS),
        (jobs.source_mix, jobs_sql.WORD_COUNTS),
        (jobs.benchmark_leaks, jobs_sql.VERBATIM_LEAKS),
    ],
    ids=["licenses", "mix", "leaks"],
)
def test_job_matches_reference_sql(spark, small_dir, job, sql):
    connection = duckdb.connect()
    for name in ("documents", "benchmark"):
        connection.read_parquet(f"{small_dir}/{name}.parquet").create_view(name)
    expected = connection.sql(sql).to_arrow_table()
    assert_same_rows(
        job(spark, small_dir).select(expected.column_names).toArrow(), expected
    )


def test_predicts_language_of_held_out_documents(spark, medium_dir):
    labels = {row[0]: row[2] for row in read_table_rows(medium_dir, "documents")}
    rows = jobs.document_languages(spark, medium_dir).collect()
    held_out = {doc_id: zlib.crc32(b"%d" % doc_id) % 4 == 2 for doc_id in labels}
    assert {row.doc_id: row.held_out for row in rows} == held_out
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert sum(is_correct) / len(is_correct) > 0.98


def test_shard_files_contain_all_documents(spark, small_dir, tmp_path):
    manifest = jobs.shuffled_shards(spark, small_dir, tmp_path)
    texts = [
        (row[0], row[1].encode()) for row in read_table_rows(small_dir, "documents")
    ]
    expected = Counter(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts
    )
    assert bag(manifest, "doc_id", "size", "text_crc32") == expected
    assert len(list(tmp_path.glob("shards/shard=*"))) == 8


def test_sql_operators_avoid_python_udfs_and_cross_joins(spark, small_dir):
    docs = jobs.read_corpus(spark, small_dir)
    for df in (
        assign_shards(docs, 8),
        with_fingerprints(docs),
        jobs.document_licenses(spark, small_dir),
        corpus_pipeline.mix_sources(spark, docs, small_dir),
    ):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert not any(
            node in plan for node in ("Python", "Arrow", "RDD", "Cartesian", "Loop")
        )


def create_data_dir(
    spark, data_dir, rows: list[tuple], benchmark_rows: list[tuple]
) -> str:
    documents(spark, rows).write.parquet(f"{data_dir}/documents.parquet")
    benchmark = create_small_df(spark, benchmark_rows, "item_id bigint, text string")
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_empty_tables_produce_no_rows(spark, tmp_path):
    data_dir = create_data_dir(spark, tmp_path, [], [])
    all_jobs = [
        corpus_pipeline.run,
        jobs.near_duplicate_classes,
        jobs.repeated_passages,
        jobs.benchmark_leaks,
        jobs.document_languages,
        jobs.source_mix,
        jobs.shuffled_shards,
        jobs.document_licenses,
        jobs.packed_tokens,
    ]
    with ThreadPoolExecutor(4) as pool:
        assert not any(pool.map(lambda job: job(spark, data_dir).collect(), all_jobs))


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    clean = [
        (n, generate_text(n, 90, x), x, f"s{n % 3}")
        for n, x in enumerate(["en", "de", "ru"] * 10)
    ]
    injected = [
        (100, clean[0][1] + " more", "en", "s0"),
        (101, f"{generate_text(1, 9)} {BENCHMARK_ITEM}", None, None),
    ]
    edge_cases = EDGE_CASE_ROWS[:4] + EDGE_CASE_ROWS[6:]
    data_dir = create_data_dir(
        spark,
        tmp_path,
        clean + injected + edge_cases,
        [(1, BENCHMARK_ITEM), (None, None)],
    )

    stage_dfs = [with_conflicting_columns(jobs.read_corpus(spark, data_dir))]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.columns == stage_dfs[0].columns for df in stage_dfs[:-1])
    raw, identified, deduplicated, decontaminated, mixed, packed = (
        Counter(row.doc_id for row in df.select("doc_id").collect()) for df in stage_dfs
    )
    assert raw - identified == Counter(row[0] for row in EDGE_CASE_ROWS[:4])
    assert identified - deduplicated == {100: 1, 2**40: 2}
    assert deduplicated - decontaminated == {101: 1}
    assert (
        mixed <= decontaminated + decontaminated
        and mixed.total() > decontaminated.total()
    )
    assert packed == mixed
    assert bag(corpus_pipeline.run(spark, data_dir)) == bag(stage_dfs[-1])
