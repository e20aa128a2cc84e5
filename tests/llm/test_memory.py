"""Memory overhead tests for the text operators, using synthetic text."""

import re
import tracemalloc
from concurrent.futures import ProcessPoolExecutor
from itertools import pairwise
from multiprocessing import get_context
from pathlib import Path

import pyarrow as pa
import pytest

from tastegrid.llm.copies import deduplicate_texts
from tastegrid.llm.language_id import TrainingSettings, fit_languages
from tastegrid.llm.memory import release_freed_memory, use_small_batches
from tastegrid.llm.tokenization import BatchEncoder, open_tokenizer, read_tokenizer
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text

VECTORED_READS = "parquet.hadoop.vectored.io.enabled"
READER_BATCH_SIZE = "spark.sql.parquet.columnarReaderBatchSize"


@pytest.fixture(scope="module")
def tokenizer():
    return open_tokenizer(read_tokenizer())


def direct_memory_bytes(spark) -> int:
    java = spark._jvm.java.lang
    bean_class = java.Class.forName("java.lang.management.BufferPoolMXBean")
    pools = java.management.ManagementFactory.getPlatformMXBeans(bean_class)
    gateway = spark.sparkContext._gateway
    arg_types, args = (gateway.new_array(cls, 0) for cls in (java.Class, java.Object))
    get_name, get_used = (
        bean_class.getMethod(method, arg_types)
        for method in ("getName", "getMemoryUsed")
    )
    return {get_name.invoke(pool, args): get_used.invoke(pool, args) for pool in pools}[
        "direct"
    ]


def kilobytes_after_each_task(n_tasks: int) -> list[int]:
    definition = read_tokenizer()
    texts = pa.array([generate_text(0, 60_000)])
    rss_kb = []
    for _ in range(n_tasks):
        list(BatchEncoder(open_tokenizer(definition)).encode(texts))
        release_freed_memory()
        rss_kb.append(
            int(
                re.search(r"RssAnon:\s+(\d+)", Path("/proc/self/status").read_text())[1]
            )
        )
    return rss_kb


def test_worker_memory_stays_bounded_across_encoding_tasks():
    with ProcessPoolExecutor(1, get_context("spawn")) as worker:
        rss_kb = worker.submit(kilobytes_after_each_task, 12).result()
    assert rss_kb[-1] - rss_kb[1] < 8000


def test_corpus_scan_does_not_retain_row_groups_off_heap(spark, tmp_path):
    session = spark.newSession()
    path = f"{tmp_path}/docs"
    docs = session.range(40_000, numPartitions=1)
    docs = docs.selectExpr(
        "id AS doc_id", "repeat(md5(string(id)), 50) AS text", "'en' AS lang"
    )
    docs.write.parquet(path, compression="none")

    bytes_before = direct_memory_bytes(spark)
    model = fit_languages(session.read.parquet(path), TrainingSettings(steps=1))
    assert model.languages == ["en"]
    assert direct_memory_bytes(spark) - bytes_before < 40_000 * 1600 / 4


def test_scans_use_small_reader_batches(spark, tmp_path):
    session = spark.newSession()
    deduplicate_texts(documents(session, EDGE_CASE_ROWS), str(tmp_path))
    assert (
        session.conf.get(READER_BATCH_SIZE) == "256"
        and session.conf.get(VECTORED_READS) == "false"
    )


def test_preserves_explicit_session_config(spark):
    session = spark.newSession()
    session.conf.set(READER_BATCH_SIZE, 4096)
    session.conf.set(f"spark.hadoop.{VECTORED_READS}", True)
    use_small_batches(session)
    assert session.conf.get(READER_BATCH_SIZE) == "4096"
    assert session.conf.get(VECTORED_READS, None) is None


def test_batch_encoding_peak_memory_is_below_input_size(tokenizer):
    text = "the cat sat on the mat " * 200
    encoder = BatchEncoder(tokenizer)
    texts = pa.array([text] * 4000)
    tracemalloc.start()
    try:
        n_ids = sum(len(ids) for _, ids, _ in encoder.encode(texts))
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert n_ids == 4000 * len(tokenizer.encode(text, add_special_tokens=False))
    assert peak < texts.nbytes


def test_chunked_encoding_matches_per_text_encoding(tokenizer):
    texts = [
        generate_text(n, 30_000, lang) for n, lang in enumerate(["en", "de", "ru"] * 2)
    ]
    texts += [row[1] for row in EDGE_CASE_ROWS] + [
        generate_text("a run of its own", 160_000),
        "",
        None,
    ]
    chunks = list(BatchEncoder(tokenizer).encode(pa.array(texts)))
    actual = [
        ids[a:b].tolist() for _, ids, bounds in chunks for a, b in pairwise(bounds)
    ]
    assert len(chunks) > 2 and texts[chunks[-1][0]] == ["", None]
    assert actual == [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert list(BatchEncoder(tokenizer).encode(pa.array([], pa.string()))) == []
