"""Exact substring deduplication of a corpus using a suffix index."""

from collections.abc import Iterator
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.llm.arrays import split_batches
from tastegrid.llm.columns import text_or_empty
from tastegrid.llm.copies import deduplicate_texts
from tastegrid.llm.memory import map_texts
from tastegrid.llm.ordering import KeyRangePartitioner
from tastegrid.llm.sparse_joins import split_and_join_facts
from tastegrid.llm.suffix_index import SuffixIndex
from tastegrid.runtime import storage
from tastegrid.runtime.staging import materialize

_SPANS_TYPE = "array<struct<start bigint, end bigint>>"
_RESULT_SCHEMA = f"doc_id bigint, spans {_SPANS_TYPE}, kept binary"


def remove_duplicate_substrings(
    docs: DataFrame, min_length: int = 200, n_batches: int = 4
) -> DataFrame:
    """Return `doc_id`, the sorted removed byte `spans` and the `kept` bytes for each input row.

    A byte is removed if it is part of a `min_length`-byte substring that also occurs elsewhere in
    the input, in the same text or another. All occurrences are removed, so duplicate texts and
    rows of at least that length become empty. Matches never cross text boundaries, and null text
    is treated as empty. `kept` is binary because a span can split a multi-byte character.

    The corpus is indexed in `n_batches` id ranges. Batching does not affect the result.
    """
    spark = docs.sparkSession
    with storage.scratch_folder(spark) as folder:
        texts, members = deduplicate_texts(docs, folder)
        n_bytes = members.agg(F.sum("n_bytes")).first()[0] or 0
        index = SuffixIndex(spark, f"{folder}/index", n_bytes, min_length)
        remaining = texts
        for bound in KeyRangePartitioner(members, "text_id", n_batches).bounds:
            index.add(remaining.filter(F.col("text_id") <= bound))
            remaining = texts.filter(F.col("text_id") > bound)
        index.add(remaining)

        ranges = F.collect_list(F.struct("start", "end")).alias("spans")
        duplicate_spans = index.repeats(texts).groupBy("text_id").agg(ranges)
        partial_removals = members.filter("copies = 1").join(duplicate_spans, "text_id")
        full_span = F.array(F.struct(F.lit(0), "n_bytes")).cast(_SPANS_TYPE)
        full_removals = members.filter(
            (F.col("copies") > 1) & (F.col("n_bytes") >= min_length)
        )
        full_removals = full_removals.select("doc_id", "digest", full_span).distinct()
        removals = materialize(
            partial_removals.select("doc_id", "digest", "spans").union(full_removals)
        )

    affected, unaffected = split_and_join_facts(
        docs.select("doc_id", text_or_empty()), removals
    )
    text_bytes = F.col("row.text").cast("binary").alias("text")
    empty_spans = F.array().cast(_SPANS_TYPE)
    spans = F.sort_array(F.coalesce("spans", empty_spans)).alias("spans")
    deduplicated = map_texts(
        affected.select("doc_id", spans, text_bytes), _remove_spans, _RESULT_SCHEMA
    )
    return deduplicated.union(unaffected.select("doc_id", empty_spans, text_bytes))


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, 1 << 21):
        merged_spans, kept_bytes = [], []
        for ranges, text in zip(batch["spans"].to_pylist(), batch["text"].to_pylist()):
            spans = _merge_ranges(ranges)
            gaps = pairwise([{"end": 0}, *spans, {"start": len(text)}])
            kept_bytes.append(
                b"".join(text[left["end"] : right["start"]] for left, right in gaps)
            )
            merged_spans.append(spans)
        spans = pa.array(merged_spans, batch["spans"].type)
        kept = pa.array(kept_bytes, pa.binary())
        yield pa.record_batch({"doc_id": batch["doc_id"], "spans": spans, "kept": kept})


def _merge_ranges(ranges: list[dict]) -> list[dict]:
    """Merge overlapping or adjacent ranges. The input must be sorted."""
    spans = []
    for span in ranges:
        if spans and span["start"] <= spans[-1]["end"]:
            spans[-1]["end"] = max(spans[-1]["end"], span["end"])
        else:
            spans.append(span)
    return spans
