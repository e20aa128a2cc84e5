"""Benchmark decontamination: finds and drops documents that quote test items, even inexactly."""

import hashlib
from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastegrid.llm.arrays import run_start_mask, split_batches
from tastegrid.llm.columns import doc_id, unpack_rows, valid_utf8_text, text_or_empty
from tastegrid.llm.memory import map_texts
from tastegrid.llm.qgram_filter import MatchRule, PassageIndex
from tastegrid.llm.sparse_joins import split_and_join_facts
from tastegrid.runtime.staging import materialize, repartition_if_small

# The benchmark is indexed and broadcast in blocks of about this many characters.
BLOCK_CHARS = 2_000_000

_BYTES_AT_ONCE = 1 << 19
_LEAKS_SCHEMA = "doc_id bigint, digest binary, item_id bigint, share double, edits bigint, end bigint"


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: MatchRule = MatchRule(),
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """One row for each document and each item (`item_id`, `text`) of which it holds a passage.

    Beside `doc_id`, the text's `digest` and `item_id`, a row has the `share` of the item's passage
    starts from which one was found, the fewest `edits` of any, and the character at whose `end`
    that one stops. Null and empty texts match nothing, and repeated documents or items give
    repeated rows.

    The corpus is never shuffled. It is read once for each block of the benchmark.
    """
    texts = repartition_if_small(docs).select(
        doc_id(), text_or_empty().cast("binary").alias("text")
    )
    items = benchmark.select(F.col("item_id").cast("bigint"), valid_utf8_text())
    n_blocks = (
        items.agg(F.sum(F.length("text") + rule.length)).first()[0] or 0
    ) // block_chars + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks))
    leaks = []
    for number in range(n_blocks):
        table = items.filter(block == number).toArrow()
        index = PassageIndex(table["text"].to_pylist(), rule)
        # Pickled like a task, so that the index brings its code along.
        pickled = cloudpickle.dumps((table["item_id"].to_pylist(), index))
        shared = docs.sparkSession.sparkContext.broadcast(pickled)
        try:
            leaks.append(
                materialize(
                    map_texts(
                        texts, partial(_find_leaks_in_batches, shared), _LEAKS_SCHEMA
                    )
                )
            )
        finally:
            shared.destroy()
    return reduce(DataFrame.union, leaks)


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """Per row of `docs`: `doc_id`, whether it is `contaminated`, and by `n_items` items.

    `item_id`, `share` and `edits` describe its most complete leak, and are null without one.
    """
    leak = F.struct("item_id", "share", "edits")
    rank = F.struct(-F.col("share"), "edits", "item_id")
    leaks = find_leaks(docs, benchmark, rule).distinct().groupBy("doc_id", "digest")
    summary = leaks.agg(
        F.count("*").alias("n_items"), F.min_by(leak, rank).alias("worst")
    )
    suspects, clean = split_and_join_facts(
        docs.select("doc_id", "text"), materialize(summary)
    )
    return suspects.unionByName(clean, allowMissingColumns=True).select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        "worst.*",
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule()
) -> DataFrame:
    """The rows, with all their columns, whose text holds no passage of the benchmark."""
    leaks = find_leaks(docs, benchmark, rule).groupBy("doc_id", "digest").count()
    suspects, clean = split_and_join_facts(docs, materialize(leaks))
    return unpack_rows(clean).union(
        unpack_rows(suspects.filter(F.col("count").isNull()))
    )


def _find_leaks_in_batches(
    shared: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    item_ids, index = cloudpickle.loads(shared.value)
    item_ids = pa.array(item_ids, pa.int64())
    for batch in split_batches(batches, _BYTES_AT_ONCE):
        texts = batch["text"].to_pylist()
        found = index.search([text.decode(errors="replace") for text in texts])
        firsts = np.flatnonzero(run_start_mask(found.text, found.item))
        best = np.lexsort((found.edits, found.item, found.text))[firsts]
        rows, items = found.text[best], found.item[best]
        digests = {row: hashlib.sha256(texts[row]).digest() for row in set(rows)}
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(rows),
                "digest": pa.array([digests[row] for row in rows], pa.binary()),
                "item_id": item_ids.take(items),
                "share": np.diff(firsts, append=len(found.text))
                / index.n_passages[items],
                "edits": found.edits[best],
                "end": found.end[best],
            }
        )
