"""Write a corpus as packed token ids ordered by `doc_id`, and read it back.

The files are Parquet, so any Spark-supported storage works and a failed task leaves no partial
file. Each row is a segment of consecutive documents: a Simple-8b `frame` of their token ids, their
`doc_ids` and `lengths`, the partition (`part`) and the segment's token offset within it (`start`).
The manifest is written last and records the global token offset of each partition.
"""

import zlib
from collections.abc import Callable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastegrid.llm import simple8b
from tastegrid.llm.arrays import lengths_to_offsets, split_batches
from tastegrid.llm.columns import array_literal, doc_id, valid_utf8_text
from tastegrid.llm.memory import map_texts
from tastegrid.llm.ordering import partition_by_key_range, compute_partition_offsets
from tastegrid.llm.tokenization import BatchEncoder, open_tokenizer, read_tokenizer
from tastegrid.runtime import storage

_SEGMENTS_SCHEMA = "part bigint, start bigint, doc_ids array<bigint>, lengths array<bigint>, frame binary"
_MANIFEST = "_manifest.json"
_BYTES_AT_ONCE = 12 << 20


def write_token_files(
    docs: DataFrame, path: str, *, tokenizer_path: str | None = None, end_id: int = 0
) -> None:
    """Tokenize each text in full, append `end_id`, and write the token ids to a new folder.

    Null text is treated as empty and produces only `end_id`. Rows are sorted by `doc_id`, nulls
    first, with ties broken by text. Duplicate rows are preserved. Other columns are dropped.
    """
    encode_partition = partial(_encode_segments, read_tokenizer(tokenizer_path), end_id)
    sort_keys = F.col("doc_id"), F.col("text")
    partitioned, row_offsets = partition_by_key_range(
        docs.select(doc_id(), valid_utf8_text()), *sort_keys
    )
    sorted_docs = partitioned.withColumnRenamed("slice", "part").sortWithinPartitions(
        *sort_keys
    )
    writer = map_texts(sorted_docs, encode_partition, _SEGMENTS_SCHEMA).write.option(
        "parquet.enable.dictionary", False
    )
    writer.parquet(path, compression="none")

    spark = docs.sparkSession
    segments = spark.read.schema(_SEGMENTS_SCHEMA).parquet(path)
    lengths = segments.select("part", F.explode("lengths").alias("length"))
    *part_starts, n_ids = compute_partition_offsets(
        lengths.groupBy("part").sum("length"), len(row_offsets) - 1
    )
    manifest = {
        "coding": "simple-8b",
        "end_id": end_id,
        "n_ids": n_ids,
        "part_starts": part_starts,
    }
    storage.write_json_record(spark, f"{path}/{_MANIFEST}", manifest)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return each document's `doc_id`, global token offset (`start`), `n_tokens` and `ids`."""

    def to_list_array(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        return pa.ListArray.from_arrays(bounds.astype(np.int32), ids.astype(np.int64))

    return _decode_token_files(spark, path, "ids", "array<bigint>", to_list_array)


def token_checksums(spark: SparkSession, path: str) -> DataFrame:
    """Like `read_token_files`, but replace `ids` with `ids_crc32` over little-endian uint32."""

    def compute_checksums(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        ids = ids.astype("<u4", copy=False)
        return pa.array(
            [zlib.crc32(ids[start:end]) for start, end in pairwise(bounds)], pa.int64()
        )

    return _decode_token_files(spark, path, "ids_crc32", "bigint", compute_checksums)


def _encode_segments(
    definition: str, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    tokenizer = open_tokenizer(definition)
    encoder, token_offset = BatchEncoder(tokenizer), 0
    # Escaping only saves space when an escaped id fits in two bytes.
    escape_bits = 15 if tokenizer.get_vocab_size() <= 1 << 16 else 20
    for batch in split_batches(batches, _BYTES_AT_ONCE):
        for rows, ids, bounds in encoder.encode(batch["text"]):
            ids = np.insert(ids, bounds[1:], end_id)
            doc_ids = batch["doc_id"][rows]
            yield pa.record_batch(
                {
                    "part": [batch["part"][0].as_py()],
                    "start": [token_offset],
                    "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
                    "lengths": [np.diff(bounds) + 1],
                    "frame": [simple8b.encode(ids, escape_bits)],
                }
            )
            token_offset += len(ids)


def _decode_token_files(
    spark: SparkSession,
    path: str,
    output_col: str,
    data_type: str,
    build_column: Callable[[np.ndarray, np.ndarray], pa.Array],
) -> DataFrame:
    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, lengths, frame in zip(*batch.columns):
                ids = simple8b.decode(frame.as_py())
                bounds = lengths_to_offsets(lengths.values.to_numpy())
                if len(ids) != bounds[-1]:
                    raise ValueError(
                        f"a frame in {path} has {len(ids)} of {bounds[-1]} ids"
                    )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.values,
                        "start": start.as_py() + bounds[:-1],
                        "n_tokens": lengths.values,
                        output_col: build_column(ids, bounds),
                    }
                )

    part_starts = storage.read_json_record(spark, f"{path}/{_MANIFEST}")["part_starts"]
    start = array_literal(part_starts, "array<bigint>")[F.col("part")] + F.col("start")
    segments = spark.read.schema(_SEGMENTS_SCHEMA).parquet(path)
    segments = segments.select(start.alias("start"), "doc_ids", "lengths", "frame")
    schema = f"doc_id bigint, start bigint, n_tokens bigint, {output_col} {data_type}"
    return map_texts(segments, decode_partition, schema)
