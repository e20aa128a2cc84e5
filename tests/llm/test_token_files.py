"""Round-trip tests for Simple-8b frames and token files, using synthetic IDs and text."""

import os
import struct
import zlib
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tastegrid.llm import simple8b, tokenization
from tastegrid.llm.token_files import (
    read_token_files,
    token_checksums,
    write_token_files,
)
from tastegrid.llm.tokenization import BatchEncoder, open_tokenizer, read_tokenizer
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)

runs = st.lists(st.tuples(st.integers(0, 32), st.integers(0, 700)), max_size=8)


@settings(deadline=None)
@given(runs, st.integers(1, 32), st.integers(0, 3000), st.integers(0, 3000))
def test_simple8b_round_trips_full_sequences_and_slices(runs, escape_bits, start, stop):
    rng = np.random.default_rng(0)
    ids = [
        value for bits, n in runs for value in rng.integers(0, 1 << bits, n).tolist()
    ]
    ids += [(1 << bits) - 1 for bits, _ in runs]
    frame = simple8b.encode(ids, escape_bits)
    assert simple8b.decode(frame).tolist() == ids
    assert simple8b.decode(frame, start, stop).tolist() == ids[start:stop]


def test_frame_binary_layout():
    frame = simple8b.encode([0] * 240 + [4000, 50_000, 1, 2, 3] + [7])
    packed_word = 11 << 60 | 4001 | 0 << 12 | 2 << 24 | 3 << 36 | 4 << 48
    offsets = (0, 0, 3, 1)
    words = (0, packed_word, 15 << 60 | 8)
    assert frame == struct.pack(
        "<4s3I4I3QH", b"S8b1", 246, 3, 2, *offsets, *words, 50_000
    )
    with pytest.raises(ValueError, match="not a Simple-8b"):
        simple8b.decode(frame[::-1])


@pytest.mark.parametrize("selector", range(16))
def test_each_selector_fills_one_word(selector):
    max_value = max(2 ** min(int(simple8b.BITS[selector]), 32) - 2, 0)
    frame = simple8b.encode([max_value] * simple8b.COUNTS[selector], escape_bits=32)
    assert len(frame) == 16 + 16 + 8 and frame[-1] >> 4 == selector


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def tokenizer(request):
    return open_tokenizer(
        read_tokenizer(f"{os.environ['TOKENIZER_DIR']}/{request.param}")
    )


@pytest.fixture(scope="module")
def encoder(tokenizer):
    return BatchEncoder(tokenizer)


fragments = st.sampled_from(
    [*" \n\t\x1c\x85\xa0'.|1é×яa", "'s", "'re", "ll", "<|endoftext|>"]
)
texts = st.lists(fragments | st.text(max_size=2), max_size=12).map("".join)


@settings(deadline=None, max_examples=1500)
@given(st.lists(texts, min_size=1, max_size=5))
def test_batch_encoder_matches_per_text_encoding(tokenizer, encoder, batch):
    encoded = encoder.encode(pa.array(batch))
    actual = [
        ids[a:b].tolist() for _, ids, bounds in encoded for a, b in pairwise(bounds)
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in batch
    ]


def test_token_files_contain_all_ids_in_document_order(
    spark, tmp_path, configure, monkeypatch
):
    configure(
        {"spark.sql.shuffle.partitions": 3, "spark.sql.autoBroadcastJoinThreshold": -1}
    )
    monkeypatch.setattr(tokenization, "_BYTES_AT_ONCE", 2000)
    rows = [
        (n * 37 % 101, generate_text(n, n, "de")) for n in range(100)
    ] + EDGE_CASE_ROWS
    write_token_files(
        with_conflicting_columns(documents(spark, rows)), f"{tmp_path}/out"
    )

    tokenizer = open_tokenizer(read_tokenizer())
    expected = []
    start = 0
    for doc_id, text, *_ in sorted(
        rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1])
    ):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        expected.append((doc_id, start, len(ids), ids))
        start += len(ids)
    assert (
        read_token_files(spark, f"{tmp_path}/out").orderBy("start").collect()
        == expected
    )
    checksums = [(*row[:3], zlib.crc32(np.array(row[3], "<u4"))) for row in expected]
    assert (
        token_checksums(spark, f"{tmp_path}/out").orderBy("start").collect()
        == checksums
    )

    files = sorted(tmp_path.glob("out/*.parquet"))
    frames = [
        frame for file in files for frame in pq.read_table(file)["frame"].to_pylist()
    ]
    stream = np.concatenate([simple8b.decode(frame) for frame in frames])
    assert len(files) == 3 and stream.tolist() == [
        token for row in expected for token in row[3]
    ]
