"""Round-trip validation: decode formatted conversations to verify that no data was lost."""

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tastegrid.llm.arrays import lengths_to_offsets, split_batches
from tastegrid.llm.chat import ChatFormatter
from tastegrid.llm.chat_template import ChatTemplate
from tastegrid.llm.memory import Batches, map_texts
from tastegrid.llm.token_offsets import Codec, codec_for
from tastegrid.runtime.staging import materialize

_DIGESTS_SCHEMA = (
    "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, "
    "formatted_chars bigint"
)
# Unsplit conversations are hashed immediately. Parts of split ones keep their text to hash later.
_DECODED_PARTS_SCHEMA = f"{_DIGESTS_SCHEMA}, part bigint, text string, loss string"
_BYTES_AT_ONCE = 1 << 20


def audit_conversations(formatted: DataFrame, formatter: ChatFormatter) -> DataFrame:
    """Decode each conversation's token ids and return checksums and counts of the result.

    `turns_sha256` hashes the role, a newline, the text and a newline for each of `n_turns` turns.
    `loss_chars` and `loss_sha256` describe the unescaped text of the tokens in the loss mask,
    and `formatted_chars` is the length of the rendered text. Only multi-part conversations are
    shuffled: their parts are decoded in parallel, then hashed incrementally in order.
    """
    decoded_schema, digest_schema = (
        to_arrow_schema(StructType.fromDDL(s))
        for s in (_DECODED_PARTS_SCHEMA, _DIGESTS_SCHEMA)
    )

    def decode_batches(batches: Batches) -> Batches:
        codec = None
        for batch in split_batches(batches, _BYTES_AT_ONCE):
            codec = codec or codec_for(formatter.tokenizer())
            parts = _decode_parts(batch, codec, formatter.template)
            rows = [_digest(p["conv_id"], [p]) if p["is_whole"] else p for p in parts]
            yield pa.RecordBatch.from_pylist(rows, decoded_schema)

    def hash_conversations(batches: Batches) -> Batches:
        small_batches = split_batches(batches, _BYTES_AT_ONCE)
        parts = chain.from_iterable(batch.to_pylist() for batch in small_batches)
        digests = (
            _digest(*conversation)
            for conversation in groupby(parts, itemgetter("conv_id"))
        )
        for rows in batched(digests, 1024):
            yield pa.RecordBatch.from_pylist(list(rows), digest_schema)

    decoded = materialize(map_texts(formatted, decode_batches, _DECODED_PARTS_SCHEMA))
    parts = decoded.where("part IS NOT NULL").repartition("conv_id")
    multipart_digests = map_texts(
        parts.sortWithinPartitions("conv_id", "part"),
        hash_conversations,
        _DIGESTS_SCHEMA,
    )
    return (
        decoded.where("part IS NULL")
        .select(digest_schema.names)
        .union(multipart_digests)
    )


def _decode_parts(
    batch: pa.RecordBatch, codec: Codec, template: ChatTemplate
) -> Iterator[dict]:
    ids = batch["input_ids"].flatten().to_numpy()
    mask = batch["loss_mask"].flatten().to_numpy(zero_copy_only=False)
    offsets = lengths_to_offsets(batch["input_ids"].value_lengths().to_numpy())
    full_texts = codec.decode(ids, offsets)
    loss_texts = codec.decode(ids[mask], lengths_to_offsets(mask)[offsets])
    rows = batch.select(["conv_id", "part", "is_whole"]).to_pylist()
    for row, full_text, loss_text in zip(
        rows, full_texts, map(template.unescape, loss_texts)
    ):
        turns = [f"{role}\n{text}\n" for role, text in template.parse(full_text)]
        counts = {
            "n_turns": len(turns),
            "loss_chars": len(loss_text),
            "formatted_chars": len(full_text),
        }
        yield row | counts | {"text": "".join(turns), "loss": loss_text}


def _digest(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hasher = hashlib.sha256()
    loss_hasher = hashlib.sha256()
    counts = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
    for part in parts:
        turns_hasher.update(part["text"].encode())
        loss_hasher.update(part["loss"].encode())
        counts = {name: count + part[name] for name, count in counts.items()}
    hashes = {
        "turns_sha256": turns_hasher.hexdigest(),
        "loss_sha256": loss_hasher.hexdigest(),
    }
    return {"conv_id": conv_id, **counts, **hashes}
