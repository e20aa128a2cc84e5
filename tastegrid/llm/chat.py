"""Chat formatting: render conversations, tokenize each once and build loss masks from offsets."""

import json
from dataclasses import replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tastegrid.functions.vectors import to_lists
from tastegrid.llm.arrays import lengths_to_offsets, chunk_slices, concat_ranges
from tastegrid.llm.chat_template import ChatTemplate
from tastegrid.llm.columns import valid_utf8_text
from tastegrid.llm.memory import Batches, map_texts
from tastegrid.llm.token_offsets import Codec, codec_for
from tastegrid.llm.tokenization import open_tokenizer, read_tokenizer
from tastegrid.operators.skew import skew_join, number_rows
from tastegrid.runtime.staging import materialize, shuffle_partitions

_FORMATTED_SCHEMA = (
    "conv_id bigint, part bigint, is_whole boolean, "
    "text string, input_ids array<int>, loss_mask array<boolean>"
)
_BYTES_AT_ONCE = 12 << 20

# Approximate per-turn overhead of the markers and role.
_TURN_BYTES = 32


class ChatFormatter:
    """Converts conversations into training examples.

    The template's markers are added as special tokens, so no token crosses a message boundary.
    The loss mask covers the texts of `trained_roles`, plus their end markers if `train_on_end`.
    """

    def __init__(
        self,
        template: ChatTemplate = ChatTemplate(),
        *,
        tokenizer_path: str | None = None,
        trained_roles: tuple[str, ...] = ("assistant",),
        train_on_end: bool = False,
    ):
        self._definition = read_tokenizer(tokenizer_path)
        added_tokens = json.loads(self._definition)["added_tokens"]
        special_tokens = [
            token["content"] for token in added_tokens if token["special"]
        ]
        self.template = replace(
            template, reserved=(*template.reserved, *special_tokens)
        )
        self._trained_roles = trained_roles
        self._overhang = len(template.turn_end) if train_on_end else 0

    def tokenizer(self) -> Tokenizer:
        """Return the tokenizer with the template markers added. Use it to decode the examples."""
        tokenizer = open_tokenizer(self._definition)
        tokenizer.add_special_tokens(list(self.template.markers))
        return tokenizer

    def examples(self, codec: Codec, conversations: pa.RecordBatch) -> Batches:
        """Replace each row's `roles` and `texts` with `text`, `input_ids` and `loss_mask`."""
        roles = conversations["roles"]
        texts = conversations["texts"]
        turns = zip(roles.flatten().to_pylist(), texts.flatten().to_pylist())
        # Turns render independently of position, so the whole batch can be rendered in one call.
        batch_text, spans = self.template.render(turns)
        spans = np.array(spans)
        turn_offsets = lengths_to_offsets(roles.value_lengths().to_numpy())
        conv_offsets = np.append(0, spans[:, 1] + len(self.template.turn_end))[
            turn_offsets
        ]
        rendered = pa.array(
            [batch_text[start:end] for start, end in pairwise(conv_offsets.tolist())]
        )
        del batch_text, turns

        is_trained = pc.is_in(
            roles.flatten(), pa.array(self._trained_roles, pa.string())
        )
        loss_spans = spans[is_trained.to_numpy(zero_copy_only=False)] + (
            0,
            self._overhang,
        )
        batch = conversations.drop_columns(["roles", "texts"]).append_column(
            "text", rendered
        )
        for rows, ids, id_offsets, token_spans in codec.encode(rendered):
            span_slice = slice(
                *loss_spans[:, 0].searchsorted(conv_offsets[[rows.start, rows.stop]])
            )
            mask = token_overlap_mask(
                token_spans, loss_spans[span_slice] - conv_offsets[rows.start]
            )
            ids, mask = (
                to_lists(pa.array(x), np.diff(id_offsets))
                for x in (ids.astype("i4"), mask)
            )
            yield batch[rows].append_column("input_ids", ids).append_column(
                "loss_mask", mask
            )


def format_conversations(
    messages: DataFrame, formatter: ChatFormatter, part_bytes: int = 1 << 20
) -> DataFrame:
    """Convert rows of `conv_id`, `turn`, `role` and `text` into one example per conversation.

    Each example has `conv_id`, `part`, the rendered `text`, `input_ids` and `loss_mask`. Messages
    are sorted by turn (nulls last), then by role and text. Null roles and texts are treated as
    empty, duplicate rows are separate turns, and rows with a null `conv_id` form one conversation.

    Conversations larger than `part_bytes` are split at turn boundaries into parts numbered from 0,
    which are formatted in separate tasks. Concatenating the parts reproduces the full example
    exactly. All other conversations have only part 0, with `is_whole` set.
    """

    def format_batches(batches: Batches) -> Batches:
        codec = None
        for batch in batches:
            codec = codec or codec_for(formatter.tokenizer())
            for row_slice in chunk_slices(batch["size"].to_numpy(), _BYTES_AT_ONCE):
                yield from formatter.examples(
                    codec, batch[row_slice].drop_columns("size")
                )

    return map_texts(
        _group_conversation_parts(messages, part_bytes),
        format_batches,
        _FORMATTED_SCHEMA,
    )


def token_overlap_mask(token_spans: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Return a mask of the sorted (start, end) `token_spans` that overlap any of `spans`."""
    spans = spans[spans[:, 0] < spans[:, 1]]
    starts = np.searchsorted(token_spans[:, 1], spans[:, 0], "right")
    ends = np.searchsorted(token_spans[:, 0], spans[:, 1], "left")
    mask = np.zeros(len(token_spans), bool)
    mask[concat_ranges(starts, np.maximum(ends - starts, 0))] = True
    return mask


def _group_conversation_parts(messages: DataFrame, part_bytes: int) -> DataFrame:
    """Return `conv_id`, `part`, `is_whole`, `size`, `roles` and `texts` per conversation part."""
    role = F.make_valid_utf8(F.coalesce(F.col("role").cast("string"), F.lit(""))).alias(
        "role"
    )
    turn = F.col("turn").cast("bigint").alias("turn")
    keyed = messages.select(
        F.struct(F.col("conv_id").cast("bigint").alias("conv_id")).alias("key"),
        F.struct(
            F.isnull("turn").alias("is_last"), turn, role, valid_utf8_text()
        ).alias("message"),
    )
    size = F.sum(F.octet_length("message.text") + _TURN_BYTES).alias("size")
    sizes = keyed.groupBy("key").agg(size, F.count("*").alias("n_turns"))
    turns_per_part = F.ceil(F.col("n_turns") * (part_bytes / F.col("size"))).alias(
        "part_turns"
    )
    oversized = materialize(
        sizes.filter(F.col("size") > part_bytes).select("key", turns_per_part)
    )

    def group_turns(turns: DataFrame, *keys: str) -> DataFrame:
        sorted_turns = F.sort_array(F.collect_list("message")).alias("messages")
        return (
            turns.repartition(shuffle_partitions(keyed), *keys)
            .groupBy(*keys)
            .agg(size, sorted_turns)
        )

    parts = group_turns(skew_join(keyed, oversized, "key", "left_anti"), "key")
    parts = parts.withColumns(
        {"part": F.lit(0).cast("bigint"), "is_whole": F.lit(True)}
    )
    if not oversized.isEmpty():
        numbered = number_rows(skew_join(keyed, oversized, "key"), "key", ["message"])
        chunked = numbered.withColumn("part", F.expr("(position - 1) DIV part_turns"))
        parts = parts.unionByName(
            group_turns(chunked, "key", "part").withColumn("is_whole", F.lit(False))
        )
    turn_exprs = "messages.role AS roles", "messages.text AS texts"
    return parts.selectExpr("key.conv_id", "part", "is_whole", "size", *turn_exprs)
