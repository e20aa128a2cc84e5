"""Encode batches of texts to token ids with character offsets, and decode them back to text."""

from collections.abc import Iterator
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from tastegrid.llm.arrays import lengths_to_offsets, flatten_text_bytes, chunk_slices
from tastegrid.llm.tokenization import BatchEncoder, byte_symbols, is_byte_level

_BYTES_PER_CALL = 1 << 17


class EncodedBatch(NamedTuple):
    """A slice of a batch (`rows`), with its flattened token `ids` and their per-row `bounds`.

    `offsets` holds each token's (start, end) character offsets in the concatenated texts of these
    rows. If a character is split across tokens, each of their ranges includes it.
    """

    rows: slice
    ids: np.ndarray
    bounds: np.ndarray
    offsets: np.ndarray


class TokenizerCodec:
    """Codec that delegates encoding, offsets and decoding to the tokenizer. Supports any kind."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> Iterator[EncodedBatch]:
        for rows in chunk_slices(
            np.diff(flatten_text_bytes(texts)[1]), _BYTES_PER_CALL
        ):
            chunk = texts[rows].to_pylist()
            encodings = self._tokenizer.encode_batch(chunk, add_special_tokens=False)
            counts = [len(encoding) for encoding in encodings]
            ids = np.fromiter(
                chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
            )
            offsets = np.array(
                [span for encoding in encodings for span in encoding.offsets], np.int64
            )
            text_starts = np.repeat(
                lengths_to_offsets([len(text) for text in chunk])[:-1], counts
            )
            yield EncodedBatch(
                rows,
                ids,
                lengths_to_offsets(counts),
                offsets.reshape(-1, 2) + text_starts[:, None],
            )

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        sequences = [ids[start:end].tolist() for start, end in pairwise(bounds)]
        return self._tokenizer.decode_batch(sequences, skip_special_tokens=False)


class ByteLevelCodec:
    """Codec for tokenizers whose ids map to fixed byte strings that concatenate to the text.

    Offsets are cumulative sums of token lengths, and decoding is a lookup of each token's bytes.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._encoder = BatchEncoder(tokenizer)
        self._spellings = _spellings(tokenizer)
        data, bounds = flatten_text_bytes(self._spellings)
        is_char_start = data & 0xC0 != 0x80
        self._new_characters = np.diff(lengths_to_offsets(is_char_start)[bounds])
        self._characters = (
            self._new_characters + ~np.append(is_char_start, True)[bounds[:-1]]
        )

    def encode(self, texts: pa.Array) -> Iterator[EncodedBatch]:
        for rows, ids, bounds in self._encoder.encode(texts):
            ends = self._new_characters.take(ids).cumsum()
            yield EncodedBatch(
                rows, ids, bounds, np.stack([ends - self._characters.take(ids), ends]).T
            )

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> list[str]:
        data, byte_offsets = flatten_text_bytes(self._spellings.take(ids))
        return [
            str(data[start:end], "utf-8", "replace")
            for start, end in pairwise(byte_offsets[bounds])
        ]


Codec = ByteLevelCodec | TokenizerCodec


def codec_for(tokenizer: Tokenizer) -> Codec:
    model = tokenizer.model
    is_lossless_byte_bpe = (
        is_byte_level(tokenizer)
        and isinstance(model, models.BPE)
        and not (model.continuing_subword_prefix or model.end_of_word_suffix)
        and None not in map(model.token_to_id, pre_tokenizers.ByteLevel.alphabet())
    )
    return (
        ByteLevelCodec(tokenizer) if is_lossless_byte_bpe else TokenizerCodec(tokenizer)
    )


def _spellings(tokenizer: Tokenizer) -> pa.Array:
    """Return each id's bytes. Model tokens use the byte-level alphabet; added tokens do not."""
    symbol_to_byte = {
        symbol: byte for byte, symbol in enumerate(byte_symbols().tolist())
    }
    added_tokens = {
        i: token.content.encode()
        for i, token in tokenizer.get_added_tokens_decoder().items()
    }
    id_to_bytes = added_tokens | {
        i: token.translate(symbol_to_byte).encode("latin-1", "replace")
        for token, i in tokenizer.get_vocab(with_added_tokens=False).items()
        if i not in added_tokens
    }
    return pa.array(
        [id_to_bytes.get(i, b"") for i in range(max(id_to_bytes) + 1)],
        pa.large_binary(),
    )
