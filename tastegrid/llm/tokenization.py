"""Load a tokenizer file and encode batches of texts, tokenizing each distinct word once."""

import os
import re
from array import array
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer, pre_tokenizers

from tastegrid.llm.arrays import (
    lengths_to_offsets,
    flatten_text_bytes,
    chunk_slices,
    concat_ranges,
)
from tastegrid.llm.memory import release_freed_memory

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Latin, Greek and Cyrillic letters of up to two bytes, on which all Unicode versions in use agree.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ɏΑ-ΡΣ-ώЀ-ҁ"
_WORD_PATTERN = f" ?[{_LETTERS}]+"

# In UTF-8, every non-ASCII whitespace character starts with one of these bytes.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

_BEFORE, _BETWEEN = 1, 2
_BYTES_PER_CALL = 1 << 13
_BYTES_AT_ONCE = 1 << 20


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer's JSON definition, by default from the folder in `$TOKENIZER_DIR`.

    The definition is serialized with the tasks, so executors do not need access to the file.
    """
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        "utf-8"
    )


def open_tokenizer(definition: str) -> Tokenizer:
    """Build a tokenizer with truncation and padding disabled, leaving parallelism to Spark."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    # The word cache outlives its model, so a reused worker would leak one cache per task.
    if hasattr(tokenizer.model, "_resize_cache"):
        tokenizer.model._resize_cache(0)
    release_freed_memory()
    return tokenizer


class BatchEncoder:
    """Encoder that produces the same ids as tokenizing whole texts without adding special tokens.

    Texts are split at guaranteed pre-tokenizer boundaries, and each distinct piece is encoded once.
    These boundaries are only known for byte-level tokenizers. For others, texts are not split.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._is_byte_level = is_byte_level(tokenizer)
        self._byte_symbols = byte_symbols()
        self._cuts = _build_safe_split_table(tokenizer) * self._is_byte_level

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the row slice, flattened token ids and per-row bounds for each chunk of texts."""
        row_slices = list(
            chunk_slices(np.diff(flatten_text_bytes(texts)[1]), _BYTES_AT_ONCE)
        )
        # Splitting needs several times the texts' memory, so chunks share only distinct pieces.
        split_chunks = [self._pieces(texts[rows]) for rows in row_slices]
        release_freed_memory()
        distinct = pa.chunked_array(
            [pieces.dictionary for pieces, _ in split_chunks], pa.large_string()
        )
        distinct = _dictionary_encode(distinct.combine_chunks())
        release_freed_memory()

        piece_token_ids, starts, counts = self._encode_each(distinct.dictionary)
        dict_indices = distinct.indices.to_numpy()
        for rows, (pieces, text_bounds) in zip(row_slices, split_chunks):
            chunk_indices, dict_indices = np.split(
                dict_indices, [len(pieces.dictionary)]
            )
            piece_indices = chunk_indices.astype(np.intp).take(
                pieces.indices.to_numpy()
            )
            lengths = counts.take(piece_indices)
            ids = piece_token_ids.take(
                concat_ranges(starts.take(piece_indices), lengths)
            )
            yield rows, ids, lengths_to_offsets(lengths)[text_bounds]
        release_freed_memory()

    def _pieces(self, texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
        """Split texts and return the flattened, dictionary-encoded pieces and per-text bounds."""
        data, bounds = flatten_text_bytes(texts)
        offsets = self._piece_edges(data, bounds)
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        pieces = pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)
        return _dictionary_encode(pieces), offsets.searchsorted(bounds)

    def _piece_edges(self, data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        for start in range(0, len(data), _BYTES_AT_ONCE):
            chunk = data[start : start + _BYTES_AT_ONCE + 1].astype(np.uint16)
            split_flags = self._cuts.take(chunk[:-1] << 8 | chunk[1:])
            is_boundary[start:][: len(split_flags)] |= split_flags & _BEFORE > 0
            is_boundary[start + 1 :][: len(split_flags)] |= split_flags & _BETWEEN > 0
        # Ignore byte pairs that span two texts.
        is_boundary[bounds - 1] = False
        is_boundary[bounds] = True
        return np.flatnonzero(is_boundary)

    def _encode_each(
        self, pieces: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode distinct pieces, returning flattened ids and each piece's offset and token count.

        Pieces known to be a single word skip pre-tokenization and go directly to the model.
        """
        is_word = pc.match_substring_regex(pieces, f"^{_WORD_PATTERN}$").to_numpy(
            zero_copy_only=False
        )
        is_word = is_word & self._is_byte_level
        ids, counts = array("I"), array("I")
        for mask, encode in ((is_word, self._word_ids), (~is_word, self._text_ids)):
            texts = pc.filter(pieces, mask, memory_pool=pa.system_memory_pool())
            for rows in chunk_slices(
                np.diff(flatten_text_bytes(texts)[1]), _BYTES_PER_CALL
            ):
                encoded = encode(texts[rows])
                counts.extend(map(len, encoded))
                ids.extend(chain.from_iterable(encoded))
        inverse_order = (
            np.where(is_word, is_word.cumsum(), is_word.sum() + (~is_word).cumsum()) - 1
        )
        return (
            np.array(ids),
            lengths_to_offsets(counts)[inverse_order],
            np.array(counts, np.int32)[inverse_order],
        )

    def _word_ids(self, words: pa.Array) -> list[list[int]]:
        data, bounds = flatten_text_bytes(words)
        symbols = np.insert(self._byte_symbols[data], bounds[1:-1], ord(" "))
        symbol_text = symbols.tobytes().decode("utf-16-le")
        tokenize = self._tokenizer.model.tokenize
        return [
            [token.id for token in tokenize(word)] for word in symbol_text.split(" ")
        ]

    def _text_ids(self, texts: pa.Array) -> list[list[int]]:
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return [encoding.ids for encoding in encodings]


def byte_symbols() -> np.ndarray:
    """Return the byte-to-Unicode table: printable bytes map to themselves, others from U+0100."""
    is_printable = np.isin(
        np.arange(256), [*map(ord, pre_tokenizers.ByteLevel.alphabet())]
    )
    symbols = np.arange(256, dtype="<u2")
    symbols[~is_printable] = 256 + np.arange((~is_printable).sum())
    return symbols


def is_byte_level(tokenizer: Tokenizer) -> bool:
    """Return whether the standard byte-level regex alone determines plain word boundaries."""
    pre_tokenizer = tokenizer.pre_tokenizer
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and not any(
            re.search(rf"\s|^{_WORD_PATTERN}$", token.content) for token in added_tokens
        )
    )


def _dictionary_encode(pieces: pa.Array) -> pa.DictionaryArray:
    """Dictionary-encode pieces in the system pool, not Arrow's, so NumPy can reuse freed memory."""
    return pc.dictionary_encode(pieces, memory_pool=pa.system_memory_pool())


def _build_safe_split_table(tokenizer: Tokenizer) -> np.ndarray:
    """Build a lookup table of where the byte-level regex splits each byte pair in any context.

    A word ends at an ASCII letter or digit followed by a non-alphanumeric ASCII character. The last
    whitespace before a visible character starts a word, and a line feed there is a word by itself.
    """
    codes = np.arange(256)
    is_alnum = np.array([chr(code).isalnum() for code in codes]) & (codes < 0x80)
    is_visible = (codes > 0x20) & ~np.isin(codes, _UNICODE_SPACE_LEAD_BYTES)
    split_flags = np.outer(is_alnum, ~is_alnum & (codes < 0x80)) * np.uint8(_BETWEEN)
    for token in tokenizer.get_added_tokens_decoder().values():
        token_bytes = list(token.content.encode())
        split_flags[token_bytes[:-1], token_bytes[1:]] = is_visible[token_bytes[0]] = 0
    split_flags[ord(" "), is_visible] = _BEFORE
    split_flags[ord("\n"), is_visible] = _BEFORE | _BETWEEN
    return split_flags
