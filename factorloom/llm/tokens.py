"""Batch tokenization using a vocabulary file from the ``tokenizers`` library.

Most words in a corpus are repeats. When the tokenizer is known to encode words independently, texts
are split at boundaries the tokenizer would also use, and only uncached words are encoded. This
produces the same token ids as encoding whole texts, at a fraction of the cost.
"""

from __future__ import annotations

import json
import os
import unicodedata
from array import array
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial, reduce
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from factorloom.llm.tasks import (
    to_binary_array,
    sizes_to_bounds,
    cache_per_worker,
    to_strings,
)
from factorloom.llm.words import mix64
from factorloom.operators.vectors import register_pickle_by_value

register_pickle_by_value(__name__)

ID_DTYPE = np.dtype("<u4")
ENCODE_BYTES = 1 << 21
WORD_CACHE_SIZE = 1 << 21

_CACHE_KEY_BYTES = 24
_CACHE_KEY_CELLS = _CACHE_KEY_BYTES // ID_DTYPE.itemsize
_MAX_CACHED_IDS = 9

# Latin, Greek and Cyrillic letters that remain alphabetic after normalization.
_LETTERS = [
    letter
    for letter in map(chr, range(0x480))
    if letter.isalpha() and unicodedata.normalize("NFC", letter).lower().isalpha()
]
_PLAIN_WORD_PATTERN = f"^ [{''.join(_LETTERS)}]+$"

# Pipeline steps and end-of-word suffixes for byte-level BPE and lowercased BPE. Both always split
# between a letter and a non-letter ASCII character, and between a visible character and a space.
_SPACE_SYMBOL, _WORD_END = "Ġ", "</w>"
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_WORD_SPLIT_PATTERN = {
    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
}
_LOWERCASE_PIPELINE = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
    {
        "type": "Split",
        "pattern": _WORD_SPLIT_PATTERN,
        "behavior": "Removed",
        "invert": True,
    },
    {**_BYTE_LEVEL, "use_regex": False},
]
_WORDWISE_PIPELINES = [
    ([{**_BYTE_LEVEL, "use_regex": True}], ""),
    (_LOWERCASE_PIPELINE, _WORD_END),
]


def _build_letter_end_table() -> np.ndarray:
    table = np.zeros((256, 256), bool)
    for *lead_bytes, last_byte in map(str.encode, _LETTERS):
        table[lead_bytes or slice(None), last_byte] = True
    return table


# Lookup table of the UTF-8 byte pairs that end a letter in _LETTERS.
_LETTER_END_TABLE = _build_letter_end_table()


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer's JSON definition and its end-of-document token id."""

    definition: str
    end_id: int

    @classmethod
    def load(
        cls, filename: str, end_id: int, directory: str | None = None
    ) -> Vocabulary:
        """Load from ``directory`` (default ``$TOKENIZER_DIR``). Only the driver needs the file."""
        return cls(
            Path(directory or os.environ["TOKENIZER_DIR"], filename).read_text("utf-8"),
            end_id,
        )

    def on_workers(
        self, spark: SparkSession, remembered_words: int = WORD_CACHE_SIZE
    ) -> Callable[[], Encoder]:
        """Return a function that tasks call to get their worker's cached encoder."""
        return cache_per_worker(spark, lambda: Encoder(self, remembered_words))


class Encoder:
    """Encodes whole texts without adding special tokens, and appends the end id to each."""

    def __init__(
        self, vocabulary: Vocabulary, remembered_words: int = WORD_CACHE_SIZE
    ) -> None:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._end_id = vocabulary.end_id
        config = json.loads(vocabulary.definition)
        self._added = [token["content"] for token in config["added_tokens"]]
        self._word_marks = _word_marks(config)
        self._memory = _WordCache(
            remembered_words, max(self._tokenizer.get_vocab().values())
        )

    @property
    def wordwise(self) -> bool:
        """Whether texts are split into words so that cached words can skip encoding."""
        return self._word_marks is not None

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of token ids and per-text offsets. Nulls are treated as empty."""
        data, text_offsets = _flatten_rows(texts.fill_null(""), np.uint8)
        split_offsets = self._cuts(texts, data, text_offsets)
        words = pc.dictionary_encode(to_binary_array(data, split_offsets))
        ids, word_offsets = _flatten_rows(
            self._ids_of(words.dictionary).take(words.indices), ID_DTYPE
        )
        id_offsets = word_offsets[split_offsets.searchsorted(text_offsets)]
        return np.insert(ids, id_offsets[1:], self._end_id), id_offsets + np.arange(
            len(id_offsets)
        )

    def _cuts(
        self, texts: pa.Array, data: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.wordwise:
            candidates = np.flatnonzero(
                (data[2:] < 128) & ((data[2:] | 32) - ord("a") >= 26)
            )
            is_boundary[candidates + 2] = _LETTER_END_TABLE.take(
                data[candidates].astype(np.intp) << 8 | data[1:][candidates]
            )
            is_boundary[1:-1] |= (
                (data[1:] == ord(" "))
                & (data[:-1] > ord(" "))
                & (data[:-1] <= ord("~"))
            )
            for token in self._added:
                for row in pc.indices_nonzero(
                    pc.match_substring_regex(texts, rf"\Q{token}\E")
                ):
                    is_boundary[offsets[row.as_py()] : offsets[row.as_py() + 1]] = False
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _ids_of(self, words: pa.Array) -> pa.Array:
        keys = _spellings(words)
        is_hit, cached_ids = self._memory.recall(keys)
        misses = np.flatnonzero(~is_hit)
        texts = words.take(misses).cast(pa.large_string())
        is_plain = (
            np.asarray(pc.match_substring_regex(texts, _PLAIN_WORD_PATTERN))
            & self.wordwise
        )
        plain_words = to_strings(texts.filter(is_plain))
        other_texts = to_strings(texts.filter(~is_plain))
        encoded = pa.concat_arrays(
            [self._encode_together(plain_words), self._encode_singly(other_texts)]
        )
        misses = np.concatenate([misses[is_plain], misses[~is_plain]])
        self._memory.keep(keys[misses], encoded)
        indices = np.arange(len(words))
        indices[misses] = len(words) + np.arange(len(misses))
        return pa.concat_arrays([cached_ids, encoded]).take(indices)

    def _encode_singly(self, texts: list[str]) -> pa.Array:
        encode = partial(self._tokenizer.encode_batch_fast, add_special_tokens=False)
        encodings = chain.from_iterable(map(encode, batched(texts, 64)))
        return pa.array(
            [array("I", enc.ids).tobytes() for enc in encodings], pa.large_binary()
        )

    def _encode_together(self, words: list[str]) -> pa.Array:
        """Encode plain words concatenated, which halves the cost, then split the ids by word."""
        encoded_batches = self._encode_singly(list(map("".join, batched(words, 128))))
        if not words:
            return encoded_batches
        ids, (is_word_start, is_word_end) = (
            _flatten_rows(encoded_batches, ID_DTYPE)[0],
            self._word_marks,
        )
        is_boundary = np.append(is_word_start[ids], True) | np.append(
            True, is_word_end[ids]
        )
        return to_binary_array(ids, np.flatnonzero(is_boundary))


class _WordCache:
    """A fixed-size, direct-mapped cache in which a collision evicts the existing word.

    Each slot stores the word's exact bytes, its token count and its token ids.
    """

    def __init__(self, slots: int, max_token_id: int) -> None:
        entry_dtype = [
            ("spelling", ID_DTYPE, _CACHE_KEY_CELLS),
            ("count", np.uint16),
            ("ids", np.min_scalar_type(max_token_id), _MAX_CACHED_IDS),
        ]
        self._table = np.zeros(slots, entry_dtype)

    def recall(self, keys: np.ndarray) -> tuple[np.ndarray, pa.Array]:
        """Return a cache hit mask and the token ids stored in each key's slot."""
        entries = self._table.take(self._slots(keys))
        ids = entries["ids"][np.arange(_MAX_CACHED_IDS) < entries["count"][:, None]]
        cached_ids = to_binary_array(
            ids.astype(ID_DTYPE), sizes_to_bounds(entries["count"])
        )
        return (entries["spelling"] == keys).all(axis=1), cached_ids

    def keep(self, keys: np.ndarray, encoded: pa.Array) -> None:
        """Cache the words whose bytes and token ids fit in a slot."""
        ids, counts = _pad_rows(encoded, ID_DTYPE, _MAX_CACHED_IDS)
        is_cacheable = (counts <= _MAX_CACHED_IDS) & (
            keys.view(np.uint8)[:, -1] < _CACHE_KEY_BYTES
        )
        entries = np.empty(np.count_nonzero(is_cacheable), self._table.dtype)
        for name, values in ("spelling", keys), ("count", counts), ("ids", ids):
            entries[name] = values[is_cacheable]
        self._table.put(self._slots(keys[is_cacheable]), entries)

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        hashes = reduce(lambda acc, part: mix64(acc ^ part), keys.view(np.uint64).T, 0)
        return (hashes % len(self._table)).astype(np.intp)


def _spellings(words: pa.Array) -> np.ndarray:
    """Build fixed-width cache keys. The last byte holds the word's length, capped at the width."""
    keys, lengths = _pad_rows(words, np.uint8, _CACHE_KEY_BYTES)
    keys[:, -1] = np.minimum(lengths, _CACHE_KEY_BYTES)
    return keys.view(ID_DTYPE)


def _word_marks(config: dict) -> tuple[np.ndarray, np.ndarray] | None:
    """Return word-start and word-end masks by id, or None if per-word encoding is unsupported."""
    stages = (config["normalizer"], "normalizers"), (
        config["pre_tokenizer"],
        "pretokenizers",
    )
    steps = [
        step
        for stage, steps_key in stages
        if stage
        for step in stage.get(steps_key, [stage])
    ]
    model = config["model"]
    if (
        model["type"] != "BPE"
        or (steps, model["end_of_word_suffix"] or "") not in _WORDWISE_PIPELINES
    ):
        return None
    is_word_start, is_word_end = np.zeros((2, max(model["vocab"].values()) + 1), bool)
    for token, token_id in model["vocab"].items():
        is_word_start[token_id], is_word_end[token_id] = token.startswith(
            _SPACE_SYMBOL
        ), token.endswith(_WORD_END)
    return is_word_start, is_word_end


def _pad_rows(
    rows: pa.Array, dtype: np.dtype, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows truncated or zero-padded to ``width`` values, and their original lengths."""
    values, offsets = _flatten_rows(rows, dtype)
    lengths = np.diff(offsets)
    windows = sliding_window_view(np.append(values, np.zeros(width, dtype)), width)
    masks = np.tri(width + 1, width, -1, dtype)
    return windows[offsets[:-1]] * masks.take(lengths, axis=0, mode="clip"), lengths


def _flatten_rows(rows: pa.Array, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat values and row offsets of a binary or string array that has no nulls."""
    rows = rows.cast(pa.large_binary())
    _, offset_buffer, data_buffer = rows.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        rows.offset : rows.offset + len(rows) + 1
    ]
    values = np.frombuffer(data_buffer, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize
