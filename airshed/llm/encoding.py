"""Tokenize Arrow string arrays with a ``tokenizers`` model, encoding each distinct word once.

Tokenizers that never merge across a space, or across the end of a run of letters, produce the same
ids whether a text is encoded whole or word by word. Most words in a corpus are duplicates, so this
saves most of the work and avoids building one huge encoding for a long text.
"""

from __future__ import annotations

import os
import re
import string
from array import array
from collections.abc import Callable
from typing import TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from airshed.llm.arrays import (
    to_list_array,
    list_sizes,
    offsets,
    segment_sums,
    get_string_buffers,
)

Encoder = TypeVar("Encoder")

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
MAX_CACHE_BYTES = 24 << 20

_WORDS_PER_CALL = 128

# ASCII whitespace and control characters, plus the UTF-8 lead bytes of all other whitespace.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
)
_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_WORD_DELIMITERS = b" \n.,"

# Long runs without spaces are also split between a letter and a following digit, as in base64, and
# after a CJK ideograph that ends a line or clause.
_LONG_WORD_BYTES = 4096
_LONG_WORD_SPLIT_PATTERN = re.compile(
    rb"[A-Za-z0-9+/]{32}[A-Za-z](?=[0-9])|[\xe5-\xe9]..(?=%b)" % "\n|、|。|，".encode()
)


def resolve_vocabulary_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"pass the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(directory, name)


def make_worker_encoder_getter(
    spark: SparkSession,
    encoder_factory: Callable[[Tokenizer], Encoder],
    tokenizer: Tokenizer,
) -> Callable[[], Encoder]:
    """Return a getter for the worker-local encoder, so tasks can reuse its word cache.

    Workers keep their copy of a broadcast value between tasks, so the encoder is stored there.
    """
    broadcast = spark.sparkContext.broadcast({"tokenizer": tokenizer})
    return lambda: broadcast.value.setdefault(
        "encoder", encoder_factory(broadcast.value["tokenizer"])
    )


class TextEncoder:
    """Encodes each text whole. Works with any tokenizer."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without adding special tokens."""
        encode = self._tokenizer.encode
        ids = [encode(text, add_special_tokens=False).ids for text in texts.to_pylist()]
        return pa.array(ids, pa.list_(pa.int32()))


class CachingWordEncoder:
    """Encodes texts word by word, keeping token ids in a size-bounded cache."""

    def __init__(self, tokenizer: Tokenizer, max_bytes: int = MAX_CACHE_BYTES) -> None:
        self._tokenizer = tokenizer
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, without adding special tokens."""
        words, words_per_text = _split_into_words(texts)
        dict_encoded = words.dictionary_encode()
        ids = self._ids_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return to_list_array(
            ids.flatten(), segment_sums(list_sizes(ids), words_per_text)
        )

    def _ids_of(self, distinct_words: pa.Array) -> pa.ListArray:
        matches = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        is_cache_miss = cache_indices < 0
        new_words = distinct_words.filter(is_cache_miss)
        cache_indices[is_cache_miss] = len(self._words) + np.arange(len(new_words))
        ids = pa.concat_arrays([self._ids, self._encode_new(new_words)])
        if ids.nbytes + self._words.nbytes + new_words.nbytes <= self._max_bytes:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_indices)

    def _encode_new(self, words: pa.Array) -> pa.ListArray:
        """Encode multiple words per tokenizer call, mapping tokens back to words by offset.

        A word with a leading space can be appended to any other without changing either's tokens.
        """
        data, byte_offsets = get_string_buffers(words)
        can_append = _is_leading_space(data, byte_offsets[:-1]) & (
            np.diff(byte_offsets) > 1
        )
        can_append[::_WORDS_PER_CALL] = False
        chunks = _to_string_array(data, byte_offsets[np.append(~can_append, True)])
        word_starts = offsets(pc.utf8_length(words).to_numpy())
        ids, token_starts = array("i"), array("q")
        for chunk, chunk_start in zip(
            chunks.to_pylist(), word_starts[:-1][~can_append].tolist()
        ):
            encoding = self._tokenizer.encode(chunk, add_special_tokens=False)
            ids.extend(encoding.ids)
            token_starts.extend([chunk_start + start for start, _ in encoding.offsets])
        return to_list_array(
            np.array(ids, np.int32), np.diff(np.searchsorted(token_starts, word_starts))
        )


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Losslessly split texts before a word's leading space and after a word-final letter."""
    data, text_offsets = get_string_buffers(texts)
    positions = 1 + np.flatnonzero(
        np.logical_or.reduce([data[1:] == delim for delim in _WORD_DELIMITERS])
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    starts_word = _is_leading_space(data, positions) & ~is_boundary[positions + 1]
    is_boundary[positions[starts_word | _IS_LETTER[data[positions - 1]]]] = True
    boundaries = np.flatnonzero(is_boundary)
    if len(long_words := np.flatnonzero(np.diff(boundaries) > _LONG_WORD_BYTES)):
        for start, end in zip(boundaries[long_words], boundaries[long_words + 1]):
            is_boundary[
                [
                    match.end()
                    for match in _LONG_WORD_SPLIT_PATTERN.finditer(data, start, end)
                ]
            ] = True
        boundaries = np.flatnonzero(is_boundary)
    return _to_string_array(data, boundaries), np.diff(
        np.searchsorted(boundaries, text_offsets)
    )


def _is_leading_space(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    return (data[positions] == ord(" ")) & ~_IS_WHITESPACE_LEAD_BYTE[
        data.take(positions + 1, mode="clip")
    ]


def _to_string_array(data: np.ndarray, byte_offsets: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(
        len(byte_offsets) - 1, pa.py_buffer(byte_offsets), pa.py_buffer(data)
    )
