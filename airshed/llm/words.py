"""Tokenize and dictionary-encode Arrow text arrays so Python handles each distinct word once."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from airshed.llm.arrays import list_sizes, offsets, concat_ranges, segment_sums

_SYMBOL_RUN_PATTERN = r"[^\pL\pM\pN]+"


class TokenizedTexts(NamedTuple):
    """Flattened, dictionary-encoded tokens: ``positions`` indexes the ``distinct`` vocabulary.

    ``sizes`` holds the token count of each text.
    """

    distinct: pa.Array
    positions: np.ndarray
    sizes: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return the hash of each token, in input order."""
        return hash_strings(self.distinct)[self.positions]


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return unsigned 64-bit hashes that are stable across machines."""
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace, dropping empty tokens."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_nonempty = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    sizes = segment_sums(is_nonempty, list_sizes(token_lists))
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy()[is_nonempty], sizes
    )


def split_terms(texts: pa.Array) -> TokenizedTexts:
    """Like :func:`split_words`, but treat each run of punctuation or symbols as its own token."""
    words = split_words(texts)
    parts = split_words(
        pc.replace_substring_regex(words.distinct, _SYMBOL_RUN_PATTERN, r" \0 ")
    )
    sizes = parts.sizes[words.positions]
    positions = parts.positions[
        concat_ranges(offsets(parts.sizes)[words.positions], sizes)
    ]
    return TokenizedTexts(parts.distinct, positions, segment_sums(sizes, words.sizes))
