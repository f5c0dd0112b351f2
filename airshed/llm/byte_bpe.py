"""Byte-level BPE: encode text to token ids and character offsets, and decode to bytes and text.

The ``tokenizers`` library merges characters, not bytes, so each byte is mapped to one printable
character (Radford et al., "Language models are unsupervised multitask learners", 2019). Every step
is a map over Arrow batches, and only the vocabulary is broadcast.
"""

from __future__ import annotations

import base64
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from airshed.llm.arrays import (
    CHUNK_BYTES,
    to_binary_array,
    to_list_array,
    bounded_slices,
    flatten_lists,
    list_sizes,
    offsets,
    get_string_buffers,
    split_text_batches,
)
from airshed.llm.encoding import CachingWordEncoder, make_worker_encoder_getter
from airshed.llm.frames import Batches, sanitize_text

# Pre-tokenization pattern: contractions, runs of letters, digits or symbols, and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_ENCODED_SCHEMA = "doc_id bigint, ids array<int>, starts array<int>, ends array<int>"


def build_byte_alphabet() -> str:
    """Map each byte to its Latin-1 character if visible, else to the next unused from U+0100."""
    fallback_chars = map(chr, range(0x100, 0x200))
    latin1_chars = map(chr, range(0x100))
    return "".join(
        char if char.isprintable() and char != " " else next(fallback_chars)
        for char in latin1_chars
    )


class BytePairCodec:
    """A byte-level BPE encoder and decoder that uses each token's merge rank as its id.

    There are no special tokens: a string such as ``<|endoftext|>`` is ordinary text. Each input row
    produces one output row, including duplicates and rows with a null ``doc_id``. Null texts and
    null id lists are treated as empty.
    """

    def __init__(self, ranks: Mapping[bytes, int]) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        alphabet = build_byte_alphabet()
        vocabulary = {
            token.decode("latin-1").translate(alphabet): rank
            for token, rank in ranks.items()
        }
        merges = [
            (token[:split_index], token[split_index:])
            for token in sorted(vocabulary, key=vocabulary.get)
            for split_index in range(1, len(token))
            if token[:split_index] in vocabulary and token[split_index:] in vocabulary
        ]
        self.tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
        self.tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        self._token_bytes = _token_bytes(self.tokenizer)

    @classmethod
    def from_rank_file(cls, path: str) -> BytePairCodec:
        """Load a codec from a file with one base64-encoded token and its rank per line."""
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls({base64.b64decode(token): int(rank) for token, rank in entries})

    def encode(self, docs_df: DataFrame) -> DataFrame:
        """Tokenize text into ``doc_id``, ``ids`` and code point offsets ``starts`` and ``ends``.

        End offsets are exclusive. If a character is split across tokens, each span includes it.
        """
        return self._encoded(docs_df, decode=False)

    def round_trip(self, docs_df: DataFrame) -> DataFrame:
        """Return the output of :meth:`encode` plus ``decoded``, the ids decoded back to bytes."""
        return self._encoded(docs_df, decode=True)

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode ``ids``, returning ``doc_id``, the raw bytes as ``decoded``, and ``text``.

        Token bytes are concatenated before UTF-8 decoding, so characters split across tokens are
        restored. Truncated characters become U+FFFD in ``text``. Null and unknown ids also decode
        to U+FFFD.
        """
        token_bytes = self._token_bytes

        def decode_batches(batches: Batches) -> Batches:
            for batch in batches:
                for row_slice in bounded_slices(list_sizes(batch["ids"]), CHUNK_BYTES):
                    decoded = _decode(batch["ids"][row_slice], token_bytes)
                    yield pa.record_batch(
                        {"doc_id": batch["doc_id"][row_slice], "decoded": decoded}
                    )

        ids = coalesce("ids", array()).cast("array<bigint>").alias("ids")
        ids_df = encoded_df.select(col("doc_id").cast("bigint"), ids)
        decoded_df = ids_df.mapInArrow(decode_batches, "doc_id bigint, decoded binary")
        return decoded_df.select("*", sanitize_text(col("decoded").cast("string")))

    def _encoded(self, docs_df: DataFrame, decode: bool) -> DataFrame:
        get_encoder = make_worker_encoder_getter(
            docs_df.sparkSession, CachingWordEncoder, self.tokenizer
        )
        token_bytes = self._token_bytes

        def encode_batches(batches: Batches) -> Batches:
            token_lengths = np.diff(get_string_buffers(token_bytes)[1])
            for chunk in split_text_batches(batches):
                ids = get_encoder().encode(chunk["text"])
                starts, ends = _compute_character_offsets(
                    chunk["text"], ids, token_lengths
                )
                columns = {
                    "doc_id": chunk["doc_id"],
                    "ids": ids,
                    "starts": starts,
                    "ends": ends,
                }
                if decode:
                    columns["decoded"] = _decode(ids, token_bytes)
                yield pa.record_batch(columns)

        texts_df = docs_df.select(col("doc_id").cast("bigint"), sanitize_text())
        return texts_df.mapInArrow(
            encode_batches,
            f"{_ENCODED_SCHEMA}, decoded binary" if decode else _ENCODED_SCHEMA,
        )


def _token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Build an id-to-bytes table by inverting the byte alphabet, plus an entry for unknown ids."""
    char_to_byte = {ord(char): byte for byte, char in enumerate(build_byte_alphabet())}
    vocabulary = tokenizer.get_vocab()
    token_bytes = ["\N{REPLACEMENT CHARACTER}".encode()] * (
        max(vocabulary.values()) + 2
    )
    for token, token_id in vocabulary.items():
        token_bytes[token_id] = token.translate(char_to_byte).encode("latin-1")
    return pa.array(token_bytes, pa.binary())


def _decode(ids: pa.ListArray, token_bytes: pa.Array) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    unknown_id = len(token_bytes) - 1
    tokens = token_bytes.take(
        np.where((flat_ids >= 0) & (flat_ids < unknown_id), flat_ids, unknown_id)
    )
    data, token_offsets = get_string_buffers(tokens)
    return to_binary_array(data, token_offsets[offsets(list_sizes(ids))])


def _compute_character_offsets(
    texts: pa.Array, ids: pa.ListArray, token_lengths: np.ndarray
) -> tuple[pa.ListArray, pa.ListArray]:
    data, text_offsets = get_string_buffers(texts)
    cumulative_chars = offsets(data & 0xC0 != 0x80).astype(np.int32)
    token_offsets = offsets(token_lengths[flatten_lists(ids)])
    token_counts = list_sizes(ids)
    doc_starts = np.repeat(cumulative_chars[text_offsets[:-1]], token_counts)
    starts = cumulative_chars[token_offsets[:-1] + 1] - 1 - doc_starts
    ends = cumulative_chars[token_offsets[1:]] - doc_starts
    return to_list_array(starts, token_counts), to_list_array(ends, token_counts)
