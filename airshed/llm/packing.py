"""Pack tokenized documents into fixed-length training sequences with little padding.

A document is split only if it exceeds the sequence length. Pieces are hash-partitioned into pools
of a few thousand, and each pool is bin-packed by Karmarkar-Karp differencing. Token ids are thus
shuffled once, no task holds more than one pool, and the result is independent of the input layout.

Token ids are stored as little-endian unsigned 32-bit integers in a binary column, which a data
loader can read with ``numpy.frombuffer(ids, "<u4")``.
"""

from __future__ import annotations

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    count,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
)
from tokenizers import Tokenizer

from airshed.llm.arrays import (
    to_binary_array,
    flatten_lists,
    list_sizes,
    offsets,
    segment_ids,
    concat_ranges,
    split_text_batches,
)
from airshed.llm.differencing import pack_into_windows
from airshed.llm.encoding import (
    TextEncoder,
    CachingWordEncoder,
    make_worker_encoder_getter,
)
from airshed.llm.frames import Batches, hash_bucket, sanitize_text, with_split_counts
from airshed.schemas import BIGINT, build_schema
from airshed.sources.scratch import materialize

SEQUENCE_LENGTH = 2048
PIECES_PER_POOL = 4096
TOKEN_ID_DTYPE = np.dtype("<u4")

_TEXT_BATCH_BYTES = 4 << 20
_TOKENS_PER_POOL = 1 << 24
_PIECES_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = SEQUENCE_LENGTH,
    use_word_cache: bool = True,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id`` and split into pieces of up to ``capacity`` tokens.

    Returns ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens`` and
    ``ids``. Null or empty text yields only the EOS token. Duplicate rows and null ids are kept.
    Disable ``use_word_cache`` for tokenizers that merge across words or add a prefix.
    """
    encoder_cls = CachingWordEncoder if use_word_cache else TextEncoder
    get_encoder = make_worker_encoder_getter(
        docs.sparkSession, encoder_cls, Tokenizer.from_file(tokenizer_path)
    )

    def tokenize_partition(batches: Batches) -> Batches:
        for chunk in split_text_batches(batches, _TEXT_BATCH_BYTES):
            yield _build_piece_batch(
                chunk["doc_id"], get_encoder().encode(chunk["text"]), eos_id, capacity
            )

    return docs.select(col("doc_id").cast("bigint"), sanitize_text()).mapInArrow(
        tokenize_partition, _PIECES_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    pool_pieces: int = PIECES_PER_POOL,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and ``offset``, packing contiguously from offset 0.

    ``pieces`` must have ``doc_id``, ``start`` and ``length``. Other columns are passed through,
    but existing ``sequence_id`` and ``offset`` columns are replaced. Sequence ids are unique but
    not consecutive. Pieces of equal length are packed in id order.
    """
    pieces = pieces.drop("sequence_id", "offset")
    with_row_ids = pieces.select(struct("*"), monotonically_increasing_id()).toDF(
        "piece", "row"
    )
    materialized = materialize(with_row_ids)
    pool_count = max(1, ceil(materialized.count() / pool_pieces))
    bucketed = materialized.withColumn(
        "pool", hash_bucket(pool_count, "piece.doc_id", "piece.start")
    )
    # A pool is skewed only when many pieces share an id. Salt by row id to spread them out.
    bucketed = with_split_counts(
        bucketed, "pool", stripes=count("*") / (2 * pool_pieces)
    )
    salted_pool = col("pool") + pool_count * hash_bucket(col("stripes"), "row")

    def pack_pool(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        rows = pa.Table.from_struct_array(group["piece"])
        rows = rows.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        windows, piece_offsets = _assign_windows_and_offsets(
            rows["length"].to_numpy(), capacity
        )
        rows = rows.append_column(
            "sequence_id", pa.array(key[0].as_py() * _TOKENS_PER_POOL + windows)
        )
        return rows.append_column("offset", pa.array(piece_offsets))

    output_schema = build_schema(pieces.schema, sequence_id=BIGINT, offset=BIGINT)
    return (
        bucketed.select(salted_pool.alias("pool"), "piece")
        .groupBy("pool")
        .applyInArrow(pack_pool, output_schema)
    )


def build_sequences(
    packed_pieces: DataFrame, pad_id: int = 0, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Concatenate packed pieces into ``sequence_id``, ``ids``, ``length`` and piece ``offsets``.

    ``ids`` is padded to ``capacity`` unless ``length`` is a power of two, in which case the
    sequence can go into a batch with a shorter sequence length without padding.
    """
    sorted_parts = sort_array(collect_list(struct("offset", "ids")))
    sequences = packed_pieces.groupBy("sequence_id").agg(
        sorted_parts.alias("parts"), F.sum("length").alias("n")
    )
    ids = aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x))
    length = col("n")
    padded_length = when(bit_count(length) == 1, length).otherwise(capacity).cast("int")
    padding = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return sequences.select(
        "sequence_id",
        rpad(ids, padded_length * TOKEN_ID_DTYPE.itemsize, padding).alias("ids"),
        length.alias("length"),
        col("parts.offset").alias("offsets"),
    )


def _build_piece_batch(
    doc_ids: pa.Array, encoded: pa.ListArray, eos_id: int, capacity: int
) -> pa.RecordBatch:
    sizes = list_sizes(encoded).astype(np.int64)
    ids = np.insert(
        flatten_lists(encoded).astype(TOKEN_ID_DTYPE), offsets(sizes)[1:], eos_id
    )
    piece_counts = sizes // capacity + 1
    doc_idx = segment_ids(piece_counts)
    starts = capacity * concat_ranges(np.zeros_like(piece_counts), piece_counts)
    doc_lengths = sizes[doc_idx] + 1
    lengths = np.minimum(doc_lengths - starts, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "start": starts,
            "length": lengths,
            "doc_tokens": doc_lengths,
            "ids": to_binary_array(ids, TOKEN_ID_DTYPE.itemsize * offsets(lengths)),
        }
    )


def _assign_windows_and_offsets(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each piece's window index and offset. A full-length piece gets its own window."""
    is_full = lengths == capacity
    windows = np.cumsum(is_full) - 1
    windows[~is_full] = is_full.sum() + pack_into_windows(lengths[~is_full], capacity)
    order = np.argsort(windows, kind="stable")
    starts = offsets(lengths[order])[:-1]
    piece_offsets = np.empty_like(starts)
    piece_offsets[order] = (
        starts - starts[np.searchsorted(windows[order], windows[order])]
    )
    return windows, piece_offsets
