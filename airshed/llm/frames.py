"""DataFrame utilities shared across operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    coalesce,
    col,
    crc32,
    equal_null,
    greatest,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    xxhash64,
)

from airshed.llm.arrays import to_list_array, text_slices
from airshed.operators.joins import lookup_join
from airshed.sources.scratch import materialize

Batches = Iterator[pa.RecordBatch]

_CELLS_PER_CHUNK = 4096
_COUNT_CHUNK_SCHEMA = "strip bigint, cells array<bigint>"


def sanitize_text(column: str | Column = "text") -> Column:
    """Return a ``text`` column, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit("")).alias("text")


def held_out(folds: int, fold: int) -> Column:
    """Return whether a document is in the test fold, by CRC-32 of ``doc_id`` as a decimal string.

    Documents with a null id are never held out.
    """
    return equal_null(crc32(col("doc_id").cast("string")) % folds, lit(fold))


def hash_bucket(num_buckets: int | Column, *columns: str | Column) -> Column:
    """Hash ``columns`` into ``[0, num_buckets)``. Deterministic, so it is safe for task retries."""
    return pmod(xxhash64(*columns), lit(num_buckets))


def deduplicate_by_key(df: DataFrame, key: str, *order_by: str | Column) -> DataFrame:
    """Keep the first row per non-null key. Each task deduplicates locally before the shuffle."""
    rank_col = "rank" + "_" * max(map(len, df.columns))
    ranked_df = df.filter(col(key).isNotNull()).withColumn(
        rank_col, row_number().over(Window.partitionBy(key).orderBy(*order_by))
    )
    return ranked_df.filter(col(rank_col) == 1).drop(rank_col)


def with_split_counts(df: DataFrame, key: str, **size_ratios: Column) -> DataFrame:
    """Add columns with the number of splits each row's group needs to stay within a size limit.

    Each of ``size_ratios`` is an aggregate: the group size divided by the maximum split size.
    Only skewed keys are joined back, so ``df`` is not shuffled as long as there are few of them.
    """
    counts = [
        greatest(ceil(ratio), lit(1)).alias(name) for name, ratio in size_ratios.items()
    ]
    skewed_keys = (
        df.groupBy(key).agg(*counts).filter(greatest(lit(1), *size_ratios) > 1)
    )
    return lookup_join(df, materialize(skewed_keys), key, "left").fillna(
        1, list(size_ratios)
    )


def apply_text_scorer(
    scorer: Callable[[pa.Array], np.ndarray], text_col: str | Column
) -> Column:
    """Apply ``scorer``, which returns one score per text, to a column in size-bounded chunks."""

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        chunk_scores = [scorer(texts[rows]) for rows in text_slices(texts)]
        return pa.array(np.concatenate([np.empty(0), *chunk_scores]))

    return score_texts(sanitize_text(text_col))


def aggregate_counts(
    df: DataFrame,
    update_fn: Callable[[pa.RecordBatch, np.ndarray], None],
    shape: tuple[int, ...],
) -> np.ndarray:
    """Build a count array of a fixed ``shape`` by calling ``update_fn(batch, counts)`` per batch.

    Each task fills its own array, and the partial counts are summed by chunk on the executors. The
    driver collects one array regardless of the task count, and integer sums are order-independent.
    """
    num_cells = int(np.prod(shape))
    num_chunks = -(-num_cells // _CELLS_PER_CHUNK)

    def init_counts() -> np.ndarray:
        return np.zeros((num_chunks, _CELLS_PER_CHUNK), np.int64)

    def encode_nonzero_chunks(counts: np.ndarray) -> pa.RecordBatch:
        chunk_ids = np.flatnonzero(counts.any(axis=1))
        chunks = to_list_array(
            counts[chunk_ids].ravel(), np.full(len(chunk_ids), _CELLS_PER_CHUNK)
        )
        return pa.record_batch({"strip": chunk_ids, "cells": chunks})

    def sum_chunks(batches: Batches) -> np.ndarray:
        counts = init_counts()
        for batch in batches:
            for chunk_id, values in zip(batch["strip"].to_pylist(), batch["cells"]):
                counts[chunk_id] += values.values.to_numpy()
        return counts

    def count_partition(batches: Batches) -> Batches:
        counts = init_counts()
        for batch in batches:
            update_fn(batch, counts.ravel()[:num_cells].reshape(shape))
        yield encode_nonzero_chunks(counts)

    def merge_counts(batches: Batches) -> Batches:
        yield encode_nonzero_chunks(sum_chunks(batches))

    totals = (
        df.mapInArrow(count_partition, _COUNT_CHUNK_SCHEMA)
        .repartition("strip")
        .mapInArrow(merge_counts, _COUNT_CHUNK_SCHEMA)
    )
    return sum_chunks(totals.toArrow().to_batches()).ravel()[:num_cells].reshape(shape)
