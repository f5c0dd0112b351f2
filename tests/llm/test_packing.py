"""Tests for Karmarkar-Karp partitioning against a reference, and for lossless sequence packing."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from airshed.llm import packing, queries
from airshed.llm.differencing import balanced_partition, pack_into_windows
from airshed.llm.encoding import resolve_vocabulary_path
from tests.llm.corpus import (
    make_edge_case_rows,
    make_documents_df,
    sort_by_first_column,
    generate_text,
)

CHUNK_SCHEMA = "doc_id bigint, start bigint, length bigint"


@pytest.fixture(scope="module")
def tokenizer_path():
    return resolve_vocabulary_path(queries.TRAINING_TOKENIZER_FILE)


def expected_chunks(rows, tokenizer_path, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [1], "<u4"
        )
        for start in range(0, len(ids), capacity):
            chunk = ids[start : start + capacity]
            yield doc_id, start, len(chunk), len(ids), chunk.tobytes()


def group_and_validate_sequences(chunks, capacity):
    """Group chunks by sequence in offset order, asserting they are contiguous and within capacity."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == sum(
            previous.length for previous in sequences[chunk.sequence_id]
        )
        assert 0 < chunk.length <= capacity - chunk.offset
        sequences[chunk.sequence_id].append(chunk)
    return sequences


@pytest.mark.parametrize("parts", [1, 2, 3, 7, 50])
def test_balanced_partition_matches_reference_karmarkar_karp(parts):
    lengths = random.Random(parts).sample(range(1, 10**9), 40)
    partials = [[0] * (parts - 1) + [length] for length in lengths]
    while len(partials) > 1:
        partials.sort(key=lambda sums: sums[-1] - sums[0])
        partials.append(sorted(map(sum, zip(partials.pop(), reversed(partials.pop())))))
    sums = np.bincount(balanced_partition(lengths, parts), lengths, parts)
    assert sorted(sums) == partials[0]


def test_window_count_increases_only_when_capacity_is_exceeded():
    lengths = np.array([8, 7, 6, 5, 4])
    assert sorted(np.bincount(pack_into_windows(lengths, 16), lengths)) == [14, 16]
    assert sorted(np.bincount(pack_into_windows(lengths, 15), lengths)) == [8, 11, 11]
    with pytest.raises(ValueError, match="does not fit"):
        pack_into_windows(lengths, 7)


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(1, 32), max_size=80))
def test_window_sizes_and_count_are_bounded(lengths):
    window_sizes = np.bincount(
        pack_into_windows(np.array(lengths, np.int64), 32), lengths
    )
    assert all(0 < size <= 32 for size in window_sizes)
    assert len(window_sizes) <= 2 * sum(lengths) / 32 + 2


@pytest.mark.parametrize("by_words", [True, False])
def test_every_token_is_packed_exactly_once(spark, tokenizer_path, by_words):
    rows = make_edge_case_rows(
        ["a " * 127, "a " * 128, *[generate_text(n, n) for n in range(90)]]
    )
    chunks_df = packing.tokenize_and_split(
        make_documents_df(spark, rows), tokenizer_path, 1, 128, by_words
    )
    packed_df = packing.pack_pieces(chunks_df, capacity=128, pool_pieces=200)
    actual = packed_df.collect()
    expected = expected_chunks(rows, tokenizer_path, 128)
    assert sort_by_first_column(row[:5] for row in actual) == sort_by_first_column(
        expected
    )

    chunks_by_sequence = group_and_validate_sequences(actual, 128)
    sequences = packing.build_sequences(packed_df, pad_id=7, capacity=128).collect()
    assert len(sequences) == len(chunks_by_sequence)
    for sequence_id, ids, length, offsets in sequences:
        padding = 0 if length.bit_count() == 1 else 128 - length
        assert (
            ids
            == b"".join(chunk.ids for chunk in chunks_by_sequence[sequence_id])
            + b"\7\0\0\0" * padding
        )
        assert offsets == [chunk.offset for chunk in chunks_by_sequence[sequence_id]]


def test_power_of_two_length_is_not_padded(spark):
    rows = [(0, 0, 4, bytes(16)), (1, 0, 5, bytes(20))]
    packed_df = spark.createDataFrame(
        rows, "sequence_id long, offset long, length long, ids binary"
    )
    assert [
        len(row.ids) for row in sorted(packing.build_sequences(packed_df).collect())
    ] == [16, 8192]


def test_packing_is_independent_of_row_order(spark):
    rows = [(n, 0, 1 + n * 37 % 2048) for n in range(600)]
    forward_df, reversed_df = (
        spark.createDataFrame(ordered_rows, CHUNK_SCHEMA)
        for ordered_rows in (rows, rows[::-1])
    )
    packed_dfs = (
        packing.pack_pieces(chunks_df, pool_pieces=100)
        for chunks_df in (forward_df, reversed_df.repartition(5))
    )
    assert len({frozenset(packed_df.collect()) for packed_df in packed_dfs}) == 1


def test_skewed_doc_id_is_distributed_across_pools(spark):
    skewed_df = spark.createDataFrame([(7, 0, 1)] * 2000, CHUNK_SCHEMA)
    packed_rows = packing.pack_pieces(skewed_df, pool_pieces=50).collect()
    assert len(packed_rows) == 2000
    assert max(map(len, group_and_validate_sequences(packed_rows, 2048).values())) < 200


def test_packed_pieces_query_has_correct_checksums_and_low_padding(
    spark, sample_dir, tokenizer_path
):
    docs = (
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    chunks = expected_chunks(docs, tokenizer_path, 2048)
    expected = [
        (*span, zlib.crc32(ids), total_tokens) for *span, total_tokens, ids in chunks
    ]
    actual = queries.packed_pieces(spark, sample_dir).collect()
    assert sort_by_first_column(row[:5] for row in actual) == sort_by_first_column(
        expected
    )
    assert sum(row.length for row in actual) > 0.975 * 2048 * len(
        group_and_validate_sequences(actual, 2048)
    )
