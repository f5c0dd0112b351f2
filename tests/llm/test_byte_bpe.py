"""Test byte-level BPE against tiktoken, and per-word encoding against full-text encoding."""

from __future__ import annotations

import base64
import random
from hashlib import sha256
from types import SimpleNamespace

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from airshed.llm import queries
from airshed.llm.byte_bpe import SPLIT_PATTERN, BytePairCodec, build_byte_alphabet
from airshed.llm.encoding import (
    TextEncoder,
    CachingWordEncoder,
    resolve_vocabulary_path,
)
from tests.llm.corpus import (
    make_edge_case_rows,
    make_documents_df,
    sort_by_first_column,
)

FRAGMENTS = [
    *"  \n\t.,'!aZs1éΣİ́ \u0085   　\x1c\x7f“漢🙂",
    *["'re", "the", "<|endoftext|>"],
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=6
)


@pytest.fixture(scope="module")
def codec():
    return BytePairCodec.from_rank_file(
        resolve_vocabulary_path(queries.BYTE_RANKS_FILE)
    )


@pytest.fixture(scope="module")
def expected_ids():
    with open(resolve_vocabulary_path(queries.BYTE_RANKS_FILE), "rb") as rank_file:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, rank_file)
        }
    options = {"pat_str": SPLIT_PATTERN, "mergeable_ranks": ranks, "special_tokens": {}}
    return tiktoken.Encoding("plain", **options).encode_ordinary


@pytest.fixture(scope="module")
def word_tokenizer():
    return Tokenizer.from_file(resolve_vocabulary_path(queries.TRAINING_TOKENIZER_FILE))


def test_each_byte_maps_to_unique_character():
    assert sorted(build_byte_alphabet()) == sorted(pre_tokenizers.ByteLevel.alphabet())
    assert [build_byte_alphabet()[byte] for byte in b"A \n"] == ["A", "Ġ", "Ċ"]


@settings(max_examples=600, deadline=None)
@given(first=TEXTS, second=TEXTS, memory=st.sampled_from([0, 1 << 20]))
def test_per_word_encoding_matches_full_text_encoding(
    codec, expected_ids, word_tokenizer, first, second, memory
):
    byte_encoder = CachingWordEncoder(codec.tokenizer, memory)
    word_encoder = CachingWordEncoder(word_tokenizer, memory)
    for texts in (first, second, first):
        column = pa.array(["skipped", *texts])[1:]
        assert byte_encoder.encode(column).to_pylist() == [
            expected_ids(text) for text in texts
        ]
        assert word_encoder.encode(column) == TextEncoder(word_tokenizer).encode(column)


def test_long_texts_without_spaces_are_encoded_in_small_chunks(
    codec, expected_ids, word_tokenizer
):
    rng = random.Random(0)
    random_bytes = rng.randbytes(30_000)
    texts = [random_bytes.hex(), base64.b64encode(random_bytes).decode()]
    texts.append("".join(rng.choices("漢字語の。，\n", k=50_000)))
    chunk_sizes = []

    def encode_spy(text, **options):
        chunk_sizes.append(len(text))
        return codec.tokenizer.encode(text, **options)

    column = pa.array(texts)
    ids = CachingWordEncoder(SimpleNamespace(encode=encode_spy)).encode(column)
    assert ids.to_pylist() == [expected_ids(text) for text in texts]
    assert max(chunk_sizes) < 1000
    assert CachingWordEncoder(word_tokenizer).encode(column) == TextEncoder(
        word_tokenizer
    ).encode(column)


def test_ids_offsets_and_round_trip(spark, codec, expected_ids):
    rows = make_edge_case_rows()
    results = sort_by_first_column(
        codec.round_trip(make_documents_df(spark, rows)).collect()
    )
    assert [result[0] for result in results] == [
        doc_id for doc_id, _ in sort_by_first_column(rows)
    ]
    for (_, ids, starts, ends, decoded), (_, text) in zip(
        results, sort_by_first_column(rows)
    ):
        assert ids == expected_ids(text or "")
        assert list(zip(starts, ends)) == codec.tokenizer.encode(text or "").offsets
        assert decoded == (text or "").encode()
    texts = codec.decode(codec.encode(make_documents_df(spark, rows))).select(
        "doc_id", "text"
    )
    assert sort_by_first_column(texts.collect()) == sort_by_first_column(
        (doc_id, text or "") for doc_id, text in rows
    )


def test_decode_replaces_truncated_characters_and_unknown_ids(
    spark, codec, expected_ids
):
    ids = expected_ids("a🙂")
    assert len(ids) > 2
    id_lists = [ids, ids[:-1], None, [], [ids[0], None, -1, 10**12]]
    df = spark.createDataFrame(enumerate(id_lists), "doc_id bigint, ids array<bigint>")
    rows = sorted(codec.decode(df).collect())
    assert [row.text for row in rows] == ["a🙂", "a�", "", "", "a���"]
    assert rows[0].decoded.startswith(rows[1].decoded)


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec({b"a": 0})


def test_round_trip_query_hashes_ids_and_decoded_bytes(spark, small_dir, expected_ids):
    def build_expected_row(doc):
        ids = expected_ids(doc.text)
        hash_inputs = " ".join(map(str, ids)), doc.text
        return (
            doc.doc_id,
            len(ids),
            *[sha256(text.encode()).hexdigest() for text in hash_inputs],
        )

    docs = queries.read_table(spark, small_dir, "documents").collect()
    rows = queries.byte_bpe_round_trip(spark, small_dir).collect()
    assert sort_by_first_column(rows) == sort_by_first_column(
        map(build_expected_row, docs)
    )
