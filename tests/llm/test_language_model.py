"""Test Bloom filter guarantees and compare language model scores with exact-count references."""

from __future__ import annotations

import re
import zlib
from collections import Counter
from math import log10

import numpy as np
import pytest

from airshed.llm import bloom, language_model, queries
from airshed.llm.language_model import JelinekMercerSmoothing
from tests.llm.corpus import (
    make_edge_case_rows,
    make_documents_df,
    sort_by_first_column,
    generate_text,
)

END_TOKEN = " "


def tokens(text):
    return [
        word.encode().lower() for word in re.findall(r"[^\x20\x09-\x0d]+", text or "")
    ] + [END_TOKEN]


def reference_laplace_score(text, counts):
    denominator = counts.total() + len(counts) + 1
    words = tokens(text)
    num_known = sum(counts[word] > 0 for word in words)
    return (
        len(words),
        num_known,
        pytest.approx(sum(log10((counts[w] + 1) / denominator) for w in words)),
    )


def reference_interpolated_score(text, train_texts, smoothing):
    """Compute the expected score from quantised counts, using a dictionary to avoid false positives."""
    ngram_counts = Counter(
        tuple(sequence[end - length : end])
        for sequence in ([END_TOKEN, *tokens(text)] for text in train_texts)
        for end in range(2, len(sequence) + 1)
        for length in range(1, min(end, smoothing.order) + 1)
    )
    unigram_counts = [count for ngram, count in ngram_counts.items() if len(ngram) == 1]

    def count(ngram):
        if len(ngram) == 1 or not ngram_counts[ngram]:
            return ngram_counts[ngram]
        return min(
            0.75 * 2 ** ngram_counts[ngram].bit_length() - 0.5,
            count(ngram[1:]),
            count(ngram[:-1]),
        )

    sequence, score = (END_TOKEN, *tokens(text)), 0
    for end in range(2, len(sequence) + 1):
        probability = (count(sequence[end - 1 : end]) + 1) / (
            sum(unigram_counts) + len(unigram_counts) + 1
        )
        for ngram in (
            sequence[end - length : end]
            for length in range(2, min(end, smoothing.order) + 1)
        ):
            if context_count := count(ngram[:-1]):
                weight = (
                    smoothing.max_weight
                    * context_count
                    / (context_count + smoothing.half_weight_count)
                )
                probability += weight * (count(ngram) / context_count - probability)
        score += log10(probability)
    return score


def test_bloom_filter_never_undercounts_and_rarely_overcounts():
    rng = np.random.default_rng(0)
    keys, absent_keys = rng.integers(2**64, size=(2, 50_000), dtype=np.uint64)
    counts = rng.zipf(1.8, len(keys))
    shard_ids = bloom.get_shard_ids(keys, 3)
    shards = [
        bloom.build_shard(keys[shard_ids == n], counts[shard_ids == n])
        for n in range(3)
    ]
    bloom_filter = bloom.LogFrequencyFilter(
        np.concatenate(shards), np.cumsum([0, *map(len, shards)])
    )
    level_errors = bloom_filter.levels(keys) - [
        int(count).bit_length() for count in counts
    ]
    assert level_errors.min() == 0
    assert np.mean(level_errors > 0) < 0.015
    assert np.mean(bloom_filter.counts(absent_keys) > 0) < 0.015
    assert len(bloom_filter.data) < 3 * len(keys)


def test_shard_lookup_with_truncated_keys_matches_full_filter():
    keys = np.random.default_rng(1).integers(2**64, size=20_000, dtype=np.uint64)
    keys_by_shard = [keys[bloom.get_shard_ids(keys, 4) == n] for n in range(4)]
    inserted_keys = [
        bloom.truncate_keys(shard_keys[::2]) for shard_keys in keys_by_shard
    ]
    shards = [
        bloom.build_shard(shard_keys, 1 + np.arange(len(shard_keys)))
        for shard_keys in inserted_keys
    ]
    full_filter = bloom.LogFrequencyFilter(
        np.concatenate(shards), np.cumsum([0, *map(len, shards)])
    )
    for shard_keys, shard in zip(keys_by_shard, shards):
        shard_filter = bloom.LogFrequencyFilter(shard, np.array([0, len(shard)]))
        assert full_filter.levels(shard_keys)[::2].min() > 0
        assert np.array_equal(
            shard_filter.levels(bloom.truncate_keys(shard_keys)),
            full_filter.levels(shard_keys),
        )


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_reference_with_and_without_broadcast(spark, order):
    rows = make_edge_case_rows([generate_text(seed, 200) for seed in range(2, 12)])
    train_rows = rows[::2]
    smoothing = JelinekMercerSmoothing(order)
    model = language_model.train(
        make_documents_df(spark, train_rows), smoothing, shard_text_bytes=20_000
    )
    assert model.shard_count > 5
    scores = sort_by_first_column(model.score(make_documents_df(spark, rows)).collect())
    assert (
        sort_by_first_column(
            model.score(make_documents_df(spark, rows), max_broadcast_bytes=0).collect()
        )
        == scores
    )

    train_texts = [text for _, text in train_rows]
    counts = Counter(token for text in train_texts for token in tokens(text))
    assert (model.tokens, model.vocabulary) == (counts.total(), len(counts))
    assert [row[:4] for row in scores] == [
        (n, *reference_laplace_score(t, counts)) for n, t in sort_by_first_column(rows)
    ]
    for row, (_, text) in list(zip(scores, sort_by_first_column(rows)))[11:16]:
        expected = reference_interpolated_score(text, train_texts, smoothing)
        assert expected - 1e-6 <= row[4] <= expected * 0.99


def test_word_order_affects_ngram_score_but_not_base_score(spark):
    sentence = "the quick brown fox jumps over a lazy dog"
    model = language_model.train(make_documents_df(spark, enumerate([sentence] * 100)))
    reversed_text = " ".join(reversed(sentence.split()))
    original, reordered = sorted(
        model.score(
            make_documents_df(spark, enumerate([sentence, reversed_text]))
        ).collect()
    )
    assert original.base_score == pytest.approx(reordered.base_score)
    assert reordered.score < reordered.base_score < original.score < 0


@pytest.mark.parametrize("limit", [-1, 1 << 20])
def test_empty_training_set_yields_no_known_tokens_and_zero_scores(spark, limit):
    model = language_model.train(make_documents_df(spark, []))
    assert model.score(make_documents_df(spark, [(1, "a b")]), limit).collect() == [
        (1, 3, 0, 0, 0)
    ]


def test_query_excludes_held_out_documents_from_training(spark, small_dir):
    docs = queries.read_table(spark, small_dir, "documents")
    texts = dict(docs.select("doc_id", "text").collect())
    held_out = {doc_id: zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in texts}
    counts = Counter(
        token
        for doc_id in texts
        if not held_out[doc_id]
        for token in tokens(texts[doc_id])
    )
    rows = queries.language_model_scores(spark, small_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        assert (row.held_out, row.train_tokens) == (
            held_out[row.doc_id],
            counts.total(),
        )
        assert (row.n_tokens, row.n_known, row.base_score) == reference_laplace_score(
            texts[row.doc_id], counts
        )
