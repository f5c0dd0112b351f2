"""An n-gram language model backed by a log-frequency Bloom filter.

Text is ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Tokens are
identified by 64-bit hashes. Unigram counts are exact. Higher-order n-gram counts are stored in the
filter, which is built in shards of bounded size so that it scales with the corpus.

A model within ``max_broadcast_bytes`` is broadcast, so scoring needs no shuffle. A larger model
stays sharded: each block of documents looks up its distinct n-grams and gets identical counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, octet_length, zeroifnull

from airshed.llm import bloom
from airshed.llm.arrays import (
    to_list_array,
    flatten_lists,
    list_sizes,
    offsets,
    concat_ranges,
    splitmix64,
    segment_sums,
    split_text_batches,
)
from airshed.llm.frames import Batches, sanitize_text
from airshed.llm.words import split_words
from airshed.session import session_settings
from airshed.sources.scratch import materialize

MAX_BROADCAST_BYTES = 256 << 20

# Counts and lookup requests are pre-aggregated over roughly this much text before the shuffle.
_BLOCK_BYTES = 8 << 20
_END_TOKEN = np.uint64(0)

_COUNTS_SCHEMA = (
    "shard bigint, words array<bigint>, word_counts array<int>, "
    "ngrams array<int>, ngram_counts array<int>"
)
_SHARDS_SCHEMA = (
    "shard bigint, total bigint, hashes binary, counts binary, filter binary"
)
_SHARD_ARRAY_DTYPES = {"hashes": np.uint64, "counts": np.int64, "filter": np.uint8}
_BLOCKS_SCHEMA = "doc_id bigint, text string, block bigint"
_LOOKUP_REQUESTS_SCHEMA = (
    "shard bigint, words array<bigint>, ngrams array<int>, block bigint"
)
_LOOKUP_RESPONSES_SCHEMA = (
    "block bigint, shard bigint, word_counts array<bigint>, levels array<tinyint>"
)
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)

# Maps distinct keys, sorted in ascending order, to their counts.
CountLookup = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class JelinekMercerSmoothing:
    """Jelinek-Mercer interpolation from add-one smoothed unigrams up to ``order``.

    The weight of each order's relative frequency approaches ``max_weight``, and is half of that
    for a context seen ``half_weight_count`` times. The remainder goes to the next lower order.
    """

    order: int = 2
    max_weight: float = 0.3
    half_weight_count: float = 50.0

    def __post_init__(self) -> None:
        if (
            self.order < 2
            or not 0 <= self.max_weight < 1
            or self.half_weight_count <= 0
        ):
            raise ValueError(f"not a usable smoothing: {self}")


@dataclass(frozen=True)
class LanguageModel:
    """A trained model: materialized ``shards``, the training token count and vocabulary size."""

    smoothing: JelinekMercerSmoothing
    shards: DataFrame
    shard_count: int
    tokens: int
    vocabulary: int
    size_bytes: int

    def score(
        self, docs: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Score every row of ``docs``, including duplicates and rows with null ids.

        Returns ``doc_id``, ``n_tokens``, ``n_known`` (in-vocabulary tokens) and two log10
        probabilities: ``base_score`` from add-one smoothed unigrams and ``score`` from the full
        model. Null or empty text has only the end token. An untrained model returns 0 for both.
        """
        texts = docs.select(col("doc_id").cast("bigint"), sanitize_text())
        scorer = _Scorer(self.smoothing, self.tokens + self.vocabulary + 1)
        if self.size_bytes > max_broadcast_bytes:
            scores = _score_with_sharded_model(
                texts, scorer, self.shards, self.shard_count
            )
            return _materialize_in_blocks(scores)

        store = _CountStore.collect(self.shards, self.shard_count)
        broadcast_store = docs.sparkSession.sparkContext.broadcast(tuple(store))

        def score_partition(batches: Batches) -> Batches:
            local_store = _CountStore(*broadcast_store.value)
            for chunk in split_text_batches(batches):
                yield scorer.scores(
                    chunk, local_store.words.counts_of, local_store.ngrams.counts
                )

        try:
            return _materialize_in_blocks(
                texts.mapInArrow(score_partition, _SCORES_SCHEMA)
            )
        finally:
            broadcast_store.destroy()


def train(
    docs: DataFrame,
    smoothing: JelinekMercerSmoothing = JelinekMercerSmoothing(),
    shard_text_bytes: int = 4 << 20,
) -> LanguageModel:
    """Train a model on the ``text`` column, counting duplicate rows and treating null as empty.

    Uses one shard per ``shard_text_bytes`` of text for each order above 1. Counts are
    pre-aggregated per block of text, so shards stay balanced even with skewed word frequencies.
    """
    texts = docs.select(sanitize_text())
    text_bytes = docs.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
    shard_count = 1 + text_bytes * (smoothing.order - 1) // shard_text_bytes

    def count_partition_ngrams(batches: Batches) -> Batches:
        for block in split_text_batches(batches, 2 * _BLOCK_BYTES):
            yield _count_ngrams_by_shard(block["text"], smoothing.order, shard_count)

    counts = texts.mapInArrow(count_partition_ngrams, _COUNTS_SCHEMA)
    shards = _materialize_in_blocks(
        counts.groupBy("shard").applyInArrow(_build_shard, _SHARDS_SCHEMA)
    )
    sum_exprs = [
        F.sum("total"),
        *(F.sum(F.length(name)) for name in _SHARD_ARRAY_DTYPES),
    ]
    token_count, *byte_sizes = shards.agg(*map(zeroifnull, sum_exprs)).first()
    vocab_size = byte_sizes[0] // _END_TOKEN.itemsize
    return LanguageModel(
        smoothing, shards, shard_count, token_count, vocab_size, sum(byte_sizes)
    )


def _materialize_in_blocks(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with zstd, using Arrow batches that fit in memory alongside the model.

    Shuffle files are not read again once the result is written, so Spark can delete them eagerly.
    """
    settings = {
        "spark.sql.execution.arrow.maxBytesPerBatch": str(_BLOCK_BYTES),
        "spark.sql.parquet.compression.codec": "zstd",
        "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    }
    with session_settings(df.sparkSession, settings):
        return materialize(df)


class _KeyCounts(NamedTuple):
    """Distinct keys in ascending order, with their counts."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, occurrences: np.ndarray) -> _KeyCounts:
        return cls(*np.unique(occurrences, return_counts=True))

    @classmethod
    def added_up(cls, keys: np.ndarray, partial_counts: np.ndarray) -> _KeyCounts:
        order = np.argsort(keys)
        unique_keys, group_sizes = cls.of(keys[order])
        return cls(
            unique_keys,
            segment_sums(partial_counts[order].astype(np.int64), group_sizes),
        )

    def counts_of(self, keys: np.ndarray) -> np.ndarray:
        """Look up the count of each key, returning 0 for missing keys."""
        if not len(self.keys):
            return np.zeros(len(keys), self.counts.dtype)
        indices = np.searchsorted(self.keys, keys).clip(max=len(self.keys) - 1)
        return np.where(self.keys[indices] == keys, self.counts[indices], 0)


class _CountStore(NamedTuple):
    """Sorted token hashes with their counts, and the two arrays backing the n-gram filter."""

    word_hashes: np.ndarray
    word_counts: np.ndarray
    filter_data: np.ndarray
    filter_edges: np.ndarray

    @classmethod
    def of_shard(cls, shard: dict[str, bytes | None]) -> _CountStore:
        arrays = [
            np.frombuffer(shard[name] or b"", dtype)
            for name, dtype in _SHARD_ARRAY_DTYPES.items()
        ]
        return cls(*arrays, np.array([0, len(arrays[-1])]))

    @classmethod
    def collect(cls, shards: DataFrame, shard_count: int) -> _CountStore:
        """Stream shards into preallocated buffers, so the driver holds one copy of the model."""
        sizes = np.zeros((len(_SHARD_ARRAY_DTYPES), shard_count), np.int64)
        for shard, *lengths in shards.select(
            "shard", *map(F.length, _SHARD_ARRAY_DTYPES)
        ).collect():
            sizes[:, shard] = lengths
        shard_offsets = [offsets(lengths) for lengths in sizes]
        buffers = [np.empty(bounds[-1], np.uint8) for bounds in shard_offsets]
        for shard, *parts in shards.select(
            "shard", *_SHARD_ARRAY_DTYPES
        ).toLocalIterator():
            for buffer, bounds, part in zip(buffers, shard_offsets, parts):
                buffer[bounds[shard] : bounds[shard + 1]] = np.frombuffer(
                    part, np.uint8
                )
        return cls(
            *map(np.ndarray.view, buffers, _SHARD_ARRAY_DTYPES.values()),
            shard_offsets[-1],
        )

    @property
    def words(self) -> _KeyCounts:
        return _KeyCounts(self.word_hashes, self.word_counts)

    @property
    def ngrams(self) -> bloom.LogFrequencyFilter:
        return bloom.LogFrequencyFilter(self.filter_data, self.filter_edges)


class _Scorer(NamedTuple):
    smoothing: JelinekMercerSmoothing
    add_one_total: int

    def scores(
        self, docs: pa.RecordBatch, word_lookup: CountLookup, ngram_lookup: CountLookup
    ) -> pa.RecordBatch:
        def get_counts(lookup: CountLookup, keys: np.ndarray) -> np.ndarray:
            unique_keys, inverse = np.unique(keys, return_inverse=True)
            return lookup(unique_keys).astype(float)[inverse]

        smoothing = self.smoothing
        tokens, doc_lengths = _tokenize(docs["text"])
        counts = token_counts = get_counts(word_lookup, tokens)
        probs = unigram_probs = (counts + 1) / self.add_one_total
        for keys, is_complete in _iter_ngrams(tokens, doc_lengths, smoothing.order):
            context_counts = np.roll(counts, 1) * is_complete
            # An n-gram is no more frequent than its parts, which rules out most false positives.
            counts = np.minimum(context_counts, counts)
            nonzero = counts > 0
            counts[nonzero] = np.minimum(
                counts[nonzero], get_counts(ngram_lookup, keys[nonzero])
            )
            weight = (
                smoothing.max_weight
                * context_counts
                / (context_counts + smoothing.half_weight_count)
            )
            probs = (1 - weight) * probs + weight * counts / np.maximum(
                context_counts, 1
            )
        return pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_tokens": doc_lengths,
                "n_known": segment_sums(token_counts > 0, doc_lengths),
                "base_score": segment_sums(np.log10(unigram_probs), doc_lengths),
                "score": segment_sums(np.log10(probs), doc_lengths),
            }
        )


def _tokenize(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(pc.ascii_lower(texts))
    return (
        np.insert(words.hashes(), offsets(words.sizes)[1:], _END_TOKEN),
        words.sizes + 1,
    )


def _iter_ngrams(
    tokens: np.ndarray, doc_lengths: np.ndarray, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order from 2, yield n-gram hashes by last token and a within-document mask.

    The end token also serves as the context for a document's first token.
    """
    keys = tokens
    positions = concat_ranges(np.zeros_like(doc_lengths), doc_lengths)
    for length in range(2, order + 1):
        keys = splitmix64(splitmix64(np.roll(keys, 1)) + tokens)
        yield keys, positions >= length - 2


def _count_ngrams(texts: pa.Array, order: int) -> tuple[_KeyCounts, _KeyCounts]:
    """Return the unigram counts and the higher-order n-gram counts."""
    tokens, doc_lengths = _tokenize(texts)
    ngrams = np.concatenate(
        [
            keys[is_complete]
            for keys, is_complete in _iter_ngrams(tokens, doc_lengths, order)
        ]
    )
    return _KeyCounts.of(tokens), _KeyCounts.of(ngrams)


def _count_ngrams_by_shard(
    texts: pa.Array, order: int, shard_count: int
) -> pa.RecordBatch:
    """Return partial token and n-gram counts, with one row per shard that receives any keys."""
    words, ngrams = _count_ngrams(texts, order)
    word_shards, ngram_shards = (
        bloom.get_shard_ids(counts.keys, shard_count) for counts in (words, ngrams)
    )
    shards = np.union1d(word_shards, ngram_shards)

    def group_by_shard(values: np.ndarray, shard_ids: np.ndarray) -> pa.ListArray:
        return to_list_array(
            values, np.diff(np.searchsorted(shard_ids, shards), append=len(shard_ids))
        )

    return pa.record_batch(
        {
            "shard": shards,
            "words": group_by_shard(words.keys.view(np.int64), word_shards),
            "word_counts": group_by_shard(words.counts.astype(np.int32), word_shards),
            "ngrams": group_by_shard(
                bloom.truncate_keys(ngrams.keys).view(np.int32), ngram_shards
            ),
            "ngram_counts": group_by_shard(
                ngrams.counts.astype(np.int32), ngram_shards
            ),
        }
    )


def _build_shard(partial_counts: pa.Table) -> pa.Table:
    word_keys, ngram_keys = _extract_keys(partial_counts)
    words = _KeyCounts.added_up(word_keys, flatten_lists(partial_counts["word_counts"]))
    ngrams = _KeyCounts.added_up(
        ngram_keys, flatten_lists(partial_counts["ngram_counts"])
    )
    return pa.table(
        {
            "shard": partial_counts["shard"][:1],
            "total": [int(words.counts.sum())],
            "hashes": [words.keys.tobytes()],
            "counts": [words.counts.tobytes()],
            "filter": [bloom.build_shard(*ngrams).tobytes()],
        }
    )


def _score_with_sharded_model(
    texts: DataFrame, scorer: _Scorer, shards: DataFrame, shard_count: int
) -> DataFrame:
    order = scorer.smoothing.order

    def assign_block_ids(batches: Batches) -> Batches:
        first_id = TaskContext.get().partitionId() << 32
        for block_id, block in enumerate(
            split_text_batches(batches, 2 * _BLOCK_BYTES), first_id
        ):
            yield block.append_column("block", pa.repeat(block_id, len(block)))

    def build_requests(block: pa.Table) -> pa.Table:
        counts = _count_ngrams_by_shard(
            block["text"].combine_chunks(), order, shard_count
        )
        requests = pa.table(counts).select(["shard", "words", "ngrams"])
        return requests.append_column(
            "block", pa.repeat(block["block"][0], len(requests))
        )

    def score_block(block: pa.Table, responses: pa.Table) -> pa.Table:
        # Sorting by shard aligns the counts with the sorted keys, so responses can omit the keys.
        responses = responses.sort_by("shard")
        words, ngrams = _count_ngrams(block["text"].combine_chunks(), order)
        words = _KeyCounts(words.keys, flatten_lists(responses["word_counts"]))
        ngrams = _KeyCounts(
            ngrams.keys, bloom.dequantize_counts(flatten_lists(responses["levels"]))
        )
        return pa.Table.from_batches(
            scorer.scores(chunk, words.counts_of, ngrams.counts_of)
            for chunk in split_text_batches(block.to_batches())
        )

    # Materialize the blocks so that their ids are stable across task retries.
    blocks = _materialize_in_blocks(
        texts.mapInArrow(assign_block_ids, _BLOCKS_SCHEMA)
    ).groupBy("block")
    responses = (
        shards.unionByName(
            blocks.applyInArrow(build_requests, _LOOKUP_REQUESTS_SCHEMA),
            allowMissingColumns=True,
        )
        .repartition("shard")
        .sortWithinPartitions("shard", asc_nulls_first("block"))
        .mapInArrow(_serve_lookup_requests, _LOOKUP_RESPONSES_SCHEMA)
    )
    return blocks.cogroup(responses.groupBy("block")).applyInArrow(
        score_block, _SCORES_SCHEMA
    )


def _serve_lookup_requests(batches: Batches) -> Batches:
    """Serve lookups shard by shard. A shard's data row, if any, must precede its requests."""
    current_shard, store = None, None
    for rows in _split_on_key_change(batches, "shard"):
        if rows["shard"][0].as_py() != current_shard:
            first_row = rows[:1].to_pylist()[0]
            current_shard = first_row["shard"]
            store = _CountStore.of_shard(first_row)
        requests = rows.filter(rows["block"].is_valid())
        words, ngrams = _extract_keys(requests)
        levels = store.ngrams.levels(ngrams).astype(np.int8)
        yield pa.record_batch(
            {
                "block": requests["block"],
                "shard": requests["shard"],
                "word_counts": to_list_array(
                    store.words.counts_of(words), list_sizes(requests["words"])
                ),
                "levels": to_list_array(levels, list_sizes(requests["ngrams"])),
            }
        )


def _split_on_key_change(batches: Batches, column: str) -> Batches:
    """Split each batch wherever the value of ``column`` changes."""
    for batch in filter(len, batches):
        bounds = [
            0,
            *(1 + np.flatnonzero(np.diff(batch[column].to_numpy()))),
            len(batch),
        ]
        yield from (batch[start:end] for start, end in zip(bounds, bounds[1:]))


def _extract_keys(rows: pa.Table | pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the token hashes and truncated n-gram keys in ``rows`` as flat arrays."""
    return flatten_lists(rows["words"]).view(np.uint64), flatten_lists(
        rows["ngrams"]
    ).view(np.uint32)
