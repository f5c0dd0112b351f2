"""Near-duplicate document detection with SimHash.

Charikar, "Similarity estimation techniques from rounding algorithms", STOC 2002.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col
from xxhash import xxh64_intdigest

from airshed.llm.arrays import (
    offsets,
    segment_ids,
    concat_ranges,
    get_string_buffers,
    split_text_batches,
)
from airshed.llm.frames import Batches, deduplicate_by_key, sanitize_text
from airshed.llm.pigeonhole import FINGERPRINT_BITS, find_spanning_edges
from airshed.llm.words import split_words
from airshed.operators.components import connected_components
from airshed.operators.joins import lookup_join
from airshed.sources.scratch import materialize

SHINGLE_WORDS = 4
MAX_HAMMING_DISTANCE = 4
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 16_384
_BYTE_TO_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return ``doc_id`` and the 64-bit SimHash of the full ``text`` as a BIGINT ``fingerprint``.

    Text is split on ASCII whitespace, with A-Z lowercased. A bit is set if it is set in the XXH64
    of more than half of the shingles, including repeats. A text shorter than ``shingle_words``
    words is treated as one shingle. A null, empty or blank text has fingerprint 0.
    """

    def fingerprint_batches(batches: Batches) -> Batches:
        for chunk in split_text_batches(batches):
            fingerprints = _simhash_texts(chunk["text"], shingle_words)
            yield pa.record_batch(
                {"doc_id": chunk["doc_id"], "fingerprint": fingerprints}
            )

    texts = docs.select(col("doc_id").cast("bigint"), sanitize_text())
    return texts.mapInArrow(fingerprint_batches, "doc_id bigint, fingerprint bigint")


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in the component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``, so all texts
    with no words share a component. Rows with a null id are dropped. Every other input row produces
    one output row, and rows with the same id share a component.
    """
    valid_docs = docs.filter(col("doc_id").isNotNull())
    return cluster_fingerprints(
        materialize(compute_fingerprints(valid_docs, shingle_words)), max_distance
    )


def cluster_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    **search_options: int,
) -> DataFrame:
    """Add ``component_id`` to a materialized DataFrame of ``doc_id`` and ``fingerprint``.

    Each distinct fingerprint is searched once under its smallest id, so exact duplicates add no
    search cost. ``search_options`` are passed to :func:`find_spanning_edges`.
    """
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    doc_nodes = materialize(lookup_join(fingerprints, nodes, "fingerprint"))
    node_bounds = F.min("node").alias("first"), F.max("node").alias("last")
    multi_node_docs = (
        doc_nodes.groupBy("doc_id")
        .agg(*node_bounds)
        .filter(col("first") != col("last"))
    )
    same_id_edges = lookup_join(doc_nodes, multi_node_docs, "doc_id").select(
        "first", "node"
    )
    edges = find_spanning_edges(nodes, max_distance, **search_options).union(
        same_id_edges
    )
    components = materialize(connected_components(materialize(edges)))
    return lookup_join(doc_nodes, components, "node", "left").select(
        "doc_id", "fingerprint", coalesce("component", "node").alias("component_id")
    )


def keep_one_of_each(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Remove near duplicates, keeping the full row with the smallest id in each cluster.

    Ties on id are broken by ``text`` in ascending order. Rows with a null id are dropped.
    """
    clusters = near_duplicates(docs, shingle_words, max_distance)
    duplicate_ids = (
        clusters.filter(col("doc_id") != col("component_id"))
        .select("doc_id")
        .distinct()
    )
    unique_docs = deduplicate_by_key(docs, "doc_id", "text")
    return unique_docs.join(
        duplicate_ids, unique_docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _simhash_texts(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = split_words(pc.ascii_lower(texts))
    padded_words = pc.binary_replace_slice(words.distinct, 0, 0, " ").take(
        words.positions
    )
    data, word_offsets = get_string_buffers(padded_words)
    text_bytes = data.tobytes()

    shingle_widths = np.minimum(words.sizes, shingle_words)
    shingle_counts = np.where(words.sizes > 0, words.sizes - shingle_widths + 1, 0)
    text_ids = segment_ids(shingle_counts)
    first_word = concat_ranges(offsets(words.sizes)[:-1], shingle_counts)
    starts = word_offsets[first_word] + 1
    ends = word_offsets[first_word + shingle_widths[text_ids]]

    bit_counts = np.zeros((len(texts), FINGERPRINT_BITS // 8, 8))
    for offset in range(0, len(text_ids), _SHINGLE_BATCH_SIZE):
        batch = slice(offset, offset + _SHINGLE_BATCH_SIZE)
        spans = zip(starts[batch].tolist(), ends[batch].tolist())
        hashes = np.array(
            [xxh64_intdigest(text_bytes[start:end], HASH_SEED) for start, end in spans],
            "<u8",
        )
        _accumulate_bit_counts(
            bit_counts[text_ids[offset] : text_ids[batch][-1] + 1],
            text_ids[batch] - text_ids[offset],
            hashes,
        )
    majority = 2 * bit_counts.reshape(-1, FINGERPRINT_BITS) > shingle_counts[:, None]
    return np.packbits(majority, bitorder="little").view("<i8")


def _accumulate_bit_counts(
    bit_counts: np.ndarray, text_ids: np.ndarray, hashes: np.ndarray
) -> None:
    """Add each text's set bits to ``bit_counts`` in place, using a histogram of each hash byte."""
    for byte_index, byte_values in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        histograms = np.bincount(
            256 * text_ids + byte_values, minlength=256 * len(bit_counts)
        )
        bit_counts[:, byte_index] += histograms.reshape(-1, 256) @ _BYTE_TO_BITS
