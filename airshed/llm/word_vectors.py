"""Train word vectors with random indexing and pool them into document features.

Each word has a sparse random index vector of +1 and -1. Its context vector is the sum of its
neighbours' index vectors across the corpus (Sahlgren, "An introduction to random indexing", 2005).
Words are hashed into a fixed number of rows, so the embedding table does not grow with the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airshed.llm.arrays import offsets, segment_ids, split_text_batches
from airshed.llm.frames import aggregate_counts, sanitize_text
from airshed.llm.words import split_terms

_WORD_BATCH_SIZE = 4096


@dataclass(frozen=True)
class RandomIndexing:
    """Random indexing model: table shape, non-zeros per index vector and window size per side."""

    rows: int = 1 << 16
    dimensions: int = 64
    nonzeros: int = 4
    window: int = 1
    seed: int = 0

    def learn(self, docs_df: DataFrame) -> np.ndarray:
        """Train the embedding table on the ``text`` column, treating nulls as empty strings."""
        shape = self.rows, self.dimensions
        return self.vectors(
            aggregate_counts(docs_df.select(sanitize_text()), self.add_contexts, shape)
        )

    def add_contexts(self, batch: pa.RecordBatch, contexts: np.ndarray) -> None:
        """Add the index vectors of each word's neighbours in the same text to its context row."""
        nonzero_dims, nonzero_signs = self.index_vectors()
        flat_contexts = contexts.ravel()
        for chunk in split_text_batches([batch]):
            word_ids, word_counts = hash_terms_to_rows(chunk["text"], self.rows)
            text_ids = segment_ids(word_counts)
            for distance in range(1, self.window + 1):
                same_text = text_ids[distance:] == text_ids[:-distance]
                left = word_ids[:-distance][same_text]
                right = word_ids[distance:][same_text]
                for targets, neighbours in ((left, right), (right, left)):
                    row_offsets = targets * self.dimensions
                    for dims, signs in zip(nonzero_dims, nonzero_signs):
                        np.add.at(
                            flat_contexts,
                            row_offsets + dims[neighbours],
                            signs[neighbours],
                        )

    def index_vectors(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the dimensions and signs of each row's non-zeros, one per band of dimensions."""
        rng = np.random.RandomState(self.seed)
        band_size = self.dimensions // self.nonzeros
        shape = (self.nonzeros, self.rows)
        dims = (
            rng.randint(band_size, size=shape)
            + band_size * np.arange(self.nonzeros)[:, None]
        )
        return dims, 2 * rng.randint(2, size=shape) - 1

    def vectors(self, contexts: np.ndarray) -> np.ndarray:
        """Return the L2-normalized sum of each word's unit context and index vectors.

        The index vector distinguishes words with identical contexts and provides a fallback for
        out-of-vocabulary words.
        """
        vectors = _l2_normalize(contexts.astype(np.float32))
        for dims, signs in zip(*self.index_vectors()):
            vectors[np.arange(self.rows), dims] += signs / np.sqrt(self.nonzeros)
        return _l2_normalize(vectors)


def hash_terms_to_rows(texts: pa.Array, num_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row of each word or symbol run (case-sensitive) and the term count per text."""
    terms = split_terms(texts)
    return (terms.hashes() % num_rows).astype(np.int64), terms.sizes


def pool_word_vectors(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Pool word vectors into one feature vector per text.

    The features are the mean and mean square of each dimension, the norm of the mean, and the mean
    cosine similarity of words one and two positions apart. Texts with no words get all zeros.
    """
    word_ids, word_counts = hash_terms_to_rows(texts, len(vectors))
    sums, sum_squares = np.zeros((2, len(texts), vectors.shape[1]))
    cosines = np.zeros((len(texts), 2))
    text_offsets = offsets(word_counts).tolist()
    for text_idx, (start, end) in enumerate(zip(text_offsets, text_offsets[1:])):
        for batch_start in range(start, end, _WORD_BATCH_SIZE):
            extended = vectors[
                word_ids[batch_start : min(end, batch_start + _WORD_BATCH_SIZE + 2)]
            ]
            batch = extended[:_WORD_BATCH_SIZE]
            sums[text_idx] += np.einsum("wd->d", batch)
            sum_squares[text_idx] += np.einsum("wd,wd->d", batch, batch)
            for distance in (1, 2):
                shifted = extended[distance : distance + _WORD_BATCH_SIZE]
                cosines[text_idx, distance - 1] += np.einsum(
                    "wd,wd->", batch[: len(shifted)], shifted
                )
    norms = np.linalg.norm(sums, axis=1, keepdims=True)
    features = (
        np.hstack([sums, sum_squares, norms, cosines])
        / np.maximum(word_counts, 1)[:, None]
    )
    return features.astype(np.float32)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
