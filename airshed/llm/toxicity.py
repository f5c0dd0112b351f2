"""A toxicity classifier: a factorization machine over the hashed terms of a text.

In addition to per-term weights, the model learns pairwise interactions that a linear model cannot
express, such as a slur co-occurring with the name of a group.

Each lowercased term and stem has two binary features: "present" and "repeated". Features are not
normalized by text length, so a single insult in a long text still counts.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, lit, sqrt

from airshed.llm.arrays import (
    to_list_array,
    flatten_lists,
    list_sizes,
    segment_ids,
    splitmix64,
    segment_sums,
    sigmoid,
    split_text_batches,
)
from airshed.llm.examples import MAX_EXAMPLES, sample_labelled_documents
from airshed.llm.factorization import FactorizationMachine, FactorizationMachineTrainer
from airshed.llm.frames import Batches, apply_text_scorer
from airshed.llm.words import hash_strings, split_terms
from airshed.sources.scratch import materialize

TOXICITY_THRESHOLD = 0.5
STEM_LENGTHS = (4, 6)

_FEATURE_BITS = 40


@dataclass(frozen=True)
class FeatureSelection:
    """Feature selection settings, which also bound the model size.

    Selects up to ``telling`` discriminative features, whose toxic rate is at least
    ``min_deviation`` standard errors from the overall rate. The top ``frequent`` features by
    document frequency are also included, because they may matter only in pairwise interactions.
    """

    telling: int = 8192
    frequent: int = 256
    min_deviation: float = 3.0

    def choose(self, examples: DataFrame, toxic_rate: float) -> np.ndarray:
        """Select among features seen in at least two examples and return their sorted hashes."""

        def count_features(batches: Batches) -> Batches:
            for chunk in split_text_batches(batches):
                features, sizes = extract_hashed_features(chunk["text"])
                unique_features, inverse = np.unique(features, return_inverse=True)
                toxic_counts = np.bincount(
                    inverse, np.repeat(chunk["label"].to_numpy(), sizes)
                )
                columns = {
                    "texts": np.bincount(inverse),
                    "toxic": toxic_counts.astype(np.int64),
                }
                yield pa.record_batch({"feature": unique_features, **columns})

        counts = materialize(
            examples.mapInArrow(
                count_features, "feature bigint, texts bigint, toxic bigint"
            )
            .groupBy("feature")
            .agg(F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic"))
            .filter(col("texts") > 1)
        )
        expected = col("texts") * toxic_rate
        z_score = F.abs(col("toxic") - expected) / sqrt(expected * (1 - toxic_rate))
        discriminative = counts.filter(z_score >= self.min_deviation).orderBy(
            -z_score, "feature"
        )
        frequent = counts.orderBy(desc("texts"), "feature")
        selected = discriminative.limit(self.telling).union(
            frequent.limit(self.frequent)
        )
        return np.unique(selected.toArrow()["feature"].to_numpy())


@dataclass(frozen=True)
class ToxicityClassifier:
    """A trained factorization machine and the sorted hashes of its features."""

    features: np.ndarray | None = None
    machine: FactorizationMachine | None = None
    constant: float = 0.0

    def score(self, text: str | Column = "text") -> Column:
        """Return the probability that the full text is toxic.

        Null, empty and entirely out-of-vocabulary texts are scored from the model's bias alone.
        """
        if self.machine is None:
            return lit(self.constant)
        vocabulary, model = self.features, self.machine
        return apply_text_scorer(
            lambda texts: sigmoid(model.logits(*_numbered(texts, vocabulary))), text
        )

    def keep_harmless(
        self, docs: DataFrame, threshold: float = TOXICITY_THRESHOLD
    ) -> DataFrame:
        """Filter to rows whose ``text`` scores below ``threshold``, preserving all columns."""
        return docs.filter(self.score() < threshold)


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    selection: FeatureSelection = FeatureSelection(),
    training: FactorizationMachineTrainer = FactorizationMachineTrainer(),
) -> ToxicityClassifier:
    """Fit the factorization machine on at most ``max_examples`` labelled documents.

    ``labels`` has ``doc_id`` and ``label`` (1 for toxic); see :func:`sample_labelled_documents`
    for edge cases. Only the indices of each example's selected features are collected to the
    driver. If the sample has a single class, the model always returns that class as its score.
    If the sample is empty, it always returns 0.
    """
    examples = sample_labelled_documents(docs, labels, max_examples)
    toxic_rate = examples.agg(avg("label")).first()[0] or 0.0
    if toxic_rate in (0.0, 1.0):
        return ToxicityClassifier(constant=toxic_rate)
    vocabulary = selection.choose(examples, toxic_rate)

    def featurize(batches: Batches) -> Batches:
        for chunk in split_text_batches(batches):
            feature_lists = to_list_array(*_numbered(chunk["text"], vocabulary))
            yield chunk.select(["doc_id", "label"]).append_column(
                "features", feature_lists
            )

    features_df = examples.mapInArrow(
        featurize, "doc_id bigint, label double, features array<int>"
    )
    table = features_df.toArrow().sort_by("doc_id")
    features = flatten_lists(table["features"])
    sizes = list_sizes(table["features"])
    model = training.fit(features, sizes, table["label"].to_numpy(), len(vocabulary))
    return ToxicityClassifier(vocabulary, model)


def extract_hashed_features(
    texts: pa.Array, known: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's distinct feature hashes, and the count per text.

    The lowest bit flags a repeated term or stem. If ``known`` is given, other features are dropped.
    """
    terms = split_terms(pc.utf8_lower(texts))
    term_text_ids = segment_ids(terms.sizes)
    term_lengths = pc.utf8_length(terms.distinct).to_numpy()
    packed_keys = []
    for stem_length in (0, *STEM_LENGTHS):
        stems = (
            pc.utf8_slice_codeunits(terms.distinct, 0, stem_length)
            if stem_length
            else terms.distinct
        )
        hashes = (
            splitmix64(hash_strings(stems), stem_length) >> (64 - _FEATURE_BITS)
        ).view(np.int64) & ~1
        term_mask = term_lengths >= stem_length
        if known is not None:
            term_mask &= _among(hashes, known & ~1)
        occurrence_mask = term_mask[terms.positions]
        packed_keys.append(
            term_text_ids[occurrence_mask] << _FEATURE_BITS
            | hashes[terms.positions[occurrence_mask]]
        )
    unique_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
    text_ids, features = np.divmod(
        np.sort(np.append(unique_keys, unique_keys[counts > 1] | 1)), 1 << _FEATURE_BITS
    )
    sizes = np.bincount(text_ids, minlength=len(texts))
    if known is None:
        return features, sizes
    is_known = _among(features, known)
    return features[is_known], segment_sums(is_known, sizes)


def _numbered(texts: pa.Array, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    features, sizes = extract_hashed_features(texts, known)
    return np.searchsorted(known, features).astype(np.int32), sizes


def _among(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    return pc.is_in(values, pa.array(value_set)).to_numpy(zero_copy_only=False)
