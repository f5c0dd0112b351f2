"""A document quality classifier: an MLP over pooled random-indexing word vectors."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from airshed.llm.arrays import to_list_array, flatten_lists, split_text_batches
from airshed.llm.examples import MAX_EXAMPLES, sample_labelled_documents
from airshed.llm.frames import Batches, apply_text_scorer
from airshed.llm.network import MultilayerPerceptron, MultilayerPerceptronTrainer
from airshed.llm.word_vectors import RandomIndexing, pool_word_vectors

# Dropping a good document is worse than keeping a poor one, so the threshold is below 0.5.
QUALITY_THRESHOLD = 0.3


@dataclass(frozen=True)
class QualityClassifier:
    """A trained quality model: a fixed-size broadcast table of word vectors and an MLP."""

    vectors: Broadcast | None = None
    network: MultilayerPerceptron | None = None
    constant: float = 1.0

    def score(self, text: str | Column = "text") -> Column:
        """Return the calibrated probability that the full text is high quality.

        Null, empty and blank texts are all scored as a text with no words.
        """
        if self.network is None:
            return lit(self.constant)
        vectors, network = self.vectors, self.network
        return apply_text_scorer(
            lambda texts: network.probabilities(
                pool_word_vectors(texts, vectors.value)
            ),
            text,
        )

    def keep_good(
        self, docs: DataFrame, min_score: float = QUALITY_THRESHOLD
    ) -> DataFrame:
        """Filter to rows whose ``text`` scores at least ``min_score``, preserving all columns."""
        return docs.filter(self.score() >= min_score)


def train(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    indexing: RandomIndexing = RandomIndexing(),
    training: MultilayerPerceptronTrainer = MultilayerPerceptronTrainer(),
) -> QualityClassifier:
    """Train word vectors on all ``docs``, then fit the MLP on a labelled sample.

    ``labels`` has ``doc_id`` and ``label`` (1 for high quality); see
    :func:`sample_labelled_documents` for edge cases. Only the pooled features of at most
    ``max_examples`` documents are collected to the driver. If the sample has a single class, the
    model always returns that class as its score. If the sample is empty, it always returns 1.
    """
    examples = sample_labelled_documents(docs, labels, max_examples)
    min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return QualityClassifier(constant=1.0 if min_label is None else min_label)

    vectors = docs.sparkSession.sparkContext.broadcast(indexing.learn(docs))

    def featurize(batches: Batches) -> Batches:
        for chunk in split_text_batches(batches):
            features = pool_word_vectors(chunk["text"], vectors.value)
            feature_lists = to_list_array(
                features.ravel(), np.full(len(features), features.shape[1])
            )
            yield chunk.select(["doc_id", "label"]).append_column(
                "features", feature_lists
            )

    features_df = examples.mapInArrow(
        featurize, "doc_id bigint, label double, features array<float>"
    )
    table = features_df.toArrow().sort_by("doc_id")
    features = flatten_lists(table["features"]).reshape(len(table), -1)
    return QualityClassifier(vectors, training.fit(features, table["label"].to_numpy()))
