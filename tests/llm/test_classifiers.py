"""Test the quality and toxicity classifiers against brute-force references and held-out data."""

from __future__ import annotations

import random
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, crc32

from airshed.llm import quality, queries, toxicity
from airshed.llm.arrays import sigmoid
from airshed.llm.examples import sample_labelled_documents
from airshed.llm.factorization import FactorizationMachine, FactorizationMachineTrainer
from airshed.llm.network import MultilayerPerceptronTrainer, fit_temperature
from airshed.llm.word_vectors import (
    RandomIndexing,
    pool_word_vectors,
    hash_terms_to_rows,
)
from airshed.llm.words import split_terms
from tests.llm.corpus import (
    make_edge_case_rows,
    make_documents_df,
    sort_by_first_column,
    generate_text,
)


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, label int")


def test_split_terms_separates_symbols_from_words():
    terms = split_terms(pa.array(["“Héllo”, wor1d!!\n", "", " a|b "]))
    expected = ["“", "Héllo", "”,", "wor1d", "!!", "a", "|", "b"]
    assert terms.distinct.take(terms.positions).to_pylist() == expected
    assert terms.sizes.tolist() == [5, 0, 3]


def test_context_vectors_sum_neighbours_across_documents(spark):
    indexing = RandomIndexing(rows=512, dimensions=16, window=2)
    rows = make_edge_case_rows()
    index, contexts = np.zeros((2, 512, 16))
    for position, sign in zip(*indexing.index_vectors()):
        index[np.arange(512), position] = sign
    for _, text in rows:
        term_ids, _ = hash_terms_to_rows(pa.array([text or ""]), 512)
        for i, term_id in enumerate(term_ids):
            contexts[term_id] += (
                index[term_ids[max(0, i - 2) : i + 3]].sum(axis=0) - index[term_id]
            )
    assert np.array_equal(
        indexing.learn(make_documents_df(spark, rows)), indexing.vectors(contexts)
    )


def test_pooling_covers_every_word_of_a_long_text():
    vectors = np.random.default_rng(0).normal(size=(256, 8)).astype(np.float32)
    texts = pa.array([generate_text(0, 10_000), ""])
    term_vectors = vectors[hash_terms_to_rows(texts, 256)[0]].astype(float)
    cosines = [
        (term_vectors[lag:] * term_vectors[:-lag]).sum() / len(term_vectors)
        for lag in (1, 2)
    ]
    mean = term_vectors.mean(axis=0)
    expected = [*mean, *(term_vectors**2).mean(axis=0), np.linalg.norm(mean), *cosines]
    assert pool_word_vectors(texts, vectors) == pytest.approx(
        np.array([expected, [0] * 19]), abs=1e-4
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = rng.random(len(logits)) < sigmoid(logits)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.06)


def test_mlp_learns_nonlinear_decision_boundary():
    features = np.random.default_rng(0).normal(size=(1500, 2))
    labels = (features.prod(axis=1) > 0).astype(float)
    model = MultilayerPerceptronTrainer().fit(features[:1000], labels[:1000])
    assert np.mean((model.probabilities(features[1000:]) > 0.5) == labels[1000:]) > 0.95


def test_factorization_machine_sums_all_pairwise_interactions():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(
        np.array([0.5]), rng.normal(size=6), rng.normal(size=(6, 3))
    )
    examples = [[0, 2, 3, 5], [], [4]]
    expected = [
        0.5
        + model.weights[features].sum()
        + sum(
            a @ b / len(features) for a, b in combinations(model.factors[features], 2)
        )
        for features in examples
    ]
    logits = model.logits(np.array(sum(examples, [])), np.array([4, 0, 1]))
    assert logits == pytest.approx(expected)


def test_toxicity_classifier_learns_term_interactions(spark):
    # Synthetic data: each remark is non-toxic for one subject and toxic for the other.
    def make_example(seed):
        rng = random.Random(seed)
        subject = rng.randrange(2)
        remark = rng.randrange(2)
        words = ["zorblings", "weeds"][subject], ["uproot", "adore"][remark]
        return (
            f"{generate_text(seed, 6)} {words[0]} {generate_text(-seed, 6)} {words[1]}",
            int(subject == remark),
        )

    texts, labels = zip(*map(make_example, range(900)))
    docs = make_documents_df(spark, enumerate(texts))
    train_labels = make_labels_df(spark, enumerate(labels[:700]))

    def compute_accuracy(rank):
        classifier = toxicity.train(
            docs, train_labels, training=FactorizationMachineTrainer(rank=rank)
        )
        scores = (
            docs.filter("doc_id >= 700").select("doc_id", classifier.score()).collect()
        )
        return np.mean([(score >= 0.5) == labels[doc_id] for doc_id, score in scores])

    assert compute_accuracy(rank=8) > 0.95
    assert compute_accuracy(rank=0) < 0.7


@pytest.mark.parametrize("operator", [quality, toxicity])
def test_edge_case_scores_are_independent_of_partitioning(spark, operator):
    texts = [
        generate_text(seed, 60).replace(" ", " grawlix ### ", 20 * (seed % 2))
        for seed in range(60)
    ]
    rows = make_edge_case_rows() + list(enumerate(texts, start=100))
    train_labels = make_labels_df(spark, [(100 + n, n % 2) for n in range(40)])

    def train_and_score(docs):
        return docs.select(
            "doc_id", operator.train(docs, train_labels).score()
        ).collect()

    baseline = train_and_score(make_documents_df(spark, rows))
    assert len(baseline) == len(rows) and all(0 <= score <= 1 for _, score in baseline)
    scores_by_id = dict(baseline)
    assert scores_by_id == pytest.approx(
        dict(train_and_score(make_documents_df(spark, rows[::-1]).repartition(5)))
    )
    assert scores_by_id[-3] == pytest.approx(scores_by_id[-2]) == scores_by_id[-1]
    assert [scores_by_id[100 + n] > 0.5 for n in range(40, 60)] == [False, True] * 10


def test_detects_single_slur_at_end_of_long_text(spark):
    # "grawlix" is a placeholder for a slur.
    texts = [generate_text(n, 20 + n) + " Grawlix!" * (n % 4 == 0) for n in range(400)]
    train_labels = make_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(400)])
    classifier = toxicity.train(
        make_documents_df(spark, enumerate(texts)), train_labels
    )
    long_text = generate_text(999, 40_000)
    docs = make_documents_df(
        spark, [(1, long_text), (2, f"{long_text} GRAWLIX."), (3, None)]
    )
    non_toxic_docs = classifier.keep_harmless(docs)
    assert non_toxic_docs.columns == docs.columns
    assert sorted(row.doc_id for row in non_toxic_docs.collect()) == [1, 3]


@pytest.mark.parametrize(
    "operator, known, expected",
    [
        (quality, [], 1),
        (quality, [(1, 0)], 0),
        (toxicity, [], 0),
        (toxicity, [(1, 1)], 1),
    ],
)
def test_score_is_constant_without_both_classes(spark, operator, known, expected):
    docs = make_documents_df(spark, [(1, "a b"), (2, None)])
    classifier = operator.train(docs, make_labels_df(spark, known))
    assert [score for (score,) in docs.select(classifier.score()).collect()] == [
        expected
    ] * 2


def test_sampling_respects_limit_and_skips_invalid_labels(spark):
    doc_rows = [
        (1, "b"),
        (1, "a"),
        (2, None),
        (3, "c"),
        (4, "d"),
        (5, "e"),
        (None, "f"),
    ]
    label_rows = [
        (1, 1),
        (1, 1),
        (2, 0),
        (3, 0),
        (3, 1),
        (4, None),
        (5, 7),
        (6, 1),
        (None, 1),
    ]
    docs = make_documents_df(spark, doc_rows)
    labels = make_labels_df(spark, label_rows)
    assert sort_by_first_column(
        sample_labelled_documents(docs, labels, 9).collect()
    ) == [(1, "a", 1), (2, "", 0)]
    assert sample_labelled_documents(docs, labels, 1).count() == 1


@pytest.mark.parametrize(
    "query, label, threshold, rare",
    [
        (queries.quality_scores, "quality", 0.3, 0),
        (queries.toxicity_scores, "toxic", 0.5, 1),
    ],
)
def test_held_out_accuracy(spark, sample_dir, query, label, threshold, rare):
    labels = dict(
        queries.read_table(spark, sample_dir, "labels")
        .select("doc_id", label)
        .collect()
    )
    rows = query(spark, sample_dir).collect()
    assert len(rows) == queries.read_table(spark, sample_dir, "documents").count()
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert row.predicted == (row.score >= threshold)
    held_out_pairs = [
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert (
        np.mean([expected == predicted for expected, predicted in held_out_pairs])
        >= 0.93
    )
    assert (
        np.mean(
            [
                predicted == rare
                for expected, predicted in held_out_pairs
                if expected == rare
            ]
        )
        >= 0.6
    )


def test_training_labels_exclude_held_out_fold(spark, small_dir):
    fold_col = crc32(col("doc_id").cast("string")) % 5
    train_folds = (
        queries.load_training_labels(spark, small_dir, "toxic")
        .select(fold_col)
        .distinct()
    )
    assert sorted(fold for (fold,) in train_folds.collect()) == [1, 2, 3, 4]
