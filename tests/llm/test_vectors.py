"""Tests for embedding near-duplicate detection and nearest-neighbour search against brute force."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest

from airshed.llm import embedding_duplicates, hnsw, neighbours, queries
from airshed.llm.embedding_duplicates import PStableLSH, collision_probability
from airshed.llm.vectors import l2_normalize
from tests.llm.corpus import (
    sort_by_first_column,
    reference_connected_components,
    with_conflicting_columns,
)

INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [1.0, float("-inf")],
]


def make_embeddings_df(spark, rows, element_type="float"):
    df = spark.createDataFrame(
        rows, f"vec_id bigint, embedding array<{element_type}>, label int"
    )
    return with_conflicting_columns(df.coalesce(3))


def compute_pairwise_cosines(rows):
    """Map each valid vector's ID to (cosine, ID) pairs for all others of the same dimension."""
    vectors_by_dim, result = defaultdict(dict), {}
    for vec_id, vector, _ in rows:
        if vec_id is not None and vector and None not in vector:
            if any(vector) and np.isfinite(vector).all():
                vectors_by_dim[len(vector)][vec_id] = vector
    for vectors in vectors_by_dim.values():
        unit_vectors = l2_normalize(
            np.array(list(vectors.values()), np.float32).astype(float)
        )
        for vec_id, query_vector in zip(vectors, unit_vectors):
            scores = zip((unit_vectors * query_vector).sum(axis=1).tolist(), vectors)
            result[vec_id] = [
                (score, other_id) for score, other_id in scores if other_id != vec_id
            ]
    return result


def expected_groups(rows):
    label_by_id = {vec_id: label for vec_id, _, label in rows if vec_id is not None}
    edges = [
        (a, b)
        for a, candidates in compute_pairwise_cosines(rows).items()
        for cosine, b in candidates
        if cosine >= 0.98
        and label_by_id[a] is not None
        and label_by_id[a] == label_by_id[b]
    ]
    degrees = Counter(a for a, _ in edges)
    component_by_id = reference_connected_components(label_by_id, edges)
    return sort_by_first_column(
        (n, degrees[n], component_by_id[n], n == component_by_id[n])
        for n in label_by_id
    )


def top_k_neighbors(candidates, k=5):
    return sorted(candidates, key=lambda candidate: (-candidate[0], candidate[1]))[:k]


def make_vector_with_cosine(rng, vector, cosine):
    """Return a random unit vector with the given cosine similarity to the unit vector ``vector``."""
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= orthogonal @ vector * vector
    return cosine * vector + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def test_collision_probability_matches_empirical_rate():
    rng = np.random.default_rng(0)
    base_vector = l2_normalize(rng.normal(size=(1, 32)))[0]
    for cosine in (0.0, 0.98):
        pair = np.array(
            [base_vector, make_vector_with_cosine(rng, base_vector, cosine)]
        )
        a, b = PStableLSH(projections=1, tables=20_000).buckets(
            pair, np.zeros(2, np.int64)
        )
        assert np.mean(a == b) == pytest.approx(
            collision_probability(cosine, 2.0), abs=0.01
        )


@pytest.mark.parametrize("tile_points", [24, 256])
def test_duplicate_counts_and_groups_match_brute_force(spark, tile_points):
    rng = np.random.default_rng(1)
    base_vectors = list(l2_normalize(rng.normal(size=(150, 24))))
    near_threshold = [
        5 * make_vector_with_cosine(rng, v, 0.9801 if n % 2 else 0.9799)
        for n, v in enumerate(base_vectors[:80])
    ]
    dense_cluster = [
        make_vector_with_cosine(rng, base_vectors[0], rng.uniform(0.985, 0.999))
        for _ in range(120)
    ]
    chain = [base_vectors[1]]
    for _ in range(20):
        chain.append(make_vector_with_cosine(rng, chain[-1], 0.981))
    vectors = [
        v.tolist()
        for v in [
            *base_vectors,
            *near_threshold,
            *dense_cluster,
            *chain,
            *[dense_cluster[0]] * 150,
        ]
    ]
    vectors += [
        *INVALID_VECTORS,
        *INVALID_VECTORS,
        [1.0, 0.0],
        [1.0, -0.0],
        [2.0, 0.1],
        [1.0, 0.0, 0.0],
    ]
    rows = [(n, vector, 1) for n, vector in enumerate(vectors)]
    rows += [
        (-1, vectors[5], 2),
        (-2, vectors[5], None),
        (-3, vectors[5], None),
        rows[5],
        rows[0],
    ]
    rows += [(None, vectors[5], 1)]
    actual_df = embedding_duplicates.find_near_duplicates(
        make_embeddings_df(spark, rows), tile_points=tile_points
    )
    assert sort_by_first_column(actual_df.collect()) == expected_groups(rows)


def test_pair_colliding_in_every_hash_table_is_counted_once(spark):
    rows = [(1, [1.0, 2.0, 3.0], 0), (2, [2.0, 4.0, 6.0], 0), (3, [2.0, 4.0, 6.0], 0)]
    lsh = PStableLSH(projections=4, tables=300)
    actual_df = embedding_duplicates.find_near_duplicates(
        make_embeddings_df(spark, rows), hashing=lsh
    )
    assert sort_by_first_column(actual_df.collect()) == [
        (1, 2, 1, True),
        (2, 2, 1, False),
        (3, 2, 1, False),
    ]


def test_normalization_preserves_direction_at_extreme_magnitudes(spark):
    rows = [(1, [1e300, 2e300], 0), (2, [1e-300, 2e-300], 0), (3, [2.0, -1.0], 0)]
    actual_df = embedding_duplicates.find_near_duplicates(
        make_embeddings_df(spark, rows, "double")
    )
    assert sort_by_first_column(actual_df.collect()) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
    ]


def test_hnsw_graph_has_valid_layers_and_high_recall():
    rng = np.random.default_rng(2)
    points = rng.normal(size=(4200, 48))
    points[::3] = points[0] + 0.05 * points[::3]
    points = l2_normalize(points).astype(np.float32)
    indexed_vectors = points[:4000]
    query_vectors = points[4000:]
    graph = hnsw.build_graph(
        indexed_vectors, neighbours.DEGREE, neighbours.EF_CONSTRUCTION
    )
    assert [layer.shape for layer in graph.layers()] == [
        (4000, 32),
        (250, 16),
        (15, 16),
    ]
    for layer in graph.layers():
        for node, slots in enumerate(layer.tolist()):
            adjacent = [other for other in slots if other != hnsw.NO_NODE]
            assert 0 < len(adjacent) == len(set(adjacent) - {node}) and max(
                adjacent
            ) < len(layer)
    ground_truth = np.argsort(-query_vectors @ indexed_vectors.T, axis=1)[:, :5]
    actual = graph.search(query_vectors, neighbours.EF_SEARCH)
    assert (
        np.mean(
            [
                np.isin(top_k, candidates)
                for top_k, candidates in zip(ground_truth, actual)
            ]
        )
        >= 0.95
    )


def test_search_handles_ties_duplicates_and_invalid_vectors(spark):
    base_vectors = np.random.default_rng(3).normal(size=(40, 6)).tolist()
    vectors = [
        *base_vectors,
        *[base_vectors[0]] * 30,
        *INVALID_VECTORS,
        [1.0, 2.0],
        [2.0, 1.0],
        [1.0, 1.0, 1.0],
    ]
    rows = [(n, vector, None) for n, vector in enumerate(vectors, start=-5)]
    embeddings_df = make_embeddings_df(
        spark, [*rows, rows[3], (None, base_vectors[1], 0)]
    )
    index = neighbours.build_index(embeddings_df, min_shards=3)
    actual = neighbours.search(index, embeddings_df, k=5, block_queries=30).collect()
    assert sorted(map(tuple, actual)) == sorted(
        (query_id, rank, vec_id, pytest.approx(cosine, abs=1e-14))
        for query_id, candidates in compute_pairwise_cosines(rows).items()
        for rank, (cosine, vec_id) in enumerate(top_k_neighbors(candidates), start=1)
    )


def test_measured_recall_matches_brute_force_and_increases_with_ef_search(spark):
    vectors = np.random.default_rng(4).normal(size=(600, 32)).tolist()
    rows = [(n, vector, None) for n, vector in enumerate(vectors)]
    index = neighbours.build_index(
        make_embeddings_df(spark, rows), min_shards=1, degree=4
    )
    queries_df = make_embeddings_df(spark, rows[:60])
    scores = compute_pairwise_cosines(rows)
    ground_truth = {
        (query_id, vec_id)
        for query_id in range(60)
        for _, vec_id in top_k_neighbors(scores[query_id])
    }
    actual = {
        (r.query_id, r.vec_id)
        for r in neighbours.search(index, queries_df, 5, 6).collect()
    }
    low_ef_recall, high_ef_recall = (
        neighbours.measure_recall(index, queries_df, 5, ef_search)
        for ef_search in (6, 160)
    )
    assert low_ef_recall == pytest.approx(
        len(actual & ground_truth) / len(ground_truth)
    )
    assert low_ef_recall < 0.9 < high_ef_recall


def test_embedding_queries_match_brute_force_on_sample_data(spark, small_dir):
    rows = queries.read_table(spark, small_dir, "embeddings").collect()
    assert sort_by_first_column(
        queries.embedding_groups(spark, small_dir).collect()
    ) == expected_groups(rows)
    query_scores = {
        query_id: candidates
        for query_id, candidates in compute_pairwise_cosines(rows).items()
        if query_id % 50 == 0
    }
    ground_truth = {
        (query_id, vec_id)
        for query_id, candidates in query_scores.items()
        for _, vec_id in top_k_neighbors(candidates)
    }
    actual = {
        (r.query_id, r.vec_id)
        for r in queries.nearest_neighbours(spark, small_dir).collect()
    }
    assert len(actual) == len(ground_truth)
    assert len(actual & ground_truth) >= 0.95 * len(ground_truth)
