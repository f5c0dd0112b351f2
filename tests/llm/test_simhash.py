"""Tests for SimHash fingerprints and pigeonhole search against brute-force pairwise comparison."""

from __future__ import annotations

import random
from itertools import combinations, product

import numpy as np
import pytest
import xxhash

from airshed.llm import pigeonhole, queries, simhash
from tests.llm.corpus import (
    make_edge_case_rows,
    make_documents_df,
    sort_by_first_column,
    generate_text,
    reference_connected_components,
)


def reference_simhash(text):
    words = (text or "").encode().lower().split()
    shingles = [
        b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def expected_groups(fingerprints, max_distance=4):
    pairs = combinations(fingerprints, 2)
    edges = [(a, b) for (a, x), (b, y) in pairs if (x ^ y).bit_count() <= max_distance]
    component_by_id = reference_connected_components(
        [doc_id for doc_id, _ in fingerprints], edges
    )
    return [(doc_id, bits, component_by_id[doc_id]) for doc_id, bits in fingerprints]


def flip_random_bits(rng, bits, count):
    return bits ^ sum(1 << bit for bit in rng.sample(range(64), count))


def test_groups_and_deduplicates_edge_case_documents(spark):
    original = generate_text(7, 800)
    rows = make_edge_case_rows(
        [original, original.upper(), original + " more", "ONE\ttwo three"]
    )
    rows += [
        (50, generate_text(8, 40)),
        (50, generate_text(9, 40)),
        (51, generate_text(9, 40)),
    ]
    expected = expected_groups(
        [(n, reference_simhash(text)) for n, text in rows if n is not None]
    )
    docs_df = make_documents_df(spark, rows)
    actual = simhash.near_duplicates(docs_df).collect()
    assert sort_by_first_column(actual) == sort_by_first_column(
        (n, to_signed_int64(bits), group) for n, bits, group in expected
    )
    deduplicated_df = simhash.keep_one_of_each(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        {row[2] for row in expected}
    )


@pytest.mark.parametrize(
    "distance, partitions, tile",
    [(4, 3, 128), (4, 2, 1024), (6, 4, 4096), (0, 2, 4096)],
)
def test_clustering_matches_brute_force_on_skewed_fingerprints(
    spark, distance, partitions, tile
):
    rng = random.Random(distance)
    base_fingerprints = [rng.getrandbits(64) for _ in range(300)]
    near_threshold = [
        flip_random_bits(rng, bits, distance + n % 2)
        for n, bits in enumerate(base_fingerprints)
    ]
    dense_cluster = [
        flip_random_bits(rng, base_fingerprints[0], rng.randrange(7))
        for _ in range(600)
    ]
    shared_prefix = [rng.getrandbits(22) for _ in range(300)]
    chain = [base_fingerprints[1]]
    for _ in range(60):
        chain.append(flip_random_bits(rng, chain[-1], distance))
    fingerprints = list(
        enumerate(
            [
                *base_fingerprints,
                *near_threshold,
                *dense_cluster,
                *shared_prefix,
                *chain,
                2**64 - 1,
            ]
        )
    )
    rows = [(doc_id, to_signed_int64(bits)) for doc_id, bits in fingerprints]
    fingerprints_df = spark.createDataFrame(rows, ["doc_id", "fingerprint"])
    actual_df = simhash.cluster_fingerprints(
        fingerprints_df, distance, partitions=partitions, tile_entries=tile
    )
    expected = {
        doc_id: group for doc_id, _, group in expected_groups(fingerprints, distance)
    }
    assert {row.doc_id: row.component_id for row in actual_df.collect()} == expected


def test_edge_count_is_linear_in_cluster_size(spark):
    cluster = [sum(1 << bit for bit in pair) for pair in combinations(range(50), 2)]
    nodes_df = spark.createDataFrame(
        enumerate(cluster), "node bigint, fingerprint bigint"
    )
    assert (
        len(cluster) - 1
        <= pigeonhole.find_spanning_edges(nodes_df, 4).count()
        < 10 * len(cluster)
    )


def test_bit_partition_count_decreases_with_corpus_size():
    assert [
        pigeonhole.choose_partition_count(10**power, 4) for power in (0, 7, 10)
    ] == [3, 3, 2]


def test_thresholds_minimize_cost_under_pigeonhole_constraint():
    costs = np.random.default_rng(0).random((3, 6, 40)).cumsum(axis=1)
    valid_allocations = [
        units for units in product(range(6), repeat=3) if sum(units) == 5
    ]
    for query_costs, thresholds in zip(
        costs.transpose(2, 0, 1), pigeonhole.allocate_thresholds(costs).T
    ):
        assert tuple(thresholds + 1) == min(
            valid_allocations, key=lambda units: query_costs[range(3), units].sum()
        )


def test_correlated_bits_share_a_partition_with_high_estimated_cost(spark):
    rng = random.Random(0)
    correlated_mask = sum(1 << bit for bit in range(0, 63, 3))
    fingerprints = [
        rng.getrandbits(63) & ~correlated_mask | correlated_mask * rng.randrange(2)
        for _ in range(3000)
    ]
    nodes_df = spark.createDataFrame(
        enumerate(fingerprints), "node bigint, fingerprint bigint"
    )
    plan = pigeonhole.plan_search(nodes_df, max_distance=4, count=3, cell_entries=512)
    assert sorted(plan.partitions[0]) == list(range(0, 63, 3))
    assert sorted(np.concatenate(plan.partitions)) == list(range(64))
    costs = plan.costs(np.array(fingerprints, np.uint64))
    assert (costs[0, 1] > 50 * costs[1, 1]).all()
    thresholds = pigeonhole.allocate_thresholds(costs)
    assert (thresholds.sum(axis=0) == 4 - 3 + 1).all()


def test_simhash_groups_query_formats_fingerprints_as_hex(spark, small_dir):
    docs = queries.read_table(spark, small_dir, "documents").collect()
    expected = expected_groups(
        [(doc.doc_id, reference_simhash(doc.text)) for doc in docs]
    )
    actual = queries.simhash_groups(spark, small_dir).collect()
    assert sort_by_first_column(actual) == sort_by_first_column(
        (n, f"{bits:016x}", group) for n, bits, group in expected
    )
