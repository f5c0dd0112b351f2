"""Approximate nearest neighbour search by cosine similarity, with one HNSW graph per shard.

Vectors are hash-partitioned by id, so shards are balanced for any data distribution. Each query
block searches every shard, and the per-shard top-k results are merged by exact cosine similarity.
"""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    explode,
    lit,
    row_number,
    sequence,
    size,
    zeroifnull,
)

from airshed.llm import hnsw
from airshed.llm.arrays import (
    to_list_array,
    flatten_lists,
    list_sizes,
    offsets,
    concat_ranges,
)
from airshed.llm.frames import hash_bucket, deduplicate_by_key
from airshed.llm.vectors import (
    to_scaled_matrix,
    cosine_similarities,
    is_valid_embedding,
    l2_normalize,
)
from airshed.sources.scratch import materialize

VECTORS_PER_SHARD = 8192
MIN_SHARDS = 12
DEGREE = 16
EF_CONSTRUCTION = 64
EF_SEARCH = 160
QUERIES_PER_BLOCK = 32_768

_QUERY_BATCH_SIZE = 512
_INDEX_SCHEMA = (
    "shard bigint, dimensions int, degree int, node int, vec_ids array<bigint>, "
    "embedding array<double>, neighbours array<int>"
)
_MATCHES_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)

# Returns the candidate nodes for each query, given a shard's graph, its vectors and the queries.
_CandidateGenerator = Callable[[hnsw.HnswGraph, np.ndarray, np.ndarray], np.ndarray]


def build_index(
    embeddings: DataFrame,
    vectors_per_shard: int = VECTORS_PER_SHARD,
    min_shards: int = MIN_SHARDS,
    degree: int = DEGREE,
    ef_construction: int = EF_CONSTRUCTION,
) -> DataFrame:
    """Build a materialized index with one row per node, which can be saved and reused.

    Each node holds the ids of identical vectors in its shard and a flat ``neighbours`` array,
    ordered from the bottom layer up. Vectors that have a null id or fail :func:`is_valid_embedding`
    are dropped. Rows are deduplicated by id, keeping the smallest vector.
    """
    shard_count = max(min_shards, ceil(embeddings.count() / vectors_per_shard))

    def index_shard(rows: pa.Table) -> pa.Table:
        return _build_shard(rows.sort_by("vec_id"), degree, ef_construction)

    sharded = _prepare_vectors(embeddings).withColumn(
        "shard", hash_bucket(shard_count, "vec_id")
    )
    return materialize(
        sharded.groupBy("shard", "dimensions").applyInArrow(index_shard, _INDEX_SCHEMA)
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    ef_search: int = EF_SEARCH,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query, excluding its own ``vec_id``.

    Returns ``query_id``, 1-based ``rank``, ``vec_id`` and ``score`` (double-precision cosine
    similarity). Ties go to the smaller id. Queries are cleaned like indexed vectors and compared
    only with vectors of the same dimension. A query with no matches produces no rows.
    """
    ef_search = max(ef_search, k + 1)

    def search_graph(
        graph: hnsw.HnswGraph, matrix: np.ndarray, query_vectors: np.ndarray
    ) -> np.ndarray:
        return graph.search(_to_unit_vectors(query_vectors), ef_search)

    return _search_all_shards(index, queries, k, search_graph, block_queries)


def measure_recall(
    index: DataFrame, queries: DataFrame, k: int, ef_search: int = EF_SEARCH
) -> float:
    """Return the recall@k of :func:`search`, or 1 if there are no true neighbours.

    Ground truth comes from a brute-force search of every shard for each query block.
    """

    def search_brute_force(
        graph: hnsw.HnswGraph, matrix: np.ndarray, query_vectors: np.ndarray
    ) -> np.ndarray:
        distances = -query_vectors @ l2_normalize(matrix).T
        return np.argpartition(distances, min(k, len(matrix) - 1), axis=1)[:, : k + 1]

    ground_truth = _search_all_shards(
        index, queries, k, search_brute_force, QUERIES_PER_BLOCK
    )
    retrieved = search(index, queries, k, ef_search).select(
        "query_id", "vec_id", lit(1).alias("hit")
    )
    hits = ground_truth.join(retrieved, ["query_id", "vec_id"], "left")
    return hits.agg(coalesce(avg(zeroifnull("hit")), lit(1.0))).first()[0]


def _search_all_shards(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    get_candidates: _CandidateGenerator,
    block_queries: int,
) -> DataFrame:
    block_count = max(1, ceil(queries.count() / block_queries))
    shard_count = 1 + index.agg(zeroifnull(F.max("shard"))).first()[0]
    query_blocks = _prepare_vectors(queries).withColumn(
        "block", hash_bucket(block_count, "vec_id")
    )
    query_blocks = query_blocks.withColumn("shard", _explode_range(shard_count))
    replicated_index = index.withColumn("block", _explode_range(block_count))

    def search_cogroup(nodes: pa.Table, block: pa.Table) -> pa.Table:
        if not len(nodes) or not len(block):
            return _MATCHES_SCHEMA.empty_table()
        return _search_shard(nodes.sort_by("node"), block, k, get_candidates)

    group_keys = "shard", "dimensions", "block"
    cogrouped = replicated_index.groupBy(*group_keys).cogroup(
        query_blocks.groupBy(*group_keys)
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        cogrouped.applyInArrow(
            search_cogroup, "query_id bigint, vec_id bigint, score double"
        )
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1).cast("bigint")))


def _prepare_vectors(embeddings: DataFrame) -> DataFrame:
    valid_rows = embeddings.select(col("vec_id").cast("bigint"), "embedding").filter(
        is_valid_embedding()
    )
    return deduplicate_by_key(valid_rows, "vec_id", "embedding").withColumn(
        "dimensions", size("embedding")
    )


def _build_shard(rows: pa.Table, degree: int, ef_construction: int) -> pa.Table:
    matrix = to_scaled_matrix(rows["embedding"]) + 0.0
    unique_vectors, inverse, id_counts = np.unique(
        matrix, axis=0, return_inverse=True, return_counts=True
    )
    ids = to_list_array(
        rows["vec_id"].to_numpy()[np.argsort(inverse, kind="stable")], id_counts
    )
    order = np.random.RandomState(0).permutation(len(unique_vectors))
    graph = hnsw.build_graph(
        _to_unit_vectors(unique_vectors[order]), degree, ef_construction
    )
    slot_nodes = _slot_node_ids(graph)
    neighbours = graph.neighbours[np.argsort(slot_nodes, kind="stable")]
    return pa.table(
        {
            "shard": rows["shard"][: len(order)],
            "dimensions": rows["dimensions"][: len(order)],
            "degree": np.full(len(order), degree, np.int32),
            "node": np.arange(len(order), dtype=np.int32),
            "vec_ids": ids.take(order),
            "embedding": to_list_array(
                unique_vectors[order].ravel(), np.full(len(order), matrix.shape[1])
            ),
            "neighbours": to_list_array(neighbours, np.bincount(slot_nodes)),
        }
    )


def _search_shard(
    nodes: pa.Table, queries: pa.Table, k: int, get_candidates: _CandidateGenerator
) -> pa.Table:
    matrix = to_scaled_matrix(nodes["embedding"])
    neighbours = flatten_lists(nodes["neighbours"])
    graph = hnsw.HnswGraph(
        _to_unit_vectors(matrix), np.empty_like(neighbours), nodes["degree"][0].as_py()
    )
    graph.neighbours[np.argsort(_slot_node_ids(graph), kind="stable")] = neighbours
    ids = flatten_lists(nodes["vec_ids"])
    id_counts = list_sizes(nodes["vec_ids"])

    def search_batch(batch: pa.Table) -> pa.Table:
        query_vectors = to_scaled_matrix(batch["embedding"])
        candidates = get_candidates(graph, matrix, query_vectors)
        query_idx, slot_idx = np.nonzero(candidates != hnsw.NO_NODE)
        node_idx = candidates[query_idx, slot_idx]
        # Identical vectors tie on score, so only a node's smallest ids can be in the top k.
        capped_counts = np.minimum(id_counts[node_idx], k + 1)
        query_ids = np.repeat(batch["vec_id"].to_numpy()[query_idx], capped_counts)
        scores = np.repeat(
            cosine_similarities(query_vectors, query_idx, matrix, node_idx),
            capped_counts,
        )
        return _select_top_k(
            query_ids,
            ids[concat_ranges(offsets(id_counts)[node_idx], capped_counts)],
            scores,
            k,
        )

    starts = range(0, len(queries), _QUERY_BATCH_SIZE)
    return pa.concat_tables(
        search_batch(queries.slice(start, _QUERY_BATCH_SIZE)) for start in starts
    )


def _select_top_k(
    query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int
) -> pa.Table:
    order = np.lexsort((vec_ids, -scores, query_ids))
    order = order[vec_ids[order] != query_ids[order]]
    top_k = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    return pa.table(
        [query_ids[top_k], vec_ids[top_k], scores[top_k]], schema=_MATCHES_SCHEMA
    )


def _to_unit_vectors(matrix: np.ndarray) -> np.ndarray:
    return l2_normalize(matrix).astype(np.float32)


def _slot_node_ids(graph: hnsw.HnswGraph) -> np.ndarray:
    """Return the source node id for each slot in the graph's flat adjacency array."""
    return np.concatenate(
        [np.indices(layer.shape)[0].ravel() for layer in graph.layers()]
    )
