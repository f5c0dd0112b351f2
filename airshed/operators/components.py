"""Connected components for graphs of any size and diameter.

Each contraction pass maps every node to a leader, a representative node in the same component.
The first pass runs union-find on each chunk of the sorted edges, which does nearly all the work
when neighbours have similar IDs, as grid cells do. Later passes use randomised contraction
(Bögeholz, Brand and Todor, "In-database connected component analysis", ICDE 2020), which removes a
constant fraction of the nodes of any graph, even a long chain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from airshed.operators.joins import lookup_join
from airshed.sources.scratch import materialize

# Maximum number of edges per in-memory union-find (8 MB).
EDGES_PER_CHUNK = 500_000

_LEADER_SCHEMA = "node bigint, leader bigint"


def connected_components(
    edges_df: DataFrame, chunk_size: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Find the connected components of an undirected edge list given as two BIGINT columns.

    Returns ``node`` and ``component``, the component's smallest node ID, for each node with an edge.
    """
    local_labels_df = materialize(
        edges_df.toDF("a", "b")
        .repartitionByRange(least("a", "b"), greatest("a", "b"))
        .sortWithinPartitions(least("a", "b"))
        .mapInArrow(
            lambda batches: _union_find_chunks(batches, chunk_size), _LEADER_SCHEMA
        )
    )
    # A node that appears in multiple chunks connects its leaders from those chunks.
    min_leaders_df = local_labels_df.groupBy("node").agg(F.min("leader").alias("first"))
    leader_edges_df = lookup_join(local_labels_df, min_leaders_df, "node").filter(
        col("leader") != col("first")
    )
    components_df = _contract_graph(
        leader_edges_df.select("first", "leader").distinct().toDF("a", "b"), chunk_size
    )
    labelled_df = lookup_join(
        min_leaders_df, components_df.toDF("first", "component"), "first", "left"
    )
    return labelled_df.select("node", coalesce("component", "first").alias("component"))


def _contract_graph(edges_df: DataFrame, chunk_size: int) -> DataFrame:
    """Return each ``node`` with the smallest node ID in its component as ``leader``."""
    edges_df = materialize(edges_df)
    leaders_by_pass: list[DataFrame] = []
    while edges_df.count() > chunk_size:
        leaders_by_pass.append(
            materialize(_select_random_leaders(edges_df, seed=len(leaders_by_pass)))
        )
        edges_df = materialize(_relabel_edges(edges_df, leaders_by_pass[-1]))

    # The count above guarantees that the remaining edges fit in a single chunk.
    labels_df = materialize(
        edges_df.groupBy().applyInArrow(_label_local_components, _LEADER_SCHEMA)
    )
    if not leaders_by_pass:
        return labels_df
    for leaders_df in reversed(leaders_by_pass):
        joined_df = leaders_df.join(labels_df.toDF("leader", "root"), "leader", "left")
        labels_df = materialize(
            joined_df.select("node", coalesce("root", "leader").alias("leader"))
        )
    min_nodes_df = labels_df.groupBy("leader").agg(F.min("node").alias("smallest"))
    return lookup_join(labels_df, min_nodes_df, "leader").select(
        "node", col("smallest").alias("leader")
    )


def _select_random_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    """Select each node's leader: the node with the smallest hash among itself and its neighbours."""
    a_has_lower_hash = xxhash64(lit(seed), "a") < xxhash64(lit(seed), "b")
    candidates_df = edges_df.select(
        when(a_has_lower_hash, col("a")).otherwise(col("b")).alias("leader"),
        explode(array("a", "b")).alias("node"),
    )
    min_hash_leader = min_by("leader", xxhash64(lit(seed), "leader"))
    return candidates_df.groupBy("node").agg(min_hash_leader.alias("leader"))


def _relabel_edges(edges_df: DataFrame, leaders_df: DataFrame) -> DataFrame:
    """Replace each endpoint with its leader, dropping self-loops and duplicate edges."""
    return (
        edges_df.join(leaders_df.toDF("a", "leader_a"), "a")
        .join(leaders_df.toDF("b", "leader_b"), "b")
        .filter(col("leader_a") != col("leader_b"))
        .select(
            least("leader_a", "leader_b").alias("a"),
            greatest("leader_a", "leader_b").alias("b"),
        )
        .distinct()
    )


def _union_find_chunks(
    batches: Iterator[pa.RecordBatch], chunk_size: int
) -> Iterator[pa.RecordBatch]:
    buffer = pa.table(dict.fromkeys("ab", pa.array([], pa.int64())))
    for batch in batches:
        buffer = pa.concat_tables(
            [buffer, pa.table(batch.columns, buffer.column_names)]
        )
        while len(buffer) >= chunk_size:
            yield from _label_local_components(buffer.slice(0, chunk_size)).to_batches()
            buffer = buffer.slice(chunk_size)
    yield from _label_local_components(buffer).to_batches()


def _label_local_components(edges: pa.Table) -> pa.Table:
    endpoints = np.concatenate([edges["a"].to_numpy(), edges["b"].to_numpy()])
    nodes, indices = np.unique(endpoints, return_inverse=True)
    roots = union_find(np.arange(len(nodes)), *np.split(indices, 2))
    return pa.table({"node": nodes, "leader": nodes[roots]})


def union_find(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return each node's smallest reachable node after merging edges ``a``-``b`` into ``roots``.

    Vectorised union-find: attach each larger root to a smaller one, then apply path compression.
    """
    roots = roots.copy()
    while (roots_differ := roots[a] != roots[b]).any():
        a = roots[a[roots_differ]]
        b = roots[b[roots_differ]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots
