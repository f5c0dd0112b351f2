"""A hierarchical navigable small-world (HNSW) index over one shard's unit vectors, in flat arrays.

Malkov and Yashunin, "Efficient and robust approximate nearest neighbor search using hierarchical
navigable small world graphs", TPAMI 2020. Searches are vectorized across queries, and nodes are
inserted in batches that are small relative to the current graph.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from airshed.llm.arrays import concat_ranges

NO_NODE = -1

_INSERT_BATCH_SIZE = 256
_COSINE_RANGE = 2


class HnswGraph(NamedTuple):
    """An HNSW graph whose layer ``l`` holds the first ``len(vectors) // degree**l`` nodes.

    Nodes are in random order. Node 0 is in every layer and is the search entry point.
    ``neighbours`` concatenates the adjacency lists of all layers, with ``2 * degree`` slots per
    node in the base layer and ``degree`` in the upper layers.
    """

    vectors: np.ndarray
    neighbours: np.ndarray
    degree: int

    def layers(self) -> list[np.ndarray]:
        """Return a view of each layer, base layer first, with one adjacency row per node."""
        shapes = _compute_layer_shapes(len(self.vectors), self.degree)
        flat_layers = np.split(
            self.neighbours,
            np.cumsum([num_nodes * width for num_nodes, width in shapes]),
        )
        return [layer.reshape(shape) for layer, shape in zip(flat_layers, shapes)]

    def search(self, queries: np.ndarray, ef_search: int) -> np.ndarray:
        """Return ``ef_search`` approximate nearest neighbours per query, padded with ``NO_NODE``."""
        base_layer, *upper_layers = self.layers()
        results = []
        for batch in np.array_split(queries, 1 + len(queries) // _INSERT_BATCH_SIZE):
            entry_points = np.zeros((len(batch), 1), np.int32)
            for layer in reversed(upper_layers):
                entry_points = _search_layer(
                    self.vectors, layer, batch, entry_points, 1
                )
            results.append(
                _search_layer(self.vectors, base_layer, batch, entry_points, ef_search)
            )
        return np.concatenate(results)


def build_graph(vectors: np.ndarray, degree: int, ef_construction: int) -> HnswGraph:
    """Index randomly ordered unit vectors, considering ``ef_construction`` candidates per node."""
    num_slots = sum(
        num_nodes * width
        for num_nodes, width in _compute_layer_shapes(len(vectors), degree)
    )
    graph = HnswGraph(vectors, np.full(num_slots, NO_NODE, np.int32), degree)
    inserted = 1
    while inserted < len(vectors):
        batch = np.arange(
            inserted,
            min(len(vectors), inserted + min(_INSERT_BATCH_SIZE, 1 + inserted // 4)),
        )
        entry_points = np.zeros((len(batch), 1), np.int32)
        for layer in reversed(graph.layers()):
            entry_points = _search_layer(
                vectors, layer, vectors[batch], entry_points, 1
            )
            if len(nodes := batch[batch < len(layer)]):
                start_nodes = entry_points[: len(nodes)]
                candidates = _search_layer(
                    vectors, layer, vectors[nodes], start_nodes, ef_construction
                )
                _add_bidirectional_links(
                    vectors,
                    layer,
                    nodes,
                    _select_diverse_neighbours(vectors, nodes, candidates, degree),
                )
        inserted += len(batch)
    return graph


def _compute_layer_shapes(num_nodes: int, degree: int) -> list[tuple[int, int]]:
    shapes = [(num_nodes, 2 * degree)]
    while (num_nodes := num_nodes // degree) > 1:
        shapes.append((num_nodes, degree))
    return shapes


def _search_layer(
    vectors: np.ndarray,
    layer: np.ndarray,
    queries: np.ndarray,
    entry_points: np.ndarray,
    ef: int,
) -> np.ndarray:
    """Run a best-first beam search until each query's ``ef`` nearest nodes are all expanded."""
    nodes = np.pad(entry_points, ((0, 0), (0, ef - 1)), constant_values=NO_NODE)
    similarities = _cosine_similarity(vectors, queries, nodes)
    unexpanded = nodes != NO_NODE
    visited = np.zeros((len(queries), len(layer) + 1), bool)
    np.put_along_axis(visited, nodes, True, axis=1)
    while len(active := np.flatnonzero(unexpanded.any(axis=1))):
        best = np.where(unexpanded[active], similarities[active], -np.inf).argmax(
            axis=1
        )
        unexpanded[active, best] = False
        neighbours = layer[nodes[active, best]]
        neighbours[visited[active[:, None], neighbours]] = NO_NODE
        visited[active[:, None], neighbours] = True
        updates = (
            neighbours,
            _cosine_similarity(vectors, queries[active], neighbours),
            neighbours != NO_NODE,
        )
        beams = nodes, similarities, unexpanded
        merged = [
            np.hstack([beam[active], update]) for beam, update in zip(beams, updates)
        ]
        top_indices = np.argpartition(merged[1], -ef, axis=1)[:, -ef:]
        top_indices = top_indices + merged[1].shape[1] * np.arange(len(active))[:, None]
        for beam, candidates in zip(beams, merged):
            beam[active] = candidates.take(top_indices)
    return nodes


def _cosine_similarity(
    vectors: np.ndarray, queries: np.ndarray, nodes: np.ndarray
) -> np.ndarray:
    dot_products = (vectors.take(nodes, axis=0) @ queries[:, :, None])[:, :, 0]
    return np.where(nodes == NO_NODE, -np.inf, dot_products)


def _select_diverse_neighbours(
    vectors: np.ndarray, nodes: np.ndarray, candidates: np.ndarray, k: int
) -> np.ndarray:
    """Select ``k`` neighbours per node, preferring those closer to it than to any already selected.

    This heuristic keeps links in all directions, so dense clusters stay connected to the rest of
    the graph. Remaining slots are backfilled with the nearest pruned candidates, so near-duplicates
    do not link only to their original.
    """
    priority = _cosine_similarity(vectors, vectors[nodes], candidates)
    candidate_vectors = vectors.take(candidates, axis=0)
    prune_mask = (
        candidate_vectors @ candidate_vectors.transpose(0, 2, 1) > priority[:, None, :]
    )
    pruned_priority = priority - _COSINE_RANGE
    rows = np.arange(len(nodes))
    selected = np.full((len(nodes), k), NO_NODE, np.int32)
    for slot in range(k):
        best = priority.argmax(axis=1)
        selected[:, slot] = np.where(
            priority[rows, best] > -np.inf, candidates[rows, best], NO_NODE
        )
        priority[rows, best] = pruned_priority[rows, best] = -np.inf
        priority = np.where(prune_mask[rows, best], pruned_priority, priority)
    return selected


def _add_bidirectional_links(
    vectors: np.ndarray, layer: np.ndarray, nodes: np.ndarray, neighbours: np.ndarray
) -> None:
    """Link new nodes and their neighbours in both directions, pruning overfull adjacency lists."""
    layer[nodes, : neighbours.shape[1]] = neighbours
    rows, slots = np.nonzero(neighbours != NO_NODE)
    order = np.argsort(neighbours[rows, slots], kind="stable")
    sources = nodes[rows[order]]
    targets = neighbours[rows, slots][order]
    _, counts = np.unique(targets, return_counts=True)
    edge_rank = concat_ranges(np.zeros_like(counts), counts)
    max_degree = layer.shape[1]
    for start in range(0, counts.max(initial=0), max_degree):
        in_batch = (edge_rank >= start) & (edge_rank < start + max_degree)
        batch_targets, target_idx = np.unique(targets[in_batch], return_inverse=True)
        incoming = np.full(
            (len(batch_targets), edge_rank[in_batch].max() - start + 1),
            NO_NODE,
            np.int32,
        )
        incoming[target_idx, edge_rank[in_batch] - start] = sources[in_batch]
        adjacency = -np.sort(-np.hstack([layer[batch_targets], incoming]), axis=1)
        overfull = np.flatnonzero(adjacency[:, max_degree] != NO_NODE)
        for chunk in np.array_split(overfull, 1 + len(overfull) // _INSERT_BATCH_SIZE):
            adjacency[chunk, :max_degree] = _select_diverse_neighbours(
                vectors, batch_targets[chunk], adjacency[chunk], max_degree
            )
        layer[batch_targets] = adjacency[:, :max_degree]
