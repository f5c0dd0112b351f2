"""Balanced multiway number partitioning using the largest differencing method.

Karmarkar and Karp, "The differencing method of set partitioning", 1982.
"""

from __future__ import annotations

import heapq
from bisect import insort
from collections.abc import Sequence
from math import ceil

import numpy as np

_UNDERFULL_REPACK_RATIO = 0.25


def balanced_partition(lengths: Sequence[int], num_bins: int) -> np.ndarray:
    """Assign each length to one of at most ``num_bins`` bins with nearly equal sums.

    Each length starts as its own partial partition. The two partial partitions with the largest
    spread are merged, pairing the fullest bin of one with the emptiest of the other, until one
    remains. Each stores only its non-empty bins, as (sum, root item) in ascending order.
    """
    heap = [(-length, item, [(length, item)]) for item, length in enumerate(lengths)]
    heapq.heapify(heap)
    parents = list(range(len(lengths)))
    while len(heap) > 1:
        (_, tiebreaker, left), (_, _, right) = heapq.heappop(heap), heapq.heappop(heap)
        merged, incoming = (left, right) if len(left) >= len(right) else (right, left)
        # The fullest bins on each side pair with empty bins, so only the smallest need combining.
        overlap = max(0, len(merged) + len(incoming) - num_bins)
        pairs = zip(merged[:overlap], reversed(incoming[:overlap]))
        del merged[:overlap], incoming[:overlap]
        for (total, item), (other_total, other_item) in pairs:
            parents[other_item] = item
            incoming.append((total + other_total, item))
        for entry in incoming:
            insort(merged, entry)
        spread = merged[-1][0] - (merged[0][0] if len(merged) == num_bins else 0)
        heapq.heappush(heap, (-spread, tiebreaker, merged))

    roots = np.array(parents, np.int64)
    while not np.array_equal(roots, ancestors := roots[roots]):
        roots = ancestors
    return np.unique(roots, return_inverse=True)[1]


def pack_into_windows(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each length to a window, keeping window loads balanced and within ``capacity``.

    Starts from the lower bound on the number of windows. Overfull windows are repartitioned
    together with the least loaded ones. If an iteration does not reduce the total overflow,
    enough windows are added to hold it.
    """
    if lengths.max(initial=0) > capacity:
        raise ValueError(
            f"a piece of {lengths.max()} does not fit into a window of {capacity}"
        )
    window_ids = balanced_partition(
        lengths.tolist(), max(1, ceil(lengths.sum() / capacity))
    )
    prev_overflow = np.inf
    while (overfull := (loads := np.bincount(window_ids, lengths)) > capacity).any():
        overflow = (loads[overfull] - capacity).sum()
        num_new = ceil(overflow / capacity) if overflow >= prev_overflow else 0
        least_loaded = np.argsort(loads, kind="stable")[
            : ceil(overfull.sum() * _UNDERFULL_REPACK_RATIO)
        ]
        repack_ids = np.unique(
            np.r_[
                np.flatnonzero(overfull), least_loaded, len(loads) + np.arange(num_new)
            ]
        )
        repack_mask = np.isin(window_ids, repack_ids)
        window_ids[repack_mask] = repack_ids[
            balanced_partition(lengths[repack_mask].tolist(), len(repack_ids))
        ]
        prev_overflow = overflow
    return np.unique(window_ids, return_inverse=True)[1]
