"""Hamming-distance similarity join on 64-bit fingerprints, by the generalized pigeonhole principle.

If the bits are split into m partitions whose thresholds (each >= -1) sum to ``distance - m + 1``,
any two fingerprints within that distance are within the threshold in at least one partition.
Correlated bits are grouped, and thresholds are chosen per fingerprint to minimize the estimated
candidate count (Qin et al., "GPH: similarity search in Hamming space", ICDE 2018). The estimates
affect only performance and never cause false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count_if, explode, lit, sequence, when

from airshed.llm.arrays import iter_matching_key_pairs
from airshed.llm.frames import Batches, aggregate_counts, hash_bucket, with_split_counts
from airshed.operators.components import union_find

FINGERPRINT_BITS = 64

# Candidate counts are estimated from exact histograms of at most this many bits at a time.
_HISTOGRAM_BITS = 11
# Looking up one key takes about as long as verifying this many candidates.
_PROBE_COST = 8
_PROBES_PER_ENTRY = 8
_KEY_BATCH_SIZE = 1 << 19

# Sentinel ``slack`` value that marks a row as an index entry rather than a probe.
_INDEX_ENTRY_MARKER = -1
_CELL_ROWS_SCHEMA = "cell bigint, node bigint, fingerprint bigint, slack tinyint"


def find_spanning_edges(
    nodes: DataFrame,
    max_distance: int,
    partitions: int | None = None,
    tile_entries: int = 4096,
) -> DataFrame:
    """Return edges ``a, b`` spanning the connected components of pairs within ``max_distance``.

    ``nodes`` is a materialized table of ``node`` and distinct ``fingerprint``. The index is split
    into cells by each partition's leading bits, and skewed cells into tiles of ``tile_entries``.
    Each tile runs union-find on its verified pairs and emits one edge per node, not every pair.
    """
    plan = plan_search(nodes, max_distance, partitions, max(1, tile_entries // 8))
    is_entry = col("slack") == _INDEX_ENTRY_MARKER
    cell_rows = with_split_counts(
        nodes.mapInArrow(plan.entries_and_probes, _CELL_ROWS_SCHEMA),
        "cell",
        entry_stripes=count_if(is_entry) / tile_entries,
        probe_stripes=count_if(~is_entry) / (_PROBES_PER_ENTRY * tile_entries),
    )

    def salt_or_replicate(count: str, is_salted_side: Column) -> Column:
        salt = array(hash_bucket(col(count), "fingerprint"))
        return explode(
            when(is_salted_side, salt).otherwise(sequence(lit(0), col(count) - 1))
        )

    def verify_tile(tile: pa.Table) -> pa.Table:
        return plan.verified_edges(tile)

    return (
        cell_rows.withColumn(
            "entry_stripe", salt_or_replicate("entry_stripes", is_entry)
        )
        .withColumn("probe_stripe", salt_or_replicate("probe_stripes", ~is_entry))
        .drop("entry_stripes", "probe_stripes")
        .groupBy("cell", "entry_stripe", "probe_stripe")
        .applyInArrow(verify_tile, "a bigint, b bigint")
    )


@dataclass(frozen=True)
class SearchPlan:
    """Bit partitions, statistics for cost estimation, and the prefix length that selects a cell.

    ``shares[p][r][d, v]`` is the fraction of fingerprints whose ``r``-th run of bits in partition
    ``p`` is at Hamming distance ``d`` from the value ``v``.
    """

    max_distance: int
    total: int
    partitions: list[np.ndarray]
    shares: list[list[np.ndarray]]
    cell_bits: int

    def costs(self, fingerprints: np.ndarray) -> np.ndarray:
        """Estimate search costs, indexed by ``[partition, threshold + 1, fingerprint]``."""
        n_distances = self.max_distance + 1
        costs = np.zeros((len(self.partitions), n_distances + 1, len(fingerprints)))
        for cost, bits, tables in zip(costs, self.partitions, self.shares):
            distance_pmf = np.eye(n_distances, 1)
            for run, table in zip(_split_bit_runs(bits), tables):
                run_pmf = table[:, extract_bits(fingerprints, run)]
                distance_pmf = np.array(
                    [
                        (distance_pmf[: d + 1] * run_pmf[d::-1]).sum(axis=0)
                        for d in range(n_distances)
                    ]
                )
            key_counts = np.array([[comb(len(bits), d)] for d in range(n_distances)])
            cost[1:] = np.cumsum(
                self.total * distance_pmf + _PROBE_COST * key_counts, axis=0
            )
        return costs

    def entries_and_probes(self, batches: Batches) -> Batches:
        """Emit an index entry per partition and a probe for each cell within the threshold.

        A probe's ``slack`` is the distance budget remaining for the bits after the cell prefix.
        """
        for batch in batches:
            fingerprints = _unsigned_fingerprints(batch)
            thresholds = allocate_thresholds(self.costs(fingerprints))
            for partition_idx, (bits, threshold) in enumerate(
                zip(self.partitions, thresholds)
            ):
                entry_cells = partition_idx << self.cell_bits | extract_bits(
                    fingerprints, bits[: self.cell_bits]
                )
                yield _build_cell_rows(
                    batch, entry_cells, np.full(len(batch), _INDEX_ENTRY_MARKER)
                )
                for distance in range(threshold.max(initial=-1) + 1):
                    eligible = np.flatnonzero(threshold >= distance)
                    masks = _bit_flip_masks(self.cell_bits, distance)
                    probe_idx = np.repeat(eligible, len(masks))
                    probe_cells = (entry_cells[eligible, None] ^ masks).ravel()
                    yield _build_cell_rows(
                        batch.take(probe_idx),
                        probe_cells,
                        threshold[probe_idx] - distance,
                    )

    def verified_edges(self, tile: pa.Table) -> pa.Table:
        fingerprints, first_idx, inverse = np.unique(
            _unsigned_fingerprints(tile), return_index=True, return_inverse=True
        )
        roots = np.arange(len(fingerprints))
        for a, b in self._candidates(tile, fingerprints, inverse):
            is_match = (a < b) & (
                np.bitwise_count(fingerprints[a] ^ fingerprints[b]) <= self.max_distance
            )
            roots = union_find(roots, a[is_match], b[is_match])
        nodes = tile["node"].to_numpy()[first_idx]
        is_non_root = nodes != nodes[roots]
        return pa.table({"a": nodes[is_non_root], "b": nodes[roots][is_non_root]})

    def _candidates(
        self, tile: pa.Table, fingerprints: np.ndarray, inverse: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        bits = self.partitions[tile["cell"][0].as_py() >> self.cell_bits][
            self.cell_bits :
        ]
        keys = extract_bits(fingerprints, bits)
        slack = tile["slack"].to_numpy()
        entries = inverse[slack == _INDEX_ENTRY_MARKER]
        for distance in range(slack.max() + 1):
            eligible = inverse[slack >= distance]
            masks = _bit_flip_masks(len(bits), distance)
            for probes in np.array_split(
                eligible, 1 + len(eligible) * len(masks) // _KEY_BATCH_SIZE
            ):
                for i, j in iter_matching_key_pairs(
                    (keys[probes, None] ^ masks).ravel(), keys[entries]
                ):
                    yield probes[i // len(masks)], entries[j]


def plan_search(
    nodes: DataFrame, max_distance: int, count: int | None, cell_entries: int
) -> SearchPlan:
    """Build a plan from fingerprint histograms, with ``count`` partitions (automatic if None)."""
    total = max(1, nodes.count())
    count = count or choose_partition_count(total, max_distance)
    if (
        not 2 <= count <= FINGERPRINT_BITS // 2
        or not 0 <= max_distance < FINGERPRINT_BITS
    ):
        raise ValueError(f"cannot search distance {max_distance} in {count} partitions")

    def count_bit_pairs(batch: pa.RecordBatch, table: np.ndarray) -> None:
        bits = (
            _unsigned_fingerprints(batch)[:, None]
            >> np.arange(FINGERPRINT_BITS, dtype=np.uint64)
            & 1
        )
        table += (bits.T.astype(float) @ bits.astype(float)).astype(np.int64)

    partitions = group_correlated_bits(
        aggregate_counts(nodes, count_bit_pairs, (FINGERPRINT_BITS, FINGERPRINT_BITS))
        / total,
        count,
    )
    runs = [run for bits in partitions for run in _split_bit_runs(bits)]

    def update_histograms(batch: pa.RecordBatch, table: np.ndarray) -> None:
        for run, histogram in zip(runs, table):
            np.add.at(histogram, extract_bits(_unsigned_fingerprints(batch), run), 1)

    histograms = iter(
        aggregate_counts(nodes, update_histograms, (len(runs), 1 << _HISTOGRAM_BITS))
        / total
    )
    distance_tables = [
        [
            _build_distance_table(next(histograms), len(run), max_distance)
            for run in _split_bit_runs(bits)
        ]
        for bits in partitions
    ]
    cell_bits = min((total // cell_entries).bit_length(), FINGERPRINT_BITS // count)
    return SearchPlan(max_distance, total, partitions, distance_tables, cell_bits)


def choose_partition_count(total: int, max_distance: int) -> int:
    """Return the lowest-cost partition count for ``total`` uniformly distributed fingerprints.

    Wider partitions need more probes but yield fewer candidates, so they suit larger corpora.
    The count is capped to avoid all-zero thresholds, which would leave nothing to allocate.
    """

    def estimate_cost(count: int) -> float:
        width = FINGERPRINT_BITS // count
        budgets = np.array_split(range(max_distance + 1), count)
        probe_count = sum(
            comb(width, d) for budget in budgets for d in range(len(budget))
        )
        return probe_count * (_PROBE_COST + total / 2**width)

    return min(range(2, max(2, max_distance // 2 + 1) + 1), key=estimate_cost)


def group_correlated_bits(cooccurrence: np.ndarray, count: int) -> list[np.ndarray]:
    """Group bits into partitions of nearly equal width, given their pairwise co-occurrence rates.

    Each partition grows greedily from the most correlated unassigned bit. Skew from fingerprints
    that share correlated bits is then confined to one partition, which their thresholds can skip.
    """
    means = np.diag(cooccurrence)
    variances = np.maximum(means * (1 - means), 1e-12)
    affinity = (cooccurrence - np.outer(means, means)) ** 2 / np.outer(
        variances, variances
    )
    np.fill_diagonal(affinity, 0)
    unassigned = list(range(FINGERPRINT_BITS))
    partitions = []
    for remaining in range(count, 0, -1):
        width = len(unassigned) // remaining
        bits = [
            unassigned.pop(
                affinity[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(bits) < width:
            bits.append(
                unassigned.pop(affinity[np.ix_(unassigned, bits)].sum(axis=1).argmax())
            )
        # Put the least correlated bits first to balance cell sizes.
        partitions.append(np.array(bits[::-1], np.uint64))
    return partitions


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the minimum-cost thresholds per partition and fingerprint by dynamic programming.

    ``costs[p, t + 1]`` is the cost of threshold ``t``, which uses ``t + 1`` budget units. The
    units across all partitions must sum to the largest possible threshold plus one.
    """
    n_partitions, n_choices, n_fingerprints = costs.shape
    min_costs, backpointers = costs[0], []
    for cost in costs[1:]:
        candidate_costs = np.full((n_choices, n_choices, n_fingerprints), np.inf)
        for used in range(n_choices):
            candidate_costs[used:, used] = min_costs[: n_choices - used] + cost[used]
        backpointers.append(candidate_costs.argmin(axis=1))
        min_costs = candidate_costs.min(axis=1)
    units = np.full((n_partitions, n_fingerprints), n_choices - 1)
    for partition_idx in range(n_partitions - 1, 0, -1):
        units[partition_idx] = backpointers[partition_idx - 1][
            units[0], np.arange(n_fingerprints)
        ]
        units[0] -= units[partition_idx]
    return units - 1


def extract_bits(fingerprints: np.ndarray, bits: np.ndarray) -> np.ndarray:
    """Pack the selected bits of each fingerprint into an integer key."""
    keys = np.zeros(len(fingerprints), np.uint64)
    for bit in bits:
        keys = keys << 1 | fingerprints >> bit & 1
    return keys.view(np.int64)


def _build_distance_table(
    histogram: np.ndarray, width: int, max_distance: int
) -> np.ndarray:
    values = np.arange(1 << width)
    table = np.zeros((max_distance + 1, len(values)))
    table[0] = histogram[values]
    for bit in range(width):
        table[1:] += table[:-1, values ^ 1 << bit]
    return table


def _split_bit_runs(bits: np.ndarray) -> list[np.ndarray]:
    return np.array_split(bits, -(-len(bits) // _HISTOGRAM_BITS))


def _bit_flip_masks(width: int, count: int) -> np.ndarray:
    """Return all ``width``-bit masks with exactly ``count`` bits set."""
    return np.fromiter(
        map(sum, combinations([1 << bit for bit in range(width)], count)), np.int64
    )


def _unsigned_fingerprints(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return rows["fingerprint"].to_numpy().view(np.uint64)


def _build_cell_rows(
    nodes: pa.RecordBatch, cells: np.ndarray, slack: np.ndarray
) -> pa.RecordBatch:
    columns = {name: nodes[name] for name in ("node", "fingerprint")}
    return pa.record_batch({"cell": cells, **columns, "slack": slack.astype(np.int8)})
