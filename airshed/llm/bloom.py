"""A log-frequency Bloom filter: approximate counts of 64-bit keys in about 12 bits per key.

Each count is quantised to its bit length, and the key is inserted once per level up to that length.
A lookup probes successive levels until the first miss, so it never underestimates by more than the
quantisation error (Talbot and Osborne, "Smoothed Bloom filter language models", EMNLP 2007).

The upper 32 bits of a key select its shard, and the lower 32 bits identify it within that shard.
Counting and lookups therefore only need to shuffle four bytes per key.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from airshed.llm.arrays import splitmix64

# Together these give a false positive rate of 0.8%.
BITS_PER_ENTRY = 10
NUM_HASHES = 6

_MAX_LEVEL = 63


def get_shard_ids(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Range-partition keys into equal-width shards, so sorted keys are also sorted by shard."""
    return ((keys >> 32) * np.uint64(num_shards) >> 32).astype(np.int64)


def truncate_keys(keys: np.ndarray) -> np.ndarray:
    """Keep the lower 32 bits of each key. With a million keys, about one in 4,000 collides."""
    return keys.astype(np.uint32)


def dequantize_counts(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of each level's count range, or 0 for level 0."""
    return np.where(levels > 0, np.ldexp(np.float64(0.75), levels) - 0.5, 0)


def build_shard(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a bit-packed filter sized for distinct keys (full or truncated) and positive counts."""
    levels = np.frexp(counts)[1]
    bits = np.zeros(64 * (1 + int(levels.sum()) * BITS_PER_ENTRY // 64), bool)
    for level in range(1, levels.max(initial=0) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        hashes = _hash_entries(keys, level)
        for probe in range(NUM_HASHES):
            bits[_get_bit_positions(hashes, probe, np.uint64(len(bits)))] = True
    return np.packbits(bits, bitorder="little")


class LogFrequencyFilter(NamedTuple):
    """A sharded Bloom filter stored as concatenated shard bytes and shard offsets."""

    data: np.ndarray
    edges: np.ndarray

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Count consecutive matching levels per key. Single-shard filters accept truncated keys."""
        shard_ids = get_shard_ids(keys.astype(np.uint64), len(self.edges) - 1)
        starts = self.edges[shard_ids]
        widths = 8 * np.diff(self.edges).astype(np.uint64)[shard_ids]
        levels = np.zeros(len(keys), np.int64)
        active_indices = np.flatnonzero(widths)
        for level in range(1, _MAX_LEVEL + 1):
            hashes = _hash_entries(keys[active_indices], level)
            start = starts[active_indices]
            width = widths[active_indices]
            present = np.ones(len(active_indices), np.uint8)
            for probe in range(NUM_HASHES):
                positions = _get_bit_positions(hashes, probe, width)
                present &= self.data[start + (positions >> 3)] >> (
                    positions.astype(np.uint8) & 7
                )
            active_indices = active_indices[present > 0]
            if not len(active_indices):
                break
            levels[active_indices] = level
        return levels

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """Return the approximate count of each key, or 0 if it is not found."""
        return dequantize_counts(self.levels(keys))


def _hash_entries(keys: np.ndarray, level: int) -> np.ndarray:
    return splitmix64(truncate_keys(keys).astype(np.uint64), level)


def _get_bit_positions(
    hashes: np.ndarray, probe: int, widths: np.ndarray
) -> np.ndarray:
    """Apply double hashing with the 32-bit halves of each hash, scaled to a width below 2**32."""
    low, high = hashes.view("<u4").reshape(-1, 2).T
    return ((low + np.uint32(probe) * high) * widths >> 32).view(np.int64)
