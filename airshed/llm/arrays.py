"""NumPy and Arrow helpers for processing ragged arrays within a Spark task."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Target chunk size for text processing, independent of Spark's Arrow batch size.
CHUNK_BYTES = 2 << 20
MAX_PAIRS_PER_BATCH = 1 << 19


def bounded_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``max_size``, or a single oversized item."""
    boundaries = offsets(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(boundaries, boundaries[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def text_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Yield slices containing at most ``max_bytes`` of text, or a single oversized string."""
    return bounded_slices(pc.binary_length(texts).to_numpy(), max_bytes)


def split_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split record batches by the byte size of their ``text`` column using :func:`text_slices`."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], max_bytes):
            yield batch[row_slice]


def get_string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based offsets of an array of non-null strings."""
    binary_array = texts.cast(pa.large_binary())
    _, boundaries, data = binary_array.buffers()
    boundaries = np.frombuffer(
        boundaries, np.int64, len(binary_array) + 1, 8 * binary_array.offset
    )
    return (
        np.frombuffer(data or b"", np.uint8)[boundaries[0] : boundaries[-1]],
        boundaries - boundaries[0],
    )


def offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each pair into one array."""
    boundaries = offsets(sizes)
    return np.arange(boundaries[-1]) + np.repeat(starts - boundaries[:-1], sizes)


def segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def segment_sums(values: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Sum consecutive segments along the first axis. Empty segments sum to zero."""
    non_empty = sizes > 0
    sums = np.add.reduceat(values, offsets(sizes)[:-1][non_empty], axis=0)
    result = np.zeros((len(sizes), *values.shape[1:]), sums.dtype)
    result[non_empty] = sums
    return result


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list sizes."""
    return pa.ListArray.from_arrays(pa.array(offsets(sizes), pa.int32()), values)


def to_binary_array(data: np.ndarray, boundaries: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the bytes between consecutive ``boundaries``."""
    buffers = [None, pa.array(boundaries, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(boundaries) - 1, buffers)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten an Arrow list column into a NumPy array."""
    return pc.list_flatten(lists).to_numpy(zero_copy_only=False)


def list_sizes(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return pc.list_value_length(lists).to_numpy(zero_copy_only=False)


def splitmix64(keys: np.ndarray, salt: int = 0) -> np.ndarray:
    """Hash unsigned 64-bit keys with the SplitMix64 finaliser, a bijective mixing function."""
    mixed = keys + np.uint64((salt + 1) * 0x9E3779B97F4A7C15 % 2**64)
    mixed = (mixed ^ (mixed >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> 27)) * np.uint64(0x94D049BB133111EB)
    return mixed ^ (mixed >> 31)


def iter_matching_key_pairs(
    left: np.ndarray, right: np.ndarray, batch_size: int = MAX_PAIRS_PER_BATCH
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield indices ``i, j`` where ``left[i] == right[j]``, in batches of about ``batch_size``."""
    sort_order = np.argsort(right, kind="stable")
    sorted_right = right[sort_order]
    match_starts = np.searchsorted(sorted_right, left)
    match_counts = np.searchsorted(sorted_right, left, "right") - match_starts
    for chunk in bounded_slices(match_counts, batch_size):
        yield chunk.start + segment_ids(match_counts[chunk]), sort_order[
            concat_ranges(match_starts[chunk], match_counts[chunk])
        ]


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -logits))
