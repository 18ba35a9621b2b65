"""NumPy helpers shared by the operators' executor-side code."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio, the standard multiplier for Fibonacci hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each contiguous segment, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the sizes of contiguous segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the index of the first row in each run of rows that are equal in every column."""
    is_run_start = np.ones(len(columns[0]), bool)
    is_run_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_run_start)


def segment_sum(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the integer sum of the values between each pair of consecutive offsets."""
    return np.diff(sizes_to_offsets(values)[offsets])


def factorize(values: np.ndarray) -> np.ndarray:
    """Encode values as zero-based integer codes, assigned in order of first appearance."""
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)


def fast_argsort(values: np.ndarray) -> np.ndarray:
    """Argsort non-negative integers using a plain sort, which is much faster than ``argsort``.

    Indices are packed into the low bits of the sort keys. If that overwrites value bits and leaves
    the result out of order, a second, stable sort corrects it.
    """
    spare_bits = 64 - int(values.max(initial=1)).bit_length()
    index_mask = np.uint64((1 << len(values).bit_length()) - 1)
    keys = values.astype(np.uint64)
    keys <<= spare_bits
    keys &= ~index_mask
    keys |= np.arange(len(values), dtype=np.uint64)
    keys.sort()
    keys &= index_mask
    order = keys.view(np.int64)
    if spare_bits < len(values).bit_length():
        nearly_sorted = values.take(order)
        if (nearly_sorted[1:] < nearly_sorted[:-1]).any():
            return order.take(np.argsort(nearly_sorted, kind="stable"))
    return order


def factorize_sorted(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and each input value's index into them."""
    encoded = pa.array(values).dictionary_encode()
    distinct = encoded.dictionary.to_numpy()
    order = fast_argsort(distinct)
    ranks = np.empty(len(distinct), np.int64)
    ranks[order] = np.arange(len(order))
    return distinct.take(order), ranks.take(encoded.indices.to_numpy())


def find(sorted_keys: np.ndarray, query_keys: np.ndarray) -> np.ndarray:
    """Return the index of each query key in ``sorted_keys``, or -1 if it is missing."""
    if not len(sorted_keys):
        return np.full(len(query_keys), -1)
    positions = np.minimum(
        np.searchsorted(sorted_keys, query_keys), len(sorted_keys) - 1
    )
    return np.where(sorted_keys[positions] == query_keys, positions, -1)


def chain_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine each ordered pair of hashes into one unsigned 64-bit hash."""
    mixed = first * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(29)
    mixed += second
    mixed *= GOLDEN_RATIO_64
    return mixed


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to unsigned values, so each input bit affects every output bit."""
    values = (values ^ values >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> 27) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> 31


def bounded_slices(sizes: np.ndarray, max_size: int, max_count: int) -> Iterator[slice]:
    """Yield slices bounded by total size and item count. An oversized item gets its own slice."""
    offsets, start = sizes_to_offsets(sizes), 0
    while start < len(sizes):
        max_stop = int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1
        stop = min(max(max_stop, start + 1), start + max_count)
        yield slice(start, stop)
        start = stop


def sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
