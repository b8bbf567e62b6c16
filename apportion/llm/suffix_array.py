"""Two-stage suffix array construction for the text within a single task.

Based on Itoh and Tanaka (1999) and Ko and Aluru (2003): only S-type suffixes (those smaller than the next suffix) are
sorted directly. A single scan over the first-byte buckets then induces the order of the remaining L-type suffixes.
"""

from __future__ import annotations

import numpy as np

from apportion.llm.arrays import (
    uint64_windows,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)


def build_suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions of ``data`` sorted by their first ``depth`` bytes, zero-padding past the end."""
    if not len(data):
        return np.zeros(0, np.int64)
    is_s_type = _s_type_mask(data)
    return _induced_sort(
        data, is_s_type, _radix_sort_suffixes(data, np.flatnonzero(is_s_type), depth)
    )


def common_prefix_lengths(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each adjacent pair of ``suffixes``, up to ``depth`` bytes."""
    windows = _padded_uint64_windows(data, depth)
    lengths = np.full(max(len(suffixes) - 1, 0), depth)
    pairs = np.arange(len(lengths))
    first = suffixes[:-1]
    second = suffixes[1:]
    for matched in range(0, depth, 8):
        difference = windows[matched:][first] ^ windows[matched:][second]
        mismatched = np.flatnonzero(difference)
        active = np.flatnonzero(difference == 0)
        equal_bits = np.bitwise_count(
            ~difference[mismatched] & (difference[mismatched] - np.uint64(1))
        )
        lengths[pairs[mismatched]] = matched + (equal_bits >> 3).astype(np.int64)
        pairs = pairs[active]
        first = first[active]
        second = second[active]
    return np.minimum(
        np.minimum(lengths, depth), len(data) - np.maximum(suffixes[:-1], suffixes[1:])
    )


def _padded_uint64_windows(data: np.ndarray, depth: int) -> np.ndarray:
    return uint64_windows(np.concatenate([data, np.zeros(depth, np.uint8)])).copy()


def _s_type_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of S-type suffixes: those where the first byte that differs from the leading byte is greater."""
    offsets = run_offsets(data)
    symbols = data[offsets[:-1]]
    return np.repeat(np.append(symbols[:-1] < symbols[1:], False), np.diff(offsets))


def _radix_sort_suffixes(
    data: np.ndarray, suffixes: np.ndarray, depth: int
) -> np.ndarray:
    """Sort ``suffixes`` eight bytes at a time, refining only the groups that are still tied."""
    windows = _padded_uint64_windows(data, depth).byteswap(inplace=True)
    suffixes = suffixes[np.argsort(windows[suffixes])]
    tied = np.arange(len(suffixes))
    offsets = run_offsets(windows[suffixes])
    for matched in range(8, depth, 8):
        sizes = np.diff(offsets)
        tied = np.compress(np.repeat(sizes > 1, sizes), tied)
        sizes = sizes[sizes > 1]
        if not len(tied):
            break
        group = np.repeat(np.arange(len(sizes)), sizes)
        keys = windows[matched:][suffixes[tied]]
        # Within a long repeat most groups remain tied, so only sort those that are out of order.
        needs_sort = np.zeros(len(sizes), bool)
        needs_sort[group[1:][(keys[1:] < keys[:-1]) & (group[1:] == group[:-1])]] = True
        indices = np.flatnonzero(needs_sort[group])
        order = indices[np.lexsort((keys[indices], group[indices]))]
        suffixes[tied[indices]], keys[indices] = suffixes[tied[order]], keys[order]
        offsets = run_offsets(group, keys)
    return suffixes


def _induced_sort(
    data: np.ndarray, is_s_type: np.ndarray, sorted_s_type: np.ndarray
) -> np.ndarray:
    """Induce the full suffix order. L-type suffixes come first in each bucket, in the order of their successors."""
    bucket_offsets = lengths_to_offsets(np.bincount(data, minlength=256))
    s_type_counts = np.bincount(data[sorted_s_type], minlength=256)
    suffixes = np.empty(len(data), np.int64)
    suffixes[concat_ranges(bucket_offsets[1:] - s_type_counts, s_type_counts)] = (
        sorted_s_type
    )
    bucket_heads = bucket_offsets[:-1].copy()

    def place_predecessors(scanned: np.ndarray) -> None:
        predecessors = scanned[scanned > 0] - 1
        predecessors = predecessors[~is_s_type[predecessors]]
        counts = np.bincount(data[predecessors], minlength=256)
        suffixes[concat_ranges(bucket_heads, counts)] = predecessors[
            np.argsort(data[predecessors], kind="stable")
        ]
        bucket_heads[:] += counts

    place_predecessors(np.array([len(data)]))
    for symbol in np.flatnonzero(np.diff(bucket_offsets)):
        cursor = bucket_offsets[symbol]
        end = bucket_offsets[symbol + 1]
        while cursor < (head := bucket_heads[symbol]):
            place_predecessors(suffixes[cursor:head])
            cursor = head
        place_predecessors(suffixes[cursor:end])
    return suffixes
