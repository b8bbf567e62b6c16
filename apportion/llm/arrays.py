"""NumPy helpers for ragged arrays, stored as a flat values array plus row offsets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# The fractional part of the golden ratio and the two multipliers of the SplitMix64 finalizer.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each output bit depends on every input bit."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def hash_to_bucket(hashes: np.ndarray, num_buckets: int | np.ndarray) -> np.ndarray:
    """Map unsigned hashes uniformly to buckets in ``[0, num_buckets)``, preserving sort order."""
    return (((hashes >> 32) * np.asarray(num_buckets, np.uint64)) >> 32).view(np.int64)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, with the total length as the last element."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element in the flat array."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: int | np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in every column."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and end indices of each run of true values."""
    edges = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return edges[0::2].copy(), edges[1::2].copy()


def merge_ranges(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent ranges and return them in sorted order."""
    if not len(starts):
        return starts, ends
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = starts[1:] > ends[:-1]
    return starts[np.append(True, gaps)], ends[np.append(gaps, True)]


def find_sorted(
    sorted_keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the ``values`` found in ``sorted_keys``, and their positions in ``sorted_keys``."""
    positions = np.searchsorted(sorted_keys, values)
    matches = np.flatnonzero(positions < len(sorted_keys))
    matches = matches[sorted_keys[positions[matches]] == values[matches]]
    return matches, positions[matches]


def uint64_windows(data: np.ndarray) -> np.ndarray:
    """Read the 8-byte window at each position of ``data`` as a little-endian uint64, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def batch_slices(row_sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield consecutive row slices totaling at most ``max_size`` each. An oversized row gets its own slice."""
    offsets, start = lengths_to_offsets(row_sizes), 0
    while start < len(row_sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def make_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def make_struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def make_span_array(
    offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.ListArray:
    return make_list_array(
        offsets,
        make_struct_array(
            start=pa.array(starts, pa.int32()), end=pa.array(ends, pa.int32())
        ),
    )


def merged_spans(spans: pa.Array) -> pa.Array:
    """Sort each row's spans and merge overlapping or adjacent ones. Null rows become empty lists."""
    row_bases = offsets_to_row_indices(list_offsets(spans)) << 32
    flat = spans.flatten()
    starts, ends = merge_ranges(
        row_bases + flat.field("start").to_numpy(),
        row_bases + flat.field("end").to_numpy(),
    )
    return make_span_array(
        np.searchsorted(starts >> 32, np.arange(len(spans) + 1)),
        starts % (1 << 32),
        ends % (1 << 32),
    )


def flatten_values(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Flatten a numeric list column into a NumPy array. Null floats become NaN."""
    return combine_chunks(lists).flatten().to_numpy(zero_copy_only=False)


def list_offsets(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return lengths_to_offsets(
        combine_chunks(lists).value_lengths().fill_null(0).to_numpy()
    )


def combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
