"""Vectorized word tokenization and hashing for batches of texts, with no per-word Python loop."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from apportion.llm.arrays import (
    GOLDEN_RATIO_64,
    batch_slices,
    uint64_windows,
    mix64,
    lengths_to_offsets,
    combine_chunks,
    concat_ranges,
    find_true_runs,
)

# Small enough for the arrays derived from a batch to fit in the CPU cache.
BATCH_BYTES = 1 << 19
_SPACE = ord(" ")
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def make_translation_table(separators: str, fold_case: bool) -> bytes:
    """Build a ``bytes.translate`` table that maps the ASCII ``separators`` to spaces and optionally lowercases A-Z."""
    table = bytes.maketrans(separators.encode(), b" " * len(separators))
    return table.lower() if fold_case else table


CASE_SENSITIVE_TRANSLATION = make_translation_table(string.whitespace, fold_case=False)
LOWERCASE_TRANSLATION = make_translation_table(string.whitespace, fold_case=True)
ALPHANUMERIC_TRANSLATION = make_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum()), fold_case=True
)

# Map uppercase letters to "A", digits to "9", and lowercase letters and non-ASCII bytes to "a".
_SHAPE_TRANSLATION = bytes.maketrans(
    (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
    + bytes(range(128, 256)),
    b"A" * 26 + b"9" * 10 + b"a" * (26 + 128),
)


def text_batches(texts: pa.Array, batch_bytes: int = BATCH_BYTES) -> Iterator[slice]:
    """Return row slices of about ``batch_bytes`` bytes each. A text is never split across batches."""
    return batch_slices(
        pc.binary_length(texts).fill_null(0).to_numpy() + 1, batch_bytes
    )


def flatten_bytes(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = combine_chunks(texts).cast(pa.large_binary()).fill_null(b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offset_buffer, data = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def replace_spans(
    texts: pa.Array, spans: pa.Array, replacement: Callable[[dict], str]
) -> pa.Array:
    """Replace the character ``spans`` in each text. Spans must be sorted and may overlap; nulls are preserved."""

    def rewrite(original: str, text_spans: list[dict]) -> str:
        parts, cursor = [], 0
        for span in text_spans:
            if span["end"] > cursor:
                parts += [original[cursor : span["start"]], replacement(span)]
                cursor = span["end"]
        return "".join([*parts, original[cursor:]])

    has_spans = pc.greater(spans.value_lengths().fill_null(0), 0)
    rewritten = map(
        rewrite,
        texts.filter(has_spans).to_pylist(),
        spans.filter(has_spans).to_pylist(),
    )
    return pc.replace_with_mask(texts, has_spans, pa.array(rewritten, texts.type))


def hash_ranges(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash of all bytes in each range. Ranges must be non-empty."""
    windows = uint64_windows(data)
    lengths = ends - starts
    hashes = (windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]) + lengths.view(
        np.uint64
    ) * GOLDEN_RATIO_64
    long_idx = np.flatnonzero(lengths > 8)
    if len(long_idx):
        n_blocks = (lengths[long_idx] - 1) // 8
        range_idx = np.repeat(long_idx, n_blocks)
        offsets = 8 * concat_ranges(1, n_blocks)
        tail = (
            windows[starts[range_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[range_idx] - offsets, 8)]
        )
        hashes[long_idx] += np.add.reduceat(
            mix64(tail + offsets.view(np.uint64) * GOLDEN_RATIO_64),
            lengths_to_offsets(n_blocks)[:-1],
        )
    return mix64(hashes)


def hash_windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` consecutive hashes, indexed by start position."""
    windows = hashes[: max(len(hashes) - width + 1, 0)].copy()
    for shift in range(1, width):
        windows *= GOLDEN_RATIO_64
        windows ^= windows >> 32
        windows += hashes[shift : shift + len(windows)]
    return windows


class WordBatch:
    """A batch of texts tokenized into words: the runs of non-space bytes after applying ``translation``.

    Word ``i`` is ``data[starts[i]:ends[i]]``, and text ``t`` has the words from ``offsets[t]`` to ``offsets[t + 1]``.
    """

    def __init__(self, texts: pa.Array | pa.ChunkedArray, translation: bytes):
        texts = combine_chunks(texts).cast(pa.large_binary()).fill_null(b"")
        empty, newline = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
        self.written, self.text_offsets = flatten_bytes(
            pc.binary_join_element_wise(texts, empty, newline)
        )
        self.data = np.frombuffer(
            self.written.tobytes().translate(translation), np.uint8
        )
        self.starts, self.ends = find_true_runs(self.data != _SPACE)
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        data = (
            np.frombuffer(self.data.tobytes().lower(), np.uint8)
            if fold_case
            else self.data
        )
        return hash_ranges(data, self.starts, self.ends)

    def shapes(self, max_runs: int = 12) -> np.ndarray:
        """Hash each word's shape, collapsing character-class runs: ``McCoy-1984!!`` has the shape ``AaAa-9!``.

        All words with more than ``max_runs`` runs, such as keys and digests, share a single shape.
        """
        classes = np.frombuffer(
            self.data.tobytes().translate(_SHAPE_TRANSLATION), np.uint8
        )
        collapsed = np.compress(
            np.diff(classes, prepend=np.uint8(_SPACE)) != 0, classes
        )
        starts, ends = find_true_runs(collapsed != _SPACE)
        return np.where(
            ends - starts > max_runs,
            GOLDEN_RATIO_64,
            hash_ranges(collapsed, starts, ends),
        )

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.offsets, word_indices, "right") - 1

    def window_starts(self, width: int) -> np.ndarray:
        """Return the indices of the words that start a full window of ``width`` words within their text."""
        return concat_ranges(self.offsets[:-1], np.maximum(self.counts - width + 1, 0))

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return ``width``-word shingle hashes and their per-text offsets. A shorter, non-empty text is one shingle."""
        hashes = self.hashes()
        offsets = lengths_to_offsets(
            np.maximum(self.counts - width + 1, self.counts > 0)
        )
        shingles = np.empty(offsets[-1], np.uint64)
        shingles[np.repeat(self.counts >= width, np.diff(offsets))] = hash_windows(
            hashes, width
        )[self.window_starts(width)]
        for count in np.unique(self.counts[(self.counts > 0) & (self.counts < width)]):
            short_idx = np.flatnonzero(self.counts == count)
            word_hashes = hashes[
                self.offsets[short_idx, None] + np.arange(count)
            ].ravel()
            shingles[offsets[short_idx]] = hash_windows(word_hashes, count)[::count]
        return shingles, offsets

    def code_points(
        self, text_indices: np.ndarray, positions: np.ndarray
    ) -> np.ndarray:
        """Convert byte ``positions`` in ``data`` to code point offsets within the texts at ``text_indices``."""
        continuations = (
            np.flatnonzero((self.written & 0xC0) == 0x80)
            if len(positions)
            else positions
        )
        starts = self.text_offsets[text_indices]
        return (
            positions
            - starts
            - np.searchsorted(continuations, positions)
            + np.searchsorted(continuations, starts)
        )
