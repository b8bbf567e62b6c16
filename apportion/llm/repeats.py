"""Exact substring deduplication using suffix arrays built in parallel.

A corpus-wide suffix array does not fit on one machine, so the corpus is sharded to co-locate identical windows:

1. A window's anchor is its minimizer, the minimum hash of its fixed-length substrings, so identical windows have the
   same anchor. Consecutive windows usually share an anchor and are shuffled together as one piece of text.
2. A piece with a unique anchor cannot contain a repeat and is filtered out. Identical pieces are deduplicated to one
   row with a count, so a million copies cost the same as one.
3. Each shard builds a suffix array over its pieces and finds repeated windows from the longest common prefix (LCP)
   of adjacent suffixes.
4. Pieces of a hot anchor, one with too much text for a shard, are recursively repartitioned by longer anchors, and
   ultimately by whole windows.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    least,
    lit,
    pmod,
    sequence,
    struct,
)

from apportion.llm.arrays import (
    GOLDEN_RATIO_64,
    batch_slices,
    uint64_windows,
    list_offsets,
    merged_spans,
    mix64,
    offsets_to_row_indices,
    run_offsets,
    make_struct_array,
)
from apportion.llm.frames import (
    SPANS,
    join_annotations,
    apply_in_batches,
    shard_count,
    split_by_ids,
    total_text_bytes,
    text_key,
    expand_struct,
)
from apportion.llm.postings import Postings, find_duplicate_postings
from apportion.llm.suffix_array import common_prefix_lengths, build_suffix_array
from apportion.llm.text import BATCH_BYTES, flatten_bytes
from apportion.operators.joins import skew_safe_join
from apportion.scratch import materialize

_PIECE = ["key", "digest"]
_WINDOWS_PER_STEP = 1 << 15
_JOINED_WINDOWS = 1024


def remove_repeats(
    docs: DataFrame, min_bytes: int = 200, shard_bytes: int = 500_000
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` UTF-8 bytes that occurs more than once.

    Occurrences may be in the same text and may overlap, but never cross text boundaries. All occurrences are removed,
    including the first. Adds ``removed``, the maximal byte spans, and ``kept_bytes``, which is binary because a span
    can end inside a multi-byte character.

    Nothing is removed from null texts or texts shorter than ``min_bytes``. Duplicate rows count as repeats,
    and ids may be null. ``shard_bytes`` controls the size of the suffix arrays and does not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = docs.select(*text_key(), col("text").cast("binary").alias("text"))
    repeats = _repeated_spans(
        texts, MinimizerSplitter(min_bytes, max(min_bytes // 3, 1)), shard_bytes
    )
    spans = repeats.groupBy("id", "version").agg(
        collect_set(struct("start", "end")).alias("removed")
    )
    deduplicated = apply_in_batches(
        _remove_byte_spans, f"removed {SPANS}, kept_bytes binary", "text", "removed"
    )
    return expand_struct(
        join_annotations(docs, text_key(), materialize(spans)), deduplicated
    )


@dataclass(frozen=True)
class MinimizerSplitter:
    """Splits texts into pieces whose windows of ``window`` bytes share a minimizer of ``length`` bytes."""

    window: int
    length: int

    @property
    def reach(self) -> int:
        """The number of substrings per window, which is also the maximum number of windows one substring can anchor."""
        return self.window - self.length + 1

    def longer(self) -> MinimizerSplitter:
        return MinimizerSplitter(self.window, self.window - self.reach // 4)

    def pieces(self, rows: pa.RecordBatch) -> Postings:
        data, offsets = flatten_bytes(rows["text"])
        change_points, anchors = self._changes(data)
        past_last_window = np.maximum(offsets[1:] - self.window + 1, offsets[:-1])
        bounds = np.unique(np.concatenate([change_points, offsets, past_last_window]))
        row_idx = np.searchsorted(offsets, bounds[:-1], "right") - 1
        is_valid = bounds[:-1] < past_last_window[row_idx]
        row_idx, starts, ends = (
            row_idx[is_valid],
            bounds[:-1][is_valid],
            bounds[1:][is_valid] + self.window - 1,
        )
        keys = anchors[np.searchsorted(change_points, starts, "right") - 1]

        # Periodic text produces the same anchor in every period. Merge these pieces, but keep the first one separate
        # so that the anchor is still detected as a duplicate.
        runs = run_offsets(row_idx, keys)
        offset_in_run = starts - np.repeat(starts[runs[:-1]], np.diff(runs))
        merged = run_offsets(row_idx, keys, -(-offset_in_run // _JOINED_WINDOWS))
        row_idx, keys, starts, ends = (
            row_idx[merged[:-1]],
            keys[merged[:-1]],
            starts[merged[:-1]],
            ends[merged[1:] - 1],
        )

        view = memoryview(data)
        digests = [
            xxhash.xxh3_64_intdigest(view[a:b])
            for a, b in zip(starts.tolist(), ends.tolist(), strict=True)
        ]
        return {
            "key": keys.view(np.int64),
            "digest": np.array(digests, np.uint64).view(np.int64),
            "id": rows["id"].to_numpy()[row_idx],
            "version": rows["version"].to_numpy()[row_idx],
            "offset": (starts - offsets[row_idx]).astype(np.int32),
            "length": (ends - starts).astype(np.int32),
        }

    def _changes(self, data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the windows whose anchor position differs from the previous window's, and their anchors.

        Identical windows have their anchors at the same relative offset, so they never share an anchor position.
        """
        change_points = [np.zeros(0, np.int64)]
        anchors = [np.zeros(0, np.uint64)]
        prev_position = -1
        for chunk_start in range(0, len(data) - self.window + 1, _WINDOWS_PER_STEP):
            hashes = self._substring_hashes(
                data[chunk_start : chunk_start + _WINDOWS_PER_STEP + self.window - 1]
            )
            minima = (hashes & np.uint64(0xFFFFFFFF00000000)) | np.arange(
                len(hashes), dtype=np.uint64
            )
            for step in _doubling_steps(1, self.reach):
                minima = np.minimum(minima[:-step], minima[step:])
            windows = run_offsets(minima)[:-1]
            positions = (minima[windows] & np.uint64(0xFFFFFFFF)).view(np.int64)
            is_new = chunk_start + positions != prev_position
            change_points.append(chunk_start + windows[is_new])
            anchors.append(mix64(hashes[positions[is_new]]))
            prev_position = chunk_start + positions[-1]
        return np.concatenate(change_points), np.concatenate(anchors)

    def _substring_hashes(self, data: np.ndarray) -> np.ndarray:
        base_width = 8 if self.length >= 8 else 1
        hashes = (
            uint64_windows(data)[:-7] if base_width == 8 else data.astype(np.uint64)
        ) * GOLDEN_RATIO_64
        for step in _doubling_steps(base_width, self.length):
            hashes ^= hashes >> 29
            hashes = hashes[:-step] * GOLDEN_RATIO_64 + hashes[step:]
        return hashes


def _doubling_steps(start: int, target: int) -> list[int]:
    """Return the increments that grow a length from ``start`` to ``target``, at most doubling it each time."""
    steps = []
    while start < target:
        steps.append(min(start, target - start))
        start += steps[-1]
    return steps


def _repeated_spans(
    texts: DataFrame, anchors: MinimizerSplitter, shard_bytes: int
) -> DataFrame:
    """Return spans (``id``, ``version``, ``start``, ``end``) covering the repeated windows. Spans may overlap."""
    columns = {
        "key": "long",
        "digest": "long",
        "id": "long",
        "version": "long",
        "offset": "int",
        "length": "int",
    }
    postings = materialize(
        find_duplicate_postings(
            texts,
            anchors.pieces,
            columns,
            2 * total_text_bytes(texts) / (anchors.reach + 1),
        )
    )
    first_occurrence = F.min(struct("id", "version", "offset", "length")).alias("first")
    distinct_pieces = postings.groupBy(*_PIECE).agg(
        count("*").alias("copies"), first_occurrence
    )
    ranges = collect_list(
        struct(*_PIECE, "copies", "first.offset", "first.length")
    ).alias("cuts")
    text_ranges = materialize(
        distinct_pieces.groupBy("first.id", "first.version").agg(ranges)
    )

    sources, _ = split_by_ids(texts, col("id"), text_ranges.select("id"))
    sources = (
        sources.dropDuplicates(["id", "version"])
        .join(text_ranges, ["id", "version"])
        .select("text", "cuts")
    )
    pieces = materialize(
        sources.mapInArrow(
            _split_into_pieces, "key long, digest long, copies long, text binary"
        )
    )

    spans = skew_safe_join(
        postings, _find_repeated_spans(pieces, anchors, shard_bytes), _PIECE
    )
    return spans.select(
        "id",
        "version",
        *((col("offset") + col(name)).alias(name) for name in ("start", "end")),
    )


def _split_into_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        (data, offsets), ranges = flatten_bytes(
            batch["text"]
        ), pa.RecordBatch.from_struct_array(batch["cuts"].flatten())
        starts = (
            offsets[offsets_to_row_indices(list_offsets(batch["cuts"]))]
            + ranges["offset"].to_numpy()
        )
        lengths, view = ranges["length"].to_numpy(), memoryview(data)
        for batch_slice in batch_slices(lengths, 8 * BATCH_BYTES):
            bounds = zip(
                starts[batch_slice].tolist(),
                (starts[batch_slice] + lengths[batch_slice]).tolist(),
                strict=True,
            )
            pieces = pa.array([view[start:end] for start, end in bounds], pa.binary())
            yield ranges[batch_slice].select([*_PIECE, "copies"]).append_column(
                "text", pieces
            )


def _find_repeated_spans(
    pieces: DataFrame, anchors: MinimizerSplitter, shard_bytes: int
) -> DataFrame:
    n_shards = shard_count(pieces, total_text_bytes(pieces), shard_bytes)

    def find_repeats_by_shard(df: DataFrame) -> DataFrame:
        sharded = df.withColumn("shard", pmod("key", lit(n_shards))).groupBy("shard")
        schema = "key long, digest long, start int, end int"
        return materialize(
            sharded.applyInArrow(
                lambda shard: _find_repeats_in_shard(shard, anchors.window), schema
            )
        )

    key_sizes = pieces.groupBy("key").agg(
        F.sum(F.length("text")).alias("load"), count("*").alias("pieces")
    )
    hot_keys = materialize(
        key_sizes.filter((col("load") > 2 * shard_bytes) & (col("pieces") > 1)).select(
            "key"
        )
    )
    if anchors.reach == 1 or not hot_keys.count():
        return find_repeats_by_shard(pieces)

    skewed, non_skewed = split_by_ids(pieces, col("key"), hot_keys)
    # Two copies are enough to mark a piece as repeated.
    skewed = skewed.withColumn(
        "copy", explode(sequence(lit(1), least("copies", lit(2))))
    )
    skewed_texts = materialize(
        skewed.select("digest", "key", "text")
        .toDF("id", "version", "text")
        .hint("rebalance")
    )
    skewed_spans = _repeated_spans(skewed_texts, anchors.longer(), shard_bytes).groupBy(
        "version", "id"
    )
    skewed_spans = skewed_spans.agg(collect_list(struct("start", "end")).alias("spans"))
    merged = arrow_udf(merged_spans, SPANS)("spans")
    return find_repeats_by_shard(non_skewed).union(
        materialize(skewed_spans.select("version", "id", inline(merged)))
    )


def _find_repeats_in_shard(shard: pa.Table, window: int) -> pa.Table:
    data, offsets = flatten_bytes(shard["text"])
    piece_idx = offsets_to_row_indices(offsets)
    suffixes = build_suffix_array(data, window)
    # Drop suffixes whose window would cross the piece boundary into an unrelated piece.
    suffixes = suffixes[suffixes + window <= offsets[1:][piece_idx[suffixes]]]
    matches = common_prefix_lengths(data, suffixes, window) >= window
    repeated = (
        np.append(matches, False)
        | np.append(False, matches)
        | (shard["copies"].to_numpy()[piece_idx[suffixes]] > 1)
    )

    windows = np.sort(suffixes[repeated])
    runs = run_offsets(windows - np.arange(len(windows)), piece_idx[windows])
    first = windows[runs[:-1]]
    last = windows[runs[1:] - 1]
    piece_starts = offsets[piece_idx[first]]
    spans = (
        shard.select(_PIECE)
        .take(piece_idx[first])
        .append_column("start", pa.array(first - piece_starts, pa.int32()))
    )
    return spans.append_column(
        "end", pa.array(last + window - piece_starts, pa.int32())
    )


def _remove_byte_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    removed, kept_bytes = merged_spans(spans), []
    for text, text_spans in zip(
        texts.cast(pa.large_binary()).fill_null(b"").to_pylist(),
        removed.to_pylist(),
        strict=True,
    ):
        bounds = [
            0,
            *(bound for span in text_spans for bound in (span["start"], span["end"])),
            len(text),
        ]
        kept_bytes.append(
            b"".join(
                text[start:end]
                for start, end in zip(bounds[::2], bounds[1::2], strict=True)
            )
        )
    return make_struct_array(
        removed=removed, kept_bytes=pa.array(kept_bytes, pa.binary())
    )
