"""Detect and remove benchmark contamination in training documents using n-gram overlap.

The hashes of all benchmark windows (word n-grams) are broadcast, so documents are scanned without a shuffle.
"""

from __future__ import annotations

import math
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_sort,
    array_union,
    coalesce,
    col,
    length,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from apportion.llm.arrays import (
    hash_to_bucket,
    find_sorted,
    make_list_array,
    list_offsets,
    merge_ranges,
    lengths_to_offsets,
    combine_chunks,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
    make_span_array,
    make_struct_array,
)
from apportion.llm.frames import (
    SPANS,
    apply_in_batches,
    remove_spans,
    unique_column_name,
    expand_struct,
)
from apportion.llm.text import ALPHANUMERIC_TRANSLATION, WordBatch, hash_windows
from apportion.scratch import materialize

BROADCAST_BYTES = 8_000_000
_MATCH_SCHEMA = f"n_words long, n_hit long, item_ids array<string>, hit_words {SPANS}, hit_spans {SPANS}"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Annotate ``docs`` with their n-gram overlap with the items in ``benchmark`` (``item_id``, ``text``).

    Words are runs of ASCII alphanumeric and non-ASCII characters, with A-Z lowercased. An item's windows are its
    n-grams of ``width`` words, or the whole item if it is shorter. A document word is a hit if it falls within a match
    of any window. Adds ``n_words``, ``n_hit``, ``item_ids`` (sorted strings), and the spans of consecutive hits as
    ``hit_words`` (word offsets) and ``hit_spans`` (character offsets).

    Null text is treated as empty in both inputs. Items with a null id still match but are omitted from ``item_ids``,
    and duplicate ids are listed once. Each row of ``docs`` is matched independently, regardless of its other columns.

    A benchmark larger than ``broadcast_bytes`` is split into shards of about that size, with one scan per shard.
    """
    match_col = unique_column_name(docs)
    return expand_struct(
        _scan_documents(docs, benchmark, width, broadcast_bytes, match_col),
        col(match_col),
    ).drop(match_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Drop the rows of ``docs`` flagged by ``find_contamination``, leaving the others unchanged."""
    match_col = unique_column_name(docs)
    return (
        _scan_documents(docs, benchmark, width, broadcast_bytes, match_col)
        .filter(col(match_col)["n_hit"] == 0)
        .drop(match_col)
    )


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 10,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Remove the spans flagged by ``find_contamination`` from ``text``, keeping every row of ``docs``."""
    match_col = unique_column_name(docs)
    scanned = _scan_documents(docs, benchmark, width, broadcast_bytes, match_col)
    return scanned.withColumn(
        "text", remove_spans("text", col(match_col)["hit_spans"])
    ).drop(match_col)


def _scan_documents(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int,
    broadcast_bytes: int,
    match_col: str,
) -> DataFrame:
    if width < 1:
        raise ValueError("the width must be positive")
    items = (
        benchmark.select(col("item_id").cast("string"), "text")
        .filter(length("text") > 0)
        .distinct()
    )
    item_bytes = octet_length("text") + coalesce(octet_length("item_id"), lit(0))
    num_shards = max(
        math.ceil((items.agg(F.sum(item_bytes)).first()[0] or 0) / broadcast_bytes), 1
    )

    def match_shard(shard: int, previous_hits: Column) -> Column:
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_shards)) == shard
        )
        broadcast_index = docs.sparkSession.sparkContext.broadcast(
            _build_window_index(shard_items.toArrow(), width)
        )
        return apply_in_batches(
            lambda texts, hits: _match_texts(texts, hits, broadcast_index.value),
            _MATCH_SCHEMA,
            "text",
            previous_hits,
        )

    docs = docs.withColumn(
        match_col,
        struct(array().alias("item_ids"), array().cast(SPANS).alias("hit_words")),
    )
    for shard in range(num_shards):
        matches = match_shard(shard, col(match_col)["hit_words"])
        item_ids = array_sort(
            array_compact(array_union(matches["item_ids"], col(match_col)["item_ids"]))
        )
        docs = (materialize(docs) if shard else docs).withColumn(
            match_col, matches.withField("item_ids", item_ids)
        )
    return docs


def _build_window_index(items: pa.Table, width: int) -> SimpleNamespace:
    """Build an inverted index of the distinct windows in ``items``, sorted by hash, as plain arrays for broadcasting.

    Window ``w`` spans ``widths[w]`` words starting at ``firsts[w]``. Its posting list of items starts at
    ``holder_offsets[w]`` in ``holders``. ``sieve`` is a single-hash Bloom filter that rejects most non-matching hashes
    with one memory access.
    """
    words = WordBatch(items["text"], ALPHANUMERIC_TRANSLATION)
    hashes, offsets = words.shingles(width)
    order = np.argsort(hashes, kind="stable")
    hashes = hashes[order]
    item_idx = offsets_to_row_indices(offsets)[order]
    window_starts = concat_ranges(words.offsets[:-1], np.diff(offsets))[order]
    window_offsets = run_offsets(hashes)
    posting_idx = run_offsets(hashes, item_idx)[:-1]
    bloom_filter = np.zeros(8 * len(window_offsets) + (1 << 18), bool)
    bloom_filter[hash_to_bucket(hashes, len(bloom_filter))] = True
    return SimpleNamespace(
        sieve=bloom_filter,
        hashes=hashes[window_offsets[:-1]],
        firsts=window_starts[window_offsets[:-1]],
        widths=np.minimum(words.counts, width)[item_idx[window_offsets[:-1]]],
        distinct_widths=np.unique(np.minimum(words.counts[words.counts > 0], width)),
        holders=item_idx[posting_idx],
        holder_offsets=np.searchsorted(posting_idx, window_offsets),
        item_ids=combine_chunks(items["item_id"]),
        data=words.data,
        starts=words.starts,
        ends=words.ends,
    )


def _match_texts(
    texts: pa.Array, previous_hits: pa.Array, index: SimpleNamespace
) -> pa.Array:
    words = WordBatch(texts, ALPHANUMERIC_TRANSLATION)
    match_starts, window_ids = _find_window_matches(words, index)
    doc_idx = words.text_of(match_starts)

    matched_docs, matched_windows = np.divmod(
        np.unique((doc_idx << 32) + window_ids), 1 << 32
    )
    posting_counts = (
        index.holder_offsets[matched_windows + 1]
        - index.holder_offsets[matched_windows]
    )
    postings = index.holders[
        concat_ranges(index.holder_offsets[matched_windows], posting_counts)
    ]
    item_doc_idx, item_idx = np.divmod(
        np.unique((np.repeat(matched_docs, posting_counts) << 32) + postings), 1 << 32
    )

    # Pack the document index into the high 32 bits so ranges from different documents never merge.
    packed_starts = (doc_idx << 32) + match_starts - words.offsets[doc_idx]
    previous_bases = offsets_to_row_indices(list_offsets(previous_hits)) << 32
    starts, ends = merge_ranges(
        np.append(
            packed_starts,
            previous_bases + previous_hits.flatten().field("start").to_numpy(),
        ),
        np.append(
            packed_starts + index.widths[window_ids],
            previous_bases + previous_hits.flatten().field("end").to_numpy(),
        ),
    )
    (doc_idx, starts), ends = np.divmod(starts, 1 << 32), ends % (1 << 32)
    rows = np.arange(len(texts) + 1)
    doc_starts = words.offsets[doc_idx]
    offsets = np.searchsorted(doc_idx, rows)
    char_bounds = (
        words.code_points(doc_idx, byte_offsets)
        for byte_offsets in (
            words.starts[doc_starts + starts],
            words.ends[doc_starts + ends - 1],
        )
    )
    return make_struct_array(
        n_words=words.counts,
        n_hit=np.diff(lengths_to_offsets(ends - starts)[offsets]),
        item_ids=make_list_array(
            np.searchsorted(item_doc_idx, rows), index.item_ids.take(item_idx)
        ),
        hit_words=make_span_array(offsets, starts, ends),
        hit_spans=make_span_array(offsets, *char_bounds),
    )


def _find_window_matches(
    words: WordBatch, index: SimpleNamespace
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and window id of each match, comparing bytes to rule out hash collisions."""
    hashes = words.hashes()
    matches = [np.zeros((2, 0), np.int64)]
    for width in index.distinct_widths:
        probes = hash_windows(hashes, width)
        match_starts = np.flatnonzero(
            index.sieve[hash_to_bucket(probes, len(index.sieve))]
        )
        hit_idx, window_ids = find_sorted(index.hashes, probes[match_starts])
        match_starts = match_starts[hit_idx]
        is_valid = (index.widths[window_ids] == width) & (
            words.text_of(match_starts) == words.text_of(match_starts + width - 1)
        )
        match_starts = match_starts[is_valid]
        window_ids = window_ids[is_valid]
        for position in range(width):
            is_equal = _words_equal(
                words,
                match_starts + position,
                index,
                index.firsts[window_ids] + position,
            )
            match_starts = match_starts[is_equal]
            window_ids = window_ids[is_equal]
        matches.append(np.stack([match_starts, window_ids]))
    return tuple(np.concatenate(matches, axis=1))


def _words_equal(
    left: WordBatch, left_idx: np.ndarray, right: SimpleNamespace, right_idx: np.ndarray
) -> np.ndarray:
    left_starts = left.starts[left_idx]
    right_starts = right.starts[right_idx]
    is_equal = left.ends[left_idx] - left_starts == right.ends[right_idx] - right_starts
    lengths = (left.ends[left_idx] - left_starts) * is_equal
    mismatches = (
        left.data[concat_ranges(left_starts, lengths)]
        != right.data[concat_ranges(right_starts, lengths)]
    )
    is_equal[offsets_to_row_indices(lengths_to_offsets(lengths))[mismatches]] = False
    return is_equal
