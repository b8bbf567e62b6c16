"""Exact Jaccard similarity join on word shingles using parity sketches.

A sketch is an array of cells, and each shingle's hash is XORed into one of them. Shingles shared by two sets cancel
out, so the Hamming distance of two sketches is at most the size of the sets' symmetric difference. Similar sets differ
in at most k shingles, so by the pigeonhole principle they match in at least one of any k + 1 cells. The steps are:

1. Sets are grouped into bands by size, which determines the number of cells. A set is sketched for every band that
   could contain a smaller match.
2. Sketches are joined on their k + 1 rarest cells (prefix filtering). Most sets have that many unique cells and are
   pruned, and cells filled by boilerplate are too frequent to be selected.
3. Candidate pairs are prefiltered by the Hamming distance of sketches with one bit per cell, then verified in full.

There are no false negatives. Shingles are compared by 64-bit hashes. ``similarity_classes`` verifies just enough pairs
to connect each class, while ``similarity_join`` returns all similar pairs of distinct sets and per-document link counts.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    every,
    explode,
    greatest,
    inline,
    lit,
    max_by,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from apportion.llm.arrays import (
    hash_to_bucket,
    find_sorted,
    flatten_values,
    make_list_array,
    list_offsets,
    lengths_to_offsets,
    combine_chunks,
    concat_ranges,
    offsets_to_row_indices,
    run_offsets,
    make_struct_array,
)
from apportion.llm.frames import apply_in_batches, split_by_ids, unique_column_name
from apportion.llm.postings import Postings, find_duplicate_postings
from apportion.llm.text import LOWERCASE_TRANSLATION, WordBatch
from apportion.llm.tiles import TILE_KEY, replicate_to_tiles, split_tile_blocks
from apportion.operators.graph import connected_components, with_component
from apportion.operators.joins import skew_safe_join
from apportion.scratch import materialize

_NUM_BANDS = 64
# Maximum set size in each band.
_BAND_UPPER_BOUNDS = (32 * 1.5 ** np.arange(_NUM_BANDS)).astype(np.int64)
# Fixed per-set overhead added to the shingle count, which limits the number of tiny sets in a block.
_SET_WEIGHT = 200
_PAIR_SCHEMA = "left_id long, right_id long, similarity double, left_copies long, right_copies long"


def similarity_classes(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_shingles: int = 250_000,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id in its connected component.

    Texts are split into words on ASCII whitespace, with A-Z lowercased. A text's shingle set holds its distinct
    windows of ``width`` words, or the whole text if that is shorter. Two documents are linked if their sets have a
    Jaccard similarity of at least ``threshold``, which should be 0.7 or more for the join to be selective.

    Null and blank texts have no links. Neither do rows with a null id, whose component is null. Rows with the same id
    are treated as one document with all of their links. ``block_shingles`` sets task size and does not affect results.
    """
    jaccard = JaccardSimilarity.of(width, threshold)
    texts = docs.select(col("doc_id").cast("long").alias("id"), "text")
    profiles = _compute_profiles(texts, jaccard)

    valid_profiles = profiles.filter(col("id").isNotNull() & (col("size") > 0))
    representatives = valid_profiles.groupBy("digest").agg(
        F.min("id").alias("b"), F.max("id").alias("last")
    )
    exact_duplicates = skew_safe_join(
        valid_profiles, representatives.filter(col("b") < col("last")), ["digest"]
    )
    exact_duplicates = materialize(
        exact_duplicates.filter(col("id") > col("b")).select(col("id").alias("a"), "b")
    )
    # Keep ids that occur in multiple rows, since they may also refer to a different text.
    ambiguous_ids = (
        profiles.groupBy(col("id").alias("a")).count().filter(col("count") > 1)
    )
    redundant_ids = materialize(
        exact_duplicates.join(ambiguous_ids, "a", "left_anti").select("a")
    )
    _, distinct_texts = split_by_ids(
        texts.filter(col("id").isNotNull()), col("id"), redundant_ids
    )

    bucket_members = _assign_buckets(distinct_texts, valid_profiles, jaccard)
    edges = _find_spanning_edges(bucket_members, texts, jaccard, block_shingles)
    classes = with_component(
        profiles, "id", connected_components(edges.union(exact_duplicates))
    )
    return classes.select("id", "size", "component").toDF(
        "doc_id", "n_shingles", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the document with the smallest id in each of the ``similarity_classes``, preserving all columns.

    Among rows with the same id, the one whose text sorts last is kept. All rows with a null id are kept.
    """
    id_stats = (
        similarity_classes(docs, width, threshold)
        .filter(col("doc_id").isNotNull())
        .groupBy("doc_id")
    )
    id_stats = id_stats.agg(
        count("*").alias("rows"),
        every(col("doc_id") == col("component_id")).alias("stays"),
    )
    affected_ids = materialize(id_stats.filter(~col("stays") | (col("rows") > 1)))
    _, unaffected_docs = split_by_ids(
        docs, col("doc_id"), affected_ids.select("doc_id")
    )
    if affected_ids.filter("stays").isEmpty():
        return unaffected_docs
    duplicate_id_docs, _ = split_by_ids(
        docs, col("doc_id"), affected_ids.filter("stays").select("doc_id")
    )
    temp_col = unique_column_name(docs)
    selected_row = max_by(struct("*"), struct("text", to_json(struct("*"))))
    return unaffected_docs.union(
        duplicate_id_docs.groupBy("doc_id")
        .agg(selected_row.alias(temp_col))
        .select(f"{temp_col}.*")
    )


@dataclass(frozen=True)
class SimilarityJoin:
    """All links in a corpus, in a form that does not grow quadratically with the number of exact duplicates.

    ``members`` maps each ``doc_id`` to its ``representative_id`` (the smallest id with the same shingle set) and
    ``copies`` (the number of documents with that set). ``pairs`` has one row per pair of similar representatives, with
    ``left_id`` < ``right_id``, and their ``similarity``, ``left_copies`` and ``right_copies``.
    """

    members: DataFrame
    pairs: DataFrame

    def link_counts(self) -> DataFrame:
        """Return ``members`` with ``n_links``, the number of other similar documents, without shuffling the pairs."""
        endpoints = (
            struct(
                col(f"{side}_id").alias("representative_id"),
                col(f"{other}_copies").alias("partners"),
            )
            for side, other in (("left", "right"), ("right", "left"))
        )
        match_counts = self.pairs.select(inline(array(*endpoints))).groupBy(
            "representative_id"
        )
        match_counts = match_counts.agg(F.sum("partners").alias("n_links"))
        joined = skew_safe_join(
            self.members, match_counts, ["representative_id"], "left"
        )
        return joined.withColumn(
            "n_links", coalesce("n_links", lit(0)) + col("copies") - 1
        )


def similarity_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    block_shingles: int = 250_000,
) -> SimilarityJoin:
    """Find all links, as defined in ``similarity_classes``, using one representative per distinct shingle set.

    A group of mutually similar near duplicates has quadratically many links. They are verified in tasks of bounded
    size, but ``similarity_classes`` is cheaper for deduplication.

    Null and blank texts are their own representatives and have no links. Rows with a null id are dropped, and among
    rows with the same id, the text that sorts last is used. Other columns are ignored.
    """
    jaccard = JaccardSimilarity.of(width, threshold)
    texts = _deduplicate_by_id(docs)
    profiles = _compute_profiles(texts, jaccard)
    valid_profiles = profiles.filter(col("size") > 0)
    representatives = valid_profiles.groupBy("digest").agg(
        F.min("id").alias("original"), count("*").alias("copies")
    )
    members = skew_safe_join(profiles, representatives, ["digest"], "left").fillna(
        1, "copies"
    )
    members = materialize(
        members.select(
            "id", coalesce("original", "id").alias("representative_id"), "copies"
        )
    )
    _, distinct_texts = split_by_ids(
        texts, col("id"), members.filter("id != representative_id").select("id")
    )

    bucket_members = _with_earlier_buckets(
        _assign_buckets(distinct_texts, valid_profiles, jaccard)
    )
    bucket_members = materialize(
        bucket_members.join(members.select("id", "copies"), "id")
    )
    candidates, _ = split_by_ids(texts, col("id"), bucket_members.select("id"))
    tiles = replicate_to_tiles(
        bucket_members.withColumn("family", lit(None).cast("long")), block_shingles
    )
    pairs = (
        tiles.join(candidates, "id")
        .groupBy(*TILE_KEY)
        .applyInArrow(lambda tile: jaccard.pairs(tile), _PAIR_SCHEMA)
    )
    return SimilarityJoin(members.withColumnRenamed("id", "doc_id"), pairs)


@dataclass(frozen=True)
class Sketches:
    """A batch of sketches, each with its ``text`` index, ``band``, and number of ``spare`` keys the join can skip.

    ``keys`` encodes the parity and band of each non-empty cell, and ``owners`` maps each key to its sketch.
    """

    text: np.ndarray
    band: np.ndarray
    spare: np.ndarray
    keys: np.ndarray
    owners: np.ndarray


@dataclass(frozen=True)
class JaccardSimilarity:
    """Shingle width and similarity threshold, with batch operations for shingling, sketching and matching texts."""

    width: int
    threshold: Fraction

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "the width must be positive, and the threshold above 0 and at most 1"
            )

    @classmethod
    def of(cls, width: int, threshold: float) -> JaccardSimilarity:
        """Create an instance with ``threshold`` converted to a fraction, so that pairs exactly at the threshold match."""
        return cls(width, Fraction(threshold).limit_denominator(1_000_000))

    def sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted, distinct shingles of each text, and their offsets."""
        shingles, offsets = WordBatch(texts, LOWERCASE_TRANSLATION).shingles(self.width)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        run_starts = run_offsets(shingles, offsets_to_row_indices(offsets))[:-1]
        return shingles[run_starts], np.searchsorted(run_starts, offsets)

    def profile(self, texts: pa.Array) -> pa.Array:
        shingles, offsets = self.sets(texts)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(offsets.tolist())
        ]
        sketches = self.sketches(shingles, offsets)
        sketch_offsets = np.searchsorted(sketches.text, np.arange(len(offsets)))
        return make_struct_array(
            size=np.diff(offsets),
            digest=pa.array(digests, pa.binary()),
            sketches=make_list_array(
                sketch_offsets,
                make_struct_array(band=sketches.band, spare=sketches.spare),
            ),
        )

    def max_difference(self, smaller_size: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference size of two similar sets, given the size of the smaller."""
        return (
            smaller_size
            * (self.threshold.denominator - self.threshold.numerator)
            // self.threshold.numerator
        )

    def similar(self, total_size: np.ndarray, difference: np.ndarray) -> np.ndarray:
        """Check whether two sets meet the threshold, given the sum of their sizes and their symmetric ``difference``."""
        return (total_size - difference) * self.threshold.denominator >= (
            total_size + difference
        ) * self.threshold.numerator

    def postings(self, batch: pa.RecordBatch) -> Postings:
        sketches = self.sketches(*self.sets(batch["text"]))
        return {
            "key": sketches.keys,
            "id": batch["id"].to_numpy()[sketches.text][sketches.owners],
        }

    def sketches(self, shingles: np.ndarray, offsets: np.ndarray) -> Sketches:
        sizes = np.diff(offsets)
        min_bands = np.searchsorted(
            _BAND_UPPER_BOUNDS,
            -(-sizes * self.threshold.numerator // self.threshold.denominator),
        )
        band_counts = np.where(
            sizes > 0, np.searchsorted(_BAND_UPPER_BOUNDS, sizes) - min_bands + 1, 0
        )

        text_indices = offsets_to_row_indices(lengths_to_offsets(band_counts))
        bands = concat_ranges(min_bands, band_counts)
        set_sizes = sizes[text_indices]
        upper_bounds = _BAND_UPPER_BOUNDS[bands]
        hashes = shingles[concat_ranges(offsets[text_indices], set_sizes)]
        sketch_indices = offsets_to_row_indices(lengths_to_offsets(set_sizes))
        cell_indices = hash_to_bucket(
            hashes,
            np.repeat(self.max_difference(upper_bounds) * 3 // 2 + 16, set_sizes),
        )
        run_starts = run_offsets(sketch_indices, cell_indices)[:-1]
        parities = np.bitwise_xor.reduceat(hashes, run_starts)
        sketch_indices = sketch_indices[run_starts]

        spare_counts = (
            np.bincount(sketch_indices, minlength=len(text_indices))
            - self.max_difference(np.minimum(set_sizes, upper_bounds))
            - 1
        )
        # A sketch with too few non-empty cells may match a similar set only in empty cells. The other sketch is then
        # sparse too, so both get an empty-cell join key.
        sparse_sketches = np.flatnonzero(spare_counts < 0)
        parities = np.append(parities, np.zeros(len(sparse_sketches), np.uint64))
        sketch_indices = np.append(sketch_indices, sparse_sketches)
        keys = parities.view(np.int64) * _NUM_BANDS + bands[sketch_indices]
        return Sketches(
            text_indices,
            bands,
            np.maximum(spare_counts, 0),
            keys,
            owners=sketch_indices,
        )

    def links(self, tile: pa.Table) -> pa.Table:
        """Return edges that connect all similar sets in a tile, skipping pairs that are already connected."""
        find_matches = self._matcher(tile["text"])
        initial_labels = tile["family"].to_numpy()
        labels = initial_labels.copy()
        left, right = split_tile_blocks(tile)
        for position, row in enumerate(left):
            candidates = right[position + 1 :] if left is right else right
            matches, _ = find_matches(
                row, candidates[labels[candidates] != labels[row]]
            )
            if len(matches):
                labels_to_merge = np.append(labels[matches], labels[row])
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        relabeled = labels != initial_labels
        return pa.table({"a": initial_labels[relabeled], "b": labels[relabeled]})

    def pairs(self, tile: pa.Table) -> pa.Table:
        """Return the similar pairs in a tile, excluding those that also share an ``earlier`` bucket."""
        tile = tile.sort_by("id")
        find_matches = self._matcher(tile["text"])
        earlier_buckets = combine_chunks(tile["earlier"])
        buckets = flatten_values(earlier_buckets)
        offsets = list_offsets(earlier_buckets)
        left, right = split_tile_blocks(tile)
        results = [(left[:0], left[:0], np.zeros(0))]
        for position, row in enumerate(left):
            candidates = right[position + 1 :] if left is right else right
            matches, similarity = find_matches(
                row,
                candidates[_intersection_sizes(buckets, offsets, row, candidates) == 0],
            )
            results.append(
                (np.minimum(matches, row), np.maximum(matches, row), similarity)
            )
        low, high, similarity = map(np.concatenate, zip(*results, strict=True))
        ids = tile["id"].to_numpy()
        copy_counts = tile["copies"].to_numpy()
        pair_columns = {
            "left_id": ids[low],
            "right_id": ids[high],
            "left_copies": copy_counts[low],
            "right_copies": copy_counts[high],
        }
        return pa.table({**pair_columns, "similarity": similarity})

    def _matcher(
        self, texts: pa.Array
    ) -> Callable[[int, np.ndarray], tuple[np.ndarray, np.ndarray]]:
        """Build a function that compares a row of ``texts`` to candidate rows and returns matches and similarities."""
        shingles, offsets = self.sets(texts)
        sizes = np.diff(offsets)
        bitmaps = _parity_bits(
            shingles, offsets, words=int(self.max_difference(sizes.max())) // 8 + 2
        )

        def find_matches(
            row: int, candidates: np.ndarray
        ) -> tuple[np.ndarray, np.ndarray]:
            hamming_distance = np.bitwise_count(bitmaps[candidates] ^ bitmaps[row]).sum(
                axis=1, dtype=np.int64
            )
            candidates = candidates[
                self.similar(sizes[row] + sizes[candidates], hamming_distance)
            ]
            if not len(candidates) or not sizes[row]:
                return candidates[:0], np.zeros(0)
            overlap = _intersection_sizes(shingles, offsets, row, candidates)
            total_size = sizes[row] + sizes[candidates]
            is_match = self.similar(total_size, total_size - 2 * overlap)
            return candidates[is_match], (overlap / (total_size - overlap))[is_match]

        return find_matches


def _intersection_sizes(
    values: np.ndarray, offsets: np.ndarray, row: int, candidates: np.ndarray
) -> np.ndarray:
    """Return the intersection size of the sorted set at index ``row`` with each of the ``candidates``."""
    sizes = offsets[candidates + 1] - offsets[candidates]
    match_positions, _ = find_sorted(
        values[offsets[row] : offsets[row + 1]],
        values[concat_ranges(offsets[candidates], sizes)],
    )
    return np.diff(np.searchsorted(match_positions, lengths_to_offsets(sizes)))


def _parity_bits(shingles: np.ndarray, offsets: np.ndarray, words: int) -> np.ndarray:
    """Build a parity bitmap of ``words`` 64-bit words per set, in which each shingle flips one bit."""
    num_sets, num_bits = len(offsets) - 1, 64 * words
    flip_counts = np.bincount(
        offsets_to_row_indices(offsets) * num_bits
        + (shingles % np.uint64(num_bits)).view(np.int64),
        minlength=num_sets * num_bits,
    )
    return np.packbits(flip_counts & 1).view(np.uint64).reshape(num_sets, words)


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``id`` with the ``text`` that sorts last. Only texts with duplicate ids are aggregated."""
    texts = docs.select(col("doc_id").cast("long").alias("id"), "text").filter(
        col("id").isNotNull()
    )
    duplicate_ids = materialize(
        texts.groupBy("id").count().filter(col("count") > 1).select("id")
    )
    duplicate_id_texts, unique_id_texts = split_by_ids(texts, col("id"), duplicate_ids)
    return unique_id_texts.union(duplicate_id_texts.groupBy("id").agg(F.max("text")))


def _compute_profiles(texts: DataFrame, jaccard: JaccardSimilarity) -> DataFrame:
    """Return each text's ``id``, the ``size`` and ``digest`` of its shingle set, and the bands of its ``sketches``."""
    profile = apply_in_batches(
        jaccard.profile,
        "size long, digest binary, sketches array<struct<band:long,spare:long>>",
        "text",
    )
    return materialize(texts.select("id", profile.alias("set")).select("id", "set.*"))


def _assign_buckets(
    texts: DataFrame, profiles: DataFrame, jaccard: JaccardSimilarity
) -> DataFrame:
    """Assign sets to buckets so that any two similar sets share at least one.

    Near duplicates match in many cells. All cells with the same minimum document id are merged into one bucket, so
    such sets are compared a few times rather than once per cell.
    """
    estimated_postings = (profiles.agg(F.sum("size")).first()[0] or 0) * (
        2 * float(1 / jaccard.threshold - 1) + 0.05
    )
    shared_postings = materialize(
        find_duplicate_postings(
            texts, jaccard.postings, {"key": "long", "id": "long"}, estimated_postings
        )
    )
    cell_stats = shared_postings.groupBy("key").agg(
        count("*").alias("holders"), F.min("id").alias("bucket")
    )
    sketches = (
        skew_safe_join(shared_postings, cell_stats, ["key"])
        .groupBy("id", pmod("key", lit(_NUM_BANDS)).alias("band"))
        .agg(
            sort_array(collect_list(struct("holders", "key", "bucket"))).alias("cells")
        )
        .join(profiles.select("id", "size", inline("sketches")), ["id", "band"])
    )
    prefix_buckets = F.slice(
        "cells.bucket", 1, greatest(size("cells") - col("spare"), lit(0))
    )
    weight = (col("size") + _SET_WEIGHT).alias("weight")
    return materialize(
        sketches.select(
            explode(array_distinct(prefix_buckets)).alias("bucket"), "id", weight
        ).distinct()
    )


def _with_earlier_buckets(members: DataFrame) -> DataFrame:
    """Drop singleton buckets from ``members`` and add ``earlier``, the sorted list of each set's preceding buckets."""
    shared_buckets = members.groupBy("bucket").count().filter(col("count") > 1)
    grouped_by_set = skew_safe_join(
        members, shared_buckets, ["bucket"], "left_semi"
    ).groupBy("id", "weight")
    return (
        grouped_by_set.agg(sort_array(collect_list("bucket")).alias("buckets"))
        .select("*", posexplode("buckets").alias("place", "bucket"))
        .select(
            "bucket",
            "id",
            "weight",
            F.slice("buckets", 1, col("place")).alias("earlier"),
        )
    )


def _find_spanning_edges(
    members: DataFrame,
    texts: DataFrame,
    jaccard: JaccardSimilarity,
    block_capacity: int,
) -> DataFrame:
    """Find edges that yield the same connected components as all similar pairs within the buckets.

    A large bucket is first searched block by block, with every member hashed to two blocks, which connects a group of
    near duplicates in linear time. Only sets still in different components are then compared across all blocks.
    """
    candidates, _ = split_by_ids(texts, col("id"), members.select("id"))

    def verify_tiles(tiles: DataFrame) -> DataFrame:
        grouped_tiles = tiles.join(candidates, "id").groupBy(*TILE_KEY)
        return materialize(
            grouped_tiles.applyInArrow(
                lambda tile: jaccard.links(tile), "a long, b long"
            )
        )

    block_count = ceil(F.sum("weight") / block_capacity).alias("blocks")
    bucket_sizes = members.groupBy("bucket").agg(count("*").alias("sets"), block_count)
    members = materialize(
        skew_safe_join(members, bucket_sizes.filter(col("sets") > 1), ["bucket"])
    )
    block_ids = array_distinct(
        array(*(pmod(xxhash64("id", "bucket", lit(seed)), "blocks") for seed in (1, 2)))
    )
    block_members = members.select(
        "bucket", "id", col("id").alias("family"), explode(block_ids).alias("block")
    )
    edges = verify_tiles(
        block_members.withColumns({"low": col("block"), "high": col("block")})
    )

    large_buckets = members.filter(col("blocks") > 1)
    if not large_buckets.count():
        return edges
    large_buckets = with_component(
        large_buckets, "id", connected_components(edges)
    ).withColumnRenamed("component", "family")
    return edges.union(
        verify_tiles(
            replicate_to_tiles(
                large_buckets.select("bucket", "id", "family", "weight"), block_capacity
            )
        )
    )
