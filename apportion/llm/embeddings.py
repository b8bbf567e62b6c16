"""Near-duplicate detection for embeddings using a pivot-permutation index.

Similar vectors have the same nearest reference points, or pivots (Amato and Savino, "Approximate similarity search in
metric spaces using inverted files", 2008). A vector's signature is its nearest pivots ordered by distance, and the
vector is added to the posting lists of the first few. Two vectors in a posting list are a candidate pair if they share
two of those first pivots and enough of the full signature. Candidates are then verified by exact cosine similarity.

Posting lists store only 4-bit quantized codes and their angular quantization error. Prefiltering on these prunes
nearly all candidates without false negatives, so a full vector is shuffled only to tiles where it is likely to match.

Single-pivot posting lists grow with the square root of the vector count. Beyond a few million vectors, the lists are
keyed by pivot pairs instead. That yields the same candidates from lists that each fit in one task.

A large group of duplicates would make the comparison quadratic. However, by the triangle inequality, all vectors
within half the threshold angle of one point form a clique. The index finds the centers of such dense clusters in its
sample, and links within a clique are counted without pairwise comparison.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    arrow_udf,
    coalesce,
    col,
    count,
    exists,
    explode,
    flatten,
    forall,
    lit,
    size,
    transform,
    when,
)

from apportion.llm.arrays import (
    flatten_values,
    make_list_array,
    list_offsets,
    lengths_to_offsets,
    combine_chunks,
    make_struct_array,
)
from apportion.llm.frames import sample_by_hash
from apportion.llm.tiles import TILE_KEY, replicate_to_tiles, split_tile_blocks
from apportion.operators.graph import (
    connected_components,
    min_reachable_nodes,
    with_component,
)
from apportion.operators.joins import skew_safe_join
from apportion.scratch import materialize

# Pivots and clique centers, keyed by vector dimension.
ReferencePoints = dict[int, tuple[np.ndarray, np.ndarray]]

_ELEMENTS_PER_BATCH = 1 << 20
_MAX_PIVOT_ELEMENTS = 1 << 21
# Unit of the quantization error, in radians.
_ERROR_UNIT = 1 / 256
_SIGNATURE_SCHEMA = "pivots array<int>, family long, code array<byte>, error int"


@dataclass(frozen=True)
class PivotIndex:
    """Configuration for the pivot-permutation index.

    Pivots are drawn from at most ``max_sample`` vectors, sampled by a hash of the id. A signature has ``described_by``
    pivots, the vector is indexed under the first ``posted_to``, and candidates must share at least ``min_shared``.
    Each task compares two blocks of about ``block_size`` vectors.

    For pairs right at a cosine similarity of 0.9, the defaults give 99% recall on 50,000 vectors and 93% with the
    maximum number of pivots. Recall is higher for closer pairs and increases with ``posted_to``.
    """

    max_sample: int = 20_000
    described_by: int = 16
    posted_to: int = 9
    min_shared: int = 3
    block_size: int = 1000

    def layout(self, num_vectors: int) -> tuple[int, int]:
        """Return the pivot count and the pivots per posting list key: one or two, whichever shuffles fewer vectors."""
        num_pivots = math.ceil(6 * math.sqrt(num_vectors + 1))
        blocks_per_list = (
            (self.posted_to - 1) * num_vectors / num_pivots / self.block_size
        )
        if (self.posted_to - 1) * blocks_per_list <= math.comb(self.posted_to, 2):
            return num_pivots, 1
        return math.ceil(self.posted_to * math.sqrt(num_vectors / self.block_size)), 2


def near_duplicate_vectors(
    vectors: DataFrame, threshold: float = 0.9, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each (``vec_id``, ``embedding``) row.

    A link is a pair found by the index whose double-precision cosine similarity is at least ``threshold``. Each
    connected component is identified by its smallest id, and that vector is the one to keep.

    Vectors that are null, empty or zero, or contain a null or non-finite value, have no links, and vectors of
    different dimensions never link. A row with a null id has no links and is kept. Rows with the same id are treated
    as one, using their maximum vector. Other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    rows = vectors.select(col("vec_id").cast("long").alias("id"), "embedding")
    is_finite = forall("embedding", lambda x: F.abs(x) < math.inf)
    valid_vectors = rows.filter(
        col("id").isNotNull() & is_finite & exists("embedding", lambda x: x != 0)
    )
    valid_vectors = materialize(
        valid_vectors.groupBy("id").agg(F.max("embedding").alias("embedding"))
    )

    sample = sample_by_hash(valid_vectors, index.max_sample, "id").toArrow()[
        "embedding"
    ]
    num_pivots, pivots_per_list = index.layout(valid_vectors.count())
    reference_points = vectors.sparkSession.sparkContext.broadcast(
        _select_reference_points(combine_chunks(sample), num_pivots, threshold)
    )

    def compute_batch_signatures(embeddings: pa.Array) -> pa.Array:
        return _compute_signatures(
            embeddings, reference_points.value, threshold, index.described_by
        )

    signature = arrow_udf(compute_batch_signatures, _SIGNATURE_SCHEMA)(
        "embedding"
    ).alias("description")
    signatures = valid_vectors.select(
        "id", size("embedding").alias("length"), signature
    )
    signatures = materialize(signatures.select("id", "length", "description.*"))
    if min(num_pivots, index.max_sample) <= 1 << 15:
        signatures = signatures.withColumn("pivots", col("pivots").cast("array<short>"))

    bucket = explode(_posting_list_ids(index.posted_to, pivots_per_list)).alias(
        "bucket"
    )
    tiled_postings = replicate_to_tiles(
        signatures.select("*", bucket, lit(1).alias("weight")).drop("length"),
        index.block_size,
    )
    candidates = tiled_postings.groupBy(*TILE_KEY).applyInArrow(
        lambda tile: _prefilter_candidates(tile, threshold, index, pivots_per_list),
        tiled_postings.drop("code", "error").schema,
    )
    tiles = materialize(candidates).join(valid_vectors, "id").groupBy(*TILE_KEY)
    matches = tiles.applyInArrow(
        lambda tile: _link_similar_vectors(tile, threshold, index, pivots_per_list),
        "id long, links long, root long",
    )
    matches = materialize(matches)

    clique_members = signatures.select("id", "family").filter(col("family").isNotNull())
    cliques = clique_members.groupBy("family").agg(
        (count("*") - 1).alias("links"), F.min("id").alias("root")
    )
    matches = matches.union(
        skew_safe_join(clique_members, cliques, ["family"]).select(*matches.columns)
    )

    link_counts = rows.select("id").join(
        matches.groupBy("id").agg(F.sum("links").alias("links")), "id", "left"
    )
    return with_component(
        link_counts,
        "id",
        connected_components(matches.select("id", "root").toDF("a", "b")),
    ).select(
        col("id").alias("vec_id"),
        coalesce("links", lit(0)).alias("n_links"),
        col("component").alias("component_id"),
        col("id").eqNullSafe(col("component")).alias("kept"),
    )


def _posting_list_ids(prefix_length: int, pivots_per_list: int) -> Column:
    """Return a vector's posting list ids. Each encodes its dimension and ``pivots_per_list`` pivots, lowest first.

    A pair is counted in the list of its lowest shared pivots, so the highest pivot needs no list of its own.
    """
    prefix = array_sort(F.slice("pivots", 1, prefix_length))

    def encode_list_id(first: Column, last: Column) -> Column:
        return (
            col("length").cast("long") * _MAX_PIVOT_ELEMENTS + first
        ) * _MAX_PIVOT_ELEMENTS + last

    def encode_pairs_from(first: Column, position: Column) -> Column:
        return transform(
            F.slice(prefix, position + 2, prefix_length),
            lambda last: encode_list_id(first, last),
        )

    single_ids = transform(
        F.slice(prefix, 1, prefix_length - 1),
        lambda pivot: encode_list_id(pivot, pivot),
    )
    pair_ids = flatten(transform(prefix, encode_pairs_from))
    return (
        single_ids
        if pivots_per_list == 1
        else when(size(prefix) > 1, pair_ids).otherwise(single_ids)
    )


def _to_scaled_matrix(embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack same-dimension vectors as float64, scaling each by a power of two so that squaring cannot overflow."""
    matrix = flatten_values(embeddings).astype(np.float64).reshape(len(embeddings), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _unit_vectors_by_dimension(
    embeddings: pa.Array,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Group ``embeddings`` by dimension and yield each dimension with its row indices and unit vectors."""
    dims = np.diff(list_offsets(embeddings))
    for dim in np.unique(dims).tolist():
        rows = np.flatnonzero(dims == dim)
        matrix = _to_scaled_matrix(embeddings.take(rows))
        yield dim, rows, matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _select_reference_points(
    sample: pa.Array, num_pivots: int, threshold: float
) -> ReferencePoints:
    """Select pivots and clique centers. Pivots are well separated because ranking near-identical ones is just noise."""
    reference_points = {}
    for dim, _, unit_vectors in _unit_vectors_by_dimension(sample):
        vectors_f32 = unit_vectors.astype(np.float32)
        unassigned = np.ones(len(unit_vectors), bool)
        pivot_rows, centers = [], []
        for row in range(len(unit_vectors)):
            if unassigned[row] and len(pivot_rows) < num_pivots:
                cluster = np.flatnonzero(
                    unassigned
                    & (vectors_f32 @ vectors_f32[row] >= min(threshold**2, 0.999))
                )
                unassigned[cluster] = False
                pivot_rows.append(row)
                if len(cluster) > 2:
                    centers.append(
                        _find_densest_point(
                            unit_vectors[cluster], _clique_cosine(threshold)
                        )
                    )
        reference_points[dim] = unit_vectors[pivot_rows], np.reshape(centers, (-1, dim))
    return reference_points


def _find_densest_point(cluster: np.ndarray, min_cosine: float) -> np.ndarray:
    """Return the unit centroid of the densest neighborhood around a randomly ordered cluster's first members."""
    neighborhoods = cluster[:32] @ cluster.T >= min(min_cosine, 1 - 1e-9)
    center = cluster[neighborhoods[neighborhoods.sum(axis=1).argmax()]].mean(axis=0)
    return center / np.linalg.norm(center)


def _clique_cosine(threshold: float) -> float:
    """Return the cosine of half the threshold angle, plus a margin for rounding error."""
    return math.sqrt((1 + threshold) / 2) + 1e-9


def _angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _quantize(unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Quantize unit vectors to [-7, 7], two values per byte. Return the codes and upper bounds on angular error."""
    levels = np.rint(7 * unit_vectors / np.abs(unit_vectors).max(axis=1, keepdims=True))
    error = _angles(
        np.einsum("ij,ij->i", levels, unit_vectors) / np.linalg.norm(levels, axis=1)
    )
    nibbles = np.pad(levels, ((0, 0), (0, levels.shape[1] % 2))).astype(np.int8)
    return (nibbles[:, ::2] << 4) | (nibbles[:, 1::2] & 15), np.ceil(
        (error + 1e-5) / _ERROR_UNIT
    )


def _dequantize(codes: np.ndarray) -> np.ndarray:
    """Unpack quantized vectors. Even dimensions come first, which does not affect the angles between vectors."""
    return np.hstack([codes >> 4, (codes << 4) >> 4]).astype(np.float64)


def _compute_signatures(
    embeddings: pa.Array,
    reference_points: ReferencePoints,
    threshold: float,
    signature_length: int,
) -> pa.Array:
    """Compute each vector's ranked nearest ``pivots``, its ``code`` and ``error``, and its clique (``family``), if any.

    Vectors whose dimension is missing from the sample share a single posting list.
    """
    nearest = np.full((len(embeddings), signature_length), -1, np.int32)
    clique_ids = np.full(len(embeddings), -1)
    code_offsets = lengths_to_offsets((np.diff(list_offsets(embeddings)) + 1) // 2)
    codes = np.empty(code_offsets[-1], np.int8)
    error = np.empty(len(embeddings), np.int32)
    for dim, rows, unit_vectors in _unit_vectors_by_dimension(embeddings):
        codes[code_offsets[rows, None] + np.arange((dim + 1) // 2)], error[rows] = (
            _quantize(unit_vectors)
        )
        pivots, centers = reference_points.get(
            dim, (unit_vectors[:1], unit_vectors[:0])
        )
        k, batch_size = (
            min(signature_length, len(pivots)),
            _ELEMENTS_PER_BATCH // len(pivots) + 1,
        )
        for batch in (
            slice(start, start + batch_size)
            for start in range(0, len(rows), batch_size)
        ):
            distances = -unit_vectors[batch] @ pivots.T
            top_k = np.argpartition(distances, k - 1, axis=1)[:, :k]
            order = np.argsort(
                np.take_along_axis(distances, top_k, axis=1), axis=1, kind="stable"
            )
            nearest[rows[batch], :k] = np.take_along_axis(top_k, order, axis=1)
            member_indices, center_indices = np.nonzero(
                unit_vectors[batch] @ centers.T >= _clique_cosine(threshold)
            )
            clique_ids[rows[batch][member_indices]] = (dim << 32) + center_indices
    return make_struct_array(
        pivots=make_list_array(
            lengths_to_offsets((nearest >= 0).sum(axis=1)), nearest[nearest >= 0]
        ),
        family=pa.array(clique_ids, mask=clique_ids < 0),
        code=make_list_array(code_offsets, codes),
        error=error,
    )


def _count_shared_pivots(
    left: np.ndarray, right: np.ndarray, below: float = math.inf
) -> np.ndarray:
    """Count the pivots with an id less than ``below`` shared by each pair of left and right signatures."""
    pivots, local_ids = np.unique(np.concatenate([left, right]), return_inverse=True)
    membership = np.zeros((len(pivots), len(right)), np.uint8)
    membership[local_ids[len(left) :], np.arange(len(right))[:, None]] = right < below
    return sum(membership[column] for column in local_ids[: len(left)].T)


def _find_candidate_pairs(
    tile: pa.Table, index: PivotIndex, pivots_per_list: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find row pairs that share enough pivots, belong to this tile's posting list, and are not in the same clique."""
    left, right = split_tile_blocks(tile)
    pivots = flatten_values(tile["pivots"]).reshape(len(tile), -1)
    clique_ids = tile["family"].fill_null(-1).to_numpy()
    prefixes = pivots[:, : index.posted_to]
    signature_length = pivots.shape[1]
    last_pivot = tile["bucket"][0].as_py() % _MAX_PIVOT_ELEMENTS
    is_candidate = _count_shared_pivots(pivots[left], pivots[right]) >= min(
        index.min_shared, signature_length
    )
    is_candidate &= _count_shared_pivots(prefixes[left], prefixes[right]) >= min(
        2, signature_length
    )
    is_candidate &= (
        _count_shared_pivots(prefixes[left], prefixes[right], below=last_pivot)
        == min(pivots_per_list, signature_length) - 1
    )
    is_candidate &= (clique_ids[left, None] != clique_ids[right]) | (
        clique_ids[right] < 0
    )
    rows, columns = np.nonzero(
        np.triu(is_candidate, 1) if left is right else is_candidate
    )
    return left[rows], right[columns]


def _cosine_similarities(
    matrix: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    squared_norms = np.einsum("ij,ij->i", matrix, matrix)
    dot_products = np.empty(len(a))
    batch_size = _ELEMENTS_PER_BATCH // matrix.shape[1] + 1
    for batch in (
        slice(start, start + batch_size) for start in range(0, len(a), batch_size)
    ):
        dot_products[batch] = np.einsum("ij,ij->i", matrix[a[batch]], matrix[b[batch]])
    return dot_products / np.sqrt(squared_norms[a] * squared_norms[b])


def _prefilter_candidates(
    tile: pa.Table, threshold: float, index: PivotIndex, pivots_per_list: int
) -> pa.Table:
    """Keep rows with a candidate pair that the quantized codes cannot rule out by the angular triangle inequality."""
    a, b = _find_candidate_pairs(tile, index, pivots_per_list)
    approx_vectors = _dequantize(flatten_values(tile["code"]).reshape(len(tile), -1))
    error = tile["error"].to_numpy()
    may_match = (
        _angles(_cosine_similarities(approx_vectors, a, b))
        <= math.acos(threshold) + (error[a] + error[b]) * _ERROR_UNIT
    )
    return tile.drop_columns(["code", "error"]).take(
        np.union1d(a[may_match], b[may_match])
    )


def _link_similar_vectors(
    tile: pa.Table, threshold: float, index: PivotIndex, pivots_per_list: int
) -> pa.Table:
    """Return each linked vector with its number of ``links`` and its component ``root`` within the tile."""
    a, b = _find_candidate_pairs(tile, index, pivots_per_list)
    is_match = (
        _cosine_similarities(_to_scaled_matrix(tile["embedding"]), a, b) >= threshold
    )
    a = a[is_match]
    b = b[is_match]
    ids = tile["id"].to_numpy()
    link_counts = np.bincount(np.append(a, b), minlength=len(ids))
    return pa.table(
        {
            "id": ids,
            "links": link_counts,
            "root": ids[min_reachable_nodes(len(ids), a, b)],
        }
    ).filter(link_counts > 0)
