import math

import numpy as np
import pytest

from apportion.llm.embeddings import PivotIndex, near_duplicate_vectors
from tests.llm.corpus import (
    create_df,
    collect_records,
    compute_expected_components,
    with_conflicting_columns,
)
from tests.support import values

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def unit(matrix):
    return matrix / np.linalg.norm(matrix, axis=-1, keepdims=True)


def make_vectors_at_cosine(rng, vectors, cosine):
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = unit(
        orthogonal - (orthogonal * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


def brute_force_duplicates(matrix):
    adjacency = np.triu(unit(matrix) @ unit(matrix).T >= 0.9, 1)
    component_ids = compute_expected_components(
        range(len(matrix)), np.argwhere(adjacency).tolist()
    )
    link_counts = (adjacency | adjacency.T).sum(axis=1)
    return [
        (vec_id, count, component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id, count in enumerate(link_counts)
    ]


@pytest.fixture(params=["single pivots", "pairs of pivots"])
def either_layout(request, monkeypatch):
    if request.param == "pairs of pivots":
        monkeypatch.setattr(PivotIndex, "layout", lambda index, vectors: (50, 2))


def test_posting_list_size_stays_bounded_as_vector_count_grows():
    index = PivotIndex()
    assert index.layout(10**6)[1] == 1
    for num_vectors in (10**8, 4 * 10**9):
        num_pivots, pivots_per_list = index.layout(num_vectors)
        assert num_pivots <= index.max_sample
        assert (
            num_vectors
            * math.comb(index.posted_to, pivots_per_list)
            / math.comb(num_pivots, pivots_per_list)
            <= index.block_size
        )


@pytest.mark.parametrize("dimensions", [64, 384])
def test_high_recall_and_no_false_positives_near_threshold(spark, dimensions):
    rng = np.random.default_rng(16)
    originals = unit(rng.normal(size=(3000, dimensions)))
    above_threshold = make_vectors_at_cosine(rng, originals[:1000], 0.9001)
    below_threshold = make_vectors_at_cosine(rng, originals[2000:], 0.8999)
    matrix = np.vstack([originals, above_threshold, below_threshold])
    actual = values(
        near_duplicate_vectors(
            create_df(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA)
        )
    )
    actual_counts, expected_counts = (
        np.array([row[1] for row in rows])
        for rows in (actual, brute_force_duplicates(matrix))
    )
    assert (actual_counts <= expected_counts).all() and expected_counts.sum() == 2000
    assert actual_counts.sum() >= 0.97 * expected_counts.sum()


def test_quantization_preserves_recall_with_dominant_dimension(spark):
    rng = np.random.default_rng(19)
    originals = rng.normal(size=(300, 257))
    originals[np.arange(300), rng.integers(257, size=300)] = rng.uniform(
        -60, 60, size=300
    )
    originals = unit(originals)
    matrix = np.vstack(
        [
            originals,
            *(
                make_vectors_at_cosine(rng, originals, cosine)
                for cosine in (0.900001, 0.899999)
            ),
        ]
    )
    # With a single pivot every pair is a candidate, so only quantization could cause a false negative.
    index = PivotIndex(max_sample=1, block_size=300)
    result_df = near_duplicate_vectors(
        create_df(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA), index=index
    )
    assert values(result_df) == brute_force_duplicates(matrix)


def test_large_clusters_and_chains_have_exact_link_counts(spark, either_layout):
    rng = np.random.default_rng(17)
    centers = unit(rng.normal(size=(3, 32)))
    chain = [unit(rng.normal(size=(1, 32)))]
    for _ in range(20):
        chain.append(make_vectors_at_cosine(rng, chain[-1], 0.94))
    clusters = [
        make_vectors_at_cosine(rng, np.tile(centers[center_idx], (count, 1)), cosine)
        for center_idx, count, cosine in (
            (0, 400, 0.999),
            (0, 12, 0.95),
            (1, 150, 1),
            (2, 3, 0.99),
        )
    ]
    matrix = rng.permutation(np.vstack([*clusters, *chain, rng.normal(size=(500, 32))]))
    matrix *= rng.uniform(0.1, 50, size=(len(matrix), 1))
    result_df = near_duplicate_vectors(
        create_df(spark, enumerate(matrix.tolist()), VECTORS_SCHEMA),
        index=PivotIndex(block_size=40),
    )
    assert values(result_df) == brute_force_duplicates(matrix)


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1.0, 1.0]),
        (21, [1e300, 1e300]),
        (21, [1e300, 1e300]),
        (22, [1e-300, 1e-300]),
    ]
    rows += [(23, [1.0, 1.0, 0.0]), (24, [-1.0, -1.0]), (None, [1.0, 1.0])]
    vectors_df = with_conflicting_columns(create_df(spark, rows, VECTORS_SCHEMA))
    assert values(
        near_duplicate_vectors(vectors_df, index=PivotIndex(max_sample=1))
    ) == [
        (None, 0, None, True),
        *((vec_id, 0, vec_id, True) for vec_id in range(12)),
        (20, 2, 20, True),
        (21, 2, 20, False),
        (21, 2, 20, False),
        (22, 2, 20, False),
        (23, 0, 23, True),
        (24, 0, 24, True),
    ]


def test_empty_input_returns_no_matches(spark):
    assert (
        collect_records(near_duplicate_vectors(create_df(spark, [], VECTORS_SCHEMA)))
        == []
    )
