from random import Random

import numpy as np
import pyarrow as pa
import pytest

from apportion.llm.quality import HashingVectorizer, Ftrl, train_quality_model
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_df,
    collect_records,
    with_conflicting_columns,
    generate_words,
)

LABELS_SCHEMA = "doc_id long, label int"


def example(rng, label):
    """Generate a text for ``label``. Both classes share a vocabulary and differ only in word order."""
    bigram = "red fish" if label else "fish red"
    return " ".join(
        f"{bigram} {word}" for word in generate_words(rng, rng.randint(5, 40))
    )


def test_model_learns_word_order_and_scores_edge_cases(spark):
    rng = Random(9)
    rows = [(doc_id, example(rng, doc_id % 2)) for doc_id in range(900)]
    labels = [(doc_id, doc_id % 2) for doc_id in range(700)] + [
        (None, 1),
        (1, None),
        (2, 7),
        (3, 1),
        (5000, 0),
    ]
    edge_case_rows = [(-1 - i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    docs = with_conflicting_columns(
        create_df(spark, [*rows, *edge_case_rows, rows[0], (None, "x")])
    )
    model = train_quality_model(
        docs, create_df(spark, [*labels, (-1, 0)], LABELS_SCHEMA)
    )
    scored = collect_records(docs.withColumn("score", model.score()))
    scores = {row["doc_id"]: row["score"] for row in scored}
    assert len(scored) == len(rows) + len(edge_case_rows) + 2
    assert [scores[doc_id] >= 0.7 for doc_id in range(700, 900)] == [
        bool(doc_id % 2) for doc_id in range(700, 900)
    ]
    assert (
        all(0 <= score <= 1 for score in scores.values()) and scores[-1] == scores[-2]
    )


def test_training_is_independent_of_row_order(spark):
    rng = Random(10)
    rows = [(doc_id, example(rng, doc_id % 2)) for doc_id in range(60)]
    labels = create_df(
        spark, [(doc_id, doc_id % 2) for doc_id in range(60)], LABELS_SCHEMA
    )
    model_a, model_b = (
        train_quality_model(create_df(spark, data), labels, max_examples=40)
        for data in (rows, rows[::-1])
    )
    assert model_a.weights.any() and np.array_equal(model_a.weights, model_b.weights)


def test_scores_match_dot_products_of_training_vectors():
    vectorizer = HashingVectorizer(order=3, bits=10)
    texts = pa.array([*EDGE_CASE_TEXTS, "a b a b b B!"])
    weights = np.random.default_rng(0).normal(size=1 << 10)
    expected = [
        weights[indices] @ values for indices, values in vectorizer.vectors(texts)
    ]
    assert vectorizer.dot(texts, weights) == pytest.approx(expected, abs=1e-5)


def test_single_ftrl_update_matches_manual_calculation():
    # The gradients are -0.5 and -0.05; the second stays within the L1 threshold.
    optimizer = Ftrl(alpha=0.5, beta=1, l1=0.1, l2=1, epochs=1)
    weights = optimizer.fit(
        [(np.array([0, 1]), np.array([1, 0.1]))], np.array([1]), dimensions=3
    )
    assert weights == pytest.approx([(0.5 - 0.1) / ((1 + 0.5) / 0.5 + 1), 0, 0])


def test_score_is_one_half_without_training_data(spark):
    model = train_quality_model(
        create_df(spark, []), create_df(spark, [], LABELS_SCHEMA)
    )
    assert collect_records(
        create_df(spark, [(1, "text")]).select(model.score().alias("score"))
    ) == [{"score": 0.5}]
    assert collect_records(create_df(spark, []).select(model.score())) == []
