"""A quality classifier: logistic regression on hashed word n-grams, trained by follow-the-regularized-leader.

Uses the FTRL-Proximal update (McMahan et al., "Ad click prediction: a view from the trenches", 2013). Its
per-feature learning rate suits n-grams, whose frequencies span many orders of magnitude, and its L1 term keeps the
weights sparse. One model is trained per shard of labelled rows, in parallel, and their weights are averaged.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, lit, pmod

from apportion.llm.arrays import GOLDEN_RATIO_64, combine_chunks, offsets_to_row_indices
from apportion.llm.frames import apply_in_batches, sample_by_hash, split_by_ids
from apportion.llm.text import CASE_SENSITIVE_TRANSLATION, WordBatch, text_batches
from apportion.scratch import materialize

_EXAMPLES_PER_SHARD = 1500


@dataclass(frozen=True)
class HashingVectorizer:
    """Converts texts to sparse vectors of ``2 ** bits`` dimensions using feature hashing.

    A vector holds the count of each n-gram of up to ``order`` words, normalized by the text's word count. It also
    holds word-shape n-grams, which generalize to unseen words. A word that repeats the previous word gets a
    distinct shape. Two more features are set to 1: the bias and a log-scale bucket of the text's length.
    """

    order: int = 2
    bits: int = 20

    def of_words(self, words: WordBatch) -> Iterator[np.ndarray]:
        """For each n-gram type, yield the feature index of the n-gram ending at each word."""
        hashes = words.hashes()
        first_word_indices = words.offsets[:-1][words.counts > 0]

        def lag(values: np.ndarray) -> np.ndarray:
            shifted = np.roll(values, 1)
            shifted[first_word_indices] = 1
            return shifted

        for tokens in (hashes, ~words.shapes() + (lag(hashes) == hashes)):
            ngrams = tokens
            yield self._feature(ngrams)
            for _ in range(1, self.order):
                ngrams = lag(ngrams) * GOLDEN_RATIO_64 + tokens
                yield self._feature(ngrams)

    def of_texts(self, words: WordBatch) -> list[np.ndarray]:
        return [
            np.zeros(len(words.counts), np.int64),
            1 + np.log2(words.counts + 1).astype(np.int64),
        ]

    def vectors(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's sparse vector as distinct feature indices and their values."""
        for batch_slice in text_batches(texts):
            words = WordBatch(texts[batch_slice], CASE_SENSITIVE_TRANSLATION)
            text_indices = offsets_to_row_indices(words.offsets)
            keys = [
                (text_indices << self.bits) + features
                for features in self.of_words(words)
            ]
            values = [1 / words.counts[text_indices]] * len(keys)
            for features in self.of_texts(words):
                keys.append((np.arange(len(features)) << self.bits) + features)
                values.append(np.ones(len(features)))
            keys, inverse = np.unique(np.concatenate(keys), return_inverse=True)
            values = np.bincount(inverse, np.concatenate(values)).astype(np.float32)
            features = (keys % (1 << self.bits)).astype(np.int32)
            for start, end in pairwise(
                np.searchsorted(keys >> self.bits, np.arange(len(words.offsets)))
            ):
                yield features[start:end], values[start:end]

    def dot(self, texts: pa.Array, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each text's vector with ``weights``, without building the vectors."""
        words = WordBatch(texts, CASE_SENSITIVE_TRANSLATION)
        per_word = sum(weights[features] for features in self.of_words(words))
        mean = np.bincount(
            offsets_to_row_indices(words.offsets), per_word, len(texts)
        ) / np.maximum(words.counts, 1)
        return mean + sum(weights[features] for features in self.of_texts(words))

    def _feature(self, hashes: np.ndarray) -> np.ndarray:
        return ((hashes * GOLDEN_RATIO_64) >> (64 - self.bits)).view(np.int64)


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer with per-feature learning rate ``alpha / (beta + sqrt(sum of squared gradients))``."""

    alpha: float = 0.3
    beta: float = 0.02
    l1: float = 0.02
    l2: float = 0.01
    epochs: int = 4

    def fit(
        self,
        vectors: list[tuple[np.ndarray, np.ndarray]],
        labels: np.ndarray,
        dimensions: int,
    ) -> np.ndarray:
        linear_accum = np.zeros(dimensions)
        squared_accum = np.zeros(dimensions)
        for epoch in range(self.epochs):
            for example in np.random.default_rng(epoch).permutation(len(labels)):
                features, values = vectors[example]
                z = linear_accum[features]
                n = squared_accum[features]
                weights = self._leader(z, n)
                gradient = (_sigmoid(weights @ values) - labels[example]) * values
                squared_accum[features] = new_n = n + gradient**2
                linear_accum[features] = (
                    z + gradient - (np.sqrt(new_n) - np.sqrt(n)) / self.alpha * weights
                )
        return self._leader(linear_accum, squared_accum)

    def _leader(
        self, linear_accum: np.ndarray, squared_accum: np.ndarray
    ) -> np.ndarray:
        """Compute the regularized weights in closed form from the accumulators (``z`` and ``n`` in the paper)."""
        soft_thresholded = linear_accum - np.clip(linear_accum, -self.l1, self.l1)
        return -soft_thresholded / (
            (self.beta + np.sqrt(squared_accum)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class QualityModel:
    features: HashingVectorizer
    weights: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text has label 1. Null is scored as an empty text."""
        vectorizer = self.features
        weights = SparkSession.active().sparkContext.broadcast(self.weights)
        return apply_in_batches(
            lambda texts: pa.array(_sigmoid(vectorizer.dot(texts, weights.value))),
            "double",
            text,
        )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 24_000,
    vectorizer: HashingVectorizer = HashingVectorizer(),
    optimizer: Ftrl = Ftrl(),
) -> QualityModel:
    """Train on the texts in ``docs`` that have a 0 or 1 label in ``labels`` (``doc_id``, ``label``).

    Uses the full text of at most ``max_examples`` labelled ids, sampled by id hash. Labels that are null, have any
    other value or have a null id are ignored, and multiple labels for one id are averaged. With no training data,
    every text scores 0.5. The model is independent of row order and partitioning.
    """
    valid = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    valid = (
        valid.groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .join(docs.select("doc_id"), "doc_id", "semi")
    )
    sampled = materialize(sample_by_hash(materialize(valid), max_examples, "doc_id"))
    n_shards = max(math.ceil(sampled.count() / _EXAMPLES_PER_SHARD), 1)
    labelled, _ = split_by_ids(
        docs.select("doc_id", "text"), col("doc_id"), sampled.select("doc_id")
    )

    def train_shard(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        vectors = list(vectorizer.vectors(combine_chunks(examples["text"])))
        weights = optimizer.fit(
            vectors, examples["label"].to_numpy(), 1 << vectorizer.bits
        )
        return pa.table(
            {"feature": np.flatnonzero(weights), "weight": weights[weights != 0]}
        )

    sharded = labelled.join(sampled, "doc_id").withColumn(
        "shard", pmod(F.hash("doc_id"), lit(n_shards))
    )
    shard_weights = sharded.groupBy("shard").applyInArrow(
        train_shard, "feature long, weight double"
    )
    averaged = (
        shard_weights.groupBy("feature")
        .agg((F.sum("weight") / n_shards).alias("weight"))
        .toArrow()
    )
    weights = np.zeros(1 << vectorizer.bits, np.float32)
    weights[averaged["feature"].to_numpy()] = averaged["weight"].to_numpy()
    return QualityModel(vectorizer, weights)


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(margin / 2)
