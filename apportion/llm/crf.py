"""A linear-chain conditional random field (CRF), vectorized across sequences.

Sequences are concatenated into flat arrays. Each step of the forward, backward and Viterbi recursions processes one
position across all sequences long enough to have it, which avoids padding and per-token Python loops.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np

from apportion.llm.arrays import lengths_to_offsets, concat_ranges


@dataclass(frozen=True)
class Crf:
    """A CRF with ``emissions`` weights per (feature, label) and ``transitions`` weights per (label, next label).

    Label 0 is the implicit start state of every sequence. ``features`` always has one row per feature type and one
    column per token.
    """

    emissions: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely labels for each sequence using Viterbi decoding."""
        token_order, steps = _order_by_position(offsets)
        labels = np.zeros(len(token_order), np.int64)
        if not steps:
            return labels
        best_scores = np.ascontiguousarray(
            self._scores(features).take(token_order, axis=0).T
        )
        best_scores[:, steps[0]] += self.transitions[0][:, None]
        for prev, curr in pairwise(steps):
            best_scores[:, curr] += (
                best_scores[:, None, _continuing_slice(prev, curr)]
                + self.transitions[:, :, None]
            ).max(axis=0)

        best_labels = np.empty(len(token_order), np.int64)
        best_labels[steps[-1]] = best_scores[:, steps[-1]].argmax(axis=0)
        for curr, prev in pairwise(reversed(steps)):
            best_scores[:, _continuing_slice(prev, curr)] += self.transitions.take(
                best_labels[curr], axis=1
            )
            best_labels[prev] = best_scores[:, prev].argmax(axis=0)
        labels[token_order] = best_labels
        return labels

    def gradient(
        self, features: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the negative log-likelihood gradients with respect to the token scores and the transitions."""
        token_order, steps = _order_by_position(offsets)
        scores = self._scores(features)[token_order].astype(np.float64)
        exp_scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        exp_trans = np.exp(self.transitions, dtype=np.float64)

        forward = np.empty_like(exp_scores)
        backward = np.ones_like(exp_scores)
        forward[steps[0]] = _normalize_rows(exp_scores[steps[0]] * exp_trans[0])
        for prev, curr in pairwise(steps):
            forward[curr] = _normalize_rows(
                forward[_continuing_slice(prev, curr)] @ exp_trans * exp_scores[curr]
            )
        transition_grad = np.zeros_like(exp_trans)
        for curr, prev in pairwise(reversed(steps)):
            fwd_msg = forward[_continuing_slice(prev, curr)]
            bwd_msg = _normalize_rows(exp_scores[curr] * backward[curr])
            backward[_continuing_slice(prev, curr)] = bwd_msg @ exp_trans.T
            transition_grad += exp_trans * (
                fwd_msg.T
                @ (bwd_msg / (fwd_msg @ exp_trans * bwd_msg).sum(axis=1, keepdims=True))
            )

        score_grad = np.empty_like(exp_scores)
        score_grad[token_order] = _normalize_rows(forward * backward)
        transition_grad[0] += score_grad[token_order[steps[0]]].sum(axis=0)
        prev_labels = np.roll(labels, 1)
        prev_labels[token_order[steps[0]]] = 0
        np.subtract.at(transition_grad, (prev_labels, labels), 1)
        score_grad[np.arange(len(labels)), labels] -= 1
        return score_grad, transition_grad

    def _scores(self, features: np.ndarray) -> np.ndarray:
        scores = self.emissions.take(features[0], axis=0)
        for feature_ids in features[1:]:
            scores += self.emissions.take(feature_ids, axis=0)
        return scores


def fit_crf(
    features: np.ndarray,
    offsets: np.ndarray,
    labels: np.ndarray,
    shape: tuple[int, int],
    epochs: int = 6,
    learning_rate: float = 1.0,
    l2: float = 0.002,
    batch_size: int = 64,
) -> Crf:
    """Fit a CRF by maximizing the likelihood of ``labels`` with Adagrad. ``shape`` is (num_features, num_labels)."""
    model = Crf(np.zeros(shape, np.float32), np.zeros((shape[1], shape[1]), np.float32))
    emission_accumulator = np.ones_like(model.emissions)
    transition_accumulator = np.ones_like(model.transitions)

    def apply_gradient(
        weights: np.ndarray,
        accumulator: np.ndarray,
        rows: np.ndarray | slice,
        grad: np.ndarray,
    ) -> None:
        grad = grad + l2 * weights[rows]
        accumulator[rows] += grad**2
        weights[rows] -= learning_rate * grad / np.sqrt(accumulator[rows])

    lengths = np.diff(offsets)
    for epoch in range(epochs):
        shuffled = np.random.default_rng(epoch).permutation(np.flatnonzero(lengths))
        for batch_start in range(0, len(shuffled), batch_size):
            sequence_idx = shuffled[batch_start : batch_start + batch_size]
            token_idx = concat_ranges(offsets[sequence_idx], lengths[sequence_idx])
            batch_offsets = lengths_to_offsets(lengths[sequence_idx])
            score_grad, transition_grad = model.gradient(
                features[:, token_idx], batch_offsets, labels[token_idx]
            )
            active_features, inverse = np.unique(
                features[:, token_idx].ravel(), return_inverse=True
            )
            emission_grad = np.stack(
                [
                    np.bincount(inverse, np.tile(label_grad, len(features)))
                    for label_grad in score_grad.T
                ],
                axis=1,
            )
            apply_gradient(
                model.emissions, emission_accumulator, active_features, emission_grad
            )
            apply_gradient(
                model.transitions, transition_accumulator, slice(None), transition_grad
            )
    return model


def _order_by_position(offsets: np.ndarray) -> tuple[np.ndarray, list[slice]]:
    """Return token indices in time-major order (longest sequence first) and the slice for each time step."""
    lengths = np.diff(offsets)
    active_counts = np.cumsum(np.bincount(lengths, minlength=1)[:0:-1])[::-1]
    starts = offsets[:-1][np.argsort(-lengths, kind="stable")]
    token_order = starts[concat_ranges(0, active_counts)] + np.repeat(
        np.arange(len(active_counts)), active_counts
    )
    return token_order, [
        slice(*bounds)
        for bounds in pairwise(lengths_to_offsets(active_counts).tolist())
    ]


def _continuing_slice(prev: slice, curr: slice) -> slice:
    """Return the prefix of time step ``prev`` whose sequences continue into time step ``curr``."""
    return slice(prev.start, prev.start + curr.stop - curr.start)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / matrix.sum(axis=1, keepdims=True)
