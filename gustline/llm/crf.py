"""A linear-chain conditional random field (CRF) over binary features, vectorized across sequences."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import cycle, islice

import numpy as np

from gustline.llm.arrays import lengths_to_offsets, spread

_LEARNING_RATE = 0.1
_TRANSITION_LEARNING_RATE = 0.3
_L2_PENALTY = 0.05


@dataclass(frozen=True)
class SparseFeatures:
    """Active binary features in coordinate (COO) format, as pairs of item index and feature index."""

    n_items: int
    items: np.ndarray
    numbers: np.ndarray


@dataclass(frozen=True)
class LabelledSequences:
    """Concatenated sequences with a ground-truth label for each item."""

    features: SparseFeatures
    labels: np.ndarray
    lengths: np.ndarray


@dataclass(frozen=True)
class LinearChainCrf:
    """A CRF with emission weights indexed by (label, feature) and transition weights by (label, next label)."""

    weights: np.ndarray
    transitions: np.ndarray

    def potentials(self, features: SparseFeatures) -> np.ndarray:
        """Compute the emission potential of each label for each item, scaled so that each item's maximum is 1."""
        scores = np.array(
            [
                np.bincount(features.items, row[features.numbers], features.n_items)
                for row in self.weights
            ]
        )
        return np.ascontiguousarray(np.exp(scores - scores.max(axis=0)).T, np.float32)

    def marginals(self, potentials: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute the marginal probability of each label for each item, given its full sequence."""
        row_indices, _, marginals = _forward_backward(
            potentials, lengths, np.exp(self.transitions)
        )
        return marginals.take(row_indices, axis=0)

    def gradients(self, sequences: LabelledSequences) -> tuple[np.ndarray, np.ndarray]:
        """Compute the log-likelihood gradients for weights and transitions as observed minus expected counts."""
        features = sequences.features
        transition_potentials = np.exp(self.transitions)
        row_indices, forward, marginals = _forward_backward(
            self.potentials(features), sequences.lengths, transition_potentials
        )
        forward = forward[row_indices]
        marginals = marginals[row_indices]
        observed = np.eye(len(transition_potentials))[sequences.labels]
        residuals = np.ascontiguousarray((observed - marginals).T)
        weight_grad = np.array(
            [
                np.bincount(
                    features.numbers, row[features.items], self.weights.shape[1]
                )
                for row in residuals
            ]
        )
        non_initial = np.flatnonzero(spread(sequences.lengths)[1])
        expected_transitions = transition_potentials * (
            forward[non_initial - 1].T
            @ (
                marginals[non_initial]
                / (forward[non_initial - 1] @ transition_potentials)
            )
        )
        return (
            weight_grad,
            observed[non_initial - 1].T @ observed[non_initial] - expected_transitions,
        )


def fit_crf(
    batches: Sequence[LabelledSequences], n_labels: int, n_features: int, n_steps: int
) -> LinearChainCrf:
    """Fit a CRF by maximising the L2-regularised conditional likelihood with AdaGrad, cycling through the batches."""
    weights = np.zeros((n_labels, n_features), np.float32)
    transitions = np.zeros((n_labels, n_labels), np.float32)
    weight_grad_sq_sum = np.ones_like(weights)
    transition_grad_sq_sum = np.ones_like(transitions)
    for batch in islice(cycle(batches), n_steps):
        weight_grad, transition_grad = LinearChainCrf(weights, transitions).gradients(
            batch
        )
        weight_grad = weight_grad.astype(np.float32) - _L2_PENALTY * weights
        weight_grad_sq_sum += weight_grad**2
        transition_grad_sq_sum += transition_grad**2
        weights += _LEARNING_RATE * weight_grad / np.sqrt(weight_grad_sq_sum)
        transitions += (
            _TRANSITION_LEARNING_RATE
            * transition_grad
            / np.sqrt(transition_grad_sq_sum)
        )
    return LinearChainCrf(weights, transitions)


def _forward_backward(
    potentials: np.ndarray, lengths: np.ndarray, transition_potentials: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Run forward-backward and return each item's row index, the forward probabilities and the marginals.

    Rows of both matrices are ordered by time step, then by descending sequence length. Each step over all
    active sequences is therefore a single matrix product on contiguous rows.
    """
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))[:-1]
    time_steps, sequence_ranks = spread(active_counts)
    item_indices = (
        lengths_to_offsets(lengths)[np.argsort(-lengths, kind="stable")][sequence_ranks]
        + time_steps
    )
    potentials = potentials.take(item_indices, axis=0)
    step_offsets = lengths_to_offsets(active_counts).tolist()
    step_slices = [
        (slice(prev_start, prev_start + stop - start), slice(start, stop))
        for prev_start, start, stop in zip(
            step_offsets, step_offsets[1:], step_offsets[2:], strict=False
        )
    ]
    row_sum_matrix = np.ones_like(transition_potentials)

    forward = potentials.copy()
    for prev_rows, next_rows in step_slices:
        unnormalized = (
            forward[prev_rows].dot(transition_potentials) * potentials[next_rows]
        )
        forward[next_rows] = unnormalized / unnormalized.dot(row_sum_matrix)

    backward = np.ones_like(potentials)
    reverse_transitions = transition_potentials.T.copy()
    for prev_rows, next_rows in reversed(step_slices):
        unnormalized = (backward[next_rows] * potentials[next_rows]).dot(
            reverse_transitions
        )
        backward[prev_rows] = unnormalized / unnormalized.dot(row_sum_matrix)

    backward *= forward
    row_indices = np.empty_like(item_indices)
    row_indices[item_indices] = np.arange(len(item_indices))
    return row_indices, forward, backward / backward.dot(row_sum_matrix)
