"""A batched linear-chain conditional random field (CRF) over hashed features."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd

from settlebook.llm.ragged import Ragged, lengths_to_offsets

# A message between blocks has converged once it changes by at most this much in log space.
_TOLERANCE = 1e-10
# Approximate number of posteriors in memory at once, regardless of position and label counts.
POSTERIORS_PER_PASS = 2**22


def forward_backward(
    scores: Ragged, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the label posteriors at each position and the expected transition counts.

    `scores` holds a log-potential for every label at every position. Positions are packed in
    time-major order, longest sequence first, so each step advances all sequences.
    """
    lengths = scores.lengths
    timesteps = Ragged.of_ranges(np.zeros_like(lengths), lengths).values
    step_offsets = lengths_to_offsets(np.bincount(timesteps))
    length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    packed_indices = step_offsets[timesteps] + np.repeat(length_ranks, lengths)
    exp_transitions = np.exp(transitions)
    emissions = np.empty(scores.values.shape)
    emissions[packed_indices] = np.exp(
        scores.values - scores.values.max(axis=1, keepdims=True)
    )
    transition_steps = range(1, len(step_offsets) - 1)

    def get_step_slices(step: int) -> tuple[slice, slice]:
        prev_start, start, end = step_offsets[step - 1 : step + 2].tolist()
        return slice(prev_start, prev_start + end - start), slice(start, end)

    forward = emissions.copy()
    ones = np.ones((len(exp_transitions), 1))
    for prev, curr in map(get_step_slices, transition_steps):
        predicted = forward[prev] @ exp_transitions
        # Rescale the emission potentials to prevent underflow in both passes.
        emissions[curr] /= (predicted * emissions[curr]) @ ones
        forward[curr] = predicted * emissions[curr]

    backward = np.ones_like(forward)
    expected = np.zeros_like(exp_transitions)
    for prev, curr in map(get_step_slices, reversed(transition_steps)):
        weighted_backward = emissions[curr] * backward[curr]
        backward[prev] = weighted_backward @ exp_transitions.T
        expected += forward[prev].T @ weighted_backward

    forward *= backward
    forward /= forward @ ones
    return forward[packed_indices], expected * exp_transitions


def label_sequences(
    symbols: Ragged,
    potentials: np.ndarray,
    transitions: np.ndarray,
    block_size: int = 2048,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most likely label at each position and the mean posteriors of each sequence.

    `symbols` holds row indices into `potentials`. Sequences are split into blocks that are
    processed together, so long sequences need few steps and bounded memory. Adjacent blocks then
    exchange forward and backward messages and are recomputed until these converge, which gives
    the posteriors of the full chain. Dependence decays quickly, so one update usually suffices.
    """
    timesteps = Ragged.of_ranges(np.zeros_like(symbols.lengths), symbols.lengths).values
    starts = np.flatnonzero(timesteps % block_size == 0)
    lengths = np.diff(starts, append=len(timesteps))
    right = np.flatnonzero(timesteps[starts] > 0)
    left = right - 1
    exp_transitions = np.exp(transitions)
    best_labels = np.zeros_like(timesteps)
    first_probs, last_probs, block_sums = np.zeros(
        (3, len(starts), len(exp_transitions))
    )
    forward, backward = np.ones((2, len(starts), len(exp_transitions)))

    def decode_blocks(blocks: np.ndarray) -> None:
        positions = Ragged.of_ranges(starts[blocks], lengths[blocks])
        first_idx = positions.bounds[:-1]
        last_idx = positions.bounds[1:] - 1
        scores = potentials[symbols.values[positions.values]].astype(float)
        scores[first_idx] += np.log(forward[blocks])
        scores[last_idx] += np.log(backward[blocks])
        posteriors, _ = forward_backward(positions.with_values(scores), transitions)
        best_labels[positions.values] = posteriors.argmax(axis=1)
        first_probs[blocks], last_probs[blocks] = (
            posteriors[first_idx],
            posteriors[last_idx],
        )
        block_sums[blocks] = positions.with_values(posteriors).reduce()

    stale = np.arange(len(starts))
    while len(stale):
        pass_ids = (
            lengths_to_offsets(lengths[stale])[:-1]
            * len(exp_transitions)
            // POSTERIORS_PER_PASS
        )
        for blocks in np.split(stale, np.flatnonzero(np.diff(pass_ids)) + 1):
            decode_blocks(blocks)
        # Divide each neighbour's incoming message out of the reply to avoid double counting.
        old_messages = np.stack([forward[right], backward[left]])
        new_messages = np.stack(
            [
                last_probs[left] / old_messages[1] @ exp_transitions,
                first_probs[right] / old_messages[0] @ exp_transitions.T,
            ]
        )
        new_messages /= new_messages.max(axis=2, keepdims=True)
        changed = (
            np.abs(np.log(new_messages / old_messages)).max(axis=(0, 2)) > _TOLERANCE
        )
        forward[right[changed]], backward[left[changed]] = new_messages[:, changed]
        stale = np.union1d(left[changed], right[changed])
    sequence_sums = Ragged(block_sums, np.searchsorted(starts, symbols.bounds)).reduce()
    return best_labels, sequence_sums / np.maximum(symbols.lengths, 1)[:, None]


@dataclass(frozen=True)
class LinearChainCRF:
    """CRF parameters: `weights[label, feature]` and `transitions[from_label, to_label]`."""

    weights: np.ndarray
    transitions: np.ndarray

    def potentials(self, features: Ragged) -> np.ndarray:
        """Return the log-potential of every label for each row of feature indices."""
        return np.column_stack(
            [
                features.with_values(row[features.values]).reduce()
                for row in self.weights
            ]
        )


def fit_crf(
    batches: Iterable[tuple[Ragged, Ragged]],
    n_labels: int,
    n_features: int,
    *,
    learning_rates: tuple[float, float] = (0.05, 0.3),
) -> LinearChainCRF:
    """Maximise the conditional likelihood with one AdaGrad step per batch.

    Each batch holds the features of each position and the labels of each sequence.
    `learning_rates` gives the rates for the weights and the transitions, in that order.
    """
    model = LinearChainCRF(
        np.zeros((n_labels, n_features), np.float32), np.zeros((n_labels,) * 2)
    )
    parameters = model.weights, model.transitions
    accumulators = [np.ones_like(param) for param in parameters]
    for features, labels in batches:
        # Sparse update: only the weights of features present in this batch change.
        feature_codes, active_features = pd.factorize(features.values)
        batch_model = LinearChainCRF(
            model.weights.take(active_features, axis=1), model.transitions
        )
        gradients = likelihood_gradient(
            batch_model, features.with_values(feature_codes), labels
        )
        for param, accumulator, learning_rate, gradient, columns in zip(
            parameters,
            accumulators,
            learning_rates,
            gradients,
            (active_features, slice(None)),
        ):
            accumulator[:, columns] += gradient**2
            param[:, columns] += (
                learning_rate * gradient / np.sqrt(accumulator[:, columns])
            )
    return model


def likelihood_gradient(
    model: LinearChainCRF, features: Ragged, labels: Ragged
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weight and transition gradients (observed minus expected counts)."""
    scores = labels.with_values(model.potentials(features))
    posteriors, expected = forward_backward(scores, model.transitions)
    observed = np.eye(len(expected))[labels.values]
    weight_grad = [
        np.bincount(
            features.values, np.repeat(errors, features.lengths), model.weights.shape[1]
        )
        for errors in (observed - posteriors).T
    ]
    prev_idx = np.flatnonzero(np.diff(labels.owners) == 0)
    return (
        np.array(weight_grad, np.float32),
        observed[prev_idx].T @ observed[prev_idx + 1] - expected,
    )
