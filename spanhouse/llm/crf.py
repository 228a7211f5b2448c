"""A linear-chain conditional random field with two labels (Lafferty et al., 2001)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import repeat

import numpy as np

from spanhouse.llm.arrays import run_ids_from_lengths

# The names of the active features at each position of a sequence.
Features = Sequence[Sequence[str]]


@dataclass(frozen=True)
class ChainCrf:
    """A binary CRF with feature weights for the true label and label transition scores."""

    weights: Mapping[str, float]
    transitions: Sequence[Sequence[float]]

    def decode(self, sequence: Features) -> list[bool]:
        """Return the most probable labels using Viterbi decoding. Ties resolve to false."""
        (stay_false, to_true), (to_false, stay_true) = self.transitions
        backpointers: list[tuple[bool, bool]] = []
        false_score = true_score = 0.0
        for position, features in enumerate(sequence):
            if position:
                into_false = false_score + stay_false, true_score + to_false
                into_true = false_score + to_true, true_score + stay_true
                backpointers.append(
                    (into_false[1] > into_false[0], into_true[1] > into_true[0])
                )
                false_score = max(into_false)
                true_score = max(into_true)
            true_score += sum(map(self.weights.get, features, repeat(0.0)))
        labels = [true_score > false_score] if sequence else []
        for best_previous in reversed(backpointers):
            labels.append(best_previous[labels[-1]])
        return labels[::-1]


def fit_crf(
    examples: Sequence[tuple[Features, Sequence[bool]]],
    penalty: float = 0.5,
    dropout: float = 0.25,
    steps: int = 80,
    step_size: float = 0.2,
) -> ChainCrf:
    """Fit a CRF with Adam by maximising the conditional log-likelihood with an L2 ``penalty``.

    Each step masks a ``dropout`` fraction of the features, so that every informative feature gets
    weight and the model is robust to missing features.
    """
    positions = [features for sequence, _ in examples for features in sequence]
    vocab: dict[str, int] = {}
    feature_ids = (
        vocab.setdefault(name, len(vocab))
        for features in positions
        for name in features
    )
    columns = np.fromiter(feature_ids, int)
    rows = run_ids_from_lengths(
        np.array([len(features) for features in positions], int)
    )
    targets = np.array([label for _, labels in examples for label in labels], int)
    lengths = np.array([len(labels) for _, labels in examples], int)
    starts = np.cumsum(lengths) - lengths
    timesteps = [
        starts[lengths > offset] + offset for offset in range(1, lengths.max(initial=0))
    ]
    non_initial = np.concatenate([np.empty(0, int), *timesteps])
    observed_pairs = np.bincount(
        2 * targets[non_initial - 1] + targets[non_initial], minlength=4
    )

    parameters, first_moment, second_moment = np.zeros((3, len(vocab) + 4))
    rng = np.random.default_rng(0)
    for step in range(1, steps + 1):
        dropout_mask = (rng.random(len(columns)) >= dropout) / (1 - dropout)
        scores = np.bincount(rows, parameters[columns] * dropout_mask, len(targets))
        marginals, expected_pairs = _compute_marginals(
            scores, parameters[-4:].reshape(2, 2), timesteps
        )
        feature_gradient = np.bincount(
            columns, (targets - marginals)[rows] * dropout_mask, len(vocab)
        )
        gradient = (
            np.append(feature_gradient, observed_pairs - expected_pairs.ravel())
            - penalty * parameters
        )
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.1 * (gradient**2 - second_moment)
        parameters += (
            step_size
            * (1 - step / steps)
            * first_moment
            / (np.sqrt(second_moment) + 1e-9)
        )
    weights = dict(zip(vocab, parameters.tolist()))
    return ChainCrf(weights, parameters[-4:].reshape(2, 2).tolist())


def _compute_marginals(
    scores: np.ndarray, transitions: np.ndarray, timesteps: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's marginal probability of true and the expected transition counts.

    The forward-backward algorithm is vectorised across sequences; ``timesteps`` holds the indices
    of their second positions, then their third, and so on.
    """
    true_probs = (1 + np.tanh(np.clip(scores, -30, 30) / 2)) / 2
    emissions = np.column_stack([1 - true_probs, true_probs])
    transition_potentials = np.exp(transitions)
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    expected_pairs = np.zeros((2, 2))
    for indices in timesteps:
        forward[indices] = _normalize_messages(
            forward[indices - 1] @ transition_potentials * emissions[indices]
        )
    for indices in reversed(timesteps):
        weighted_backward = emissions[indices] * backward[indices]
        message = weighted_backward @ transition_potentials.T
        totals = (forward[indices - 1] * message).sum(axis=1, keepdims=True)
        expected_pairs += transition_potentials * (
            (forward[indices - 1] / totals).T @ weighted_backward
        )
        backward[indices - 1] = _normalize_messages(message)
    return _normalize_messages(forward * backward)[:, 1], expected_pairs


def _normalize_messages(messages: np.ndarray) -> np.ndarray:
    return messages / messages.sum(axis=1, keepdims=True)
