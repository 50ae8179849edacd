"""Linear-chain conditional random field with fixed-length training and variable-length decoding."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_STEPS, _STEP_SIZE, _MOMENTUM = 200, 0.2, 0.9


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with emission weights (features x labels) and transition weights (labels x labels)."""

    emission: np.ndarray
    transition: np.ndarray

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the most likely labels of concatenated sequences using batched Viterbi."""
        longest_first = np.argsort(-lengths, kind="stable")
        starts = (np.cumsum(lengths) - lengths)[longest_first]
        lengths = lengths[longest_first]
        active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
        best_scores = features @ self.emission
        backpointers = np.zeros(best_scores.shape, np.int8)
        for step in range(1, len(active_counts)):
            positions = starts[: active_counts[step]] + step
            path_scores = best_scores[positions - 1, :, None] + self.transition
            backpointers[positions] = path_scores.argmax(axis=1)
            best_scores[positions] += path_scores.max(axis=1)
        labels = best_scores.argmax(axis=1)
        for step in reversed(range(1, len(active_counts))):
            positions = starts[: active_counts[step]] + step
            labels[positions - 1] = backpointers[positions, labels[positions]]
        return labels

    def marginals(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute label marginals and expected transition counts using forward-backward.

        ``features`` has shape (steps, sequences, features).
        """
        scores = features @ self.emission
        emissions = np.exp(scores - scores.max(axis=-1, keepdims=True))
        transitions = np.exp(self.transition)
        forward = _normalise(emissions)
        backward = np.ones_like(emissions)
        for step in range(1, len(emissions)):
            forward[step] = _normalise(
                forward[step - 1] @ transitions * emissions[step]
            )
            backward[-step - 1] = _normalise(
                backward[-step] * emissions[-step] @ transitions.T
            )
        weighted_backward = emissions[1:] * backward[1:]
        weighted_backward /= (forward[:-1] @ transitions * weighted_backward).sum(
            axis=-1, keepdims=True
        )
        expected_transitions = (
            np.tensordot(forward[:-1], weighted_backward, ((0, 1), (0, 1)))
            * transitions
        )
        return _normalise(forward * backward), expected_transitions

    def fit(
        self, features: np.ndarray, labels: np.ndarray, l2_penalty: float = 1.0
    ) -> LinearChainCRF:
        """Fit by gradient ascent on the log-likelihood, with a Gaussian prior centred on self."""
        one_hot = np.eye(len(self.transition))[labels]
        observed_transitions = np.tensordot(one_hot[:-1], one_hot[1:], ((0, 1), (0, 1)))
        prior_mean = np.vstack([self.emission, self.transition])
        split_indices = [len(self.emission)]
        weights = prior_mean.copy()
        velocity = 0.0
        sum_squared_grads = 1e-9
        for _ in range(_STEPS):
            label_probs, expected_transitions = LinearChainCRF(
                *np.split(weights, split_indices)
            ).marginals(features)
            emission_grad = np.tensordot(
                features, one_hot - label_probs, ((0, 1), (0, 1))
            )
            gradient = np.vstack(
                [emission_grad, observed_transitions - expected_transitions]
            ) - l2_penalty * (weights - prior_mean)
            sum_squared_grads = sum_squared_grads + gradient**2
            velocity = _MOMENTUM * velocity + _STEP_SIZE * gradient / np.sqrt(
                sum_squared_grads
            )
            weights = weights + velocity
        return LinearChainCRF(*np.split(weights, split_indices))


def _normalise(values: np.ndarray) -> np.ndarray:
    return values / values.sum(axis=-1, keepdims=True)
