"""A log-bilinear trigram model (Mnih and Hinton, 2007), trained by noise-contrastive estimation.

The two context symbols are embedded, multiplied by position-specific matrices and summed. A symbol
is scored by the dot product with its output embedding, plus a bias and its log frequency.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Groups per mini-batch, examples per group, and noise samples shared by the examples of a group.
_GROUPS, _GROUP_SIZE, _NOISE_SYMBOLS = 32, 64, 16
_LEARNING_RATE = 0.15


@dataclass
class LogBilinear:
    """Symbol frequencies, a flat weight vector, and the AdaGrad sums of squared gradients."""

    frequencies: np.ndarray
    dimension: int
    weights: np.ndarray
    squares: np.ndarray

    @classmethod
    def initial(cls, frequencies: np.ndarray, dimension: int) -> LogBilinear:
        """Create an untrained model that predicts the unigram frequencies in every context."""
        size = len(frequencies) * (2 * dimension + 1) + 2 * dimension**2
        model = cls(
            frequencies,
            dimension,
            np.zeros(size, np.float32),
            np.ones(size, np.float32),
        )
        input_emb, _, context_weights, _ = model._views(model.weights)
        input_emb[:] = np.random.default_rng(0).normal(0, 0.1, input_emb.shape)
        context_weights[:] = np.tile(np.eye(dimension), (2, 1))
        return model

    def copy(self) -> LogBilinear:
        """Return a trainable copy. Recasts unpickled arrays, on which ``add.at`` is much slower."""
        vectors = (vector.astype(np.float32) for vector in (self.weights, self.squares))
        return LogBilinear(self.frequencies, self.dimension, *vectors)

    def _views(self, vector: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return views of the input and output embeddings, stacked context matrices and biases."""
        n_symbols = len(self.frequencies)
        matrices = vector[:-n_symbols].reshape(-1, self.dimension)
        return *np.split(matrices, [n_symbols, 2 * n_symbols]), vector[-n_symbols:]

    def train(self, trigrams: np.ndarray, rng: np.random.Generator) -> None:
        """Run one epoch of AdaGrad over the shuffled trigrams."""
        noise_cdf = np.cumsum(self.frequencies)[:-1]
        order = rng.permutation(len(trigrams))
        order = np.resize(order, (-(-len(order) // _GROUP_SIZE), _GROUP_SIZE))
        for start in range(0, len(order), _GROUPS):
            batch = trigrams.take(order[start : start + _GROUPS], axis=0)
            noise = np.searchsorted(noise_cdf, rng.random((len(batch), _NOISE_SYMBOLS)))
            gradient = self.gradient(batch, noise)
            self.squares += gradient * gradient
            self.weights += _LEARNING_RATE * gradient / np.sqrt(self.squares)

    def gradient(self, batch: np.ndarray, noise: np.ndarray) -> np.ndarray:
        """Return the gradient of the NCE log-likelihood of targets against their group's noise."""
        input_emb, output_emb, context_weights, biases = self._views(self.weights)
        contexts, targets = batch[..., :2], batch[..., 2]
        nce_biases = biases - np.float32(np.log(noise.shape[1]))
        context_emb = input_emb.take(contexts, axis=0).reshape(*targets.shape, -1)
        predicted = context_emb @ context_weights
        target_emb = output_emb.take(targets, axis=0)
        noise_emb = output_emb.take(noise, axis=0)
        grad_pos = _sigmoid(
            -np.einsum("gbd,gbd->gb", predicted, target_emb) - nce_biases[targets]
        )[..., None]
        grad_neg = -_sigmoid(predicted @ noise_emb.mT + nce_biases[noise][:, None, :])
        grad_predicted = grad_pos * target_emb + grad_neg @ noise_emb

        gradient = np.zeros_like(self.weights)
        grad_input, grad_output, grad_context_weights, grad_bias = self._views(gradient)
        _scatter_add(grad_input, contexts, grad_predicted @ context_weights.T)
        _scatter_add(grad_output, targets, grad_pos * predicted)
        _scatter_add(grad_output, noise, grad_neg.mT @ predicted)
        grad_context_weights += (context_emb.mT @ grad_predicted).sum(axis=0)
        np.add.at(grad_bias, targets.ravel(), grad_pos.ravel())
        np.add.at(grad_bias, noise.ravel(), grad_neg.sum(axis=1).ravel())
        return gradient

    def log_normalisers(self) -> np.ndarray:
        """Return the exact log softmax normaliser for every two-symbol context.

        The exponential of a score factorises into one term per context symbol, so a single matrix
        product gives the sums for all contexts.
        """
        input_emb, output_emb, context_weights, biases = self._views(
            self.weights.astype(np.float64)
        )
        prev2_factors, prev1_factors = (
            np.exp(input_emb @ matrix @ output_emb.T)
            for matrix in np.split(context_weights, 2)
        )
        prev2_factors *= np.exp(biases) * self.frequencies
        return np.log(prev2_factors @ prev1_factors.T).astype(np.float32)

    def log_probabilities(
        self, trigrams: np.ndarray, log_normalisers: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each trigram's last symbol given its first two."""
        input_emb, output_emb, context_weights, biases = self._views(self.weights)
        scores = []
        for batch in np.array_split(trigrams, len(trigrams) // 4096 + 1):
            predicted = (
                input_emb.take(batch[:, :2], axis=0).reshape(-1, len(context_weights))
                @ context_weights
            )
            scores.append(
                np.einsum("bd,bd->b", predicted, output_emb.take(batch[:, 2], axis=0))
            )
        prev2, prev1, targets = trigrams.T
        offsets = biases + np.log(self.frequencies)
        return np.concatenate(scores) + offsets[targets] - log_normalisers[prev2, prev1]


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)


def _scatter_add(matrix: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Apply ``matrix[rows] += values``, summing duplicate rows. Flat indices are much faster."""
    flat_indices = rows.reshape(-1, 1).astype(np.intp) * matrix.shape[1] + np.arange(
        matrix.shape[1]
    )
    np.add.at(matrix.reshape(-1), flat_indices.ravel(), values.ravel())
