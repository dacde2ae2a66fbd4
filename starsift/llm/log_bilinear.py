"""A log-bilinear next-token model trained with noise-contrastive estimation (NCE).

The embeddings of the previous two tokens are multiplied by position-specific matrices and summed
to give a predicted embedding. Its dot product with a token's output embedding, plus a bias, is the
log of the factor that scales the token's unigram probability (Mnih and Teh, "A fast and simple
algorithm for training neural probabilistic language models", 2012).
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

CONTEXT = 2
WIDTH = 16
NOISE_SAMPLES = 15
BATCH_TOKENS = 2048
LEARNING_RATE = 0.1

_GROUP_SIZE = NOISE_SAMPLES + 1
_INITIAL_ACCUMULATOR = 1.0
_CLASSES_PER_PRODUCT = 1024


@dataclass(frozen=True)
class LogBilinear:
    """Log-bilinear model. ``state`` holds weights in row 0 and Adagrad accumulators in row 1."""

    n_contexts: int
    n_classes: int
    state: np.ndarray

    @classmethod
    def untrained(cls, n_contexts: int, n_classes: int, seed: int) -> LogBilinear:
        """Initialize a model that predicts the unigram distribution."""
        n_params = sum(map(math.prod, _get_weight_shapes(n_contexts, n_classes)))
        state = np.array(
            [np.zeros(n_params), np.full(n_params, _INITIAL_ACCUMULATOR)], np.float32
        )
        model = cls(n_contexts, n_classes, state)
        inputs, positions, _, _ = model.parts(state[0])
        inputs[:] = np.random.default_rng(seed).normal(0, 0.1, inputs.shape)
        positions[:] = np.eye(WIDTH)
        return model

    def parts(self, flat: np.ndarray) -> list[np.ndarray]:
        """Return views of context embeddings, position matrices, token embeddings and biases."""
        shapes = _get_weight_shapes(self.n_contexts, self.n_classes)
        chunks = np.split(flat, np.cumsum([math.prod(shape) for shape in shapes[:-1]]))
        return [chunk.reshape(shape) for chunk, shape in zip(chunks, shapes)]

    def trained(
        self, contexts: np.ndarray, tokens: np.ndarray, rng: np.random.Generator
    ) -> LogBilinear:
        """Return a copy of the model trained for one Adagrad epoch on the shuffled tokens."""
        model = LogBilinear(self.n_contexts, self.n_classes, self.state.copy())
        weights, accumulator = model.state
        order = np.resize(
            rng.permutation(len(tokens)), -(-len(tokens) // _GROUP_SIZE) * _GROUP_SIZE
        )
        for start in range(0, len(order), BATCH_TOKENS):
            batch = order[start : start + BATCH_TOKENS]
            gradient = model.gradient(contexts[:, batch], tokens[batch])
            accumulator += gradient * gradient
            weights -= LEARNING_RATE * gradient / np.sqrt(accumulator)
        return model

    def gradient(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Compute the gradient of the NCE loss with ``NOISE_SAMPLES`` noise samples per token.

        The other tokens in a group serve as the noise samples. They follow the unigram
        distribution, so the unigram probability cancels out of the classifier's log-odds.
        """
        inputs, positions, outputs, biases = self.parts(self.state[0])
        context_embeddings = inputs.take(contexts, axis=0)
        predicted = (
            (context_embeddings @ positions).sum(axis=0).reshape(-1, _GROUP_SIZE, WIDTH)
        )
        target_embeddings = outputs.take(tokens, axis=0).reshape(-1, _GROUP_SIZE, WIDTH)
        offsets = biases[tokens].reshape(-1, 1, _GROUP_SIZE) - math.log(NOISE_SAMPLES)
        log_odds = predicted @ target_embeddings.transpose(0, 2, 1) + offsets
        errors = np.tanh(log_odds / 2) / 2 + (
            0.5 - np.eye(_GROUP_SIZE, dtype=log_odds.dtype)
        )

        grad_predicted = (errors @ target_embeddings).reshape(-1, WIDTH)
        gradient = np.zeros_like(self.state[0])
        grad_inputs, grad_positions, grad_outputs, grad_biases = self.parts(gradient)
        _scatter_add_rows(
            grad_inputs, contexts, grad_predicted @ positions.transpose(0, 2, 1)
        )
        grad_positions[:] = context_embeddings.transpose(0, 2, 1) @ grad_predicted
        _scatter_add_rows(grad_outputs, tokens, errors.transpose(0, 2, 1) @ predicted)
        np.add.at(grad_biases, tokens, np.einsum("gij->gj", errors).ravel())
        return gradient

    def scorer(self, frequencies: np.ndarray) -> Scorer:
        """Build a scorer with the exact normalizer for every context, given class frequencies.

        The score factorizes over the two context positions, so the sum over classes for all pairs
        of context tokens is a matrix product.
        """
        inputs, positions, outputs, biases = self.parts(self.state[0])
        by_position = inputs @ positions
        normalizers = np.zeros((self.n_contexts, self.n_contexts))
        for start in range(0, self.n_classes, _CLASSES_PER_PRODUCT):
            block = slice(start, start + _CLASSES_PER_PRODUCT)
            prev1, prev2 = np.exp(by_position @ outputs[block].T, dtype=np.float64)
            normalizers += (
                prev1 * frequencies[block] * np.exp(biases[block])
            ) @ prev2.T
        return Scorer(
            by_position, outputs, biases, np.log(normalizers).astype(np.float32)
        )


@dataclass(frozen=True)
class Scorer:
    """A trained model with a precomputed log normalizer for each pair of context tokens."""

    by_position: np.ndarray
    outputs: np.ndarray
    biases: np.ndarray
    log_totals: np.ndarray

    def log_gains(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return ``ln(P(token | context) / P_unigram(token))`` for each token."""
        prev1, prev2 = (
            table.take(ids, axis=0) for table, ids in zip(self.by_position, contexts)
        )
        scores = np.einsum("ij,ij->i", prev1 + prev2, self.outputs.take(tokens, axis=0))
        return scores + self.biases[tokens] - self.log_totals[contexts[0], contexts[1]]


def _get_weight_shapes(n_contexts: int, n_classes: int) -> list[tuple[int, ...]]:
    return [
        (n_contexts, WIDTH),
        (CONTEXT, WIDTH, WIDTH),
        (n_classes, WIDTH),
        (n_classes,),
    ]


def _scatter_add_rows(
    table: np.ndarray, row_indices: np.ndarray, updates: np.ndarray
) -> None:
    flat_indices = row_indices.reshape(-1, 1).astype(np.int64) * WIDTH + np.arange(
        WIDTH
    )
    np.add.at(table.reshape(-1), flat_indices.ravel(), updates.ravel())
