"""Fully connected neural networks, with logistic regression as the single-layer case."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# A weight matrix of shape (inputs, units) and a bias vector.
Layer = tuple[np.ndarray, np.ndarray]

_TILE_ROWS = 96


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities; extreme values saturate at 0 and 1."""
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-logits))


def cross_entropy(logits: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute per-row log loss, which stays finite even for extreme logits."""
    return np.logaddexp(0, logits) - labels * logits


@dataclass(frozen=True)
class DenseModel:
    """A network with optional ReLU hidden layers and a single logit output."""

    layers: Sequence[Layer]

    def output(self, features: np.ndarray) -> np.ndarray:
        """Return the class 1 logit for each encoded row.

        Rounding in matrix multiplication depends on shape. Rows are processed in fixed-size tiles
        so that identical rows get identical scores regardless of batching.
        """
        n_tiles = -(-len(features) // _TILE_ROWS)
        padded = np.zeros((n_tiles * _TILE_ROWS, features.shape[1]), features.dtype)
        padded[: len(features)] = features
        return np.concatenate(list(map(self._forward, np.split(padded, n_tiles))))[
            : len(features)
        ]

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each encoded row."""
        return sigmoid(self.output(features))

    def _forward(self, tile: np.ndarray) -> np.ndarray:
        for weights, bias in self.layers[:-1]:
            tile = np.maximum(tile @ weights + bias, 0)
        weights, bias = self.layers[-1]
        return (tile * weights.T).sum(axis=1) + bias
