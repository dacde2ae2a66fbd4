"""Gradient-boosted trees with isotonic calibration, for a bounded sample of dense rows."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

TREES = 40
DEPTH = 3
BINS = 64
LEARNING_RATE = 0.25
LEAF_L2_PENALTY = 1.0
MIN_GAIN = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per array row. Node ``n`` has children ``2n + 1`` and ``2n + 2``.

    A sample goes right if its feature exceeds the threshold. The threshold is infinite at nodes
    where no split has a gain above ``MIN_GAIN``.
    """

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray
    bias: float

    @classmethod
    def fit(cls, samples: np.ndarray, labels: np.ndarray) -> BoostedTrees:
        """Fit by second-order boosting of the log loss, with histogram-based split finding."""
        edges = np.array([_compute_bin_edges(column) for column in samples.T])
        bins = np.array(
            [
                column_edges.searchsorted(column)
                for column_edges, column in zip(edges, samples.T)
            ]
        ).T
        bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
        margins, trees = np.full(len(samples), bias), []
        for _ in range(TREES):
            predicted = 1 / (1 + np.exp(-margins))
            residuals = labels - predicted
            hessians = predicted * (1 - predicted)
            features, split_bins, leaves, leaf_indices = _grow_tree(
                bins, residuals, hessians
            )
            trees.append((features, edges[features, split_bins], leaves))
            margins += leaves[leaf_indices]
        return cls(*map(np.array, zip(*trees)), bias)

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the log-odds of each sample. Traversal is vectorized over samples and trees."""
        trees = np.arange(len(self.leaves))
        nodes = np.zeros((len(samples), len(self.leaves)), int)
        for _ in range(DEPTH):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return self.bias + self.leaves[trees, nodes - self.features.shape[1]].sum(
            axis=1
        )


@dataclass(frozen=True)
class IsotonicCalibrator:
    """Maps margins to probabilities with isotonic (non-decreasing) regression."""

    margins: np.ndarray
    probabilities: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> IsotonicCalibrator:
        """Fit with the pool adjacent violators algorithm. Empty input makes every probability 0."""
        unique_margins, inverse = np.unique(margins, return_inverse=True)
        pools: list[tuple[float, float, float, float]] = []
        for margin, positives, size in zip(
            unique_margins, np.bincount(inverse, labels), np.bincount(inverse)
        ):
            min_margin = margin
            while pools and pools[-1][2] * size >= positives * pools[-1][3]:
                min_margin, _, prev_positives, prev_size = pools.pop()
                positives = positives + prev_positives
                size = size + prev_size
            pools.append((min_margin, margin, positives, size))
        table = np.array(pools or [(0.0, 0.0, 0.0, 1.0)])
        return cls(table[:, :2].ravel(), np.repeat(table[:, 2] / table[:, 3], 2))

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.probabilities)


@dataclass(frozen=True)
class CalibratedTrees:
    """An ensemble with one booster per fold, calibrated on out-of-fold margins."""

    boosters: list[BoostedTrees]
    calibration: IsotonicCalibrator

    @classmethod
    def fit(
        cls, samples: np.ndarray, labels: np.ndarray, folds: np.ndarray, n_folds: int
    ) -> CalibratedTrees:
        """Fit on samples with 0/1 labels and fold indices below ``n_folds``."""
        boosters, oof_margins = [], np.zeros(len(samples))
        for fold in range(n_folds):
            is_held_out = folds == fold
            boosters.append(
                BoostedTrees.fit(samples[~is_held_out], labels[~is_held_out])
            )
            oof_margins[is_held_out] = boosters[-1].margins(samples[is_held_out])
        return cls(boosters, IsotonicCalibrator.fit(oof_margins, labels))

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1, averaged over the boosters."""
        return np.mean(
            [self.calibration(booster.margins(samples)) for booster in self.boosters], 0
        )


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return bin edges at midpoints between distinct values, padded with infinity to ``BINS``."""
    unique_values = np.unique(values)
    edges = (unique_values[1:] + unique_values[:-1]) / 2
    if len(edges) >= BINS:
        edges = edges[np.linspace(0, len(edges) - 1, BINS - 1).astype(int)]
    return np.append(edges, np.full(BINS - len(edges), np.inf))


def _grow_tree(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Grow a tree and return its split features, split bins, leaf values and each sample's leaf."""
    (n_samples, n_features), features, split_bins = bins.shape, [], []
    flat_bins, nodes = bins + BINS * np.arange(n_features), np.zeros(n_samples, int)
    weights = [np.repeat(values, n_features) for values in (residuals, hessians)]
    for depth in range(DEPTH):
        indices, size = (
            flat_bins + (nodes * n_features * BINS)[:, None]
        ).ravel(), n_features * BINS << depth
        histograms = np.array(
            [np.bincount(indices, weight, size) for weight in weights]
        )
        left = histograms.reshape(2, -1, n_features, BINS).cumsum(axis=-1)
        total = left[..., -1:]
        gains = (
            _compute_leaf_gain(left)
            + _compute_leaf_gain(total - left)
            - _compute_leaf_gain(total)
        ).reshape(1 << depth, -1)
        best_split = np.where(
            gains.max(axis=1) > MIN_GAIN, gains.argmax(axis=1), BINS - 1
        )
        feature, split_bin = np.divmod(best_split, BINS)
        nodes = 2 * nodes + (
            bins[np.arange(n_samples), feature[nodes]] > split_bin[nodes]
        )
        features.append(feature)
        split_bins.append(split_bin)
    residual_sums, hessian_sums = (
        np.bincount(nodes, values, 1 << DEPTH) for values in (residuals, hessians)
    )
    leaves = LEARNING_RATE * residual_sums / (hessian_sums + LEAF_L2_PENALTY)
    return np.concatenate(features), np.concatenate(split_bins), leaves, nodes


def _compute_leaf_gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + LEAF_L2_PENALTY)
