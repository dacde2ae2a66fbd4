"""Batched greedy search over a nearest-neighbour graph of unit vectors."""

from __future__ import annotations

import numpy as np

EXPANDED_PER_STEP = 8


def greedy_search(
    vectors: np.ndarray, graph: np.ndarray, queries: np.ndarray, beam_width: int
) -> np.ndarray:
    """Return the ``beam_width`` approximate nearest neighbours of each query, nearest first.

    The search uses the first nodes, which are in random order, as entry points. It expands the
    best nodes in the beam until all have been expanded. The result is exact when the beam covers
    the whole graph.
    """
    rows = np.arange(len(queries))[:, None]
    n_entry_points = min(2 * beam_width, len(vectors))
    nodes = np.tile(np.arange(n_entry_points), (len(queries), 1))
    scores = queries @ vectors[:n_entry_points].T
    is_open = np.ones(nodes.shape, bool)
    visited = np.zeros((len(queries), len(vectors)), bool)
    visited[:, :n_entry_points] = True
    while True:
        best = np.argsort(-scores, axis=1)[:, : min(beam_width, n_entry_points)]
        nodes = nodes[rows, best]
        scores = scores[rows, best]
        is_open = is_open[rows, best]
        if n_entry_points == len(vectors) or not is_open.any():
            return nodes
        to_expand = np.argsort(~is_open, axis=1, kind="stable")[:, :EXPANDED_PER_STEP]
        is_open[rows, to_expand] = False

        neighbours = np.sort(
            graph[nodes[rows, to_expand]].reshape(len(queries), -1), axis=1
        )
        is_new = ~visited[rows, neighbours] & (
            np.diff(neighbours, axis=1, prepend=-1) != 0
        )
        visited[rows, neighbours] = True
        similarities = np.full(neighbours.shape, -np.inf)
        for row, (query, new_mask) in enumerate(zip(queries, is_new)):
            similarities[row, new_mask] = (
                vectors.take(neighbours[row, new_mask], axis=0) @ query
            )
        nodes = np.hstack([nodes, neighbours])
        scores = np.hstack([scores, similarities])
        is_open = np.hstack([is_open, is_new])


def exhaustive_search(vectors: np.ndarray, queries: np.ndarray, k: int) -> np.ndarray:
    """Return the ``k`` nearest neighbours of each query by brute force, nearest first."""
    return np.argsort(-(queries @ vectors.T), axis=1)[:, :k]


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """L2-normalize each row, avoiding overflow and underflow. Rows must be non-zero."""
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)
