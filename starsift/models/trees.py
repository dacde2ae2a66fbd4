"""A common representation for decision trees, random forests and boosted trees."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

from starsift.models.dense import sigmoid

LEAF = -1

NODE_DTYPE = np.dtype(
    [
        ("tree_no", "i4"),
        ("node_no", "i4"),
        ("slot", "i4"),
        ("threshold", "f8"),
        ("value", "f8"),
    ]
)

# The cost of bit-packed traversal doubles with each level, so deeper trees use per-row traversal.
MAX_PACKED_DEPTH = 8

# Keeps the row bitmaps for a batch of trees within the CPU cache.
_LEAVES_PER_BATCH = 512


@dataclass(frozen=True)
class TreeModel:
    """A tree ensemble stored as an array of nodes, sorted by tree and node number.

    The root is node 1, and node n has children 2n and 2n+1. A row goes left when its value in
    ``slot`` is at most ``threshold``; leaves have slot ``LEAF``. Boosted models sum their leaf
    values to get a logit. Other models average them to get a probability.
    """

    nodes: np.ndarray
    is_boosted: bool

    @classmethod
    def from_columns(cls, is_boosted: bool, **columns: np.ndarray) -> TreeModel:
        """Build a model from one array per field of ``NODE_DTYPE``, with nodes in any order."""
        nodes = np.empty(len(columns["node_no"]), NODE_DTYPE)
        for name in NODE_DTYPE.names:
            nodes[name] = columns[name]
        return cls(nodes[np.lexsort((nodes["node_no"], nodes["tree_no"]))], is_boosted)

    @property
    def roots(self) -> np.ndarray:
        """The index in ``nodes`` of each tree's root."""
        return np.flatnonzero(self.nodes["node_no"] == 1)

    @property
    def depth(self) -> int:
        """The maximum number of splits on any root-to-leaf path."""
        return int(self.nodes["node_no"].max(initial=1)).bit_length() - 1

    @property
    def left_children(self) -> np.ndarray:
        """Each node's left child index. The right child is next; leaves point to themselves."""
        node_no = self.nodes["node_no"].astype(np.int64)
        keys = (self.nodes["tree_no"].astype(np.int64) << 32) + node_no
        is_leaf = self.nodes["slot"] == LEAF
        return np.where(
            is_leaf, np.arange(len(node_no)), keys.searchsorted(keys + node_no)
        )

    @property
    def divisor(self) -> int:
        """The divisor for summed leaf values: 1 if boosted, otherwise the number of trees."""
        return 1 if self.is_boosted else len(self.roots)

    def first_trees(self, n_trees: int) -> TreeModel:
        """Truncate the ensemble, which is equivalent to fitting only ``n_trees`` trees."""
        return replace(self, nodes=self.nodes[self.nodes["tree_no"] < n_trees])

    def cut_at(self, depth: int) -> TreeModel:
        """Return a model pruned to ``depth``. Nodes that become leaves keep their own values."""
        nodes = self.nodes[self.nodes["node_no"] >> (depth + 1) == 0]
        nodes["slot"][nodes["node_no"] >> depth == 1] = LEAF
        return replace(self, nodes=nodes)

    def leaves_reached(self, features: np.ndarray) -> Iterator[np.ndarray]:
        """Yield, for each tree, the index in ``nodes`` of the leaf each encoded row reaches."""
        return (
            self._route(features)
            if 1 <= self.depth <= MAX_PACKED_DEPTH
            else self._walk(features)
        )

    def output(self, features: np.ndarray) -> np.ndarray:
        """Return logits for a boosted model and probabilities otherwise."""
        values = np.ascontiguousarray(self.nodes["value"])
        return (
            sum(values.take(leaves) for leaves in self.leaves_reached(features))
            / self.divisor
        )

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of class 1 for each encoded row."""
        return (
            sigmoid(self.output(features)) if self.is_boosted else self.output(features)
        )

    @cached_property
    def _filled_out(self) -> tuple[list[tuple[int, float]], np.ndarray, np.ndarray]:
        """The ensemble padded to perfect binary trees.

        Contains the distinct splits and, per tree, the split index for each node number and the
        leaf index for each position in the last level.
        """
        is_split = self.nodes["slot"] != LEAF
        left = self.left_children
        splits = self.nodes[["slot", "threshold"]].copy()
        splits[~is_split] = 0, np.inf
        splits, split_idx = np.unique(splits, return_inverse=True)
        n_leaves = 2**self.depth
        node = np.tile(self.roots[:, None], 2 * n_leaves)
        for node_no in range(1, n_leaves):
            node[:, 2 * node_no] = left[node[:, node_no]]
            node[:, 2 * node_no + 1] = node[:, 2 * node_no] + is_split[node[:, node_no]]
        return splits.tolist(), split_idx[node[:, :n_leaves]], node[:, n_leaves:]

    def _route(self, features: np.ndarray) -> Iterator[np.ndarray]:
        (splits, trees, leaves), depth = self._filled_out, self.depth
        columns = np.ascontiguousarray(features.T)
        right_masks = np.array(
            [np.packbits(columns[slot] > threshold) for slot, threshold in splits]
        )
        batch_size = _LEAVES_PER_BATCH >> depth
        for offset in range(0, len(trees), batch_size):
            batch = slice(offset, offset + batch_size)
            yield from map(
                np.take,
                leaves[batch],
                route_to_level(right_masks, trees[batch], depth, len(features)),
            )

    def _walk(self, features: np.ndarray) -> Iterator[np.ndarray]:
        is_leaf = self.nodes["slot"] == LEAF
        # A leaf is its own left child, so an infinite threshold keeps rows at that leaf.
        threshold = np.where(is_leaf, np.inf, self.nodes["threshold"])
        column_offset = np.where(is_leaf, 0, self.nodes["slot"]).astype(np.intp) * len(
            features
        )
        values = features.T.ravel()
        row_idx = np.arange(len(features))
        left = self.left_children
        max_node_nos = np.maximum.reduceat(self.nodes["node_no"], self.roots)
        for root, max_node_no in zip(self.roots, max_node_nos.tolist()):
            node = np.full(len(features), root)
            for _ in range(max_node_no.bit_length() - 1):
                feature_values = values.take(column_offset.take(node) + row_idx)
                node = left.take(node) + (feature_values > threshold.take(node))
            yield node


def route_to_level(
    right_masks: np.ndarray, trees: np.ndarray, level: int, n_rows: int
) -> np.ndarray:
    """Return, per tree and row, the left-to-right position of the node reached at ``level``.

    ``right_masks`` holds a packed bitmap of the rows that each split sends right, and ``trees``
    holds the split index for each node number.
    """
    node_masks = np.empty(
        (max(2**level // 2, 1), len(trees), right_masks.shape[1]), np.uint8
    )
    node_masks[0] = 255
    positions = np.zeros((len(trees), n_rows), np.min_scalar_type(2**level - 1))
    nodes = np.ones(1, np.intp)
    for depth in range(level):
        right = right_masks.take(trees.T[nodes], axis=0)
        active = node_masks[: len(nodes)]
        right &= active
        positions += positions
        positions += np.unpackbits(np.bitwise_or.reduce(right), 1, n_rows)
        if depth + 1 < level:
            active ^= right
            node_masks[len(nodes) : 2 * len(nodes)] = right
            nodes = np.concatenate([2 * nodes, 2 * nodes + 1])
    return positions
