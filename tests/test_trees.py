"""Tests for scoring with packed rows, checked against row-by-row tree traversal."""

import numpy as np
import pytest

from starsift.models.trees import LEAF, MAX_PACKED_DEPTH, NODE_DTYPE, TreeModel


def generate_random_nodes(rng, tree_no, depth, node_no=1):
    """Generate the nodes of a random unbalanced tree whose leftmost path has the full depth."""
    if not depth or (node_no.bit_count() > 1 and rng.random() < 0.2):
        return [(tree_no, node_no, LEAF, 0, rng.random())]
    left, right = (
        generate_random_nodes(rng, tree_no, depth - 1, 2 * node_no + side)
        for side in (0, 1)
    )
    return [(tree_no, node_no, rng.integers(9), rng.integers(3), 0), *left, *right]


@pytest.mark.parametrize("depth", [0, 1, 4, MAX_PACKED_DEPTH, MAX_PACKED_DEPTH + 1])
def test_output_matches_reference_and_shallow_trees_skip_traversal(depth, monkeypatch):
    rng = np.random.default_rng(depth)
    nodes = sorted(
        node
        for i in range(5)
        for node in generate_random_nodes(rng, i, max(depth - i, 0))
    )
    rows = rng.choice([0, 1, 2, 3, np.nan, np.inf], size=(203, 9))
    nodes_by_id = {node[:2]: node[2:] for node in nodes}

    def get_leaf_value(row, tree_no, node_no=1):
        slot, threshold, value = nodes_by_id[tree_no, node_no]
        if slot == LEAF:
            return value
        return get_leaf_value(row, tree_no, 2 * node_no + int(row[slot] > threshold))

    if 1 <= depth <= MAX_PACKED_DEPTH:
        monkeypatch.delattr(TreeModel, "_walk")
    expected = [
        np.cumsum([get_leaf_value(row, i) for i in range(5)])[-1] for row in rows
    ]
    np.testing.assert_array_equal(
        TreeModel(np.array(nodes, NODE_DTYPE), True).output(rows), expected
    )
