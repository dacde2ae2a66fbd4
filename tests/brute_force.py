"""Brute-force reference implementations of encoding, tree evaluation and Shapley values."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd

from tests.support import read_pandas

# Maps a node number to a leaf value or to an internal node's (slot, threshold).
Tree = dict[int, float | tuple[int, float]]


def encode(table: pd.DataFrame, slots: pd.DataFrame) -> pd.DataFrame:
    """Encode the table into one column per stored slot, indexed by ``business_id``."""
    table = table.set_index("business_id")
    columns = {}
    for slot in slots.sort_values("slot").itertuples():
        source = table[slot.source_column]
        if slot.kind == "numeric":
            columns[slot.feature] = (
                source.fillna(slot.fill_number) - slot.center
            ) / slot.spread
        else:
            columns[slot.feature] = (
                source.fillna(slot.fill_text).isin(slot.levels).astype(float)
            )
    return pd.DataFrame(columns)


def load_trees(data_dir: str, code: str) -> list[Tree]:
    """Load a stored model's trees, scaling leaves so the trees sum to the model output."""
    slots = read_pandas(data_dir, "encoder_slots").set_index("feature").slot
    nodes = read_pandas(data_dir, "tree_nodes")
    trees = nodes[nodes.model == code].groupby("tree_no")
    scale = 1 if code == "xgb" else 1 / len(trees)
    return [
        {
            n.node_no: (
                n.leaf_value * scale if n.is_leaf else (slots[n.feature], n.threshold)
            )
            for n in tree.itertuples()
        }
        for _, tree in trees
    ]


def predict_tree(tree: Tree, rows: np.ndarray, node: int = 1) -> np.ndarray:
    """Return the value of the leaf that each row reaches."""
    if not isinstance(tree[node], tuple):
        return np.full(len(rows), tree[node])
    slot, threshold = tree[node]
    child_predictions = predict_tree(tree, rows, 2 * node), predict_tree(
        tree, rows, 2 * node + 1
    )
    return np.where(rows[:, slot] <= threshold, *child_predictions)


def _compute_exact_shapley(players: list[int], value_fn) -> dict[int, np.ndarray]:
    """Compute exact Shapley values by enumerating all coalitions."""
    n = len(players)
    coalitions = [
        frozenset(c) for k in range(n + 1) for c in itertools.combinations(players, k)
    ]
    values = {coalition: value_fn(coalition) for coalition in coalitions}
    return {
        player: sum(
            (values[coalition | {player}] - values[coalition])
            / (n * math.comb(n - 1, len(coalition)))
            for coalition in coalitions
            if player not in coalition
        )
        for player in players
    }


def compute_shapley_by_enumeration(
    tree: Tree, rows: np.ndarray, background: np.ndarray
) -> np.ndarray:
    """Compute Shapley values by scoring every hybrid of an input row and a background row."""

    def evaluate_coalition(coalition: frozenset) -> np.ndarray:
        coalition_mask = np.isin(np.arange(rows.shape[1]), list(coalition))
        hybrid_rows = np.where(coalition_mask, rows[:, None], background).reshape(
            -1, rows.shape[1]
        )
        return predict_tree(tree, hybrid_rows).reshape(len(rows), -1).mean(axis=1)

    return np.column_stack(
        list(
            _compute_exact_shapley(
                list(range(rows.shape[1])), evaluate_coalition
            ).values()
        )
    )


def compute_shapley_by_leaf(
    trees: list[Tree], rows: np.ndarray, background: np.ndarray
) -> np.ndarray:
    """Compute Shapley values by summing per-leaf contributions, for models with many features."""
    phi = np.zeros(rows.shape)
    for tree in trees:
        for leaf, value in tree.items():
            if not isinstance(value, tuple):
                for slot, contribution in _compute_leaf_shapley(
                    tree, leaf, rows, background
                ).items():
                    phi[:, slot] += value * contribution
    return phi


def _compute_leaf_shapley(
    tree: Tree, leaf: int, rows: np.ndarray, background: np.ndarray
) -> dict:
    def evaluate_path_conditions(samples: np.ndarray) -> dict[int, np.ndarray]:
        masks, node = {}, leaf
        while node > 1:
            slot, threshold = tree[node // 2]
            masks[slot] = masks.get(slot, True) & (
                (samples[:, slot] > threshold) == node % 2
            )
            node //= 2
        return masks

    row_masks = evaluate_path_conditions(rows)
    background_masks = evaluate_path_conditions(background)

    def compute_leaf_probability(coalition: frozenset) -> np.ndarray:
        background_matches = np.all(
            [
                background_masks[slot]
                for slot in background_masks
                if slot not in coalition
            ],
            axis=0,
        )
        return (
            np.all([row_masks[slot] for slot in coalition], axis=0)
            * background_matches.mean()
        )

    return _compute_exact_shapley(list(row_masks), compute_leaf_probability)
