"""Score DataFrames with fitted models.

Rows are encoded in the JVM and scored in Arrow batches. Models are serialized with the tasks, so
scoring requires no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    concat,
    count,
    count_if,
    explode,
    expr,
    get,
    lit,
    posexplode,
    try_divide,
)

from starsift.functions.decisions import (
    POSITIVE_THRESHOLD,
    confidence_band,
    predicted_class,
)
from starsift.functions.numbers import nan_to_null
from starsift.functions.sql_text import number_literal, text_at
from starsift.models.dense import DenseModel
from starsift.models.trees import LEAF, TreeModel
from starsift.operators.encoding import NUMERIC, Encoder
from starsift.plans.matrices import map_matrix
from starsift.plans.sizing import create_local_df
from starsift.schema import FEATURES, LABEL

Model = TreeModel | DenseModel


@dataclass(frozen=True)
class ModelSet:
    """Models keyed by model code, with their shared encoder."""

    encoder: Encoder
    models: Mapping[str, Model]


def probabilities(models: Sequence[Model]) -> Column:
    """Return an array column of each model's predicted probability for an encoded row."""

    def score_batch(batch: np.ndarray) -> np.ndarray:
        # Tree models read by column, so they share a single column-major copy.
        if any(isinstance(model, TreeModel) for model in models):
            batch = np.asfortranarray(batch)
        return np.column_stack([model.probability(batch) for model in models])

    return map_matrix(score_batch, FEATURES)


def probability(model: Model) -> Column:
    """Return a single model's predicted probability for an encoded row."""
    return probabilities([model])[0]


def predict_leaf(tree: TreeModel) -> Column:
    """Return the node number of the leaf that an encoded row reaches in a single tree."""
    leaf_ids = map_matrix(
        lambda batch: tree.nodes["node_no"][next(tree.leaves_reached(batch)), None],
        FEATURES,
    )
    return leaf_ids[0].cast("int")


def score_all_models(
    df: DataFrame, model_set: ModelSet, keep_cols: Sequence[str]
) -> DataFrame:
    """Return one row per input row and model, containing ``keep_cols``, ``model`` and ``p``."""
    scores = probabilities(list(model_set.models.values()))
    return (
        model_set.encoder.encode(df, keep_cols)
        .select(*keep_cols, posexplode(scores).alias("model", "p"))
        .withColumn("model", text_at(model_set.models, col("model")))
    )


def apply_requested_model(
    model_codes: Sequence[str],
    evaluate: Callable[[str, np.ndarray], np.ndarray],
    width: int,
) -> Column:
    """Return an array column of ``evaluate(code, encoded rows)`` using each row's ``model`` code.

    Rows whose code is not in ``model_codes`` get NaN.
    """

    def dispatch_batch(batch: np.ndarray) -> np.ndarray:
        results = np.full((len(batch), width), np.nan)
        for position, code in enumerate(model_codes, 1):
            mask = batch[:, 0] == position
            if mask.any():
                results[mask] = evaluate(code, batch[mask, 1:])
        return results

    model_position = array_position(lit(list(model_codes)), col("model")).cast("double")
    return map_matrix(dispatch_batch, concat(array(model_position), FEATURES))


def score_requested_model(
    df: DataFrame, model_set: ModelSet, keep_cols: Sequence[str]
) -> DataFrame:
    """Score each row with the model in its ``model`` column; an unknown code gives a null ``p``."""
    models = dict(model_set.models)
    score = apply_requested_model(
        list(models),
        lambda code, batch: models[code].probability(batch)[:, None],
        width=1,
    )
    return (
        model_set.encoder.encode(df, [*keep_cols, "model"])
        .select(*keep_cols, "model", score.alias("p"))
        .withColumn("p", nan_to_null(col("p")[0]))
    )


def with_decisions(scored_df: DataFrame) -> DataFrame:
    """Add ``predicted_class`` and ``band``. If ``p`` is null or NaN, all three columns are null."""
    p = col("p")
    return scored_df.withColumns(
        {
            "p": nan_to_null(p),
            "predicted_class": predicted_class(p),
            "band": confidence_band(p),
        }
    )


def sweep_feature(
    df: DataFrame, model_set: ModelSet, column: str, values: Sequence[float]
) -> DataFrame:
    """Summarize prediction changes per model when ``column`` is set to each value in all rows."""
    models = list(model_set.models.values())
    scaling_params = {
        slot_index: (slot.center, slot.spread)
        for slot_index, slot in enumerate(model_set.encoder.slots)
        if slot.source_column == column and slot.kind == NUMERIC
    }
    if not scaling_params:
        raise ValueError(f"The models read no numeric feature {column}")

    def score_variants(batch: np.ndarray) -> np.ndarray:
        scores = [model.probability(batch) for model in models]
        variant = np.array(batch, order="F")
        for value in values:
            for slot_index, (center, scale) in scaling_params.items():
                variant[:, slot_index] = (value - center) / scale
            scores += [model.probability(variant) for model in models]
        return np.column_stack(scores)

    n_models = len(models)
    variant_scores = F.slice("scores", n_models + 1, n_models * len(values))
    model_index = col("variant") % n_models
    value_index = (col("variant") / n_models).cast("int")
    is_positive = col("p") >= POSITIVE_THRESHOLD
    was_positive = get("scores", model_index) >= POSITIVE_THRESHOLD
    return (
        model_set.encoder.encode(df, [])
        .select(map_matrix(score_variants, FEATURES).alias("scores"))
        .select("scores", posexplode(variant_scores).alias("variant", "p"))
        .groupBy("variant")
        .agg(
            text_at(model_set.models, model_index).alias("model"),
            get(lit(list(values)), value_index).alias("value"),
            count("*").alias("n_rows"),
            avg("p").alias("mean_p"),
            count_if(is_positive).alias("n_high"),
            count_if(is_positive & ~was_positive).alias("n_gained"),
            count_if(was_positive & ~is_positive).alias("n_lost"),
        )
        .drop("variant")
    )


def profile_tree(
    df: DataFrame, encoder: Encoder, tree: TreeModel, max_depth: int = 3
) -> DataFrame:
    """Return the split and label statistics for each node of a single tree up to ``max_depth``."""
    splits_by_node = {
        node_no: (slot, threshold)
        for node_no, slot, threshold in tree.nodes[
            ["node_no", "slot", "threshold"]
        ].tolist()
        if node_no.bit_length() <= max_depth + 1
    }
    split_slots = sorted(
        {
            slot
            for node_no, (slot, _) in splits_by_node.items()
            if 2 * node_no in splits_by_node
        }
    )

    def build_traversal_sql(node_no: int) -> str:
        if 2 * node_no not in splits_by_node:
            return str(node_no)
        slot, threshold = splits_by_node[node_no]
        goes_left = (
            f"{FEATURES}[{split_slots.index(slot)}] <= {number_literal(threshold)}"
        )
        return f"IF({goes_left}, {build_traversal_sql(2 * node_no)}, {build_traversal_sql(2 * node_no + 1)})"

    path = expr(f"transform(sequence(0, {max_depth}), up -> shiftright(node_no, up))")
    node_counts_df = (
        encoder.only(split_slots)
        .encode(df, [LABEL])
        .groupBy(expr(build_traversal_sql(1)).alias("node_no"))
        .agg(count("*").alias("n_rows"), F.sum(LABEL).alias("n_positive"))
        .withColumn("node_no", explode(path))
        .groupBy("node_no")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_positive").alias("n_positive"))
    )
    nodes_df = create_local_df(
        df.sparkSession,
        (
            {"node_no": node_no, "depth": node_no.bit_length() - 1}
            | (
                {}
                if slot == LEAF
                else {"feature": encoder.feature_names[slot], "threshold": threshold}
            )
            for node_no, (slot, threshold) in splits_by_node.items()
        ),
        "node_no int, depth int, feature string, threshold double",
    )
    positive_rate = try_divide("n_positive", "n_rows")
    return (
        nodes_df.join(node_counts_df, "node_no", "left")
        .fillna(0, ["n_rows", "n_positive"])
        .withColumns(
            {
                "positive_share": positive_rate,
                "gini": 2 * positive_rate * (1 - positive_rate),
            }
        )
    )
