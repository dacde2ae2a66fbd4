"""Model storage as plain Parquet tables in one folder, readable by any engine.

- ``encoder_slots``: one row per encoded feature.
- ``pooled_levels``: the infrequent levels grouped into the encoder's ``pool`` slots, if any.
- ``tree_nodes``: one row per node of the tree, forest and boosted models.
- ``unit_weights``: one row per unit of the logistic model and the neural network.

Each save writes a new ``version=<n>`` subfolder that is visible only once complete, so an encoder
is never loaded with another save's models. Training jobs write one store per model, into subfolders
named by model code. Loading accepts a store, a folder of stores, or a folder of unversioned tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsift.models.dense import DenseModel
from starsift.models.trees import LEAF, TreeModel
from starsift.operators.encoding import INFREQUENT, Encoder, FeatureSlot
from starsift.operators.scoring import Model, ModelSet
from starsift.plans.concurrency import run_concurrently
from starsift.plans.matrices import from_matrix, to_matrix
from starsift.plans.sizing import collect_bounded, create_local_df
from starsift.schema import BOOSTED, MODEL_CODES, TREE_CODES
from starsift.sources.files import exists
from starsift.sources.tables import read_named_table, table_path
from starsift.sources.versioned import VersionedTable

# Models are shipped to every task, so their size is checked when they are loaded.
MAX_MODEL_ROWS = 2_000_000

_SCHEMAS = {
    "encoder_slots": "feature string, slot int, source_column string, kind string, "
    "fill_number double, center double, spread double, fill_text string, levels array<string>",
    "pooled_levels": "source_column string, level string",
    "tree_nodes": "model string, tree_no int, node_no int, is_leaf boolean, feature string, "
    "threshold double, leaf_value double",
    "unit_weights": "model string, layer_no int, unit_no int, bias double, weights array<double>",
}


class MissingModelError(FileNotFoundError):
    """Raised when a requested model is not found in a folder."""


def save_models(spark: SparkSession, folder: str, model_set: ModelSet) -> None:
    """Atomically save an encoder and its models as the folder's next version."""
    encoder = model_set.encoder
    slots = (
        asdict(slot) | {"slot": position} for position, slot in enumerate(encoder.slots)
    )
    tables = {
        "encoder_slots": create_local_df(
            spark, slots, _SCHEMAS["encoder_slots"]
        ).coalesce(1)
    }
    if encoder.pooled_levels is not None:
        tables["pooled_levels"] = encoder.pooled_levels
    serialized: dict[str, list[pa.Table]] = {}
    for code, model in model_set.models.items():
        if isinstance(model, TreeModel):
            serialized.setdefault("tree_nodes", []).append(
                _serialize_tree_model(code, model, encoder)
            )
        else:
            serialized.setdefault("unit_weights", []).extend(
                _serialize_dense_model(code, model)
            )
    for name, arrow_tables in serialized.items():
        tables[name] = spark.createDataFrame(
            pa.concat_tables(arrow_tables), _SCHEMAS[name]
        ).coalesce(1)

    def write_store_table(name: str, version_path: str) -> None:
        partition_by = ["source_column"] if name == "pooled_levels" else []
        tables[name].write.parquet(
            table_path(version_path, name), partitionBy=partition_by
        )

    with VersionedTable(spark, folder).new_version() as version_path:
        run_concurrently(
            spark, [partial(write_store_table, name, version_path) for name in tables]
        )


def load_models(
    spark: SparkSession, folder: str, codes: Sequence[str] = MODEL_CODES
) -> ModelSet:
    """Load the encoder and the requested models, raising if any model is missing."""
    model_set = load_available_models(spark, folder, codes)
    missing_codes = [code for code in codes if code not in model_set.models]
    if missing_codes:
        raise MissingModelError(
            f"No stored model {', '.join(missing_codes)} in {folder}"
        )
    return model_set


def load_available_models(
    spark: SparkSession, folder: str, codes: Sequence[str]
) -> ModelSet:
    """Load the encoder and whichever of the requested models exist."""
    if store_path := _resolve_store_path(spark, folder):
        return _load_store(spark, store_path, codes)
    store_paths = {
        code: store_path
        for code in codes
        if (store_path := _resolve_store_path(spark, f"{folder}/{code}"))
    }
    if not store_paths:
        raise MissingModelError(f"No stored model {', '.join(codes)} in {folder}")
    model_sets = run_concurrently(
        spark,
        [
            partial(_load_store, spark, path, [code])
            for code, path in store_paths.items()
        ],
    )
    encoder = model_sets[0].encoder
    if not all(encoder.has_slots_of(model_set.encoder) for model_set in model_sets):
        raise ValueError(
            f"The models in {folder} have different encoders; load them one by one"
        )
    return ModelSet(
        encoder,
        {
            code: model
            for model_set in model_sets
            for code, model in model_set.models.items()
        },
    )


def _resolve_store_path(spark: SparkSession, folder: str) -> str | None:
    table = VersionedTable(spark, folder)
    if (latest := table.latest_version()) is not None:
        return table.folder(latest)
    return folder if exists(spark, table_path(folder, "encoder_slots")) else None


def _load_store(spark: SparkSession, folder: str, codes: Sequence[str]) -> ModelSet:
    def read_store_table(name: str) -> DataFrame:
        return read_named_table(spark, folder, name, _SCHEMAS[name])

    def collect_model_rows(
        name: str, requested_codes: Sequence[str]
    ) -> dict[str, pa.Table]:
        if not requested_codes or not exists(spark, table_path(folder, name)):
            return {}
        rows = collect_bounded(
            read_store_table(name).filter(col("model").isin(*requested_codes)),
            MAX_MODEL_ROWS,
            name,
        )
        found_codes = rows["model"].unique().to_pylist()
        return {code: rows.filter(pc.field("model") == code) for code in found_codes}

    slot_rows, nodes_by_model, units_by_model = run_concurrently(
        spark,
        [
            lambda: collect_bounded(
                read_store_table("encoder_slots"), MAX_MODEL_ROWS, "encoder_slots"
            ),
            lambda: collect_model_rows(
                "tree_nodes", [code for code in codes if code in TREE_CODES]
            ),
            lambda: collect_model_rows(
                "unit_weights", [code for code in codes if code not in TREE_CODES]
            ),
        ],
    )
    slots = [
        FeatureSlot(**row)
        for row in slot_rows.sort_by("slot").drop_columns("slot").to_pylist()
    ]
    has_pooled_levels = any(slot.kind == INFREQUENT for slot in slots)
    encoder = Encoder(
        slots, read_store_table("pooled_levels") if has_pooled_levels else None
    )
    models: Mapping[str, Model] = {
        **{
            code: _deserialize_tree_model(code, rows, encoder)
            for code, rows in nodes_by_model.items()
        },
        **{
            code: _deserialize_dense_model(rows)
            for code, rows in units_by_model.items()
        },
    }
    return ModelSet(encoder, {code: models[code] for code in codes if code in models})


def _serialize_tree_model(code: str, model: TreeModel, encoder: Encoder) -> pa.Table:
    nodes = model.nodes
    is_leaf = nodes["slot"] == LEAF
    return pa.table(
        {
            "model": pa.repeat(code, len(nodes)),
            "tree_no": nodes["tree_no"].copy(),
            "node_no": nodes["node_no"].copy(),
            "is_leaf": is_leaf,
            "feature": pa.array(["", *encoder.feature_names]).take(
                nodes["slot"] - LEAF
            ),
            "threshold": np.where(is_leaf, 0.0, nodes["threshold"]),
            "leaf_value": np.where(is_leaf, nodes["value"], 0.0),
        }
    )


def _deserialize_tree_model(code: str, rows: pa.Table, encoder: Encoder) -> TreeModel:
    feature_indices = pc.index_in(
        rows["feature"], pa.array(encoder.feature_names, pa.string())
    )
    slots = pc.if_else(rows["is_leaf"], LEAF, feature_indices)
    if slots.null_count:
        raise ValueError(
            f"Stored model {code} tests a feature that its encoder does not make"
        )
    return TreeModel.from_columns(
        is_boosted=code == BOOSTED,
        tree_no=rows["tree_no"].to_numpy(),
        node_no=rows["node_no"].to_numpy(),
        slot=slots.to_numpy(),
        threshold=rows["threshold"].to_numpy(),
        value=rows["leaf_value"].to_numpy(),
    )


def _serialize_dense_model(code: str, model: DenseModel) -> list[pa.Table]:
    return [
        pa.table(
            {
                "model": pa.repeat(code, len(bias)),
                "layer_no": pa.repeat(layer_no, len(bias)),
                "unit_no": np.arange(len(bias)),
                "bias": bias,
                "weights": from_matrix(weights.T),
            }
        )
        for layer_no, (weights, bias) in enumerate(model.layers, 1)
    ]


def _deserialize_dense_model(rows: pa.Table) -> DenseModel:
    layers = []
    for layer_no in sorted(rows["layer_no"].unique().to_pylist()):
        units = rows.filter(pc.field("layer_no") == layer_no).sort_by("unit_no")
        layers.append(
            (to_matrix(units["weights"].combine_chunks()).T, units["bias"].to_numpy())
        )
    return DenseModel(layers)
