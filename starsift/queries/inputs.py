"""Shared helpers for loading query inputs from a data directory."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starsift.operators.attribution import Explainer
from starsift.operators.scenarios import ScenarioRules
from starsift.operators.scoring import ModelSet
from starsift.plans.concurrency import run_concurrently
from starsift.sources.model_store import load_models
from starsift.sources.tables import read_named_table, read_table, table_path


def modeling_table_path(data_dir: str) -> str:
    """Return the path of the modeling table under ``data_dir``."""
    return table_path(data_dir, "business_features")


def read_modeling_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the modeling table, which has one row of features and a label per business."""
    return read_table(spark, modeling_table_path(data_dir), "modeling table")


def load_explainer(
    spark: SparkSession, data_dir: str, model_codes: Sequence[str]
) -> Explainer:
    """Build an explainer from the given stored tree models and the ``background_rows`` table."""
    model_set, background_df = run_concurrently(
        spark,
        [
            lambda: load_models(spark, data_dir, model_codes),
            lambda: read_named_table(spark, data_dir, "background_rows"),
        ],
    )
    return Explainer.against(model_set, background_df)


def load_rules_and_models(
    spark: SparkSession, data_dir: str
) -> tuple[ScenarioRules, ModelSet]:
    """Return the scenario rules and stored models needed to score what-if requests."""
    modeling_df = read_modeling_table(spark, data_dir)
    rules, model_set = run_concurrently(
        spark,
        [
            lambda: ScenarioRules.learn(modeling_df),
            lambda: load_models(spark, data_dir),
        ],
    )
    return rules, model_set
