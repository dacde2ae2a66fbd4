"""Queries that explain tree model predictions using exact per-row Shapley values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from starsift.config import DEFAULTS, Settings
from starsift.jobs import train
from starsift.jobs.artifacts import ArtifactStore
from starsift.jobs.explain import explain_stored_models
from starsift.jobs.predict import explain_requests
from starsift.jobs.summary import build_summary_report
from starsift.operators.attribution import Explainer
from starsift.operators.importance import estimate_importance
from starsift.operators.sampling import TRAIN, VALIDATION
from starsift.operators.scenarios import ScenarioRules
from starsift.operators.scoring import ModelSet
from starsift.operators.wording import with_feature_labels
from starsift.plans.concurrency import run_concurrently
from starsift.plans.sizing import spread
from starsift.queries.inputs import (
    read_modeling_table,
    modeling_table_path,
    load_explainer,
)
from starsift.schema import BOOSTED, FOREST, KEY, LABEL, SPLIT, TREE_CODES
from starsift.sources.model_store import load_models
from starsift.sources.tables import read_named_table, table_path
from starsift.training.search import fit_model


def _compute_attributions(
    spark: SparkSession, data_dir: str, model_code: str
) -> DataFrame:
    explainer = load_explainer(spark, data_dir, [model_code])
    attributions_df = explainer.explain(
        spread(read_modeling_table(spark, data_dir)), model_code, [KEY]
    )
    return (
        explainer.long_form(attributions_df, [KEY])
        .drop("slot")
        .withColumn("base_value", lit(explainer.base_value(model_code)))
    )


def forest_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each encoded feature's contribution to each business's random forest probability."""
    return _compute_attributions(spark, data_dir, FOREST)


def boosted_attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each encoded feature's contribution to each business's boosted model log-odds."""
    return _compute_attributions(spark, data_dir, BOOSTED)


def attribution_importance(
    spark: SparkSession, data_dir: str, top_n: int = DEFAULTS.explain.top_features
) -> DataFrame:
    """Return the ``top_n`` most important features of each stored tree model."""
    explainer = load_explainer(spark, data_dir, TREE_CODES)
    ranked_df = explainer.importance(
        spread(read_modeling_table(spark, data_dir)), TREE_CODES
    )
    return ranked_df.filter(col("rank") <= top_n).select(
        "model", "rank", "feature", "mean_abs_phi"
    )


def approx_attribution_importance(
    spark: SparkSession, data_dir: str, seed: int = DEFAULTS.seed
) -> DataFrame:
    """Estimate the forest's importances to within 5% of the largest, sampling only as needed."""
    explainer = load_explainer(spark, data_dir, [FOREST])
    return estimate_importance(
        explainer, read_modeling_table(spark, data_dir), FOREST, KEY, seed
    )


def attribution_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether higher feature values raise or lower the forest's high-rating probability."""
    explainer = load_explainer(spark, data_dir, [FOREST])
    effects_df = explainer.effects_over(
        read_modeling_table(spark, data_dir), FOREST, KEY
    )
    return effects_df.select("feature", "correlation", "direction")


def feature_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display label, importance and effect direction of every forest feature."""
    explainer = load_explainer(spark, data_dir, [FOREST])
    effects_df = explainer.effects_over(
        read_modeling_table(spark, data_dir), FOREST, KEY
    )
    return with_feature_labels(effects_df, explainer.encoder.feature_names).select(
        "feature", "rank", "feature_label", "mean_abs_phi", "direction"
    )


def attribution_summary(
    spark: SparkSession, data_dir: str, top_n: int = DEFAULTS.explain.summary_features
) -> DataFrame:
    """Return each business's values and attributions for the forest's ``top_n`` features."""
    explainer = load_explainer(spark, data_dir, [FOREST])
    return explainer.summary(
        spread(read_modeling_table(spark, data_dir)), FOREST, top_n, KEY
    )


def attribution_waterfall(
    spark: SparkSession, data_dir: str, steps: int = DEFAULTS.explain.waterfall_steps
) -> DataFrame:
    """Return per-business waterfalls from base value to forest probability, largest step first."""
    explainer = load_explainer(spark, data_dir, [FOREST])
    modeling_df = spread(read_modeling_table(spark, data_dir)).withColumn(
        "model", lit(FOREST)
    )
    return explainer.waterfalls(modeling_df, [KEY], steps).drop("model")


def explain_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a waterfall from base value to prediction for each what-if request."""
    modeling_df = read_modeling_table(spark, data_dir)
    rules, explainer = run_concurrently(
        spark,
        [
            lambda: ScenarioRules.learn(modeling_df),
            lambda: load_explainer(spark, data_dir, TREE_CODES),
        ],
    )
    return explain_requests(
        read_named_table(spark, data_dir, "scenarios"), rules, explainer
    )


def explain_best_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the explanation job on the best stored ensemble and return its top features."""
    artifact_store = ArtifactStore.at(spark, output_dir, "explanation")
    background_path = table_path(data_dir, "background_rows")
    return explain_stored_models(
        modeling_table_path(data_dir),
        data_dir,
        background_path,
        artifact_store,
        settings,
    )


def explain_trained_forest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train a random forest and return the top contributing feature for each business."""
    training_data = train.load_training_data(
        spark, modeling_table_path(data_dir), settings
    )
    forest, background = run_concurrently(
        spark,
        [
            lambda: fit_model(FOREST, training_data.full, settings),
            lambda: train.sample_background(training_data, settings),
        ],
    )
    explainer = Explainer.against(
        ModelSet(training_data.full.encoder, {FOREST: forest}), background
    )
    top_effects_df = explainer.strongest_effects(
        spread(training_data.table), FOREST, [KEY, SPLIT, LABEL]
    )
    return top_effects_df.replace(VALIDATION, TRAIN, SPLIT)


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with data size, class balance, the best stored model and its top features."""
    modeling_df = read_modeling_table(spark, data_dir)
    model_set = load_models(spark, data_dir)
    return build_summary_report(
        modeling_df, model_set, read_named_table(spark, data_dir, "background_rows")
    )
