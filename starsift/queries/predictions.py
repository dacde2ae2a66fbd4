"""Queries that score businesses and what-if requests (``scenarios``) with the stored models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from starsift.functions.numbers import round_for_ranking
from starsift.jobs.predict import score_requests, score_snapshot
from starsift.operators import scoring
from starsift.operators.domains import CityDirectory
from starsift.operators.evaluation import (
    METRIC_COLUMNS,
    compute_all_metrics,
    rank_models,
)
from starsift.operators.scenarios import ScenarioRules
from starsift.plans.sizing import spread
from starsift.queries.inputs import read_modeling_table, load_rules_and_models
from starsift.schema import BOOSTED, KEY, LABEL, SCENARIO_SCHEMA, TREE
from starsift.sources.model_store import load_models
from starsift.sources.tables import read_named_table


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named_table(spark, data_dir, "scenarios", SCENARIO_SCHEMA)


def score_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every business's predicted probability from each of the five stored models."""
    modeling_df = spread(read_modeling_table(spark, data_dir))
    return scoring.score_all_models(modeling_df, load_models(spark, data_dir), [KEY])


def stored_model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the stored models by F1 on the modeling table to check for degraded performance."""
    modeling_df = spread(read_modeling_table(spark, data_dir))
    scores_df = scoring.score_all_models(
        modeling_df, load_models(spark, data_dir), [LABEL]
    )
    metrics_df = compute_all_metrics(
        scores_df, ["model"], rank_by=round_for_ranking(col("p"))
    )
    return rank_models(metrics_df).select(
        "model", "rank", *METRIC_COLUMNS, "auc_roc", "f1_gain"
    )


def score_raw_businesses(
    spark: SparkSession, data_dir: str, code: str = BOOSTED
) -> DataFrame:
    """Derive features from the raw snapshot and classify each business with one stored model."""
    snapshot_df = read_named_table(spark, data_dir, "businesses")
    return score_snapshot(snapshot_df, load_models(spark, data_dir, [code]), code)


def what_if_days_open(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how each model's predictions shift as ``num_days_open`` is swept from 0 to 7."""
    modeling_df = spread(read_modeling_table(spark, data_dir))
    sweep_df = scoring.sweep_feature(
        modeling_df, load_models(spark, data_dir), "num_days_open", range(8)
    )
    return sweep_df.withColumnRenamed("value", "days_open")


def tree_node_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the modeling table at each node in the top levels of the stored decision tree."""
    modeling_df = read_modeling_table(spark, data_dir)
    model_set = load_models(spark, data_dir, [TREE])
    return scoring.profile_tree(modeling_df, model_set.encoder, model_set.models[TREE])


def city_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid city options for each known or requested state."""
    city_directory = CityDirectory(read_modeling_table(spark, data_dir))
    return city_directory.options(_read_requests(spark, data_dir))


def default_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the default city for each known or requested state."""
    city_directory = CityDirectory(read_modeling_table(spark, data_dir))
    return city_directory.starting_cities(_read_requests(spark, data_dir))


def resolve_scenarios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill each request's missing inputs with defaults and clamp values to valid ranges."""
    requests_df = _read_requests(spark, data_dir).drop("requested_at", "model")
    rules = ScenarioRules.learn(read_modeling_table(spark, data_dir))
    return rules.resolve(requests_df).select(*requests_df.columns)


def score_what_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's probability, class and band from the stored model it specifies."""
    rules, model_set = load_rules_and_models(spark, data_dir)
    return score_requests(_read_requests(spark, data_dir), rules, model_set)
