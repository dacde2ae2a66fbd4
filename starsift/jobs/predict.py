"""Batch inference on raw records and what-if requests using saved models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from starsift.config import DEFAULTS, PrepareSettings
from starsift.operators import cleaning, tags
from starsift.operators.attribution import Explainer
from starsift.operators.scenarios import ScenarioRules
from starsift.operators.scoring import (
    ModelSet,
    probability,
    score_requested_model,
    with_decisions,
)
from starsift.plans.sizing import spread
from starsift.schema import FOREST, KEY, LOGISTIC, NETWORK


def score_snapshot(
    snapshot_df: DataFrame,
    model_set: ModelSet,
    code: str,
    settings: PrepareSettings = DEFAULTS.prepare,
    training_tags: Sequence[str] | None = None,
) -> DataFrame:
    """Derive features from string-typed business records and return a prediction for each.

    ``training_tags`` are the ``top_categories`` from the model's dataset summary. If omitted, tags
    are matched to indicator columns by normalized name, ignoring case and punctuation.
    """
    flattened_df = cleaning.flatten_records(
        cleaning.type_snapshot(spread(snapshot_df)), [KEY, "categories"], settings
    )
    if training_tags is None:
        indicator_cols = tags.indicator_columns(model_set.encoder.source_columns)
        tagged_df = tags.with_indicators_named(flattened_df, indicator_cols)
    else:
        tagged_df = tags.with_tag_indicators(
            flattened_df, tags.vocabulary_of(training_tags)
        )
    corrections = cleaning.spelling_corrections(snapshot_df, "city")
    features_df = cleaning.correct_spelling(tagged_df, corrections, "city")
    encoded_df = model_set.encoder.encode(features_df, [KEY])
    return with_decisions(
        encoded_df.select(KEY, probability(model_set.models[code]).alias("p"))
    )


def score_requests(
    requests_df: DataFrame, rules: ScenarioRules, model_set: ModelSet
) -> DataFrame:
    """Score each what-if request with its requested model, defaulting to logistic regression."""
    resolved_df = rules.resolve(spread(requests_df)).fillna({"model": LOGISTIC})
    scores_df = score_requested_model(
        resolved_df, model_set, ["scenario_id", "state", "city"]
    )
    return with_decisions(
        scores_df.select("scenario_id", "model", "state", "city", "p")
    )


def explain_requests(
    requests_df: DataFrame,
    rules: ScenarioRules,
    explainer: Explainer,
    steps: int = DEFAULTS.explain.waterfall_steps,
    fallback_model: str = FOREST,
) -> DataFrame:
    """Build an attribution waterfall per request, using ``fallback_model`` for non-tree models."""
    model = col("model")
    explained_model = when(
        model.isNull() | model.isin(LOGISTIC, NETWORK), fallback_model
    ).otherwise(model)
    resolved_df = rules.resolve(spread(requests_df)).withColumn(
        "model", explained_model
    )
    return (
        explainer.waterfalls(resolved_df, ["scenario_id"], steps)
        .withColumnRenamed("model", "explained_model")
        .drop("value")
    )
