"""Streaming queries that process all available input and then stop.

Rerunning a query with the same ``output_dir`` resumes it and processes only new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.plans.workspace import new_temp_path
from starsift.queries.inputs import read_modeling_table, load_rules_and_models
from starsift.schema import EXPORT_LINE_SCHEMA, PREDICTION_LOG_SCHEMA, SCENARIO_SCHEMA
from starsift.sources.tables import table_path
from starsift.streaming.exports import FlattenStream, StateRateStream
from starsift.streaming.predictions import DailyMetricStream, WhatIfStream
from starsift.streaming.runtime import read_stream


def _read_export_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stream(
        spark, table_path(data_dir, "business_lines"), EXPORT_LINE_SCHEMA
    )


def stream_flatten_businesses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate export lines and flatten each into a labelled feature row."""
    job = FlattenStream(spark, output_dir or new_temp_path(spark, "flatten"))
    job.start(_read_export_stream(spark, data_dir)).awaitTermination()
    return job.rows()


def stream_state_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the high-rating share per state, using the latest record for each business."""
    job = StateRateStream(spark, output_dir or new_temp_path(spark, "state-rates"))
    job.start(_read_export_stream(spark, data_dir)).awaitTermination()
    return job.rates()


def stream_score_what_if(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each what-if request."""
    base_dir = output_dir or new_temp_path(spark, "what-if")
    job = WhatIfStream(spark, base_dir, *load_rules_and_models(spark, data_dir))
    requests_df = read_stream(spark, table_path(data_dir, "scenarios"), SCENARIO_SCHEMA)
    job.start(requests_df).awaitTermination()
    return job.answers().drop("state", "city")


def stream_daily_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each model's daily confusion matrix, accuracy and F1 from the prediction log."""
    base_dir = output_dir or new_temp_path(spark, "daily-metrics")
    job = DailyMetricStream(spark, base_dir, read_modeling_table(spark, data_dir))
    predictions_df = read_stream(
        spark, table_path(data_dir, "model_scores"), PREDICTION_LOG_SCHEMA
    )
    job.start(predictions_df).awaitTermination()
    return job.metrics()
