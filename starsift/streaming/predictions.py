"""Streaming scoring and monitoring jobs. Each stores its checkpoint and tables in one folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_from_unix_date, floor, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from starsift.functions.numbers import is_present
from starsift.jobs.predict import score_requests
from starsift.operators import evaluation
from starsift.operators.scenarios import ScenarioRules
from starsift.operators.scoring import ModelSet
from starsift.plans.sizing import create_local_df
from starsift.schema import KEY
from starsift.sources.files import exists
from starsift.sources.tables import read_table, write_table
from starsift.sources.versioned import VersionedTable
from starsift.streaming.runtime import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    deduplicate_stream,
    start_stream,
    apply_batch_deltas,
)

_ANSWER_SCHEMA = (
    "scenario_id bigint, model string, state string, city string, p double, predicted_class int, "
    "band string"
)
_DAILY_SCHEMA = (
    "score_date date, model string, tp bigint, fp bigint, fn bigint, tn bigint, accuracy double, "
    "precision double, recall double, f1 double"
)


@dataclass(frozen=True)
class WhatIfStream:
    """Scores what-if requests as they arrive, using fixed rules and models."""

    spark: SparkSession
    folder: str
    rules: ScenarioRules
    model_set: ModelSet

    def start(
        self, requests_df: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        """Start or resume the job."""
        writer = requests_df.writeStream.foreachBatch(self.apply_batch)
        return start_stream(self.spark, writer, self.folder, trigger)

    def answers(self) -> DataFrame:
        """Return one row for each request processed so far."""
        if not exists(self.spark, self._path):
            return create_local_df(self.spark, [], _ANSWER_SCHEMA)
        return read_table(self.spark, self._path, "answers", _ANSWER_SCHEMA).drop(
            "batch"
        )

    def apply_batch(self, requests_df: DataFrame, batch_id: int) -> None:
        """Score a micro-batch and write it to its own partition, which a replay overwrites."""
        predictions_df = score_requests(requests_df, self.rules, self.model_set)
        write_table(predictions_df, f"{self._path}/batch={batch_id}")

    @property
    def _path(self) -> str:
        return f"{self.folder}/answers"


@dataclass(frozen=True)
class DailyMetricStream:
    """Maintains classification metrics per model and UTC day against a static label table.

    Predictions are deduplicated by ``score_id``. Late arrivals always count toward the day they
    were scored.
    """

    spark: SparkSession
    folder: str
    labels: DataFrame

    def start(
        self, log_df: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        """Start or resume the job."""
        valid_df = log_df.filter(is_present(col("p")) & col(KEY).isNotNull()).drop(
            "logit"
        )
        writer = deduplicate_stream(valid_df, "score_id").writeStream.foreachBatch(
            self.apply_batch
        )
        return start_stream(self.spark, writer, self.folder, trigger)

    def metrics(self) -> DataFrame:
        """Return the current confusion counts and metrics per ``score_date`` and ``model``."""
        return self._metrics.read_or_empty()

    def apply_batch(self, predictions_df: DataFrame, batch_id: int) -> None:
        """Update metrics from a micro-batch of deduplicated predictions. Idempotent on replay."""
        # Derive the date from epoch seconds so it does not depend on the session time zone.
        utc_date = date_from_unix_date(
            floor(unix_seconds("scored_at") / 86_400).cast("int")
        )
        group_keys = ["score_date", "model"]
        predictions_df.persist()
        try:
            dated_df = predictions_df.select(
                KEY, "model", "p", utc_date.alias("score_date")
            )
            counts_df = evaluation.compute_confusion_counts(
                evaluation.join_labels(dated_df, self.labels), group_keys
            )
            totals_df = apply_batch_deltas(
                self._metrics, batch_id, counts_df, group_keys
            )
            self._metrics.write(
                batch_id,
                evaluation.with_classification_metrics(totals_df).drop("n_rows"),
            )
        finally:
            predictions_df.unpersist()

    @property
    def _metrics(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/daily_metrics", _DAILY_SCHEMA)
