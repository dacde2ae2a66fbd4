"""Model evaluation queries on the ``model_scores`` prediction log.

Labels come from the modeling table. Logged predictions are not deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starsift.jobs.artifacts import ArtifactStore
from starsift.operators import evaluation
from starsift.operators.evaluation import CONFUSION_COLUMNS, METRIC_COLUMNS
from starsift.operators.scoring import with_decisions
from starsift.queries.inputs import read_modeling_table
from starsift.schema import ENSEMBLE_CODES, KEY, LABEL, PREDICTION_LOG_SCHEMA
from starsift.sources.tables import read_named_table


def _read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_named_table(spark, data_dir, "model_scores", PREDICTION_LOG_SCHEMA)


def _read_labelled_predictions(
    spark: SparkSession, data_dir: str, *extra_columns: str
) -> DataFrame:
    df = read_modeling_table(spark, data_dir)
    return evaluation.get_labelled_predictions(
        _read_prediction_log(spark, data_dir), df, extra_columns
    )


def decision_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each logged probability to a predicted class and a confidence band."""
    return with_decisions(
        _read_prediction_log(spark, data_dir).select("score_id", "model", "p")
    )


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join logged predictions to their labels, dropping predictions for unknown businesses."""
    labelled_df = evaluation.join_labels(
        _read_prediction_log(spark, data_dir), read_modeling_table(spark, data_dir)
    )
    return labelled_df.select("score_id", KEY, "model", "p", LABEL)


def top_scored_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model's highest-probability prediction with its true label."""
    predictions_df = _read_labelled_predictions(spark, data_dir).select(
        "model", "score_id", KEY, "p", LABEL
    )
    return evaluation.get_top_predictions(
        predictions_df, ["model"], ties_by=[KEY, "score_id"]
    )


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and F1 for each model."""
    metrics_df = evaluation.compute_threshold_metrics(
        _read_labelled_predictions(spark, data_dir), ["model"]
    )
    return metrics_df.select("model", "n_rows", *CONFUSION_COLUMNS, *METRIC_COLUMNS)


def roc_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC curve for each model."""
    return evaluation.compute_roc_curve(
        _read_labelled_predictions(spark, data_dir), ["model"]
    )


def roc_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC AUC for each model."""
    metrics_df = evaluation.compute_all_metrics(
        _read_labelled_predictions(spark, data_dir), ["model"]
    )
    return metrics_df.select("model", "n_positive", "n_negative", "auc_roc")


def approx_roc_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's ROC AUC to within 0.002 using sketches."""
    return evaluation.estimate_auc(
        _read_labelled_predictions(spark, data_dir), ["model"]
    )


def cross_entropy_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean log loss and accuracy for each model that records logits."""
    labelled_df = evaluation.join_labels(
        _read_prediction_log(spark, data_dir), read_modeling_table(spark, data_dir)
    )
    return evaluation.compute_log_loss(labelled_df, ["model"])


def model_leaderboard(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return all models ranked by F1, with their gain over the logistic baseline."""
    ranked_df = evaluation.rank_models(
        evaluation.compute_all_metrics(
            _read_labelled_predictions(spark, data_dir), ["model"]
        )
    )
    leaderboard_df = ranked_df.select(
        "model", "rank", *METRIC_COLUMNS, "auc_roc", "f1_gain"
    )
    return ArtifactStore.at(spark, output_dir, "leaderboard").write(
        "leaderboard", leaderboard_df
    )


def best_tree_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the tree ensemble to explain by highest F1, preferring the random forest on ties."""
    metrics_df = evaluation.compute_threshold_metrics(
        _read_labelled_predictions(spark, data_dir), ["model"]
    )
    return evaluation.select_best_model(
        metrics_df.select("model", "n_rows", "f1"), ENSEMBLE_CODES
    )


def metrics_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate and rank the models within each state."""
    metrics_df = evaluation.compute_all_metrics(
        _read_labelled_predictions(spark, data_dir, "state"), ["state", "model"]
    )
    ranked_df = evaluation.rank_models(metrics_df, within=["state"])
    return ranked_df.select(
        "state", "model", "rank", "n_rows", *METRIC_COLUMNS, "auc_roc"
    )
