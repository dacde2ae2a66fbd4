"""Training jobs that fit, tune and save classifiers and compare them on a shared test split."""

from __future__ import annotations

import json
import time
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, row_number
from pyspark.sql.types import StructType

from starsift.config import DEFAULTS, Parameters, Settings
from starsift.jobs.artifacts import ArtifactStore
from starsift.operators import evaluation
from starsift.operators.roles import with_label
from starsift.operators.sampling import TEST, TRAIN, VALIDATION, exact_sample
from starsift.operators.scoring import (
    Model,
    ModelSet,
    predict_leaf,
    probability,
    profile_tree,
    score_all_models,
)
from starsift.plans.concurrency import run_concurrently
from starsift.plans.sizing import create_local_df, spread
from starsift.plans.workspace import checkpoint
from starsift.schema import LABEL, LOGISTIC, MODEL_CODES, NETWORK, SPLIT, TREE
from starsift.sources.model_store import save_models
from starsift.sources.tables import read_table
from starsift.training.data import TrainingData, prepare_training, prepare_whole_table
from starsift.training.network import HISTORY_SCHEMA, Trial, fit_networks, sweep_trials
from starsift.training.search import SearchResult, fit_model, grid_search

METRICS_SCHEMA = (
    "model string, rank int, n_train bigint, n_test bigint, tp bigint, fp bigint, fn bigint, "
    "tn bigint, accuracy double, precision double, recall double, f1 double, auc_roc double, "
    "best_params string, train_seconds double"
)
SPLIT_SCHEMA = "seed bigint, label string, test_share double"


@dataclass(frozen=True)
class _TrainingResult:
    model: Model
    parameters: Parameters
    seconds: float


def without_test_split(settings: Settings) -> Settings:
    """Return a copy of the settings with no rows held out for testing."""
    return replace(settings, split=replace(settings.split, test_share=0.0))


def read_modeling_table(
    spark: SparkSession, table_path: str, settings: Settings
) -> DataFrame:
    """Read a modeling table, mapping the configured label column to the standard label name."""
    return with_label(read_table(spark, table_path, "modeling table"), settings.label)


def with_saved_split(out: ArtifactStore, settings: Settings) -> Settings:
    """Return a copy of the settings that reproduces the test split of the run saved in ``out``."""
    saved_split = out.read("split", SPLIT_SCHEMA).first()
    split_settings = replace(settings.split, test_share=saved_split.test_share)
    return replace(
        settings, seed=saved_split.seed, label=saved_split.label, split=split_settings
    )


def load_training_data(
    spark: SparkSession,
    table_path: str,
    settings: Settings,
    cross_validate: bool = False,
) -> TrainingData:
    """Read, validate and split a modeling table. The same settings always yield the same split."""
    modeling_df = read_modeling_table(spark, table_path, settings)
    return prepare_training(modeling_df, settings.split, settings.seed, cross_validate)


def save_model(data: TrainingData, code: str, model: Model, out: ArtifactStore) -> None:
    """Save a model fitted on the full training set, along with its encoder."""
    save_models(out.spark, out.model(code), ModelSet(data.full.encoder, {code: model}))


def _score_split(
    data: TrainingData, models: Mapping[str, Model], split: str
) -> DataFrame:
    return score_all_models(
        spread(data.rows_in(split)), ModelSet(data.full.encoder, models), [LABEL]
    )


def _score_all_rows(data: TrainingData, code: str, model: Model) -> DataFrame:
    passthrough_cols = [data.roles.key, SPLIT, LABEL]
    leaf_cols = [predict_leaf(model).alias("leaf")] if code == TREE else []
    encoded_df = data.full.encoder.encode(spread(data.table), passthrough_cols)
    scores_df = encoded_df.select(
        *passthrough_cols, *leaf_cols, probability(model).alias("p")
    )
    # Only the network holds out validation rows; the other models train on them.
    return scores_df if code == NETWORK else scores_df.replace(VALIDATION, TRAIN, SPLIT)


def _record_to_df(spark: SparkSession, record: Mapping) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist([record]))


def run_single_model(
    table_path: str, out: ArtifactStore, code: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit and save one model without tuning. Return each row's split, label and ``p``."""
    data = load_training_data(out.spark, table_path, settings)
    model = fit_model(code, data.full, settings)
    save_model(data, code, model, out)
    return _score_all_rows(data, code, model)


def run_logistic(
    table_path: str, out: ArtifactStore, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit logistic regression on all rows and save it. Return each row's label and ``p``."""
    data = prepare_whole_table(read_modeling_table(out.spark, table_path, settings))
    model = fit_model(LOGISTIC, data.full, settings)
    save_model(data, LOGISTIC, model, out)
    encoded_df = data.full.encoder.encode(
        data.table, [data.roles.key, LABEL], fitted_on=True
    )
    return encoded_df.select(data.roles.key, LABEL, probability(model).alias("p"))


def run_grid_search(
    table_path: str, out: ArtifactStore, code: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Tune a tree model and save the best model and its parameters. Return one row per trial."""
    data = load_training_data(out.spark, table_path, settings, cross_validate=True)
    search_result = grid_search(code, data, settings)
    test_metrics, _, _ = run_concurrently(
        out.spark,
        [
            evaluation.compute_all_metrics(
                _score_split(data, {code: search_result.model}, TEST), ["model"]
            ).first,
            lambda: save_model(data, code, search_result.model, out),
            lambda: out.write(
                "best_params",
                _record_to_df(out.spark, {code: search_result.parameters}),
            ),
        ],
    )
    best_trial_metrics = (
        {"test_f1": test_metrics["f1"], "test_auc": test_metrics["auc_roc"]}
        if test_metrics
        else {}
    )
    return _build_trial_table(
        out.spark, search_result, settings.search_metric, best_trial_metrics
    )


def _build_trial_table(
    spark: SparkSession,
    search_result: SearchResult,
    metric: str,
    best_trial_metrics: Mapping,
) -> DataFrame:
    metric_cols = [
        *(f"{metric}_{fold}" for fold in range(search_result.fold_scores.shape[1])),
        f"mean_{metric}",
    ]
    trials = [
        {
            "trial": trial_id,
            **parameters,
            **dict(zip(metric_cols, [*scores, scores.mean()])),
            "is_best": False,
        }
        for trial_id, (parameters, scores) in enumerate(
            zip(search_result.points, search_result.fold_scores), 1
        )
    ]
    trials[search_result.best] |= {"is_best": True, **best_trial_metrics}

    def infer_field_ddl(name: str) -> str:
        is_integer = all(isinstance(trial[name], int) for trial in trials)
        return f"{name} {'int' if is_integer else 'double'}"

    fields_ddl = ", ".join(
        map(infer_field_ddl, ["trial", *search_result.parameters, *metric_cols])
    )
    return create_local_df(
        spark, trials, f"{fields_ddl}, is_best boolean, test_f1 double, test_auc double"
    )


def fit_main_network(
    data: TrainingData, out: ArtifactStore, settings: Settings
) -> Model:
    """Train the configured network and write its per-epoch history."""
    (run,) = fit_networks(data.full, [Trial(settings.network, settings.seed)])
    out.write(
        "network_history", create_local_df(out.spark, run.history, HISTORY_SCHEMA)
    )
    return run.model


def sweep_networks(
    data: TrainingData, out: ArtifactStore, settings: Settings
) -> DataFrame:
    """Train all sweep trials together, then write and return results ranked by validation F1."""
    trials = dict(enumerate(sweep_trials(settings), 1))
    runs = fit_networks(data.full, list(trials.values()))
    models = {str(trial_id): run.model for trial_id, run in zip(trials, runs)}
    metrics_df = evaluation.compute_all_metrics(
        _score_split(data, models, VALIDATION), ["model"]
    ).selectExpr("int(model) AS trial", "f1 AS val_f1", "auc_roc AS val_auc_roc")
    parameters_df = create_local_df(
        out.spark,
        (
            {"trial": trial_id, **asdict(trial.settings)}
            for trial_id, trial in trials.items()
        ),
        "trial int, hidden_units int, dropout_rate double, learning_rate double",
    )
    rank = row_number().over(Window.orderBy(desc("val_f1"), "trial"))
    return out.write(
        "sweep_trials", parameters_df.join(metrics_df, "trial").withColumn("rank", rank)
    )


def _find_best_sweep_parameters(
    data: TrainingData, out: ArtifactStore, settings: Settings
) -> Parameters:
    return (
        sweep_networks(data, out, settings)
        .filter("rank = 1")
        .drop("rank")
        .first()
        .asDict()
    )


def run_network(
    table_path: str, out: ArtifactStore, settings: Settings = DEFAULTS
) -> DataFrame:
    """Train, sweep, save and evaluate only the neural network. Return each row's ``p``."""
    data = load_training_data(out.spark, table_path, settings)

    def train_and_report() -> Model:
        model = fit_main_network(data, out, settings)
        save_model(data, NETWORK, model, out)
        scores_df = checkpoint(_score_split(data, {NETWORK: model}, TEST))
        out.write_all(
            network_metrics=evaluation.compute_all_metrics(scores_df, ["model"]),
            network_roc_points=evaluation.compute_roc_curve(scores_df, ["model"]),
        )
        return model

    run_sweep = partial(_find_best_sweep_parameters, data, out, settings)
    model, best_sweep_parameters = run_concurrently(
        out.spark, [train_and_report, run_sweep]
    )
    parameters = asdict(settings.network) | {"sweep_winner": best_sweep_parameters}
    out.write("network_params", _record_to_df(out.spark, parameters))
    return _score_all_rows(data, NETWORK, model)


def _train_candidate(
    code: str, data: TrainingData, out: ArtifactStore, settings: Settings
) -> _TrainingResult:
    start_time = time.monotonic()
    if code == LOGISTIC:
        model = fit_model(code, data.full, settings)
        parameters = {"max_iterations": settings.logistic_iterations}
    elif code == NETWORK:
        model = fit_main_network(data, out, settings)
        parameters = asdict(settings.network)
    else:
        search_result = grid_search(code, data, settings)
        model = search_result.model
        parameters = search_result.parameters
    elapsed_seconds = time.monotonic() - start_time
    save_model(data, code, model, out)
    return _TrainingResult(model, parameters, elapsed_seconds)


def sample_background(data: TrainingData, settings: Settings) -> DataFrame:
    """Randomly sample training rows, without labels, as the background dataset for explanations."""
    key_col = data.roles.key
    sample_size = settings.explain.background_rows
    sample_df = exact_sample(
        data.rows_in(TRAIN, VALIDATION),
        key_col,
        sample_size,
        settings.seed,
        "background",
    )
    return sample_df.select(key_col, *data.roles.features)


def run_training(
    table_path: str, out: ArtifactStore, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit all five models, save them with their reports, and return metrics ranked by test F1.

    The models train concurrently, so ``train_seconds`` is wall-clock time on a shared cluster.
    """
    data = load_training_data(out.spark, table_path, settings, cross_validate=True)
    *results, best_sweep_parameters, _ = run_concurrently(
        out.spark,
        [
            *[
                partial(_train_candidate, code, data, out, settings)
                for code in MODEL_CODES
            ],
            lambda: _find_best_sweep_parameters(data, out, settings),
            lambda: out.write("background", sample_background(data, settings)),
        ],
    )
    candidates = dict(zip(MODEL_CODES, results))
    scores_df = checkpoint(
        _score_split(
            data,
            {code: candidate.model for code, candidate in candidates.items()},
            TEST,
        )
    )
    metadata_df = create_local_df(
        out.spark,
        (
            {
                "model": code,
                "n_train": data.full.classes.rows,
                "best_params": json.dumps(candidate.parameters),
                "train_seconds": candidate.seconds,
            }
            for code, candidate in candidates.items()
        ),
        "model string, n_train bigint, best_params string, train_seconds double",
    )
    metrics_df = (
        evaluation.rank_models(
            evaluation.compute_all_metrics(scores_df, ["model"]).join(
                metadata_df, "model"
            )
        )
        .withColumnRenamed("n_rows", "n_test")
        .select(*StructType.fromDDL(METRICS_SCHEMA).names)
    )
    parameters = {code: candidate.parameters for code, candidate in candidates.items()}
    return out.write_all(
        model_metrics=metrics_df,
        split=create_local_df(
            out.spark, [asdict(settings) | asdict(settings.split)], SPLIT_SCHEMA
        ),
        best_params=_record_to_df(
            out.spark, parameters | {"sweep_winner": best_sweep_parameters}
        ),
        roc_points=evaluation.compute_roc_curve(scores_df, ["model"]),
        tree_top=profile_tree(
            data.rows_in(TRAIN, VALIDATION), data.full.encoder, candidates[TREE].model
        ),
    )["model_metrics"]
