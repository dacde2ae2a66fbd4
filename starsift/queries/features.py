"""Preprocessing queries: sampling, splitting, imputation, scaling and encoding."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from starsift.config import DEFAULTS, Settings
from starsift.operators import encoding, sampling, statistics
from starsift.operators.roles import infer_column_roles
from starsift.operators.scoring import ModelSet
from starsift.operators.weights import count_classes, class_weight_column
from starsift.plans.sizing import create_local_df, spread
from starsift.plans.workspace import new_temp_path
from starsift.queries.inputs import read_modeling_table
from starsift.schema import FOLD, KEY, LABEL, LOCATION_FIELDS, SPLIT
from starsift.sources.model_store import save_models
from starsift.sources.tables import read_named_table

# Row counts for a capped modeling table, the explainer's background set and a quick explanation.
SAMPLE_SIZES = {"table": 80_000, "background": 1_500, "explain": 400}


def sample_exact(
    spark: SparkSession,
    data_dir: str,
    sizes: Mapping[str, int] = SAMPLE_SIZES,
    seed: int = DEFAULTS.seed,
) -> DataFrame:
    """Draw independent, reproducible samples of exact sizes."""
    modeling_df = read_modeling_table(spark, data_dir).select(KEY, "state", LABEL)
    samples_df = sampling.draw_numbered_samples(modeling_df, KEY, sizes, seed)
    return samples_df.select("draw", "position", *modeling_df.columns)


def stratified_split(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each business to the same train, validation or test split as the training jobs."""
    labels_df = read_modeling_table(spark, data_dir).select(KEY, LABEL)
    return sampling.assign_splits(
        labels_df, KEY, settings.split, settings.seed
    ).rows.drop(FOLD)


def stratified_folds(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Randomly assign every row to a fold, stratified by label."""
    labels_df = read_modeling_table(spark, data_dir).select(KEY, LABEL)
    split_settings = replace(settings.split, test_share=0.0)
    return sampling.assign_splits(
        labels_df, KEY, split_settings, settings.seed
    ).rows.drop(SPLIT)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's class weight under the balanced and boosting schemes."""
    modeling_df = read_modeling_table(spark, data_dir)
    class_counts = count_classes(modeling_df)
    return modeling_df.select(
        KEY,
        LABEL,
        class_weight_column(class_counts.balanced_weights).alias("balanced_weight"),
        class_weight_column(class_counts.boosting_weights).alias("boosting_weight"),
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing numeric feature values with exact medians."""
    modeling_df = read_modeling_table(spark, data_dir)
    numeric_cols = infer_column_roles(modeling_df).numeric
    encoder = encoding.fit_encoder(modeling_df, numeric_cols, [])
    return encoding.impute_numeric(
        modeling_df.select(KEY, *numeric_cols), encoder, numeric_cols
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute numeric features and scale them to zero mean and unit population variance."""
    modeling_df = read_modeling_table(spark, data_dir)
    numeric_cols = infer_column_roles(modeling_df).numeric
    encoder = encoding.fit_encoder(modeling_df, numeric_cols, [])
    return encoding.standardize_numeric(
        modeling_df.select(KEY, *numeric_cols), encoder, numeric_cols
    )


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute null cities and states in the raw snapshot with each column's mode."""
    locations_df = read_named_table(spark, data_dir, "businesses").select(
        KEY, *LOCATION_FIELDS
    )
    return encoding.impute_categorical(
        locations_df, statistics.compute_modes(locations_df, LOCATION_FIELDS)
    )


def one_hot_rare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a one-hot encoder on the modeling table and return each request's location slots."""
    encoder = encoding.fit_encoder(
        read_modeling_table(spark, data_dir), [], LOCATION_FIELDS
    )
    return encoding.get_active_level_slots(
        read_named_table(spark, data_dir, "scenarios"), encoder, "scenario_id"
    )


def encode_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save the full encoder, and return the sparse feature matrix in long format."""
    modeling_df = read_modeling_table(spark, data_dir)
    roles = infer_column_roles(modeling_df)
    encoder = encoding.fit_encoder(modeling_df, roles.numeric, roles.categorical)
    save_models(
        spark, output_dir or new_temp_path(spark, "encoder"), ModelSet(encoder, {})
    )
    encoded_df = encoder.encode(spread(modeling_df), [KEY], fitted_on=True)
    return encoding.to_long_format(encoded_df, encoder, KEY)


def fold_encoder_stats(
    spark: SparkSession, data_dir: str, folds: int = DEFAULTS.split.folds
) -> DataFrame:
    """Compute each fold's imputation and scaling statistics using only the other folds."""
    modeling_df = read_modeling_table(spark, data_dir)
    numeric_cols = infer_column_roles(modeling_df).numeric
    folds_df = sampling.assign_folds_round_robin(
        modeling_df.select(KEY, LABEL, *numeric_cols), KEY, folds
    )
    stats_by_fold = statistics.fit_scaling_by_fold(folds_df, numeric_cols, range(folds))
    return create_local_df(
        spark,
        (
            {FOLD: fold, **stats._asdict()}
            for fold in stats_by_fold
            for stats in stats_by_fold[fold]
        ),
        "fold int, feature string, n_train bigint, n_missing bigint, fill_number double, "
        "center double, spread double",
    )
