"""Exploratory profiling queries on the ``business_features`` modeling table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from starsift.functions.decisions import class_name
from starsift.jobs.artifacts import ArtifactStore
from starsift.operators import distributions, profiling, selection
from starsift.operators.correlation import pairwise_correlations
from starsift.operators.domains import sorted_levels
from starsift.operators.roles import infer_column_roles
from starsift.plans.sizing import create_local_df
from starsift.queries.inputs import read_modeling_table
from starsift.schema import KEY, LABEL

_REVIEW_COUNT_COLUMN = "review_count"
_MAIN_COLUMNS = ("city", "state", _REVIEW_COUNT_COLUMN, "is_open")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count and proportion of each class."""
    return profiling.class_shares(read_modeling_table(spark, data_dir))


def class_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of review counts per class, using shared log-scale bins."""
    return distributions.log_histogram(
        read_modeling_table(spark, data_dir), _REVIEW_COUNT_COLUMN
    )


def class_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate of log review counts per class."""
    return distributions.log_density(
        read_modeling_table(spark, data_dir), _REVIEW_COUNT_COLUMN
    )


def class_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot quartiles and whiskers of review counts per class."""
    return distributions.box_statistics(
        read_modeling_table(spark, data_dir), _REVIEW_COUNT_COLUMN
    )


def review_count_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outlier-robust bounds on review counts in what-if requests."""
    bounds = distributions.robust_range(
        read_modeling_table(spark, data_dir), _REVIEW_COUNT_COLUMN
    )
    schema = "n_values bigint, p01 double, p99 double, low bigint, high bigint"
    return create_local_df(spark, [bounds._asdict()], schema)


def top_state_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 15 states with the highest share of highly rated businesses."""
    return profiling.top_group_rates(read_modeling_table(spark, data_dir), "state")


def top_category_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 12 categories by high-rating share, subject to a minimum row count."""
    return profiling.top_indicator_rates(read_modeling_table(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations across all numeric features and the label."""
    df = read_modeling_table(spark, data_dir)
    return pairwise_correlations(df, [*infer_column_roles(df).numeric, LABEL])


def dataset_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the dataset summary as nested JSON, then read it back as one flattened row."""
    df = read_modeling_table(spark, data_dir)
    summary = profiling.summary_record(df, infer_column_roles(df))
    saved_df = ArtifactStore.at(spark, output_dir, "summary").write(
        "dataset_summary", summary
    )
    return saved_df.select(
        *[
            name
            for name in saved_df.columns
            if name not in ("class_counts", "top_categories")
        ],
        "class_counts.*",
        array_join("top_categories", ",").alias("top_categories"),
    )


def feature_defaults(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the default value (median or mode) of each feature."""
    df = read_modeling_table(spark, data_dir)
    defaults_df = profiling.default_profile(df, infer_column_roles(df)).as_table(spark)
    return ArtifactStore.at(spark, output_dir, "defaults").write(
        "feature_defaults", defaults_df
    )


def validate_modeling_table(
    spark: SparkSession, data_dir: str, features: Sequence[str] | None = None
) -> DataFrame:
    """Report feature roles and missing-value counts; raise on target leakage or missing columns."""
    df = read_modeling_table(spark, data_dir)
    return profiling.feature_gaps(df, infer_column_roles(df, features))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each numeric feature's median, quartiles and tail percentiles (0.001 rank error)."""
    df = read_modeling_table(spark, data_dir)
    return profiling.estimate_quantiles(df, infer_column_roles(df).numeric)


def distinct_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted distinct values of each categorical feature."""
    df = read_modeling_table(spark, data_dir)
    return sorted_levels(df, infer_column_roles(df).categorical)


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return businesses that have both a review count and a label, adding the class name."""
    df = selection.drop_incomplete_rows(
        read_modeling_table(spark, data_dir), [_REVIEW_COUNT_COLUMN, LABEL]
    )
    return df.select(
        KEY, _REVIEW_COUNT_COLUMN, LABEL, class_name(col(LABEL)).alias("class_label")
    )


def filter_segment(
    spark: SparkSession,
    data_dir: str,
    states: Sequence[str] = ("XV", "QR", "UNKNOWN"),
    category: str = "eateries",
) -> DataFrame:
    """Filter businesses to the market segment defined by the given states and category."""
    segment_df = selection.segment(
        read_modeling_table(spark, data_dir), states, category
    )
    return segment_df.select(KEY, *_MAIN_COLUMNS, LABEL)


def preview_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 12-row preview of the main columns."""
    preview_columns = [*_MAIN_COLUMNS, "num_days_open", "avg_open_hours", LABEL]
    return selection.preview(read_modeling_table(spark, data_dir), KEY, preview_columns)
