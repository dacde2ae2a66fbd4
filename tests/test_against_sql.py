"""Test that every query with a SQL equivalent returns the same rows as DuckDB."""

import pytest

from starsift.queries import (
    features,
    features_sql,
    predictions,
    predictions_sql,
    profiles,
    profiles_sql,
    quality,
    quality_sql,
    records,
    records_sql,
    streams,
    streams_sql,
)
from tests.support import assert_same_rows, run_sql

STATEMENTS = {
    records.ingest_business_lines: records_sql.INGESTED_RECORDS,
    records.prepare_modeling_table: records_sql.MODELING_TABLE,
    records.upsert_businesses: records_sql.CURRENT_BUSINESSES,
    records.export_file_audit: records_sql.FILE_AUDIT,
    records.clean_location_text: records_sql.CLEAN_LOCATIONS,
    records.canonical_city_spelling: records_sql.CITY_SPELLINGS,
    records.coerce_numeric_fields: records_sql.NUMERIC_FIELDS,
    records.threshold_label: records_sql.RATING_LABELS,
    records.parse_attribute_flags: records_sql.ATTRIBUTE_FLAGS,
    records.extract_attributes: records_sql.ATTRIBUTE_COLUMNS,
    records.daily_open_hours: records_sql.DAILY_HOURS,
    records.schedule_features: records_sql.SCHEDULE_FEATURES,
    records.split_tags: records_sql.TAG_ROWS,
    records.top_tags: records_sql.TOP_TAGS,
    records.multi_hot_tags: records_sql.TAG_INDICATORS,
    profiles.class_distribution: profiles_sql.CLASS_SHARES,
    profiles.class_histogram: profiles_sql.REVIEW_HISTOGRAM,
    profiles.class_density: profiles_sql.REVIEW_DENSITY,
    profiles.class_box_stats: profiles_sql.REVIEW_BOXES,
    profiles.review_count_range: profiles_sql.REVIEW_RANGE,
    profiles.top_state_rates: profiles_sql.STATE_RATES,
    profiles.top_category_rates: profiles_sql.CATEGORY_RATES,
    profiles.correlation_matrix: profiles_sql.CORRELATIONS,
    profiles.dataset_summary: profiles_sql.DATASET_SUMMARY,
    profiles.feature_defaults: profiles_sql.FEATURE_DEFAULTS,
    profiles.validate_modeling_table: profiles_sql.FEATURE_GAPS,
    profiles.distinct_levels: profiles_sql.DISTINCT_LEVELS,
    profiles.complete_cases: profiles_sql.COMPLETE_CASES,
    profiles.filter_segment: profiles_sql.MARKET_SEGMENT,
    profiles.preview_rows: profiles_sql.PREVIEW,
    features.impute_median: features_sql.MEDIAN_IMPUTED,
    features.standardize_features: features_sql.STANDARDIZED,
    features.impute_mode: features_sql.MODE_IMPUTED,
    features.one_hot_rare: features_sql.REQUESTED_LEVEL_SLOTS,
    features.encode_features: features_sql.FEATURE_MATRIX,
    features.class_weights: features_sql.CLASS_WEIGHTS,
    features.fold_encoder_stats: features_sql.FOLD_STATISTICS,
    quality.decision_bands: quality_sql.DECISION_BANDS,
    quality.attach_labels: quality_sql.LABELLED_SCORES,
    quality.top_scored_row: quality_sql.MOST_CONFIDENT,
    quality.classification_metrics: quality_sql.THRESHOLD_METRICS,
    quality.roc_points: quality_sql.ROC_CURVES,
    quality.roc_area: quality_sql.ROC_AREAS,
    quality.cross_entropy_loss: quality_sql.LOG_LOSSES,
    quality.model_leaderboard: quality_sql.LEADERBOARD,
    quality.best_tree_model: quality_sql.BEST_ENSEMBLE,
    quality.metrics_by_state: quality_sql.STATE_METRICS,
    predictions.city_options: predictions_sql.CITY_OPTIONS,
    predictions.default_city: predictions_sql.STARTING_CITIES,
    predictions.resolve_scenarios: predictions_sql.RESOLVED_REQUESTS,
    predictions.score_what_if: predictions_sql.WHAT_IF_ANSWERS,
    predictions.score_batch: predictions_sql.TABLE_SCORES,
    predictions.stored_model_leaderboard: predictions_sql.STORED_LEADERBOARD,
    predictions.score_raw_businesses: predictions_sql.SNAPSHOT_SCORES,
    predictions.what_if_days_open: predictions_sql.DAYS_OPEN_SHIFTS,
    predictions.tree_node_profile: predictions_sql.TREE_PROFILE,
    streams.stream_flatten_businesses: streams_sql.FLATTENED_LINES,
    streams.stream_state_rates: streams_sql.CURRENT_STATE_RATES,
    streams.stream_score_what_if: streams_sql.STREAMED_ANSWERS,
    streams.stream_daily_metrics: streams_sql.DAILY_METRICS,
}

parametrize_queries = pytest.mark.parametrize(
    "query", STATEMENTS, ids=lambda query: query.__name__
)


@parametrize_queries
def test_matches_duckdb_on_sample_data(spark, small_data, query):
    assert_same_rows(query(spark, small_data), run_sql(STATEMENTS[query], small_data))


@parametrize_queries
@pytest.mark.usefixtures("as_if_large")
def test_matches_duckdb_on_edge_cases_with_distributed_plans(
    spark, awkward_data, query
):
    assert_same_rows(
        query(spark, awkward_data), run_sql(STATEMENTS[query], awkward_data)
    )
