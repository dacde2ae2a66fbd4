"""Tests that approximate results stay within their stated error bounds."""

import pytest
from pyspark.sql.functions import lit

from starsift.operators import evaluation
from starsift.queries import profiles, quality, records
from tests.support import assert_same_rows, read_pandas


def assert_within_rank_error(estimates_df, features_pdf):
    for feature, rows in (
        estimates_df.toPandas().sort_values("percent").groupby("feature")
    ):
        values = features_pdf[feature].dropna()
        assert (
            list(rows.percent) == [1, 25, 50, 75, 99]
            and (rows.n_values == len(values)).all()
        )
        if values.empty:
            assert rows.estimate.isna().all()
            continue
        assert (
            rows.estimate.is_monotonic_increasing and rows.estimate.isin(values).all()
        )
        for probability, estimate in zip(rows.percent / 100, rows.estimate):
            assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
            assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


def test_approx_quantiles_are_within_rank_error_for_all_features(spark, awkward_data):
    estimates_df = profiles.approx_feature_quantiles(spark, awkward_data)
    assert estimates_df.count() == 175
    assert_within_rank_error(
        estimates_df, read_pandas(awkward_data, "business_features")
    )


def assert_auc_close(estimates_df, exact_df):
    joined_rows = estimates_df.join(
        exact_df, ["model", "n_positive", "n_negative"]
    ).collect()
    assert len(joined_rows) == exact_df.count()
    for row in joined_rows:
        assert row.auc_estimate == pytest.approx(row.auc_roc, abs=0.002), row.model


def test_approx_auc_of_logged_predictions(spark, awkward_data):
    assert_auc_close(
        quality.approx_roc_area(spark, awkward_data),
        quality.roc_area(spark, awkward_data),
    )


def test_approx_auc_of_continuous_tied_and_clustered_scores(spark):
    random_df = spark.range(0, 200_000, 1, 8).selectExpr(
        "rand(1) AS u", "rand(100) AS v"
    )
    scored_df = random_df.selectExpr(
        "int(v < u * u) AS high_rating",
        "stack(4, 'smooth', u, 'tied', rint(u * 2) / 2, 'bunched', 0.5 + u * 1e-9, 'flat', 0.3D)"
        " AS (model, p)",
    )
    assert_auc_close(
        evaluation.estimate_auc(scored_df, ["model"]),
        evaluation.compute_all_metrics(scored_df, ["model"]),
    )


def test_approx_top_tags_is_exact_for_small_vocabulary(spark, medium_data):
    estimates_df = records.approx_top_tags(spark, medium_data)
    exact_df = records.top_tags(spark, medium_data).withColumn(
        "total", lit(records.split_tags(spark, medium_data).count()).cast("bigint")
    )
    assert_same_rows(estimates_df, exact_df.toDF(*estimates_df.columns))
