"""Tests for DataFrame operators on small hand-built inputs with known results."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import lit

from starsift.operators import encoding, evaluation, selection
from starsift.operators.roles import LeakageError, infer_column_roles
from tests.support import assert_same_rows, collect_sorted_tuples


def create_single_class_df(spark, values):
    return spark.createDataFrame(
        [(1, value) for value in values], "high_rating int, x double"
    )


def test_column_roles_are_inferred_from_types_and_reject_leakage(spark):
    df = spark.createDataFrame(
        [], "business_id string, a boolean, b string, high_rating int"
    )
    roles = infer_column_roles(df)
    assert (roles.key, roles.numeric, roles.categorical) == (
        "business_id",
        ["a"],
        ["b"],
    )
    with pytest.raises(LeakageError, match="stars"):
        infer_column_roles(df.withColumn("stars", lit(1)))
    with pytest.raises(LeakageError, match="high_rating"):
        infer_column_roles(df, ["a", "high_rating"])
    with pytest.raises(ValueError, match="no column high_rating"):
        infer_column_roles(df.drop("high_rating"))
    with pytest.raises(ValueError, match="no column c"):
        infer_column_roles(df, ["c"])


def test_unknown_segment_includes_null_states(spark):
    df = spark.createDataFrame(
        [(1, None), (2, "Unknown"), (3, "XV")], "no int, state string"
    )
    assert collect_sorted_tuples(selection.segment(df, ["Unknown"]).select("no")) == [
        (1,),
        (2,),
    ]


def test_numeric_features_are_imputed_with_interpolated_median_then_scaled(spark):
    df = create_single_class_df(spark, [1.0, 2.0, 3.0, 10.0, None]).selectExpr(
        "x", "double(NULL) AS empty"
    )
    (slot,) = encoding.fit_encoder(df, ["x", "empty"], []).slots
    assert (slot.fill_number, slot.center, slot.spread) == pytest.approx(
        (2.5, 3.7, 3.218695)
    )


def test_rare_levels_share_a_slot_and_unseen_levels_encode_as_zeros(spark):
    levels = ["a"] * 190 + [None] * 7 + ["infrequent"] * 2 + ["c"]
    encoder = encoding.fit_encoder(
        spark.createDataFrame(zip(levels), "t string"), [], ["t"]
    )
    assert encoder.feature_names == [
        "cat__t_a",
        "cat__t_infrequent",
        "cat__t_infrequent_",
    ]
    new_df = spark.createDataFrame(zip([None, "c", "d", "infrequent"]), "t string")
    encoded = [
        values for _, values in collect_sorted_tuples(encoder.encode(new_df, ["t"]))
    ]
    assert encoded == [[1, 0, 0], [0, 0, 1], [0, 0, 0], [0, 1, 0]]


def test_fold_encoder_is_fitted_without_held_out_fold(spark):
    df = spark.range(900).selectExpr(
        "int(id % 3) AS fold",
        "IF(id % 7 = 0, NULL, double(id * (id % 3))) AS x",
        "IF(id < 800, string(id % 3), string(id)) AS t",
    )
    fold_encoders = encoding.fit_fold_encoders(df, ["x"], ["t"], [0, 1, 2])
    train_df = df.where("fold != 1")
    reference = encoding.fit_encoder(train_df, ["x"], ["t"])
    assert_same_rows(
        *(
            encoding.to_long_format(e.encode(df, ["t"]), e, "t")
            for e in (fold_encoders[1], reference)
        )
    )
    assert collect_sorted_tuples(
        reference.encode(train_df, [], fitted_on=True)
    ) == collect_sorted_tuples(reference.encode(train_df, []))


@pytest.fixture
def scored(spark):
    labels = [1, 1, 0, 1, 0, 0, 0, 1, 0]
    scores = [0.9, 0.8, 0.8, 0.5, 0.4, 0.3, 0.2, 0.1, 0.05]
    return spark.createDataFrame(
        zip(["rf"] * 9, labels, scores), ["model", "high_rating", "p"]
    )


@pytest.mark.usefixtures("as_if_large")
def test_metrics_and_roc_curve_match_known_values(scored):
    metrics_df = evaluation.compute_all_metrics(scored, ["model"]).select(
        *evaluation.METRIC_COLUMNS, "auc_roc"
    )
    assert metrics_df.first() == pytest.approx((7 / 9, 0.75, 0.75, 0.75, 0.725))
    curve = collect_sorted_tuples(
        evaluation.compute_roc_curve(scored, ["model"]).select("point", "fp", "tp")
    )
    vertices = [(0, 0), (0, 1), (1, 2), (1, 3), (4, 3), (4, 4), (5, 4)]
    assert curve == [(point, *vertex) for point, vertex in enumerate(vertices)]


def test_metrics_for_single_class_without_predicted_positives(scored):
    negatives_df = scored.where("high_rating = 0 AND p < 0.5")
    metrics = evaluation.rank_models(
        evaluation.compute_all_metrics(negatives_df, ["model"])
    ).first()
    assert (metrics.precision, metrics.recall, metrics.f1) == (0, 0, 0)
    assert metrics.auc_roc is None and metrics.f1_gain is None


def test_select_best_model_prefers_forest_on_tie_and_requires_a_candidate(spark):
    metrics_df = spark.createDataFrame(
        [("xgb", 0.6), ("rf", 0.6), ("dt", 0.9)], ["model", "f1"]
    )
    assert evaluation.select_best_model(metrics_df, ["rf", "xgb"]).first().model == "rf"
    with pytest.raises(ValueError, match="None of the models"):
        evaluation.select_best_model(metrics_df.where("model = 'dt'"), ["rf", "xgb"])
