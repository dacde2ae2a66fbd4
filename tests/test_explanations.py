"""Tests for feature attributions and their reports, checked against brute-force Shapley values."""

import gc
import json
import tracemalloc
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pandas as pd
import pytest
from starsift.models.trees import LEAF, TreeModel
from starsift.queries import explanations, predictions_sql
from starsift.queries.inputs import read_modeling_table, load_explainer
from tests import brute_force
from tests.support import f1_score, pairwise_auc, read_pandas, run_sql


def to_tree_model(tree):
    splits = [node if isinstance(node, tuple) else (LEAF, 0) for node in tree.values()]
    return TreeModel.from_columns(
        is_boosted=False,
        tree_no=0,
        node_no=list(tree),
        slot=[slot for slot, _ in splits],
        threshold=[threshold for _, threshold in splits],
        value=[0 if isinstance(node, tuple) else node for node in tree.values()],
    )


def generate_random_tree(rng, depth, node=1):
    if not depth or (node & (node - 1) and rng.random() < 0.35):
        return {node: rng.normal()}
    split = {node: (int(rng.integers(5)), float(rng.integers(3)))}
    left, right = (
        generate_random_tree(rng, depth - 1, child)
        for child in (2 * node, 2 * node + 1)
    )
    return split | left | right


def compute_reference_explanation(data_dir, model_code, features_pdf):
    slots = read_pandas(data_dir, "encoder_slots")
    values = brute_force.encode(features_pdf, slots).sort_index()
    background = brute_force.encode(
        read_pandas(data_dir, "background_rows"), slots
    ).to_numpy()
    trees = brute_force.load_trees(data_dir, model_code)
    phi = values * 0 + brute_force.compute_shapley_by_leaf(
        trees, values.to_numpy(), background
    )
    return SimpleNamespace(
        values=values,
        phi=phi,
        base=sum(brute_force.predict_tree(tree, background).mean() for tree in trees),
        importance=sort_by_magnitude(phi.abs().mean()),
    )


def sort_by_magnitude(series):
    return series[
        sorted(series.index, key=lambda name: (-round(abs(series[name]), 9), name))
    ]


@pytest.fixture(scope="module")
def truth(awkward_data):
    features_pdf = read_pandas(awkward_data, "business_features")
    return {
        code: compute_reference_explanation(awkward_data, code, features_pdf)
        for code in ("dt", "rf", "xgb")
    }


@pytest.fixture(scope="module")
def scores(awkward_data):
    scores = run_sql(predictions_sql.TABLE_SCORES, awkward_data).to_pandas()
    labels = (
        read_pandas(awkward_data, "business_features")
        .set_index("business_id")
        .high_rating
    )
    return scores.pivot(index="business_id", columns="model", values="p").assign(
        label=labels
    )


def assert_pivot_close(long_pdf, column, expected):
    actual = long_pdf.pivot(index="business_id", columns="feature", values=column)
    assert actual.shape == expected.shape
    np.testing.assert_allclose(actual.reindex_like(expected), expected, atol=1e-10)


def expected_direction(reference, feature):
    series = reference.values[feature], reference.phi[feature]
    if any((abs(s - s.iloc[0]) <= 1e-8 + 1e-5 * abs(s.iloc[0])).all() for s in series):
        return None, "varies"
    corr = series[0].corr(series[1])
    return corr, "interaction" if abs(corr) < 0.15 else "toward" if corr > 0 else "away"


def assert_waterfall(steps, phi, base_value):
    sorted_phi = sort_by_magnitude(phi)
    step_phi = [*sorted_phi[:14], sorted_phi[14:].sum()]
    steps = steps.sort_values("position")
    assert list(steps.position) == list(range(1, 16))
    assert list(steps.feature) == [*sorted_phi.index[:14], "other"]
    expected = np.column_stack(
        [step_phi, [base_value] * 15, base_value + np.cumsum(step_phi)]
    )
    np.testing.assert_allclose(
        steps[["phi", "base_value", "running_total"]], expected, atol=1e-10
    )


@pytest.mark.parametrize(
    ("query", "code"),
    [
        (explanations.forest_attributions, "rf"),
        (explanations.boosted_attributions, "xgb"),
    ],
)
def test_attributions_are_exact_and_sum_to_model_output(
    spark, awkward_data, truth, scores, query, code
):
    attributions = query(spark, awkward_data).toPandas()
    assert_pivot_close(attributions, "phi", truth[code].phi)
    assert_pivot_close(attributions, "value", truth[code].values)
    np.testing.assert_allclose(attributions.base_value, truth[code].base)
    p = scores[code]
    output = np.log(p / (1 - p)) if code == "xgb" else p
    np.testing.assert_allclose(
        attributions.groupby("business_id").phi.sum() + truth[code].base, output
    )


def test_importance_matches_reference(spark, awkward_data, truth):
    ranked = (
        explanations.attribution_importance(spark, awkward_data)
        .toPandas()
        .sort_values("rank")
    )
    for code, reference in truth.items():
        model_rows = ranked[ranked.model == code]
        assert list(model_rows.feature) == list(reference.importance.index[:8])
        np.testing.assert_allclose(model_rows.mean_abs_phi, reference.importance[:8])


def test_directions_match_reference(spark, awkward_data, truth):
    rows = explanations.attribution_direction(spark, awkward_data).collect()
    assert sorted(row.feature for row in rows) == sorted(truth["rf"].phi)
    assert {"varies", "toward", "away"} <= {row.direction for row in rows}
    for feature, *actual in rows:
        assert actual == pytest.approx(expected_direction(truth["rf"], feature))


def test_summary_matches_reference(spark, awkward_data, truth):
    summary = explanations.attribution_summary(spark, awkward_data).toPandas()
    top_features = truth["rf"].importance.index[:20]
    assert set(zip(summary["rank"], summary.feature)) == set(enumerate(top_features, 1))
    assert_pivot_close(summary, "phi", truth["rf"].phi[top_features])
    assert_pivot_close(summary, "value", truth["rf"].values[top_features])


def test_waterfalls_match_reference(spark, awkward_data, truth):
    reference = truth["rf"]
    steps_pdf = explanations.attribution_waterfall(spark, awkward_data).toPandas()
    waterfalls = steps_pdf.groupby("business_id")
    assert len(waterfalls) == len(reference.phi)
    for business_id, steps in waterfalls:
        assert_waterfall(steps, reference.phi.loc[business_id], reference.base)
        np.testing.assert_allclose(
            steps.value, reference.values.loc[business_id].reindex(steps.feature)
        )


def test_what_if_waterfalls_match_reference(spark, awkward_data):
    features_pdf = read_pandas(awkward_data, "business_features")
    profiles = run_sql(predictions_sql.RESOLVED_REQUESTS, awkward_data).to_pandas()
    defaults = features_pdf.median(numeric_only=True).drop(
        profiles.columns, errors="ignore"
    )
    profiles = profiles.assign(**defaults, business_id=profiles.scenario_id)
    requested_models = (
        read_pandas(awkward_data, "scenarios").set_index("scenario_id").model
    )
    model_codes = profiles.scenario_id.map(
        requested_models.fillna("rf").replace(["logreg", "mlp"], "rf")
    )

    steps_pdf = explanations.explain_what_if(spark, awkward_data).toPandas()
    assert set(steps_pdf.explained_model) == {"dt", "rf", "xgb"}
    for code, waterfalls in steps_pdf.groupby("explained_model"):
        reference = compute_reference_explanation(
            awkward_data, code, profiles[model_codes == code]
        )
        assert set(waterfalls.scenario_id) == set(reference.phi.index)
        for scenario_id, steps in waterfalls.groupby("scenario_id"):
            assert_waterfall(steps, reference.phi.loc[scenario_id], reference.base)


def test_executive_summary(spark, awkward_data, truth, scores):
    f1 = {
        code: f1_score(scores.label, scores[code])
        for code in scores.columns.drop("label")
    }
    best, runner_up = sorted(f1, key=lambda code: (-f1[code], code))[:2]
    assert explanations.executive_summary(spark, awkward_data).first() == pytest.approx(
        (
            *(len(scores), 37, scores.label.mean(), best, runner_up, f1[best]),
            ((scores[best] >= 0.5) == scores.label).mean(),
            pairwise_auc(scores.label, scores[best].round(9)),
            f1[best] - f1["logreg"],
            ", ".join(truth["rf"].importance.index[:3]),
        )
    )


def test_approx_importance_is_exact_for_small_table(spark, awkward_data, truth):
    estimates = explanations.approx_attribution_importance(
        spark, awkward_data
    ).toPandas()
    assert list(estimates.sort_values("rank").feature) == list(
        truth["rf"].importance.index
    )
    exact = truth["rf"].importance[estimates.feature]
    np.testing.assert_allclose(estimates.estimate, exact, atol=1e-10)


def test_strongest_effect_is_largest_absolute_attribution_per_row(spark, awkward_data):
    explainer = load_explainer(spark, awkward_data, ["rf"])
    actual_df = explainer.strongest_effects(
        read_modeling_table(spark, awkward_data), "rf", ["business_id"]
    )
    attributions = explanations.forest_attributions(spark, awkward_data).toPandas()
    ranked = attributions.assign(size=-attributions.phi.abs().round(9)).sort_values(
        ["size", "feature"]
    )
    joined = actual_df.toPandas().merge(
        ranked.drop_duplicates("business_id"), on="business_id"
    )
    assert (
        len(joined) == attributions.business_id.nunique()
        and (joined.top_feature == joined.feature).all()
    )
    np.testing.assert_allclose(joined.top_phi, joined.phi, atol=1e-12)


def test_trained_forest_attributions_sum_to_prediction(spark, medium_data):
    result = explanations.explain_trained_forest(spark, medium_data).toPandas()
    np.testing.assert_allclose(
        result.base_value + result.phi_toward + result.phi_away, result.p, atol=1e-9
    )
    assert result.top_phi.between(result.phi_away, result.phi_toward).all()
    assert (
        result.top_feature.str.match("num__|cat__").all()
        and result.base_value.nunique() == 1
    )
    held_out = result[result.split == "test"]
    assert pairwise_auc(held_out.high_rating, held_out.p) >= 0.69
