"""Test queries against hand-computed results on small synthetic tables."""

import math

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starsift.queries import features, predictions, profiles, quality, records
from tests.support import collect_sorted_tuples

BUSINESS_COLUMNS = "business_id state city review_count num_days_open high_rating"
NODE_COLUMNS = "model tree_no node_no is_leaf feature threshold leaf_value"
DAYS_OPEN_FEATURE = "num__num_days_open"


def make_decision_stump(model, threshold, left_value, right_value):
    leaves = [
        (model, 0, node, True, "", 0.0, value)
        for node, value in ((2, left_value), (3, right_value))
    ]
    return [(model, 0, 1, False, DAYS_OPEN_FEATURE, threshold, 0.0), *leaves]


# Every model uses a single feature, encoded as num_days_open - 4.
TABLES = {
    "business_features": (
        BUSINESS_COLUMNS,
        [
            ("a", "AA", "Ash", 0.0, 2.0, 0),
            ("b", "BB", "Birch", 9.0, 5.0, 0),
            ("c", "BB", "Birch", 99.0, 7.0, 1),
            ("d", "BB", "Cedar", 99.0, None, 1),
        ],
    ),
    "encoder_slots": (
        "feature slot source_column kind fill_number center spread fill_text levels",
        [(DAYS_OPEN_FEATURE, 0, "num_days_open", "numeric", 6.0, 4.0, 1.0, "", [])],
    ),
    "tree_nodes": (
        NODE_COLUMNS,
        [
            *make_decision_stump("dt", 0.0, 0.2, 0.7),
            *make_decision_stump("rf", 1.0, 0.45, 0.6),
            *make_decision_stump("xgb", 2.0, -1.0, 1.0),
        ],
    ),
    "unit_weights": (
        "model layer_no unit_no bias weights",
        [
            ("logreg", 1, 0, 0.0, [1.0]),
            ("mlp", 1, 0, 0.0, [1.0]),
            ("mlp", 2, 0, 0.5, [-1.0]),
        ],
    ),
    "scenarios": (
        "scenario_id model state city review_count num_days_open avg_open_hours is_open",
        [
            (1, None, None, None, None, math.nan, 8.0, None),
            (2, "dt", "ZZ", "Birch", 1e6, 9.5, 30.0, 0.5),
            (3, "rf", "BB", "Cedar", -4.0, 2.9, -1.0, 1.5),
            (4, "RF", "BB", "Ash", 10.7, 0.0, 7.25, -0.6),
        ],
    ),
    "model_scores": (
        "score_id business_id model p",
        [
            (1, "a", "dt", 0.5),
            (2, "b", "dt", 0.9),
            (3, "c", "dt", 0.9),
            (4, "d", "dt", 0.2),
            (5, "unlisted", "dt", 1.0),
            (7, "d", "rf", 0.6),
            (6, "d", "rf", 0.6),
            (8, "c", "rf", None),
        ],
    ),
    "businesses": (
        "business_id city state",
        [("a", "Oak", None), ("b", "Elm", ""), ("c", None, ""), ("d", None, "AA")],
    ),
    "business_lines": (
        "file_name line",
        [
            ("one", '{"business_id": "a", "stars": 4}'),
            ("one", '{"stars": "n/a"}'),
            ("one", " "),
            ("two", '{"business_id": "b"}'),
            ("two", '{"business_id": "cut'),
        ],
    ),
}


@pytest.fixture(scope="module")
def tiny_data(small_data, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("tiny")
    for name, (columns, rows) in TABLES.items():
        schema = pq.read_schema(f"{small_data}/{name}.parquet")
        table = pa.Table.from_pylist(
            [dict(zip(columns.split(), row)) for row in rows], schema
        )
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def assert_rows_approx_equal(actual_df, expected):
    assert collect_sorted_tuples(actual_df) == [pytest.approx(row) for row in expected]


def test_resolve_scenarios_fills_defaults_and_clamps_values(spark, tiny_data):
    # The median is 54 reviews and 5 days, and reviews range from 0 to 99.
    columns = TABLES["scenarios"][0].replace("model ", "").split()
    assert_rows_approx_equal(
        predictions.resolve_scenarios(spark, tiny_data).select(columns),
        [
            (1, "BB", "Birch", 54, 5, 8, 0),
            (2, "AA", "Ash", 99, 7, 24, 0),
            (3, "BB", "Cedar", 0, 2, 0, 1),
            (4, "BB", "Birch", 10, 0, 7.25, 1),
        ],
    )


def test_score_what_if_uses_requested_model(spark, tiny_data):
    assert_rows_approx_equal(
        predictions.score_what_if(spark, tiny_data),
        [
            (1, "logreg", "BB", "Birch", 1 / (1 + math.exp(-1)), 1, "strong"),
            (2, "dt", "AA", "Ash", 0.7, 1, "strong"),
            (3, "rf", "BB", "Cedar", 0.45, 0, "borderline"),
            (4, "RF", "BB", "Birch", None, None, None),
        ],
    )


def test_what_if_days_open_counts_flipped_predictions(spark, tiny_data):
    what_if_df = predictions.what_if_days_open(spark, tiny_data)
    assert_rows_approx_equal(
        what_if_df.filter("model = 'dt' AND days_open IN (4, 5)"),
        [("dt", 4, 4, 0.2, 0, 0, 3), ("dt", 5, 4, 0.7, 4, 1, 0)],
    )


def test_tree_node_profile_reports_counts_and_impurity(spark, tiny_data):
    assert_rows_approx_equal(
        predictions.tree_node_profile(spark, tiny_data),
        [
            (1, 0, DAYS_OPEN_FEATURE, 0.0, 4, 2, 0.5, 0.5),
            (2, 1, None, None, 1, 0, 0.0, 0.0),
            (3, 1, None, None, 3, 2, 2 / 3, 4 / 9),
        ],
    )


def test_stored_model_leaderboard_ranks_by_f1(spark, tiny_data):
    leaderboard_df = predictions.stored_model_leaderboard(spark, tiny_data)
    assert_rows_approx_equal(
        leaderboard_df.select("rank", "model", "f1", "auc_roc", "f1_gain"),
        [
            (1, "rf", 1.0, 1.0, 0.2),
            (2, "dt", 0.8, 0.75, 0.0),
            (3, "logreg", 0.8, 1.0, 0.0),
            (4, "xgb", 2 / 3, 0.75, 2 / 3 - 0.8),
            (5, "mlp", 0.0, 0.0, -0.8),
        ],
    )


def test_metrics_by_state(spark, tiny_data):
    assert_rows_approx_equal(
        quality.metrics_by_state(spark, tiny_data),
        [
            ("AA", "dt", 1, 1, 0.0, 0.0, 0.0, 0.0, None),
            ("BB", "dt", 2, 3, 1 / 3, 0.5, 0.5, 0.5, 0.25),
            ("BB", "rf", 1, 2, 1.0, 1.0, 1.0, 1.0, None),
        ],
    )


def test_top_scored_row_breaks_ties_by_smallest_ids(spark, tiny_data):
    expected = [("dt", 2, "b", 0.9, 0), ("rf", 6, "d", 0.6, 1)]
    assert_rows_approx_equal(quality.top_scored_row(spark, tiny_data), expected)


def test_impute_mode_allows_empty_string_as_mode(spark, tiny_data):
    expected = [
        ("a", "Oak", ""),
        ("b", "Elm", ""),
        ("c", "Elm", ""),
        ("d", "Elm", "AA"),
    ]
    assert_rows_approx_equal(features.impute_mode(spark, tiny_data), expected)


def test_class_density_matches_gaussian_kde_of_two_values(spark, tiny_data):
    # Class 0 has log values 0 and 1; class 1 has only the value 2, so it has no density curve.
    bandwidth = math.sqrt(0.5) * 2**-0.2

    def density(x):
        kernel_values = (
            math.exp(-(((x - value) / bandwidth) ** 2) / 2) for value in (0, 1)
        )
        return sum(kernel_values) / (2 * bandwidth * math.sqrt(2 * math.pi))

    assert_rows_approx_equal(
        profiles.class_density(spark, tiny_data).filter("point IN (1, 200)"),
        [(0, 1, 0.0, bandwidth, density(0)), (0, 200, 2.0, bandwidth, density(2))],
    )


def test_export_file_audit_counts_lines_per_file(spark, tiny_data):
    expected = [("one", 3, 2, 0, 1, 1, 1), ("two", 2, 1, 1, 0, 0, 1)]
    assert_rows_approx_equal(records.export_file_audit(spark, tiny_data), expected)
