"""Tests for the physical plan properties that queries need to scale to large tables."""

import re

import pytest
from starsift.queries import (
    explanations,
    features,
    predictions,
    profiles,
    quality,
    records,
)
from tests.support import get_physical_plan


def parametrize_queries(*queries):
    return pytest.mark.parametrize("query", queries, ids=lambda query: query.__name__)


def extract_plan_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@parametrize_queries(
    records.canonical_city_spelling,
    records.extract_attributes,
    records.schedule_features,
    records.multi_hot_tags,
    features.encode_features,
    quality.metrics_by_state,
    predictions.city_options,
    predictions.resolve_scenarios,
    predictions.tree_node_profile,
)
def test_plan_avoids_python_udfs_and_uses_only_equi_joins(spark, small_data, query):
    operators = " ".join(
        extract_plan_operators(get_physical_plan(query(spark, small_data)))
    )
    assert not re.search("Python|Arrow|Cartesian|NestedLoop", operators)


@parametrize_queries(
    records.parse_attribute_flags, records.extract_attributes, records.schedule_features
)
def test_json_is_parsed_once(spark, small_data, query):
    assert get_physical_plan(query(spark, small_data)).count("from_json(") == 1


@parametrize_queries(
    predictions.score_batch,
    predictions.score_what_if,
    predictions.score_raw_businesses,
    explanations.forest_attributions,
    explanations.attribution_waterfall,
)
def test_inference_uses_one_arrow_udf_and_no_sort_merge_join(spark, small_data, query):
    plan = get_physical_plan(query(spark, small_data))
    assert (
        extract_plan_operators(plan).count("ArrowEvalPython")
        == plan.count("apply_to_batch(")
        == 1
    )
    assert "SortMergeJoin" not in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_data):
    plan = get_physical_plan(profiles.filter_segment(spark, small_data))
    assert re.search(r"PushedFilters: .*In\(state.*EqualTo\(cat_eateries", plan)
    plan = get_physical_plan(quality.roc_area(spark, small_data))
    assert "ReadSchema: struct<business_id:string,high_rating:int>" in plan


@parametrize_queries(records.top_tags, profiles.top_state_rates, profiles.preview_rows)
def test_top_n_queries_avoid_global_sort(spark, small_data, query):
    plan = get_physical_plan(query(spark, small_data))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan
