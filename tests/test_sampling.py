"""Tests that samples, splits and folds have exact sizes and depend only on keys and the seed."""

import math

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql.functions import col, desc, expr, row_number, when

from starsift.config import DEFAULTS, SplitSettings
from starsift.operators import sampling
from starsift.queries import features
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    read_pandas,
    collect_sorted_tuples,
)


@pytest.fixture
def table(spark):
    return spark.range(1003).selectExpr(
        "string(id) AS key", "int(id % 3 = 0) AS high_rating"
    )


def test_quotas_use_largest_remainder_method():
    assert sampling.allocate_proportional_quotas({0: 7, 1: 3}, 0.3) == {0: 2, 1: 1}
    assert sampling.allocate_proportional_quotas({0: 100}, 0.07) == {0: 7}
    with pytest.raises(ValueError, match="between 0 and 1"):
        sampling.allocate_proportional_quotas({0: 1}, 30)


@given(st.integers(0, 10**12), st.integers(1, 10**12), st.integers(0, 100))
def test_quotas_sum_to_target_and_are_proportional_within_one_row(
    negatives, positives, percent
):
    n_rows = negatives + positives
    quotas = sampling.allocate_proportional_quotas(
        {0: negatives, 1: positives}, percent / 100
    )
    assert sum(quotas.values()) == -(-n_rows * percent // 100)
    assert abs(quotas[1] * n_rows - sum(quotas.values()) * positives) < n_rows


def test_split_sizes_are_exact(spark, medium_data):
    split = features.stratified_split(spark, medium_data).toPandas()
    sizes = split.groupby(["split", "high_rating"]).size().unstack()
    assert split.business_id.is_unique
    assert sizes.sum(axis=1).to_dict() == {
        "test": 1800,
        "train": 3360,
        "validation": 840,
    }
    assert (abs(sizes.loc["test"] - 0.3 * sizes.sum()) < 1).all()
    assert (abs(sizes.loc["validation"] - 0.2 * sizes.drop("test").sum()) < 1).all()


def test_folds_are_balanced(spark, awkward_data):
    folds = features.stratified_folds(spark, awkward_data).toPandas()
    sizes = folds.groupby(["fold", "high_rating"]).size().unstack()
    assert list(sizes.index) == [0, 1, 2, 3, 4] and sizes.sum().sum() == len(folds)
    assert (sizes.max() - sizes.min() <= 1).all()
    assert sizes.sum(axis=1).max() - sizes.sum(axis=1).min() <= 1


def test_split_assignment_depends_on_seed_but_not_partitioning(table):
    def assign(df, seed=1, settings=DEFAULTS.split):
        return sampling.assign_splits(df, "key", settings, seed).rows

    baseline_df = assign(table)
    assert_same_rows(
        assign(table.repartition(7).sortWithinPartitions(desc("key"))), baseline_df
    )
    assert collect_sorted_tuples(assign(table, seed=2)) != collect_sorted_tuples(
        baseline_df
    )
    custom_split_df = assign(
        table, settings=SplitSettings(validation_share=0.5, folds=3)
    )
    assert_same_rows(
        custom_split_df.where("split = 'test'"), baseline_df.where("fold IS NULL")
    )
    assert "Exchange" not in get_physical_plan(baseline_df)


@pytest.mark.parametrize("n_rows", [0, 1, 2])
def test_assign_splits_handles_tiny_tables(table, n_rows):
    df = table.where(col("key").cast("int") < n_rows)
    assigned_df, _ = sampling.assign_splits(df, "key", DEFAULTS.split, 1)
    assert (
        sorted(row.split for row in assigned_df.collect())
        == ["test", "validation"][:n_rows]
    )


def test_assign_splits_rejects_non_binary_labels(table):
    with pytest.raises(ValueError, match="must be 0 or 1"):
        sampling.assign_splits(
            table.replace(1, None, "high_rating"), "key", DEFAULTS.split, 1
        )


@pytest.mark.parametrize("draw", ["xxhash64(key)", "bigint(key) % 5"])
def test_boundary_refinement_is_exact_even_with_hash_collisions(table, draw):
    label = col("high_rating")
    order = sampling.RandomOrder(table, label, expr(draw), "key", max_sorted_rows=1)
    (actual,) = order.parts({label: [0, 100, 1] for label in order.sizes})
    rank = row_number().over(
        Window.partitionBy("high_rating").orderBy(expr(draw), "key")
    )
    expected = when(rank <= 100, 1).when(rank == 101, 2).otherwise(3)
    assert_same_rows(
        table.withColumn("part", actual), table.withColumn("part", expected)
    )


def test_samples_are_exact_size_unbiased_and_independent(spark, medium_data):
    population = read_pandas(medium_data, "business_features")
    median_id = sorted(population.business_id)[len(population) // 2]
    samples = dict(
        list(features.sample_exact(spark, medium_data).toPandas().groupby("draw"))
    )
    for name, size in {
        "table": len(population),
        "background": 1500,
        "explain": 400,
    }.items():
        sample = samples[name]
        tolerance = 5 * 0.5 / math.sqrt(size)
        assert sample.business_id.is_unique and sorted(sample.position) == list(
            range(1, size + 1)
        )
        assert (
            len(sample.merge(population, on=["business_id", "state", "high_rating"]))
            == size
        )
        assert sample.high_rating.mean() == pytest.approx(
            population.high_rating.mean(), abs=tolerance
        )
        assert (sample.business_id < median_id).mean() == pytest.approx(
            0.5, abs=tolerance
        )
    overlap_fraction = (
        samples["explain"].business_id.isin(samples["background"].business_id).mean()
    )
    assert overlap_fraction == pytest.approx(1500 / len(population), abs=0.1)


def test_exact_sample_matches_numbered_sample(table):
    numbered_df = sampling.draw_numbered_samples(
        table, "key", {"a": 17, "b": 0}, seed=5
    )
    sample_df = sampling.exact_sample(table, "key", 17, 5, "a")
    assert_same_rows(numbered_df.select(*table.columns), sample_df)
