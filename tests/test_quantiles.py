"""Tests for computing many exact quantiles at once, as required by the tree models."""

from fractions import Fraction
from unittest import mock

import numpy as np

from starsift.plans.quantiles import summarize_subsets


def test_range_join_fan_out_is_bounded(spark):
    df = spark.range(0, 20_001, 1, 2)
    probabilities = [Fraction(step, 200) for step in range(201)]
    df_class, original_join = type(df), type(df).join
    with mock.patch.object(
        df_class, "join", autospec=True, side_effect=original_join
    ) as join_spy:
        ((summary,),) = summarize_subsets(
            df, ["id"], probabilities, [], ["true"], buckets_per_scan=4000
        )
    assert summary.quantiles == list(range(0, 20_001, 100))
    join_row_counts = [
        original_join(*call.args).count() for call in join_spy.call_args_list
    ]
    assert 0 < max(join_row_counts) < 2 * 20_001


def test_quantiles_are_exact_for_extreme_double_ranges(spark):
    steps = np.arange(-100, 101)
    probabilities = [Fraction(step, 10) for step in range(11)]
    expressions = ["id * 1.7e306", "id * 4.9e-324", "IF(id = 100, 1e300, id * 1e-300)"]
    columns = (
        steps * 1.7e306,
        steps * 5e-324,
        np.where(steps == 100, 1e300, steps * 1e-300),
    )
    with np.errstate(all="ignore"):
        (summaries,) = summarize_subsets(
            spark.range(-100, 101, 1, 1), expressions, probabilities, [], ["true"]
        )
    assert [summary.quantiles for summary in summaries] == [
        column[::20].tolist() for column in columns
    ]
