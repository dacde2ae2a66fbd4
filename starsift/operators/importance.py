"""Estimate feature importance within an error bound using adaptive sampling."""

from __future__ import annotations

import itertools
import math

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, row_number, shiftrightunsigned

from starsift.models.trees import LEAF, TreeModel
from starsift.operators.attribution import PHI, Explainer
from starsift.operators.sampling import random_draw
from starsift.plans.sizing import collect_bounded, create_local_df

# Probability that any estimate exceeds the error bound.
FAILURE_PROBABILITY = 0.001

# Sample more rows than the bound requires so that growing the sample once is usually enough.
_OVERSAMPLING_FACTOR = 1.1


def estimate_importance(
    explainer: Explainer,
    df: DataFrame,
    model_code: str,
    key: str,
    seed: int,
    max_error: float = 0.05,
    sample_size: int = 10_000,
) -> DataFrame:
    """Return the mean absolute attribution ``estimate`` and ``rank`` of each ``feature``.

    Rows are explained at most once, in a reproducible random order. The sample starts at about
    ``sample_size`` rows and grows based on the observed moments until every empirical Bernstein
    bound is within ``max_error`` relative to the largest importance, or all rows have been used.
    """
    ranges = _compute_attribution_ranges(
        explainer.model_set.models[model_code], len(explainer.encoder.slots)
    )
    uniform_draw = (
        shiftrightunsigned(random_draw(key, seed, "importance"), 11) / 2.0**53
    )
    n_rows = max(df.count(), 1)
    prev_fraction = 0.0
    sums = np.zeros((3, len(ranges)))
    for iteration in itertools.count(1):
        fraction = sample_size / n_rows
        sums += _compute_power_sums(
            explainer,
            df.filter((uniform_draw >= prev_fraction) & (uniform_draw < fraction)),
            model_code,
        )
        _, means, mean_squares = sums / max(sums[0, 0], 1)
        tolerance = max_error / (1 + max_error) * means.max()
        required_size = _compute_sample_size(
            mean_squares - means**2,
            ranges,
            tolerance,
            FAILURE_PROBABILITY / 2**iteration,
        )
        if fraction >= 1 or sums[0, 0] >= required_size:
            break
        prev_fraction = fraction
        sample_size = math.ceil(
            min(max(required_size, sample_size) * _OVERSAMPLING_FACTOR, n_rows)
        )

    importances = (
        zip(explainer.encoder.feature_names, means.tolist()) if sums[0, 0] else ()
    )
    records = (
        {"feature": feature, "estimate": estimate} for feature, estimate in importances
    )
    estimates_df = create_local_df(
        df.sparkSession, records, "feature string, estimate double"
    )
    rank = row_number().over(Window.orderBy(desc("estimate"), "feature"))
    return estimates_df.select("feature", rank.alias("rank"), "estimate")


def _compute_power_sums(
    explainer: Explainer, sample_df: DataFrame, model_code: str
) -> np.ndarray:
    """Return the row count and the sums of absolute and squared attributions for each slot."""
    # Repartition because a sample of a large table has many nearly empty partitions.
    repartitioned_df = sample_df.repartition(
        sample_df.sparkSession.sparkContext.defaultParallelism
    )
    slot_sums_df = (
        explainer.long_form(explainer.explain(repartitioned_df, model_code, []), [])
        .groupBy("slot")
        .agg(count("*"), F.sum(F.abs(PHI)), F.sum(col(PHI) * col(PHI)))
    )
    sums = np.zeros((3, len(explainer.encoder.slots)))
    slots, *columns = (
        column.to_numpy()
        for column in collect_bounded(slot_sums_df, sums.shape[1], "features")
    )
    sums[:, slots] = columns
    return sums


def _compute_attribution_ranges(model: TreeModel, n_slots: int) -> np.ndarray:
    """Bound each feature's attribution by the leaf value ranges of the trees that split on it."""
    ranges = np.zeros(n_slots)
    for tree in np.split(model.nodes, model.roots[1:]):
        is_leaf = tree["slot"] == LEAF
        ranges[np.unique(tree["slot"][~is_leaf])] += np.ptp(tree["value"][is_leaf])
    return ranges / model.divisor


def _compute_sample_size(
    variances: np.ndarray, ranges: np.ndarray, tolerance: float, failure_prob: float
) -> float:
    """Return the sample size needed to estimate all means within ``tolerance``.

    The empirical Bernstein bound (Audibert, Munos and Szepesvari, 2009) for ``n`` rows is
    ``variance_term / sqrt(n) + range_term / n``, which is solved as a quadratic in ``sqrt(n)``.
    """
    if not tolerance:
        return math.inf if ranges.any() else 0.0
    log_term = math.log(3 * len(ranges) / failure_prob)
    variance_term = np.sqrt(2 * variances.clip(0) * log_term)
    range_term = 3 * ranges * log_term
    return float(
        (
            (variance_term + np.sqrt(variance_term**2 + 4 * range_term * tolerance))
            / (2 * tolerance)
        ).max()
        ** 2
    )
