"""Per-column statistics for imputation, scaling, encoding and what-if defaults."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, posexplode, struct, when

from starsift.functions.sql_text import typed_array, identifier, number_or_null
from starsift.plans.quantiles import ColumnSummary, summarize, summarize_subsets
from starsift.plans.sizing import collect_bounded
from starsift.schema import FOLD


class ScalingParams(NamedTuple):
    """Imputation and standardization parameters for a numeric column.

    ``fill_number`` is the exact median. ``center`` and ``spread`` are the mean and population
    standard deviation after imputation, with a spread of 1 for a constant column. All three are
    ``None`` if every value is missing.
    """

    feature: str
    n_train: int
    n_missing: int
    fill_number: float | None = None
    center: float | None = None
    spread: float | None = None


def count_levels(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count categorical levels in one scan, as (``group_cols``, ``column_no``, ``level``, ``n``)."""
    levels = typed_array((f"string({identifier(name)})" for name in columns), "STRING")
    return (
        df.select(*group_cols, posexplode(levels).alias("column_no", "level"))
        .groupBy(*group_cols, "column_no", "level")
        .agg(count("*").alias("n"))
    )


def most_frequent(value_col: str, count_col: str = "n") -> Column:
    """Aggregate value counts to the non-null mode, breaking ties by the smallest value."""
    candidate = when(col(value_col).isNotNull(), struct(-col(count_col), value_col))
    return F.min(candidate)[value_col]


def compute_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str | None]:
    """Return the mode of each string column, or ``None`` if all its values are missing."""
    modes_df = (
        count_levels(df, columns)
        .groupBy("column_no")
        .agg(most_frequent("level").alias("mode"))
    )
    mode_rows = collect_bounded(modes_df, len(columns), "modes").to_pylist()
    return dict.fromkeys(columns) | {
        columns[row["column_no"]]: row["mode"] for row in mode_rows
    }


def compute_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Return the exact median of each numeric column, or ``None`` if all its values are missing."""
    summaries = summarize(df, list(map(number_or_null, columns)), [0.5])
    return {name: summary.quantiles[0] for name, summary in zip(columns, summaries)}


def summarize_by_fold(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float | Fraction],
    held_out_folds: Sequence[int],
) -> dict[int, dict[str, ColumnSummary]]:
    """Summarize the columns for each held-out fold, using only rows from the other folds."""
    train_filters = [f"{FOLD} != {int(fold)}" for fold in held_out_folds]
    summaries = summarize_subsets(
        df, list(map(number_or_null, columns)), probabilities, [FOLD], train_filters
    )
    return {
        fold: dict(zip(columns, fold_stats))
        for fold, fold_stats in zip(held_out_folds, summaries)
    }


def fit_scaling_by_fold(
    df: DataFrame, columns: Sequence[str], held_out_folds: Sequence[int]
) -> dict[int, list[ScalingParams]]:
    """Fit scaling parameters for each held-out fold, using only rows from the other folds."""
    summaries = summarize_by_fold(df, columns, [0.5], held_out_folds)
    return {
        fold: [_fit_scaling(*item) for item in fold_stats.items()]
        for fold, fold_stats in summaries.items()
    }


def _fit_scaling(column: str, summary: ColumnSummary) -> ScalingParams:
    counts = summary.n_rows, summary.n_rows - summary.n_values
    if not summary.n_values:
        return ScalingParams(column, *counts)
    # All imputed values equal the median, so the moments can be adjusted without another scan.
    (median,) = summary.quantiles
    observed_fraction = summary.n_values / summary.n_rows
    offset = median - summary.mean
    variance = observed_fraction * (
        summary.variance + (1 - observed_fraction) * offset**2
    )
    center = summary.mean + (1 - observed_fraction) * offset
    return ScalingParams(column, *counts, median, center, math.sqrt(variance) or 1.0)
