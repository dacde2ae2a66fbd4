"""Filter and preview the rows of a modeling table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from starsift.functions.text import UNKNOWN
from starsift.operators.roles import require_columns
from starsift.schema import TAG_PREFIX


def drop_incomplete_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null or NaN in any of the given columns."""
    require_columns(df, columns)
    return df.dropna(subset=list(columns))


def segment(
    df: DataFrame, states: Sequence[str], category: str | None = None
) -> DataFrame:
    """Filter rows by state and, optionally, category. ``Unknown`` also matches null states."""
    in_states = col("state").isin(*states)
    filtered_df = df.filter(
        in_states | col("state").isNull() if UNKNOWN in states else in_states
    )
    if category is None:
        return filtered_df
    require_columns(df, [TAG_PREFIX + category])
    return filtered_df.filter(col(TAG_PREFIX + category) == 1)


def preview(
    df: DataFrame, key: str, columns: Sequence[str], limit: int = 12
) -> DataFrame:
    """Return the first ``limit`` rows in key order, with the key and any ``columns`` that exist."""
    available_cols = [name for name in columns if name in df.columns]
    return df.select(key, *available_cols).orderBy(key).limit(limit)
