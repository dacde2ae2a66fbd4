"""Identify the feature columns of a modeling table and classify them by type."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, NumericType

from starsift.schema import FOLD, KEY, LABEL, RATING, RECORD_KEY, SPLIT

_NON_FEATURE_COLUMNS = (KEY, RECORD_KEY, LABEL, SPLIT, FOLD)


class LeakageError(ValueError):
    """Raised when a feature column would cause target leakage."""


@dataclass(frozen=True)
class ColumnRoles:
    """The row key and feature columns of a modeling table, with each list in table order."""

    key: str
    features: list[str]
    numeric: list[str]
    categorical: list[str]


def require_columns(df: DataFrame, columns: Sequence[str]) -> None:
    """Raise a ``ValueError`` listing any required columns that are missing."""
    missing_cols = [name for name in columns if name not in df.columns]
    if missing_cols:
        raise ValueError(f"The table has no column {', '.join(missing_cols)}")


def with_label(df: DataFrame, label_col: str) -> DataFrame:
    """Rename ``label_col`` to the standard label name used by operators and reports."""
    require_columns(df, [label_col])
    return (
        df if label_col == LABEL else df.drop(LABEL).withColumnRenamed(label_col, LABEL)
    )


def infer_column_roles(
    df: DataFrame, features: Sequence[str] | None = None
) -> ColumnRoles:
    """Validate a modeling table and classify its features by type.

    By default, every column except the keys, label, split and fold is a feature. Numeric and
    boolean columns are treated as numeric, and all others as categorical.
    """
    if features is None:
        features = [name for name in df.columns if name not in _NON_FEATURE_COLUMNS]
    key = RECORD_KEY if RECORD_KEY in df.columns else KEY
    require_columns(df, [key, LABEL, *features])
    leakage_cols = [
        name for name in features if name.lower() in (RATING, *_NON_FEATURE_COLUMNS)
    ]
    if leakage_cols:
        raise LeakageError(f"{', '.join(leakage_cols)} must not be among the features")
    numeric_cols = [
        name
        for name in features
        if isinstance(df.schema[name].dataType, (NumericType, BooleanType))
    ]
    return ColumnRoles(
        key,
        list(features),
        numeric_cols,
        [name for name in features if name not in numeric_cols],
    )
