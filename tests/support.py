"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import contextlib
import io
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run a DuckDB statement with the Parquet tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return pa.table(connection.sql(statement))


def read_pandas(data_dir: str, table_name: str) -> pd.DataFrame:
    """Read a Parquet table from ``data_dir`` into a pandas DataFrame."""
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def _sort_table(table: pa.Table) -> pa.Table:
    non_float_columns = {
        f.name: table[f.name] for f in table.schema if not pa.types.is_floating(f.type)
    }
    rounded_columns = {
        name: pc.round(table[name], 7)
        for name in table.column_names
        if name not in non_float_columns
    }
    sort_keys = pa.table(non_float_columns | rounded_columns)
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns, types and rows (in any order), comparing floats to about nine digits."""
    actual, expected = (
        _sort_table(data.toArrow() if isinstance(data, DataFrame) else data)
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-11, err_msg=name
            )
        else:
            pairs = zip(actual_col.to_pylist(), expected_col.to_pylist())
            assert not [pair for pair in pairs if pair[0] != pair[1]][:5], name


def evaluate_column_function(
    spark, function, values, data_type: str = "string"
) -> list:
    """Apply a column function to ``values`` and return the results in input order."""
    df = spark.createDataFrame(list(enumerate(values)), f"at int, value {data_type}")
    return [row[1] for row in sorted(df.select("at", function(col("value"))).collect())]


def collect_sorted_tuples(df: DataFrame) -> list[tuple]:
    """Collect all rows as tuples, sorted by every column."""
    return [tuple(row) for row in df.orderBy(*df.columns).collect()]


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with contextlib.redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def pairwise_auc(labels, scores) -> float:
    """Compute ROC AUC by comparing the scores of every positive-negative pair."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return float((np.sign(score_diffs).mean() + 1) / 2)


def f1_score(labels, scores) -> float:
    """Compute the positive-class F1 score at a threshold of 0.5."""
    actual = np.asarray(labels) == 1
    predicted = np.asarray(scores) >= 0.5
    return float(
        2 * (actual & predicted).sum() / max(actual.sum() + predicted.sum(), 1)
    )


def create_synthetic_modeling_df(spark, n_rows=1500):
    """Create a synthetic modeling DataFrame whose label depends on two features plus noise."""
    return (
        spark.range(0, n_rows, 1, 1)
        .selectExpr(
            "string(id) AS business_id",
            "concat('city ', id % 5) AS city",
            "concat('S', id % 3) AS state",
            "double(pmod(hash(id, 1), 1000)) AS latitude",
            "double(pmod(hash(id, 2), 20)) AS review_count",
            "double(pmod(hash(id, 3), 4) > 0) AS is_open",
            "int(latitude + 300 * is_open + pmod(hash(id, 4), 300) > 800) AS high_rating",
        )
        .localCheckpoint()
    )
