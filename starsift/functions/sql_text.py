"""Helpers for safely building SQL expression strings.

Every ``Column`` operation is a call into the JVM. Expressions that repeat across many features are
therefore built as SQL strings and passed to the JVM in a single call.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import expr, get, when


def identifier(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(value: str | None) -> str:
    """Build a SQL string literal that safely handles quotes, backslashes and ``${variable}``."""
    if value is None:
        return "CAST(NULL AS STRING)"
    if all(char.isalnum() or char in " _-." for char in value):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def number_literal(value: float | None) -> str:
    """Build a SQL double literal without loss of precision."""
    return (
        "CAST(NULL AS DOUBLE)"
        if value is None
        else f"CAST('{float(value)!r}' AS DOUBLE)"
    )


def number_or_null(name: str) -> str:
    """Build SQL that casts a numeric or boolean column to double and replaces NaN with null."""
    return f"nanvl(CAST({identifier(name)} AS DOUBLE), NULL)"


def typed_array(expressions: Iterable[str], element_type: str) -> Column:
    """Build an array column from SQL expressions, preserving the element type even when empty."""
    return expr(f"CAST(array({', '.join(expressions)}) AS ARRAY<{element_type}>)")


def without_whole_stage_codegen(column: Column) -> Column:
    """Exclude the operator that computes a column from whole-stage codegen, preserving its value.

    A fused stage is a single Java method, and the JVM does not JIT-compile methods above 8 kB, so a
    stage over many features runs several times slower. Spark does not fuse higher-order functions;
    a projection or filter that contains one is compiled into many small methods instead.
    """
    return when(expr("exists(array(true), always -> always)"), column)


def text_at(values: Iterable[str], index: Column) -> Column:
    """Look up a string by zero-based index, so rows only store an integer until the final step."""
    return get(typed_array(map(text_literal, values), "STRING"), index)
