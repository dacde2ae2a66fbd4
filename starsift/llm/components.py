"""Distributed connected components, computed without collecting the graph to the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from starsift.plans.joins import lookup_join
from starsift.plans.workspace import TempTableManager


def merge_components(
    edges: DataFrame, temp_tables: TempTableManager, roots: DataFrame | None = None
) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its component.

    ``edges`` is a materialized table with long columns ``a`` and ``b``; ``roots`` is an earlier
    result to extend. Each iteration hooks every node to its smallest neighbour and contracts the
    resulting trees, which at least halves the number of non-isolated nodes every two iterations.
    """
    if roots is None:
        roots = edges.select(col("a").alias("node"), col("b").alias("root")).limit(0)
    elif not edges.isEmpty():
        edges = temp_tables.table(_contract_edges(edges, roots), "links")
    while not edges.isEmpty():
        parents = edges.groupBy(greatest("a", "b").alias("node")).agg(
            F.min(least("a", "b")).alias("root")
        )
        trees = _compress_paths(temp_tables.table(parents, "hooks"), temp_tables)
        roots = temp_tables.table(
            map_to_roots(roots, "root", trees).unionByName(trees), "roots"
        )
        edges = temp_tables.table(_contract_edges(edges, trees), "links")
    return roots


def map_to_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root."""
    return _map_to_parents(df, column, roots).select(*df.columns)


def _map_to_parents(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    parent_lookup = parents.select(
        col("node").alias(column), col("root").alias("parent")
    )
    return lookup_join(df, parent_lookup, [column]).withColumn(
        column, coalesce("parent", column)
    )


def _contract_edges(edges: DataFrame, roots: DataFrame) -> DataFrame:
    return (
        map_to_roots(map_to_roots(edges, "a", roots), "b", roots)
        .filter("a != b")
        .distinct()
    )


def _compress_paths(parents: DataFrame, temp_tables: TempTableManager) -> DataFrame:
    """Map every node to its root by pointer jumping, which halves the tree depth per iteration."""
    while True:
        grandparents = temp_tables.table(
            _map_to_parents(parents, "root", parents), "jumps"
        )
        parents = grandparents.select("node", "root")
        if grandparents.filter(col("parent").isNotNull()).isEmpty():
            return parents
