"""Approximate nearest neighbour search by cosine similarity, using an NN-descent graph.

Distinct vectors are hash-partitioned into bounded-size shards, each with its own graph, so a greedy
search stays within one task and recall does not degrade as the table grows. The graphs are randomly
initialized. Each round self-joins the graph to find every node's two-hop neighbours, over forward
and reverse edges, and keeps the nearest (Dong, Charikar and Li, "Efficient k-nearest neighbor graph
construction for generic similarity measures", 2011). Queries search every shard, in blocks.

Input tables have ``vec_id`` and ``embedding`` columns. Rows are skipped if the id is null or the
vector is null, all zeros, contains a null or non-finite value, or does not match the indexed
table's most common dimension. Duplicate ids are deduplicated, keeping the smallest vector.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    avg,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from starsift.llm.graph_search import exhaustive_search, greedy_search, normalize_rows
from starsift.llm.texts import (
    list_array,
    lengths_to_offsets,
    segment_positions,
    sorted_distinct,
)
from starsift.plans.matrices import to_matrix
from starsift.plans.workspace import TempTableManager

SHARD_NODES = 16_384
SHARD_BYTES = 64 << 20
DEGREE = 16
MAX_ROUNDS = 5
CONVERGENCE_THRESHOLD = 0.05
BEAM = 160
TARGET_RECALL = 0.95
RECALL_SAMPLE_QUERIES = 200

_ROWS_PER_BLOCK = 2048
_QUERY_BATCH_SIZE = 64
_EXTRA_CANDIDATES = 32


@dataclass(frozen=True)
class NeighbourIndex:
    """Sharded k-NN graph with one row per distinct vector.

    ``nodes`` has the columns ``shard``, ``node``, ``vector``, ``ids`` and ``neighbours``.
    """

    nodes: DataFrame
    n_shards: int
    dimension: int
    max_results: int


def build_index(
    vectors: DataFrame,
    max_results: int,
    shard_nodes: int = SHARD_NODES,
    degree: int = DEGREE,
) -> NeighbourIndex:
    """Index all valid rows for searches of up to ``max_results`` neighbours.

    Identical vectors share one node so that the search cannot get stuck among duplicates. Ties are
    broken by the smaller id, so each node only stores its ``max_results + 1`` smallest ids.
    """
    valid_vectors = _clean_vectors(vectors)
    dimension_counts = valid_vectors.groupBy(size("vector").alias("length")).count()
    dimension, n_rows = dimension_counts.orderBy(desc("count"), "length").first() or (
        1,
        1,
    )
    n_shards = math.ceil(
        n_rows / max(min(shard_nodes, SHARD_BYTES // (8 * dimension)), 1)
    )
    n_blocks = math.ceil(n_rows / n_shards / _ROWS_PER_BLOCK)

    with TempTableManager(vectors.sparkSession, "neighbours") as temp_tables:
        nodes = _initialize_nodes(
            valid_vectors.filter(size("vector") == dimension),
            n_shards,
            max_results,
            degree,
        )
        nodes = graph = temp_tables.table(nodes, "nodes")
        for _ in range(MAX_ROUNDS):
            prev_graph, graph = graph, temp_tables.table(
                _run_nn_descent_round(graph, nodes, n_blocks, degree), "graph"
            )
            if prev_graph is not nodes:
                temp_tables.drop(prev_graph)
            if (
                graph.agg(avg("changed")).first()[0] or 0
            ) <= CONVERGENCE_THRESHOLD * degree:
                break
        index_nodes = nodes.drop("neighbours").join(
            _add_reverse_neighbours(graph, 3 * degree), ["shard", "node"]
        )
        materialized = temp_tables.table(index_nodes, "index", keep=True)
    return NeighbourIndex(materialized, n_shards, dimension, max_results)


def search(
    index: NeighbourIndex,
    queries: DataFrame,
    k: int,
    beam: int = BEAM,
    target_recall: float = TARGET_RECALL,
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query, excluding its own id.

    The output columns are ``query_id``, ``rank``, ``vec_id``, ``score`` and ``recall``. Scores are
    double-precision cosine similarities, with ties broken by the smaller id. ``recall`` is measured
    against a brute-force search of all rows, for up to ``RECALL_SAMPLE_QUERIES`` queries. The beam
    width is doubled until recall reaches ``target_recall``.
    """
    if not 0 < k <= index.max_results or not 0 <= target_recall <= 1:
        raise ValueError(
            f"k must be 1 to {index.max_results}, and target_recall 0 to 1"
        )
    with TempTableManager(queries.sparkSession, "search") as temp_tables:
        valid_queries = _clean_vectors(queries).filter(
            size("vector") == index.dimension
        )
        valid_queries = temp_tables.table(
            valid_queries.withColumnRenamed("vec_id", "query_id"), "queries"
        )
        n_blocks = max(math.ceil(valid_queries.count() / _ROWS_PER_BLOCK), 1)
        recall_sample = valid_queries.orderBy(xxhash64("query_id")).limit(
            RECALL_SAMPLE_QUERIES
        )
        exact = temp_tables.table(
            _search_shards(index, recall_sample, 1, k, None), "exact"
        )
        while True:
            results = temp_tables.table(
                _search_shards(index, valid_queries, n_blocks, k, beam),
                "found",
                keep=True,
            )
            if (measured_recall := recall(results, exact)) >= target_recall:
                return results.withColumn("recall", lit(measured_recall))
            beam *= 2


def recall(approximate: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of exact neighbours retrieved, counting equally close results as hits."""
    ground_truth = exact.groupBy("query_id").agg(
        F.min("score").alias("least"), F.count("*").alias("n")
    )
    per_query = (
        ground_truth.join(approximate, "query_id", "left")
        .groupBy("query_id", "n")
        .agg(count_if(col("score") >= col("least") - 1e-12).alias("hits"))
    )
    return per_query.agg(coalesce(F.sum("hits") / F.sum("n"), lit(1.0))).first()[0]


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    vector = col("embedding").cast("array<double>")
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return (
        vectors.filter(
            col("vec_id").isNotNull() & is_finite & exists(vector, lambda x: x != 0)
        )
        .groupBy(col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min(vector).alias("vector"))
    )


def _initialize_nodes(
    vectors: DataFrame, n_shards: int, max_results: int, degree: int
) -> DataFrame:
    """Deduplicate and shard the vectors, then assign shuffled node ids and random neighbours."""
    shard_window = Window.partitionBy("shard")
    duplicate_window = Window.partitionBy("vector").orderBy("vec_id")
    random_neighbours = transform(
        sequence(lit(1), lit(degree)),
        lambda i: pmod(xxhash64("node", i), col("size")).cast("int"),
    )
    return (
        vectors.withColumn("copy", row_number().over(duplicate_window))
        .filter(col("copy") <= max_results + 1)
        .groupBy("vector")
        .agg(sort_array(collect_list("vec_id")).alias("ids"))
        .withColumn("shard", pmod(xxhash64("vector"), lit(n_shards)).cast("int"))
        .withColumn(
            "node", row_number().over(shard_window.orderBy(xxhash64("ids"), "ids")) - 1
        )
        .withColumn("size", F.count("*").over(shard_window))
        .select("shard", "node", "vector", "ids", random_neighbours.alias("neighbours"))
    )


def _add_reverse_neighbours(graph: DataFrame, max_degree: int) -> DataFrame:
    """Append each node's reverse neighbours in rank order, capping the list at ``max_degree``."""
    edges = graph.select(
        "shard", "node", posexplode("neighbours").alias("rank", "target")
    )
    reverse_neighbours = edges.groupBy("shard", col("target").alias("node")).agg(
        sort_array(collect_list(struct("rank", "node")))["node"].alias("admirers")
    )
    all_neighbours = array_union("neighbours", coalesce("admirers", array()))
    return graph.join(reverse_neighbours, ["shard", "node"], "left").select(
        "shard", "node", F.slice(all_neighbours, 1, max_degree).alias("neighbours")
    )


def _run_nn_descent_round(
    graph: DataFrame, nodes: DataFrame, n_blocks: int, degree: int
) -> DataFrame:
    """Select each node's nearest neighbours within two hops, and count how many are new."""

    def update_neighbours(two_hop_paths: pa.Table, shard: pa.Table) -> pa.Table:
        vectors = normalize_rows(_to_vector_matrix(shard.sort_by("node"))).astype(
            np.float32
        )
        two_hop_paths = two_hop_paths.sort_by("node")
        sources = two_hop_paths["node"].to_numpy()
        first_hop = two_hop_paths["via"].to_numpy()
        second_hop_lists = two_hop_paths["onward"].combine_chunks()
        second_hop = second_hop_lists.values.to_numpy()
        offsets = second_hop_lists.offsets.to_numpy()
        bounds = np.flatnonzero(np.diff(sources, prepend=-1, append=-1))
        nearest = []
        n_changed = []
        for start, end in pairwise(bounds):
            node = sources[start]
            neighbours = first_hop[start:end]
            candidates = sorted_distinct(
                np.append(neighbours, second_hop[offsets[start] : offsets[end]])
            )
            candidates = candidates[candidates != node]
            nearest.append(
                candidates[
                    np.argsort(vectors.take(candidates, 0) @ -vectors[node])[:degree]
                ]
            )
            n_changed.append(
                len(set(nearest[-1].tolist()).difference(neighbours.tolist()))
            )
        adjacency = list_array(
            np.concatenate([first_hop[:0], *nearest]),
            lengths_to_offsets(list(map(len, nearest))),
        )
        result = (
            two_hop_paths.select(["shard", "node"])
            .take(bounds[:-1])
            .append_column("neighbours", adjacency)
        )
        return result.append_column("changed", pa.array(n_changed, pa.int32()))

    expanded_graph = _add_reverse_neighbours(graph, 2 * degree)
    two_hop_paths = (
        expanded_graph.select("shard", "node", explode("neighbours").alias("via"))
        .join(expanded_graph.toDF("shard", "via", "onward"), ["shard", "via"])
        .withColumn("block", col("node") % n_blocks)
    )
    vectors = nodes.select(
        "shard", "node", "vector", _explode_range(n_blocks).alias("block")
    )
    schema = "shard int, node int, neighbours array<int>, changed int"
    return _cogroup_by_block(two_hop_paths, vectors).applyInArrow(
        update_neighbours, schema
    )


def _search_shards(
    index: NeighbourIndex, queries: DataFrame, n_blocks: int, k: int, beam: int | None
) -> DataFrame:
    """Search every shard for each block of queries, using brute force if ``beam`` is None."""
    n_candidates = k + 1 + _EXTRA_CANDIDATES

    def search_shard(block: pa.Table, shard: pa.Table) -> pa.Table:
        results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if block.num_rows and shard.num_rows:
            shard = shard.sort_by("node")
            vectors = normalize_rows(_to_vector_matrix(shard))
            ids = shard["ids"].combine_chunks()
            graph = _pad_adjacency_lists(shard["neighbours"].combine_chunks())
            for start in range(0, block.num_rows, _QUERY_BATCH_SIZE):
                query_batch = block.slice(start, _QUERY_BATCH_SIZE)
                query_vectors = normalize_rows(_to_vector_matrix(query_batch))
                if beam is None:
                    nodes = exhaustive_search(vectors, query_vectors, n_candidates)
                else:
                    nodes = greedy_search(
                        vectors, graph, query_vectors, max(beam, k + 1)
                    )[:, :n_candidates]
                scores = (vectors[nodes] * query_vectors[:, None]).sum(axis=2)
                query_ids = query_batch["query_id"].to_numpy()
                results.append(
                    _select_top_k(query_ids, ids.take(nodes.ravel()), scores, k)
                )
        return pa.table(
            list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
        )

    block = pmod(xxhash64("query_id"), lit(n_blocks)).cast("int").alias("block")
    shard_queries = queries.select(
        "query_id", "vector", block, _explode_range(index.n_shards).alias("shard")
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    return (
        _cogroup_by_block(
            shard_queries, index.nodes.withColumn("block", _explode_range(n_blocks))
        )
        .applyInArrow(search_shard, "query_id bigint, vec_id bigint, score double")
        .select(
            "query_id", row_number().over(rank_window).alias("rank"), "vec_id", "score"
        )
        .filter(col("rank") <= k)
    )


def _select_top_k(
    query_ids: np.ndarray, ids: pa.ListArray, scores: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select each query's top ``k`` vector ids from its candidate nodes, excluding its own id."""
    node_idx = ids.value_parent_indices().to_numpy()
    query_id = query_ids[node_idx // scores.shape[1]]
    vec_id = ids.values.to_numpy()
    score = scores.take(node_idx)
    order = np.lexsort((vec_id, -score, query_id))
    order = order[query_id[order] != vec_id[order]]
    order = order[
        segment_positions(np.unique(query_id[order], return_counts=True)[1]) < k
    ]
    return query_id[order], vec_id[order], score[order]


def _pad_adjacency_lists(neighbours: pa.ListArray) -> np.ndarray:
    """Convert adjacency lists to a matrix, padding each row with its own node id."""
    degrees = np.diff(neighbours.offsets.to_numpy())
    graph = np.repeat(
        np.arange(len(degrees), dtype=np.int32)[:, None], max(degrees.max(), 1), axis=1
    )
    graph[np.repeat(np.arange(len(degrees)), degrees), segment_positions(degrees)] = (
        neighbours.flatten()
    )
    return graph


def _to_vector_matrix(table: pa.Table) -> np.ndarray:
    return to_matrix(table["vector"].combine_chunks())


def _explode_range(count: int) -> Column:
    return explode(sequence(lit(0), lit(count - 1)))


def _cogroup_by_block(blocks: DataFrame, shards: DataFrame):
    """Cogroup each block of rows with its replica of the shard."""
    shards = shards.select(*(col(name).alias(name) for name in shards.columns))
    return blocks.groupBy("shard", "block").cogroup(shards.groupBy("shard", "block"))
