"""Test nearest neighbour search against a brute-force reference. All vectors are synthetic."""

import math

import numpy as np
import pyarrow as pa
import pytest

from starsift.llm import queries
from starsift.llm.neighbours import build_index, search
from tests.support import read_pandas, collect_sorted_tuples

SCHEMA = "vec_id bigint, embedding array<double>"


def compute_cosine_similarities(vectors, query_ids):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scores = unit_vectors[query_ids] @ unit_vectors.T
    scores[np.arange(len(query_ids)), query_ids] = -np.inf
    return scores


def compute_exact_recall(results, vectors):
    results = results.toPandas().sort_values(["query_id", "rank"])
    scores = compute_cosine_similarities(vectors, results.query_id.unique())
    neighbour_scores = np.take_along_axis(
        scores, results.vec_id.to_numpy().reshape(-1, 5), axis=1
    )
    np.testing.assert_allclose(results.score, neighbour_scores.ravel(), rtol=1e-12)
    assert (np.diff(neighbour_scores) <= 1e-15).all()
    return (neighbour_scores >= np.sort(scores)[:, [-5]] - 1e-12).mean()


@pytest.fixture(scope="module")
def cloud(spark):
    """Return random vectors with a dense cluster and many duplicates, plus queries and an index."""
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(7000, 12))
    vectors[:500] = vectors[0] + 0.05 * vectors[:500]
    vectors[500:2500] = vectors[500]
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": range(7000), "embedding": list(vectors)})
    )
    return (
        vectors,
        vectors_df.where("vec_id % 20 = 0"),
        build_index(vectors_df, 5, shard_nodes=3500),
    )


def test_nn_descent_links_nodes_to_nearest_neighbours(cloud):
    nodes = cloud[2].nodes.where("shard = 0").toPandas().sort_values("node")
    nearest = compute_cosine_similarities(
        np.stack(nodes.vector), nodes.node.to_numpy()
    ).argmax(axis=1)
    assert (
        np.mean(
            [
                expected == neighbours[0]
                for expected, neighbours in zip(nearest, nodes.neighbours)
            ]
        )
        > 0.95
    )


def test_narrow_beam_achieves_high_recall(cloud):
    vectors, query_df, index = cloud
    assert (
        compute_exact_recall(
            search(index, query_df, 5, beam=24, target_recall=0), vectors
        )
        >= 0.9
    )


def test_beam_widens_until_target_recall_is_reached(cloud):
    vectors, query_df, index = cloud
    result_df = search(
        index, query_df.where("vec_id >= 3000"), 5, beam=6, target_recall=1
    )
    assert compute_exact_recall(result_df, vectors) == result_df.first().recall == 1


@pytest.mark.usefixtures("as_if_large")
def test_search_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    rows = [(0, [1.0, 0.0]), (0, [1.0, 0.0]), (3, [1e300, 0.0]), (2, [1e-300, 0.0])]
    rows += [
        (4, None),
        (5, []),
        (6, [0.0, -0.0]),
        (7, [1.0, None]),
        (8, [1.0, math.nan]),
    ]
    rows += [
        (9, [math.inf, 1.0]),
        (None, [1.0, 0.0]),
        (10, [1.0, 0.0, 0.0]),
        (1, [0.0, 2.0]),
    ]
    vectors_df = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "0 vector", "0 shard", "0 ids"
    )
    result_df = search(
        build_index(vectors_df, 5, shard_nodes=2),
        vectors_df.where("vec_id IN (0, 4, 6, 10)"),
        5,
    )
    assert collect_sorted_tuples(result_df.drop("recall")) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 1, 0.0),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert search(build_index(empty_df, 5), empty_df, 5).isEmpty()


def test_nearest_neighbours_query_achieves_high_recall(spark, small_data):
    vectors = np.stack(
        read_pandas(small_data, "embeddings").sort_values("vec_id").embedding
    )
    result_df = queries.nearest_neighbours(spark, small_data)
    assert result_df.count() == 5 * len(vectors[::50])
    assert compute_exact_recall(result_df, vectors.astype(np.float64)) >= 0.9
