"""Test toxicity features, trees, calibration and held-out accuracy. All insults are synthetic."""

import numpy as np
import pyarrow as pa
import pytest

from starsift.llm import queries
from starsift.llm.calibrated_trees import BoostedTrees, IsotonicCalibrator
from starsift.llm.toxic_features import FEATURE_NAMES, Lexicon
from starsift.llm.toxicity import fit_toxicity_model, score_toxicity
from tests.llm.corpora import (
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import f1_score, pairwise_auc, read_pandas

LABEL_SCHEMA = "doc_id bigint, toxic int"


def test_features_detect_obfuscation_and_second_person_targeting():
    texts = pa.array(["YOU “1d!ot”, such $cum?!", "", "you", "Trash day"])
    features = Lexicon(np.zeros(0, np.uint64), np.zeros(0)).features(texts)
    toxic, empty, _, benign = (dict(zip(FEATURE_NAMES, row)) for row in features)
    assert (
        toxic["seed_density"] == toxic["obfuscation_rate"] == 0.5
        and toxic["obfuscated_hits"] == 2
    )
    assert (toxic["second_person_density"], toxic["addressed_hits"]) == (0.25, 2)
    assert toxic["second_person_proximity"] == (1 / 2 + 1 / 4) / 2
    assert (toxic["capital_rate"], toxic["exclamation_rate"]) == (3 / 28, 3 / 28)
    assert not any(empty.values()) and (
        benign["seed_density"],
        benign["addressed_hits"],
    ) == (0.5, 0)


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((4000, 3))
    labels = ((features[:, 0] > 0.3) != (features[:, 1] > 0.6)).astype(int)
    margins = BoostedTrees.fit(features[:3000], labels[:3000]).margins(features[3000:])
    assert ((margins > 0) == labels[3000:]).mean() > 0.97


def test_isotonic_calibration_pools_adjacent_violators_and_ties():
    margins = np.array([1.0, 2, 3, 4, 5, 5, 6])
    labels = np.array([0, 1, 0, 0, 1, 0, 1])
    probabilities = IsotonicCalibrator.fit(margins, labels)(
        np.array([-9, 2, 4, 5, 5.5, 9])
    )
    np.testing.assert_allclose(probabilities, [0, 1 / 3, 1 / 3, 0.5, 0.75, 1])


@pytest.mark.usefixtures("as_if_large")
def test_flags_unseen_variants_of_learned_stem_but_not_edge_case_rows(spark):
    def make_training_text(n):
        insult = f" Zorbag{'xyz'[n % 3]} zorbag{'q' * (n % 7)}."
        return generate_text(n, 60) + (insult if n % 4 == 0 else "")

    labels = [(n, int(n % 4 == 0)) for n in range(200)]
    labels += [
        (0, 0),
        (1, None),
        (2, 7),
        (None, 1),
        (999, 1),
        (-1, 0),
        (-3, 0),
        (-5, 0),
        (-7, 0),
    ]
    docs_df = create_documents_df(
        spark,
        [*make_edge_case_rows(), *((n, make_training_text(n)) for n in range(200))],
    )
    model = fit_toxicity_model(
        docs_df, spark.createDataFrame(labels, LABEL_SCHEMA), 180
    )
    rows = [
        *make_edge_case_rows(),
        (1, generate_text(-1, 60) + " Z0rbagest zorbagful."),
    ]
    actual = (
        score_toxicity(create_documents_df(spark, rows), model)
        .select("doc_id", "predicted")
        .collect()
    )
    assert sort_rows(actual) == sort_rows(
        (doc_id, int(doc_id == 1)) for doc_id, _ in rows
    )


@pytest.mark.parametrize(
    ("labels", "score"), [([], 0), ([(1, 0)], 0), ([(1, 1), (2, 1)], 1)]
)
def test_insufficient_labels_produce_constant_score(spark, labels, score):
    docs_df = create_documents_df(spark, [(1, generate_text(1, 30)), (2, None)])
    model = fit_toxicity_model(docs_df, spark.createDataFrame(labels, LABEL_SCHEMA))
    assert [row.score for row in score_toxicity(docs_df, model).collect()] == [
        score,
        score,
    ]


def test_toxicity_scores_query_is_accurate_and_calibrated_on_held_out_data(
    spark, large_data
):
    scores = queries.toxicity_scores(spark, large_data).toPandas()
    assert len(scores) == 10_000 and scores.score.between(0, 1).all()
    held_out = scores[scores.held_out].merge(read_pandas(large_data, "labels"))
    assert pairwise_auc(held_out.toxic, held_out.score) > 0.98
    assert f1_score(held_out.toxic, held_out.predicted) > 0.92
    assert held_out.score.mean() == pytest.approx(held_out.toxic.mean(), abs=0.01)
