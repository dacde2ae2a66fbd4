"""Test the label model on simulated votes and the quality classifier against unseen labels."""

import numpy as np
import pytest

from starsift.llm import queries
from starsift.llm.quality import fit_quality_model, score_quality
from starsift.llm.weak_labels import LabelModel
from tests.llm.corpora import (
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    words,
)
from tests.support import read_pandas


def generate_low_quality_text(seed):
    sampled_words = words(seed, 80)
    return [
        " ".join(f"{word}###" for word in sampled_words),
        " ".join(f"{word.upper()}!!" for word in sampled_words),
        " | ".join(sampled_words),
        f"{sampled_words[0]} " * 80,
    ][seed % 4]


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.85, 0.7, 0.6, 0.9])
    true_labels = rng.choice([-1, 1], (50_000, 1))
    votes = np.where(rng.random((50_000, 5)) < accuracies, true_labels, -true_labels)
    votes *= rng.random(votes.shape) < 0.7
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    np.testing.assert_allclose(model.accuracies, accuracies, atol=0.01)
    model_labels = np.sign(model.posteriors(votes) - 0.5)
    majority_labels = np.sign(votes.sum(axis=1))
    assert model_labels @ true_labels > majority_labels @ true_labels


@pytest.mark.usefixtures("as_if_large")
def test_rejects_low_quality_and_blank_text_but_keeps_edge_case_prose(spark):
    clean_rows = [
        row for row in make_edge_case_rows() if row[0] in (None, -3, -5, -7) and row[1]
    ]
    clean_rows += [(n, generate_text(n, 10 + n)) for n in range(100)]
    clean_rows += [
        (n, f"{generate_text(n, 4)} +1 (555) 555-0{n}") for n in range(140, 160)
    ]
    low_quality_rows = [
        (-1, None),
        (-2, ""),
        (None, " \n"),
        *((n, generate_low_quality_text(n)) for n in range(100, 140)),
    ]
    docs_df = create_documents_df(spark, clean_rows + low_quality_rows)
    scored_df = score_quality(docs_df, fit_quality_model(docs_df, max_training_rows=60))
    expected = [(doc_id, True) for doc_id, _ in clean_rows] + [
        (doc_id, False) for doc_id, _ in low_quality_rows
    ]
    assert sort_rows(scored_df.select("doc_id", "kept").collect()) == sort_rows(
        expected
    )


def test_keeps_all_documents_in_clean_corpus(spark):
    docs_df = create_documents_df(
        spark, [(n, generate_text(n, 5 + n)) for n in range(80)]
    )
    assert (
        score_quality(docs_df, fit_quality_model(docs_df)).where("kept").count() == 80
    )


def test_quality_scores_query_agrees_with_unseen_labels(spark, medium_data):
    scores = queries.quality_scores(spark, medium_data).toPandas()
    retention_rates = (
        scores.merge(read_pandas(medium_data, "labels")).groupby("quality").kept.mean()
    )
    assert (
        len(scores) == 1000
        and retention_rates[1] >= 0.99
        and retention_rates[0] <= 0.05
    )
