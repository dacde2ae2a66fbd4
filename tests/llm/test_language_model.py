"""Test the language model's token counts, gradient, normalization and gain over the baseline."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from starsift.llm import queries
from starsift.llm.documents import text_bytes
from starsift.llm.language_model import (
    ENDING_BITS,
    Vocabulary,
    score_language,
    word_counts,
)
from starsift.llm.log_bilinear import NOISE_SAMPLES, LogBilinear
from tests.llm.corpora import (
    create_documents_df,
    sort_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, read_pandas


def expected_lm_scores(rows, is_held_out):
    tokenized_docs = [
        [*(text or "").encode().lower().split(), "end"] for _, text in rows
    ]
    training_docs = (
        tokens
        for (doc_id, _), tokens in zip(rows, tokenized_docs)
        if not is_held_out(doc_id)
    )
    counts = Counter(token for tokens in training_docs for token in tokens)
    n_tokens = counts.total()
    smoothed_total = n_tokens + 0.5 * (len(counts) + 1)
    for (doc_id, _), tokens in zip(rows, tokenized_docs):
        base_score = math.fsum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        yield doc_id, is_held_out(doc_id), len(tokens), sum(
            t in counts for t in tokens
        ), n_tokens, base_score


def assert_scores_match_reference(scores_df, rows, is_held_out):
    actual = sort_rows(scores_df.collect())
    expected = sort_rows(expected_lm_scores(rows, is_held_out))
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-9
    )
    assert scores_df.where(col("score").between(-1e9, 0)).count() == len(rows)


@pytest.fixture
def model():
    untrained = LogBilinear.untrained(4, 6, seed=0)
    return LogBilinear(
        4, 6, np.random.default_rng(0).normal(0, 0.3, untrained.state.shape)
    )


def test_gradient_matches_finite_differences_of_nce_loss(model):
    rng = np.random.default_rng(1)
    batch_size = NOISE_SAMPLES + 1
    contexts = rng.integers(4, size=(2, batch_size))
    tokens = rng.integers(6, size=batch_size)

    def compute_loss(weights):
        inputs, positions, outputs, biases = model.parts(weights)
        predicted = sum(
            inputs[ids] @ matrix for ids, matrix in zip(contexts, positions)
        )
        log_odds = (
            predicted @ outputs[tokens].T + biases[tokens] - math.log(NOISE_SAMPLES)
        )
        return np.logaddexp(0, log_odds).sum() - np.trace(log_odds)

    weights = model.state[0]
    numerical_gradient = [
        (compute_loss(weights + step) - compute_loss(weights)) / 1e-7
        for step in 1e-7 * np.eye(len(weights))
    ]
    np.testing.assert_allclose(
        model.gradient(contexts, tokens), numerical_gradient, atol=1e-5
    )


def test_probabilities_sum_to_one_in_every_context(model):
    frequencies = np.array([0.4, 0.3, 0.1, 0.1, 0.07, 0.05])
    *contexts, tokens = np.indices((4, 4, 6)).reshape(3, -1)
    gains = model.scorer(frequencies).log_gains(np.array(contexts), tokens)
    np.testing.assert_allclose(np.exp(gains).reshape(16, 6) @ frequencies, 1, rtol=1e-6)


def test_class_frequencies_sum_to_total_base_probability(spark):
    texts_df = create_documents_df(spark, [(1, generate_text(1, 3000))]).select(
        text_bytes()
    )
    vocabulary = Vocabulary.of(word_counts(texts_df), held_words=50)
    extra_oov_mass = 0.5 * (2**ENDING_BITS - 1) / 10**vocabulary.log10_total
    assert vocabulary.frequencies.sum() == pytest.approx(1 + extra_oov_mass)


def test_edge_case_scores_are_partition_invariant_with_vocabulary_join(spark, request):
    rows = [
        *make_edge_case_rows(),
        *((n, generate_text(n, 50) + f" unseen{n}") for n in range(20)),
    ]

    def score_documents(docs_df):
        return score_language(
            docs_df, col("doc_id") % 2 == 0, held_words=300, tokens_per_shard=1500
        )

    scores_df = score_documents(create_documents_df(spark, rows))
    assert_scores_match_reference(
        scores_df, rows, lambda doc_id: doc_id is not None and doc_id % 2 == 0
    )
    request.getfixturevalue("as_if_large")
    repartitioned_scores_df = score_documents(
        create_documents_df(spark, rows[::-1]).repartition(5)
    )
    assert_same_rows(repartitioned_scores_df, scores_df)


def test_scores_all_documents_with_empty_training_set(spark):
    rows = [(1, "some words"), (2, None)]
    assert_scores_match_reference(
        score_language(create_documents_df(spark, rows), lit(True)),
        rows,
        lambda _: True,
    )


def test_query_beats_unigram_baseline_on_held_out_documents(spark, medium_data):
    rows = read_pandas(medium_data, "documents")[["doc_id", "text"]].to_numpy().tolist()
    scores_df = queries.language_scores(spark, medium_data)
    assert_scores_match_reference(
        scores_df, rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 5 == 1
    )
    held_out_totals = scores_df.where("held_out").toPandas().sum()
    assert (
        held_out_totals.score - held_out_totals.base_score
    ) / held_out_totals.n_tokens > 0.25
