"""A weakly supervised document quality classifier that needs no labelled data.

Heuristic labelling functions vote on every document, and expectation-maximisation estimates their
accuracies from their agreement across the corpus (see ``weak_labels``). The posterior labels then
train a linear model on hashed features, which can also score texts where all the functions abstain.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from starsift.llm.documents import (
    KEY_TYPE,
    bounded_sample,
    doc_id,
    map_slices,
    row_key,
    select_and_rebalance,
    text_score,
    sanitized_text,
)
from starsift.llm.texts import ODD_MULTIPLIER, binary_array, flatten_bytes
from starsift.llm.weak_labels import (
    LABELLING_FUNCTIONS,
    LabelModel,
    WordFeatures,
    apply_labelling_functions,
)
from starsift.plans.matrices import from_matrix
from starsift.plans.sizing import collect_bounded, materialize_bounded
from starsift.plans.workspace import TempTableManager

BUCKET_BITS = 10
MAX_TRAINING_ROWS = 8_000
THRESHOLD = 0.5

_L2_PENALTY = 0.02
_NEWTON_STEPS = 12


@dataclass(frozen=True)
class QualityModel:
    """Estimated labelling function accuracies and classifier weights (bias term last)."""

    accuracies: dict[str, float]
    weights: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is high quality, or 0 if it has no words."""
        features = extract_hashed_features(texts)
        return _sigmoid(features @ self.weights[:-1] + self.weights[-1]) * features.any(
            axis=1
        )


def fit_quality_model(
    docs: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> QualityModel:
    """Fit the label model on all rows, then train the classifier on a bounded sample.

    The sample has at most ``max_training_rows`` rows, with up to half that many from each predicted
    class, selected by a hash of id and text. With no training rows, the model keeps every text.
    """

    def compute_votes(batch: pa.RecordBatch) -> dict:
        return {
            "key": batch["key"],
            "votes": from_matrix(apply_labelling_functions(batch["text"])),
        }

    def featurize(batch: pa.RecordBatch) -> dict:
        features = extract_hashed_features(batch["text"]).astype(np.float16)
        packed = binary_array(
            features.ravel(), np.arange(len(features) + 1) << BUCKET_BITS
        )
        return {
            "draw": batch["draw"],
            "log_odds": batch["log_odds"],
            "features": packed,
        }

    texts = select_and_rebalance(docs, row_key(), sanitized_text())
    with TempTableManager(docs.sparkSession, "quality") as temp_tables:
        votes = map_slices(
            texts, compute_votes, f"key {KEY_TYPE}, votes array<tinyint>"
        )
        votes = temp_tables.table(votes, "votes")
        vote_counts = collect_bounded(
            votes.groupBy("votes").count(),
            3 ** len(LABELLING_FUNCTIONS),
            "patterns of votes",
        )
        patterns = np.array(vote_counts["votes"].to_pylist(), np.int8).reshape(
            -1, len(LABELLING_FUNCTIONS)
        )
        label_model = LabelModel.fit(patterns, vote_counts["count"].to_numpy())
        sampled_labels = _sample_balanced_classes(
            votes, label_model, max_training_rows // 2
        )
        sampled_labels = materialize_bounded(
            sampled_labels, max_training_rows, "training rows"
        )

    schema = "draw bigint, log_odds double, features binary"
    training_rows = map_slices(
        texts.join(broadcast(sampled_labels), "key"), featurize, schema
    ).distinct()
    sample = collect_bounded(training_rows, max_training_rows, "training rows").sort_by(
        "draw"
    )
    features = flatten_bytes(sample["features"].combine_chunks())[0].view(np.float16)
    weights = _fit_scorer(
        features.reshape(-1, 1 << BUCKET_BITS), _sigmoid(sample["log_odds"].to_numpy())
    )
    return QualityModel(
        dict(zip(LABELLING_FUNCTIONS, label_model.accuracies.tolist())), weights
    )


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` and ``kept`` flag (``score >= threshold``).

    A null, empty or blank text scores 0. Duplicate rows get the same score.
    """
    scored = select_and_rebalance(docs, doc_id(), "text").select(
        "doc_id", text_score(model.scores).alias("score")
    )
    return scored.withColumn("kept", col("score") >= threshold)


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter to the rows that ``score_quality`` keeps, with all columns and without a shuffle."""
    return docs.filter(text_score(model.scores) >= threshold)


def extract_hashed_features(texts: pa.Array) -> np.ndarray:
    """Hash each text's word shapes, shape bigrams and short words into a feature vector.

    Values are the square roots of relative frequencies. A word shape encodes the word's character
    classes, its approximate length and whether it is part of a repetition.
    """
    word_features = WordFeatures.of(texts)
    words = word_features.words
    is_short = words.lengths <= 3
    flags = np.packbits(
        [
            is_short,
            words.lengths > 24,
            word_features.stutters,
            word_features.repeats_phrase,
        ],
        0,
    )
    shape_bytes = [
        word_features.classes,
        word_features.last_class,
        flags[0],
        np.ones_like(word_features.classes),
    ]
    shapes = np.column_stack(shape_bytes).view("<u4").ravel().astype(np.uint64)
    row_offsets = words.owners << BUCKET_BITS

    counts = np.zeros(len(texts) << BUCKET_BITS)
    for offsets, feature in (
        (row_offsets, shapes),
        (row_offsets, shapes + (words.previous(shapes) + 1) * ODD_MULTIPLIER),
        (row_offsets[is_short], word_features.hashes[is_short]),
    ):
        buckets = (feature * ODD_MULTIPLIER >> 64 - BUCKET_BITS).view(np.int64)
        counts += np.bincount(offsets + buckets, minlength=len(counts))
    counts = counts.reshape(len(texts), -1)
    return np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))


def _sample_balanced_classes(
    votes: DataFrame, label_model: LabelModel, max_per_class: int
) -> DataFrame:
    log_odds = sum(
        col("votes")[i] * weight
        for i, weight in enumerate(label_model.weights.tolist())
    )
    rows = votes.select(
        "key", xxhash64("key").alias("draw"), log_odds.alias("log_odds")
    )
    positives = rows.filter(col("log_odds") > 0)
    negatives = rows.filter(col("log_odds") < 0)
    return bounded_sample(positives, "key", max_per_class).union(
        bounded_sample(negatives, "key", max_per_class)
    )


def _fit_scorer(features: np.ndarray, posteriors: np.ndarray) -> np.ndarray:
    """Fit L2-regularized logistic regression on soft labels using Newton's method."""
    inputs = np.ones((len(features), features.shape[1] + 1), np.float32)
    inputs[:, :-1] = features
    weights = np.zeros(inputs.shape[1], np.float32)
    for _ in range(_NEWTON_STEPS):
        predicted = _sigmoid(inputs @ weights)
        gradient = (
            predicted - posteriors.astype(np.float32)
        ) @ inputs + _L2_PENALTY * weights
        scaled = inputs * np.sqrt(predicted * (1 - predicted))[:, None]
        step = np.linalg.solve(
            scaled.T @ scaled + _L2_PENALTY * np.eye(len(weights)), gradient
        )
        weights -= step
        if step @ gradient < 1e-2:
            break
    return weights.astype(np.float64)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2
