"""Toxicity scoring using gradient-boosted trees over dense features, with isotonic calibration.

Features are based on a lexicon that combines a short seed list of insults with words and stems
learned from labelled documents. To avoid target leakage, each training row is featurized with a
lexicon learned from the other folds. Scoring reads only the text and requires no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    least,
    lit,
    pmod,
    xxhash64,
)

from starsift.llm.calibrated_trees import CalibratedTrees
from starsift.llm.documents import (
    bounded_sample,
    doc_id,
    map_slices,
    select_and_rebalance,
    text_score,
    sanitized_text,
)
from starsift.llm.texts import Words
from starsift.llm.toxic_features import (
    EVIDENCE_TIERS,
    FEATURE_NAMES,
    Lexicon,
    NormalizedWords,
)
from starsift.plans.matrices import from_matrix
from starsift.plans.sizing import collect_bounded
from starsift.plans.workspace import TempTableManager

MAX_TRAINING_ROWS = 20_000
MAX_TERMS = 50_000
FOLDS = 5
THRESHOLD = 0.7

# For a term that indicates toxicity, the assumed fraction of its occurrences in toxic texts.
_MARKER_PRECISION = 0.7
_MAX_OCCURRENCES_PER_TEXT = 5
_ROWS_PER_TASK = 2_000


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon for feature extraction and the calibrated trees trained on its features."""

    lexicon: Lexicon
    trees: CalibratedTrees

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        return self.trees.probabilities(self.lexicon.features(texts))


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_training_rows: int = MAX_TRAINING_ROWS
) -> ToxicityModel:
    """Fit a model on at most ``max_training_rows`` documents, sampled by a hash of their ids.

    ``labels`` must have ``doc_id`` and ``toxic`` columns. Labels other than 0 and 1 are ignored,
    and conflicting labels resolve to 1. Exact duplicates and most near-duplicates are counted once.
    If there are no labels, the model scores every text as 0.
    """
    with TempTableManager(docs.sparkSession, "toxicity") as temp_tables:
        sample = temp_tables.table(
            _sample_training_rows(docs, labels, max_training_rows), "sample"
        )
        n_rows, n_toxic = sample.agg(count("*"), count_if(col("toxic") == 1)).first()
        sample = sample.repartition(1 + n_rows // _ROWS_PER_TASK)
        terms, evidence = _compute_term_evidence(sample, (n_toxic + 0.5) / (n_rows + 1))
        total_evidence = evidence.sum(axis=1)
        out_of_fold_lexicons = [
            Lexicon(terms, total_evidence - fold_evidence)
            for fold_evidence in evidence.T
        ]
        rows = _collect_out_of_fold_features(sample, out_of_fold_lexicons, n_rows)

    features = np.array(rows["features"].to_pylist()).reshape(-1, len(FEATURE_NAMES))
    trees = CalibratedTrees.fit(
        features, rows["toxic"].to_numpy(), rows["fold"].to_numpy(), FOLDS
    )
    return ToxicityModel(Lexicon(terms, total_evidence), trees)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``score`` and ``predicted`` (1 if ``score >= threshold``) for each row.

    Null text is treated as empty, and duplicate rows get the same score.
    """
    scored = select_and_rebalance(docs, doc_id(), "text").select(
        "doc_id", text_score(model.scores).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def _sample_training_rows(
    docs: DataFrame, labels: DataFrame, max_rows: int
) -> DataFrame:
    """Sample labelled texts, deduplicate them by label and ``family``, and assign folds.

    ``family`` is the text's minimum shingle hash (MinHash), which near-duplicates usually share.
    """

    def add_minhash(batch: pa.RecordBatch) -> dict:
        minhashes = [
            shingles[:1].sum()
            for shingles in Words.lowered(batch["text"]).shingle_sets(3)
        ]
        return {"family": minhashes, "toxic": batch["toxic"], "text": batch["text"]}

    valid_labels = (
        labels.select(doc_id(), col("toxic").cast("int"))
        .dropna()
        .filter("toxic IN (0, 1)")
    )
    resolved_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sampled_labels = bounded_sample(resolved_labels, "doc_id", max_rows)
    texts = (
        docs.select(doc_id(), "text")
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.min(sanitized_text()).alias("text"))
    )
    return (
        map_slices(texts, add_minhash, "family bigint, toxic int, text string")
        .groupBy("family", "toxic")
        .agg(F.min("text").alias("text"))
        .withColumn("fold", pmod(xxhash64("family"), lit(FOLDS)))
    )


def _compute_term_evidence(
    sample: DataFrame, toxic_prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most predictive terms and each fold's contribution to their evidence.

    Evidence is the log-likelihood ratio of a term indicating toxicity versus occurring at random.
    """
    precision = max(_MARKER_PRECISION, (1 + toxic_prior) / 2)
    log_ratios = np.log([(1 - precision) / (1 - toxic_prior), precision / toxic_prior])
    # Round to multiples of 1/64 so floating-point sums are exact regardless of aggregation order.
    log_ratios = np.round(log_ratios * 64) / 64
    fold_cols = [f"fold_{fold}" for fold in range(FOLDS)]

    def compute_batch_evidence(batch: pa.RecordBatch) -> dict:
        normalized = NormalizedWords.of(batch["text"])
        is_first_occurrence = ~normalized.words.seen_before(normalized.hashes)
        terms = np.array(normalized.terms())[:, is_first_occurrence]
        text_indices = np.broadcast_to(
            normalized.words.owners[is_first_occurrence], terms.shape
        )[terms != 0]
        encoded = pa.array(terms[terms != 0].view(np.int64)).dictionary_encode()
        pair_keys = (
            encoded.indices.to_numpy().astype(np.int64) * len(batch) + text_indices
        )
        pair_keys, counts = np.unique(pair_keys, return_counts=True)
        pair_terms, pair_texts = np.divmod(pair_keys, len(batch))
        weights = (
            np.minimum(counts, _MAX_OCCURRENCES_PER_TEXT)
            * log_ratios[batch["toxic"].to_numpy()[pair_texts]]
        )
        bins = (
            batch["fold"].to_numpy()[pair_texts] * len(encoded.dictionary) + pair_terms
        )
        sums = np.bincount(bins, weights, FOLDS * len(encoded.dictionary))
        return {
            "term": encoded.dictionary,
            **dict(zip(fold_cols, np.split(sums, FOLDS))),
        }

    schema = ", ".join(["term bigint", *(f"{fold} double" for fold in fold_cols)])
    max_evidence = sum(map(col, fold_cols)) - least(*fold_cols, lit(0.0))
    top_terms = (
        map_slices(sample, compute_batch_evidence, schema)
        .groupBy("term")
        .agg(*(F.sum(fold).alias(fold) for fold in fold_cols))
        .filter(max_evidence >= EVIDENCE_TIERS[0])
        .orderBy(max_evidence.desc(), "term")
        .limit(MAX_TERMS)
        .toArrow()
    )
    evidence = np.column_stack([top_terms[fold].to_numpy() for fold in fold_cols])
    return top_terms["term"].to_numpy().view(np.uint64), evidence


def _collect_out_of_fold_features(
    sample: DataFrame, lexicons: list[Lexicon], n_rows: int
) -> pa.Table:
    """Collect each training row's features, computed with the lexicon that excludes its fold."""

    def featurize(batch: pa.RecordBatch) -> dict:
        features = np.zeros((len(batch), len(FEATURE_NAMES)))
        for fold, lexicon in enumerate(lexicons):
            row_indices = np.flatnonzero(batch["fold"].to_numpy() == fold)
            features[row_indices] = lexicon.features(batch["text"].take(row_indices))
        passthrough_cols = {name: batch[name] for name in ("family", "toxic", "fold")}
        return passthrough_cols | {"features": from_matrix(features)}

    schema = "family bigint, toxic int, fold bigint, features array<double>"
    rows = collect_bounded(
        map_slices(sample, featurize, schema), n_rows, "training rows"
    )
    return rows.sort_by([("family", "ascending"), ("toxic", "ascending")])
