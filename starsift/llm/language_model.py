"""Score documents with a neural language model trained on the corpus itself.

Text is tokenized on ASCII whitespace with A-Z lowercased, and an end token is appended to each
document. Exact word counts give the smoothed unigram probability
``(count + 0.5) / (tokens + 0.5 * (distinct + 1))``, which the log-bilinear model scales according
to the context. Frequent words have their own embeddings, and the rest share one embedding per
suffix bucket. Probabilities sum to one over all known words plus one unknown word per bucket.

Tasks keep counts for a bounded number of frequent words in memory and look up the rest with a
join. Training runs for one epoch over shards whose weights are averaged after each of a few rounds.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from starsift.llm.documents import doc_id, map_slices, select_and_rebalance, text_bytes
from starsift.llm.log_bilinear import CONTEXT, LogBilinear, Scorer
from starsift.llm.texts import (
    ODD_MULTIPLIER,
    Words,
    binary_array,
    flatten_bytes,
    is_whitespace,
    list_array,
    lengths_to_offsets,
    segment_sums,
)
from starsift.plans.joins import lookup_join
from starsift.plans.sizing import collect_bounded
from starsift.plans.workspace import TempTableManager

SMOOTHING = 0.5
ENDING_BITS = 8
CONTEXT_WORDS = 768
EMBEDDED_WORDS = 4096
MAX_VOCABULARY_WORDS = 1 << 17
MAX_VOCABULARY_WORD_BYTES = 64
TRAINING_ROUNDS = 3
TOKENS_PER_SHARD = 1_500_000

_ENDING_BUCKETS = 1 << ENDING_BITS
# Class IDs cover the suffix buckets, then the embedded words, starting with the end token.
_END_TOKEN_CLASS = _ENDING_BUCKETS
_FAN_IN = 8
_LEVELS_PER_DOUBLING = 8
_WORD_SLICE_BYTES = 3 << 20
_CLASS_SLICE_BYTES = 1 << 17
_SHARD_SCHEMA = "shard bigint, tokens bigint, state binary"


def score_language(
    docs: DataFrame,
    held_out: Column,
    seed: int = 0,
    held_words: int = MAX_VOCABULARY_WORDS,
    tokens_per_shard: int = TOKENS_PER_SHARD,
) -> DataFrame:
    """Train on the rows where ``held_out`` is false or null, then score all rows.

    Returns, per row, ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, and the text's log10 probability under the unigram model (``base_score``) and
    the full model (``score``). Null or blank text is a single end token. Duplicate rows get the
    same score and all contribute to word counts, but are deduplicated for training. Base scores
    are 0 if there are no training rows. The model is deterministic for a given seed, regardless of
    core count or file layout.
    """
    texts = select_and_rebalance(
        docs, doc_id(), held_out.eqNullSafe(True).alias("held_out"), text_bytes()
    )
    with TempTableManager(docs.sparkSession, "language") as temp_tables:
        counts = temp_tables.table(
            word_counts(texts.filter(~col("held_out"))), "counts"
        )
        vocabulary = Vocabulary.of(counts, held_words)
        encoded = temp_tables.table(vocabulary.encoded(texts), "tokens")
        model = _train_model(encoded, vocabulary, seed, tokens_per_shard)
        scored = _score_documents(
            encoded, counts, vocabulary, model.scorer(vocabulary.frequencies)
        )
        return temp_tables.table(scored, "scores", keep=True)


def word_counts(texts: DataFrame) -> DataFrame:
    """Return ``word``, ``ending`` and ``count`` per distinct token. The end token is ``b""``."""

    def count_words(batch: pa.RecordBatch) -> dict:
        words, word_ids, _ = _tokenize(batch["text"])
        return {
            "word": words,
            "ending": _hash_endings(words),
            "count": np.bincount(word_ids),
        }

    schema = "word binary, ending int, count bigint"
    partial_counts = map_slices(
        texts.select("text"), count_words, schema, max_bytes=_WORD_SLICE_BYTES
    )
    return partial_counts.groupBy("word", "ending").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class Vocabulary:
    """The most frequent words, end token first, and the unigram probability of each class."""

    words: pa.Array
    counts: np.ndarray
    n_tokens: int
    frequencies: np.ndarray
    log10_total: float

    @classmethod
    def of(cls, counts: DataFrame, held_words: int) -> Vocabulary:
        """Collect up to ``held_words`` words of bounded length, plus totals over all words."""
        is_short = length("word") <= MAX_VOCABULARY_WORD_BYTES
        level = when(is_short, floor(_LEVELS_PER_DOUBLING * log2("count"))).otherwise(
            -1
        )
        histogram = counts.groupBy(level.alias("level"), "ending").agg(
            F.sum("count"), count("*")
        )
        histogram = collect_bounded(
            histogram,
            64 * _LEVELS_PER_DOUBLING * _ENDING_BUCKETS,
            "levels of frequency",
        )
        levels, endings, n_tokens, n_distinct = (
            c.to_numpy()[::-1] for c in histogram.sort_by("level")
        )
        # Sort only the frequency levels needed to fill the vocabulary.
        min_level = levels[np.cumsum(n_distinct) >= held_words].max(initial=0)
        top_words = (
            counts.filter((level >= int(min_level)) | (length("word") == 0))
            .orderBy(length("word") > 0, desc("count"), "word")
            .limit(held_words)
            .toArrow()
        )
        if not top_words.num_rows:
            top_words = pa.table({"word": [b""], "count": [0]})
        words = top_words["word"].combine_chunks().cast(pa.binary())
        top_counts = top_words["count"].to_numpy()

        embedded_counts = np.where(top_counts > 0, top_counts + SMOOTHING, 0)[
            :EMBEDDED_WORDS
        ]
        bucket_counts = SMOOTHING + np.bincount(
            endings, n_tokens + SMOOTHING * n_distinct, _ENDING_BUCKETS
        )
        bucket_counts -= np.bincount(
            _hash_endings(words[:EMBEDDED_WORDS]), embedded_counts, _ENDING_BUCKETS
        )
        total = n_tokens.sum() + SMOOTHING * (n_distinct.sum() + 1)
        frequencies = (
            np.concatenate([bucket_counts, np.maximum(embedded_counts, SMOOTHING)])
            / total
        )
        return cls(
            words, top_counts, int(n_tokens.sum()), frequencies, math.log10(total)
        )

    @property
    def context_ids(self) -> np.ndarray:
        """The context ID of each class. Words beyond ``CONTEXT_WORDS`` use their suffix bucket."""
        ids = np.arange(len(self.frequencies), dtype=np.uint16)
        ids[_ENDING_BUCKETS + CONTEXT_WORDS :] = _hash_endings(
            self.words[CONTEXT_WORDS:EMBEDDED_WORDS]
        )
        return ids

    def encoded(self, texts: DataFrame) -> DataFrame:
        """Encode each row's tokens as class IDs in ``classes``.

        Also returns sums over in-vocabulary words, and out-of-vocabulary words in ``other_words``.
        """

        def encode_batch(batch: pa.RecordBatch) -> dict:
            words, word_ids, doc_offsets = _tokenize(batch["text"])
            vocab_to_batch = (
                pc.index_in(self.words, value_set=words).fill_null(-1).to_numpy()
            )
            ranks = np.full(len(words), len(self.words))
            ranks[vocab_to_batch[vocab_to_batch >= 0]] = np.flatnonzero(
                vocab_to_batch >= 0
            )
            in_vocab = ranks < len(self.words)
            counts = np.append(self.counts, 0)[ranks]
            is_embedded = in_vocab & (ranks < EMBEDDED_WORDS)
            classes = np.where(
                is_embedded, _ENDING_BUCKETS + ranks, _hash_endings(words)
            )
            oov_positions = np.flatnonzero(~in_vocab[word_ids])
            return {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "classes": binary_array(
                    classes.astype(np.uint16)[word_ids], doc_offsets
                ),
                "n_known": segment_sums((counts > 0)[word_ids], doc_offsets),
                "log_counts": segment_sums(
                    (np.log10(counts + SMOOTHING) * in_vocab)[word_ids], doc_offsets
                ),
                "other_words": list_array(
                    words.take(word_ids[oov_positions]),
                    oov_positions.searchsorted(doc_offsets),
                ),
            }

        schema = (
            "doc_id bigint, held_out boolean, classes binary, n_known bigint, log_counts double, "
            "other_words array<binary>"
        )
        encoded = map_slices(texts, encode_batch, schema, max_bytes=_WORD_SLICE_BYTES)
        return encoded.withColumn("row_no", monotonically_increasing_id())


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the dictionary of distinct tokens, each token's index in it, and document offsets."""
    words = Words.lowered(texts)
    lengths = np.insert(words.lengths, words.bounds[1:], 0)
    encoded = binary_array(
        words.data[~is_whitespace(words.data)], lengths_to_offsets(lengths)
    ).dictionary_encode()
    word_ids = encoded.indices.to_numpy().astype(np.int64)
    return encoded.dictionary, word_ids, words.bounds + np.arange(len(words.bounds))


def _hash_endings(words: pa.Array) -> np.ndarray:
    """Hash the last two bytes of each word into a suffix bucket."""
    data, offsets = flatten_bytes(words)
    data, ends, lengths = (
        np.append(data, np.zeros(2, np.uint8)),
        offsets[1:],
        np.diff(offsets),
    )
    last, second_last = (
        (data[ends - n] * (lengths >= n)).astype(np.uint64) for n in (1, 2)
    )
    return ((second_last << 8 | last) * ODD_MULTIPLIER >> 64 - ENDING_BITS).astype(
        np.int32
    )


def _build_examples(
    classes: pa.Array, context_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return contexts, tokens and document offsets. Contexts are left-padded with end tokens."""
    data, byte_offsets = flatten_bytes(classes)
    tokens = data.view(np.uint16)
    doc_offsets = byte_offsets // 2
    contexts = [context_ids[tokens]]
    for _ in range(CONTEXT):
        contexts.append(np.roll(contexts[-1], 1))
        contexts[-1][doc_offsets[:-1]] = _END_TOKEN_CLASS
    return np.array(contexts[1:]), tokens, doc_offsets


def _train_model(
    encoded: DataFrame, vocabulary: Vocabulary, seed: int, tokens_per_shard: int
) -> LogBilinear:
    context_ids = vocabulary.context_ids
    model = LogBilinear.untrained(int(context_ids.max()) + 1, len(context_ids), seed)
    n_shards = max(
        math.ceil(vocabulary.n_tokens / TRAINING_ROUNDS / tokens_per_shard), 1
    )
    shard_id = pmod(
        xxhash64("doc_id", "classes", lit(seed)), lit(TRAINING_ROUNDS * n_shards)
    )
    train_docs = encoded.filter(~col("held_out")).select(
        "doc_id", "classes", shard_id.alias("shard")
    )
    for round_no in range(TRAINING_ROUNDS):
        round_docs = train_docs.filter(
            floor(col("shard") / n_shards) == round_no
        ).distinct()
        model = _train_round(model, round_docs, n_shards, context_ids, seed)
    return model


def _train_round(
    model: LogBilinear,
    docs: DataFrame,
    n_shards: int,
    context_ids: np.ndarray,
    seed: int,
) -> LogBilinear:
    """Train a copy of the model on each shard and average the copies by tree aggregation."""

    def train_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("doc_id", "ascending"), ("classes", "ascending")])
        shard_id = shard["shard"][0].as_py()
        contexts, tokens, _ = _build_examples(
            shard["classes"].combine_chunks(), context_ids
        )
        state = model.trained(
            contexts, tokens, np.random.default_rng([seed, shard_id])
        ).state
        return pa.table(
            {"shard": [shard_id], "tokens": [len(tokens)], "state": [state.tobytes()]}
        )

    copies = (
        docs.withColumn("task", (col("shard") % n_shards).cast("int"))
        .repartitionById(n_shards, "task")
        .groupBy("task")
        .applyInArrow(train_shard, _SHARD_SCHEMA)
    )
    while n_shards > _FAN_IN:
        n_shards = math.ceil(n_shards / _FAN_IN)
        copies = copies.groupBy(col("shard") % n_shards).applyInArrow(
            _average_models, _SHARD_SCHEMA
        )
    copies = copies.toArrow()
    if not copies.num_rows:
        return model
    state = np.frombuffer(_average_models(copies)["state"][0].as_py(), np.float32)
    return replace(model, state=state.reshape(model.state.shape))


def _average_models(copies: pa.Table) -> pa.Table:
    copies = copies.sort_by("shard")
    n_tokens = copies["tokens"].to_numpy()
    states = (np.frombuffer(state.as_buffer(), np.float32) for state in copies["state"])
    mean = sum(
        weight * state for weight, state in zip(n_tokens / n_tokens.sum(), states)
    )
    state = mean.astype(np.float32).tobytes()
    return pa.table(
        {"shard": copies["shard"][:1], "tokens": [n_tokens.sum()], "state": [state]}
    )


def _score_documents(
    encoded: DataFrame, counts: DataFrame, vocabulary: Vocabulary, scorer: Scorer
) -> DataFrame:
    context_ids = vocabulary.context_ids
    passthrough_cols = ["row_no", "doc_id", "held_out", "n_known", "log_counts"]

    def score_batch(batch: pa.RecordBatch) -> dict:
        contexts, tokens, doc_offsets = _build_examples(batch["classes"], context_ids)
        gain = segment_sums(scorer.log_gains(contexts, tokens), doc_offsets) / math.log(
            10
        )
        return {name: batch[name] for name in passthrough_cols} | {
            "n_tokens": np.diff(doc_offsets),
            "gain": gain,
        }

    schema = f"{encoded.select(passthrough_cols).schema.toDDL()}, n_tokens bigint, gain double"
    scored = map_slices(
        encoded.drop("other_words"), score_batch, schema, "classes", _CLASS_SLICE_BYTES
    )
    oov_words = encoded.select("row_no", explode("other_words").alias("word"))
    oov_stats = (
        lookup_join(oov_words, counts.select("word", "count"), ["word"])
        .groupBy("row_no")
        .agg(
            count("count").alias("other_known"),
            F.sum(log10(coalesce("count", lit(0)) + SMOOTHING)).alias(
                "other_log_counts"
            ),
        )
    )
    log_counts = col("log_counts") + coalesce("other_log_counts", lit(0.0))
    base_score = log_counts - col("n_tokens") * vocabulary.log10_total
    return scored.join(oov_stats, "row_no", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (col("n_known") + coalesce("other_known", lit(0))).alias("n_known"),
        lit(vocabulary.n_tokens).cast("long").alias("train_tokens"),
        base_score.alias("base_score"),
        (base_score + col("gain")).alias("score"),
    )
