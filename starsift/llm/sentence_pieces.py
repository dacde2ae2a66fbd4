"""Shuffle-free SentencePiece encoding and decoding.

The ``sentencepiece`` library is used only to load the model and normalize characters. ``viterbi``
segments each distinct word once per task and produces the same token ids as the library.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from starsift.llm.documents import doc_id, select_and_rebalance, sanitized_text
from starsift.llm.piece_vocabulary import SPACE, PieceVocabulary, code_points
from starsift.llm.texts import (
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    slice_batches,
)
from starsift.llm.viterbi import Segmenter
from starsift.llm.word_cache import SLICE_BYTES, WordTokenCache

_DECODE_BATCH_ROWS = 512


def encode_documents(docs: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, ``ids`` and a ``round_trip`` flag.

    Null or empty text produces no ids, and duplicate rows get the same ids. Ties between equally
    likely segmentations are broken by the longest final piece. ``round_trip`` is true if the ids
    decode to the original text. It is false only where the model is lossy: on unknown or normalized
    characters, and on U+2581, which it treats as a space.
    """

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_batches(batches, max_bytes=SLICE_BYTES):
            encoder = encoder or PieceEncoder(vocabulary)
            ids = encoder.encode(batch["text"])
            round_trip = pc.equal(decode(ids, vocabulary), batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "ids": ids, "round_trip": round_trip}
            )

    schema = "doc_id bigint, ids array<int>, round_trip boolean"
    return select_and_rebalance(docs, doc_id(), sanitized_text()).mapInArrow(
        encode_partition, schema
    )


def decode_documents(encoded: DataFrame, vocabulary: PieceVocabulary) -> DataFrame:
    """Apply ``decode`` to each row's ``ids``, returning ``doc_id`` and ``text``."""

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _DECODE_BATCH_ROWS):
                doc_ids, ids = batch.slice(start, _DECODE_BATCH_ROWS).columns
                yield pa.record_batch(
                    {"doc_id": doc_ids, "text": decode(ids, vocabulary)}
                )

    return encoded.select(doc_id(), "ids").mapInArrow(
        decode_partition, "doc_id bigint, text string"
    )


def decode(ids: pa.ListArray, vocabulary: PieceVocabulary) -> pa.Array:
    """Decode each list of token ids to text. A null list decodes to an empty string.

    Control ids produce no output. Null and out-of-vocabulary ids decode as the unknown piece, and
    invalid UTF-8 is replaced with U+FFFD.
    """
    lengths = pc.list_value_length(ids).fill_null(0).to_numpy()
    offsets = lengths_to_offsets(lengths)
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    flat_ids = np.where(
        (flat_ids >= 0) & (flat_ids < len(vocabulary.lengths)),
        flat_ids,
        vocabulary.unknown_id,
    )
    texts = pc.binary_join(
        list_array(vocabulary.surfaces.take(flat_ids), offsets), b""
    ).to_pylist()
    prefix_lengths = np.zeros(len(ids), int)
    prefix_lengths[lengths > 0] = vocabulary.opens_with_added_space[
        flat_ids[offsets[:-1][lengths > 0]]
    ]
    return pa.array(
        [t[n:].decode(errors="replace") for t, n in zip(texts, prefix_lengths)],
        pa.string(),
    )


class PieceEncoder:
    """SentencePiece encoder for use within a single task."""

    def __init__(self, vocabulary: PieceVocabulary) -> None:
        self._vocabulary = vocabulary
        self._normalize = SentencePieceProcessor(
            model_proto=vocabulary.model_file
        ).normalize
        self._segmenter = Segmenter(vocabulary)
        self._cache = WordTokenCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return a list of token ids for each text."""
        normalized = map(self._normalize, texts.cast(pa.binary()).to_pylist())
        data, offsets = flatten_bytes(pa.array(list(normalized), pa.binary()))
        first, second, third = SPACE.encode()
        is_word_start = np.zeros(len(data), bool)
        is_word_start[:-2] = (
            (data[:-2] == first) & (data[1:-1] == second) & (data[2:] == third)
        )
        is_word_start[3:] &= ~is_word_start[:-3]
        return self._cache.encode(data, offsets, is_word_start)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words, storing each piece's id at one of its bytes to allow for byte fallback."""
        data, offsets = flatten_bytes(words)
        is_char_start = data & 0xC0 != 0x80
        char_starts = np.flatnonzero(is_char_start)
        word_starts = char_starts.searchsorted(offsets)
        piece_ids = self._segmenter.pieces_ending(
            code_points(data.tobytes().decode()), word_starts
        )

        ids = np.full(len(data), -1, np.int32)
        is_unknown = piece_ids == self._vocabulary.unknown_id
        ids[char_starts] = piece_ids
        if self._vocabulary.byte_ids is None:
            continues_run = np.append(False, is_unknown) & np.append(is_unknown, False)
            continues_run[word_starts] = False
            ids[char_starts[continues_run[:-1]]] = -1
        else:
            needs_fallback = np.repeat(
                is_unknown, np.diff(char_starts, append=len(data))
            )
            ids[needs_fallback] = self._vocabulary.byte_ids[data[needs_fallback]]
        token_positions = np.flatnonzero(ids >= 0)
        return list_array(ids[token_positions], token_positions.searchsorted(offsets))
