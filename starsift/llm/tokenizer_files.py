"""Vocabulary path resolution and text encoding with the ``tokenizers`` library."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, models, pre_tokenizers

from starsift.llm.texts import (
    binary_array,
    flatten_bytes,
    in_range,
    is_whitespace,
    list_array,
    lower_ascii,
    lengths_to_offsets,
)
from starsift.llm.word_cache import WordTokenCache

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
BYTE_LEVEL_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"

_WORDS_PER_CALL = 2048


def resolve_vocabulary_path(name: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``.

    Only the driver reads the file; its contents are shipped to executors with their tasks.
    """
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise ValueError(
            f"Pass the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return Path(directory, name)


class TextEncoder:
    """Encodes texts using a ``tokenizer.json`` definition, without adding special tokens.

    Special token strings in the input are encoded as ordinary text, so documents cannot inject
    control tokens. With a plain byte-level BPE, each distinct word is encoded only once.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        _disable_merge_cache(self._tokenizer.model)
        self._cache = None
        if _is_plain_byte_level(self._tokenizer):
            vocabulary = self._tokenizer.get_vocab()
            self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
            self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
            self._cache = WordTokenCache(self._encode_words)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return a list of token ids for each text."""
        if self._cache is None:
            return pa.array(map(self._encode, texts.to_pylist()), pa.list_(pa.int32()))
        data, offsets = flatten_bytes(texts)
        return self._cache.encode(data, offsets, _find_word_starts(data))

    def _encode(self, text: str) -> np.ndarray:
        (encoding,) = self._tokenizer.encode_batch_fast(
            [text], add_special_tokens=False
        )
        return np.array(encoding.ids, np.int32)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        """Encode words in chunks that preserve word boundaries, then split ids by byte offset."""
        data, offsets = flatten_bytes(words)
        is_chunk_start = ~np.append(_find_word_starts(data), False)[offsets]
        is_chunk_start[::_WORDS_PER_CALL] = True
        chunks = (
            binary_array(data, offsets[is_chunk_start]).cast(pa.string()).to_pylist()
        )
        ids = np.concatenate(list(map(self._encode, chunks)))
        return list_array(
            ids, lengths_to_offsets(self._token_bytes[ids]).searchsorted(offsets)
        )


def _disable_merge_cache(model: models.Model) -> None:
    """Disable the library's thread-local BPE merge cache, which outlives the model.

    Spark reuses Python workers, so the cache would leak memory with every task. Library versions
    without ``_resize_cache`` free the cache along with the model.
    """
    if isinstance(model, models.BPE) and hasattr(model, "_resize_cache"):
        model._resize_cache(0)


def _is_plain_byte_level(tokenizer: Tokenizer) -> bool:
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        and None not in map(tokenizer.token_to_id, pre_tokenizer.alphabet())
    )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where a byte-level tokenizer is guaranteed to split.

    These are whitespace after a visible character, and non-letter ASCII after an ASCII letter.
    """
    after_visible = np.zeros(len(data), bool)
    after_visible[1:] = in_range(data[:-1], "!", "~")
    # Two- and three-byte UTF-8 sequences with these lead bytes are never whitespace.
    after_visible[2:] |= in_range(data[:-2], "\xc3", "\xdf")
    after_visible[3:] |= in_range(data[:-3], "\xe4", "\xef")
    is_word_start = after_visible & is_whitespace(data)
    is_letter = in_range(lower_ascii(data), "a", "z")
    is_word_start[1:] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    return is_word_start
