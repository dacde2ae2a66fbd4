"""Task-local cache that avoids retokenizing repeated words."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starsift.llm.texts import binary_array, list_array

# Words are looked up one slice at a time, so larger slices benefit more from deduplication.
SLICE_BYTES = 3 << 20
MAX_CACHE_BYTES = 24 << 20


class WordTokenCache:
    """Caches token ids for texts whose words can be tokenized independently.

    ``encode_words`` returns a list of ids for each binary word. The cache stops growing at its
    size limit, by which point it already contains the frequent words.
    """

    def __init__(self, encode_words: Callable[[pa.Array], pa.ListArray]) -> None:
        self._encode_words = encode_words
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, word_starts: np.ndarray
    ) -> pa.ListArray:
        """Return each text's token ids, splitting at the ``word_starts`` mask and text offsets."""
        is_boundary = np.append(word_starts, True)
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        words = binary_array(data, bounds).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return list_array(
            ids.flatten(), ids.offsets.to_numpy()[np.searchsorted(bounds, offsets)]
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        word_idx = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx[word_idx >= 0]] = np.flatnonzero(word_idx >= 0)
        misses = np.flatnonzero(cache_idx < 0)
        if not len(misses):
            return self._ids.take(cache_idx)

        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        new_words = words.take(misses)
        ids = pa.concat_arrays([self._ids, self._encode_words(new_words)])
        if self._words.nbytes + new_words.nbytes + ids.nbytes <= MAX_CACHE_BYTES:
            self._words, self._ids = pa.concat_arrays([self._words, new_words]), ids
        return ids.take(cache_idx)
