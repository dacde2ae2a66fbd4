"""Executor-side text utilities that view bounded Arrow batch slices as flat NumPy byte arrays."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 20
ODD_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Overhead added to each text's size, so the byte limit also caps the row count of a slice.
_BYTES_PER_ROW = 512
_BITMAP_BITS = 19
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], dtype=np.uint64)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array."""
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from flat data and element offsets, without copying the data."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def iter_slice_ranges(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield consecutive row slices of at most ``max_bytes``. A larger text gets its own slice."""
    offsets = lengths_to_offsets(np.diff(flatten_bytes(texts)[1]) + _BYTES_PER_ROW)
    start = 0
    while start < len(texts):
        stop = max(
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
            start + 1,
        )
        yield slice(start, stop)
        start = stop


def slice_batches(
    batches: Iterable[pa.RecordBatch],
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of ``column`` to limit per-task memory usage."""
    for batch in batches:
        for row_slice in iter_slice_ranges(batch[column], max_bytes):
            yield batch[row_slice]


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_positions(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its segment."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values in each segment. The last offset must equal ``len(values)``."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = np.flatnonzero(np.diff(offsets))
    sums[non_empty] = np.add.reduceat(values, offsets[non_empty], dtype=sums.dtype)
    return sums


def in_range(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes between two ASCII characters, inclusive."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_one_of(data: np.ndarray, characters: bytes) -> np.ndarray:
    """Return a mask of the bytes that belong to a small set of ASCII characters."""
    return np.logical_or.reduce([data == character for character in characters])


def is_whitespace(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes."""
    return (data == ord(" ")) | in_range(data, "\t", "\r")


def lower_ascii(data: np.ndarray) -> np.ndarray:
    """Lowercase A-Z, leaving all other bytes unchanged."""
    return data + in_range(data, "A", "Z").view(np.uint8) * np.uint8(32)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Several times faster than ``np.unique`` on hashes."""
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


class SortedKeyIndex:
    """Binary search index over sorted 64-bit hashes. A bitmap prefilter rejects most misses."""

    def __init__(self, keys: np.ndarray) -> None:
        self._keys = keys
        self._occupied = np.zeros(1 << _BITMAP_BITS, bool)
        self._occupied[self._cells(keys)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matching hashes and of the keys they match."""
        candidates = np.flatnonzero(self._occupied[self._cells(hashes)])
        key_indices = np.minimum(
            self._keys.searchsorted(hashes[candidates]), len(self._keys) - 1
        )
        is_match = self._keys[key_indices] == hashes[candidates]
        return candidates[is_match], key_indices[is_match]

    @staticmethod
    def _cells(hashes: np.ndarray) -> np.ndarray:
        return (hashes >> 64 - _BITMAP_BITS).view(np.int64)


@dataclass(frozen=True)
class Words:
    """Word spans for a batch of texts. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray

    @classmethod
    def find(
        cls, data: np.ndarray, offsets: np.ndarray, is_word_byte: np.ndarray
    ) -> Words:
        """Extract words as runs of ``is_word_byte``. Words never cross text boundaries."""
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        return cls(data, starts, ends - starts, np.searchsorted(starts, offsets))

    @classmethod
    def lowered(cls, texts: pa.Array) -> Words:
        """Lowercase A-Z and split the texts on ASCII whitespace."""
        data, offsets = flatten_bytes(texts)
        return cls.find(lower_ascii(data), offsets, ~is_whitespace(data))

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def first_bytes(self) -> np.ndarray:
        """Pack up to eight leading bytes of each word into a little-endian integer."""
        return self._read(self.starts, np.minimum(self.lengths, 8))

    def per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values within each text."""
        return segment_sums(values, self.bounds)

    def previous(self, values: np.ndarray) -> np.ndarray:
        """Lag per-word values by one within each text, using 0 for the first word."""
        shifted = np.roll(values, 1)
        shifted[self.bounds[:-1][self.counts > 0]] = 0
        return shifted

    def seen_before(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the words whose hash occurs earlier in the same text."""
        index_bits = len(hashes).bit_length()
        keys = (
            (hashes + self.owners.view(np.uint64)) * ODD_MULTIPLIER
            >> index_bits
            << index_bits
        )
        keys = np.sort(keys | np.arange(len(keys), dtype=np.uint64))
        duplicate_keys = keys[1:][(keys[1:] ^ keys[:-1]) >> index_bits == 0]
        is_duplicate = np.zeros(len(keys), bool)
        is_duplicate[duplicate_keys.view(np.int64) & (1 << index_bits) - 1] = True
        return is_duplicate

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, reading it in eight-byte chunks."""
        hashes = (
            mix64(self.first_bytes()) + self.lengths.view(np.uint64) * ODD_MULTIPLIER
        )
        long_words = np.flatnonzero(self.lengths > 8)
        n_extra_chunks = (self.lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, n_extra_chunks)
        offsets = 8 * segment_positions(n_extra_chunks) + 8
        chunks = self._read(
            self.starts[word_indices] + offsets,
            np.minimum(self.lengths[word_indices] - offsets, 8),
        )
        chunks = mix64(mix64(chunks) + offsets.view(np.uint64) * ODD_MULTIPLIER)
        hashes[long_words] += np.add.reduceat(
            chunks, lengths_to_offsets(n_extra_chunks)[:-1]
        )
        return mix64(hashes)

    def shingle_sets(
        self, width: int, hashes: np.ndarray | None = None
    ) -> list[np.ndarray]:
        """Return the sorted distinct hashes of each text's ``width``-word shingles.

        A text with fewer words yields one shingle of all its words. A text with none yields none.
        """
        hashes = self.hashes() if hashes is None else hashes
        # Zero-pad each text so that a short text's shingle does not read into the next text.
        padded = np.zeros(len(hashes) + width * (len(self.counts) + 1), np.uint64)
        padded[np.arange(len(hashes)) + width * self.owners] = hashes
        shingles = np.zeros(len(padded) - width, np.uint64)
        for shift in range(width):
            shingles = shingles * ODD_MULTIPLIER + padded[shift : shift - width]
        shingles = shingles.view(np.int64)
        starts = self.bounds[:-1] + width * np.arange(len(self.counts))
        sizes = np.maximum(self.counts - width + 1, self.counts > 0)
        return [
            sorted_distinct(shingles[start : start + size])
            for start, size in zip(starts, sizes)
        ]

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        sliding_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        return sliding_view[starts] & _BYTE_PREFIX_MASKS[lengths]
