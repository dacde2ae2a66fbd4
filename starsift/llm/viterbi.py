"""Batched Viterbi segmentation, vectorized across words of the same length.

At each position, the hashes of the substrings ending there are looked up in the sorted piece keys.
A single argmax over the batch selects each word's best last piece, which serves as the backpointer.

For a unigram model, the transition score is the piece's log-probability. A BPE model has no such
scores, but its segmentation is the only one in which every adjacent pair of pieces is also the BPE
encoding of their concatenation. A transition therefore scores 0 for such a pair and -1 otherwise.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starsift.llm.piece_vocabulary import PieceVocabulary, hash_characters
from starsift.llm.texts import ODD_MULTIPLIER

BATCH_CHARACTERS = 1 << 16
# Longer words are too rare to batch by length.
MAX_BATCHED_LENGTH = 512

_MEMO_BITS = 20


class Segmenter:
    """Task-local Viterbi segmenter for a single vocabulary."""

    def __init__(self, vocabulary: PieceVocabulary) -> None:
        self._vocabulary = vocabulary
        self._longest = int(vocabulary.lengths.max())
        self._shifts = ODD_MULTIPLIER ** vocabulary.lengths.astype(np.uint64)
        self._judged_pairs = np.full(1 << _MEMO_BITS, -1)

    def pieces_ending(
        self, characters: np.ndarray, word_starts: np.ndarray
    ) -> np.ndarray:
        """Return the id of the piece ending at each character, or -1 if none ends there."""
        hashes = hash_characters(characters)
        # Also split words between characters that are never adjacent within a piece.
        is_boundary = np.ones(len(hashes) + 1, bool)
        matches, _ = self._vocabulary.inner_pairs.find(
            hashes[:-1] * ODD_MULTIPLIER + hashes[1:]
        )
        is_boundary[matches + 1] = False
        is_boundary[word_starts] = True
        bounds = np.flatnonzero(is_boundary)
        lengths = np.diff(bounds)
        piece_ids = np.empty(len(hashes), np.int32)
        for i in np.flatnonzero(lengths > MAX_BATCHED_LENGTH):
            piece_ids[bounds[i] : bounds[i + 1]] = self._best_path_alone(
                hashes[bounds[i] : bounds[i + 1]]
            )
        for length in np.unique(lengths[lengths <= MAX_BATCHED_LENGTH]).tolist():
            starts = bounds[:-1][lengths == length]
            batch_size = max(BATCH_CHARACTERS // length, 1)
            for offset in range(0, len(starts), batch_size):
                indices = (
                    starts[offset : offset + batch_size] + np.arange(length)[:, None]
                )
                piece_ids[indices] = self._best_paths(hashes[indices])
        return piece_ids

    def _best_paths(self, words: np.ndarray) -> np.ndarray:
        """Run Viterbi on character hashes, with one row per position and one column per word."""
        vocabulary, (length, n_words) = self._vocabulary, words.shape
        best_scores = np.zeros((length + 1, n_words), np.float32)
        backpointers = np.full((length + 1, n_words), vocabulary.unknown_id)
        substrings = np.zeros((0, n_words), np.uint64)
        word_idx = np.arange(n_words)
        for end, character in enumerate(words, 1):
            extended = substrings * ODD_MULTIPLIER + character
            substrings = np.concatenate([extended, character[None]])[-self._longest :]
            ids = vocabulary.ids_of(substrings)
            starts = slice(end - len(substrings), end)
            ids[-1, ids[-1] < 0] = vocabulary.unknown_id
            edges = np.flatnonzero(ids >= 0)
            edge_scores = self._step_scores(
                backpointers[starts].take(edges), ids.take(edges)
            )
            scores = np.full(ids.shape, -np.inf, np.float32)
            scores.put(edges, best_scores[starts].take(edges) + edge_scores)
            best_idx = scores.argmax(axis=0)
            best_scores[end], backpointers[end] = (
                scores[best_idx, word_idx],
                ids[best_idx, word_idx],
            )

        path = np.full(words.shape, -1)
        active_words = word_idx
        end = np.full(n_words, length)
        while len(active_words):
            path[end - 1, active_words] = piece = backpointers[end, active_words]
            end = end - vocabulary.lengths[piece]
            active_words = active_words[end > 0]
            end = end[end > 0]
        return path

    def _best_path_alone(self, word: np.ndarray) -> np.ndarray:
        """Run Viterbi on a single long word, one edge at a time."""
        lengths = self._vocabulary.lengths.tolist()
        edge_scores = {}
        best_scores = np.append(0, np.full(len(word), -np.inf)).astype(np.float32)
        backpointers = np.full(len(word) + 1, self._vocabulary.unknown_id)
        for end, piece in self._edges(word):
            start = end - lengths[piece]
            if (pair := (backpointers.item(start), piece)) not in edge_scores:
                edge_scores[pair] = np.float32(
                    self._step_scores(*np.reshape(pair, (2, 1)))[0]
                )
            if (score := best_scores[start] + edge_scores[pair]) > best_scores[end]:
                best_scores[end], backpointers[end] = score, piece

        path, end = np.full(len(word), -1), len(word)
        while end:
            path[end - 1] = piece = backpointers.item(end)
            end -= lengths[piece]
        return path

    def _edges(self, word: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield lattice edges as (end offset, piece id), ordered by end and then longest first."""
        padded = np.append(np.zeros(self._longest - 1, np.uint64), word)
        powers = ODD_MULTIPLIER ** np.arange(self._longest, dtype=np.uint64)
        reversed_windows = sliding_window_view(padded, self._longest)[:, ::-1]
        for offset in range(0, len(word), BATCH_CHARACTERS):
            substrings = np.cumsum(
                reversed_windows[offset : offset + BATCH_CHARACTERS] * powers, axis=1
            )
            ids = self._vocabulary.ids_of(substrings[:, ::-1])
            ids[ids[:, -1] < 0, -1] = self._vocabulary.unknown_id
            yield from zip(
                (np.nonzero(ids >= 0)[0] + offset + 1).tolist(), ids[ids >= 0].tolist()
            )

    def _step_scores(self, prev_pieces: np.ndarray, pieces: np.ndarray) -> np.ndarray:
        if self._vocabulary.merges is None:
            return self._vocabulary.scores[pieces]
        # Cache recent pairs in a fixed-size hash table, with each result in the lowest bit.
        pair_keys = prev_pieces * len(self._shifts) + pieces
        buckets = (pair_keys.view(np.uint64) * ODD_MULTIPLIER >> 64 - _MEMO_BITS).view(
            np.int64
        )
        entries = self._judged_pairs[buckets]
        if len(misses := np.flatnonzero(entries >> 1 != pair_keys)):
            entries[misses] = pair_keys[misses] << 1 | self._merged_across(
                prev_pieces[misses], pieces[misses]
            )
            self._judged_pairs[buckets[misses]] = entries[misses]
        return -(entries & 1)

    def _merged_across(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Check whether BPE would merge across the boundary of two pieces before forming both.

        Their merges are undone in reverse order. At each stage, the two parts at the boundary
        must not merge with each other before one of them is merged into its own piece.
        """
        vocabulary = self._vocabulary
        merges = self._vocabulary.merges

        def get_merge_order(piece: np.ndarray, time: np.ndarray) -> np.ndarray:
            return time * (len(merges.ranks) + 2) + merges.ranks[piece]

        is_merged, pair_idx = np.zeros(len(left), bool), np.arange(len(left))
        cutoff = np.full(len(left), np.iinfo(np.int64).max)
        while len(pair_idx):
            concat_hashes = (
                vocabulary.hashes[left] * self._shifts[right] + vocabulary.hashes[right]
            )
            concat_ids = vocabulary.ids_of(concat_hashes)
            left_is_later = merges.times[left] > merges.times[right]
            later_piece = np.where(left_is_later, left, right)
            merge_time = merges.times[later_piece]
            is_earlier = (
                get_merge_order(
                    concat_ids, np.maximum(merge_time, merges.ranks[concat_ids])
                )
                < cutoff
            )
            is_merged[pair_idx] = found = (concat_ids >= 0) & is_earlier

            # Merges of equal rank apply left to right, so the right piece loses ties.
            cutoff = np.minimum(
                cutoff, get_merge_order(later_piece, merge_time) + ~left_is_later
            )
            left = np.where(left_is_later, merges.right[left], left)
            right = np.where(left_is_later, right, merges.left[right])
            active = np.flatnonzero(~found & (merge_time > 0))
            pair_idx, left, right, cutoff = (
                arr[active] for arr in (pair_idx, left, right, cutoff)
            )
        return is_merged
