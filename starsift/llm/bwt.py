"""Column-wise Burrows-Wheeler transform (BWT) and longest common prefix (LCP) array construction.

Iteration ``j`` inserts the suffix of length ``j`` of every string in a collection. It reads the
previous BWT and LCP array from one file and writes the new ones to another, using only sequential
block I/O (Bauer, Cox, Rosone and Sciortino, "Lightweight LCP construction for
next-generation sequencing datasets", 2012).
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np

END_MARKER = 0
BLOCK_ENTRIES = 1 << 17

_LCP_TYPE = np.dtype(np.uint16)


@dataclass(frozen=True)
class CollectionIndex:
    """The BWT and LCP array over the sorted suffixes of a string collection.

    ``bwt`` holds the symbol before each suffix, and ``lcp`` its LCP with the previous suffix.
    Empty suffixes sort first, in string order. ``END_MARKER`` precedes each full-length suffix.
    """

    bwt: np.ndarray
    lcp: np.ndarray
    lengths: np.ndarray

    @classmethod
    def build(
        cls,
        strings: Sequence[np.ndarray],
        open_file: Callable[[], BinaryIO],
        block_entries: int = BLOCK_ENTRIES,
    ) -> CollectionIndex:
        """Build the index. Each string must have fewer than 65,536 symbols, all positive."""
        lengths = np.array([len(string) for string in strings])
        columns = np.full(
            (lengths.max() + 1, len(strings)), END_MARKER, strings[0].dtype
        )
        for string_id, string in enumerate(strings):
            columns[: len(string), string_id] = string[::-1]

        alphabet_size = int(columns.max()) + 1
        string_ids = np.arange(len(strings))
        insertions = _SuffixInsertions(
            string_ids, string_ids, *np.zeros((2, len(strings)), _LCP_TYPE)
        )
        with open_file() as first_file, open_file() as second_file:
            source, target = _Generation(first_file, columns.dtype), _Generation(
                second_file, columns.dtype
            )
            for column in columns:
                scanner = _InsertionScanner(
                    len(insertions.strings), alphabet_size, columns.dtype
                )
                target.restart()
                for symbols, lcp, positions in insertions.merged(
                    source, column, block_entries
                ):
                    target.append(symbols, lcp)
                    scanner.read(symbols, lcp, positions)
                insertions = scanner.next_insertions(
                    insertions.strings, column[insertions.strings], len(strings)
                )
                source, target = target, source
            return cls(*map(np.concatenate, zip(*source.blocks())), lengths)

    def longest_matches(self) -> np.ndarray:
        """Return the length of the longest repeated substring at each offset of each string."""
        lf_mapping = np.empty(len(self.bwt), np.int64)
        lf_mapping[np.argsort(self.bwt, kind="stable")] = np.arange(len(self.bwt))
        max_lcp = np.maximum(self.lcp, np.append(self.lcp[1:], 0))

        matches = np.zeros((len(self.lengths), self.lengths.max()), _LCP_TYPE)
        string_ids = positions = np.arange(len(self.lengths))
        for length in range(1, matches.shape[1] + 1):
            is_active = self.lengths[string_ids] >= length
            string_ids = string_ids[is_active]
            positions = lf_mapping[positions[is_active]]
            matches[string_ids, self.lengths[string_ids] - length] = max_lcp[positions]
        return matches


class _Generation:
    """One iteration's BWT and LCP array, stored as blocks in a file."""

    def __init__(self, file: BinaryIO, symbol_type: np.dtype) -> None:
        self._file = file
        self._types = (symbol_type, _LCP_TYPE)
        self.block_sizes: list[int] = []

    def restart(self) -> None:
        self._file.seek(0)
        self.block_sizes = []

    def append(self, symbols: np.ndarray, lcp: np.ndarray) -> None:
        self._file.write(symbols.tobytes() + lcp.tobytes())
        self.block_sizes.append(len(symbols))

    def blocks(self) -> Iterator[list[np.ndarray]]:
        self._file.seek(0)
        for size in self.block_sizes:
            yield [
                np.frombuffer(self._file.read(size * t.itemsize), t)
                for t in self._types
            ]


@dataclass(frozen=True)
class _SuffixInsertions:
    """One iteration's new suffixes, sorted by position, and their LCPs with both neighbours."""

    strings: np.ndarray
    places: np.ndarray
    with_previous: np.ndarray
    with_next: np.ndarray

    def merged(
        self, source: _Generation, column: np.ndarray, block_entries: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the next generation's blocks, each with the positions of its inserted entries."""
        blocks = source.blocks()
        total = sum(source.block_sizes) + len(self.places)
        buffers = [np.zeros(0, column.dtype), np.zeros(0, _LCP_TYPE)]
        for start in range(0, total, block_entries):
            size = min(block_entries, total - start)
            in_block = slice(*self.places.searchsorted([start, start + size]))
            positions, n_old = self.places[in_block] - start, size - (
                in_block.stop - in_block.start
            )
            while len(buffers[0]) < n_old:
                buffers = [
                    np.concatenate(parts) for parts in zip(buffers, next(blocks))
                ]

            is_old = np.ones(size, bool)
            is_old[positions] = False
            symbols = np.empty(size, column.dtype)
            lcp = np.empty(size, _LCP_TYPE)
            symbols[is_old], lcp[is_old] = (values[:n_old] for values in buffers)
            buffers = [values[n_old:] for values in buffers]
            predecessors = slice(
                *self.places.searchsorted([start - 1, start + size - 1])
            )
            lcp[self.places[predecessors] + 1 - start] = self.with_next[predecessors]
            symbols[positions], lcp[positions] = (
                column[self.strings[in_block]],
                self.with_previous[in_block],
            )
            yield symbols, lcp, positions


class _InsertionScanner:
    """Computes the next iteration's insertion positions and LCPs while a generation is written.

    A suffix extended by its BWT symbol has the rank of that occurrence of the symbol (LF mapping).
    Its LCP with a neighbour is one more than the minimum LCP between the two occurrences.
    Only the last occurrence of each symbol is retained from earlier blocks.
    """

    def __init__(self, n_new: int, alphabet_size: int, symbol_type: np.dtype) -> None:
        self._alphabet = np.arange(alphabet_size, dtype=symbol_type)
        self._ranks = np.zeros(n_new, np.int64)
        self._common = {side: np.zeros(n_new, _LCP_TYPE) for side in (-1, 1)}
        self._n_read = 0
        self._forgotten = np.zeros(alphabet_size, np.int64)
        self._symbols = np.zeros(0, symbol_type)
        self._lcp = np.zeros(0, _LCP_TYPE)
        self._new_places = self._new_numbers = np.zeros(0, np.int64)

    def read(self, symbols: np.ndarray, lcp: np.ndarray, positions: np.ndarray) -> None:
        insertion_ids = np.concatenate(
            [self._new_numbers, self._n_read + np.arange(len(positions))]
        )
        self._n_read += len(positions)
        positions = np.concatenate([self._new_places, len(self._symbols) + positions])
        symbols = np.concatenate([self._symbols, symbols])
        lcp = np.concatenate([self._lcp, lcp, lcp[:1]])

        order = np.argsort(symbols, kind="stable")
        bounds = np.append(
            symbols.searchsorted(self._alphabet, sorter=order), len(order)
        )
        is_new = np.zeros(len(symbols), bool)
        is_new[positions] = True
        slots = np.flatnonzero(is_new.take(order))
        slots = slots[np.argsort(order[slots])]
        new_symbols = symbols[positions].astype(np.int64)
        self._ranks[insertion_ids] = (
            self._forgotten[new_symbols] + slots - bounds[new_symbols]
        )
        for side, has_neighbour in (
            (-1, slots > bounds[new_symbols]),
            (1, slots + 1 < bounds[new_symbols + 1]),
        ):
            ranges = (
                np.column_stack(
                    [positions[has_neighbour], order[slots[has_neighbour] + side]][
                        ::side
                    ]
                )
                + 1
            )
            min_lcp = np.minimum.reduceat(lcp, ranges.ravel())[::2]
            self._common[side][insertion_ids[has_neighbour]] = min_lcp + 1

        counts = np.diff(bounds)
        last_positions = np.sort(order[bounds[1:][counts > 0] - 1])
        self._forgotten += np.maximum(counts - 1, 0)
        self._symbols = symbols[last_positions]
        self._lcp = np.minimum.reduceat(lcp[:-1], np.append(0, last_positions[:-1] + 1))
        self._new_places = np.flatnonzero(is_new[last_positions])
        self._new_numbers = insertion_ids[
            positions.searchsorted(last_positions[self._new_places])
        ]

    def next_insertions(
        self, string_ids: np.ndarray, new_symbols: np.ndarray, n_strings: int
    ) -> _SuffixInsertions:
        counts = self._forgotten.copy()
        counts[self._symbols] += 1
        counts[END_MARKER] = n_strings
        positions = (np.cumsum(counts) - counts)[new_symbols] + self._ranks
        active_indices = np.flatnonzero(new_symbols != END_MARKER)
        order = active_indices[np.argsort(positions[active_indices])]
        previous_lcp = self._common[-1][order]
        next_lcp = self._common[1][order]
        return _SuffixInsertions(
            string_ids[order], positions[order], previous_lcp, next_lcp
        )
