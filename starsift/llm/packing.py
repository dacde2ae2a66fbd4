"""Pack documents into training sequences with bounded-space online best-fit bin packing.

Only documents longer than a sequence are split. A full-length piece becomes its own sequence. The
remaining pieces are repartitioned evenly, with one packer per partition. Each packer places pieces
as they arrive and only tracks the free space of a bounded number of open sequences.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from starsift.functions.sql_text import identifier
from starsift.llm.documents import doc_id, select_and_rebalance, sanitized_text
from starsift.llm.texts import (
    binary_array,
    lengths_to_offsets,
    segment_positions,
    slice_batches,
)
from starsift.llm.tokenizer_files import TextEncoder
from starsift.llm.word_cache import SLICE_BYTES
from starsift.plans.workspace import materialize

CAPACITY = 1024
END_ID = 2
MAX_OPEN_BINS = 8192
PIECES_PER_PACKER = 1 << 16

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"


class BestFitPacker:
    """Assigns each item to the fullest open bin that has room for it.

    Bit ``n`` of a bitset is set when some open bin has ``n`` free slots. The best fit is therefore
    the lowest set bit at or above the item's length, and the fullest bin is the lowest set bit
    overall. If a new bin would exceed ``open_bins``, the fullest bin is permanently closed.
    """

    def __init__(self, capacity: int, open_bins: int) -> None:
        self._capacity = capacity
        self._limit = open_bins
        self._free_spaces = 0
        self._bins_by_free_space: dict[int, list[int]] = {}
        self.n_open = 0
        self.n_bins = 0

    def place(self, length: int) -> tuple[int, int]:
        """Place an item and return its bin id and its offset within that bin."""
        if not 0 < length <= self._capacity:
            raise ValueError(
                f"A piece must have 1 to {self._capacity} tokens, not {length}"
            )
        if candidate_mask := self._free_spaces >> length << length:
            bin_id, free_space = self._take_fullest(candidate_mask)
        else:
            if self.n_open == self._limit and length < self._capacity:
                self._take_fullest(self._free_spaces)
            bin_id, free_space = self.n_bins, self._capacity
            self.n_bins += 1
        if free_space > length:
            self._bins_by_free_space.setdefault(free_space - length, []).append(bin_id)
            self._free_spaces |= 1 << (free_space - length)
            self.n_open += 1
        return bin_id, self._capacity - free_space

    def _take_fullest(self, free_space_mask: int) -> tuple[int, int]:
        free_space = (free_space_mask & -free_space_mask).bit_length() - 1
        bins = self._bins_by_free_space[free_space]
        if len(bins) == 1:
            self._free_spaces ^= 1 << free_space
        self.n_open -= 1
        return bins.pop(), free_space


def split_documents(
    docs: DataFrame,
    tokenizer_file: str | Path,
    capacity: int = CAPACITY,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns one row per piece, with ``doc_id``, ``piece``, ``start``, ``length`` and ``ids``
    (little-endian uint32 token ids). ``end_id`` is appended to every document, so a null or empty
    text has one token. Only a document's first piece can be shorter than ``capacity``. Duplicate
    rows produce duplicate pieces.
    """
    tokenizer_definition = Path(tokenizer_file).read_text(encoding="utf-8")

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_batches(batches, max_bytes=SLICE_BYTES):
            encoder = encoder or TextEncoder(tokenizer_definition)
            yield _split_tokens(
                batch["doc_id"], encoder.encode(batch["text"]), capacity, end_id
            )
        # The Python worker is reused, so Arrow would otherwise hold this memory in later stages.
        pa.default_memory_pool().release_unused()

    return select_and_rebalance(docs, doc_id(), sanitized_text()).mapInArrow(
        tokenize_and_split, _PIECE_SCHEMA
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = CAPACITY,
    open_bins: int = MAX_OPEN_BINS,
    pieces_per_packer: int = PIECES_PER_PACKER,
) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` of 1 to ``capacity``.

    Sequences are filled contiguously from offset 0. Each packer processes its pieces in hash
    buckets of about ``open_bins`` rows, longest first, so short pieces arrive when there are gaps
    to fill. Ties are broken by a row hash, so a retried task produces the same result. Existing
    ``sequence_id`` and ``offset`` columns are overwritten.
    """
    # Full-length pieces get even sequence ids; sequences built by the packers get odd ones.
    default_placement = {
        "sequence_id": 2 * monotonically_increasing_id(),
        "offset": lit(0).cast("long"),
    }
    materialized = materialize(
        pieces.drop(*default_placement).withColumns(default_placement), "pieces"
    )
    is_full = col("length").eqNullSafe(capacity)
    partial_pieces = materialized.filter(~is_full).drop(*default_placement)
    n_pieces = max(partial_pieces.count(), 1)
    n_partitions = math.ceil(n_pieces / pieces_per_packer)
    n_buckets = math.ceil(n_pieces / n_partitions / open_bins)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(capacity, open_bins)
        partition_id = TaskContext.get().partitionId()
        for batch in batches:
            placements = [
                packer.place(length) for length in batch["length"].to_pylist()
            ]
            bin_ids, offsets = np.array(placements, np.int64).reshape(-1, 2).T
            sequence_ids = 2 * (bin_ids * n_partitions + partition_id) + 1
            yield pa.record_batch(
                [*batch.columns, pa.array(sequence_ids), pa.array(offsets)],
                column_names,
            )

    column_names = materialized.columns
    row_hash = xxhash64(*map(identifier, partial_pieces.columns))
    packed = (
        partial_pieces.repartition(n_partitions)
        .sortWithinPartitions(pmod(row_hash, lit(n_buckets)), desc("length"), row_hash)
        .mapInArrow(pack_partition, materialized.schema)
    )
    return materialized.filter(is_full).union(packed)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return each sequence's concatenated ``ids``, with its pieces' ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            aggregate("pieces.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.length").alias("lengths"),
        )
    )


def _split_tokens(
    doc_ids: pa.Array, tokens: pa.ListArray, capacity: int, end_id: int
) -> pa.RecordBatch:
    offsets = tokens.offsets.to_numpy()
    ids = np.insert(tokens.flatten().to_numpy(), offsets[1:], end_id).astype("<u4")
    doc_lengths = np.diff(offsets).astype(np.int64) + 1
    piece_counts = -(-doc_lengths // capacity)
    doc_idx = np.repeat(np.arange(len(doc_lengths)), piece_counts)
    piece_idx = segment_positions(piece_counts)
    end = doc_lengths[doc_idx] - (piece_counts[doc_idx] - 1 - piece_idx) * capacity
    start = np.maximum(end - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": binary_array(ids, lengths_to_offsets(end - start)),
        }
    )
