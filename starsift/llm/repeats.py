"""Exact substring deduplication using suffix indexes.

A *window* is a substring of ``min_bytes`` bytes. It is a duplicate if its suffix shares a prefix of
at least that length with an adjacent suffix in sorted order. A single index over the corpus would
be rewritten once per byte of the longest document, so the corpus is first partitioned into small
collections such that equal windows always land in the same one:

1. A window's *core* is its minimizer: the fixed-length substring with the smallest hash. Adjacent
   windows usually share a core, and together they form one *piece* of the document.
2. Pieces are grouped by core. Singleton groups cannot contain duplicates. Identical pieces are
   deduplicated by a 128-bit digest and counted, so exact copies do not skew group sizes.
3. Groups with a piece that occurs only once are indexed (see ``bwt``), and duplicate windows are
   read from the LCP array.
4. Groups too large for one index, such as at the boundary of a passage shared by many documents,
   are split recursively using longer cores, until a core spans a whole window.

Text is shuffled only for indexed pieces and for documents with spans to remove.
"""

from __future__ import annotations

import io
import tempfile
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    inline,
    lit,
    struct,
    substring,
    transform,
)

from starsift.llm.bwt import CollectionIndex
from starsift.llm.documents import (
    join_with_bloom_filter,
    map_slices,
    row_key,
    select_and_rebalance,
    text_bytes,
)
from starsift.llm.texts import (
    flatten_bytes,
    lengths_to_offsets,
    slice_batches,
    sorted_distinct,
)
from starsift.plans.joins import lookup_join
from starsift.plans.workspace import TempTableManager, get_checkpoint_dir
from starsift.sources.files import locate

MIN_BYTES = 400
WINDOWS_PER_PIECE = 112
MAX_GROUP_PIECES = 512
COLLECTION_PIECES = 400

_WINDOW_REDUCTION_FACTOR = 11
_POSITION_BITS = 24
_WINDOWS_PER_SEGMENT = 1 << 15
_HASH_BASE = 0x9E3779B97F4A7C15
_SPANS_TYPE = "array<struct<start: int, end: int>>"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_group_pieces: int = MAX_GROUP_PIECES,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the merged ``removed`` spans and the ``kept`` bytes per row.

    A byte of the UTF-8 text is removed if it is part of a ``min_bytes``-long substring that also
    occurs elsewhere, in the same document or another. All occurrences are removed, and duplicate
    rows count as duplicates of each other. Null text is treated as empty, and text shorter than
    ``min_bytes`` is unchanged. ``kept`` may be cut in the middle of a character. The result does
    not depend on ``max_group_pieces``.
    """
    if min_bytes < 1 or max_group_pieces < 1:
        raise ValueError("min_bytes and max_group_pieces must be positive")
    search = _SubstringSearch(
        min_bytes, min(WINDOWS_PER_PIECE, -(-min_bytes // 2)), max_group_pieces
    )
    texts = select_and_rebalance(docs, row_key(), text_bytes())
    with TempTableManager(docs.sparkSession, "repeats") as temp_tables:
        spans = search.repeated_spans(texts, temp_tables)
        spans_by_key = spans.groupBy("key").agg(
            collect_set(struct("start", "end")).alias("spans")
        )
        spans_by_key = temp_tables.table(spans_by_key, "spans", keep=True)
    schema = f"doc_id bigint, n_bytes bigint, removed {_SPANS_TYPE}, kept binary"
    return map_slices(
        join_with_bloom_filter(texts, spans_by_key, "left"), _cut_out, schema
    )


@dataclass(frozen=True)
class _SubstringSearch:
    """One recursion level of the duplicate search, with at most ``windows`` windows per piece."""

    min_bytes: int
    windows: int
    max_group_pieces: int

    @property
    def core_bytes(self) -> int:
        return self.min_bytes - self.windows + 1

    def repeated_spans(
        self, texts: DataFrame, temp_tables: TempTableManager
    ) -> DataFrame:
        """Return ``key``, ``start`` and ``end`` for each duplicate span. Spans may overlap."""
        candidates = self._pieces_sharing_a_core(texts, temp_tables)
        distinct_pieces = candidates.groupBy("core", "digest").agg(
            count("*").alias("copies"),
            F.min(struct("key", "start", "length", "core_at")).alias("first"),
        )
        distinct_pieces = temp_tables.table(
            distinct_pieces.select("*", "first.*").drop("first"), "distinct"
        )
        piece_texts = temp_tables.table(
            self._open_groups(distinct_pieces, texts, temp_tables), "excerpts"
        )

        spans = self._indexed(piece_texts.filter(~col("too_large")))
        oversized = piece_texts.filter("too_large").select(
            col("digest").alias("key"), "text"
        )
        if not oversized.isEmpty():
            next_level = replace(
                self, windows=-(-self.windows // _WINDOW_REDUCTION_FACTOR)
            )
            spans = spans.union(next_level.repeated_spans(oversized, temp_tables))
        exact_duplicates = distinct_pieces.filter(col("copies") > 1).select(
            "digest", lit(0), "length"
        )
        runs_agg = collect_list(struct("start", "end")).alias("runs")
        runs_by_piece = temp_tables.table(
            spans.union(exact_duplicates).groupBy("digest").agg(runs_agg), "runs"
        )
        temp_tables.drop(distinct_pieces, piece_texts)
        return (
            lookup_join(candidates, runs_by_piece, ["digest"], "inner")
            .select("key", col("start").alias("at"), inline("runs"))
            .select(
                "key",
                *((col("at") + col(name)).alias(name) for name in ("start", "end")),
            )
        )

    def _pieces_sharing_a_core(
        self, texts: DataFrame, temp_tables: TempTableManager
    ) -> DataFrame:
        key_type = texts.schema["key"].dataType.simpleString()
        schema = f"key {key_type}, start int, length int, core_at int, core bigint, digest binary"
        pieces = temp_tables.table(map_slices(texts, self.cut_pieces, schema), "pieces")
        shared_cores = (
            pieces.groupBy("core").count().filter(col("count") > 1).select("core")
        )
        shared_cores = temp_tables.table(shared_cores, "cores")
        candidates = temp_tables.table(
            lookup_join(pieces, shared_cores, ["core"], "inner"), "shared"
        )
        temp_tables.drop(pieces, shared_cores)
        return candidates

    def cut_pieces(self, batch: pa.RecordBatch) -> dict:
        """Split each text into pieces: runs of consecutive windows with the same core position."""
        data, offsets = flatten_bytes(batch["text"])
        core_starts = self._core_places(data)
        window_limits = np.maximum(offsets[1:] - self.min_bytes + 1, offsets[:-1])
        boundaries = [
            np.flatnonzero(core_starts[1:] != core_starts[:-1]) + 1,
            offsets,
            window_limits,
        ]
        boundaries = sorted_distinct(np.concatenate(boundaries))
        text_indices = offsets.searchsorted(boundaries[:-1], "right") - 1
        in_bounds = boundaries[:-1] < window_limits[text_indices]
        text_indices = text_indices[in_bounds]
        starts = boundaries[:-1][in_bounds]
        ends, core_starts = (
            boundaries[1:][in_bounds] - 1 + self.min_bytes,
            core_starts[starts],
        )

        raw, width = data.tobytes(), self.core_bytes
        spans = zip(starts.tolist(), ends.tolist())
        return {
            "key": batch["key"].take(text_indices),
            "start": starts - offsets[text_indices],
            "length": ends - starts,
            "core_at": core_starts - starts,
            "core": [
                xxhash.xxh3_64_intdigest(raw[pos : pos + width]) >> 1
                for pos in core_starts.tolist()
            ],
            "digest": [xxhash.xxh3_128_digest(raw[start:end]) for start, end in spans],
        }

    def _core_places(self, data: np.ndarray) -> np.ndarray:
        """Return each window's core offset: the position of its leftmost minimum rolling hash."""
        positions = np.empty(max(len(data) - self.min_bytes + 1, 0), np.int32)
        segment_bytes = _WINDOWS_PER_SEGMENT + self.min_bytes - 1
        powers, inverse_powers = (
            np.cumprod(np.full(segment_bytes, base, np.uint64))
            for base in (_HASH_BASE, pow(_HASH_BASE, -1, 1 << 64))
        )
        powers = powers * powers[0]
        indices = np.arange(segment_bytes, dtype=np.uint64)
        position_mask = np.uint64((1 << _POSITION_BITS) - 1)
        for start in range(0, len(positions), _WINDOWS_PER_SEGMENT):
            segment = data[start : start + segment_bytes]
            prefix_sums = np.zeros(len(segment) + 1, np.uint64)
            np.cumsum(segment * powers[: len(segment)], out=prefix_sums[1:])
            hashes = prefix_sums[self.core_bytes :] - prefix_sums[: -self.core_bytes]
            minima = (
                hashes * inverse_powers[: len(hashes)]
            ) & ~position_mask | indices[: len(hashes)]
            width = 1
            while width < self.windows:
                step = min(width, self.windows - width)
                minima = np.minimum(minima[:-step], minima[step:])
                width = width + step
            positions[start : start + _WINDOWS_PER_SEGMENT] = (
                minima & position_mask
            ) + np.uint64(start)
        return positions

    def _open_groups(
        self,
        distinct_pieces: DataFrame,
        texts: DataFrame,
        temp_tables: TempTableManager,
    ) -> DataFrame:
        """Fetch the text of each distinct piece in groups where some piece occurs only once."""
        unresolved_groups = (
            distinct_pieces.groupBy("core")
            .agg(count("*").alias("pieces"), F.min("copies").alias("fewest"))
            .filter(col("fewest") == 1)
            .select("core", (col("pieces") > self.max_group_pieces).alias("too_large"))
        )
        metadata_cols = ["core", "digest", "core_at", "too_large"]
        pieces_by_key = (
            lookup_join(distinct_pieces, unresolved_groups, ["core"], "inner")
            .groupBy("key")
            .agg(
                collect_list(struct("start", "length", *metadata_cols)).alias("wanted")
            )
        )
        pieces_with_text = transform(
            "wanted",
            lambda piece: piece.withField(
                "text", substring("text", piece.start + 1, piece.length)
            ),
        )
        return (
            join_with_bloom_filter(texts, temp_tables.table(pieces_by_key, "wanted"))
            .select(inline(pieces_with_text))
            .select(*metadata_cols, "text")
            .distinct()
        )

    def _indexed(self, piece_texts: DataFrame) -> DataFrame:
        """Find runs of duplicate windows in each piece, indexing a few groups at a time."""
        open_file = _make_temp_file_factory(piece_texts.sparkSession)

        def index_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row for batch in slice_batches(batches) for row in batch.to_pylist()
            )
            collection: list[dict] = []
            for _, group in groupby(rows, itemgetter("core")):
                collection += group
                if len(collection) >= COLLECTION_PIECES:
                    yield self._repeated_runs(collection, open_file)
                    collection = []
            if collection:
                yield self._repeated_runs(collection, open_file)

        # Set the partition count explicitly: indexing costs far more than the input size suggests.
        n_partitions = int(
            piece_texts.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        partitioned = piece_texts.repartition(
            n_partitions, "core"
        ).sortWithinPartitions("core")
        return partitioned.mapInArrow(
            index_partition, "digest binary, start int, end int"
        )

    def _repeated_runs(
        self, pieces: Sequence[dict], open_file: Callable[[], BinaryIO]
    ) -> pa.RecordBatch:
        match_lengths = CollectionIndex.build(
            self._symbols(pieces), open_file
        ).longest_matches()
        is_duplicate = np.pad(match_lengths >= self.windows, ((0, 0), (1, 1)))
        piece_indices, boundaries = np.nonzero(
            is_duplicate[:, 1:] != is_duplicate[:, :-1]
        )
        return pa.record_batch(
            {
                "digest": pa.array([row["digest"] for row in pieces]).take(
                    piece_indices[::2]
                ),
                "start": pa.array(boundaries[::2], pa.int32()),
                "end": pa.array(boundaries[1::2] - 1 + self.min_bytes, pa.int32()),
            }
        )

    def _symbols(self, pieces: Sequence[dict]) -> list[np.ndarray]:
        """Encode the pieces over a dense alphabet, replacing each core with a single symbol.

        Every window of a piece contains the core, so this preserves window equality while
        shortening each window to ``windows`` symbols.
        """
        core_to_symbol: dict[bytes, int] = {}
        compacted, core_symbols = [], []
        for piece in pieces:
            text = piece["text"]
            start = piece["core_at"]
            end = piece["core_at"] + self.core_bytes
            compacted.append(text[: start + 1] + text[end:])
            core_symbols.append(
                core_to_symbol.setdefault(text[start:end], 256 + len(core_to_symbol))
            )
        offsets = lengths_to_offsets(list(map(len, compacted)))
        symbols = np.frombuffer(b"".join(compacted), np.uint8).astype(np.int64)
        symbols[offsets[:-1] + [piece["core_at"] for piece in pieces]] = core_symbols
        dense_ranks = np.cumsum(np.bincount(symbols) > 0)
        return np.split(
            dense_ranks.astype(np.min_scalar_type(dense_ranks[-1]))[symbols],
            offsets[1:-1],
        )


def _make_temp_file_factory(spark: SparkSession) -> Callable[[], BinaryIO]:
    """Return a factory for the temporary files used by each pass of an index build.

    The files are anonymous, live in the checkpoint directory and are deleted on close. Storage that
    is not locally mounted cannot rewrite a file hundreds of times, so in-memory buffers are used
    instead. The collection size limit keeps them to about a megabyte.
    """
    file_system, checkpoint_dir = locate(spark, get_checkpoint_dir(spark))
    if file_system.getUri().getScheme() == "file":
        local_dir = file_system.makeQualified(checkpoint_dir).toUri().getPath()
        return partial(tempfile.TemporaryFile, dir=local_dir)
    return io.BytesIO


def _cut_out(batch: pa.RecordBatch) -> dict:
    texts = batch["text"].to_pylist()
    spans = batch["spans"]
    all_starts, all_ends = (
        spans.values.field(name).to_numpy() for name in ("start", "end")
    )
    offsets = spans.offsets.to_numpy()
    removed_spans = [[] for _ in texts]
    deduped_texts = list(texts)
    for row in np.flatnonzero(np.diff(offsets)):
        row_slice = slice(offsets[row], offsets[row + 1])
        starts, ends = np.sort(all_starts[row_slice]), np.sort(all_ends[row_slice])
        gaps = starts[1:] > ends[:-1]
        starts, ends = (
            starts[np.append(True, gaps)].tolist(),
            ends[np.append(gaps, True)].tolist(),
        )
        removed_spans[row] = list(zip(starts, ends))
        deduped_texts[row] = b"".join(
            texts[row][lo:hi] for lo, hi in zip([0, *ends], [*starts, None])
        )
    return {
        "doc_id": batch["key"].field("doc_id"),
        "n_bytes": list(map(len, texts)),
        "removed": removed_spans,
        "kept": deduped_texts,
    }
