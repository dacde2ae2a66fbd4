"""Reading a corpus, and getting back to some of its rows without shuffling the others."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bit_or,
    broadcast,
    coalesce,
    col,
    crc32,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    shiftrightunsigned,
    translate,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.llm.texts import SLICE_BYTES, iter_slice_ranges, slice_batches
from starsift.plans.sizing import estimated_bytes

KEY_TYPE = "struct<doc_id: bigint, text_hash: bigint>"

# The key filter never has more rows than this, of two numbers each, however many keys it holds.
BLOOM_FILTER_WORDS = 1 << 20

BATCH_BYTES = 3 << 20

_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
_OVERSAMPLING_FACTOR = 4
_SMALL_BYTES_PER_CORE = 4 << 20
_SMALL_BYTES_PER_TASK = 256 << 10


def sanitized_text() -> Column:
    """The text, empty if null, with U+FFFD for bytes that are not UTF-8."""
    return make_valid_utf8(_raw_text()).alias("text")


def text_bytes() -> Column:
    """The bytes of the text, none if it is null."""
    return _raw_text().cast("binary").alias("text")


def lowercase_text() -> Column:
    """The text, empty if null, with A to Z and nothing else in lower case."""
    return translate(_raw_text(), string.ascii_uppercase, string.ascii_lowercase)


def doc_id() -> Column:
    """The id as a long."""
    return col("doc_id").cast("long").alias("doc_id")


def row_key() -> Column:
    """What finds a row again in a later scan, even if its id is null or has another text too."""
    return F.struct(doc_id(), xxhash64(_raw_text()).alias("text_hash")).alias("key")


def in_fold(folds: int, fold: int) -> Column:
    """Whether the CRC-32 of the id, written as text, leaves this remainder. False without an id."""
    remainder = crc32(col("doc_id").cast("string").cast("binary")) % folds
    return remainder.eqNullSafe(fold)


def select_and_rebalance(docs: DataFrame, *columns: Column | str) -> DataFrame:
    """Select columns for costly work. A corpus of a few megabytes is dealt over the cores."""
    cores = docs.sparkSession.sparkContext.defaultParallelism
    size = estimated_bytes(docs)
    rows = docs.select(*columns)
    if size >= cores * _SMALL_BYTES_PER_CORE:
        return rows
    return rows.repartition(min(cores, 1 + size // _SMALL_BYTES_PER_TASK))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """From now on, send rows to Python ``BATCH_BYTES`` at a time, unless a limit is set already.

    Spark's usual 10,000 rows of text are tens of megabytes, which every task holds outside the heap
    and again in its worker. A longer row still arrives whole.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, BATCH_BYTES)


@contextmanager
def limited_batches(spark: SparkSession) -> Iterator[None]:
    """``limit_batches`` for what is computed inside the block, and no longer."""
    was_set = spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is not None
    limit_arrow_batch_size(spark)
    try:
        yield
    finally:
        if not was_set:
            spark.conf.unset(_ARROW_BATCH_BYTES_CONF)


def map_slices(
    rows: DataFrame,
    function: Callable[[pa.RecordBatch], Mapping[str, Any]],
    schema: str,
    column: str = "text",
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Turn each bounded slice of the rows into the columns that ``schema`` names."""
    struct = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(struct)

    def map_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, column, max_bytes):
            yield pa.RecordBatch.from_pydict(function(batch), arrow_schema)

    map_task.__name__ = function.__name__
    return rows.mapInArrow(map_task, struct)


def text_score(score: Callable[[pa.Array], np.ndarray]) -> Column:
    """A number for each text, computed a bounded slice at a time."""

    @arrow_udf("double")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [[], *(score(texts[rows]) for rows in iter_slice_ranges(texts))]
            )
        )

    # Otherwise the optimizer copies the call into filters on its result and runs it twice.
    return score_texts.asNondeterministic()(sanitized_text())


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """The at most ``size`` distinct rows with the smallest hashes of their key.

    All but a few times that many are turned away where they lie, so the merge stays small.
    """
    draw = shiftrightunsigned(xxhash64(key), 11) / 2.0**53
    hopeful = rows.where(draw < _OVERSAMPLING_FACTOR * size / max(rows.count(), 1))
    return hopeful.distinct().orderBy(draw, *rows.columns).limit(size)


def join_with_bloom_filter(
    rows: DataFrame, notes: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join wide rows to notes about some of them; both have ``key``, the notes each key once.

    A Bloom filter of bounded size keeps most rows without a note out of the shuffle. It only
    saves work: as it fills up, the plan turns into a plain join. ``how`` is ``inner`` or ``left``.
    """
    words, may_have_key = _build_bloom_filter(notes)
    noted = rows.join(words, may_have_key, "left_semi").join(
        notes.hint("shuffle_hash"), "key", how
    )
    if how == "inner":
        return noted
    return noted.unionByName(
        rows.join(words, may_have_key, "left_anti"), allowMissingColumns=True
    )


def apply_dedup_flags(
    docs: DataFrame, verdicts: DataFrame, blanks_stay: bool = False
) -> DataFrame:
    """The documents that stay, by one ``kept`` flag for each ``key`` that has a duplicate.

    Rows without a verdict stay, and so does one of the rows that share a kept key. Pass
    ``blanks_stay`` if texts without words are nobody's duplicate, not even when a row is repeated.
    """
    judged = _raw_text().rlike(r"\S") if blanks_stay else lit(True)
    rows = docs.select(row_key(), judged.alias("judged"), F.struct("*").alias("row"))
    words, may_have_key = _build_bloom_filter(verdicts)
    is_suspect = may_have_key & col("judged")
    suspects = rows.join(words, is_suspect, "left_semi").dropDuplicates(["key"])
    cleared = suspects.join(verdicts.where(~col("kept")), "key", "left_anti")
    return rows.join(words, is_suspect, "left_anti").union(cleared).select("row.*")


def _raw_text() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def _build_bloom_filter(keys: DataFrame) -> tuple[DataFrame, Column]:
    """A Bloom filter as a small table, and the join condition that a row's key may be in it."""
    word = pmod(xxhash64("key"), lit(BLOOM_FILTER_WORDS))
    bit = "shiftleft(1L, int(shiftright(xxhash64(key), {}) & 63))"
    bits = expr(" | ".join(bit.format(shift) for shift in (32, 40, 48)))
    words = keys.groupBy(word.alias("_word")).agg(bit_or(bits).alias("_bits"))
    present = (word == col("_word")) & (col("_bits").bitwiseAND(bits) == bits)
    return broadcast(words), present
