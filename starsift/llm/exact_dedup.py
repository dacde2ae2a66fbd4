"""Exact deduplication using composable polynomial fingerprints and byte-level verification.

The fingerprint of bytes ``b`` is the sum of ``b[i] * BASE**i`` modulo a prime, so that of a
concatenation is ``f(left) + BASE**len(left) * f(right)``. The chunks of a large document can
therefore be hashed by different tasks, shifted by their offsets and summed.

Only documents that share a fingerprint are read again, and their chunks are compared one position
at a time. Hash collisions are resolved using the chunks that differ.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    greatest,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
)

from starsift.llm.documents import (
    apply_dedup_flags,
    join_with_bloom_filter,
    lowercase_text,
    row_key,
    text_bytes,
)
from starsift.llm.texts import flatten_bytes, lower_ascii
from starsift.plans.joins import lookup_join
from starsift.plans.workspace import TempTableManager

CHUNK_BYTES = 1 << 16
MODULUS = (1 << 61) - 1
BASE = 1_181_783_497_276_652_981

_LIMB_BITS = 31


def find_exact_duplicates(
    docs: DataFrame,
    carry: Sequence[str] = (),
    chunk_bytes: int = CHUNK_BYTES,
    modulus: int = MODULUS,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and the ``carry`` columns per row.

    Texts are compared after ASCII lowercasing, with null treated as empty. Exactly one row is kept
    per group, even among repeated rows: one with the largest id, where null ids sort lowest.
    The result does not depend on ``chunk_bytes`` or ``modulus``.
    """
    return _assign_duplicate_groups(docs, carry, chunk_bytes, modulus).select(
        "key.doc_id",
        "keep_id",
        "group_size",
        "kept",
        *(col(f"carried_{index}").alias(name) for index, name in enumerate(carry)),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows that ``find_exact_duplicates`` marks as kept, with all their columns."""
    duplicates = _assign_duplicate_groups(docs, (), CHUNK_BYTES, MODULUS).filter(
        col("group_size") > 1
    )
    dedup_flags = duplicates.groupBy("key").agg(bool_or("kept").alias("kept"))
    temp_tables = TempTableManager(docs.sparkSession, "copies")
    return apply_dedup_flags(
        docs, temp_tables.table(dedup_flags, "verdicts", keep=True)
    )


def compute_fingerprints(
    docs: DataFrame,
    carry: Sequence[str] = (),
    chunk_bytes: int = CHUNK_BYTES,
    modulus: int = MODULUS,
) -> DataFrame:
    """Return each row's ``key`` and ``fingerprint`` (byte length and hash of the lowercased text).

    The first chunk of each text is hashed map-side; only the remaining chunks are shuffled.
    """
    hash_at_offset = _make_chunk_hasher(chunk_bytes, modulus)
    passthrough_columns = {
        f"carried_{index}": docs[name] for index, name in enumerate(carry)
    }
    keyed_df = docs.select(
        row_key(),
        text_bytes(),
        *(c.alias(name) for name, c in passthrough_columns.items()),
    )
    head_hashes = keyed_df.select(
        "key",
        *passthrough_columns,
        length("text").alias("n_bytes"),
        hash_at_offset(substring("text", 1, chunk_bytes), lit(0)).alias("head"),
    )
    tail_hashes = (
        _explode_chunks(
            keyed_df.filter(length("text") > chunk_bytes).select("key", "text"),
            chunk_bytes,
        )
        .filter(col("chunk_no") > 0)
        .distinct()
        .select(
            "key", hash_at_offset("chunk", col("chunk_no") * chunk_bytes).alias("term")
        )
        .groupBy("key")
        .agg(F.sum(col("term").cast("decimal(20, 0)")).alias("tail"))
    )
    full_hash = ((col("head") + coalesce("tail", lit(0))) % modulus).cast("long")
    return head_hashes.join(tail_hashes, "key", "left").select(
        "key",
        *passthrough_columns,
        struct("n_bytes", full_hash.alias("hash")).alias("fingerprint"),
    )


def _assign_duplicate_groups(
    docs: DataFrame, carry: Sequence[str], chunk_bytes: int, modulus: int
) -> DataFrame:
    with TempTableManager(docs.sparkSession, "copies") as temp_tables:
        numbered_df = compute_fingerprints(
            docs, carry, chunk_bytes, modulus
        ).withColumn("row_no", monotonically_increasing_id())
        fingerprints, group_keys = temp_tables.table(
            numbered_df, "fingerprints", keep=True
        ), ["fingerprint"]
        groups = temp_tables.table(
            _aggregate_duplicate_groups(fingerprints, group_keys), "groups", keep=True
        )

        candidates = (
            lookup_join(fingerprints, groups, group_keys, "inner")
            .select("key", "fingerprint")
            .distinct()
        )
        texts = join_with_bloom_filter(
            docs.select(row_key(), "text"), temp_tables.table(candidates, "members")
        )
        chunks = _explode_chunks(
            texts.withColumn("text", lowercase_text().cast("binary")), chunk_bytes
        )
        mismatches = temp_tables.table(_find_mismatched_chunks(chunks), "disputed")
        if not mismatches.isEmpty():
            variants = temp_tables.table(
                _resolve_hash_collisions(chunks, mismatches), "variants", keep=True
            )
            fingerprints = lookup_join(fingerprints, variants, ["key"]).fillna(
                {"variant": ""}
            )
            group_keys = ["fingerprint", "variant"]
            groups = temp_tables.table(
                _aggregate_duplicate_groups(fingerprints, group_keys),
                "groups",
                keep=True,
            )

    canonical_row = coalesce("keeper", struct("key", "row_no"))
    return lookup_join(fingerprints, groups, group_keys).withColumns(
        {
            "keep_id": canonical_row["key"]["doc_id"],
            "group_size": coalesce("group_size", lit(1)),
            "kept": canonical_row["row_no"] == col("row_no"),
        }
    )


def _aggregate_duplicate_groups(df: DataFrame, group_keys: list[str]) -> DataFrame:
    """Return the size and canonical row of each group with two or more rows."""
    return (
        df.groupBy(*group_keys)
        .agg(
            count("*").alias("group_size"),
            F.max(struct("key", "row_no")).alias("keeper"),
        )
        .filter(col("group_size") > 1)
    )


def _explode_chunks(df: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode ``text`` into one row per chunk. An empty text produces one empty chunk."""
    starts = sequence(lit(1), greatest(length("text"), lit(1)), lit(chunk_bytes))
    chunks = transform(starts, lambda start: substring("text", start, chunk_bytes))
    return df.select("*", posexplode(chunks).alias("chunk_no", "chunk")).drop("text")


def _find_mismatched_chunks(chunks: DataFrame) -> DataFrame:
    """Return the chunk positions at which texts with the same fingerprint differ.

    Comparing the min and max allows partial aggregation within each task, so a group of any size
    needs only two chunks in memory.
    """
    return (
        chunks.groupBy("fingerprint", "chunk_no")
        .agg((F.min("chunk") != F.max("chunk")).alias("differs"))
        .filter("differs")
        .drop("differs")
    )


def _resolve_hash_collisions(chunks: DataFrame, mismatches: DataFrame) -> DataFrame:
    """Build a variant id per colliding text from the smallest key sharing each mismatched chunk."""
    chunk_keys = ["fingerprint", "chunk_no", "chunk"]
    mismatched_chunks = chunks.join(
        mismatches, ["fingerprint", "chunk_no"], "left_semi"
    )
    representatives = mismatched_chunks.groupBy(*chunk_keys).agg(
        F.min("key").alias("witness")
    )
    signature = sort_array(collect_set(struct("chunk_no", "witness")))
    return (
        lookup_join(mismatched_chunks, representatives, chunk_keys)
        .groupBy("key")
        .agg(to_json(signature).alias("variant"))
    )


def _make_chunk_hasher(chunk_bytes: int, modulus: int):
    """Return a UDF that maps a chunk and its byte offset to its term in the fingerprint sum."""

    @arrow_udf("long")
    def hash_chunks(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        powers = accumulate(
            range(chunk_bytes), lambda power, _: power * BASE % modulus, initial=1
        )
        # Split the powers into two limbs so each dot product with a chunk fits in 64 bits.
        high, low = np.divmod(
            np.fromiter(powers, np.uint64), np.uint64(1 << _LIMB_BITS)
        )
        for chunks, shifts in batches:
            data, offsets = flatten_bytes(chunks)
            terms = []
            for (start, end), shift in zip(
                pairwise(offsets.tolist()), shifts.to_pylist()
            ):
                chunk = lower_ascii(data[start:end]).astype(np.uint64)
                size = end - start
                chunk_hash = (int(high[:size] @ chunk) << _LIMB_BITS) + int(
                    low[:size] @ chunk
                )
                terms.append(chunk_hash * pow(BASE, shift, modulus) % modulus)
            yield pa.array(terms, pa.int64())

    return hash_chunks
