"""Resolve the latest version of each business from a snapshot and incremental exports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, lit, max_by, struct, when

from starsift.schema import KEY

# Versions are ordered by export time, then line number. Snapshot rows have neither and rank oldest.
VERSION_COLUMNS = ("exported_at", "line_id")

UNCHANGED = "kept"
UPDATED = "updated"
INSERTED = "inserted"


def get_latest_versions(versions_df: DataFrame) -> DataFrame:
    """Return the latest row per business. Partial aggregation handles keys with many versions."""
    fields = struct(*[name for name in versions_df.columns if name != KEY])
    latest = max_by(fields, struct(*VERSION_COLUMNS)).alias("latest")
    return versions_df.groupBy(KEY).agg(latest).select(KEY, "latest.*")


def as_first_version(snapshot_df: DataFrame) -> DataFrame:
    """Add the version and origin columns that ``merge_versions`` expects to a typed snapshot."""
    return snapshot_df.withColumns(
        {
            "exported_at": lit(None).cast("timestamp"),
            "line_id": lit(None).cast("bigint"),
            "origin": lit(UNCHANGED),
        }
    )


def merge_versions(current_df: DataFrame, updates_df: DataFrame) -> DataFrame:
    """Upsert the output of ``get_latest_versions`` into the current table, replacing whole records.

    Each side is filtered using only the other's keys and versions, so no record is shuffled twice.
    Both have one row per business, so neither join can be skewed. When ``updates_df`` is small,
    the current records pass through without a shuffle.
    """
    version = struct(*VERSION_COLUMNS)
    update_versions_df = updates_df.select(
        col(KEY).alias("_key"), version.alias("_version")
    )
    keys_match = col(KEY) == col("_key")
    matched_versions_df = (
        current_df.join(update_versions_df, keys_match, "left_semi")
        .groupBy(KEY)
        .agg(
            F.max(version).alias("_version"),
            bool_or(col("origin") != INSERTED).alias("_in_snapshot"),
        )
    )
    upserts_df = (
        updates_df.join(matched_versions_df, KEY, "left")
        .filter(col("_version").isNull() | (version >= col("_version")))
        .withColumn("origin", when(col("_in_snapshot"), UPDATED).otherwise(INSERTED))
        .drop("_version", "_in_snapshot")
    )
    unchanged_df = current_df.join(
        update_versions_df, keys_match & (version <= col("_version")), "left_anti"
    )
    return unchanged_df.unionByName(upserts_df)
