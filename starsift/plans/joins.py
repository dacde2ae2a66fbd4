"""Many-to-one joins that handle skewed join keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    sequence,
    spark_partition_id,
    struct,
)

from starsift.plans.sizing import fits_broadcast
from starsift.plans.workspace import checkpoint, materialize

ROWS_PER_SALT = 200_000

# Any key outside the 10,000 most frequent accounts for less than 1/10,000 of the rows.
_MAX_HOT_KEYS = 10_000
_MAX_SALTS = 10_000
_SAMPLED_ROWS_PER_SALT = 200


def with_size_stats(df: DataFrame, name: str) -> DataFrame:
    """Materialize an aggregate if needed so that ``lookup_join`` does not overestimate its size."""
    return df if fits_broadcast(df) else materialize(df, name)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "left",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, which must have one row per join key.

    Broadcast ``lookup_df`` if it fits the broadcast threshold. If only ``df`` fits, first filter
    ``lookup_df`` to the matching keys. Otherwise, salt each hot key in proportion to its row count.
    ``how`` must be ``left`` or ``inner``.
    """
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), list(on), how)
    if fits_broadcast(df):
        matched_df = lookup_df.join(
            broadcast(df.select(*on).distinct()), list(on), "left_semi"
        )
        # Even a few rows may be too wide to broadcast.
        matched_df = with_size_stats(matched_df, "wanted")
        return df.join(
            broadcast(matched_df) if fits_broadcast(matched_df) else matched_df,
            list(on),
            how,
        )

    hot_keys_df = _estimate_hot_keys(df, on, rows_per_salt)
    keys_match = struct(*on).eqNullSafe(col("_hot_key"))
    n_salts = coalesce("_salts", lit(1))
    # Salt by input partition ID: unlike a row hash, it also spreads out exact duplicates.
    salted_df = df.join(broadcast(hot_keys_df), keys_match, "left").select(
        *df.columns, (spark_partition_id() % n_salts).alias("_salt")
    )
    salted_lookup_df = lookup_df.join(
        broadcast(hot_keys_df), keys_match, "left"
    ).select(*lookup_df.columns, explode(sequence(lit(0), n_salts - 1)).alias("_salt"))
    return salted_df.join(salted_lookup_df, [*on, "_salt"], how).drop("_salt")


def _estimate_hot_keys(
    df: DataFrame, on: Sequence[str], rows_per_salt: int
) -> DataFrame:
    """Estimate hot keys and their salt counts. This affects only the plan, never the join result."""
    fraction = min(1.0, _SAMPLED_ROWS_PER_SALT / rows_per_salt)
    n_salts = least(ceil(col("count") / (fraction * rows_per_salt)), lit(_MAX_SALTS))
    return checkpoint(
        df.select(*on)
        .sample(fraction, seed=0)
        .groupBy(*on)
        .count()
        .select(struct(*on).alias("_hot_key"), n_salts.cast("int").alias("_salts"))
        .filter(col("_salts") > 1)
        .orderBy(desc("_salts"))
        .limit(_MAX_HOT_KEYS)
    )
