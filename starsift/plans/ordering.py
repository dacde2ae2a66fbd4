"""Ranks and running totals over groups too large for one task.

A window partitioned by class or model sorts each group in a single task. These helpers
range-partition the rows instead. Windows run within each range partition, and only one summary
row per partition is needed to carry totals forward to the next.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc_nulls_last,
    explode,
    first,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    struct,
)

from starsift.plans.joins import with_size_stats
from starsift.plans.workspace import materialize

RANGE_PARTITION_ID = "_slice"
DUPLICATES_PER_RUN = 100_000

SortOrder = Sequence[Column | str]


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the ordered window with a frame from its first row through the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def assign_range_partitions(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder
) -> DataFrame:
    """Add ``RANGE_PARTITION_ID``, which is non-decreasing along ``order_by`` within each group.

    Each plan resamples the partition bounds, so checkpoint the result before reusing it.
    """
    return df.repartitionByRange(*group_cols, *order_by).withColumn(
        RANGE_PARTITION_ID, spark_partition_id()
    )


def repartition_by_range_id(partitioned_df: DataFrame) -> DataFrame:
    """Repartition directly by range ID for windowing. Hashing would put several ranges in one task."""
    n_partitions = partitioned_df.sparkSession._jconf.numShufflePartitions()
    return partitioned_df.repartitionById(n_partitions, col(RANGE_PARTITION_ID))


def with_running_totals(
    partitioned_df: DataFrame,
    group_cols: Sequence[str],
    order_by: SortOrder,
    weight_cols: Sequence[str],
) -> DataFrame:
    """Add ``running_<weight>``, including the current row, and the group's ``total_<weight>``.

    The input must be the checkpointed output of ``assign_range_partitions``.
    """
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy(RANGE_PARTITION_ID).rowsBetween(
        Window.unboundedPreceding, -1
    )
    # One offset row per group and partition holds the sum of the preceding partitions.
    offsets_df = (
        partitioned_df.groupBy(*group_cols, RANGE_PARTITION_ID)
        .agg(*[F.sum(name).alias(name) for name in weight_cols])
        .select(
            *group_cols,
            RANGE_PARTITION_ID,
            lit(True).alias("_opening"),
            *[
                F.sum(name).over(group_window).alias(f"total_{name}")
                for name in weight_cols
            ],
            *[F.sum(name).over(preceding_window).alias(name) for name in weight_cols],
        )
    )
    running_window = cumulative_frame(
        Window.partitionBy(*group_cols, RANGE_PARTITION_ID).orderBy(
            desc_nulls_last("_opening"), *order_by
        )
    )
    return (
        repartition_by_range_id(
            partitioned_df.unionByName(offsets_df, allowMissingColumns=True)
        )
        .withColumns(
            {
                f"running_{name}": F.sum(name).over(running_window)
                for name in weight_cols
            }
            | {
                f"total_{name}": first(f"total_{name}").over(running_window)
                for name in weight_cols
            }
        )
        .filter(col("_opening").isNull())
        .drop("_opening", RANGE_PARTITION_ID)
    )


def with_row_number(
    df: DataFrame, group_cols: Sequence[str], order_by: SortOrder, output_col: str
) -> DataFrame:
    """Add a consecutive 1-based row number within each group, shuffling the rows only once.

    Rows get consecutive IDs within each sorted partition, and a small table of offsets converts
    those IDs to row numbers.
    """
    materialized_df = materialize(
        assign_range_partitions(df, group_cols, order_by)
        .sortWithinPartitions(*group_cols, *order_by)
        .withColumns(
            {
                "_id": monotonically_increasing_id(),
                "_part": struct(*group_cols, RANGE_PARTITION_ID),
            }
        ),
        "numbered",
    )
    group_window = Window.partitionBy(
        *[col("_part")[group_col] for group_col in group_cols]
    )
    running_count = F.sum(count("*")).over(
        cumulative_frame(group_window.orderBy("_part"))
    )
    offsets_df = materialized_df.groupBy("_part").agg(
        (running_count - F.max("_id")).alias("_shift")
    )
    return materialized_df.join(with_size_stats(offsets_df, "shifts"), "_part").select(
        *df.columns, (col("_id") + col("_shift")).alias(output_col)
    )


def with_duplicate_index(
    df: DataFrame, output_col: str, run_length: int = DUPLICATES_PER_RUN
) -> DataFrame:
    """Add a 0-based index within each set of duplicate rows, without moving them all to one task.

    Duplicates are counted and then regenerated in runs of up to ``run_length`` rows. Runs after
    the first are repartitioned across tasks.
    """
    counts_df = df.groupBy(*df.columns).agg((count("*") - 1).alias("_last"))
    overflow_starts = sequence(lit(run_length).cast("long"), "_last", lit(run_length))
    overflow_runs_df = (
        counts_df.filter(col("_last") >= run_length)
        .withColumn("_first", explode(overflow_starts))
        .repartition(df.sparkSession._jconf.numShufflePartitions())
    )
    runs_df = counts_df.withColumn("_first", lit(0).cast("long")).union(
        overflow_runs_df
    )
    indices = sequence("_first", least("_last", col("_first") + run_length - 1))
    return runs_df.select(*df.columns, explode(indices).alias(output_col))


def get_top_n(df: DataFrame, order_by: SortOrder, n: int) -> DataFrame:
    """Return the top ``n`` rows with a leading 1-based ``rank``, ranking only those in one task."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("rank"), "*"
    )
