"""Size checks that guard every broadcast and collect."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Parquet splits only at row group boundaries, so less data per core than this leaves cores idle.
BYTES_PER_BUSY_CORE = 64 * 1024 * 1024


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate without triggering a job."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the rows are within the session's ``spark.sql.autoBroadcastJoinThreshold``."""
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def is_small(rows: DataFrame) -> bool:
    """Return whether the input is too small for its file splits to keep all cores busy."""
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return estimated_bytes(rows) < parallelism * BYTES_PER_BUSY_CORE


def spread(rows: DataFrame, *unique_key: str) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    A large input already has enough splits and is not shuffled. Hash partitioning by a key avoids
    the sort that round-robin partitioning requires.
    """
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(parallelism, *unique_key) if is_small(rows) else rows


def collect_bounded(rows: DataFrame, max_rows: int, description: str) -> pa.Table:
    """Collect to an Arrow table, raising rather than truncating if it exceeds ``max_rows``."""
    table = rows.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise ValueError(f"Expected at most {max_rows:,} {description}")
    return table


def create_local_df(
    spark: SparkSession, records: Iterable[Mapping[str, Any]], schema: str | StructType
) -> DataFrame:
    """Create a DataFrame from a few driver-side records, such as parameters or trial results."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    table = pa.Table.from_pylist(list(records), schema=to_arrow_schema(struct))
    return spark.createDataFrame(table, struct)


def materialize_bounded(rows: DataFrame, max_rows: int, description: str) -> DataFrame:
    """Materialize a result of at most ``max_rows`` on the driver for broadcasting or reuse."""
    return rows.sparkSession.createDataFrame(
        collect_bounded(rows, max_rows, description), rows.schema
    )
