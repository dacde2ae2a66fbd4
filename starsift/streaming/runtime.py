"""Shared streaming utilities: file sources, triggers, state stores and result tables."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from starsift.sources.files import is_file, require_path
from starsift.sources.versioned import VersionedTable

# Keyword arguments of DataStreamWriter.trigger, such as {"processingTime": "1 minute"}.
Trigger = Mapping[str, Any]
AVAILABLE_NOW_TRIGGER: Trigger = {"availableNow": True}

_STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_STATE_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_stream(
    spark: SparkSession, path: str, schema: str, max_files_per_batch: int | None = None
) -> DataFrame:
    """Read a Parquet folder or a single Parquet file as a stream with an explicit schema."""
    require_path(spark, path, "stream input")
    if is_file(spark, path):
        # The file source accepts only folders and globs, so wrap the file name in a glob.
        folder, slash, name = path.rpartition("/")
        path = f"{folder}{slash}{{{name}}}"
    reader = spark.readStream.schema(schema)
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    return reader.parquet(path)


def deduplicate_stream(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream on an integer key, no matter how late the duplicates arrive.

    Spark's streaming deduplication has no map-side combine, so every copy of a hot key would be
    shuffled to one task. Duplicates within each Arrow batch are therefore dropped first.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.take(np.unique(batch[key].to_numpy(), return_index=True)[1])

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates([key])


def start_stream(
    spark: SparkSession, writer: DataStreamWriter, folder: str, trigger: Trigger
) -> StreamingQuery:
    """Start a job, or resume it from the checkpoint in its folder.

    There is no watermark, so late data is never dropped and state grows without bound. Unless the
    session configures a state store provider, state is kept in RocksDB rather than on the heap.
    """
    writer = writer.option("checkpointLocation", f"{folder}/checkpoint").trigger(
        **trigger
    )
    if spark.conf.get(_STATE_PROVIDER_KEY, None):
        return writer.start()
    spark.conf.set(_STATE_PROVIDER_KEY, _ROCKSDB_STATE_PROVIDER)
    try:
        return writer.start()
    finally:
        spark.conf.unset(_STATE_PROVIDER_KEY)


def apply_batch_deltas(
    table: VersionedTable, batch_id: int, deltas_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the table's counts with a micro-batch's deltas added.

    Deltas are applied to the version preceding the batch, so a replay is not double-counted.
    """
    previous_version = table.latest_version(before=batch_id)
    if previous_version is not None:
        deltas_df = deltas_df.unionByName(
            table.read(previous_version).select(*deltas_df.columns)
        )
    count_columns = [name for name in deltas_df.columns if name not in keys]
    return deltas_df.groupBy(*keys).agg(
        *[F.sum(name).alias(name) for name in count_columns]
    )
