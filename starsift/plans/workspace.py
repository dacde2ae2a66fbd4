"""Checkpoints and intermediate tables on shared storage, where they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starsift.sources.files import locate

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, setting it on the SparkContext if unset.

    Falls back to a temporary directory only in local mode.
    """
    sc = spark.sparkContext
    active_dir = sc.getCheckpointDir()
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or active_dir
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="starsift-")
    if not active_dir:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/starsift/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame, preserving its partitioning and row order."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize(
    df: DataFrame, prefix: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write to Parquet and read back, enabling column pruning and accurate size statistics."""
    spark = df.sparkSession
    path = new_temp_path(spark, prefix)
    df.write.parquet(path, partitionBy=list(partition_by))
    return spark.read.schema(df.schema).parquet(path)


class TempTableManager:
    """Manages a multi-step job's intermediate tables so each can be dropped after use.

    Exiting the ``with`` block drops every table that was not written with ``keep=True``. Only
    directories written by this instance can be dropped.
    """

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._spark = spark
        self._purpose = prefix
        self._written: dict[DataFrame, str] = {}

    def __enter__(self) -> TempTableManager:
        return self

    def __exit__(self, *_) -> None:
        self.drop(*self._written)

    def table(self, df: DataFrame, name: str, keep: bool = False) -> DataFrame:
        """Materialize the DataFrame as Parquet and clean up its upstream shuffle files."""
        path = new_temp_path(self._spark, f"{self._purpose}-{name}")
        previous_setting = self._spark.conf.get(_SHUFFLE_CLEANUP_KEY)
        self._spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
        try:
            df.write.parquet(path)
        finally:
            self._spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)
        table = self._spark.read.schema(df.schema).parquet(path)
        if not keep:
            self._written[table] = path
        return table

    def drop(self, *tables: DataFrame) -> None:
        """Delete the tables' files. Call only when no later step reads them."""
        for table in tables:
            file_system, path = locate(self._spark, self._written.pop(table))
            file_system.delete(path, True)
