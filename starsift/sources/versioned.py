"""A versioned Parquet table with atomic commits, so an interrupted write cannot corrupt it."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from starsift.plans.sizing import create_local_df
from starsift.sources.files import list_complete_folders, mark_complete, glob_paths
from starsift.sources.tables import Schema, read_table, write_table


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as ``<path>/version=<n>`` folders, each visible only once marked complete.

    Earlier versions are retained for readers that still use them.
    """

    spark: SparkSession
    path: str
    schema: Schema | None = None

    def latest_version(self, before: int | None = None) -> int | None:
        """Return the latest committed version, optionally limited to those below ``before``."""
        if before and list_complete_folders(self.spark, self.folder(before - 1)):
            return before - 1
        folders = list_complete_folders(self.spark, self.folder("*"))
        versions = map(_parse_version, folders)
        return max((n for n in versions if before is None or n < before), default=None)

    def read(self, version: int | None = None) -> DataFrame:
        """Read the given version of the table, defaulting to the latest."""
        version = self.latest_version() if version is None else version
        if version is None:
            raise FileNotFoundError(f"No complete version of the table at {self.path}")
        return read_table(
            self.spark, self.folder(version), "table version", self.schema
        )

    def read_or_empty(self) -> DataFrame:
        """Read the latest version if any, else return an empty DataFrame with the table schema."""
        version = self.latest_version()
        return (
            create_local_df(self.spark, [], self.schema)
            if version is None
            else self.read(version)
        )

    def write(self, version: int, df: DataFrame) -> DataFrame:
        """Write and commit a version, overwriting any earlier attempt."""
        written_df = write_table(df, self.folder(version))
        mark_complete(self.spark, self.folder(version))
        return written_df

    @contextmanager
    def new_version(self) -> Iterator[str]:
        """Yield a new version folder and commit its tables atomically if the block succeeds."""
        existing_paths = glob_paths(self.spark, self.folder("*"))
        folder = self.folder(max(map(_parse_version, existing_paths), default=-1) + 1)
        yield folder
        mark_complete(self.spark, folder)

    def folder(self, version: int | str) -> str:
        """Return the folder path for a version."""
        return f"{self.path}/version={version}"


def _parse_version(folder: str) -> int:
    return int(folder.rpartition("=")[2])
