"""Incremental upserts of new exports into the raw business table."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from starsift.operators.cleaning import type_snapshot
from starsift.operators.versions import (
    VERSION_COLUMNS,
    as_first_version,
    get_latest_versions,
    merge_versions,
)
from starsift.plans.sizing import estimated_bytes, spread
from starsift.plans.workspace import TempTableManager
from starsift.schema import KEY, RECORD_FIELDS
from starsift.sources.json_lines import REJECTED, SKIPPED, STATUS, parse_lines
from starsift.sources.tables import write_table
from starsift.sources.versioned import VersionedTable


@dataclass(frozen=True)
class BusinessTable:
    """A merge-on-read table stored as a full base version plus one delta per later batch.

    The table is compacted only when the delta count would exceed ``max_deltas`` or the deltas
    exceed ``max_delta_share`` of the base size. A write becomes visible only once it is complete.
    """

    spark: SparkSession
    path: str
    max_deltas: int = 16
    max_delta_share: float = 0.5

    def latest_version(self) -> int | None:
        """Return the latest committed version number, or None if there is none."""
        versions = (table.latest_version() for table in (self._full, self._deltas))
        return max(
            (version for version in versions if version is not None), default=None
        )

    def read(self) -> DataFrame:
        """Return the latest record for each business."""
        return _merge_deltas(self._full.read(), self._pending())

    def start(self, snapshot: DataFrame, updates: DataFrame | None = None) -> None:
        """Write version 0 from a snapshot of string columns, merging in any initial updates."""
        typed_df = as_first_version(
            type_snapshot(spread(snapshot.select(*RECORD_FIELDS)))
        )
        self._full.write(
            0, typed_df if updates is None else merge_versions(typed_df, updates)
        )

    def add(self, updates: DataFrame) -> None:
        """Write updates (one record per business) as a delta, or compact if a limit is reached."""
        base_df = self._full.read()
        deltas = self._pending()
        exceeds_size_limit = sum(
            map(estimated_bytes, deltas)
        ) > self.max_delta_share * estimated_bytes(base_df)
        if exceeds_size_limit or len(deltas) >= self.max_deltas:
            self._full.write(
                self.latest_version() + 1, _merge_deltas(base_df, [*deltas, updates])
            )
        else:
            self._deltas.write(self.latest_version() + 1, updates)

    @property
    def _full(self) -> VersionedTable:
        return VersionedTable(self.spark, self.path)

    @property
    def _deltas(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.path}/deltas")

    def _pending(self) -> list[DataFrame]:
        versions = range(self._full.latest_version() + 1, self.latest_version() + 1)
        return [self._deltas.read(version) for version in versions]


def _merge_deltas(base_df: DataFrame, deltas: list[DataFrame]) -> DataFrame:
    if not deltas:
        return base_df
    return merge_versions(
        base_df, get_latest_versions(reduce(DataFrame.unionByName, deltas))
    )


def upsert_batch(
    lines: DataFrame,
    table: BusinessTable,
    quarantine_path: str,
    snapshot: DataFrame | None = None,
) -> DataFrame:
    """Upsert export lines and return the table, initializing it from ``snapshot`` if it is new.

    The latest version of each business is kept, so batches may arrive out of order or be replayed.
    Malformed lines and records without an id go to ``<quarantine_path>/merge=<version>``.
    Readers see the previous version until the new one is committed.
    """
    latest_version = table.latest_version()
    if latest_version is None and snapshot is None:
        raise FileNotFoundError(
            f"No table of businesses at {table.path}, and no snapshot"
        )
    has_id = col(KEY).isNotNull()
    parsed_df = (
        parse_lines(spread(lines), [*VERSION_COLUMNS, "line"])
        .filter(col(STATUS) != SKIPPED)
        .withColumn("line", when(~has_id, col("line")))
        .drop("rejected_line")
    )
    with TempTableManager(table.spark, "upsert") as temp_tables:
        batch_df = temp_tables.table(parsed_df, "delivery")
        reason = when(col(STATUS) == REJECTED, "malformed").otherwise("no id")
        invalid_df = batch_df.filter(~has_id).select(
            *VERSION_COLUMNS, "line", reason.alias("reason")
        )
        write_table(
            invalid_df,
            f"{quarantine_path}/merge={0 if latest_version is None else latest_version + 1}",
        )
        updates = get_latest_versions(
            batch_df.filter(has_id).select(*RECORD_FIELDS, *VERSION_COLUMNS)
        )
        if latest_version is None:
            table.start(snapshot, updates)
        else:
            table.add(updates)
    return table.read()
