"""Streaming jobs over export lines. Each stores its checkpoint and tables in one folder."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, unix_micros
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from starsift.config import DEFAULTS, PrepareSettings
from starsift.operators.cleaning import flatten_records
from starsift.operators.versions import VERSION_COLUMNS
from starsift.plans.sizing import create_local_df
from starsift.schema import EXPORT_LINE_SCHEMA, KEY, LABEL
from starsift.sources.json_lines import (
    ACCEPTED,
    REJECTED,
    SKIPPED,
    STATUS,
    parse_lines,
    with_status,
)
from starsift.sources.tables import read_table
from starsift.sources.versioned import VersionedTable
from starsift.streaming.runtime import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    deduplicate_stream,
    start_stream,
    apply_batch_deltas,
)

_CHANGE_COLUMNS = ["state", "n_businesses", "n_high"]
_MIN_VERSION_SENTINEL = -(2**63)

# Building a pandas DataFrame dominates the cost of an update, so tasks reuse one for equal deltas.
_FRAME_CACHE: dict[tuple, pd.DataFrame] = {}
_MAX_CACHED_FRAMES = 4096


@dataclass(frozen=True)
class FlattenStream:
    """Deduplicates export lines by ``line_id`` and appends a labelled feature row for each."""

    spark: SparkSession
    folder: str
    settings: PrepareSettings = DEFAULTS.prepare

    def start(
        self, lines_df: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        """Start or resume the job.

        Accepted rows and rejected lines are partitions of one file sink, so they commit together.
        """
        flattened_df = self._flatten(
            deduplicate_stream(lines_df.select("line_id", "line"), "line_id")
        )
        writer = (
            flattened_df.writeStream.format("parquet")
            .partitionBy(STATUS)
            .option("path", self._path)
        )
        return start_stream(self.spark, writer, self.folder, trigger)

    def rows(self) -> DataFrame:
        """Return the feature rows written so far."""
        return with_status(self._stored(), ACCEPTED).drop("rejected_line")

    def quarantine(self) -> DataFrame:
        """Return the malformed lines quarantined so far."""
        return with_status(self._stored(), REJECTED).select("line_id", "rejected_line")

    @property
    def _path(self) -> str:
        return f"{self.folder}/lines"

    def _flatten(self, lines_df: DataFrame) -> DataFrame:
        parsed_df = parse_lines(lines_df, ["line_id"]).where(col(STATUS) != SKIPPED)
        return flatten_records(
            parsed_df, ["line_id", KEY, "rejected_line", STATUS], self.settings
        )

    def _stored(self) -> DataFrame:
        schema = self._flatten(
            create_local_df(self.spark, [], EXPORT_LINE_SCHEMA)
        ).schema
        return read_table(self.spark, self._path, "table of flattened lines", schema)


@dataclass(frozen=True)
class StateRateStream:
    """Maintains each state's share of highly rated businesses as records are added and updated.

    A new version must retract the one it replaces, which a streaming aggregation cannot do. The
    latest version of each business is therefore kept in keyed state, and each batch applies only
    the resulting deltas to the totals. Each business has one small row in the state store, and a
    batch reads and writes only the rows for the businesses it contains.
    """

    spark: SparkSession
    folder: str
    settings: PrepareSettings = DEFAULTS.prepare

    def start(
        self, lines_df: DataFrame, trigger: Trigger = AVAILABLE_NOW_TRIGGER
    ) -> StreamingQuery:
        """Start or resume the job."""
        records_df = parse_lines(lines_df, VERSION_COLUMNS).where(col(KEY).isNotNull())
        deltas_df = (
            flatten_records(records_df, [KEY, *VERSION_COLUMNS], self.settings)
            .select(KEY, *VERSION_COLUMNS, "state", LABEL)
            .withColumn("exported_at", unix_micros("exported_at"))
            .fillna(dict.fromkeys(VERSION_COLUMNS, _MIN_VERSION_SENTINEL))
            .transform(lambda df: df.mapInPandas(_deduplicate_batches, df.schema))
            # Pack the fields into one column, since each column is converted to pandas per business.
            .select(
                KEY, concat_ws(" ", *VERSION_COLUMNS, LABEL, "state").alias("version")
            )
            .groupBy(KEY)
            .applyInPandasWithState(
                _upsert_version_state,
                "state string, n_businesses bigint, n_high bigint",
                "exported_at bigint, line_id bigint, state string, is_high int",
                "append",
                GroupStateTimeout.NoTimeout,
            )
        )
        writer = deltas_df.writeStream.foreachBatch(self.apply_batch)
        return start_stream(self.spark, writer, self.folder, trigger)

    def rates(self) -> DataFrame:
        """Return the current ``n_businesses``, ``n_high`` and highly rated share per state."""
        return self._rates.read_or_empty()

    def apply_batch(self, deltas_df: DataFrame, batch_id: int) -> None:
        """Add a micro-batch's deltas to the totals. Idempotent on replay."""
        totals_df = apply_batch_deltas(
            self._rates, batch_id, deltas_df, ["state"]
        ).where("n_businesses > 0")
        share = col("n_high") / col("n_businesses")
        self._rates.write(batch_id, totals_df.withColumn(f"{LABEL}_share", share))

    @property
    def _rates(self) -> VersionedTable:
        schema = (
            f"state string, n_businesses bigint, n_high bigint, {LABEL}_share double"
        )
        return VersionedTable(self.spark, f"{self.folder}/rates", schema)


def _deduplicate_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Drop stale versions before the shuffle so a frequently exported business is not a hot key."""
    for batch in batches:
        yield batch.sort_values(list(VERSION_COLUMNS)).drop_duplicates(KEY, keep="last")


def _upsert_version_state(
    _: tuple, batches: Iterator[pd.DataFrame], group_state: GroupState
) -> Iterator[pd.DataFrame]:
    """Upsert a business's latest version, emitting deltas that add it and retract the old one."""
    *version, state, is_high = max(
        _parse_version(text) for batch in batches for text in batch["version"].tolist()
    )
    deltas = [(state, 1, is_high)]
    if group_state.exists:
        *previous_version, previous_state, was_high = group_state.get
        if version <= previous_version:
            return
        deltas.append((previous_state, -1, -was_high))
    group_state.update((*version, state, is_high))
    yield _get_cached_frame(*deltas)


def _parse_version(text: str) -> tuple[int, int, str, int]:
    exported_at, line_id, is_high, state = text.split(" ", 3)
    return int(exported_at), int(line_id), state, int(is_high)


def _get_cached_frame(*deltas: tuple[str, int, int]) -> pd.DataFrame:
    if deltas not in _FRAME_CACHE:
        if len(_FRAME_CACHE) >= _MAX_CACHED_FRAMES:
            _FRAME_CACHE.clear()
        _FRAME_CACHE[deltas] = pd.DataFrame(list(deltas), columns=_CHANGE_COLUMNS)
    return _FRAME_CACHE[deltas]
