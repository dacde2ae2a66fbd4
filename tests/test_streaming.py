"""Streams give the batch answer whatever the order of arrival, and across stops and replays."""

import json
import re
from datetime import datetime
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from starsift.queries import streams, streams_sql
from starsift.schema import EXPORT_LINE_SCHEMA
from starsift.streaming.exports import FlattenStream, StateRateStream
from starsift.streaming.runtime import read_stream
from tests.support import assert_same_rows, run_sql, collect_sorted_tuples

parametrize_streams = pytest.mark.parametrize(
    ("query", "source", "statement"),
    [
        (
            streams.stream_flatten_businesses,
            "business_lines",
            streams_sql.FLATTENED_LINES,
        ),
        (streams.stream_state_rates, "business_lines", streams_sql.CURRENT_STATE_RATES),
        (streams.stream_score_what_if, "scenarios", streams_sql.STREAMED_ANSWERS),
        (streams.stream_daily_metrics, "model_scores", streams_sql.DAILY_METRICS),
    ],
    ids=["flatten", "state_rates", "what_if", "daily_metrics"],
)


def make_data_dir_with_empty_source(data_dir, source, folder):
    """A data folder like ``data_dir``, but with an empty folder in place of one table."""
    inbox = folder / f"{source}.parquet"
    inbox.mkdir(parents=True)
    for path in Path(data_dir).glob("*.parquet"):
        if path.name != inbox.name:
            (folder / path.name).symlink_to(path)
    return inbox


def delete_checkpoint_commit(output, batch_id):
    """Leave the checkpoint as a crash between writing a batch and committing it would."""
    for name in (str(batch_id), f".{batch_id}.crc"):
        (output / "checkpoint" / "commits" / name).unlink(missing_ok=True)


@parametrize_streams
def test_any_order_with_stops_and_a_replay(
    spark, awkward_data, tmp_path, query, source, statement
):
    inbox = make_data_dir_with_empty_source(awkward_data, source, tmp_path / "data")
    output = tmp_path / "out"
    table = pq.read_table(f"{awkward_data}/{source}.parquet")
    deliveries = np.array_split(np.random.default_rng(0).permutation(table.num_rows), 3)
    for batch_id, rows in enumerate(deliveries):
        pq.write_table(table.take(rows), inbox / f"delivery-{batch_id}.parquet")
        result = query(spark, str(inbox.parent), str(output))
        if batch_id == 1:
            delete_checkpoint_commit(output, batch_id)
    assert_same_rows(result, run_sql(statement, awkward_data))


@parametrize_streams
def test_nothing_has_arrived_yet(spark, small_data, tmp_path, query, source, statement):
    inbox = make_data_dir_with_empty_source(small_data, source, tmp_path / "data")
    assert_same_rows(
        query(spark, str(inbox.parent)), run_sql(statement, small_data).slice(0, 0)
    )


def test_malformed_lines_are_quarantined_once(spark, awkward_data, tmp_path):
    job = FlattenStream(spark, str(tmp_path))
    lines = read_stream(
        spark, f"{awkward_data}/business_lines.parquet", EXPORT_LINE_SCHEMA
    )
    job.start(lines).awaitTermination()
    quarantine = job.quarantine().toPandas()
    assert quarantine.line_id.is_unique
    assert '{"business_id":"with-a-tail"} tail' in set(quarantine.rejected_line)


def test_each_business_has_one_state_row_with_its_latest_version(spark, tmp_path):
    def deliver(*versions):
        # Made-up export lines.
        rows = [
            (
                line_id,
                day and datetime(2024, 1, day),
                json.dumps(dict(zip(fields, record))),
            )
            for line_id, day, *record in versions
        ]
        lines = spark.createDataFrame(
            rows, "line_id bigint, exported_at timestamp, line string"
        )
        lines.coalesce(2).write.mode("append").parquet(
            f"{tmp_path}/business_lines.parquet"
        )
        return collect_sorted_tuples(
            streams.stream_state_rates(spark, str(tmp_path), f"{tmp_path}/out")
        )

    fields = "business_id", "state", "stars"
    first = deliver((1, 2, "a", "PA", 5), (2, 2, "b", "NV", 3), (3, None, "c", "NV", 4))
    assert first == [("NV", 2, 1, 0.5), ("PA", 1, 1, 1.0)]
    moved = (4, 3, "a", "NV", 2)
    late = (5, 1, "b", "FL", 5)
    repeated = (3, None, "c", "NV", 4)
    assert deliver(moved, late, repeated) == [("NV", 3, 1, 1 / 3)]
    stored = spark.read.format("statestore").load(f"{tmp_path}/out/checkpoint")
    held = stored.select("key.business_id", "value.groupState.*").drop("exported_at")
    assert collect_sorted_tuples(held) == [
        ("a", 4, "NV", 0),
        ("b", 2, "NV", 0),
        ("c", 3, "NV", 1),
    ]


def test_a_version_reaches_its_business_whole_in_one_column(spark, tmp_path, capsys):
    # Made-up export lines.
    versions = [
        (9, "a", "PA"),
        (10, "a", "new  south 1"),
        (-3, "b", "é"),
        (-20, "b", "NV"),
    ]
    for line_id, key, state in versions:
        line = json.dumps({"business_id": key, "state": state, "stars": 5})
        pq.write_table(
            pa.table({"line_id": [line_id], "line": [line]}), tmp_path / f"{line_id}"
        )
    job = StateRateStream(spark, f"{tmp_path}/_out")
    query = job.start(read_stream(spark, str(tmp_path), EXPORT_LINE_SCHEMA))
    query.awaitTermination()
    assert collect_sorted_tuples(job.rates()) == [
        ("NEW SOUTH 1", 1, 1, 1.0),
        ("É", 1, 1, 1.0),
    ]
    query.explain()
    assert re.search(
        r"_replace_version\(business_id#\d+, version#\d+\)", capsys.readouterr().out
    )
