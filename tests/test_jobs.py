"""End-to-end tests for job outputs, reruns and failures. The malformed lines are synthetic."""

import json
import math
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from starsift import cli
from starsift.config import DEFAULTS, apply_overrides
from starsift.jobs.predict import score_snapshot
from starsift.jobs.train import run_training
from starsift.jobs.upsert import BusinessTable, upsert_batch
from starsift.operators.encoding import Encoder
from starsift.operators.sampling import assign_splits
from starsift.operators.scoring import ModelSet, score_all_models
from starsift.queries import records, records_sql
from starsift.queries.inputs import read_modeling_table
from starsift.sources.model_store import MissingModelError, load_models, save_models
from starsift.sources.tables import read_named_table, write_report, write_table
from tests.support import assert_same_rows, run_sql, collect_sorted_tuples

SMALL_SEARCH_CONFIG = """
seed = 7
split = { folds = 2 }
network = { epochs = 3 }
sweep = { epochs = 2 }

[grids]
dt = { max_depth = [2, 4], min_leaf_rows = [5] }
rf = { max_depth = [4], n_trees = [5, 10] }
xgb = { learning_rate = [0.3], max_depth = [2, 3], n_rounds = [6] }
"""


@pytest.fixture(scope="module")
def config_file(tmp_path_factory):
    path = tmp_path_factory.mktemp("config") / "small.toml"
    path.write_text(SMALL_SEARCH_CONFIG)
    return str(path)


@pytest.fixture
def export_file(tmp_path):
    path = tmp_path / "export.jsonl"
    record = {"business_id": "a", "stars": 4.5, "hours": {"Sunday": "9:0-17:0"}}
    path.write_text("\r\n".join([json.dumps(record), "", '{"business_id":"cut', "[]"]))
    return str(path)


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_write_report_round_trips_and_overwrites(spark, tmp_path, file_format):
    strings = [None, "", " padded ", 'a,"b"\\', "two\nlines", "é"]
    df = spark.createDataFrame(
        [(t, 0.1 + 0.2, None) for t in strings], "t string, x double, n int"
    )
    write_report(df.limit(1), str(tmp_path / "report"), file_format)
    assert collect_sorted_tuples(
        write_report(df, str(tmp_path / "report"), file_format)
    ) == collect_sorted_tuples(df)


def test_ingest_overwrites_previous_export(spark, small_data, awkward_data, out):
    records.ingest_business_lines(spark, awkward_data, out.root)
    second_df = records.ingest_business_lines(spark, small_data, out.root)
    assert_same_rows(second_df, run_sql(records_sql.INGESTED_RECORDS, small_data))


def test_cli_reports_missing_input_in_one_line(out, capsys):
    with pytest.raises(SystemExit, match="1"):
        cli.main(["train", "--table", f"{out.root}/nowhere", "--output", out.root])
    assert capsys.readouterr().err.endswith(
        f"starsift: No modeling table at {out.root}/nowhere\n"
    )


def test_training_rejects_target_leakage(spark, small_data, out):
    path = f"{out.root}/leaky"
    write_table(
        read_modeling_table(spark, small_data).withColumn("stars", lit(4.0)), path
    )
    with pytest.raises(ValueError, match="stars must not"):
        run_training(path, out)


@pytest.mark.parametrize(
    ("changes", "message"),
    [
        ({"grids": {"dt": {"max_deep": [1]}}}, "Unknown setting 'max_deep'"),
        ({"split": {"folds": 1}}, "two folds"),
        ({"network": {"epochs": 0}}, "start at 1"),
        ({"network": {"dropout_rate": 1}}, "dropout rate"),
        ({"trees": {"max_bins": 257}}, "256 bins"),
        ({"search_metric": "luck"}, "search metric"),
    ],
)
def test_overrides_reject_unknown_or_invalid_settings(changes, message):
    with pytest.raises(ValueError, match=message):
        apply_overrides(DEFAULTS, changes)


def test_save_models_removes_stale_models(spark, small_data, tmp_path):
    save_models(spark, str(tmp_path), load_models(spark, small_data))
    save_models(spark, str(tmp_path), load_models(spark, small_data, ["dt"]))
    with pytest.raises(MissingModelError, match="No stored model logreg, rf, xgb, mlp"):
        load_models(spark, str(tmp_path))


def test_failed_save_preserves_previous_model(spark, small_data, tmp_path):
    models = load_models(spark, small_data, ["dt"])
    save_models(spark, str(tmp_path), models)
    failing_df = spark.range(1).selectExpr(
        "'city' source_column", "string(raise_error('stop')) level"
    )
    with pytest.raises(Exception, match="stop"):
        save_models(
            spark,
            str(tmp_path),
            ModelSet(Encoder(models.encoder.slots[:1], failing_df), {}),
        )
    assert load_models(spark, str(tmp_path), ["dt"]).encoder.has_slots_of(
        models.encoder
    )


def test_load_models_rejects_mismatched_encoders(spark, small_data, tmp_path):
    models = load_models(spark, small_data, ["dt"])
    save_models(spark, str(tmp_path / "dt"), models)
    save_models(spark, str(tmp_path / "rf"), ModelSet(models.encoder.only([0]), {}))
    with pytest.raises(ValueError, match="different encoders"):
        load_models(spark, str(tmp_path), ["dt", "rf"])


@pytest.fixture
def current_table(spark, awkward_data, tmp_path):
    table = BusinessTable(
        spark, str(tmp_path / "businesses"), max_deltas=2, max_delta_share=99
    )
    table.start(read_named_table(spark, awkward_data, "businesses"))
    return table


def test_upsert_is_order_independent_and_idempotent(
    spark, awkward_data, current_table, tmp_path
):
    lines_df = read_named_table(spark, awkward_data, "business_lines")
    newer_df, older_df = (
        lines_df.filter(f"file_name {op} '2025-03-15'") for op in (">=", "<")
    )
    for batch_df in (newer_df, older_df, newer_df):
        merged_df = upsert_batch(batch_df, current_table, str(tmp_path / "quarantine"))
    expected_df = records.upsert_businesses(spark, awkward_data)
    assert_same_rows(merged_df.select(*expected_df.columns), expected_df)
    quarantine_df = spark.read.parquet(str(tmp_path / "quarantine"))
    quarantined = set(collect_sorted_tuples(quarantine_df.select("line", "reason")))
    assert {
        ("{}", "no id"),
        ('[{"business_id":"in-a-list"}]', "malformed"),
    } <= quarantined


def test_interrupted_upsert_is_not_visible_and_can_be_retried(
    spark, awkward_data, current_table, tmp_path
):
    for uncommitted_dir in (
        Path(current_table.path, subdir, "version=1") for subdir in ("", "deltas")
    ):
        uncommitted_dir.mkdir(parents=True)
        (uncommitted_dir / "part-0.parquet").write_text("half a file")
    assert collect_sorted_tuples(current_table.read().select("origin").distinct()) == [
        ("kept",)
    ]
    lines_df = read_named_table(spark, awkward_data, "business_lines")
    upsert_batch(lines_df, current_table, str(tmp_path / "quarantine"))
    assert current_table.read().select("origin").distinct().count() == 3


def test_small_batches_are_stored_as_deltas_until_compaction(
    spark, awkward_data, current_table, tmp_path
):
    lines_df = read_named_table(spark, awkward_data, "business_lines")
    expected = run_sql(records_sql.CURRENT_BUSINESSES, awkward_data)
    for n_snapshots in (1, 1, 2):
        merged_df = upsert_batch(lines_df, current_table, str(tmp_path / "quarantine"))
        assert len(list(Path(current_table.path).glob("version=*"))) == n_snapshots
        assert_same_rows(merged_df.select(expected.column_names), expected)
