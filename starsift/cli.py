"""Command-line interface. See ``python -m starsift --help``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from starsift.config import DEFAULTS, Settings, load_settings
from starsift.jobs import explain, predict, train, upsert, workflow
from starsift.jobs.artifacts import ArtifactStore
from starsift.operators.attribution import Explainer
from starsift.operators.scenarios import ScenarioRules
from starsift.schema import BOOSTED, FOREST, MODEL_CODES, TREE_CODES
from starsift.session import build_session
from starsift.sources.model_store import load_models
from starsift.sources.tables import read_table, write_table

_MAX_DISPLAY_ROWS = 40
_RULES_ARTIFACT = "what_if_rules"


def _run_pipeline_command(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Land, prepare, train and explain, or some of these stages."""
    stages = args.only or workflow.stages_without(args.skip)
    return workflow.run_stages(
        args.source, ArtifactStore(spark, args.output), settings, stages
    )


def _run_train_command(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Fit, tune and compare all five models on any modeling table."""
    return train.run_training(args.table, ArtifactStore(spark, args.output), settings)


def _run_network_command(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Train and sweep the network alone."""
    out = ArtifactStore(spark, args.output)
    train.run_network(args.table, out, settings)
    return out.read("network_metrics")


def _run_explain_command(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Explain the better stored ensemble over a whole modeling table."""
    out = ArtifactStore(spark, args.output)
    return explain.explain_stored_models(
        args.table, args.models, args.background, out, settings
    )


def _run_score_command(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Score a raw snapshot with one stored model."""
    snapshot_df = read_table(spark, args.snapshot, "snapshot")
    model_set = load_models(spark, args.models, [args.model])
    training_tags = None
    if args.summary:
        summary_df = read_table(
            spark, args.summary, "summary", "top_categories array<string>", "json"
        )
        training_tags = summary_df.first()["top_categories"]
    scores_df = predict.score_snapshot(
        snapshot_df, model_set, args.model, settings.prepare, training_tags
    )
    return write_table(scores_df, f"{args.output}/scores")


def _run_what_if_command(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Answer a table of what-if requests with the stored models, and explain them if asked to."""
    modeling_df = (
        train.read_modeling_table(spark, args.table, settings) if args.table else None
    )
    if args.rules or modeling_df is None:
        rules = ScenarioRules.load(
            spark, args.rules or ArtifactStore(spark, args.output).path(_RULES_ARTIFACT)
        )
    else:
        rules = ScenarioRules.learn(modeling_df)
    requests_df = read_table(spark, args.requests, "table of requests")
    if args.explain:
        if modeling_df is None:
            background_df = read_table(spark, args.background, "background")
        else:
            background_df = explain.load_background(
                modeling_df, args.background, settings
            )
        explainer = Explainer.against(
            load_models(spark, args.models, TREE_CODES), background_df
        )
        steps = settings.explain.waterfall_steps
        waterfalls_df = predict.explain_requests(
            requests_df, rules, explainer, steps, args.explain
        )
        write_table(waterfalls_df, f"{args.output}/waterfalls")
    predictions_df = predict.score_requests(
        requests_df, rules, load_models(spark, args.models)
    )
    return write_table(predictions_df, f"{args.output}/answers")


def _run_upsert_command(
    spark: SparkSession, args: argparse.Namespace, settings: Settings
) -> DataFrame:
    """Merge a delivery of export lines into the current table of businesses."""
    target_table = upsert.BusinessTable(spark, f"{args.output}/businesses")
    snapshot_df = (
        read_table(spark, args.snapshot, "snapshot") if args.snapshot else None
    )
    lines_df = read_table(spark, args.lines, "delivery of export lines")
    merged_df = upsert.upsert_batch(
        lines_df, target_table, f"{args.output}/quarantine", snapshot_df
    )
    return merged_df.groupBy("origin").count()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="starsift")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, job, **required_options: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=job.__doc__, description=job.__doc__
        )
        for option, help_text in required_options.items():
            subparser.add_argument(f"--{option}", required=True, help=help_text)
        subparser.add_argument("--output", required=True, help="folder for the results")
        subparser.add_argument(
            "--config", help="TOML file that overrides default settings"
        )
        subparser.set_defaults(job=job)
        return subparser

    table_help = "Parquet modeling table"
    models_help = "folder of stored models"
    run_parser = add_command("run", _run_pipeline_command)
    run_parser.add_argument(
        "--source", help="Parquet table of lines, or JSON-lines files if not landing"
    )
    stage_group = run_parser.add_mutually_exclusive_group()
    stage_group.add_argument("--skip", nargs="+", choices=workflow.STAGES, default=[])
    stage_group.add_argument("--only", nargs="+", choices=workflow.STAGES)
    add_command("train", _run_train_command, table=table_help)
    add_command("network", _run_network_command, table=table_help)
    add_command(
        "explain", _run_explain_command, table=table_help, models=models_help
    ).add_argument(
        "--background",
        help="Parquet rows to explain against; drawn from the table if absent",
    )
    score_parser = add_command(
        "score",
        _run_score_command,
        snapshot="Parquet table of raw businesses",
        models=models_help,
    )
    score_parser.add_argument("--model", choices=MODEL_CODES, default=BOOSTED)
    score_parser.add_argument(
        "--summary", help="the training run's dataset summary, for its exact tags"
    )
    what_if_parser = add_command(
        "what-if",
        _run_what_if_command,
        requests="Parquet table of requests",
        models=models_help,
    )
    what_if_parser.add_argument(
        "--rules", help="saved what-if rules; by default those under --output"
    )
    what_if_parser.add_argument(
        "--table", help=f"{table_help} for rules and a background that are not given"
    )
    what_if_parser.add_argument("--background", help="Parquet rows to explain against")
    what_if_parser.add_argument(
        "--explain",
        nargs="?",
        const=FOREST,
        choices=TREE_CODES,
        help="also write waterfalls, with this model standing in for those that are not trees",
    )
    add_command(
        "upsert", _run_upsert_command, lines="Parquet table of export lines"
    ).add_argument("--snapshot", help="Parquet table of raw businesses to start from")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the requested job and print the first rows of its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    try:
        settings = load_settings(args.config) if args.config else DEFAULTS
        args.job(build_session(), args, settings).show(
            _MAX_DISPLAY_ROWS, truncate=False
        )
    except FileNotFoundError as exc:
        parser.exit(1, f"{parser.prog}: {exc}\n")
