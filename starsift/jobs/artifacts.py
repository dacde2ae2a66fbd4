"""Storage layout and I/O for pipeline artifacts, including intermediate tables and reports."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from starsift.plans.concurrency import run_concurrently
from starsift.plans.workspace import new_temp_path
from starsift.sources.tables import Schema, read_table, write_report, write_table


class ArtifactSpec(NamedTuple):
    """An artifact's directory and file format.

    ``grows`` marks artifacts that scale with the input data. The rest are written as a single file.
    """

    folder: str
    file_format: str
    grows: bool = False


LAYOUT = {
    "raw_lines": ArtifactSpec("data", "text", grows=True),
    "parsed_lines": ArtifactSpec("data", "parquet", grows=True),
    "modeling_table": ArtifactSpec("data", "parquet", grows=True),
    "background": ArtifactSpec("data", "parquet"),
    "what_if_rules": ArtifactSpec("data", "parquet", grows=True),
    "split": ArtifactSpec("models", "json"),
    "line_counts": ArtifactSpec("profile", "json"),
    "dataset_summary": ArtifactSpec("profile", "json"),
    "feature_defaults": ArtifactSpec("profile", "json"),
    "class_distribution": ArtifactSpec("profile", "csv"),
    "review_histogram": ArtifactSpec("profile", "csv"),
    "review_density": ArtifactSpec("profile", "csv"),
    "review_box": ArtifactSpec("profile", "csv"),
    "state_rates": ArtifactSpec("profile", "csv"),
    "category_rates": ArtifactSpec("profile", "csv"),
    "correlations": ArtifactSpec("profile", "csv"),
    "model_metrics": ArtifactSpec("metrics", "csv"),
    "leaderboard": ArtifactSpec("metrics", "csv"),
    "best_params": ArtifactSpec("metrics", "json"),
    "roc_points": ArtifactSpec("metrics", "parquet", grows=True),
    "tree_top": ArtifactSpec("metrics", "csv"),
    "network_history": ArtifactSpec("metrics", "csv"),
    "network_metrics": ArtifactSpec("metrics", "json"),
    "network_params": ArtifactSpec("metrics", "json"),
    "network_roc_points": ArtifactSpec("metrics", "json", grows=True),
    "sweep_trials": ArtifactSpec("metrics", "csv"),
    "explained_rows": ArtifactSpec("explanation", "parquet", grows=True),
    "leading_attributions": ArtifactSpec("explanation", "parquet", grows=True),
    "example_waterfall": ArtifactSpec("explanation", "csv"),
    "metadata": ArtifactSpec("explanation", "json"),
    "drivers": ArtifactSpec("explanation", "text"),
}


@dataclass(frozen=True)
class ArtifactStore:
    """Read and write artifacts in a run's output directory. Writes overwrite existing versions."""

    spark: SparkSession
    root: str

    @classmethod
    def at(cls, spark: SparkSession, root: str | None, purpose: str) -> ArtifactStore:
        """Create a store at ``root``, defaulting to a new temporary path on shared storage."""
        return cls(
            spark, str(root).rstrip("/") if root else new_temp_path(spark, purpose)
        )

    def path(self, name: str) -> str:
        """Return the path of an artifact defined in ``LAYOUT``."""
        return f"{self.root}/{LAYOUT[name].folder}/{name}"

    @property
    def models(self) -> str:
        """The directory containing one model store per model code."""
        return f"{self.root}/models"

    def model(self, code: str) -> str:
        """Return the storage path for a model and its encoder."""
        return f"{self.models}/{code}"

    def read(self, name: str, schema: Schema | None = None) -> DataFrame:
        """Read an artifact, raising a descriptive error if no upstream stage has written it."""
        description = name.replace("_", " ")
        return read_table(
            self.spark, self.path(name), description, schema, LAYOUT[name].file_format
        )

    def write(self, name: str, df: DataFrame) -> DataFrame:
        """Write an artifact and return a DataFrame that reads from the written files."""
        write_fn = write_table if LAYOUT[name].grows else write_report
        return write_fn(df, self.path(name), LAYOUT[name].file_format)

    def write_all(self, **artifacts: DataFrame) -> dict[str, DataFrame]:
        """Write multiple artifacts concurrently."""
        write_tasks = [partial(self.write, name, df) for name, df in artifacts.items()]
        return dict(zip(artifacts, run_concurrently(self.spark, write_tasks)))
