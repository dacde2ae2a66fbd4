"""Settings shared by all jobs. Any of them can be overridden from a TOML file."""

from __future__ import annotations

import itertools
import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, fields, is_dataclass, replace
from typing import Any

from starsift.schema import BOOSTED, FOREST, LABEL, MODELLED_ATTRIBUTES, TREE

Parameters = dict[str, Any]
Grid = Mapping[str, Sequence[Any]]

# Hyperparameter grids for cross-validation, by tree model type.
SEARCH_GRIDS: dict[str, Grid] = {
    TREE: {"max_depth": (3, 5, 7, 10), "min_leaf_rows": (5, 10, 20, 50)},
    FOREST: {"max_depth": (3, 5, 8), "n_trees": (50, 100, 200)},
    BOOSTED: {
        "learning_rate": (0.01, 0.05, 0.1),
        "max_depth": (3, 4, 5, 6),
        "n_rounds": (50, 100, 200),
    },
}

# Default hyperparameters for tree models fitted without a grid search.
UNTUNED_PARAMETERS: dict[str, Parameters] = {
    TREE: {"max_depth": 7, "min_leaf_rows": 10},
    FOREST: {"max_depth": 8, "n_trees": 100},
    BOOSTED: {"learning_rate": 0.1, "max_depth": 6, "n_rounds": 200},
}

# Hyperparameter grid for the neural network sweep.
SWEEP_GRID: Grid = {
    "hidden_units": (64, 128),
    "dropout_rate": (0.0, 0.2),
    "learning_rate": (0.001, 0.0005),
}

# Metrics that a grid search can use to select the best model.
SEARCH_METRICS = ("f1", "accuracy", "precision", "recall", "auc_roc")


@dataclass(frozen=True)
class PrepareSettings:
    """Settings for building a modeling table from raw records.

    With ``strict`` enabled, a malformed line fails the job.
    """

    rating_threshold: float = 4.0
    tag_count: int = 20
    attributes: Sequence[str] = MODELLED_ATTRIBUTES
    max_rows: int | None = None
    strict: bool = False


@dataclass(frozen=True)
class SplitSettings:
    """Data split settings. ``validation_share`` and ``folds`` both apply to the non-test rows."""

    test_share: float = 0.3
    validation_share: float = 0.2
    folds: int = 5

    def __post_init__(self) -> None:
        if self.folds < 2:
            raise ValueError("Cross-validation needs at least two folds")


@dataclass(frozen=True)
class TreeSettings:
    """Feature binning for all tree models, and the limit on concurrent MLlib fits.

    Each running fit caches its own binned copy of the data, so lower ``concurrent_fits`` when the
    table is close to the cluster's capacity.
    """

    max_bins: int = 256
    concurrent_fits: int = 8

    def __post_init__(self) -> None:
        if not 3 <= self.max_bins <= 256 or self.concurrent_fits < 1:
            raise ValueError("Trees take 3 to 256 bins and at least one fit at a time")


@dataclass(frozen=True)
class NetworkSettings:
    """Architecture and optimizer settings for a network with two equal-width hidden layers.

    Between model averaging steps, Adam runs over at least two shards of up to ``rows_per_shard``
    rows each.
    """

    hidden_units: int = 128
    dropout_rate: float = 0.0
    learning_rate: float = 0.001
    batch_size: int = 256
    epochs: int = 25
    patience: int = 4
    min_improvement: float = 1e-4
    rows_per_shard: int = 100_000

    def __post_init__(self) -> None:
        sizes = self.hidden_units, self.batch_size, self.rows_per_shard
        if min(*sizes, self.epochs, self.patience) < 1:
            raise ValueError("The network's sizes, epochs and patience start at 1")
        if not 0 <= self.dropout_rate < 1:
            raise ValueError("The dropout rate must be at least 0 and below 1")


@dataclass(frozen=True)
class SweepSettings:
    """Network sweep settings: short trials on the first ``max_trials`` combinations in ``grid``."""

    grid: Grid = field(default_factory=lambda: SWEEP_GRID)
    max_trials: int = 6
    epochs: int = 12
    patience: int = 3


@dataclass(frozen=True)
class ExplainSettings:
    """Background sample sizes and size limits for the feature attribution reports."""

    background_rows: int = 1500
    fallback_background_rows: int = 1000
    top_features: int = 8
    summary_features: int = 20
    waterfall_steps: int = 15


@dataclass(frozen=True)
class Settings:
    """Configuration shared by all stages. ``label`` names the modeling table's 0/1 label column."""

    seed: int = 42
    label: str = LABEL
    search_metric: str = "f1"
    logistic_iterations: int = 2000
    prepare: PrepareSettings = PrepareSettings()
    split: SplitSettings = SplitSettings()
    grids: Mapping[str, Grid] = field(default_factory=lambda: SEARCH_GRIDS)
    untuned: Mapping[str, Parameters] = field(
        default_factory=lambda: UNTUNED_PARAMETERS
    )
    trees: TreeSettings = TreeSettings()
    network: NetworkSettings = NetworkSettings()
    sweep: SweepSettings = SweepSettings()
    explain: ExplainSettings = ExplainSettings()

    def __post_init__(self) -> None:
        if self.search_metric not in SEARCH_METRICS:
            raise ValueError(
                f"The search metric must be one of {', '.join(SEARCH_METRICS)}"
            )


DEFAULTS = Settings()


def expand_grid(grid: Grid) -> list[Parameters]:
    """Return the Cartesian product of a grid's values, with later parameters varying faster."""
    return [dict(zip(grid, values)) for values in itertools.product(*grid.values())]


def apply_overrides(settings: Any, overrides: Mapping[str, Any]) -> Any:
    """Copy ``settings`` with nested ``overrides`` applied. Unknown keys raise ``ValueError``."""
    if is_dataclass(settings):
        values = {
            field_info.name: getattr(settings, field_info.name)
            for field_info in fields(settings)
        }
    else:
        values = dict(settings)
    for name, override in overrides.items():
        if name not in values:
            raise ValueError(
                f"Unknown setting {name!r}; expected one of {sorted(values)}"
            )
        values[name] = (
            apply_overrides(values[name], override)
            if isinstance(override, Mapping)
            else override
        )
    return replace(settings, **values) if is_dataclass(settings) else values


def load_settings(path: str) -> Settings:
    """Load overrides from a local TOML file and apply them to the default settings."""
    with open(path, "rb") as file:
        return apply_overrides(DEFAULTS, tomllib.load(file))
