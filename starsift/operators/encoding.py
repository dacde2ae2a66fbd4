"""Feature encoding: median imputation, standardization and one-hot encoding."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_remove,
    col,
    collect_list,
    explode,
    expr,
    get,
    inline,
    lit,
    nullifzero,
    posexplode_outer,
    sort_array,
    struct,
)

from starsift.functions.numbers import ZERO_TOLERANCE, snap_to_zero
from starsift.functions.sql_text import (
    typed_array,
    without_whole_stage_codegen,
    identifier,
    number_literal,
    number_or_null,
    text_at,
    text_literal,
)
from starsift.operators import statistics
from starsift.plans.concurrency import run_concurrently
from starsift.plans.joins import lookup_join
from starsift.plans.sizing import collect_bounded
from starsift.plans.workspace import materialize
from starsift.schema import FEATURES, FOLD

NUMERIC = "numeric"
LEVEL = "level"
INFREQUENT = "pool"

# Feature names are prefixed with the type of their source column.
NUMERIC_PREFIX = "num__"
LEVEL_PREFIX = "cat__"
INFREQUENT_NAME = "infrequent"

# Levels below this fraction of the training rows are grouped into one infrequent slot.
MIN_LEVEL_SHARE = 0.01

# Sentinel fold id that holds out no rows.
NO_FOLD = -1

_MAX_FUSED_SLOTS = 40


@dataclass(frozen=True)
class FeatureSlot:
    """A single encoded feature.

    A ``numeric`` slot is ``(x - center) / spread``. A ``level`` slot is 1 for values in ``levels``,
    and a ``pool`` slot is 1 for the infrequent levels in the encoder's lookup table.
    """

    feature: str
    source_column: str
    kind: str
    fill_number: float = 0.0
    center: float = 0.0
    spread: float = 1.0
    fill_text: str = ""
    levels: Sequence[str] = ()

    @property
    def filled_sql(self) -> str:
        """SQL expression for the source column with missing values imputed."""
        if self.kind == NUMERIC:
            value_sql = number_or_null(self.source_column)
            return f"coalesce({value_sql}, {number_literal(self.fill_number)})"
        return f"coalesce(string({identifier(self.source_column)}), {text_literal(self.fill_text)})"

    @property
    def scaled_sql(self) -> str:
        """SQL expression for the standardized value of a numeric slot."""
        center = number_literal(self.center)
        spread = number_literal(self.spread)
        return f"({self.filled_sql} - {center}) / {spread}"

    def among_sql(self, levels: Sequence[str]) -> str:
        """Build a SQL predicate that checks whether the imputed value is in ``levels``."""
        if not levels:
            return "false"
        return f"{self.filled_sql} IN ({', '.join(map(text_literal, levels))})"


@dataclass(frozen=True)
class Encoder:
    """A fitted feature encoder.

    The slot count is bounded, since at most 100 levels of a column can each cover 1% of the rows.
    Infrequent levels are unbounded, so they stay in the ``pooled_levels`` DataFrame
    (``source_column``, ``level``).
    """

    slots: Sequence[FeatureSlot]
    pooled_levels: DataFrame | None = None

    @property
    def feature_names(self) -> list[str]:
        """The feature names, in slot order."""
        return [slot.feature for slot in self.slots]

    @property
    def source_columns(self) -> list[str]:
        """The encoder's input columns."""
        return list(dict.fromkeys(slot.source_column for slot in self.slots))

    def has_slots_of(self, other: Encoder) -> bool:
        """Check whether both encoders have the same slots, within floating-point tolerance."""
        return self.feature_names == other.feature_names and all(
            math.isclose(
                getattr(slot, name), getattr(other_slot, name), abs_tol=ZERO_TOLERANCE
            )
            for slot, other_slot in zip(self.slots, other.slots)
            for name in ("fill_number", "center", "spread")
        )

    def only(self, indices: Sequence[int]) -> Encoder:
        """Return an encoder restricted to the given slots and their source columns."""
        return Encoder([self.slots[i] for i in indices], self.pooled_levels)

    def encode(
        self, df: DataFrame, keep_cols: Sequence[str], fitted_on: bool = False
    ) -> DataFrame:
        """Return ``keep_cols`` and a ``features`` array. Unseen levels encode as all zeros.

        Set ``fitted_on`` when encoding the encoder's own training data. It has no unseen levels,
        so infrequent levels can be identified without a join.
        """
        exprs = []
        for i, slot in enumerate(self.slots):
            if slot.kind == NUMERIC:
                exprs.append(slot.scaled_sql)
            elif slot.kind == LEVEL:
                exprs.append(f"double({slot.among_sql(slot.levels)})")
            elif fitted_on:
                exprs.append(f"double(NOT {slot.among_sql(self._own_levels(slot))})")
            else:
                df = self._flag_pooled(df, slot, f"_pooled_{i}")
                exprs.append(f"double(_pooled_{i} IS NOT NULL)")
        features = typed_array(exprs, "DOUBLE")
        if len(exprs) > _MAX_FUSED_SLOTS:
            features = without_whole_stage_codegen(features)
        return df.select(*keep_cols, features.alias(FEATURES))

    def _own_levels(self, infrequent_slot: FeatureSlot) -> list[str]:
        column_slots = (
            slot
            for slot in self.slots
            if slot.source_column == infrequent_slot.source_column
        )
        return [level for slot in column_slots for level in slot.levels]

    def _flag_pooled(
        self, df: DataFrame, slot: FeatureSlot, flag_col: str
    ) -> DataFrame:
        levels_df = self.pooled_levels.filter(
            col("source_column") == slot.source_column
        )
        flags_df = levels_df.select(
            col("level").alias("_level"), lit(True).alias(flag_col)
        )
        return lookup_join(
            df.withColumn("_level", expr(slot.filled_sql)), flags_df, ["_level"]
        )


def fit_encoder(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    min_level_share: float = MIN_LEVEL_SHARE,
) -> Encoder:
    """Fit an encoder on all rows. Columns with only missing values get no slot."""
    single_fold_df = df.withColumn(FOLD, lit(0))
    return fit_fold_encoders(
        single_fold_df, numeric_cols, categorical_cols, [NO_FOLD], min_level_share
    )[NO_FOLD]


def fit_fold_encoders(
    df: DataFrame,
    numeric_cols: Sequence[str],
    categorical_cols: Sequence[str],
    holdout_folds: Sequence[int],
    min_level_share: float = MIN_LEVEL_SHARE,
) -> dict[int, Encoder]:
    """Fit one encoder per holdout fold on the remaining folds, sharing scans across folds."""
    numeric_slots, level_encoders = run_concurrently(
        df.sparkSession,
        [
            lambda: _fit_numeric(df, numeric_cols, holdout_folds),
            lambda: _fit_categorical(
                df, categorical_cols, holdout_folds, Fraction(str(min_level_share))
            ),
        ],
    )
    return {
        fold: Encoder([*numeric_slots[fold], *encoder.slots], encoder.pooled_levels)
        for fold, encoder in level_encoders.items()
    }


def _fit_numeric(
    df: DataFrame, columns: Sequence[str], holdout_folds: Sequence[int]
) -> dict[int, list[FeatureSlot]]:
    def build_slot(params: statistics.ScalingParams) -> FeatureSlot:
        stats = params.fill_number, params.center, params.spread
        return FeatureSlot(
            NUMERIC_PREFIX + params.feature, params.feature, NUMERIC, *stats
        )

    if not columns:
        return {fold: [] for fold in holdout_folds}
    return {
        fold: [
            build_slot(params)
            for params in fold_params
            if params.fill_number is not None
        ]
        for fold, fold_params in statistics.fit_scaling_by_fold(
            df, columns, holdout_folds
        ).items()
    }


def _fit_categorical(
    df: DataFrame,
    columns: Sequence[str],
    holdout_folds: Sequence[int],
    min_share: Fraction,
) -> dict[int, Encoder]:
    if not columns:
        return {fold: Encoder([]) for fold in holdout_folds}
    # Replicate each fold's counts to the other folds so the input is scanned only once.
    counts_df = (
        statistics.count_levels(df, columns, [FOLD])
        .withColumn(FOLD, explode(array_remove(lit(list(holdout_folds)), col(FOLD))))
        .groupBy(FOLD, "column_no", "level")
        .agg(
            F.sum("n").alias("n"),
            text_at(columns, col("column_no")).alias("source_column"),
        )
    )
    # Partitioning lets a low-cardinality column be broadcast even if another has millions of levels.
    counts_df = materialize(counts_df, "levels", partition_by=[FOLD, "source_column"])
    summary_df = _summarize_levels(counts_df, max_frequent=int(1 / min_share))
    summaries = collect_bounded(
        summary_df, len(columns) * len(holdout_folds), "level summaries"
    ).sort_by("column_no")
    slots_by_fold: dict[int, list[FeatureSlot]] = {fold: [] for fold in holdout_folds}
    for summary in summaries.to_pylist():
        slots_by_fold[summary[FOLD]] += _build_level_slots(
            columns[summary["column_no"]], summary, min_share
        )
    return {
        fold: Encoder(
            slots, _get_infrequent_levels(counts_df.filter(col(FOLD) == fold), slots)
        )
        for fold, slots in slots_by_fold.items()
    }


def _summarize_levels(counts_df: DataFrame, max_frequent: int) -> DataFrame:
    """Return the totals and the top ``max_frequent`` levels for each fold and column."""
    totals_df = counts_df.groupBy(FOLD, "column_no").agg(
        expr("sum(n) AS n_rows"),
        expr("sum(IF(level IS NULL, n, 0)) AS n_gaps"),
        expr("count(level) AS n_levels"),
    )
    # Spark applies the rank limit before the shuffle, so no task receives all of a column's levels.
    rank = expr(
        f"row_number() OVER (PARTITION BY {FOLD}, column_no ORDER BY n DESC, level)"
    )
    top_levels_df = (
        counts_df.filter(col("level").isNotNull())
        .withColumn("place", rank)
        .filter(col("place") <= max_frequent)
        .groupBy(FOLD, "column_no")
        .agg(sort_array(collect_list(struct("place", "level", "n"))).alias("leaders"))
    )
    return totals_df.join(top_levels_df, [FOLD, "column_no"])


def _build_level_slots(
    column: str, summary: Mapping, min_share: Fraction
) -> list[FeatureSlot]:
    counts = {entry["level"]: entry["n"] for entry in summary["leaders"]}
    mode = next(iter(counts))
    counts[mode] += summary["n_gaps"]
    frequent = sorted(
        level for level, n in counts.items() if n >= min_share * summary["n_rows"]
    )
    prefix = f"{LEVEL_PREFIX}{column}_"
    slots = [
        FeatureSlot(prefix + level, column, LEVEL, fill_text=mode, levels=(level,))
        for level in frequent
    ]
    if summary["n_levels"] > len(frequent):
        infrequent_name = INFREQUENT_NAME
        while infrequent_name in frequent:
            infrequent_name += "_"
        slots.append(
            FeatureSlot(prefix + infrequent_name, column, INFREQUENT, fill_text=mode)
        )
    return slots


def _get_infrequent_levels(
    levels_df: DataFrame, slots: Sequence[FeatureSlot]
) -> DataFrame:
    frequent_pairs = [
        f"array({text_literal(slot.source_column)}, {text_literal(level)})"
        for slot in slots
        for level in slot.levels
    ]
    has_slot = array_contains(
        typed_array(frequent_pairs, "ARRAY<STRING>"), array("source_column", "level")
    )
    return levels_df.filter(col("level").isNotNull() & ~has_slot).select(
        "source_column", "level"
    )


def impute_numeric(
    df: DataFrame, encoder: Encoder, columns: Sequence[str]
) -> DataFrame:
    """Impute missing values with training medians. Columns with no slot become null."""
    imputed_sql = {slot.source_column: slot.filled_sql for slot in encoder.slots}
    return _transform_numeric(df, columns, imputed_sql)


def standardize_numeric(
    df: DataFrame, encoder: Encoder, columns: Sequence[str]
) -> DataFrame:
    """Replace columns with imputed, standardized values. Columns with no slot become null."""
    scaled_sql = {
        slot.source_column: f"IF(abs({slot.scaled_sql}) < {ZERO_TOLERANCE}, 0, {slot.scaled_sql})"
        for slot in encoder.slots
    }
    return _transform_numeric(df, columns, scaled_sql)


def _transform_numeric(
    df: DataFrame, columns: Sequence[str], sql: Mapping[str, str]
) -> DataFrame:
    exprs = {name: expr(sql.get(name, number_literal(None))) for name in columns}
    exprs[columns[0]] = without_whole_stage_codegen(exprs[columns[0]])
    return df.withColumns(exprs)


def impute_categorical(df: DataFrame, modes: Mapping[str, str | None]) -> DataFrame:
    """Impute each column with its training mode, treating only nulls as missing."""
    return df.fillna({name: mode for name, mode in modes.items() if mode is not None})


def to_long_format(encoded_df: DataFrame, encoder: Encoder, key: str) -> DataFrame:
    """Unpivot features to (key, ``slot``, ``feature``, ``value``), omitting one-hot zeros."""
    is_numeric = typed_array(
        (str(slot.kind == NUMERIC) for slot in encoder.slots), "BOOLEAN"
    )
    # A plain posexplode would add a filter for empty arrays, which would encode every row twice.
    return (
        encoded_df.select(key, posexplode_outer(FEATURES).alias("slot", "value"))
        .filter(get(is_numeric, "slot") | (col("value") != 0))
        .select(
            key,
            "slot",
            text_at(encoder.feature_names, col("slot")).alias("feature"),
            snap_to_zero(col("value")).alias("value"),
        )
    )


def get_active_level_slots(df: DataFrame, encoder: Encoder, key: str) -> DataFrame:
    """Return the active one-hot slot per row and categorical column, indexed within the column."""
    level_encoder = encoder.only(
        [i for i, slot in enumerate(encoder.slots) if slot.kind != NUMERIC]
    )
    if not level_encoder.slots:
        raise ValueError("The encoder has not learned any levels")
    source_cols = [slot.source_column for slot in level_encoder.slots]
    structs = []
    for name in level_encoder.source_columns:
        start = source_cols.index(name)
        n_slots = source_cols.count(name)
        position = array_position(F.slice(FEATURES, start + 1, n_slots), 1.0)
        slot = (nullifzero(position) - 1).cast("int")
        structs.append(
            struct(
                lit(name).alias("column_name"),
                slot.alias("slot"),
                text_at(level_encoder.feature_names, slot + start).alias("feature"),
                lit(n_slots).alias("n_slots"),
            )
        )
    return level_encoder.encode(df, [key]).select(key, inline(array(*structs)))
