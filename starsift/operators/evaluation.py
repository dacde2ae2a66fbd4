"""Evaluation metrics for labelled predictions, by any grouping (model, fold, state, day, etc.)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    inline,
    lead,
    lit,
    max_by,
    min_by,
    row_number,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from starsift.functions.decisions import POSITIVE_THRESHOLD, cross_entropy
from starsift.functions.numbers import is_present
from starsift.plans.joins import lookup_join
from starsift.plans.ordering import (
    RANGE_PARTITION_ID,
    repartition_by_range_id,
    with_running_totals,
    assign_range_partitions,
    cumulative_frame,
)
from starsift.plans.sizing import materialize_bounded
from starsift.plans.workspace import checkpoint
from starsift.schema import KEY, LABEL, LOGISTIC

CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
METRIC_COLUMNS = ("accuracy", "precision", "recall", "f1")

_TASKS_PER_SKETCH = 512
_CLASS_COUNT_COLUMNS = ("negatives", "positives")


def join_labels(
    scores_df: DataFrame, labels_df: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Inner join scores with each business's label and any ``extra_cols``."""
    return lookup_join(
        scores_df, labels_df.select(KEY, LABEL, *extra_cols), [KEY], "inner"
    )


def get_labelled_predictions(
    scores_df: DataFrame, labels_df: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Drop scores with a missing probability, then apply ``join_labels``."""
    return join_labels(scores_df.filter(is_present(col("p"))), labels_df, extra_cols)


def compute_confusion_counts(
    scored_df: DataFrame, group_cols: Sequence[Column | str]
) -> DataFrame:
    """Count ``tp``, ``fp``, ``fn`` and ``tn`` per group."""
    predicted = col("p") >= POSITIVE_THRESHOLD
    actual = col(LABEL) == 1
    return scored_df.groupBy(*group_cols).agg(
        count_if(predicted & actual).alias("tp"),
        count_if(predicted & ~actual).alias("fp"),
        count_if(~predicted & actual).alias("fn"),
        count_if(~predicted & ~actual).alias("tn"),
    )


def with_classification_metrics(confusion_df: DataFrame) -> DataFrame:
    """Add ``n_rows``, accuracy and class-1 precision, recall and F1; a zero denominator gives 0."""
    fractions = {
        "accuracy": ("tp + tn", "tp + fp + fn + tn"),
        "precision": ("tp", "tp + fp"),
        "recall": ("tp", "tp + fn"),
        "f1": ("2 * tp", "2 * tp + fp + fn"),
    }
    return confusion_df.selectExpr(
        "*",
        "tp + fp + fn + tn AS n_rows",
        *[
            f"coalesce(try_divide({num}, {denom}), 0) AS {name}"
            for name, (num, denom) in fractions.items()
        ],
    )


def compute_threshold_metrics(
    scored_df: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Compute confusion counts and the derived classification metrics per group."""
    return with_classification_metrics(compute_confusion_counts(scored_df, group_cols))


def _count_by_score(
    scored_df: DataFrame, group_cols: Sequence[str], score: Column
) -> DataFrame:
    """Count rows per distinct score and class, and assign range partitions by descending score."""
    counts_df = compute_confusion_counts(
        scored_df, [*group_cols, score.alias("p")]
    ).selectExpr("*", "fp + tn AS negatives", "tp + fn AS positives")
    return assign_range_partitions(counts_df, group_cols, [desc("p")])


def compute_all_metrics(
    scored_df: DataFrame, group_cols: Sequence[str], rank_by: Column | None = None
) -> DataFrame:
    """Return ``compute_threshold_metrics`` plus class counts and exact ``auc_roc`` in one scan.

    AUC counts the pairs in which the positive outranks the negative, with ties counted as half,
    first within each range partition and then across partitions. Rows are ranked by ``p`` unless
    ``rank_by`` specifies another score, such as a rounded one.
    """
    negatives = col("negatives").cast("double")
    positives = col("positives")
    partition_window = cumulative_frame(
        Window.partitionBy(*group_cols, RANGE_PARTITION_ID).orderBy(desc("p"))
    )
    counts_df = _count_by_score(
        scored_df, group_cols, col("p") if rank_by is None else rank_by
    )
    partition_totals_df = (
        repartition_by_range_id(counts_df)
        .withColumn(
            "within",
            negatives * (F.sum(positives).over(partition_window) - positives / 2),
        )
        .groupBy(*group_cols, RANGE_PARTITION_ID)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in (*CONFUSION_COLUMNS, *_CLASS_COUNT_COLUMNS, "within")
            ]
        )
    )
    group_window = cumulative_frame(
        Window.partitionBy(*group_cols).orderBy(RANGE_PARTITION_ID)
    )
    concordant_pairs = F.sum(col("within") + col("across"))
    return with_classification_metrics(
        partition_totals_df.withColumn(
            "across", negatives * (F.sum(positives).over(group_window) - positives)
        )
        .groupBy(*group_cols)
        .agg(
            *[F.sum(name).alias(name) for name in CONFUSION_COLUMNS],
            F.sum("positives").alias("n_positive"),
            F.sum("negatives").alias("n_negative"),
            try_divide(concordant_pairs, F.sum(negatives) * F.sum(positives)).alias(
                "auc_roc"
            ),
        )
    )


def estimate_auc(
    scored_df: DataFrame, group_cols: Sequence[str], max_error: float = 0.002
) -> DataFrame:
    """Compute class counts and ``auc_estimate`` per group without shuffling the raw scores.

    For each batch of input tasks, a sketch summarizes each class as evenly spaced quantiles.
    This shifts each class's CDF, and therefore the AUC, by well under half of ``max_error``,
    regardless of ties or skew in the scores.
    """
    n_quantiles = round(2 / max_error)
    percentiles_sql = ", ".join(
        f"{(i + 0.5) / n_quantiles}D" for i in range(n_quantiles)
    )
    bucketed_df = scored_df.withColumn(
        "branch", floor(spark_partition_id() / _TASKS_PER_SKETCH)
    )
    sketches_df = bucketed_df.groupBy(*group_cols, LABEL, "branch").agg(
        count("*").alias("n"),
        F.expr(
            f"approx_percentile(p, array({percentiles_sql}), {10 * n_quantiles}) AS quantiles"
        ),
    )
    # Each quantile represents n / n_quantiles rows. The Mann-Whitney U statistic counts the
    # negatives ranked below each positive, with ties counted as half.
    positives, negatives = (
        col("n") * (col(LABEL) == label).cast("int") for label in (1, 0)
    )
    running_negatives = F.sum(negatives).over(
        Window.partitionBy(*group_cols).orderBy("p")
    )
    tied_negatives = F.sum(negatives).over(Window.partitionBy(*group_cols, "p"))
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    return (
        sketches_df.select(*group_cols, LABEL, "n", explode("quantiles").alias("p"))
        .withColumn(
            "ordered_pairs", positives * (running_negatives - tied_negatives / 2)
        )
        .groupBy(*group_cols)
        .agg(
            (F.sum(positives) / n_quantiles).cast("bigint").alias("n_positive"),
            (F.sum(negatives) / n_quantiles).cast("bigint").alias("n_negative"),
            try_divide(F.sum("ordered_pairs"), total_pairs).alias("auc_estimate"),
        )
    )


def compute_roc_curve(scored_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the exact ROC curve per group, starting with point 0 at the origin.

    Intermediate points between two equal steps do not affect the curve and are dropped.
    """
    sort_order = [desc("p")]
    counts_df = checkpoint(
        _count_by_score(scored_df, group_cols, col("p")).drop(*CONFUSION_COLUMNS)
    )
    step = struct(*_CLASS_COUNT_COLUMNS)
    group_window = Window.partitionBy(*group_cols).orderBy(RANGE_PARTITION_ID)
    boundaries_df = (
        counts_df.groupBy(*group_cols, RANGE_PARTITION_ID)
        .agg(*[max_by(name, "p").alias(name) for name in _CLASS_COUNT_COLUMNS])
        .select(
            *group_cols,
            RANGE_PARTITION_ID,
            lead(step).over(group_window).alias("step_after_slice"),
            row_number().over(group_window).alias("slice_no"),
        )
    )
    partition_window = Window.partitionBy(*group_cols, RANGE_PARTITION_ID).orderBy(
        *sort_order
    )
    is_first = (col("slice_no") == 1) & (row_number().over(partition_window) == 1)
    next_step = coalesce(lead(step).over(partition_window), "step_after_slice")
    flagged_df = repartition_by_range_id(
        counts_df.join(boundaries_df, [*group_cols, RANGE_PARTITION_ID])
    ).select(
        *counts_df.columns,
        (is_first | ~step.eqNullSafe(next_step)).cast("int").alias("kept"),
    )
    cumulative_df = with_running_totals(
        checkpoint(flagged_df), group_cols, sort_order, [*_CLASS_COUNT_COLUMNS, "kept"]
    )

    point_cols = ("point", "threshold", "fp", "tp")

    def build_point(*exprs: str) -> Column:
        return struct(
            *[F.expr(expr).alias(name) for name, expr in zip(point_cols, exprs)]
        )

    point = build_point("running_kept", "p", "running_negatives", "running_positives")
    origin = build_point("0L", "double(NULL)", "0L", "0L")
    points = when(col("running_kept") == 1, array(origin, point)).otherwise(
        array(point)
    )
    return (
        cumulative_df.filter("kept = 1")
        .select(*group_cols, "total_negatives", "total_positives", inline(points))
        .select(
            *group_cols,
            *point_cols,
            try_divide("fp", "total_negatives").alias("fpr"),
            try_divide("tp", "total_positives").alias("tpr"),
        )
    )


def compute_log_loss(labelled_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute mean cross-entropy and accuracy per group, skipping rows without a ``logit``."""
    logit, label = col("logit"), col(LABEL)
    return (
        labelled_df.filter(is_present(logit))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("n_rows"),
            avg(cross_entropy(logit, label)).alias("mean_loss"),
            avg(((logit >= 0) == (label == 1)).cast("double")).alias("accuracy"),
        )
    )


def rank_models(metrics_df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add each model's ``rank`` by F1 and its ``f1_gain`` over the logistic baseline."""
    group_window = Window.partitionBy(*within)
    baseline_f1 = F.max(when(col("model") == LOGISTIC, col("f1"))).over(group_window)
    return metrics_df.withColumns(
        {
            "rank": row_number().over(group_window.orderBy(desc("f1"), "model")),
            "f1_gain": col("f1") - baseline_f1,
        }
    )


def select_best_model(metrics_df: DataFrame, candidates: Sequence[str]) -> DataFrame:
    """Return the metrics row of the candidate with the highest F1, breaking ties by list order."""
    tiebreaker = array_position(lit(list(candidates)), col("model"))
    ranked_df = metrics_df.filter(col("model").isin(*candidates)).orderBy(
        desc("f1"), tiebreaker
    )
    best_df = materialize_bounded(ranked_df.limit(1), 1, "winner")
    if best_df.isEmpty():
        raise ValueError(
            f"None of the models {', '.join(candidates)} has any scored rows"
        )
    return best_df


def get_top_predictions(
    scored_df: DataFrame, group_cols: Sequence[str], ties_by: Sequence[str]
) -> DataFrame:
    """Return the full row with the highest ``p`` per group, breaking ties by ``ties_by``."""
    value_cols = [name for name in scored_df.columns if name not in group_cols]
    top_row = min_by(struct(*value_cols), struct(-col("p"), *ties_by))
    return (
        scored_df.groupBy(*group_cols)
        .agg(top_row.alias("row"))
        .select(*group_cols, "row.*")
    )
