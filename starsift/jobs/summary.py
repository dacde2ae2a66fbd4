"""Single-row summary report for a modeling table and the saved models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from starsift.functions.numbers import round_for_ranking
from starsift.operators.attribution import Explainer
from starsift.operators.evaluation import compute_all_metrics, rank_models
from starsift.operators.roles import infer_column_roles
from starsift.operators.scoring import ModelSet, score_all_models
from starsift.plans.sizing import spread
from starsift.schema import FOREST, LABEL


def build_summary_report(
    modeling_df: DataFrame,
    model_set: ModelSet,
    background_df: DataFrame,
    n_features: int = 3,
) -> DataFrame:
    """Summarize table size, class balance, the top two models by F1 and the top forest features."""
    partitioned_df = spread(modeling_df)
    forest_model_set = ModelSet(model_set.encoder, {FOREST: model_set.models[FOREST]})
    top_features = Explainer.against(forest_model_set, background_df).leading_features(
        partitioned_df, FOREST, n_features
    )
    scores_df = score_all_models(partitioned_df, model_set, [LABEL])
    ranked_df = rank_models(
        compute_all_metrics(scores_df, ["model"], rank_by=round_for_ranking(col("p")))
    )

    def get_value_at_rank(rank: int, expression: str) -> Column:
        return F.max(when(col("rank") == rank, expr(expression)))

    return ranked_df.agg(
        coalesce(get_value_at_rank(1, "n_rows"), lit(0)).alias("n_rows"),
        lit(len(infer_column_roles(modeling_df).features)).alias("n_features"),
        get_value_at_rank(1, "n_positive / n_rows").alias(f"{LABEL}_share"),
        get_value_at_rank(1, "model").alias("best_model"),
        get_value_at_rank(2, "model").alias("runner_up"),
        get_value_at_rank(1, "f1").alias("best_f1"),
        get_value_at_rank(1, "accuracy").alias("best_accuracy"),
        get_value_at_rank(1, "auc_roc").alias("best_auc"),
        get_value_at_rank(1, "f1_gain").alias("f1_gain"),
        lit(", ".join(top_features)).alias("top_drivers"),
    )
