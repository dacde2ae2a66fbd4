"""DuckDB SQL equivalents of the exact (non-approximate) queries in ``quality``."""

from starsift.queries.shared_sql import CONFUSION, DECISIONS, nan_to_null

_LABELLED = "(SELECT * FROM model_scores JOIN business_features USING (business_id))"
SCORED = f"(SELECT * FROM {_LABELLED} WHERE NOT isnan(p))"
_METRIC_COLUMNS = 'accuracy, "precision", recall, f1'


def _metrics(group_by: str, predictions: str = SCORED) -> str:
    """Build SQL for all metrics per group, deriving ROC AUC from the rank sum of positive rows."""
    return f"""(
        SELECT {group_by}, count(*) AS n_rows, {CONFUSION},
               tp + fn AS n_positive, fp + tn AS n_negative,
               (sum(mid_rank * high_rating) - n_positive * (n_positive + 1) / 2)
                   / nullif(n_positive * n_negative, 0) AS auc_roc
        FROM (
            SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank
            FROM {predictions} WINDOW by_score AS (PARTITION BY {group_by} ORDER BY p)
        )
        GROUP BY {group_by}
    )"""


def leaderboard(predictions: str) -> str:
    """Build SQL that ranks models by F1 on the given labelled predictions."""
    return f"""
    SELECT model, row_number() OVER (ORDER BY f1 DESC, model)::INT AS rank, {_METRIC_COLUMNS}, auc_roc,
           f1 - max(f1) FILTER (model = 'logreg') OVER () AS f1_gain
    FROM {_metrics("model", predictions)}
    """


DECISION_BANDS = f"""
SELECT *, {DECISIONS} FROM (SELECT score_id, model, {nan_to_null("p")} AS p FROM model_scores)
"""

LABELLED_SCORES = (
    f"SELECT score_id, business_id, model, p, high_rating FROM {_LABELLED}"
)

MOST_CONFIDENT = f"""
SELECT model, score_id, business_id, p, high_rating FROM {SCORED}
QUALIFY row_number() OVER (PARTITION BY model ORDER BY p DESC, business_id, score_id) = 1
"""

THRESHOLD_METRICS = (
    f"SELECT model, count(*) AS n_rows, {CONFUSION} FROM {SCORED} GROUP BY model"
)

ROC_CURVES = f"""
WITH steps AS (
    SELECT model, p, count(*) FILTER (high_rating = 0) AS negatives,
           count(*) FILTER (high_rating = 1) AS positives
    FROM {SCORED} GROUP BY model, p
), points AS (
    SELECT model, p AS threshold, (sum(negatives) OVER down)::BIGINT AS fp,
           (sum(positives) OVER down)::BIGINT AS tp
    FROM steps WINDOW down AS (PARTITION BY model ORDER BY p DESC)
    QUALIFY row_number() OVER down = 1
         OR negatives IS DISTINCT FROM lead(negatives) OVER down
         OR positives IS DISTINCT FROM lead(positives) OVER down
    UNION ALL SELECT DISTINCT model, NULL, 0, 0 FROM steps
)
SELECT model, row_number() OVER (PARTITION BY model ORDER BY fp + tp) - 1 AS point,
       threshold, fp, tp,
       fp / nullif(max(fp) OVER (PARTITION BY model), 0) AS fpr,
       tp / nullif(max(tp) OVER (PARTITION BY model), 0) AS tpr
FROM points
"""

ROC_AREAS = f"SELECT model, n_positive, n_negative, auc_roc FROM {_metrics('model')}"

LOG_LOSSES = f"""
SELECT model, count(*) AS n_rows,
       avg(if(logit > 40, logit, ln(1 + exp(least(logit, 40)))) - high_rating * logit) AS mean_loss,
       avg(((logit >= 0)::INT = high_rating)::INT) AS accuracy
FROM {_LABELLED} WHERE NOT isnan(logit) GROUP BY model
"""

LEADERBOARD = leaderboard(SCORED)

BEST_ENSEMBLE = f"""
SELECT model, n_rows, f1 FROM ({THRESHOLD_METRICS})
WHERE model IN ('rf', 'xgb') ORDER BY f1 DESC, model LIMIT 1
"""

STATE_METRICS = f"""
SELECT state, model, row_number() OVER (PARTITION BY state ORDER BY f1 DESC, model)::INT AS rank,
       n_rows, {_METRIC_COLUMNS}, auc_roc
FROM {_metrics("state, model")}
"""
