"""DuckDB SQL reference implementations of ``predictions``, evaluating stored models via joins."""

from starsift.queries import records_sql
from starsift.queries.profiles_sql import REVIEW_RANGE
from starsift.queries.quality_sql import leaderboard
from starsift.queries.shared_sql import (
    DECISIONS,
    MEDIANS,
    MODES,
    UNPIVOTED_NUMERIC,
    UNPIVOTED_CATEGORICAL,
    unpivot_numeric,
    nan_to_null,
    unpivot_categorical,
)
from starsift.schema import MODELLED_ATTRIBUTES


def _build_scoring_ctes(
    key_col: str, numeric_table: str, categorical_table: str, model_filter: str = "true"
) -> str:
    """Build the encoding and scoring CTEs, ending in ``scores`` (``id``, ``model``, ``p``)."""
    return f"""
    encoded AS MATERIALIZED (
        SELECT {key_col} AS id, slot, slots.feature,
               (coalesce(x, fill_number) - center) / spread AS value
        FROM {numeric_table} AS cells JOIN encoder_slots AS slots ON cells.feature = source_column
        UNION ALL
        SELECT {key_col}, slot, feature, list_contains(levels, coalesce(level, fill_text))::DOUBLE
        FROM {categorical_table} JOIN encoder_slots ON column_name = source_column
    ), vectors AS MATERIALIZED (
        SELECT id, list(value ORDER BY slot) AS inputs FROM encoded GROUP BY id
    ), visits AS (
        SELECT id, model, tree_no, node_no FROM vectors, tree_nodes WHERE node_no = 1 AND {model_filter}
        UNION ALL
        SELECT id, model, tree_no, 2 * node_no + (value > threshold)::INT
        FROM visits JOIN tree_nodes USING (model, tree_no, node_no) JOIN encoded USING (id, feature)
        WHERE NOT is_leaf
    ), layers AS (
        SELECT id, model, layer_no, inputs
        FROM vectors, unit_weights WHERE layer_no = 1 AND unit_no = 0 AND {model_filter}
        UNION ALL
        SELECT id, model, layer_no + 1,
               list(bias + list_dot_product(weights, active) ORDER BY unit_no)
        FROM (
            SELECT *, if(layer_no = 1, inputs, [greatest(v, 0) FOR v IN inputs]) AS active
            FROM layers
        )
        JOIN unit_weights USING (model, layer_no) GROUP BY id, model, layer_no
    ), scores AS (
        SELECT id, model, if(model = 'xgb', 1 / (1 + exp(-sum(leaf_value))), avg(leaf_value)) AS p
        FROM visits JOIN tree_nodes USING (model, tree_no, node_no) WHERE is_leaf GROUP BY id, model
        UNION ALL
        SELECT id, model, 1 / (1 + exp(-max_by(inputs[1], layer_no))) FROM layers GROUP BY id, model
    )"""


def _imputed(col_name: str) -> str:
    return f"coalesce({nan_to_null(col_name)}, (SELECT fill FROM medians WHERE feature = '{col_name}'))"


def _clamped(col_name: str, low: str, high: str) -> str:
    return f"if({_imputed(col_name)} IS NULL, NULL, least(greatest({_imputed(col_name)}, {low}), {high}))"


_TABLE_SCORING = _build_scoring_ctes(
    "business_id", UNPIVOTED_NUMERIC, UNPIVOTED_CATEGORICAL
)

_FLAGS = ", ".join(
    f"coalesce(abs({_imputed(col_name)}) > 0.5, false)::DOUBLE AS {col_name}"
    for col_name in (
        "is_open",
        "weekend_open",
        *(f"attr_{a.lower()}" for a in MODELLED_ATTRIBUTES),
    )
)

_KNOWN_OPTIONS = """
    SELECT state, city, count(*) AS n_rows,
           if(max(count(*)) OVER (PARTITION BY state) >= 5, 'common', 'state') AS basis
    FROM business_features GROUP BY state, city QUALIFY n_rows >= 5 OR basis = 'state'
"""
_DEFAULT_CITY = f"(SELECT fill FROM {MODES} WHERE column_name = 'city')"
_DEFAULT_STATE = f"(SELECT fill FROM {MODES} WHERE column_name = 'state')"

CITY_OPTIONS = f"""
{_KNOWN_OPTIONS}
UNION ALL
SELECT state, unnest((SELECT list(DISTINCT city) FROM business_features)), 0, 'all'
FROM (
    SELECT state FROM scenarios WHERE state IS NOT NULL EXCEPT SELECT state FROM business_features
)
"""

STARTING_CITIES = f"""
SELECT state, first(city ORDER BY is_default DESC, n_rows DESC, city) AS city,
       if(bool_or(is_default), 'global', 'state') AS basis, count(*) AS n_options
FROM (SELECT *, city = {_DEFAULT_CITY} AS is_default FROM ({CITY_OPTIONS})) GROUP BY state
"""

RESOLVED_REQUESTS = f"""
WITH medians AS MATERIALIZED {MEDIANS}, reviews AS ({REVIEW_RANGE}), options AS ({_KNOWN_OPTIONS}),
placed AS (
    SELECT * REPLACE (
        if(state IN (SELECT state FROM options), state, (SELECT min(state) FROM options)) AS state
    )
    FROM (
        SELECT * REPLACE (
            coalesce(state, {_DEFAULT_STATE}) AS state, coalesce(city, {_DEFAULT_CITY}) AS city
        )
        FROM scenarios
    )
)
SELECT scenario_id, state, if(list_contains(cities, city), city, cities[1]) AS city,
       floor({_clamped("review_count", "(SELECT low FROM reviews)", "(SELECT high FROM reviews)")})
           AS review_count,
       floor({_clamped("num_days_open", "0", "7")}) AS num_days_open,
       {_clamped("avg_open_hours", "0", "24")} AS avg_open_hours, {_FLAGS}
FROM placed JOIN (
    SELECT state, list(city ORDER BY n_rows DESC, city) AS cities FROM options GROUP BY state
) USING (state)
"""

WHAT_IF_ANSWERS = f"""
WITH RECURSIVE resolved AS MATERIALIZED ({RESOLVED_REQUESTS}), profile_cells AS (
    SELECT scenario_id, feature, coalesce(x, fill) AS x
    FROM (SELECT scenario_id, feature, fill FROM resolved, {MEDIANS})
    LEFT JOIN {unpivot_numeric("resolved", "scenario_id")} USING (scenario_id, feature)
), {_build_scoring_ctes("scenario_id", "profile_cells", unpivot_categorical("resolved", "scenario_id"))}
SELECT scenario_id, model, state, city, p, {DECISIONS}
FROM (SELECT scenario_id, scenario_id AS id, coalesce(model, 'logreg') AS model FROM scenarios)
JOIN resolved USING (scenario_id) LEFT JOIN scores USING (id, model)
"""

TABLE_SCORES = (
    f"WITH RECURSIVE {_TABLE_SCORING} SELECT id AS business_id, model, p FROM scores"
)

STORED_LEADERBOARD = f"""
WITH RECURSIVE {_TABLE_SCORING}, labelled AS (
    SELECT model, round(p, 9) AS p, high_rating
    FROM scores JOIN business_features ON id = business_id
)
{leaderboard("labelled")}
"""

SNAPSHOT_SCORES = f"""
WITH RECURSIVE derived AS MATERIALIZED (
    SELECT * EXCLUDE (row_key, common_spelling, high_rating) REPLACE (common_spelling AS city)
    FROM {records_sql.flatten_records(records_sql.SNAPSHOT)}
    JOIN {records_sql.canonicalize_cities(records_sql.SNAPSHOT)} USING (row_key)
), derived_cells AS (
    SELECT business_id, feature, x FROM {unpivot_numeric("derived", "business_id")}
    UNION ALL
    SELECT row_key, stem, (count(tag) > 0)::DOUBLE
    FROM (SELECT business_id AS row_key, source_column AS stem FROM businesses, encoder_slots)
    LEFT JOIN {records_sql.explode_tags(records_sql.SNAPSHOT)} USING (row_key, stem)
    WHERE starts_with(stem, 'cat_') GROUP BY row_key, stem
), {_build_scoring_ctes("business_id", "derived_cells", unpivot_categorical("derived", "business_id"), "model = 'xgb'")}
SELECT id AS business_id, p, {DECISIONS} FROM scores
"""

DAYS_OPEN_SHIFTS = f"""
WITH RECURSIVE variants AS (
    SELECT {{'business': business_id, 'days': days}} AS variant,
           * EXCLUDE (business_id, days, high_rating)
             REPLACE (if(days < 0, num_days_open, days) AS num_days_open)
    FROM (SELECT *, unnest(range(-1, 8))::INT AS days FROM business_features)
), {_build_scoring_ctes("variant", unpivot_numeric("variants", "variant"), unpivot_categorical("variants", "variant"))}
SELECT model, id.days AS days_open, count(*) AS n_rows, avg(p) AS mean_p,
       count(*) FILTER (p >= 0.5) AS n_high,
       count(*) FILTER (p >= 0.5 AND unchanged < 0.5) AS n_gained,
       count(*) FILTER (p < 0.5 AND unchanged >= 0.5) AS n_lost
FROM (SELECT *, min_by(p, id.days) OVER (PARTITION BY model, id.business) AS unchanged FROM scores)
WHERE id.days >= 0 GROUP BY model, id.days
"""

TREE_PROFILE = f"""
WITH RECURSIVE {_build_scoring_ctes("business_id", UNPIVOTED_NUMERIC, UNPIVOTED_CATEGORICAL, "model = 'dt'")}
SELECT node_no, floor(log2(node_no))::INT AS depth, if(is_leaf, NULL, feature) AS feature,
       if(is_leaf, NULL, threshold) AS threshold, count(id) AS n_rows,
       count(*) FILTER (high_rating = 1) AS n_positive, avg(high_rating) AS positive_share,
       2 * positive_share * (1 - positive_share) AS gini
FROM tree_nodes LEFT JOIN visits USING (model, tree_no, node_no)
LEFT JOIN business_features ON id = business_id
WHERE model = 'dt' AND node_no < 16 GROUP BY node_no, is_leaf, feature, threshold
"""
