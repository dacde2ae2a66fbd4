"""DuckDB SQL reference implementations of the deterministic ``features`` queries."""

from starsift.queries.shared_sql import (
    FEATURE_COLUMNS,
    MEDIANS,
    MODES,
    UNPIVOTED_NUMERIC,
    UNPIVOTED_CATEGORICAL,
    nan_to_null,
    unpivot_categorical,
    snap_to_zero,
)

_NON_KEY_COLUMNS = "COLUMNS(* EXCLUDE (business_id))"

_LEVEL_SLOTS = f"""(
    SELECT column_name, level,
           'cat__' || column_name || '_' || coalesce(own, 'infrequent') AS feature,
           (dense_rank() OVER (PARTITION BY column_name ORDER BY own NULLS LAST) - 1)::INT AS slot,
           dense_rank() OVER (ORDER BY column_name, own NULLS LAST) - 1 AS overall_slot
    FROM (
        SELECT column_name, level,
               if(100 * count(*) >= (SELECT count(*) FROM business_features), level, NULL) AS own
        FROM {UNPIVOTED_CATEGORICAL} GROUP BY column_name, level
    )
)"""

MEDIAN_IMPUTED = f"""
SELECT business_id, if({nan_to_null(_NON_KEY_COLUMNS)} IS NULL, median({nan_to_null(_NON_KEY_COLUMNS)}) OVER (), {_NON_KEY_COLUMNS}) AS '\\0'
FROM (SELECT * EXCLUDE (city, state, high_rating) FROM business_features)
"""

STANDARDIZED = f"""
SELECT business_id, {snap_to_zero(_NON_KEY_COLUMNS)} AS '\\0'
FROM (
    SELECT business_id,
           if(min({_NON_KEY_COLUMNS}) OVER () = max({_NON_KEY_COLUMNS}) OVER (), 0,
              ({_NON_KEY_COLUMNS} - avg({_NON_KEY_COLUMNS}) OVER ()) / stddev_pop({_NON_KEY_COLUMNS}) OVER ()) AS '\\0'
    FROM ({MEDIAN_IMPUTED})
)
"""

MODE_IMPUTED = """
SELECT business_id,
       coalesce(city, (SELECT city FROM businesses GROUP BY city
                       ORDER BY count(city) DESC, city LIMIT 1)) AS city,
       coalesce(state, (SELECT state FROM businesses GROUP BY state
                        ORDER BY count(state) DESC, state LIMIT 1)) AS state
FROM businesses
"""

REQUESTED_LEVEL_SLOTS = f"""
WITH slots AS {_LEVEL_SLOTS}
SELECT scenario_id, column_name, slot, feature, n_slots
FROM (
    SELECT scenario_id, column_name, coalesce(level, fill) AS level
    FROM {unpivot_categorical("scenarios", "scenario_id")} JOIN {MODES} USING (column_name)
)
LEFT JOIN slots USING (column_name, level)
JOIN (SELECT column_name, max(slot) + 1 AS n_slots FROM slots GROUP BY ALL) USING (column_name)
"""

FEATURE_MATRIX = f"""
WITH numbers AS (
    SELECT business_id, (dense_rank() OVER (ORDER BY position) - 1)::INT AS slot,
           'num__' || feature AS feature,
           if(min(v) OVER own = max(v) OVER own, 0, (v - avg(v) OVER own) / stddev_pop(v) OVER own)
               AS value
    FROM (SELECT *, coalesce(x, fill) AS v FROM {UNPIVOTED_NUMERIC} JOIN {MEDIANS} USING (feature))
    JOIN {FEATURE_COLUMNS} USING (feature)
    WHERE fill IS NOT NULL
    WINDOW own AS (PARTITION BY position)
)
SELECT business_id, slot, feature, {snap_to_zero("value")} AS value FROM numbers
UNION ALL
SELECT business_id, (overall_slot + (SELECT count(DISTINCT slot) FROM numbers))::INT, feature, 1
FROM {UNPIVOTED_CATEGORICAL} JOIN {_LEVEL_SLOTS} USING (column_name, level)
"""

CLASS_WEIGHTS = """
SELECT business_id, high_rating,
       count(*) OVER () / (2 * count(*) OVER (PARTITION BY high_rating)) AS balanced_weight,
       if(high_rating = 0, 1, sum(1 - high_rating) OVER () / sum(high_rating) OVER ())
           AS boosting_weight
FROM business_features
"""

FOLD_STATISTICS = f"""
WITH training AS (
    SELECT business_id, fold
    FROM (
        SELECT *, unnest(range(5))::INT AS fold
        FROM (
            SELECT business_id,
                   (row_number() OVER (PARTITION BY high_rating ORDER BY business_id) - 1) % 5
                       AS own
            FROM business_features
        )
    )
    WHERE fold <> own
), filled AS (
    SELECT fold, feature, x, median(x) OVER (PARTITION BY fold, feature) AS fill_number,
           coalesce(x, fill_number) AS v
    FROM training JOIN {UNPIVOTED_NUMERIC} USING (business_id)
)
SELECT fold, feature, count(*) AS n_train, count(*) - count(x) AS n_missing, fill_number,
       avg(v) AS center, if(min(v) = max(v), 1, stddev_pop(v)) AS spread
FROM filled GROUP BY fold, feature, fill_number
"""
