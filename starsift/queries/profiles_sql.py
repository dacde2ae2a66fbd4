"""DuckDB SQL equivalents of the queries in ``profiles``."""

from starsift.queries.shared_sql import (
    FEATURE_COLUMNS,
    MEDIANS,
    MODES,
    UNPIVOTED_NUMERIC,
    UNPIVOTED_CATEGORICAL,
    unpivot_numeric,
    snap_to_zero,
)

_CLASS_LABEL = "if(high_rating = 1, 'High-Rated', 'Not High-Rated') AS class_label"
_ROWS_WITH_REVIEW_COUNT = (
    "(SELECT * FROM business_features WHERE NOT isnan(review_count))"
)
_LOG_REVIEWS = f"""(
    SELECT high_rating, log10(review_count + 1) AS v FROM {_ROWS_WITH_REVIEW_COUNT} WHERE review_count > -1
)"""

CLASS_SHARES = f"""
SELECT high_rating, {_CLASS_LABEL}, count(*) AS n_rows, count(*) / sum(count(*)) OVER () AS share
FROM business_features GROUP BY high_rating
"""

REVIEW_HISTOGRAM = f"""
WITH logs AS {_LOG_REVIEWS}, bins AS (
    SELECT bin::INT AS bin, low + (bin - 1) * width AS bin_low, low + bin * width AS bin_high, width
    FROM (
        SELECT if(min(v) = max(v), min(v) - 0.5, min(v)) AS low,
               if(min(v) = max(v), 1, max(v) - min(v)) / 45 AS width, unnest(range(1, 46)) AS bin
        FROM logs
    )
)
SELECT high_rating, bin, bin_low, bin_high,
       count(*) FILTER (v >= bin_low AND (v < bin_high OR bin = 45)) AS n_rows,
       n_rows / (count(*) * width) AS density
FROM logs, bins GROUP BY high_rating, bin, bin_low, bin_high, width
"""

REVIEW_DENSITY = f"""
WITH logs AS {_LOG_REVIEWS}, grid AS (
    SELECT *, low + (high - low) * (point - 1) / 199 AS x
    FROM (
        SELECT high_rating, stddev_samp(v) * pow(count(*), -0.2) AS bandwidth,
               (SELECT min(v) FROM logs) AS low, (SELECT max(v) FROM logs) AS high,
               unnest(range(1, 201))::INT AS point
        FROM logs GROUP BY high_rating HAVING count(DISTINCT v) > 1
    )
)
SELECT high_rating, point, x, bandwidth,
       {snap_to_zero("avg(exp(-pow((x - v) / bandwidth, 2) / 2)) / bandwidth / sqrt(2 * pi())")}
           AS density
FROM logs JOIN grid USING (high_rating) GROUP BY high_rating, point, x, bandwidth
"""

REVIEW_BOXES = f"""
SELECT high_rating, count(*) AS n_rows,
       least(q1, min(review_count) FILTER (review_count >= q1 - 1.5 * (q3 - q1))) AS whisker_low,
       q1, median, q3,
       greatest(q3, max(review_count) FILTER (review_count <= q3 + 1.5 * (q3 - q1))) AS whisker_high
FROM {_ROWS_WITH_REVIEW_COUNT} JOIN (
    SELECT high_rating, quantile_cont(review_count, 0.25) AS q1, median(review_count) AS median,
           quantile_cont(review_count, 0.75) AS q3
    FROM {_ROWS_WITH_REVIEW_COUNT} GROUP BY high_rating
) USING (high_rating)
GROUP BY high_rating, q1, median, q3
"""

REVIEW_RANGE = f"""
SELECT count(*) AS n_values,
       quantile_cont(review_count, 0.01) AS p01, quantile_cont(review_count, 0.99) AS p99,
       floor(if(p01 < 0, 0, p01))::BIGINT AS low, floor(if(p99 < 1, 1, p99))::BIGINT AS high
FROM {_ROWS_WITH_REVIEW_COUNT}
"""

STATE_RATES = """
SELECT row_number() OVER (ORDER BY avg(high_rating) DESC, state)::INT AS rank, state,
       count(*) AS n_rows, avg(high_rating) AS high_rating_share
FROM business_features GROUP BY state QUALIFY rank <= 15
"""

CATEGORY_RATES = f"""
SELECT row_number() OVER (ORDER BY avg(high_rating) DESC, feature)::INT AS rank,
       substr(feature, 5) AS category, count(*) AS n_rows, avg(high_rating) AS high_rating_share
FROM {UNPIVOTED_NUMERIC} WHERE starts_with(feature, 'cat_') AND x = 1
GROUP BY feature HAVING count(*) >= 200 QUALIFY rank <= 12
"""

CORRELATIONS = f"""
WITH cells AS {unpivot_numeric("business_features", "business_id")}
SELECT a.feature AS column_a, b.feature AS column_b, count(a.x + b.x) AS n_pairs,
       CASE WHEN min(a.x + 0 * b.x) < max(a.x + 0 * b.x) AND min(b.x + 0 * a.x) < max(b.x + 0 * a.x)
            THEN {snap_to_zero("corr(a.x, b.x)")} END AS correlation
FROM cells AS a JOIN cells AS b USING (business_id) GROUP BY a.feature, b.feature
"""

DATASET_SUMMARY = f"""
SELECT 'high_rating' AS target_column, (SELECT count(*) FROM business_features) AS n_rows,
       count(*)::INT AS n_features, count_if(is_numeric)::INT AS numeric_feature_count,
       count_if(NOT is_numeric)::INT AS categorical_feature_count,
       (SELECT count(*) FROM business_features WHERE high_rating = 0) AS n_negative,
       (SELECT count(*) FROM business_features WHERE high_rating = 1) AS n_positive,
       string_agg(substr(feature, 5), ',' ORDER BY position) FILTER (starts_with(feature, 'cat_'))
           AS top_categories
FROM {FEATURE_COLUMNS}
"""

FEATURE_DEFAULTS = f"""
SELECT feature, fill AS default_number, NULL::VARCHAR AS default_text FROM {MEDIANS}
UNION ALL SELECT column_name, NULL, fill FROM {MODES}
"""

FEATURE_GAPS = f"""
SELECT feature, position, if(is_numeric, 'numeric', 'categorical') AS role, n_missing, n_present
FROM {FEATURE_COLUMNS} JOIN (
    SELECT feature, count(*) - count(x) AS n_missing, count(x) AS n_present
    FROM {UNPIVOTED_NUMERIC} GROUP BY ALL
    UNION ALL
    SELECT column_name, count(*) - count(level), count(level) FROM {UNPIVOTED_CATEGORICAL} GROUP BY ALL
) USING (feature)
"""

DISTINCT_LEVELS = f"""
SELECT column_name, level, row_number() OVER (PARTITION BY column_name ORDER BY level) AS position
FROM {UNPIVOTED_CATEGORICAL} GROUP BY column_name, level
"""

COMPLETE_CASES = f"SELECT business_id, review_count, high_rating, {_CLASS_LABEL} FROM {_ROWS_WITH_REVIEW_COUNT}"

MARKET_SEGMENT = """
SELECT business_id, city, state, review_count, is_open, high_rating
FROM business_features WHERE state IN ('XV', 'QR', 'UNKNOWN') AND cat_eateries = 1
"""

PREVIEW = """
SELECT business_id, city, state, review_count, is_open, num_days_open, avg_open_hours, high_rating
FROM business_features ORDER BY business_id LIMIT 12
"""
