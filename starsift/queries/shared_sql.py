"""DuckDB SQL fragments shared across queries."""

WHITESPACE_PATTERN = r"[\pZ\t-\r\x1c-\x1f\x85]"


def trim_whitespace(expr: str) -> str:
    """Build SQL that strips leading and trailing whitespace."""
    return f"regexp_replace({expr}, '^{WHITESPACE_PATTERN}+|{WHITESPACE_PATTERN}+$', '', 'g')"


def nan_to_null(expr: str) -> str:
    """Build SQL that replaces NaN with null."""
    return f"if(isnan({expr}), NULL, {expr})"


def snap_to_zero(expr: str) -> str:
    """Build SQL that replaces values below 1e-12 in magnitude with 0."""
    return f"CASE WHEN abs({expr}) < 1e-12 THEN 0 ELSE {expr} END"


def unpivot_numeric(table: str, *id_columns: str) -> str:
    """Build SQL that unpivots numeric features to ``feature`` and ``x``, keeping other columns."""
    excluded_columns = ", ".join(("city", "state", *id_columns))
    return f"""(
        SELECT * REPLACE ({nan_to_null("x")} AS x)
        FROM {table} UNPIVOT INCLUDE NULLS (x FOR feature IN (COLUMNS(* EXCLUDE ({excluded_columns}))))
    )"""


def unpivot_categorical(table: str, key: str) -> str:
    """Build SQL that unpivots city and state to ``column_name`` and ``level``, keeping the key."""
    return f"""(
        SELECT {key}, 'city' AS column_name, city AS level FROM {table}
        UNION ALL SELECT {key}, 'state', state FROM {table}
    )"""


UNPIVOTED_NUMERIC = unpivot_numeric("business_features", "business_id", "high_rating")
UNPIVOTED_CATEGORICAL = unpivot_categorical("business_features", "business_id")

FEATURE_COLUMNS = """(
    SELECT column_name AS feature, data_type <> 'VARCHAR' AS is_numeric,
           row_number() OVER (ORDER BY ordinal_position)::INT AS position
    FROM information_schema.columns
    WHERE table_name = 'business_features' AND column_name NOT IN ('business_id', 'high_rating')
)"""

MEDIANS = (
    f"(SELECT feature, median(x) AS fill FROM {UNPIVOTED_NUMERIC} GROUP BY feature)"
)

MODES = f"""(
    SELECT column_name, first(level ORDER BY n DESC, level) AS fill
    FROM (SELECT column_name, level, count(*) AS n FROM {UNPIVOTED_CATEGORICAL} GROUP BY ALL)
    GROUP BY column_name
)"""

DECISIONS = """
    (p >= 0.5)::INT AS predicted_class,
    CASE WHEN p >= 0.65 THEN 'strong' WHEN p >= 0.45 THEN 'borderline'
         WHEN p < 0.45 THEN 'unlikely' END AS band
"""

CONFUSION = """
    count(*) FILTER (p >= 0.5 AND high_rating = 1) AS tp,
    count(*) FILTER (p >= 0.5 AND high_rating = 0) AS fp,
    count(*) FILTER (p < 0.5 AND high_rating = 1) AS fn,
    count(*) FILTER (p < 0.5 AND high_rating = 0) AS tn,
    (tp + tn) / count(*) AS accuracy,
    coalesce(tp / nullif(tp + fp, 0), 0) AS "precision",
    coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
"""
