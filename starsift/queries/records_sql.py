"""DuckDB SQL equivalents of the queries in ``records``."""

from starsift.queries.shared_sql import WHITESPACE_PATTERN, trim_whitespace
from starsift.schema import MODELLED_ATTRIBUTES


def parse_number(expr: str) -> str:
    """Build SQL that parses a string as a double, returning null if invalid or non-finite."""
    pattern = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
    value = f"try_cast({trim_whitespace(expr)} AS DOUBLE)"
    is_number = (
        f"regexp_full_match({trim_whitespace(expr)}, '{pattern}') AND isfinite({value})"
    )
    return f"if({is_number}, {value}, NULL)"


def normalize_text(expr: str) -> str:
    """Build SQL that collapses and trims whitespace, returning ``Unknown`` if null or blank."""
    return f"coalesce(nullif(trim(regexp_replace({expr}, '{WHITESPACE_PATTERN}+', ' ', 'g')), ''), 'Unknown')"


def _parse_json_object(expr: str) -> str:
    return f"CASE WHEN json_valid({expr}) THEN if(json_type({expr}) = 'OBJECT', {expr}, NULL) END"


def _explode_json_members(table: str, column: str) -> str:
    return f"""(
        SELECT row_key, member.key AS name, last(member.value ORDER BY member.id) ->> '$' AS text
        FROM (SELECT row_key, {_parse_json_object(column)} AS object FROM {table}), json_each(object) AS member
        GROUP BY row_key, member.key
    )"""


def _parse_attribute_flags(table: str) -> str:
    return f"""(
        SELECT row_key, name,
               CASE WHEN lower({trim_whitespace("text")}) IN ('true', 'yes', '1') THEN 1::DOUBLE
                    WHEN lower({trim_whitespace("text")}) IN ('false', 'no', '0') THEN 0 END AS flag
        FROM {_explode_json_members(table, "attributes")}
    )"""


def _parse_daily_hours(table: str) -> str:
    int_pattern = rf"{WHITESPACE_PATTERN}*\+?[0-9]+{WHITESPACE_PATTERN}*"
    return f"""(
        SELECT row_key, name,
               if(closes < opens, greatest(closes + 24 - opens, 0), closes - opens) AS open_hours
        FROM (
            SELECT *, parts[1] + parts[2] / 60 AS opens, parts[3] + parts[4] / 60 AS closes
            FROM (
                SELECT *, CASE WHEN regexp_full_match(text, '{int_pattern}:{int_pattern}-{int_pattern}:{int_pattern}')
                               THEN regexp_extract_all(text, '[0-9]+')::DOUBLE[] END AS parts
                FROM {_explode_json_members(table, "hours")}
            )
        )
    )"""


def explode_tags(table: str) -> str:
    """Build SQL that explodes tags into rows, with each tag's base column name as ``stem``."""
    return f"""(
        SELECT row_key, row_number() OVER (PARTITION BY row_key ORDER BY place)::INT AS position,
               tag, 'cat_' || trim(regexp_replace(lower(tag), '[^a-z0-9_]+', '_', 'g'), '_') AS stem
        FROM (
            SELECT row_key, generate_subscripts(pieces, 1) AS place,
                   {trim_whitespace("unnest(pieces)")} AS tag
            FROM (SELECT row_key, string_split(categories, ',') AS pieces FROM {table})
        )
        WHERE tag <> ''
    )"""


def _vocabulary(table: str) -> str:
    return f"""(
        SELECT row_number() OVER (ORDER BY count(*) DESC, tag)::INT AS rank, tag, stem,
               count(*) AS occurrences
        FROM {explode_tags(table)} GROUP BY tag, stem QUALIFY rank <= 20
    )"""


def _build_tag_indicators(table: str) -> str:
    return f"""(
        WITH named AS (
            SELECT *, row_number() OVER (PARTITION BY stem ORDER BY rank) AS copy
            FROM {_vocabulary(table)}
        ), listed AS (
            SELECT row_key, list(tag) AS own, (
                SELECT list([tag, if(copy = 1, stem, stem || '_' || copy)] ORDER BY rank)
                FROM named
            ) AS vocabulary
            FROM {table} LEFT JOIN {explode_tags(table)} USING (row_key) GROUP BY row_key
        )
        SELECT row_key,
               coalesce([list_contains(own, v[1])::INT FOR v IN vocabulary].array_to_string(''), '')
                   AS cat_flags,
               coalesce(
                   [v[2] FOR v IN vocabulary IF list_contains(own, v[1])].array_to_string(','), ''
               ) AS set_columns
        FROM listed
    )"""


def canonicalize_cities(table: str) -> str:
    """Build SQL that maps each record's city to its most frequent case variant."""
    return f"""(
        SELECT row_key, first(city) OVER (
            PARTITION BY replace(lower(city), 'ß', 'ss') ORDER BY n DESC, city
        ) AS common_spelling
        FROM (
            SELECT *, count(*) OVER (PARTITION BY city) AS n
            FROM (SELECT row_key, {normalize_text("city")} AS city FROM {table})
        )
    )"""


_NUMERIC_COLUMNS = ", ".join(
    f"{parse_number(name)} AS {name}"
    for name in ("review_count", "is_open", "latitude", "longitude")
)
_ATTRIBUTES = ", ".join(f"attr_{name.lower()}" for name in MODELLED_ATTRIBUTES)
_SCHEDULE_COLUMNS = "num_days_open, avg_open_hours, weekend_open"
STATE = f"upper(replace({normalize_text('state')}, 'ß', 'ss'))"
LABEL = f"coalesce({parse_number('stars')} >= 4, false)::INT"


def flatten_records(table: str) -> str:
    """Build SQL that flattens each record into its row-level features and label."""
    attributes = ", ".join(
        f"max(flag) FILTER (name = '{name}') AS attr_{name.lower()}"
        for name in MODELLED_ATTRIBUTES
    )
    return f"""(
        SELECT row_key, business_id, {normalize_text("city")} AS city, {STATE} AS state, {_NUMERIC_COLUMNS},
               {_ATTRIBUTES}, {_SCHEDULE_COLUMNS}, {LABEL} AS high_rating
        FROM {table}
        LEFT JOIN (SELECT row_key, {attributes} FROM {_parse_attribute_flags(table)} GROUP BY ALL) USING (row_key)
        LEFT JOIN (
            SELECT row_key, count(*)::DOUBLE AS num_days_open, avg(open_hours) AS avg_open_hours,
                   bool_or(name IN ('Saturday', 'Sunday'))::DOUBLE AS weekend_open
            FROM {_parse_daily_hours(table)} GROUP BY ALL
        ) USING (row_key)
    )"""


_JSON_TEXT_FIELDS = ", ".join(
    f"record ->> '{name}' AS {name}"
    for name in "business_id city state review_count is_open latitude longitude stars".split()
)

SNAPSHOT = "(SELECT business_id AS row_key, * FROM businesses)"

WITH_RECORDS = f"""
WITH records AS MATERIALIZED (
    SELECT row_number() OVER () AS row_key, line_id, exported_at, {_JSON_TEXT_FIELDS},
           record ->> 'categories' AS categories,
           (record -> 'attributes')::VARCHAR AS attributes, (record -> 'hours')::VARCHAR AS hours
    FROM (SELECT *, {_parse_json_object("line")} AS record FROM business_lines)
    WHERE record IS NOT NULL
), latest AS (
    SELECT * FROM records WHERE business_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY exported_at DESC, line_id DESC) = 1
)"""

INGESTED_RECORDS = f"""{WITH_RECORDS}
SELECT business_id, city, state, {_NUMERIC_COLUMNS}, {parse_number("stars")} AS stars, categories,
       len(list_distinct(json_keys({_parse_json_object("attributes")})))::INT AS attribute_keys,
       len(list_distinct(json_keys({_parse_json_object("hours")})))::INT AS hours_keys
FROM records
"""

FILE_AUDIT = f"""
SELECT file_name, count(*) AS n_lines, count(record) AS n_accepted,
       count(*) FILTER (record IS NULL AND NOT is_blank) AS n_rejected,
       count(*) FILTER (is_blank) AS n_skipped,
       n_accepted - count(record ->> 'business_id') AS n_without_id,
       n_accepted - count({parse_number("record ->> 'stars'")}) AS n_without_rating
FROM (
    SELECT file_name, {_parse_json_object("line")} AS record, coalesce({trim_whitespace("line")}, '') = '' AS is_blank
    FROM business_lines
)
GROUP BY file_name
"""

MODELING_TABLE = f"""{WITH_RECORDS}
SELECT * EXCLUDE (row_key, common_spelling, set_columns, high_rating)
         REPLACE (common_spelling AS city), high_rating
FROM {flatten_records("records")}
JOIN {canonicalize_cities("records")} USING (row_key)
JOIN {_build_tag_indicators("records")} USING (row_key)
"""

CURRENT_BUSINESSES = f"""{WITH_RECORDS}
SELECT business_id, origin, line_id, city, state, categories,
       {parse_number("stars")} AS stars, {parse_number("review_count")} AS review_count
FROM (
    SELECT *,
           if(business_id IN (SELECT business_id FROM businesses), 'updated', 'inserted') AS origin
    FROM latest
    UNION ALL BY NAME
    SELECT *, 'kept' AS origin FROM businesses ANTI JOIN latest USING (business_id)
)
"""

CLEAN_LOCATIONS = f"SELECT business_id, {normalize_text('city')} AS city, {STATE} AS state FROM businesses"

CITY_SPELLINGS = f"""
SELECT row_key AS business_id, common_spelling AS city FROM {canonicalize_cities(SNAPSHOT)}
"""

NUMERIC_FIELDS = f"SELECT business_id, {_NUMERIC_COLUMNS}, {parse_number('stars')} AS stars FROM businesses"

RATING_LABELS = f"SELECT business_id, {LABEL} AS high_rating FROM businesses"

ATTRIBUTE_FLAGS = f"SELECT row_key AS business_id, name AS attribute, flag FROM {_parse_attribute_flags(SNAPSHOT)}"

ATTRIBUTE_COLUMNS = (
    f"SELECT business_id, {_ATTRIBUTES} FROM {flatten_records(SNAPSHOT)}"
)

DAILY_HOURS = f"SELECT row_key AS business_id, name AS day_name, open_hours FROM {_parse_daily_hours(SNAPSHOT)}"

SCHEDULE_FEATURES = (
    f"SELECT business_id, {_SCHEDULE_COLUMNS} FROM {flatten_records(SNAPSHOT)}"
)

TAG_ROWS = f"SELECT row_key AS business_id, position, tag FROM {explode_tags(SNAPSHOT)}"

TOP_TAGS = f"SELECT rank, tag, occurrences FROM {_vocabulary(SNAPSHOT)}"

TAG_INDICATORS = f"""
SELECT row_key AS business_id, cat_flags, set_columns FROM {_build_tag_indicators(SNAPSHOT)}
"""
