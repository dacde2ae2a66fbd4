"""Expected results of the streaming jobs, as DuckDB batch queries over the full tables."""

from starsift.queries.predictions_sql import WHAT_IF_ANSWERS
from starsift.queries.quality_sql import SCORED
from starsift.queries.records_sql import LABEL, STATE, WITH_RECORDS, flatten_records
from starsift.queries.shared_sql import CONFUSION

FLATTENED_LINES = f"""{WITH_RECORDS}
SELECT DISTINCT * EXCLUDE (row_key)
FROM (SELECT line_id, row_key FROM records) JOIN {flatten_records("records")} USING (row_key)
"""

CURRENT_STATE_RATES = f"""{WITH_RECORDS}
SELECT state, count(*) AS n_businesses, sum(is_high)::BIGINT AS n_high,
       avg(is_high) AS high_rating_share
FROM (SELECT {STATE} AS state, {LABEL} AS is_high FROM latest) GROUP BY state
"""

STREAMED_ANSWERS = f"SELECT * EXCLUDE (state, city) FROM ({WHAT_IF_ANSWERS})"

DAILY_METRICS = f"""
SELECT make_timestamp(epoch_us(scored_at))::DATE AS score_date, model, {CONFUSION}
FROM (SELECT DISTINCT ON (score_id) * FROM {SCORED}) GROUP BY score_date, model
"""
