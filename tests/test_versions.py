"""Tests for upserting a batch into the current records. All records are synthetic."""

import re

import pytest

from starsift.operators.versions import get_latest_versions, merge_versions
from tests.support import assert_same_rows, get_physical_plan

RECORD_SCHEMA = "business_id string, city string, exported_at int, line_id bigint"


@pytest.mark.usefixtures("as_if_large")
def test_merge_keeps_latest_version_and_shuffles_records_at_most_once(spark):
    unmatched = [(key, "old", None, None, "kept") for key in ("twice", "twice", None)]
    up_to_date = [
        ("newer", "old", 5, 1, "updated"),
        ("again", "same", 2, 2, "inserted"),
    ]
    superseded = [("copied", "old", None, None, "kept")] * 2 + [
        ("older", "old", 1, 9, "inserted")
    ]
    incoming = [
        ("newer", "late", 4, 7),
        ("again", "same", 2, 2),
        ("copied", None, None, 3),
    ]
    incoming += [
        ("older", "new", 2, 4),
        ("fresh", "first", 1, 5),
        ("fresh", "second", 1, 6),
    ]
    current_df = spark.createDataFrame(
        unmatched + up_to_date + superseded, f"{RECORD_SCHEMA}, origin string"
    )
    merged_df = merge_versions(
        current_df, get_latest_versions(spark.createDataFrame(incoming, RECORD_SCHEMA))
    )

    shuffle_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", get_physical_plan(merged_df)
    )
    assert sum("city#" in columns for columns in shuffle_inputs) == 1
    replacements = [
        ("copied", None, None, 3, "updated"),
        ("older", "new", 2, 4, "inserted"),
    ]
    expected = [
        *unmatched,
        *up_to_date,
        *replacements,
        ("fresh", "second", 1, 6, "inserted"),
    ]
    assert_same_rows(merged_df, spark.createDataFrame(expected, current_df.schema))
