"""Ingestion and feature preparation for ``businesses`` snapshots and ``business_lines`` exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, col, explode, map_keys

from starsift.config import DEFAULTS, Settings
from starsift.functions import decisions
from starsift.functions.json_objects import parse_map
from starsift.functions.numbers import parse_flag, parse_number
from starsift.functions.schedule import hours_by_day
from starsift.jobs.artifacts import ArtifactStore
from starsift.jobs.ingest import land_delivery, run_ingestion
from starsift.jobs.prepare import run_preparation
from starsift.jobs.upsert import BusinessTable, upsert_batch
from starsift.operators import cleaning, tags
from starsift.plans.sizing import spread
from starsift.plans.workspace import new_temp_path
from starsift.schema import (
    KEY,
    LABEL,
    NESTED_FIELDS,
    NUMERIC_FIELDS,
    RATING,
    RECORD_KEY,
)
from starsift.sources.json_lines import audit_lines
from starsift.sources.tables import read_named_table, table_path


def _read_snapshot(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    schema = ", ".join(f"{name} string" for name in (KEY, *columns))
    return read_named_table(spark, data_dir, "businesses", schema)


def _read_nested_field(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spread(_read_snapshot(spark, data_dir, name)).withColumn(
        name, parse_map(col(name))
    )


def ingest_business_lines(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Ingest the export into a typed table and return its records with nested-field key counts."""
    store = ArtifactStore.at(spark, output_dir, "ingest")
    files = land_delivery(table_path(data_dir, "business_lines"), store)
    records_df = run_ingestion(files, store, strict).records
    key_count_columns = {"attribute_keys": "attributes", "hours_keys": "hours"}
    return records_df.withColumns(
        {name: array_size(map_keys(field)) for name, field in key_count_columns.items()}
    ).drop(*NESTED_FIELDS)


def export_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed lines and records missing an ID or rating in each export file.

    A record without a rating is labelled 0, so a faulty export would otherwise go unnoticed.
    """
    return audit_lines(
        read_named_table(spark, data_dir, "business_lines"), by="file_name"
    )


def prepare_modeling_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run the preparation job on the export and return the resulting modeling table.

    Tag columns depend on the data, so they are returned as a single bit string, ``cat_flags``.
    """
    store = ArtifactStore.at(spark, output_dir, "prepare")
    files = land_delivery(table_path(data_dir, "business_lines"), store)
    df = run_preparation(files, store, settings)
    tag_columns = tags.indicator_columns(df.columns)
    static_columns = [
        name for name in df.columns if name not in (RECORD_KEY, LABEL, *tag_columns)
    ]
    return df.select(
        *static_columns, tags.indicator_digits(tag_columns).alias("cat_flags"), LABEL
    )


def upsert_businesses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the export into the snapshot and return each business's current record and origin."""
    base_dir = output_dir or new_temp_path(spark, "upsert")
    target_table = BusinessTable(spark, f"{base_dir}/businesses")
    snapshot_df, lines_df = (
        read_named_table(spark, data_dir, n) for n in ("businesses", "business_lines")
    )
    return upsert_batch(
        lines_df, target_table, f"{base_dir}/quarantine", snapshot_df
    ).select(
        KEY, "origin", "line_id", "city", "state", "categories", RATING, "review_count"
    )


def clean_location_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize whitespace in city and state, and fill missing values with a placeholder."""
    return cleaning.clean_locations(_read_snapshot(spark, data_dir, "city", "state"))


def canonical_city_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonicalize each business's city to its most frequent case variant."""
    snapshot_df = _read_snapshot(spark, data_dir, "city", "state")
    corrections = cleaning.spelling_corrections(snapshot_df, "city")
    cleaned_df = cleaning.clean_locations(snapshot_df).drop("state")
    return cleaning.correct_spelling(cleaned_df, corrections, "city")


def coerce_numeric_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the five numeric fields, returning null for invalid values."""
    fields = (*NUMERIC_FIELDS, RATING)
    snapshot_df = _read_snapshot(spark, data_dir, *fields)
    return snapshot_df.withColumns({name: parse_number(col(name)) for name in fields})


def threshold_label(
    spark: SparkSession,
    data_dir: str,
    threshold: float = DEFAULTS.prepare.rating_threshold,
) -> DataFrame:
    """Label businesses rated at or above the threshold as 1; lower or unparseable ratings get 0."""
    label = decisions.threshold_label(parse_number(col(RATING)), threshold)
    return _read_snapshot(spark, data_dir, RATING).select(KEY, label.alias(LABEL))


def parse_attribute_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each business's attributes into rows, parsing the values as 1, 0 or null."""
    return (
        spread(_read_snapshot(spark, data_dir, "attributes"))
        .select(KEY, explode(parse_map(col("attributes"))).alias("attribute", "flag"))
        .withColumn("flag", parse_flag(col("flag")))
    )


def extract_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one flag column per modelled attribute."""
    flags = cleaning.attribute_flags(col("attributes"), DEFAULTS.prepare.attributes)
    return _read_nested_field(spark, data_dir, "attributes").select(KEY, *flags)


def daily_open_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of hours each business is open on each listed day."""
    daily_hours = explode(hours_by_day(parse_map(col("hours")))).alias(
        "day_name", "open_hours"
    )
    return spread(_read_snapshot(spark, data_dir, "hours")).select(KEY, daily_hours)


def schedule_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive days open, average open hours and a weekend flag from each weekly schedule."""
    summary = cleaning.schedule_summary(col("hours"))
    return _read_nested_field(spark, data_dir, "hours").select(KEY, *summary)


def split_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each business's categories into one row per tag, recording the original order."""
    return tags.tag_rows(_read_snapshot(spark, data_dir, "categories"), KEY)


def top_tags(
    spark: SparkSession, data_dir: str, count: int = DEFAULTS.prepare.tag_count
) -> DataFrame:
    """Return the most frequent category tags."""
    return tags.most_frequent_tags(_read_snapshot(spark, data_dir, "categories"), count)


def approx_top_tags(
    spark: SparkSession, data_dir: str, count: int = DEFAULTS.prepare.tag_count
) -> DataFrame:
    """Estimate the top category tags with a sketch, for vocabularies too large to count exactly."""
    return tags.estimate_frequent_tags(
        _read_snapshot(spark, data_dir, "categories"), count
    )


def multi_hot_tags(
    spark: SparkSession, data_dir: str, count: int = DEFAULTS.prepare.tag_count
) -> DataFrame:
    """Multi-hot encode the top tags per business as a bit string and the active column names."""
    snapshot_df = _read_snapshot(spark, data_dir, "categories")
    vocabulary = tags.learn_vocabulary(snapshot_df, count)
    return tags.with_tag_indicators(snapshot_df, vocabulary).select(
        KEY,
        tags.indicator_digits(list(vocabulary)).alias("cat_flags"),
        tags.indicators_set(list(vocabulary)).alias("set_columns"),
    )
