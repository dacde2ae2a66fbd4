"""Read and write Parquet tables and CSV or JSON reports. All writes use overwrite mode."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starsift.sources.files import require_path

Schema = StructType | str

# These options let any string, including null and empty values, survive a round trip.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {"json": {"ignoreNullFields": False}, "csv": _CSV_OPTIONS}
_READ_OPTIONS = {
    "json": {"mode": "FAILFAST"},
    "csv": _CSV_OPTIONS | {"mode": "FAILFAST", "multiLine": True, "nullValue": "\0"},
}


def table_path(folder: str, name: str) -> str:
    """Return the path of a named Parquet table in ``folder``."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession,
    path: str,
    description: str,
    schema: Schema | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Read a table, using ``description`` in the error message if the path does not exist."""
    require_path(spark, path, description)
    return spark.read.load(
        path, file_format, schema, **_READ_OPTIONS.get(file_format, {})
    )


def read_named_table(
    spark: SparkSession, folder: str, name: str, schema: Schema | None = None
) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return read_table(spark, table_path(folder, name), f"table {name}", schema)


def write_table(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Overwrite the table at ``path`` and read it back with the input schema."""
    options = {
        "partitionOverwriteMode": "static",
        **_WRITE_OPTIONS.get(file_format, {}),
    }
    rows.write.save(path, file_format, "overwrite", list(partition_by), **options)
    return read_table(
        rows.sparkSession, path, "written table", rows.schema, file_format
    )


def write_report(report: DataFrame, path: str, file_format: str) -> DataFrame:
    """Write a small report (one row per model, feature or trial) as a single file.

    Uses ``repartition`` because ``coalesce`` would also run the upstream work in a single task.
    """
    return write_table(report.repartition(1), path, file_format)
